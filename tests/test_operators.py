"""Test the distributed operators against plain Python implementations on skewed data."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import time_at, make_df
from tests.compare import assert_same_rows, collect_sorted_rows, collect_sorted_values
from txgate.functions.numbers import floor_div
from txgate.operators import joins
from txgate.operators.chains import find_sessions
from txgate.operators.dedup import first_per_key, flag_repeats
from txgate.operators.membership import build_bloom_filter, probe_bloom_filter
from txgate.operators.passes import union_over_batches
from txgate.operators.quantiles import exact_percentiles
from txgate.operators.ranking import most_frequent, top_per_group
from txgate.operators.running import (
    running_max,
    with_running_aggregates,
    total,
    trailing_sums,
)
from txgate.operators.smoothing import with_exponential_smoothing
from txgate.session import with_settings


class Item(NamedTuple):
    id: int
    key: str
    position: int
    value: int | None


def _make_items() -> list[Item]:
    rng = Random(0)
    keys = ["hot", "hot", "hot", "", "a", "A"]
    values = [None, 0, -7, 3, 2**40]
    random_rows = (
        (n, rng.choice(keys), rng.randint(-60, 60), rng.choice(values))
        for n in range(300)
    )
    return [Item(*row) for row in (*random_rows, (300, "alone", 0, None))]


ITEMS = _make_items()


def get_sorted_group(item: Item) -> list[Item]:
    return sorted(
        (other for other in ITEMS if other.key == item.key),
        key=lambda row: row.position,
    )


@pytest.fixture(scope="module")
def items(spark) -> DataFrame:
    return make_df(spark, ITEMS, "id BIGINT, key STRING, position BIGINT, value BIGINT")


@pytest.mark.parametrize("block_size", [None, 7])
@pytest.mark.parametrize("include_self", [True, False])
def test_running_aggregates(items, block_size, include_self):
    def compute_expected(item: Item) -> tuple:
        group = get_sorted_group(item)
        frame_rows = group[: group.index(item) + include_self]
        values = [row.value for row in frame_rows if row.value is not None]
        return item.id, sum(values) if values else None, max(values, default=None)

    result_df = with_running_aggregates(
        items,
        {"sum": total("value"), "max": running_max("value")},
        ["position", "id"],
        by=["key"],
        block=block_size and floor_div(F.col("position"), block_size),
        include_self=include_self,
    )
    assert collect_sorted_rows(result_df, "id", "sum", "max") == list(
        map(compute_expected, ITEMS)
    )


@pytest.mark.parametrize("frame_ends", [(-5, 0), (-25, -1)])
def test_trailing_sums_span_block_boundaries(items, frame_ends):
    def compute_expected(item: Item) -> tuple:
        low, high = (item.position + offset for offset in frame_ends)
        return item.id, sum(
            row.value or 0
            for row in get_sorted_group(item)
            if low <= row.position <= high
        )

    result_df = trailing_sums(
        items,
        {"sum": F.col("value")},
        F.col("position"),
        frame_ends,
        by=["key"],
        block_size=10,
    )
    assert collect_sorted_rows(result_df, "id", "sum") == list(
        map(compute_expected, ITEMS)
    )


def test_deduplication_treats_null_keys_as_equal(items):
    first_by_key = {}
    for item in sorted(ITEMS, key=lambda item: item.position):
        first_by_key.setdefault((item.key, item.value), item)
    keys = ["key", "value"]
    order_by = ["position", "id"]

    assert collect_sorted_rows(first_per_key(items, keys, order_by)) == sorted(
        first_by_key.values()
    )
    expected_flagged = [(*item, item not in first_by_key.values()) for item in ITEMS]
    assert collect_sorted_rows(flag_repeats(items, keys, order_by)) == expected_flagged


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, items, monkeypatch, how):
    monkeypatch.setattr(joins, "_ROWS_PER_LANE", 8)
    monkeypatch.setattr(joins, "_HOT_KEYS", 3)
    labels = [(None, "null"), (0, "a"), (0, "b"), (3, "c"), (-7, "d"), (99, "e")]
    labels_df = make_df(spark, labels, "value BIGINT, label STRING")
    salted_df = joins.salted_join(items, labels_df, ["value"], ["id"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        items.join(labels_df, "value", how)
    )


KEYED_OPERATORS = {
    "flag_repeats": lambda df: flag_repeats(df, ["key"], ["id"]),
    "join_summary": lambda df: joins.join_summary(
        df, df.select("key").distinct(), ["key"], ["id"]
    ),
    "running": lambda df: with_running_aggregates(
        df, {"sum": total("id")}, ["id"], by=["key"]
    ),
    "salted_join": lambda df: joins.salted_join(
        df, df.select("key").distinct().hint("merge"), ["key"], ["id"]
    ),
    "trailing_sums": lambda df: trailing_sums(
        df, {"sum": df.id}, df.id, (-3, 0), by=["key"], block_size=9
    ),
}


@pytest.mark.parametrize("name", KEYED_OPERATORS)
def test_hot_key_is_distributed_across_partitions(spark, monkeypatch, name):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    # Far more than the 16,384 rows (one per salt bucket) `flag_repeats` may send to one task.
    row_count = 400_000
    session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    result_df = KEYED_OPERATORS[name](
        session.range(row_count).withColumn("key", F.col("id") >= 0)
    )
    rows_per_partition = Counter(
        result_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pylist()
    )
    assert rows_per_partition.total() == row_count
    assert max(rows_per_partition.values()) < row_count * 0.35


def test_sessions_span_day_boundaries(spark):
    hour = 3600
    seconds_by_key = {
        "over three days": list(range(-30 * hour, 30 * hour + 1, hour)),
        "broken": [-hour, 0, hour + 1, 5 * hour, 5 * hour],
        "single": [-1],
    }
    rows = [
        (key, time_at(second))
        for key, times in seconds_by_key.items()
        for second in times
    ]
    events_df = make_df(spark, rows, "key STRING, time TIMESTAMP")
    assert collect_sorted_rows(
        find_sessions(events_df, ["key"], "time", timedelta(hours=1))
    ) == [
        ("broken", time_at(-hour), time_at(0), 2),
        ("broken", time_at(5 * hour), time_at(5 * hour), 2),
        ("over three days", time_at(-30 * hour), time_at(30 * hour), 61),
    ]


def test_percentiles_are_exact(items):
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    expected = []
    for key, group in groupby(
        sorted(ITEMS, key=lambda item: item.key), lambda item: item.key
    ):
        values = sorted(item.position * 9000 for item in group)
        expected.append(
            (key, *(values[(len(values) * p - 1) // 100] for p in percentiles.values()))
        )

    histogram_df = items.groupBy(
        "key", (F.col("position") * 9000).alias("scaled")
    ).count()
    assert (
        collect_sorted_rows(
            exact_percentiles(histogram_df, ["key"], "scaled", "count", percentiles)
        )
        == expected
    )


@pytest.mark.parametrize("alpha", [0.1, 0.9])
def test_exponential_smoothing_matches_recurrence(spark, alpha):
    counts = Random(0).choices([0, 1, 10**12], [50, 10, 1], k=3000)
    expected = [float(counts[0])]
    for count in counts[1:]:
        expected.append(alpha * count + (1 - alpha) * expected[-1])

    series_df = make_df(spark, enumerate(counts), "step BIGINT, count BIGINT")
    result = collect_sorted_rows(
        with_exponential_smoothing(series_df, "count", "step", alpha),
        "step",
        "smoothed",
    )
    assert_same_rows(result, list(enumerate(expected)))


def test_rankings_break_ties_by_smallest_value(spark):
    rows = [("g", "b", 2), ("g", "a", 2), ("g", "c", 1), ("g", None, 9), ("h", None, 1)]
    counts_df = make_df(spark, rows, "key STRING, value STRING, count BIGINT")
    modes_df = counts_df.groupBy("key").agg(most_frequent("value", "count"))
    assert collect_sorted_rows(modes_df) == [("g", "a"), ("h", None)]
    top_df = top_per_group(counts_df.dropna(), ["key"], [F.desc("count"), "value"], 2)
    assert collect_sorted_rows(top_df, "place", "value") == [(1, "a"), (2, "b")]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter_df = build_bloom_filter(spark.range(20_000), ["id"])
    matched_df = probe_bloom_filter(
        spark.range(40_000), ["id"], bloom_filter_df, "seen"
    ).filter("seen")
    assert matched_df.filter("id < 20000").count() == 20_000
    assert matched_df.filter("id >= 20000").count() < 200
    assert bloom_filter_df.count() * 8 < 20_000 * 3


def test_union_over_batches_processes_each_row_once(spark):
    batch_sizes = []

    def build_plan(rows: list) -> DataFrame:
        batch_sizes.append(len(rows))
        return make_df(spark, rows, "id BIGINT")

    assert collect_sorted_values(
        union_over_batches(spark.range(7), 3, build_plan), "id"
    ) == list(range(7))
    assert batch_sizes == [3, 3, 1]
