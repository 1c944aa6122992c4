"""Test the physical plan optimizations that keep jobs fast on large tables, and their fallbacks."""

import re
import sys

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import time_at, payload, iso_timestamp_at, write_tables
from tests.compare import assert_same_table, run_sql, collect_sorted_values
from txgate import transactions
from txgate.models import habits
from txgate.operators import joins
from txgate.operators.ranking import top_per_group
from txgate.plans import (
    dead_letters,
    decoding,
    duplicates,
    quality,
    routing,
    snapshots,
    traffic,
)
from txgate.session import with_settings
from txgate.sources.tables import read_table
from txgate.specification import get_job_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_get_accepted_records_parses_and_shuffles_once(spark, odd_dir, plan_of):
    decoded_df = transactions.decode_fields(read_table(spark, odd_dir, "txn_messages"))
    plan = plan_of(transactions.get_accepted_records(decoded_df))
    assert plan.count("from_json(StructField(user_id") == 1
    assert plan.count("RLIKE") == 1
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min")
    assert not re.search("Python|Arrow|Pandas", plan)


def test_table_with_enough_splits_is_decoded_without_shuffle(
    spark, sample_dir, plan_of
):
    session = with_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"})
    assert "Exchange" not in plan_of(decoding.decode_transactions(session, sample_dir))


def test_top_per_group_applies_limit_before_shuffle(spark, odd_dir, plan_of):
    archive_df = read_table(spark, odd_dir, "txn_archive")
    plan = plan_of(top_per_group(archive_df, ["source"], ["amount"], 3))
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_running_totals_repartition_once(spark, odd_dir, plan_of):
    plan = plan_of(traffic.transaction_running_totals(spark, odd_dir))
    assert plan.count("REPARTITION_BY_NUM") == 1


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write skewed tables with a single user, half of whose messages share one deduplication key."""
    times = [n * (n % 2) for n in range(16_000)]
    return write_tables(
        tmp_path_factory.mktemp("hot"),
        txn_messages=[
            (0, n, time_at(n), payload(time=time)) for n, time in enumerate(times)
        ],
        txn_archive=[
            (0, n, time_at(n), "ann", 1, iso_timestamp_at(time), None)
            for n, time in enumerate(times)
        ],
        dlq_messages=[(0, 0, time_at(0), payload(amount=0))],
    )


@pytest.mark.parametrize(
    ("job", "join_count"),
    [
        (habits.impute_missing_source, 1),
        (habits.score_unusual_transactions, 1),
        (dead_letters.resolve_dead_letters, 1),
        (duplicates.conflicting_duplicates, 1),
        (duplicates.dedup_horizon_tradeoff, 2),
    ],
)
def test_salted_joins_split_hot_key_without_aqe_or_auto_broadcast(
    spark, hot_dir, monkeypatch, job, join_count
):
    joined_dfs = []

    def record_salted_join(*args, **kwargs) -> DataFrame:
        joined_dfs.append(joins.salted_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(sys.modules[job.__module__], "salted_join", record_salted_join)
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    job(with_settings(spark, conf_overrides), hot_dir)
    assert len(joined_dfs) == join_count
    for df in joined_dfs:
        rows_per_partition = collect_sorted_values(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert (
            sum(rows_per_partition) >= 8000
            and max(rows_per_partition) < sum(rows_per_partition) / 2
        )


@pytest.mark.parametrize(
    "job", [snapshots.snapshot_running_totals, snapshots.snapshot_changelog]
)
def test_snapshots_are_deduplicated_once(spark, odd_dir, plan_of, job):
    session = with_settings(spark, {"spark.sql.adaptive.enabled": "false"})
    dedup_shuffle_pattern = r"- Exchange hashpartitioning\(.*emitted_at"
    assert len(re.findall(dedup_shuffle_pattern, plan_of(job(session, odd_dir)))) == 1


@pytest.mark.parametrize(
    "job",
    [
        duplicates.conflicting_duplicates,
        quality.top_rejected_users,
        routing.quality_gate_publish,
        traffic.source_silences,
    ],
)
def test_unbounded_join_inputs_are_not_broadcast_above_size_threshold(
    spark, odd_dir, plan_of, monkeypatch, job
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    session = with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = job(session, odd_dir)
    assert not re.search("Broadcast|Cartesian", plan_of(result_df))
    assert_same_table(result_df.toArrow(), run_sql(odd_dir, get_job_sql(job)))
