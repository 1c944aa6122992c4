"""Test that a corpus dominated by duplicates of one row, ID included, causes no partition skew."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpora import make_unique_text
from txgate.llm import passages
from txgate.llm.mixing import Recipe, mix_sources, named_weights
from txgate.llm.quality import drop_low_quality
from txgate.operators.joins import salted_join
from txgate.session import with_settings

ROWS, OTHERS = 3200, 100
SHARED_TEXT = make_unique_text(0, 60)


@pytest.fixture(scope="module")
def docs(spark) -> DataFrame:
    no_aqe_or_broadcast = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    range_df = with_settings(spark, no_aqe_or_broadcast).range(
        0, ROWS, numPartitions=32
    )
    texts = F.lit(
        [make_unique_text(seed, 60) for seed in range(OTHERS)]
        + [f"{SHARED_TEXT}\nthe end"]
    )
    doc_id = F.least("id", F.lit(OTHERS))
    return range_df.select(
        doc_id.alias("doc_id"),
        texts[doc_id].alias("text"),
        F.lit("web").alias("source"),
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return collect_sorted_values(df.groupBy(F.spark_partition_id()).count(), "count")


def assert_not_skewed(counts: list[int]) -> None:
    assert sum(counts) >= ROWS - OTHERS and max(counts) < sum(counts) / 2


def test_drop_low_quality_avoids_skew(docs):
    assert_not_skewed(count_rows_per_partition(drop_low_quality(docs)))


def test_mix_sources_avoids_skew(docs):
    assert_not_skewed(
        count_rows_per_partition(mix_sources(docs, Recipe(named_weights({"web": 1}))))
    )


def test_remove_repeated_passages_avoids_skew(docs, monkeypatch):
    counts_per_join = []

    def salted_join_spy(*args, **kwargs) -> DataFrame:
        joined_df = salted_join(*args, **kwargs)
        counts_per_join.append(count_rows_per_partition(joined_df))
        return joined_df

    monkeypatch.setattr(passages, "salted_join", salted_join_spy)
    deduped_df = passages.remove_repeated_passages(docs)
    for counts in [
        count_rows_per_partition(deduped_df),
        *(counts for counts in counts_per_join if sum(counts) > OTHERS),
    ]:
        assert_not_skewed(counts)
    changed_df = (
        deduped_df.filter("n_removed_words > 0").groupBy("doc_id", "text").count()
    )
    assert collect_sorted_rows(changed_df) == [(OTHERS, "the end", ROWS - OTHERS)]
