"""Approximate queries backed by compact, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import HOUR, floor_time, utc_date
from txgate.operators import rules, windows
from txgate.operators.membership import build_bloom_filter, probe_bloom_filter
from txgate.sources.workspace import new_folder, write_table
from txgate.transactions import DEDUP_KEY, read_accepted_history

# 2^14 registers give a standard error of 0.8% and use at most 16 KB per hourly sketch.
_HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def approx_active_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users by hour, day and all time from stored hourly HyperLogLog sketches."""
    hourly_sketches_df = (
        read_accepted_history(spark, data_dir)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("users"),
        )
    )
    return (
        write_table(
            hourly_sketches_df,
            output or new_folder(spark, "active-users"),
            "hourly-sketches",
        )
        .select("*", windows.explode_grains("hour_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per day and source, to compare with the amount limit."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "amount", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        read_accepted_history(spark, data_dir)
        .groupBy(
            utc_date("event_time").alias("event_date"), transactions.source_label()
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def approx_seen_before(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check each input dedup key against a stored Bloom filter of the valid topic's keys."""
    delivered_keys_df = (
        transactions.read_output(spark, data_dir, rules.VALID)
        .select(*DEDUP_KEY)
        .dropna()
    )
    bloom_df = build_bloom_filter(delivered_keys_df, DEDUP_KEY)
    stored_bloom_df = write_table(
        bloom_df, output or new_folder(spark, "seen"), "bloom-filter"
    )
    input_keys_df = transactions.read_input(spark, data_dir).select(*DEDUP_KEY).dropna()
    key_counts_df = input_keys_df.groupBy(*DEDUP_KEY).agg(F.count("*").alias("copies"))
    return probe_bloom_filter(key_counts_df, DEDUP_KEY, stored_bloom_df, "maybe_seen")
