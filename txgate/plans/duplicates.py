"""Analysis of dropped duplicates and of anomalies that pass deduplication and validation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.numbers import sum_if
from txgate.functions.times import DAY, SECOND, elapsed_units, to_micros
from txgate.operators.chains import find_sessions
from txgate.operators.joins import salted_join
from txgate.operators.running import trailing_sums
from txgate.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS
from txgate.sources.workspace import materialize
from txgate.transactions import (
    FIELDS,
    DEDUP_KEY,
    MAX_AMOUNT,
    deduplicate_archive,
    read_accepted_history,
    read_archive,
)

CANDIDATE_HORIZONS = (1, 10, 60, 180, 3600, 86400, 604800)


def _filter_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Keep records with a user and a repeated key hash. Most are unique and are dropped cheaply.

    Counting hashes keeps the shuffle small. A collision only adds a few false positives.
    """
    hashed_df = df.filter(transactions.has_user()).withColumn(
        "key_hash", F.xxhash64(*DEDUP_KEY)
    )
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("key_hash").count().filter(F.col("count") > 1)
    )
    return salted_join(
        hashed_df,
        duplicate_hashes_df,
        ["key_hash"],
        POSITION_COLUMNS,
        "left_semi",
        weight="count",
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived keys whose duplicates differ in amount or source, and classify the conflict."""
    arrival_order = F.struct(*ARRIVAL_ORDER)
    candidates_df = _filter_duplicate_candidates(read_archive(spark, data_dir))
    variants_df = (
        deduplicate_archive(candidates_df, "ingest_time", *FIELDS)
        .groupBy(*FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min(arrival_order).alias("from"),
            F.max(arrival_order).alias("to"),
        )
    )
    valid_variant_count = F.count_if("is_valid")
    conflict_type = (
        F.when(valid_variant_count == 0, "all_invalid")
        .when(~F.min_by("is_valid", "from"), "suppressed_correction")
        .when(valid_variant_count > 1, "distinct_valid")
        .otherwise("invalid_resend")
    )
    return (
        transactions.check(variants_df)
        .filter(F.col("event_time").isNotNull())
        .groupBy(*DEDUP_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min_by("amount", "from").alias("first_amount"),
            F.max_by("amount", "to").alias("last_amount"),
            conflict_type.alias("conflict"),
        )
        .filter(F.col("variants") > 1)
    )


def dedup_horizon_tradeoff(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = CANDIDATE_HORIZONS
) -> DataFrame:
    """Report the count and valid amount of duplicates missed by each state retention horizon.

    A duplicate is missed if it arrives more than the horizon, in seconds, after the first copy.
    Only records with a user and an event time are included.
    """
    arrival_order = F.struct(*ARRIVAL_ORDER)
    validated_df = transactions.check(
        _filter_duplicate_candidates(read_archive(spark, data_dir))
    )
    timestamped_df = validated_df.dropna(subset="event_time")
    candidates_df = materialize(
        deduplicate_archive(
            timestamped_df, "ingest_time", *DEDUP_KEY, "amount", "is_valid"
        )
    )
    first_arrivals_df = materialize(
        candidates_df.groupBy(*DEDUP_KEY).agg(
            F.min(arrival_order).alias("first"), F.count("*").alias("copies")
        )
    )

    def build_horizon_metrics(horizon: int) -> Column:
        is_missed = elapsed_units("first.ingest_time", "ingest_time") > to_micros(
            horizon * SECOND
        )
        return F.struct(
            F.lit(horizon).cast("long").alias("horizon_seconds"),
            F.count("*").alias("repeats"),
            F.count_if(is_missed).alias("missed_repeats"),
            sum_if(is_missed & F.col("is_valid"), "amount").alias(
                "missed_valid_amount"
            ),
        )

    return (
        salted_join(
            candidates_df,
            first_arrivals_df,
            DEDUP_KEY,
            POSITION_COLUMNS,
            weight="copies",
        )
        .filter(arrival_order != F.col("first"))
        .agg(F.array(*map(build_horizon_metrics, horizons)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def retry_chains(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Find likely double charges by sessionizing payments with the same user, amount and source."""
    session_key = ["user_id", "amount", "source"]
    history_df = read_accepted_history(spark, data_dir)
    labelled_df = history_df.withColumn("source", transactions.source_label())
    return find_sessions(labelled_df, session_key, "event_time", gap).select(
        *session_key,
        "first_time",
        "last_time",
        F.col("events").alias("transactions"),
        (F.col("amount") * (F.col("events") - 1)).alias("excess_amount"),
    )


def split_amount_bursts(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = timedelta(minutes=3),
    ceiling: int = MAX_AMOUNT,
) -> DataFrame:
    """Find accepted transactions where the user's trailing sum over `within` exceeds `ceiling`."""
    history_df = read_accepted_history(spark, data_dir)
    trailing_totals_df = trailing_sums(
        history_df.select(*POSITION_COLUMNS, "user_id", "event_time", "amount"),
        {"burst_count": F.lit(1), "burst_amount": F.col("amount")},
        F.unix_seconds("event_time"),
        (-(within // SECOND), 0),
        by=["user_id"],
        # Daily blocks stay small: dedup leaves at most four timestamp variants per user and second.
        block_size=DAY // SECOND,
    )
    return trailing_totals_df.filter(F.col("burst_amount") > ceiling)
