"""Analysis of ingestion lag and of late data dropped by watermarks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.numbers import sum_if
from txgate.functions.times import (
    DAY,
    MILLISECOND,
    SECOND,
    elapsed_units,
    floor_time,
    to_micros,
    period_number,
    utc_date,
)
from txgate.operators.quantiles import exact_percentiles
from txgate.operators.running import running_max, running_min, with_running_aggregates
from txgate.session import cached
from txgate.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS
from txgate.sources.workspace import materialize
from txgate.transactions import ALLOWED_DELAY

CANDIDATE_DELAYS = (0, 60, 180, 300, 600, 3600, 86400)


def _read_input_with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    validated_df = transactions.check(transactions.read_input(spark, data_dir))
    valid_amount = (
        F.when(F.col("is_valid"), F.col("amount")).otherwise(0).alias("valid_amount")
    )
    timestamped_df = validated_df.filter(F.col("event_time").isNotNull())
    return timestamped_df.select(*ARRIVAL_ORDER, "user_id", "event_time", valid_amount)


def watermark_jump_culprits(
    spark: SparkSession, data_dir: str, delay: timedelta = ALLOWED_DELAY
) -> DataFrame:
    """Report data loss per future-dated message that moves the watermark past on-time messages."""
    # Negate event time so the minimum is the latest event, with ties broken by first arrival.
    sort_key = (-F.unix_micros("event_time")).alias("rank")
    latest_event = running_min(
        F.struct(sort_key, *ARRIVAL_ORDER, "user_id", "event_time")
    )
    with cached(_read_input_with_event_time(spark, data_dir)) as messages_df:
        with_latest_df = with_running_aggregates(
            messages_df, {"leader": latest_event}, ARRIVAL_ORDER, include_self=False
        )
    is_on_time = ~transactions.late_arrival(delay).condition
    is_behind_watermark = elapsed_units("event_time", "leader.event_time") >= to_micros(
        delay
    )
    message_cols = (*POSITION_COLUMNS, "user_id", "event_time", "ingest_time")
    return (
        with_latest_df.filter(is_on_time & is_behind_watermark)
        .groupBy(*(F.col("leader")[name].alias(name) for name in message_cols))
        .agg(
            F.count("*").alias("victims"),
            F.sum("valid_amount").alias("lost_amount"),
            F.max("ingest_time").alias("last_victim_time"),
        )
    )


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    trigger: timedelta = timedelta(seconds=30),
) -> DataFrame:
    """Report the message count and valid amount each watermark delay, in seconds, would drop."""
    event_totals_df = materialize(
        _read_input_with_event_time(spark, data_dir)
        .groupBy(floor_time("ingest_time", trigger).alias("trigger"), "event_time")
        .agg(
            F.count("*").alias("messages"), F.sum("valid_amount").alias("valid_amount")
        )
    )
    max_event_times_df = with_running_aggregates(
        event_totals_df.groupBy("trigger").agg(F.max("event_time").alias("newest")),
        {"clock": running_max("newest")},
        ["trigger"],
        block=period_number("trigger", DAY),
        include_self=False,
    )
    message_count = F.coalesce(F.sum("messages"), F.lit(0))

    def build_delay_metrics(delay: int) -> Column:
        is_late = F.col("behind") >= delay
        return F.struct(
            F.lit(delay).cast("long").alias("delay_seconds"),
            message_count.alias("timed_messages"),
            sum_if(is_late, "messages").alias("late_messages"),
            F.try_divide(sum_if(is_late, "messages"), message_count).alias(
                "late_share"
            ),
            sum_if(is_late, "valid_amount").alias("late_valid_amount"),
        )

    return (
        event_totals_df.join(max_event_times_df, "trigger")
        .withColumn("behind", elapsed_units("event_time", "clock", SECOND))
        .agg(F.array(*map(build_delay_metrics, delays)).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ingestion lag percentiles for accepted transactions, per day and source."""
    group_cols = ["ingest_date", "source"]
    lag = F.col("lag")
    histogram_df = materialize(
        transactions.read_accepted_history(spark, data_dir)
        .groupBy(
            utc_date("ingest_time").alias("ingest_date"),
            transactions.source_label(),
            elapsed_units("event_time", "ingest_time", MILLISECOND).alias("lag"),
        )
        .count()
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99}
    return (
        histogram_df.groupBy(*group_cols)
        .agg(
            F.sum("count").alias("transactions"),
            F.max(lag).alias("max_ms"),
            sum_if(lag > ALLOWED_DELAY // MILLISECOND, "count").alias("over_delay"),
            sum_if(lag < 0, "count").alias("ahead_of_clock"),
        )
        .join(
            exact_percentiles(histogram_df, group_cols, "lag", "count", percentiles),
            group_cols,
        )
        .select(
            *group_cols,
            "transactions",
            *percentiles,
            "max_ms",
            "over_delay",
            "ahead_of_clock"
        )
    )
