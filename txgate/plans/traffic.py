"""Aggregates, rankings and time series for transaction traffic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.numbers import sum_if
from txgate.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    elapsed_units,
    floor_time,
    to_micros,
    period_number,
    start_of_period,
)
from txgate.operators import rules, windows
from txgate.operators.joins import join_summary
from txgate.operators.ranking import top_per_group
from txgate.operators.running import (
    running_max,
    assign_range_blocks,
    with_running_aggregates,
    total,
    trailing_sums,
)
from txgate.operators.smoothing import with_exponential_smoothing
from txgate.sources.tables import POSITION_COLUMNS, read_table, first_and_last_seen
from txgate.sources.workspace import materialize
from txgate.transactions import NO_SOURCE, SOURCES, read_accepted_history, source_label


def totals_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accepted history by hour, day and all time, per source and overall.

    Distinct user counts are exact. Counting each user only at their first occurrence in a group
    makes them additive like the other metrics, so only hourly totals are exploded into the
    coarser grains.
    """
    hour_start = floor_time("event_time", HOUR).alias("hour_start")
    metric_aggs = [*windows.sum_metrics(), F.max("max_amount").alias("max_amount")]
    scopes = F.create_map("source", "new_to_source", F.lit("all"), "new_to_all")
    is_first_seen = F.col("novelty") >= F.array_position(
        F.lit(list(windows.GRAINS)), F.col("grain")
    )
    return (
        read_accepted_history(spark, data_dir)
        .groupBy(hour_start, source_label(), "user_id")
        .agg(*windows.count_and_sum(), F.max("amount").alias("max_amount"))
        .withColumn("new_to_all", _count_first_seen_grains("user_id"))
        .withColumn("new_to_source", _count_first_seen_grains("user_id", "source"))
        .groupBy("hour_start", "source", "new_to_all", "new_to_source")
        .agg(*metric_aggs, F.count("*").alias("users"))
        .select(
            "*",
            F.explode(scopes).alias("scope", "novelty"),
            windows.explode_grains("hour_start"),
        )
        .groupBy("grain", "period_start", F.col("scope").alias("source"))
        .agg(*metric_aggs, sum_if(is_first_seen, "users").alias("user_count"))
    )


def _count_first_seen_grains(*partition_cols: str) -> Column:
    """Count the grains, starting from the finest, at which a row is the first in its group."""
    prev_hour = F.lag("hour_start").over(
        Window.partitionBy(*partition_cols).orderBy("hour_start", "source")
    )
    return (
        F.when(prev_hour.isNull(), 3)
        .when(prev_hour < floor_time("hour_start", DAY), 2)
        .when(prev_hour < F.col("hour_start"), 1)
        .otherwise(0)
    )


def top_users_per_hour(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top users by accepted amount per hour, with their share of the hourly total."""
    user_totals_df = materialize(
        read_accepted_history(spark, data_dir)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), "user_id")
        .agg(*windows.count_and_sum())
    )
    hourly_totals_df = user_totals_df.groupBy("hour_start").agg(
        F.sum("total_amount").alias("hour_amount")
    )
    amount_share = (F.col("total_amount") / F.col("hour_amount")).alias("amount_share")
    return (
        top_per_group(
            user_totals_df, ["hour_start"], [F.desc("total_amount"), "user_id"], places
        )
        .join(hourly_totals_df, "hour_start")
        .select("hour_start", "place", "user_id", *windows.METRIC_COLUMNS, amount_share)
    )


def transaction_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted transaction with its running count and amount, overall and per user."""
    history_df = read_accepted_history(spark, data_dir)
    order_cols = ["event_time", *POSITION_COLUMNS]
    count_agg = total(F.lit(1))
    amount_agg = total("amount")
    blocks_df = assign_range_blocks(
        history_df.select(*POSITION_COLUMNS, "user_id", "event_time", "amount"),
        order_cols,
    )
    overall_df = with_running_aggregates(
        blocks_df,
        {"running_count": count_agg, "running_amount": amount_agg},
        order_cols,
    )
    user_aggs = {"user_running_count": count_agg, "user_running_amount": amount_agg}
    # After deduplication a user has at most four records per second (one per timestamp format),
    # which bounds the size of a weekly block.
    week = period_number("event_time", WEEK)
    return with_running_aggregates(
        overall_df, user_aggs, order_cols, by=["user_id"], block=week, stored=blocks_df
    )


def _build_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per minute of the archive's ingest time range, with a zero-based `step`."""
    minute = period_number("ingest_time", MINUTE)
    archive_df = read_table(spark, data_dir, "txn_archive")
    start, end = archive_df.agg(F.min(minute), F.max(minute) + 1).fillna(0).first()
    window_start = start_of_period(F.col("step") + start, MINUTE)
    return (
        spark.range(end - start).toDF("step").withColumn("window_start", window_start)
    )


def _join_counts_to_grid(
    grid_df: DataFrame, history_df: DataFrame, *group_cols: str
) -> DataFrame:
    window_start = floor_time("event_time", MINUTE).alias("window_start")
    counts_df = history_df.groupBy(*group_cols, window_start).agg(
        F.count("*").alias("transaction_count")
    )
    return grid_df.join(counts_df, [*group_cols, "window_start"], "left").fillna(
        0, "transaction_count"
    )


def minute_volume_anomalies(
    spark: SparkSession, data_dir: str, lookback: int = 60, deviations: int = 4
) -> DataFrame:
    """Return archived per-minute counts, flagging surges and drops against a trailing window."""
    series_df = _join_counts_to_grid(
        _build_minute_grid(spark, data_dir), read_accepted_history(spark, data_dir)
    )
    count = F.col("transaction_count").cast("decimal(14, 0)")
    rolling_sums_df = trailing_sums(
        series_df,
        {"sum": count, "squares": count * count},
        F.col("step"),
        (-lookback, -1),
        block_size=DAY // MINUTE,
    )
    # Scale by the lookback so both sides of the comparison are integers and compare exactly.
    scaled_diff = count * lookback - F.col("sum")
    scaled_variance = F.col("squares") * lookback - F.col("sum") * F.col("sum")
    is_normal = scaled_diff * scaled_diff <= deviations**2 * F.greatest(
        scaled_variance, F.lit(lookback**2)
    )
    has_full_window = F.col("step") >= lookback
    status = (
        F.when(~has_full_window, "warmup")
        .when(is_normal, "normal")
        .when(scaled_diff > 0, "surge")
    )
    return rolling_sums_df.select(
        "window_start",
        "transaction_count",
        F.when(has_full_window, F.col("sum").cast("double") / lookback).alias(
            "mean_before"
        ),
        F.when(has_full_window, F.sqrt(scaled_variance) / lookback).alias(
            "stddev_before"
        ),
        status.otherwise("drop").alias("status"),
    )


def smoothed_minute_counts(
    spark: SparkSession, data_dir: str, alpha: float = 0.1
) -> DataFrame:
    """Return archived per-minute counts by source, with an exponentially smoothed baseline."""
    sources = F.explode(F.lit([*SOURCES, NO_SOURCE]))
    grid_df = _build_minute_grid(spark, data_dir).withColumn("source", sources)
    history_df = read_accepted_history(spark, data_dir).withColumn(
        "source", source_label()
    )
    series_df = _join_counts_to_grid(grid_df, history_df, "source")
    smoothed_or_zero = F.when(F.col("smoothed") < 1e-9, 0.0).otherwise(
        F.col("smoothed")
    )
    return with_exponential_smoothing(
        series_df, "transaction_count", "step", alpha, by=["source"]
    ).select(
        "source",
        "window_start",
        "transaction_count",
        smoothed_or_zero.alias("smoothed"),
    )


def source_silences(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Find gaps in each source's valid records and count the other messages received in them."""

    def get_time_bucket(time_col: str) -> Column:
        return period_number(time_col, longer_than).alias("slot")

    # A reportable gap is longer than a bucket, so only each bucket's first and last arrival matter.
    valid_df, _ = rules.split_by_validity(
        transactions.check(transactions.read_input(spark, data_dir))
    )
    with_source_df = valid_df.dropna(subset="source")
    buckets_df = materialize(
        with_source_df.groupBy("source", get_time_bucket("ingest_time")).agg(
            *first_and_last_seen()
        )
    )
    gap_cols = ["source", "silence_start", "silence_end"]
    gaps_df = with_running_aggregates(
        buckets_df.withColumnRenamed("first_seen", "silence_end"),
        {"silence_start": running_max("last_seen")},
        ["slot"],
        by=["source"],
        block=F.shiftright("slot", 16),
        include_self=False,
    ).filter(elapsed_units("silence_start", "silence_end") > to_micros(longer_than))

    # A bucket overlaps at most two gaps per source, so this range join stays linear.
    covered_bucket = F.explode(
        F.sequence(get_time_bucket("silence_start"), get_time_bucket("silence_end"))
    )
    gap_buckets_df = materialize(
        gaps_df.select(*gap_cols, covered_bucket.alias("slot"))
    )
    ingest_time = F.col("ingest_time")
    messages_df = read_table(spark, data_dir, "txn_messages").withColumn(
        "slot", get_time_bucket("ingest_time")
    )
    gap_messages_df = join_summary(
        messages_df, gap_buckets_df, ["slot"], POSITION_COLUMNS
    ).filter(
        (ingest_time > F.col("silence_start")) & (ingest_time < F.col("silence_end"))
    )
    return (
        gap_messages_df.unionByName(gap_buckets_df, allowMissingColumns=True)
        .groupBy(*gap_cols)
        .agg(
            elapsed_units("silence_start", "silence_end", SECOND).alias(
                "silent_seconds"
            ),
            F.count(ingest_time).alias("other_messages"),
        )
    )
