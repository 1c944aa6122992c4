"""Event-time window totals and the monitoring report built from them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.functions.times import DAY, MINUTE, floor_time, interval, period_number
from txgate.operators.running import with_running_aggregates, total

WINDOW_COLUMNS = ("window_start", "window_end")
GRAINS = ("hour", "day", "all")
METRIC_COLUMNS = ("transaction_count", "total_amount")
TOTALS_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, transaction_count BIGINT, total_amount BIGINT"
REPORT_SCHEMA = f"timestamp TIMESTAMP, running_total BIGINT, {TOTALS_SCHEMA}"


def count_and_sum() -> list[Column]:
    """Return the transaction count and total amount aggregates."""
    return [
        F.count("*").alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
    ]


def sum_metrics() -> list[Column]:
    """Return expressions that roll up pre-aggregated metrics."""
    return [F.sum(name).alias(name) for name in METRIC_COLUMNS]


def window_bounds() -> list[Column]:
    """Flatten the `window` struct into `window_start` and `window_end`."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]


def explode_grains(hour_start_col: str) -> Column:
    """Explode an hour into (`grain`, `period_start`) rows at hourly, daily and all-time grain."""
    period_starts = (
        F.col(hour_start_col),
        floor_time(hour_start_col, DAY),
        F.lit(None).cast("timestamp"),
    )
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in zip(GRAINS, period_starts, strict=True)
    )
    return F.inline(F.array(*periods))


def window_totals(
    transactions_df: DataFrame, window_size: timedelta = MINUTE, **extra_aggs: Column
) -> DataFrame:
    """Compute count, sum and extra aggregates per `event_time` window of a table or stream."""
    return (
        transactions_df.groupBy(F.window("event_time", interval(window_size)))
        .agg(*count_and_sum(), *(agg.alias(name) for name, agg in extra_aggs.items()))
        .select(*window_bounds(), *METRIC_COLUMNS, *extra_aggs)
    )


def with_running_total(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `running_total`, the number of transactions in this and all earlier windows.

    The input is read twice, so it should be materialized or cheap to compute.
    """
    return with_running_aggregates(
        totals_df,
        {"running_total": total("transaction_count")},
        ["window_start"],
        by=by,
        block=period_number("window_start", DAY),
    )


def report(
    totals_df: DataFrame, report_time: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build the monitoring report: each window with its running total and the report timestamp."""
    return with_running_total(totals_df, by).select(
        *by,
        report_time.alias("timestamp"),
        "running_total",
        *WINDOW_COLUMNS,
        *METRIC_COLUMNS,
    )
