"""Hourly volume forecast, used as a baseline for monitoring."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.numbers import floor_div
from txgate.functions.times import HOUR, WEEK, period_number, start_of_period
from txgate.models.holdout import hold_out_last_week
from txgate.sources.tables import read_table
from txgate.sources.workspace import materialize

_HOURS_PER_WEEK = WEEK // HOUR
# Expected relative deviation of an hour-of-week slot from the weekday * hour-of-day estimate.
_SLOT_SPREAD = 0.1
# Counts more than this many Poisson standard deviations from their slot's median are outliers.
_OUTLIER_DEVIATIONS = 3
# Expected relative change in volume per week, and the maximum number of weeks to extrapolate.
_GROWTH_SPREAD = 0.03
_TREND_WEEKS = 52


def estimate_weekly_growth(history: DataFrame) -> float:
    """Estimate the log weekly growth factor from one row per past `hour`, with `day` and `count`.

    Uses the median week-over-week change in daily volume, which is robust to spikes. The
    estimate is shrunk towards zero growth, more strongly at low volume.
    """
    weekday_window = Window.partitionBy(F.pmod("day", 7)).orderBy("day")
    level, day = F.log1p("count"), F.col("day")
    change = (
        (level - F.lag(level).over(weekday_window))
        * 7
        / (day - F.lag(day).over(weekday_window))
    )
    daily = (
        history.groupBy(day)
        .agg(F.sum("count").alias("count"))
        .withColumn("change", change)
    )
    data_weight = F.sum("count") * _GROWTH_SPREAD**2 / math.pi
    return (
        daily.dropna()
        .agg(F.median("change") * data_weight / (data_weight + 1))
        .first()[0]
        or 0.0
    )


def fit_weekly_profile(history: DataFrame) -> DataFrame:
    """Estimate the count for each hour of the week from one row per past `hour` and its `count`.

    Spikes and outages are clipped first. Each slot's mean is then shrunk towards the product
    of its weekday level and its hour-of-day factor, more strongly at low volume.
    """
    slot = F.col("slot")
    median = F.median("count").over(Window.partitionBy(slot))
    margin = _OUTLIER_DEVIATIONS * F.sqrt(median + 1)
    clipped = F.greatest(median - margin, F.least(median + margin, F.col("count")))
    slot_stats = (
        history.withColumn("slot", F.pmod("hour", _HOURS_PER_WEEK))
        .withColumn("clipped", clipped)
        .groupBy(slot)
        .agg(F.avg("clipped").alias("own"), F.count("*").alias("weeks"))
    )
    weekday_window = Window.partitionBy(floor_div(slot, 24))
    hour_window = Window.partitionBy(slot % 24)
    level, pooled = F.col("level"), F.col("pooled")
    hour_factor = F.try_divide(
        F.sum("own").over(hour_window), F.sum(level).over(hour_window)
    )
    data_weight = F.col("weeks") * pooled * _SLOT_SPREAD**2
    return (
        slot_stats.withColumn("level", F.avg("own").over(weekday_window))
        .withColumn("pooled", level * F.zeroifnull(hour_factor))
        .select(
            slot,
            ((data_weight * F.col("own") + pooled) / (data_weight + 1)).alias(
                "expected"
            ),
        )
    )


def forecast_week(hourly_counts: DataFrame, start_hour: int) -> DataFrame:
    """Apply `fit_weekly_profile` to past counts, trend-adjusted to the week from `start_hour`."""
    # Exclude days with no traffic, which carry no information about seasonality.
    history = (
        hourly_counts.withColumn("day", floor_div(F.col("hour"), 24))
        .withColumn("peak", F.max("count").over(Window.partitionBy("day")))
        .filter(F.col("peak") > 0)
    )
    weeks_ago = -floor_div(F.col("hour") - start_hour, _HOURS_PER_WEEK)
    growth = F.exp(
        F.least(weeks_ago, F.lit(_TREND_WEEKS)) * estimate_weekly_growth(history)
    )
    return fit_weekly_profile(history.withColumn("count", F.col("count") * growth))


def forecast_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the archive's last week from earlier weeks and return it with the actual counts."""
    archive = read_table(spark, data_dir, "txn_archive")
    holdout = hold_out_last_week(archive)
    first_hour, cutoff_hour = holdout
    counts = materialize(
        transactions.get_accepted_records(archive)
        .groupBy(period_number("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("actual_count"),
            F.count_if(holdout.is_training()).alias("count"),
        )
    )

    def fill_missing_hours(start: int, end: int) -> DataFrame:
        return (
            spark.range(start, end).toDF("hour").join(counts, "hour", "left").fillna(0)
        )

    week_ago_counts = counts.select(
        (F.col("hour") + _HOURS_PER_WEEK).alias("hour"),
        F.col("actual_count").alias("week_ago_count"),
    )
    return (
        fill_missing_hours(cutoff_hour, cutoff_hour + _HOURS_PER_WEEK)
        .join(week_ago_counts, "hour", "left")
        .withColumn("slot", F.pmod("hour", _HOURS_PER_WEEK))
        .join(
            forecast_week(fill_missing_hours(first_hour, cutoff_hour), cutoff_hour),
            "slot",
            "left",
        )
        .select(
            start_of_period(F.col("hour"), HOUR).alias("hour_start"),
            "actual_count",
            "week_ago_count",
            F.col("expected").alias("forecast_count"),
        )
        .fillna(0)
    )
