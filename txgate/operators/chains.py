"""Gap-based sessionization of events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txgate.functions.times import (
    DAY,
    elapsed_units,
    to_micros,
    period_number,
    add_duration,
)


def find_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return one row per session: two or more events of a key, each within `gap` of the previous.

    The output has the `keys` columns, `first_time`, `last_time` and `events`. Days are sessionized
    in parallel; only partial sessions within `gap` of midnight are merged across days per key.
    """
    events = df.select(
        *keys,
        period_number(time_col, DAY).alias("_day"),
        F.col(time_col).alias("first_time"),
        F.col(time_col).alias("last_time"),
        F.lit(1).alias("events"),
    )
    is_within_day = period_number(
        add_duration("first_time", -gap), DAY
    ) == period_number(add_duration("last_time", gap), DAY)
    is_multi_event = F.col("events") > 1
    daily_sessions = (
        _merge_adjacent_sessions(events, [*keys, "_day"], gap)
        .filter(is_multi_event | ~is_within_day)
        .withColumn("_day", F.when(is_within_day, F.col("_day")))
    )
    return (
        _merge_adjacent_sessions(daily_sessions, [*keys, "_day"], gap)
        .filter(is_multi_event)
        .drop("_day")
    )


def _merge_adjacent_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_time")
    idle_time = elapsed_units(F.lag("last_time").over(window), "first_time")
    return (
        sessions.withColumn("_breaks", idle_time > to_micros(gap))
        .withColumn("_chain", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_chain")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
        .drop("_chain")
    )
