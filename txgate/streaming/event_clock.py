"""Shifted event time for watermarked operators.

Spark's watermark starts at the Unix epoch and would drop timestamps at or before it, such as the
zero date of an unset clock, even in the first batch. These operators therefore use a copy of the
event time that is shifted forward far enough for year 1 to fall after 1970.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.functions.times import interval, add_duration

SHIFTED_TIME_COLUMN = "_clock"
_TIME_SHIFT = timedelta(days=720_000)


def with_shifted_time(df: DataFrame) -> DataFrame:
    """Add a shifted copy of `event_time`."""
    return df.withColumn(SHIFTED_TIME_COLUMN, add_duration("event_time", _TIME_SHIFT))


def with_shifted_watermark(df: DataFrame, delay: timedelta) -> DataFrame:
    """Add a shifted copy of `event_time` and set a watermark on it."""
    return with_shifted_time(df).withWatermark(SHIFTED_TIME_COLUMN, interval(delay))


def unshift_time(shifted_time: Column | str) -> Column:
    """Convert a shifted timestamp back to the original event time."""
    return add_duration(shifted_time, -_TIME_SHIFT)


def window(size: timedelta, slide: timedelta | None = None) -> Column:
    """Return windows over shifted time that are epoch-aligned in the original event time."""
    slide = slide or size
    return F.window(
        SHIFTED_TIME_COLUMN,
        interval(size),
        interval(slide),
        interval(_TIME_SHIFT % slide),
    )


def window_bounds() -> list[Column]:
    """Return the unshifted bounds of the `window` column as `window_start` and `window_end`."""
    return [
        unshift_time(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
