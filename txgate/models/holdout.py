"""Time-based train/test split for model evaluation."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.functions.times import (
    DAY,
    HOUR,
    WEEK,
    floor_time,
    period_number,
    add_duration,
    start_of_period,
)


class HoldoutSplit(NamedTuple):
    """Start of the history and start of the holdout week, in hours since the epoch."""

    first_hour: int
    cutoff_hour: int

    def is_training(self) -> Column:
        """Return whether a record was ingested before the holdout week."""
        return F.col("ingest_time") < start_of_period(F.lit(self.cutoff_hour), HOUR)


def hold_out_last_week(records: DataFrame) -> HoldoutSplit:
    """Hold out the seven UTC dates up to and including the latest ingest date."""
    cutoff = add_duration(floor_time(F.max("ingest_time"), DAY), DAY - WEEK)
    bounds = records.agg(
        period_number(F.min("ingest_time"), HOUR), period_number(cutoff, HOUR)
    )
    return HoldoutSplit(*(hour or 0 for hour in bounds.first()))
