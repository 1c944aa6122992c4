"""Range checks derived from the data by iterative sigma clipping of log amounts."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from txgate.sources.workspace import materialize
from txgate.transactions import (
    MAX_AMOUNT,
    MIN_AMOUNT,
    NO_SOURCE,
    SOURCES,
    read_accepted_history,
    source_label,
)

# Prevents floating-point rounding from excluding a value that lies exactly on a bound.
_TOLERANCE = 1e-12


@dataclass
class _ClippingState:
    """Sigma-clipping state for one source. The range of retained amounts never widens."""

    source: str
    smallest: int = MIN_AMOUNT
    largest: int = MAX_AMOUNT
    transactions: int = 0
    kept: int = 0
    trims: int = 0
    low: float = math.nan
    high: float = math.nan

    @property
    def centre(self) -> float:
        """Midpoint used to centre log amounts, which avoids precision loss in the variance."""
        return (math.log(self.smallest) + math.log(self.largest)) / 2

    def measure(self, moments: Row, deviations: float) -> None:
        """Update the bounds from the moments of the retained amounts."""
        mean = self.centre + moments.mean
        margin = deviations * math.sqrt(max(moments.mean_square - moments.mean**2, 0))
        self.smallest, self.largest, self.kept = (
            moments.smallest,
            moments.largest,
            moments.kept,
        )
        self.transactions = self.transactions or self.kept
        self.low, self.high = math.exp(mean - margin), math.exp(mean + margin)
        if self.smallest == self.largest:
            self.low = self.high = float(self.smallest)

    def trim(self) -> bool:
        """Narrow the retained range to the bounds and return whether it changed."""
        min_amount = max(self.smallest, math.ceil(self.low * (1 - _TOLERANCE)))
        max_amount = min(self.largest, math.floor(self.high * (1 + _TOLERANCE)))
        changed = (min_amount, max_amount) != (self.smallest, self.largest)
        self.smallest, self.largest, self.trims = (
            min_amount,
            max_amount,
            self.trims + changed,
        )
        return changed

    def as_struct(self) -> Column:
        return F.struct(
            F.lit(self.source).alias("source"),
            F.lit(self.transactions).cast("long").alias("transactions"),
            F.lit(self.kept).cast("long").alias("kept"),
            F.lit(self.trims).alias("rounds"),
            F.lit(self.low).alias("low_amount"),
            F.lit(self.high).alias("high_amount"),
        )


def _compute_moments(histogram: DataFrame, states: list[_ClippingState]) -> list[Row]:
    """Return one row of log-amount moments per source with amounts in its retained range."""

    def lookup_by_source(attr: str) -> Column:
        pairs = (
            F.lit(item)
            for state in states
            for item in (state.source, getattr(state, attr))
        )
        return F.try_element_at(F.create_map(*pairs), "source")

    amount, weight = F.col("amount"), F.col("count")
    centred_log = F.log(amount) - lookup_by_source("centre")
    return (
        histogram.filter(
            amount.between(lookup_by_source("smallest"), lookup_by_source("largest"))
        )
        .groupBy("source")
        .agg(
            F.sum(weight).alias("kept"),
            F.min(amount).alias("smallest"),
            F.max(amount).alias("largest"),
            (F.sum(weight * centred_log) / F.sum(weight)).alias("mean"),
            (F.sum(weight * centred_log * centred_log) / F.sum(weight)).alias(
                "mean_square"
            ),
        )
        .collect()
    )


def fit_amount_bounds(
    spark: SparkSession, data_dir: str, deviations: float = 3.0, max_trims: int = 10
) -> DataFrame:
    """Fit the range of typical amounts for each source by iteratively removing outliers.

    The archive is read once. Each iteration scans only a histogram of amounts and collects at
    most one row for each of the four sources.
    """
    history = read_accepted_history(spark, data_dir)
    histogram = materialize(history.groupBy(source_label(), "amount").count())
    states = {source: _ClippingState(source) for source in (*SOURCES, NO_SOURCE)}
    unconverged = list(states.values())
    while unconverged:
        source_moments = _compute_moments(histogram, unconverged)
        unconverged = []
        for moments in source_moments:
            state = states[moments.source]
            state.measure(moments, deviations)
            if state.trims < max_trims and state.trim():
                unconverged.append(state)
    results = F.array(*(state.as_struct() for state in states.values()))
    return spark.tvf.inline(results).filter(F.col("transactions") > 0)
