"""Exponential smoothing without a sequential pass over the series."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txgate.operators.running import BLOCK, IS_HOME, replicate_to_overlapping_blocks

# A weight this small is negligible at double precision, even when applied to a 64-bit value.
_NEGLIGIBLE_WEIGHT = 1e-60


def with_exponential_smoothing(
    df: DataFrame, value_col: str, step_col: str, alpha: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add `smoothed`: the value at step 0, then alpha * value + (1 - alpha) * previous result.

    Each group needs one row for every step from 0. The recurrence unrolls to a cumulative sum
    of geometrically weighted values. The block size is the number of steps for a weight to become
    negligible, so each block depends only on the previous one.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, got {alpha}")
    decay = 1 - alpha
    lookback = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))

    decay_factor = F.pow(F.lit(decay), F.col(step_col) - F.col(BLOCK) * lookback)
    weight = F.when(F.col(step_col) == 0, 1.0).otherwise(alpha)
    running_window = Window.partitionBy(*by, BLOCK).orderBy(step_col)
    return (
        replicate_to_overlapping_blocks(
            df, F.col(step_col), reach=lookback, block_size=lookback
        )
        .withColumn(
            "smoothed",
            decay_factor
            * F.sum(weight * F.col(value_col) / decay_factor).over(running_window),
        )
        .filter(IS_HOME)
        .drop(BLOCK, IS_HOME)
    )
