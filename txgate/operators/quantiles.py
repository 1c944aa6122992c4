"""Exact percentiles of large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txgate.functions.numbers import floor_div

_BLOCK_BITS = 16


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per group from one count per distinct integer value.

    Cumulative counts over coarse value blocks locate the block containing each target rank, and
    only those blocks, of at most 65,536 values each, are sorted. The histogram is read twice,
    and its `keys` columns must not be null.
    """

    def nearest_rank(percentile: int) -> Column:
        return floor_div(F.col("_total") * percentile + 99, 100)

    with_blocks = histogram.withColumn("_block", F.shiftright(value_col, _BLOCK_BITS))
    group_window = Window.partitionBy(*keys)
    offset, size = F.col("_before"), F.col("_size")
    target_ranks = F.array(
        *(nearest_rank(percentile) for percentile in percentiles.values())
    )
    target_blocks = (
        with_blocks.groupBy(*keys, "_block")
        .agg(F.sum(count_col).alias("_size"))
        .withColumn("_total", F.sum(size).over(group_window))
        .withColumn("_before", F.sum(size).over(group_window.orderBy("_block")) - size)
        .filter(
            F.exists(target_ranks, lambda rank: rank.between(offset + 1, offset + size))
        )
    )
    running_count = offset + F.sum(count_col).over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    )
    aggregates = [
        F.min(
            F.when(F.col("_reached") >= nearest_rank(percentile), F.col(value_col))
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        with_blocks.join(target_blocks, [*keys, "_block"])
        .withColumn("_reached", running_count)
        .groupBy(*keys)
        .agg(*aggregates)
    )
