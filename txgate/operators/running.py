"""Cumulative and trailing aggregates that never sort a whole series in one task.

A series is split into blocks that are processed in parallel. Cumulative aggregates combine each
block with a one-row summary of prior blocks; trailing aggregates use overlapping blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txgate.functions.numbers import floor_div
from txgate.sources.workspace import Stage, materialize

BLOCK = "_block"
IS_HOME = "_is_home"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An input column, its aggregate function, and a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def assign_range_blocks(
    df: DataFrame, order_by: Sequence[Column | str], stage: Stage = materialize
) -> DataFrame:
    """Range-partition the rows and record each row's partition ID in `BLOCK`.

    Range boundaries are sampled, so the result must be materialized to be stable across reads.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())
    )


def with_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    order_by: Sequence[Column | str],
    *,
    by: Sequence[str] = (),
    block: Column | None = None,
    include_self: bool = True,
    stage: Stage = materialize,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add one cumulative column per aggregate, computed within each `by` group.

    `block` must be non-decreasing along `order_by` and have a bounded row count per value, e.g.
    the day for a per-minute series. The input is then read twice, so it should be cheap to compute
    or have a materialized copy in `stored`. Without `block`, `assign_range_blocks` is applied
    unless blocks are already assigned. That costs a shuffle and a copy materialized by `stage`,
    but handles any skew. The `by` columns must not contain nulls.
    """
    if block is None:
        stored = (
            df
            if BLOCK in df.columns
            else assign_range_blocks(df, [*by, *order_by], stage)
        )
        blocks_df = stored.repartitionById(len(stored.inputFiles()) or 1, BLOCK)
        # Safe to broadcast: only a range's first group can start earlier, so at most one row each.
        prior_df = F.broadcast(_aggregate_prior_blocks(stored, aggregates, by))
    else:
        blocks_df = df.withColumn(BLOCK, block)
        prior_df = _aggregate_prior_blocks(
            (df if stored is None else stored).withColumn(BLOCK, block), aggregates, by
        )

    running_window = (
        Window.partitionBy(*by, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if include_self else -1)
    )
    block_aggs = {
        name: agg.aggregate(agg.value).over(running_window)
        for name, agg in aggregates.items()
    }
    combined_aggs = {
        name: agg.combine(F.col(name), F.col("_carry")[name])
        for name, agg in aggregates.items()
    }
    return (
        blocks_df.withColumns(block_aggs)
        .join(prior_df, [*by, BLOCK], "left")
        .withColumns(combined_aggs)
        .select(*df.drop(BLOCK).columns, *aggregates)
    )


def _aggregate_prior_blocks(
    blocks_df: DataFrame, aggregates: Mapping[str, RunningAggregate], by: Sequence[str]
) -> DataFrame:
    """Aggregate all preceding blocks for each block except the first in its group.

    The window spans a whole group, but processes only one row per block.
    """
    prior_window = (
        Window.partitionBy(*by)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggs = (
        agg.aggregate(name).over(prior_window).alias(name)
        for name, agg in aggregates.items()
    )
    has_prior_block = F.count("*").over(prior_window) > 0
    return (
        blocks_df.groupBy(*by, BLOCK)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            *by, BLOCK, F.when(has_prior_block, F.struct(*prior_aggs)).alias("_carry")
        )
        .filter(F.col("_carry").isNotNull())
    )


def replicate_to_overlapping_blocks(
    df: DataFrame, position: Column, reach: int, block_size: int
) -> DataFrame:
    """Assign each row to its own block and copy it to later blocks that start within `reach`."""
    home_block = floor_div(position, block_size)
    blocks = F.sequence(home_block, floor_div(position + reach, block_size))
    return df.withColumn(BLOCK, F.explode(blocks)).withColumn(
        IS_HOME, F.col(BLOCK) == home_block
    )


def trailing_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    position: Column,
    frame: tuple[int, int],
    *,
    block_size: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum exact numeric values over a range `frame` relative to each row's integer position.

    The frame is trailing and inclusive at both ends, e.g. (-60, -1). Each sum is the difference of
    two cumulative sums, so the cost does not depend on the width of the frame.
    """
    frame_start, frame_end = frame
    block_window = Window.partitionBy(*by, BLOCK).orderBy("_position")

    def sum_up_to(value: Column, offset: int) -> Column:
        cumulative = F.sum(value).over(
            block_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return F.coalesce(cumulative, F.lit(0))

    sums = {
        name: sum_up_to(value, frame_end) - sum_up_to(value, frame_start - 1)
        for name, value in values.items()
    }
    return (
        replicate_to_overlapping_blocks(
            df.withColumn("_position", position),
            F.col("_position"),
            -frame_start,
            block_size,
        )
        .withColumns(sums)
        .filter(IS_HOME)
        .select(*df.columns, *values)
    )
