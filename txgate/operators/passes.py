"""Evaluate a large table under many configurations without replicating its rows."""

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, Row


def union_over_batches(
    configs: DataFrame, batch_size: int, build_plan: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    """Union the results of `build_plan` over batches of at most `batch_size` rows of `configs`.

    `build_plan` embeds its batch in column expressions, so one pass over the data covers the
    whole batch. It is called at least once, with an empty list if `configs` is empty.
    """
    rows = configs.toLocalIterator()
    result = build_plan(list(islice(rows, batch_size)))
    while batch := list(islice(rows, batch_size)):
        result = result.unionByName(build_plan(batch))
    return result
