"""Top-N rows and most frequent values per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return each group's first `limit` rows by `order_by`, with their 1-based rank in `place`.

    Spark applies a rank limit in every task before the shuffle, so a large group shuffles at
    most `limit` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)


def frequency_sort_key(value: Column, count: Column) -> Column:
    """Build a (negated_count, value) struct that sorts by count descending, then by value."""
    return F.struct((-count).alias("negated_count"), value.alias("value"))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate rows of distinct values and their counts to the most frequent non-null value."""
    sort_key = F.when(
        F.col(value_col).isNotNull(),
        frequency_sort_key(F.col(value_col), F.col(count_col)),
    )
    return F.min(sort_key)["value"]
