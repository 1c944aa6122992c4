"""Deduplication by key that stays parallel under heavy key skew."""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txgate.functions.times import interval

_SALT_BUCKETS = 16_384


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by `order_by`, plus any aggregates over all its rows.

    Null keys compare equal and nulls sort first. Partial aggregation reduces every key to one
    row per task before the shuffle. Grouping by a hash of the key first lets the underlying
    sort compare integers instead of strings with long common prefixes.
    """
    columns = [name for name in df.columns if name not in aggregates]
    value_cols = [name for name in columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(F.xxhash64(*keys), *keys).agg(
        F.min(F.struct(*order_by, *value_cols)).alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    output_cols = [name if name in keys else f"_first.{name}" for name in columns]
    return grouped.select(*output_cols, *aggregates)


def flag_repeats(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep every row and add `is_repeat`, false only for each key's first row by `order_by`.

    A key's rows are first ranked within salt buckets. Only the first row of each bucket is then
    shuffled to a single task, while the known duplicates stay spread across their buckets.
    """

    def is_duplicate_in(bucket: Column) -> Column:
        window = Window.partitionBy(F.xxhash64(*keys, bucket), *keys, bucket).orderBy(
            *order_by
        )
        return F.row_number().over(window) > 1

    salt = F.pmod(F.xxhash64(*order_by), F.lit(_SALT_BUCKETS))
    is_bucket_duplicate = F.col("_lost_heat")
    return (
        df.withColumn("_lost_heat", is_duplicate_in(salt))
        .withColumn(
            "is_repeat",
            is_duplicate_in(F.when(is_bucket_duplicate, salt)) | is_bucket_duplicate,
        )
        .drop("_lost_heat")
    )


def drop_duplicates_within_watermark(
    stream: DataFrame, keys: Sequence[str], time_col: str, delay: timedelta
) -> DataFrame:
    """Watermark a stream and drop late rows and duplicate keys using Spark's state store.

    Further stateful operators can follow in the same query. Which duplicate is kept within a
    micro-batch is arbitrary, and dropped rows are not recorded; if either matters, use
    `txgate.streaming.gate`.
    """
    watermarked = _deduplicate_within_batches(stream, list(keys)).withWatermark(
        time_col, interval(delay)
    )
    return watermarked.dropDuplicatesWithinWatermark(list(keys))


def _deduplicate_within_batches(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, since the state store has no map-side combine."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate, stream.schema)
