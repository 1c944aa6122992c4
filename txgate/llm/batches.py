"""Helpers for processing text in size-bounded slices of Arrow record batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**19


def slice_batch(batch: pa.RecordBatch, row_sizes: pa.Array) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of at most `SLICE_BYTES` plus one row."""
    row_sizes = row_sizes.to_numpy().astype(np.int64)
    _, starts, lengths = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES,
        return_index=True,
        return_counts=True,
    )
    for start, length in zip(starts, lengths):
        yield batch.slice(start, length)


def map_columns_in_arrow(
    df: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterable],
    output_ddl: str,
) -> DataFrame:
    """Replace `input_cols` with the columns in the `output_ddl` schema, passing the rest through.

    `func` takes one Arrow array per input column and returns one array or sequence per output
    column. The first input must be a string or list column without nulls; the lengths of its
    values determine the slice boundaries.
    """
    output_fields = StructType.fromDDL(output_ddl)
    schema = StructType([*df.drop(*input_cols).schema, *output_fields])
    output_types = to_arrow_schema(output_fields).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_col = batch[input_cols[0]]
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(first_col.type)
                else pc.binary_length
            )
            for chunk in slice_batch(batch, length_fn(first_col)):
                results = func(*(chunk[name] for name in input_cols))
                columns = [
                    pa.array(result, dtype)
                    for result, dtype in zip(results, output_types)
                ]
                yield pa.record_batch(
                    [*chunk.drop_columns(input_cols).columns, *columns], schema.names
                )

    return df.mapInArrow(map_batches, schema)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def build_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build a ListArray by splitting flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
