"""Decode and encode JSON records. Works on batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from txgate.functions.json_text import (
    CORRUPT_RECORD_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    is_json_object,
)

_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it,
    which would parse a message once per rule. It never inlines the output of a generator.
    """
    row = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(row)))


def with_parameters(df: DataFrame, **constants: Column) -> DataFrame:
    """Add constant columns whose values change between runs of the same plan.

    A plain literal is embedded in the generated code, so each new value requires recompilation
    and JIT warm-up. These constants are passed to the generated code as data instead.
    """
    return with_columns_evaluated_once(df, **constants)


def decode_json(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse a JSON column into the schema's fields and add an `is_object` flag.

    Never fails on bad input. A type mismatch nulls only that field; anything other than a
    well-formed object nulls every field. Only rows that the parser marks as corrupt are parsed
    a second time, to distinguish the two cases.
    """
    raw_json = F.col(json_col).cast("string")
    parse_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    record = F.col("_record")
    valid_record = F.when(
        record[CORRUPT_RECORD_COLUMN].isNull() | is_json_object(raw_json), record
    )
    parsed = df.withColumn(
        "_record", F.from_json(raw_json, parse_schema, CORRUPT_RECORD_OPTIONS)
    )
    fields = {name: record[name] for name in schema.names} | {
        "is_object": record.isNotNull()
    }
    return with_columns_evaluated_once(
        parsed.withColumn("_record", valid_record), **fields
    ).drop("_record")


def json_message(fields: Sequence[Column | str]) -> Column:
    """Serialize the fields to a compact JSON object in a `value` column, omitting nulls."""
    options = {
        "ignoreNullFields": "true",
        "timeZone": "UTC",
        "timestampFormat": _MICROSECOND_TIMESTAMP_FORMAT,
    }
    return F.to_json(F.struct(*fields), options).alias("value")
