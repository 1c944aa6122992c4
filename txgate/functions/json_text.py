"""Column expressions for inspecting raw JSON where parsing with a fixed schema is not enough."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_COLUMN = "_parse_fault"
CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}


def is_json_object(text: Column) -> Column:
    """Check whether the text is a well-formed JSON object, regardless of its fields. Never null."""
    parsed = F.from_json(
        text, f"{CORRUPT_RECORD_COLUMN} STRING", CORRUPT_RECORD_OPTIONS
    )
    return parsed.eqNullSafe(
        F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    )


def json_type(variant: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_prefix = F.substring(F.schema_of_variant(variant), 1, 4)
    type_names = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    lookup = F.create_map(
        *(F.lit(item) for pair in type_names.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup, type_prefix), F.lit("number"))


def get_field_types(text: Column) -> Column:
    """Return distinct (key, value) pairs of top-level field name and JSON type; null for non-objects."""
    fields = F.from_json(text, "MAP<STRING, VARIANT>")
    field_types = F.transform_values(fields, lambda _, value: json_type(value))
    return F.array_distinct(F.map_entries(field_types))


def get_field_text(text: Column, field: str) -> Column:
    """Extract a top-level field of any type as a string; null if it is missing or JSON null."""
    return F.from_json(text, f"`{field}` STRING")[field]


def describe_non_long_field(text: Column, field: str) -> Column:
    """Return the type of a field that is present but did not decode as a 64-bit integer."""
    value = get_field_text(text, field)
    is_string = (
        F.schema_of_variant(F.from_json(text, f"`{field}` VARIANT")[field]) == "STRING"
    )
    return (
        F.when(is_string, "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.rlike(r"\A-?\d+\z"), "big_integer")
        .otherwise("decimal")
    )
