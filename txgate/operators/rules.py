"""Row-level validation rules and routing. Works on batch and streaming DataFrames."""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txgate.functions.times import elapsed_units, to_micros

# Error codes and their separator, as consumers of the dead-letter topic expect them.
MISSING_MANDATORY_FIELD = "MISSING_MANDATORY_FIELD"
INVALID_TIMESTAMP_FORMAT = "INVALID_TIMESTAMP_FORMAT"
AMOUNT_OUT_OF_RANGE = "AMOUNT_OUT_OF_RANGE"
INVALID_SOURCE = "INVALID_SOURCE"
LATE_EVENT_EXPIRED = "LATE_EVENT_EXPIRED"
INVALID_AMOUNT_TYPE = "INVALID_AMOUNT_TYPE"
LATE_ARRIVAL = "LATE_ARRIVAL"
FUTURE_TIMESTAMP = "FUTURE_TIMESTAMP"
DUPLICATE_EVENT = "DUPLICATE_EVENT"
SEPARATOR = " | "

VALID = "valid"
DEAD_LETTER = "dlq"


@dataclass(frozen=True, eq=False)
class Rule:
    """An error code and its failure condition. A null condition counts as a pass."""

    code: str
    condition: Column

    @property
    def fired(self) -> Column:
        """The failure condition, with null coalesced to false."""
        return F.coalesce(self.condition, F.lit(False))


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions) if conditions else F.lit(False)


def require_fields(
    values: Sequence[str] = (),
    texts: Sequence[str] = (),
    code: str = MISSING_MANDATORY_FIELD,
) -> Rule:
    """Require `values` columns to be non-null, and `texts` columns to be non-null and non-empty."""
    null_checks = [F.col(name).isNull() for name in (*values, *texts)]
    return Rule(code, _any_of(null_checks + [F.col(name) == "" for name in texts]))


def in_range(
    column: str,
    low: Column | float | None,
    high: Column | float | None,
    code: str = AMOUNT_OUT_OF_RANGE,
) -> Rule:
    """Require values to be within the inclusive bounds. A null bound leaves that side unbounded."""
    value = F.col(column)
    return Rule(code, (value < F.lit(low)) | (value > F.lit(high)))


def one_of(
    column: str, allowed: Column | Sequence[str] | None, code: str = INVALID_SOURCE
) -> Rule:
    """Require non-null values to be in `allowed`, which must not contain nulls.

    If `allowed` itself is null, every value passes.
    """
    value = F.col(column)
    if allowed is None:
        return Rule(code, F.lit(False))
    if isinstance(allowed, Column):
        return Rule(code, ~F.array_contains(allowed, value))
    return Rule(code, value.isNotNull() & ~value.isin(list(allowed)))


def max_delay(start_col: str, end_col: str, limit: timedelta, code: str) -> Rule:
    """Require the timestamp in `end_col` to be at most `limit` after the one in `start_col`."""
    return Rule(code, elapsed_units(start_col, end_col) > to_micros(limit))


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes every rule. The result is never null."""
    return ~_any_of([rule.fired for rule in rules])


def error_reason(rules: Sequence[Rule]) -> Column:
    """Concatenate the error codes of failed rules in rule order; null if all rules pass."""
    codes = (F.when(rule.condition, rule.code) for rule in rules)
    return F.when(~passes_all(rules), F.concat_ws(SEPARATOR, *codes))


def append_error_reason(rule: Rule) -> Column:
    """Return `error_reason` with the rule's error code appended for rows that fail it."""
    appended = F.concat_ws(SEPARATOR, "error_reason", F.lit(rule.code))
    return F.when(rule.condition, appended).otherwise(F.col("error_reason"))


def split_reason(reason: Column | str) -> Column:
    """Split an error reason into an array of codes. A null reason gives an empty array."""
    return F.coalesce(F.split(reason, re.escape(SEPARATOR)), F.array())


def validate(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `is_valid`, `error_reason` and `validation_errors`. Every rule is evaluated."""
    validated = df.withColumns(
        {"is_valid": passes_all(rules), "error_reason": error_reason(rules)}
    )
    return validated.withColumn("validation_errors", split_reason("error_reason"))


def destination(is_valid: Column | None = None) -> Column:
    """Build the `destination` column from `is_valid`, which defaults to the column of that name."""
    condition = F.col("is_valid") if is_valid is None else is_valid
    return F.when(condition, VALID).otherwise(DEAD_LETTER).alias("destination")


def filter_by_destination(df: DataFrame, name: str) -> DataFrame:
    """Return the rows whose `destination` equals `name`."""
    return df.filter(F.col("destination") == name)


def count_routed_to(name: str) -> Column:
    """Count the rows whose `destination` equals `name`."""
    return F.count_if(F.col("destination") == name)


def split_by_validity(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into (valid, rejected). Each row appears in exactly one output."""
    return validated.filter(F.col("is_valid")), validated.filter(~F.col("is_valid"))
