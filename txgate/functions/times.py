"""UTC time arithmetic on microseconds since the epoch, and strict timestamp parsing."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from txgate.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"
_STRICT_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}[Tt]{_TIME_PATTERN}[Zz]\z"
_LENIENT_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN})[T ]({_TIME_PATTERN})(?:\.\d+)?(?:Z|({_UTC_OFFSET_PATTERN}))? *\z"


def to_micros(span: timedelta) -> int:
    return span // MICROSECOND


def interval(span: timedelta) -> str:
    """A duration in the notation that windows, watermarks and triggers take."""
    return f"{span // MILLISECOND} milliseconds"


def timestamp_literal(epoch_micros: int | None) -> Column:
    """A constant time; null for None."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def period_number(time: Column | str, size: timedelta) -> Column:
    """The number of the epoch-aligned period of the given size that holds the time."""
    return floor_div(F.unix_micros(time), to_micros(size))


def start_of_period(number: Column, size: timedelta) -> Column:
    return F.timestamp_micros(number.cast("long") * to_micros(size))


def floor_time(time: Column | str, size: timedelta) -> Column:
    """The start of the epoch-aligned period of the given size that holds the time."""
    return start_of_period(period_number(time, size), size)


def utc_date(time: Column | str) -> Column:
    """The time's date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def add_duration(time: Column | str, span: timedelta) -> Column:
    """The time plus a fixed span, unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(time) + to_micros(span))


def elapsed_units(
    start: Column | str, end: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Whole units from start to end, rounded down; negative when end is earlier."""
    difference = F.unix_micros(end) - F.unix_micros(start)
    return difference if unit == MICROSECOND else floor_div(difference, to_micros(unit))


def parse_utc(text: Column) -> Column:
    """The instant named by YYYY-MM-DDThh:mm:ssZ (T and Z in either case), else null."""
    return F.when(
        text.rlike(_STRICT_TIMESTAMP_PATTERN), F.upper(text).try_cast("timestamp")
    )


def normalise_utc(text: Column) -> Column:
    """Rewrite an unambiguous ISO-like time as YYYY-MM-DDThh:mm:ssZ; null for other text.

    Tolerates spaces at the ends, a space in place of T, a fraction (cut off), a numeric
    offset (applied) and a missing zone (taken as UTC).
    """
    offset = F.regexp_extract(text, _LENIENT_TIMESTAMP_PATTERN, 3)
    zone = F.when(offset == "", "Z").otherwise(offset)
    named = F.concat(
        F.regexp_replace(text, _LENIENT_TIMESTAMP_PATTERN, "$1T$2"), zone
    ).try_cast("timestamp")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_text = F.timestamp_add("SECOND", F.unix_seconds(named), epoch).cast("string")
    result = F.concat(F.replace(utc_text, F.lit(" "), F.lit("T")), F.lit("Z"))
    return F.when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), result)
