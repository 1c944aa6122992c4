"""Transaction wire format, deduplication key and validation rules."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from txgate.functions.json_text import get_field_text
from txgate.functions.numbers import single_bit_mask
from txgate.functions.times import parse_utc
from txgate.operators import rules
from txgate.operators.dedup import first_per_key
from txgate.operators.records import (
    decode_json,
    json_message,
    with_columns_evaluated_once,
)
from txgate.operators.rules import Rule
from txgate.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS, read_log

# The JSON fields of an input message, and the validation fields added in the output topics.
PAYLOAD_FIELD_TYPES = {
    "user_id": StringType(),
    "amount": LongType(),
    "timestamp": StringType(),
    "source": StringType(),
}
VALIDATION_FIELD_TYPES = {"is_valid": BooleanType(), "error_reason": StringType()}

# Default limits, which a rule set can override.
MIN_AMOUNT = 1
MAX_AMOUNT = 10_000_000
SOURCES = ("mobile", "web", "pos")
ALLOWED_DELAY = timedelta(minutes=3)

FIELDS = ("user_id", "amount", "raw_timestamp", "source")
DEDUP_KEY = ("user_id", "raw_timestamp")
NO_SOURCE = "none"


@dataclass(frozen=True)
class ValidationConfig:
    """Settings for the five validation rules. Null disables a bound or allows any source.

    A setting can be a column, so it can vary per row.
    """

    min_amount: Column | int | None = MIN_AMOUNT
    max_amount: Column | int | None = MAX_AMOUNT
    sources: Column | Sequence[str] | None = SOURCES
    source_required: Column | bool = False

    def rules(self) -> list[Rule]:
        """Return the rules for the payload fields and `event_time`, in error code order."""
        missing_required = rules.require_fields(
            values=["amount"], texts=DEDUP_KEY
        ).condition
        missing_source = (
            F.lit(self.source_required)
            & rules.require_fields(texts=["source"]).condition
        )
        missing_event_time = F.col("event_time").isNull()
        return [
            Rule(rules.MISSING_MANDATORY_FIELD, missing_required | missing_source),
            Rule(rules.INVALID_TIMESTAMP_FORMAT, missing_event_time),
            rules.in_range("amount", self.min_amount, self.max_amount),
            rules.one_of("source", self.sources),
            # Despite its name, this error code marks a timestamp that is present but unparseable.
            Rule(
                rules.LATE_EVENT_EXPIRED,
                missing_event_time & F.col("raw_timestamp").isNotNull(),
            ),
        ]


DEFAULT_VALIDATION_CONFIG = ValidationConfig()


def mistyped_amount() -> Rule:
    """Flag decoded messages whose amount is present but is not a 64-bit integer."""
    raw_amount = get_field_text(F.col("payload").cast("string"), "amount")
    amount_not_decoded = F.col("amount").isNull() & F.col("is_object")
    # Unlike `&`, `when` keeps the second JSON parse from running on every message.
    return Rule(
        rules.INVALID_AMOUNT_TYPE, F.when(amount_not_decoded, raw_amount).isNotNull()
    )


def late_arrival(limit: timedelta = ALLOWED_DELAY) -> Rule:
    """Flag messages ingested more than `limit` after their event time."""
    return rules.max_delay("event_time", "ingest_time", limit, rules.LATE_ARRIVAL)


def future_dated(limit: timedelta = ALLOWED_DELAY) -> Rule:
    """Flag messages whose event time is more than `limit` after their ingest time."""
    return rules.max_delay("ingest_time", "event_time", limit, rules.FUTURE_TIMESTAMP)


def has_user() -> Column:
    """Return a filter for records whose `user_id` is neither null nor empty."""
    return F.col("user_id") != ""


def source_label() -> Column:
    """Return `source` for reporting, with nulls replaced by `NO_SOURCE`."""
    return F.coalesce("source", F.lit(NO_SOURCE)).alias("source")


def with_event_time(records: DataFrame) -> DataFrame:
    """Add `event_time`, parsed from `raw_timestamp`; null if missing or unparseable."""
    return with_columns_evaluated_once(
        records, event_time=parse_utc(F.col("raw_timestamp"))
    )


def decode_fields(messages: DataFrame, *, stored_verdict: bool = False) -> DataFrame:
    """Parse `payload`, adding its four fields and `is_object` as columns.

    With `stored_verdict`, also add the `stored_flag` and `stored_reason` of an output message.
    """
    field_types = (
        PAYLOAD_FIELD_TYPES | VALIDATION_FIELD_TYPES
        if stored_verdict
        else PAYLOAD_FIELD_TYPES
    )
    schema = StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )
    return decode_json(messages, "payload", schema).withColumnsRenamed(
        {
            "timestamp": "raw_timestamp",
            "is_valid": "stored_flag",
            "error_reason": "stored_reason",
        }
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse `payload`, adding its four fields, `is_object` and `event_time` as columns."""
    return with_event_time(decode_fields(messages))


def encode_message(extra: Sequence[str] = tuple(VALIDATION_FIELD_TYPES)) -> Column:
    """Serialize the payload fields, then the `extra` columns, into a JSON `value` column."""
    fields = [
        F.col(field).alias(json_key)
        for field, json_key in zip(FIELDS, PAYLOAD_FIELD_TYPES, strict=True)
    ]
    return json_message([*fields, *extra])


def encode(
    records: DataFrame, extra: Sequence[str] = tuple(VALIDATION_FIELD_TYPES)
) -> DataFrame:
    """Serialize records as keyless messages for publishing to a topic."""
    return records.select(encode_message(extra))


def check(
    records: DataFrame, config: ValidationConfig = DEFAULT_VALIDATION_CONFIG
) -> DataFrame:
    """Add `event_time` and the validation result to records with decoded payload fields."""
    return rules.validate(with_event_time(records), config.rules())


def deduplicate_by_arrival(records: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the log columns and payload fields of the first record to arrive per `DEDUP_KEY`."""
    projected = records.select(*ARRIVAL_ORDER, *FIELDS)
    return first_per_key(projected, DEDUP_KEY, ARRIVAL_ORDER, **aggregates)


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Deduplicate, then keep valid records. An invalid first occurrence suppresses a valid retry."""
    valid, _ = rules.split_by_validity(check(deduplicate_by_arrival(records)))
    return valid.select(*ARRIVAL_ORDER, *FIELDS, "event_time")


def read_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored input topic and decode its fields."""
    return decode_fields(read_log(spark, data_dir, "txn_messages"))


def read_output(spark: SparkSession, data_dir: str, destination: str) -> DataFrame:
    """Read the stored valid or dead-letter topic and decode its fields and validation result."""
    messages = read_log(spark, data_dir, f"{destination}_messages")
    return decode_fields(messages, stored_verdict=True)


def read_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read messages from the stored valid topic that pass revalidation, including duplicates."""
    valid, _ = rules.split_by_validity(check(read_output(spark, data_dir, rules.VALID)))
    return valid


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw archive. The archiver may write exact duplicates; see `deduplicate_archive`."""
    return read_log(spark, data_dir, "txn_archive")


def deduplicate_archive(archived: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each record's partition, offset and given columns, dropping archiver duplicates.

    This requires a shuffle, so filter first and select derived values rather than raw fields.
    """
    return archived.select(*POSITION_COLUMNS, *columns).distinct()


def count_distinct_records(archived: DataFrame, *group_by: Column | str) -> DataFrame:
    """Return the `count` of archived records per group, excluding archiver duplicates.

    Each record sets one bit in a bitmap covering 64 consecutive offsets, so a large group
    shrinks by up to a factor of 64 before the shuffle.
    """
    group_columns = archived.select(*group_by).columns
    return (
        archived.groupBy(*group_by, "partition_id", F.shiftright("log_offset", 6))
        .agg(F.bit_or(single_bit_mask(F.col("log_offset"))).alias("_seen"))
        .groupBy(*group_columns)
        .agg(F.sum(F.bit_count("_seen")).alias("count"))
    )


def read_accepted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated, valid transactions from the archive."""
    return get_accepted_records(read_archive(spark, data_dir))
