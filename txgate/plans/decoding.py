"""Individual pipeline steps, each run as a batch job over a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.json_text import describe_non_long_field
from txgate.operators import rules
from txgate.sources.tables import POSITION_COLUMNS
from txgate.sources.workspace import new_folder, write_table
from txgate.transactions import FIELDS, deduplicate_archive, read_archive, read_input


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode input messages into typed columns. Malformed payloads yield nulls, not errors."""
    decoded_df = transactions.with_event_time(read_input(spark, data_dir))
    return decoded_df.select(*POSITION_COLUMNS, "ingest_time", *FIELDS, "event_time")


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived record's raw timestamp and UTC event time (null if unparseable)."""
    return transactions.with_event_time(
        deduplicate_archive(read_archive(spark, data_dir), "raw_timestamp")
    )


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived record's error codes, validity flag and concatenated error reason."""
    validated_df = transactions.check(read_archive(spark, data_dir))
    error_codes = rules.split_reason("error_reason").alias("validation_errors")
    validation_cols = ("is_valid", "error_reason")
    return deduplicate_archive(validated_df, *validation_cols).select(
        *POSITION_COLUMNS, error_codes, *validation_cols
    )


def dedup_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first archived record per dedup key, with the number of copies."""
    records_df = deduplicate_archive(
        read_archive(spark, data_dir), "ingest_time", *FIELDS
    )
    first_arrivals_df = transactions.deduplicate_by_arrival(
        records_df, copies=F.count("*")
    )
    return first_arrivals_df.select(*records_df.columns, "copies")


def check_amount_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input messages whose amount is present but of the wrong type, with the type found."""
    type_rule = transactions.mistyped_amount()
    mistyped_df = transactions.check(
        read_input(spark, data_dir).filter(type_rule.condition)
    )
    return mistyped_df.select(
        *POSITION_COLUMNS,
        "user_id",
        describe_non_long_field(F.col("payload").cast("string"), "amount").alias(
            "found_type"
        ),
        F.concat_ws(rules.SEPARATOR, "error_reason", F.lit(type_rule.code)).alias(
            "error_reason"
        ),
    )


def as_input_messages(archive_df: DataFrame) -> DataFrame:
    """Serialize each archived record to a `value` column in the producer's message format."""
    return transactions.encode(deduplicate_archive(archive_df, *FIELDS), extra=())


def publish_archive_as_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the archive as input messages for replay and return the written messages."""
    messages_df = as_input_messages(read_archive(spark, data_dir))
    return write_table(messages_df, output or new_folder(spark, "archive"), "messages")
