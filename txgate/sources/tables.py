"""Schemas and readers for the stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.functions.times import utc_date

POSITION_COLUMNS = ("partition_id", "log_offset")
ARRIVAL_ORDER = ("ingest_time", *POSITION_COLUMNS)

LOG_SCHEMA = "partition_id BIGINT, log_offset BIGINT, ingest_time TIMESTAMP"
MESSAGE_SCHEMA = f"{LOG_SCHEMA}, payload BINARY"
FIELDS_SCHEMA = "user_id STRING, amount BIGINT, raw_timestamp STRING, source STRING"

SCHEMAS = {
    "txn_messages": MESSAGE_SCHEMA,
    "valid_messages": MESSAGE_SCHEMA,
    "dlq_messages": MESSAGE_SCHEMA,
    "txn_archive": f"{LOG_SCHEMA}, {FIELDS_SCHEMA}",
    "window_snapshots": (
        "run_id BIGINT, batch_id BIGINT, emitted_at TIMESTAMP, window_start TIMESTAMP, "
        "window_end TIMESTAMP, transaction_count BIGINT, total_amount BIGINT"
    ),
    "offset_commits": (
        "partition_id BIGINT, query_name STRING, batch_id BIGINT, next_offset BIGINT, "
        "committed_at TIMESTAMP"
    ),
    "rule_sets": (
        "rule_set_id BIGINT, title STRING, effective_from TIMESTAMP, min_amount BIGINT, "
        "max_amount BIGINT, allowed_sources ARRAY<STRING>, source_required BOOLEAN"
    ),
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE",
}


def ingest_date() -> Column:
    return utc_date("ingest_time").alias("ingest_date")


def first_and_last_seen() -> list[Column]:
    """Return aggregate expressions for the earliest and latest ingest time in a group."""
    return [
        F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"),
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log(
    spark: SparkSession, data_dir: str, name: str, min_splits_per_core: float = 0.5
) -> DataFrame:
    """Read a table of log records for parsing or validation.

    That work costs far more than a shuffle, so a table with too few input splits to use the
    available cores is repartitioned first. A large table is never shuffled.
    """
    df = read_table(spark, data_dir, name)
    return _repartition_log(df, df.rdd.getNumPartitions(), min_splits_per_core)


def stream_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the same rows as `read_log`."""
    # The braces make a glob, which unlike a plain path can match a file as well as a folder.
    stream = spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
    return _repartition_log(
        stream, read_table(spark, data_dir, name).rdd.getNumPartitions(), 0.5
    )


def _repartition_log(
    df: DataFrame, num_splits: int, min_splits_per_core: float
) -> DataFrame:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_splits >= min_splits_per_core * num_cores:
        return df
    return df.repartition(max(num_cores, num_splits), *POSITION_COLUMNS)
