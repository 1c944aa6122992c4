"""Batch jobs that validate records and route them to valid and dead-letter outputs.

Each job writes the `routed` table under `output`, which defaults to a new directory in the shared
workspace. The table is partitioned by destination, so all outputs are written in a single pass.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.numbers import sum_if
from txgate.functions.times import DAY, HOUR, floor_time, add_duration
from txgate.operators import rules, windows
from txgate.operators.dedup import flag_repeats
from txgate.operators.joins import join_summary
from txgate.operators.rules import DEAD_LETTER, VALID, Rule, count_routed_to
from txgate.session import run_concurrently
from txgate.sources.json_lines import read_dated_lines
from txgate.sources.tables import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    ingest_date,
    read_log,
    read_table,
)
from txgate.sources.workspace import materialize, new_folder, write_table
from txgate.transactions import (
    FIELDS,
    DEDUP_KEY,
    MAX_AMOUNT,
    MIN_AMOUNT,
    DEFAULT_VALIDATION_CONFIG,
    count_distinct_records,
    read_archive,
)

ROUTED = "routed"
EVENT_TYPES = ("click", "view", "purchase", "signup")

# Destinations in addition to the valid and dead-letter outputs.
QUARANTINE = "quarantine"
PUBLISHED = "published"
HELD = "held"

# Broadcast limit for timestamp hashes. At 8 bytes each, this many fit in executor memory.
MAX_BROADCAST_STAMPS = 2_000_000

_STORED_COLUMNS = (*ARRIVAL_ORDER, *FIELDS, "event_time", "error_reason")


def _deduplicate_and_validate(df: DataFrame) -> DataFrame:
    return transactions.check(transactions.deduplicate_by_arrival(df)).select(
        *_STORED_COLUMNS, "is_valid"
    )


def _sum_valid_amount() -> Column:
    return sum_if(F.col("destination") == VALID, "amount").alias("valid_amount")


def route_and_report(messages: DataFrame, output: str) -> DataFrame:
    """Write valid and dead-letter JSON messages, then write and return the `report` table."""
    validated_df = _deduplicate_and_validate(transactions.decode_fields(messages))
    # Store event time and amount with each message so the report does not have to reparse it.
    routed_df = validated_df.select(
        transactions.encode_message(), "event_time", "amount", rules.destination()
    )
    valid_df = rules.filter_by_destination(
        write_table(routed_df, output, ROUTED, "destination"), VALID
    )
    totals_df = materialize(windows.window_totals(valid_df))
    return write_table(windows.with_running_total(totals_df), output, "report")


def batch_route_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess the stored input topic, including late data, and return per-minute totals."""
    messages_df = read_log(spark, data_dir, "txn_messages")
    return route_and_report(messages_df, output or new_folder(spark, "reprocessed"))


def route_records(
    df: DataFrame, validation_rules: Sequence[Rule], output: str
) -> DataFrame:
    """Validate records of any schema and write each to the valid or dead-letter output."""
    validated_df = rules.validate(df, validation_rules)
    routed_df = validated_df.select(*df.columns, "error_reason", rules.destination())
    return write_table(routed_df, output, ROUTED, "destination")


def route_other_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate and route site events using the same rule types as transactions."""
    validation_rules = [
        rules.require_fields(values=["user_id", "ts", "value"]),
        rules.in_range("value", MIN_AMOUNT, MAX_AMOUNT),
        rules.one_of("event_type", EVENT_TYPES),
    ]
    events_df = read_table(spark, data_dir, "events")
    routed_df = route_records(
        events_df, validation_rules, output or new_folder(spark, "events")
    )
    return routed_df.select("event_id", "destination", "error_reason")


def batch_duplicates_to_dead_letter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reprocess the stored input topic, dead-lettering duplicates instead of dropping them."""
    records_df = transactions.read_input(spark, data_dir).select(
        *ARRIVAL_ORDER, *FIELDS
    )
    flagged_df = transactions.with_event_time(
        flag_repeats(records_df, DEDUP_KEY, ARRIVAL_ORDER)
    )
    validation_rules = [
        *DEFAULT_VALIDATION_CONFIG.rules(),
        Rule(rules.DUPLICATE_EVENT, F.col("is_repeat")),
    ]
    routed_df = route_records(
        flagged_df, validation_rules, output or new_folder(spark, "reprocessed")
    )
    return routed_df.select(*POSITION_COLUMNS, "destination", "error_reason")


def ingest_lines(lines_df: DataFrame, output: str) -> DataFrame:
    """Route lines to the valid, dead-letter and quarantine outputs and return totals per date.

    `lines_df` must contain `ingest_date`, `file_name` and `payload`. Lines that are not JSON
    objects are quarantined unchanged.
    """
    is_json_object = F.col("is_object")
    routed_df = transactions.check(transactions.decode_fields(lines_df)).select(
        "ingest_date",
        "file_name",
        *FIELDS,
        F.when(is_json_object, F.col("error_reason")).alias("error_reason"),
        F.when(~is_json_object, F.col("payload")).alias("corrupt_line"),
        F.when(is_json_object, rules.destination())
        .otherwise(QUARANTINE)
        .alias("destination"),
    )
    return (
        write_table(routed_df, output, ROUTED, "destination")
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("line_count"),
            count_routed_to(QUARANTINE).alias("corrupt_lines"),
            count_routed_to(VALID).alias("valid_rows"),
            count_routed_to(DEAD_LETTER).alias("rejected_rows"),
            _sum_valid_amount(),
        )
    )


def ingest_json_folder(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Ingest transactions from date-partitioned JSON Lines files instead of a topic."""
    return ingest_lines(
        read_dated_lines(spark, path), output or new_folder(spark, "ingested")
    )


def backfill(archive_df: DataFrame, output: str) -> None:
    """Route the full archive, partitioning the output by destination and ingest date."""
    routed_df = _deduplicate_and_validate(archive_df).select(
        *_STORED_COLUMNS, rules.destination(), ingest_date()
    )
    # Rebalance to avoid small files and split skewed date partitions.
    partition_cols = ("destination", "ingest_date")
    write_table(
        routed_df.hint("rebalance", *partition_cols), output, ROUTED, *partition_cols
    )


def backfill_date(archive_df: DataFrame, output: str, target_date: date) -> None:
    """Overwrite one date's backfill partitions, reading earlier dates only for dedup keys."""
    day_start = F.lit(datetime.combine(target_date, time(), timezone.utc))
    ingest_time = F.col("ingest_time")
    day_df = archive_df.filter(
        (ingest_time >= day_start) & (ingest_time < add_duration(day_start, DAY))
    )
    candidates_df = materialize(_deduplicate_and_validate(day_df))
    seen_keys_df = _prefilter_dedup_keys(
        archive_df.filter(ingest_time < day_start), candidates_df
    )
    deduped_df = candidates_df.join(
        seen_keys_df, F.struct(*DEDUP_KEY) == F.col("identity"), "left_anti"
    )
    valid_df, rejected_df = rules.split_by_validity(deduped_df)

    def overwrite_partition(df: DataFrame, destination: str) -> None:
        destination_path = f"{output}/{ROUTED}/destination={destination}"
        write_table(
            df.select(*_STORED_COLUMNS), destination_path, f"ingest_date={target_date}"
        )

    spark = archive_df.sparkSession
    run_concurrently(
        spark,
        lambda: overwrite_partition(valid_df, VALID),
        lambda: overwrite_partition(rejected_df, DEAD_LETTER),
    )


def _prefilter_dedup_keys(history_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the distinct dedup keys in `history_df`, prefiltered by candidate timestamp hash.

    The filter is selective because timestamps rarely repeat across days. It is skipped when there
    are too many hashes to broadcast, which only happens on days with many unparseable timestamps.
    """
    timestamp_hash = F.xxhash64("raw_timestamp")
    hashes_df = materialize(
        candidates_df.select(timestamp_hash.alias("stamp")).distinct()
    )
    if hashes_df.count() <= MAX_BROADCAST_STAMPS:
        history_df = history_df.join(
            F.broadcast(hashes_df), timestamp_hash == F.col("stamp"), "left_semi"
        )
    return materialize(history_df.select(*DEDUP_KEY).distinct()).select(
        F.struct("*").alias("identity")
    )


def backfill_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the archive, rerun its last date, and reconcile input and output counts per date."""
    output = output or new_folder(spark, "backfill")
    archive_df = read_table(spark, data_dir, "txn_archive")
    daily_counts_df = count_distinct_records(
        archive_df, ingest_date()
    ).withColumnRenamed("count", "records")
    input_counts_df, _ = run_concurrently(
        spark,
        lambda: materialize(daily_counts_df),
        lambda: backfill(archive_df, output),
    )
    if last_date := input_counts_df.agg(F.max("ingest_date")).first()[0]:
        backfill_date(archive_df, output, last_date)

    output_totals_df = (
        spark.read.schema("amount BIGINT, destination STRING, ingest_date DATE")
        .parquet(f"{output}/{ROUTED}")
        .groupBy("ingest_date")
        .agg(
            count_routed_to(VALID).alias("valid_rows"),
            count_routed_to(DEAD_LETTER).alias("dlq_rows"),
            _sum_valid_amount(),
        )
    )
    duplicate_count = (
        F.col("records") - F.col("valid_rows") - F.col("dlq_rows")
    ).alias("duplicates")
    return (
        input_counts_df.join(output_totals_df, "ingest_date", "left")
        .fillna(0)
        .select(
            "ingest_date",
            "records",
            duplicate_count,
            "valid_rows",
            "dlq_rows",
            "valid_amount",
        )
    )


def quality_gate_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_reject_percent: int = 20,
) -> DataFrame:
    """Publish each archived hour's valid rows, or hold them if its rejection rate is too high."""
    deduped_df = materialize(_deduplicate_and_validate(read_archive(spark, data_dir)))
    validated_df = deduped_df.withColumn("hour_start", floor_time("ingest_time", HOUR))
    exceeds_threshold = F.col("rejected") * 100 > F.col("records") * max_reject_percent
    hourly_status_df = materialize(
        validated_df.groupBy("hour_start")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("is_valid")).alias("rejected"),
        )
        .withColumn("status", F.when(exceeds_threshold, HELD).otherwise(PUBLISHED))
    )
    destination = F.when(F.col("is_valid"), F.col("status")).otherwise(DEAD_LETTER)
    routed_df = join_summary(
        validated_df, hourly_status_df, ["hour_start"], POSITION_COLUMNS
    ).select(*_STORED_COLUMNS, "hour_start", destination.alias("destination"))
    written_df = write_table(
        routed_df, output or new_folder(spark, "gated"), ROUTED, "destination"
    )
    counts_df = written_df.groupBy("hour_start").agg(
        count_routed_to(PUBLISHED).alias("published_rows"),
        count_routed_to(HELD).alias("held_rows"),
    )
    return hourly_status_df.join(counts_df, "hour_start")
