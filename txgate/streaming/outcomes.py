"""Replay the stored input topic through the job under each policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txgate import transactions
from txgate.functions.times import SECOND, elapsed_units
from txgate.operators import rules
from txgate.sources.tables import (
    FIELDS_SCHEMA,
    MESSAGE_SCHEMA,
    POSITION_COLUMNS,
    stream_log,
)
from txgate.sources.workspace import new_folder
from txgate.streaming.job import RECOVERY_FIELDS
from txgate.streaming.policies import LosslessPolicy, WatermarkPolicy
from txgate.streaming.replay import Replay
from txgate.transactions import ALLOWED_DELAY, FIELDS, DEFAULT_VALIDATION_CONFIG

ROUTED_COLUMNS = ("destination", *FIELDS, "error_reason")


def stream_route_and_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full job and return the records in its valid and dead-letter outputs."""
    replay = Replay.of_table(spark, data_dir, output)
    replay.run(replay.whole_job())
    return replay.routed().select(*ROUTED_COLUMNS)


def stream_valid_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the JSON messages for on-time, deduplicated, valid transactions."""
    replay = Replay.of_table(spark, data_dir, output)
    replay.run(replay.settings(valid=replay.valid))
    return replay.valid.messages()


def stream_dead_letter_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the on-time, deduplicated JSON messages that failed validation, with error reasons."""
    replay = Replay.of_table(spark, data_dir, output)
    replay.run(replay.settings(dead_letters=replay.dead_letters))
    return replay.dead_letters.messages()


def stream_duplicates_to_dead_letter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the dead letters of a job that rejects duplicates instead of dropping them."""
    replay = Replay.of_table(spark, data_dir, output)
    policy = WatermarkPolicy(reject_repeats=True)
    replay.run(
        replay.whole_job(
            policy=policy, dead_letter_members=POSITION_COLUMNS, report=None
        )
    )
    dlq_df = rules.filter_by_destination(replay.routed(), rules.DEAD_LETTER)
    return dlq_df.select(*POSITION_COLUMNS, *FIELDS, "error_reason")


def stream_future_time_guard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reject future-dated messages before they advance the watermark, and return both outputs."""
    replay = Replay.of_table(spark, data_dir, output)
    replay.run(
        replay.whole_job(policy=WatermarkPolicy(max_lead=ALLOWED_DELAY), report=None)
    )
    return replay.routed().select(*ROUTED_COLUMNS)


def stream_lossless_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each message's destination under `LosslessPolicy`, with a hash of any kept payload."""
    replay = Replay.of_table(spark, data_dir, output)
    settings = replay.whole_job(
        policy=LosslessPolicy(),
        valid_members=POSITION_COLUMNS,
        dead_letter_members=RECOVERY_FIELDS,
        report=None,
    )
    replay.run(settings)
    return replay.routed().select(
        *POSITION_COLUMNS,
        "destination",
        "error_reason",
        F.sha2("payload", 256).alias("payload_sha256"),
    )


def divert_late_arrivals(messages: DataFrame, path: str) -> DataStreamWriter:
    """Statelessly partition a stream into `destination=dlq` and `destination=on_time`.

    Both outputs share one file sink, so they are written in one pass and commit together.
    Both contain the raw messages; dead letters also include decoded fields and error reasons.
    """
    late_rule = transactions.late_arrival()
    validated_df = rules.validate(
        transactions.decode(messages), [*DEFAULT_VALIDATION_CONFIG.rules(), late_rule]
    )
    detail_columns = (*FIELDS, "event_time", "error_reason")
    routed_df = validated_df.select(
        *messages.columns,
        *(F.when(late_rule.fired, F.col(name)).alias(name) for name in detail_columns),
        F.when(late_rule.fired, rules.DEAD_LETTER)
        .otherwise("on_time")
        .alias("destination"),
    )
    return (
        routed_df.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", path)
    )


def late_arrivals_to_dead_letter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the messages ingested more than three minutes after their event time."""
    output_dir = output or new_folder(spark, "late-arrivals")
    writer = divert_late_arrivals(
        stream_log(spark, data_dir, "txn_messages"), f"{output_dir}/routed"
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output_dir}/checkpoint"
    )
    query.awaitTermination()

    extra_schema = "event_time TIMESTAMP, error_reason STRING, destination STRING"
    reader = spark.read.schema(f"{MESSAGE_SCHEMA}, {FIELDS_SCHEMA}, {extra_schema}")
    lag = elapsed_units("event_time", "ingest_time", SECOND).alias("lag_seconds")
    return rules.filter_by_destination(
        reader.parquet(f"{output_dir}/routed"), rules.DEAD_LETTER
    ).select(
        *POSITION_COLUMNS,
        "user_id",
        "amount",
        "event_time",
        "ingest_time",
        lag,
        "error_reason",
    )
