"""Run the job as a Kafka service, or simulate it without a broker."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.sources.reports import ReportTable
from txgate.sources.topics import KafkaTopic, LogFolder, MessageFolder
from txgate.streaming.job import Job, JobSettings
from txgate.streaming.replay import Replay


class Topics(NamedTuple):
    """A job's input and output topic names. Field names match those of `JobSettings`."""

    source: str
    valid: str
    dead_letters: str


# The broker and topics of a standard deployment.
BROKERS = "localhost:9092"
STANDARD_TOPICS = Topics("transactions", "transactions_valid", "transactions_dlq")


def report_path(checkpoint: str) -> str:
    """Return the default path of the service's report table."""
    return f"{checkpoint}/report-table"


def broker_settings(
    spark: SparkSession,
    checkpoint: str,
    brokers: str = BROKERS,
    topics: Topics = STANDARD_TOPICS,
    kafka_options: Mapping[str, str] | None = None,
    **overrides,
) -> JobSettings:
    """Build job settings with Kafka topics and a report table. Any field can be overridden."""
    kafka_topics = {
        field: KafkaTopic(brokers, name, kafka_options or {})
        for field, name in topics._asdict().items()
    }
    report = ReportTable(spark, report_path(checkpoint))
    return JobSettings(
        checkpoint=checkpoint, **{"report": report, **kafka_topics, **overrides}
    )


def folder_topics(
    spark: SparkSession, root: str, topics: Topics = STANDARD_TOPICS
) -> dict:
    """Return `broker_settings` overrides that replace the Kafka topics with folders under `root`."""
    return {
        "source": LogFolder(f"{root}/{topics.source}"),
        "valid": MessageFolder(spark, f"{root}/{topics.valid}"),
        "dead_letters": MessageFolder(spark, f"{root}/{topics.dead_letters}"),
    }


def caught_up(job: Job) -> bool:
    """Block until all available input is routed, then return true. A stop condition for `serve`."""
    job.drain()
    return True


def serve(
    spark: SparkSession,
    settings: JobSettings,
    until: Callable[[Job], bool] | None = None,
) -> None:
    """Run the job until it is interrupted, one of its outputs fails, or `until` returns true."""
    with Job(spark, settings) as job:
        job.await_termination(until=until)


def rehearse_broker_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate the service on the stored input, without a broker, and return its output by topic.

    Runs `serve` with the default settings and report, using folders in place of Kafka topics. The
    stored input is replayed while the job runs, and the job stops once it is exhausted.
    """
    replay = Replay.of_table(spark, data_dir, output, topic=STANDARD_TOPICS.source)
    topics = folder_topics(spark, replay.folder.path)

    def feed_and_check_exhausted(job: Job) -> bool:
        replay.feed(job, replay.waiting()[:1])
        return not replay.waiting()

    serve(
        spark,
        broker_settings(spark, replay.folder / "checkpoint", **topics),
        feed_and_check_exhausted,
    )
    valid_df, dlq_df = (
        topics[field]
        .read()
        .select(F.lit(getattr(STANDARD_TOPICS, field)).alias("topic"), "value")
        for field in ("valid", "dead_letters")
    )
    return valid_df.union(dlq_df)
