"""Kafka sources and sinks, and their file-based substitutes."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.sources.batch_folder import BatchFolder
from txgate.sources.folders import Folder
from txgate.sources.tables import MESSAGE_SCHEMA

LATEST = "latest"
EARLIEST = "earliest"


class Source(Protocol):
    """A message log that a job can consume as a stream."""

    def subscribe(
        self, spark: SparkSession, start_at: str, checkpoint: str
    ) -> DataFrame:
        """Stream `partition_id`, `log_offset`, `ingest_time` and `payload`.

        `start_at` applies only to a new checkpoint. Expired messages are skipped.
        """


class Output(Protocol):
    """A sink for a job's micro-batches.

    A sink that skips previously written batch ids must expose its folder as a `path` attribute,
    so that the job can verify that those ids belong to its own checkpoint.
    """

    def publish(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The same batch may be retried after a failure."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka source or at-least-once sink. `options` are passed to Spark's Kafka connector."""

    brokers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, start_at: str, checkpoint: str
    ) -> DataFrame:
        # Split offset ranges so that a hot partition is not read by a single task.
        min_partitions = spark.sparkContext.defaultParallelism
        reader = spark.readStream.format("kafka").option(
            "minPartitions", min_partitions
        )
        return as_log(reader.options(**self.read_options(start_at)).load())

    def publish(self, df: DataFrame, batch_id: int) -> None:
        df.write.format("kafka").options(**self.write_options()).save()

    def read_options(self, start_at: str) -> dict[str, str]:
        return self._options(
            subscribe=self.name, startingOffsets=start_at, failOnDataLoss="false"
        )

    def write_options(self) -> dict[str, str]:
        return self._options(topic=self.name)

    def _options(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **defaults, **self.options}


def as_log(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka records to the stored message schema."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ingest_time"),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class LogFolder:
    """A source backed by `segment=N` Parquet folders, added atomically in ascending order."""

    path: str

    def segments(self, spark: SparkSession) -> list[int]:
        """Return the existing segment numbers, oldest first."""
        names = Folder(spark, self.path).names()
        return sorted(int(name.removeprefix("segment=")) for name in names)

    def subscribe(
        self, spark: SparkSession, start_at: str, checkpoint: str
    ) -> DataFrame:
        Folder(spark, self.path).create()
        stream = (
            spark.readStream.schema(f"{MESSAGE_SCHEMA}, segment BIGINT")
            .option("ignoreMissingFiles", True)
            .parquet(self.path)
        )
        last_skipped_segment = self._last_skipped(
            spark, start_at, Folder(spark, checkpoint)
        )
        if last_skipped_segment is not None:
            stream = stream.filter(F.col("segment") > last_skipped_segment)
        return stream.drop("segment")

    def _last_skipped(
        self, spark: SparkSession, start_at: str, checkpoint: Folder
    ) -> int | None:
        """Return the last segment to skip, saved on first start so restarts skip no new data."""
        return checkpoint.remember(
            "last-skipped-segment.json",
            lambda: (
                max(self.segments(spark), default=None) if start_at == LATEST else None
            ),
        )


class MessageFolder(BatchFolder):
    """An exactly-once sink that stores one message per row in the `value` column."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, "value STRING")

    def messages(self) -> DataFrame:
        return self.read().select("value")
