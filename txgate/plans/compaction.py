"""Compact the small files that a running job writes to its archived topics.

Each UTC date partition of a topic contains `batch-N` entries written by the job and `merged-N`
entries, which supersede all entries up to N. Readers use the latest merged entry and any later
batches. A single rename therefore commits a partition's compaction, and a failure cannot lose or
duplicate messages.
"""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.functions.times import HOUR, period_number
from txgate.operators.fingerprints import fingerprint, rows_fingerprint
from txgate.session import create_empty_df
from txgate.sources.folders import Folder
from txgate.sources.tables import MESSAGE_SCHEMA, POSITION_COLUMNS, ingest_date
from txgate.sources.workspace import materialize

MESSAGES_PER_FILE = 100_000


class TopicArchive:
    """A message archive partitioned by topic and date. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def append(self, topic: str, messages: DataFrame, batch_id: int) -> None:
        """Append messages in hourly files. Batch IDs must increase; each applies once per date."""
        incoming_dir = f"_incoming-{uuid.uuid4().hex}"
        hour = period_number("ingest_time", HOUR).alias("hour")
        with self._folder.publishing(incoming_dir) as staging_dir:
            hourly_df = messages.select("*", ingest_date(), hour)
            hourly_df.write.partitionBy("ingest_date", "hour").parquet(
                self._folder / staging_dir
            )
        self._folder.create(topic)
        for date in self._folder.names(incoming_dir):
            partition_dir = f"{topic}/{date}"
            if all(
                _parse_entry_number(entry) < batch_id
                for entry in self._folder.names(partition_dir)
            ):
                self._folder.create(partition_dir)
                self._folder.reveal(
                    f"{incoming_dir}/{date}", f"{partition_dir}/batch-{batch_id}"
                )
        self._folder.withdraw(incoming_dir)

    def read(self) -> DataFrame:
        """Read each message exactly once, with its `topic` and source `file`."""
        archive_df = create_empty_df(
            self._spark, f"{MESSAGE_SCHEMA}, topic STRING, file STRING"
        )
        for topic in self._folder.names():
            if entries := [
                entry
                for partition_dir in self._days(topic)
                for entry in self._split(partition_dir)[1]
            ]:
                topic_df = self._read(entries).select(
                    "*", F.lit(topic), "_metadata.file_path"
                )
                archive_df = archive_df.union(topic_df)
        return archive_df

    def compact(self, messages_per_file: int = MESSAGES_PER_FILE) -> None:
        """Compact all date partitions except each topic's latest and those already compacted.

        Superseded files are deleted if this run wrote them, and otherwise moved to `_superseded`.
        """
        for topic in self._folder.names():
            for partition_dir in self._days(topic)[:-1]:
                active_entries = self._split(partition_dir)[1]
                if not _is_merged(active_entries[-1]):
                    self._merge(
                        active_entries,
                        f"{partition_dir}/merged-{_parse_entry_number(active_entries[-1])}",
                        messages_per_file,
                    )
                for entry in self._split(partition_dir)[0]:
                    self._folder.retire(entry)

    def _merge(
        self, entries: list[str], merged_dir: str, messages_per_file: int
    ) -> None:
        source_df = self._read(entries)
        message_count, expected_fingerprint = source_df.agg(
            F.count("*"), rows_fingerprint(source_df.columns)
        ).first()
        num_files = max(math.ceil(message_count / messages_per_file), 1)
        with self._folder.publishing(merged_dir) as staging_dir:
            partitioned_df = source_df.repartitionByRange(
                min(num_files, len(source_df.inputFiles())), *POSITION_COLUMNS
            )
            partitioned_df.sortWithinPartitions(*POSITION_COLUMNS).write.parquet(
                self._folder / staging_dir
            )
            if fingerprint(self._read([staging_dir])) != expected_fingerprint:
                raise RuntimeError(
                    f"{merged_dir} would not hold the messages of the files it replaces"
                )

    def _days(self, topic: str) -> list[str]:
        partition_dirs = (f"{topic}/{date}" for date in self._folder.names(topic))
        return [
            partition_dir
            for partition_dir in partition_dirs
            if self._folder.names(partition_dir)
        ]

    def _split(self, partition_dir: str) -> tuple[list[str], list[str]]:
        """Return a date partition's (superseded, active) entries, sorted by entry number."""
        entries = sorted(
            (f"{partition_dir}/{name}" for name in self._folder.names(partition_dir)),
            key=_parse_entry_number,
        )
        last_merged_index = max(
            (index for index, entry in enumerate(entries) if _is_merged(entry)),
            default=0,
        )
        return entries[:last_merged_index], entries[last_merged_index:]

    def _read(self, entries: list[str]) -> DataFrame:
        reader = self._spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(self._folder / entry for entry in entries))


def _parse_entry_number(entry: str) -> int:
    return int(entry.rpartition("-")[2])


def _is_merged(entry: str) -> bool:
    return entry.rpartition("/")[2].startswith("merged-")


def compact_archive(
    archive: TopicArchive, messages_per_file: int = MESSAGES_PER_FILE
) -> DataFrame:
    """Compact an archive and return the resulting statistics per topic and date."""

    def compute_partition_stats() -> DataFrame:
        return (
            archive.read()
            .groupBy("topic", ingest_date(), "file")
            .agg(
                F.count("*").alias("messages"),
                F.sum(F.length("payload")).alias("bytes"),
            )
            .groupBy("topic", "ingest_date")
            .agg(
                F.sum("messages").alias("messages"),
                F.zeroifnull(F.sum("bytes")).alias("payload_bytes"),
                F.count("*").alias("files"),
            )
        )

    partition_cols = ["topic", "ingest_date"]
    before_df = materialize(
        compute_partition_stats().select(
            *partition_cols, F.col("files").alias("files_before")
        )
    )
    archive.compact(messages_per_file)
    latest_dates_df = before_df.groupBy("topic").agg(
        F.max("ingest_date").alias("latest")
    )
    status = F.when(F.col("ingest_date") == F.col("latest"), "open").otherwise(
        "compacted"
    )
    metric_cols = (
        "messages",
        "payload_bytes",
        "files_before",
        F.col("files").alias("files_after"),
    )
    stats_df = (
        compute_partition_stats()
        .join(before_df, partition_cols)
        .join(latest_dates_df, "topic")
    )
    return stats_df.select(*partition_cols, status.alias("status"), *metric_cols)
