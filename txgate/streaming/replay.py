"""Replay a stored topic as a stream, one ingest-time period per micro-batch."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txgate.functions.times import period_number
from txgate.operators.fingerprints import fingerprint, rows_fingerprint
from txgate.operators.rules import DEAD_LETTER, VALID
from txgate.session import with_settings
from txgate.sources.folders import Folder
from txgate.sources.ownership import claim_outputs
from txgate.sources.reports import ReportTable
from txgate.sources.tables import MESSAGE_SCHEMA, read_log
from txgate.sources.topics import EARLIEST, LogFolder, MessageFolder
from txgate.sources.workspace import new_folder
from txgate.streaming.job import Job, JobSettings
from txgate.transactions import PAYLOAD_FIELD_TYPES, VALIDATION_FIELD_TYPES

DELIVERY_PERIOD = timedelta(hours=6)

# Topics are stored in time order, so each segment spans only a fraction of the table's splits.
_SPLITS_PER_CORE = 16
_MANIFEST_FILE = "_contents.json"


class Replay:
    """Replays a topic one segment at a time and provides folders for the job's three outputs.

    A segment (or delivery) holds the messages of one non-empty period. All are staged in one
    parallel write, so delivering one is just a rename into the stream's source folder, `topic`.
    Consumed segments are deleted unless `retains` is set.

    Replaying the same messages in the same folder resumes from the pending segments.
    """

    def __init__(
        self,
        messages: DataFrame,
        path: str,
        period: timedelta = DELIVERY_PERIOD,
        *,
        topic: str = "input",
        retains: bool = False,
    ):
        self.spark = messages.sparkSession
        self.period = period
        self.folder = Folder(self.spark, path)
        self.source = LogFolder(self.folder / topic)
        self.valid = MessageFolder(self.spark, self.folder / "valid")
        self.dead_letters = MessageFolder(self.spark, self.folder / "dead-letters")
        self.report = ReportTable(self.spark, self.folder / "report")

        self._topic = topic
        self._retains = retains
        self._is_resumed = self.folder.has("waiting")
        self.deliveries = (
            self._resume(messages) if self._is_resumed else self._cut(messages)
        )
        self.folder.create(topic)

    @classmethod
    def of_table(
        cls,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        *,
        name: str = "txn_messages",
        **options,
    ) -> "Replay":
        """Create a replay of a stored topic in `output`, or in the shared folder by default."""
        messages = read_log(spark, data_dir, name, _SPLITS_PER_CORE)
        return cls(messages, output or new_folder(spark, "replay"), **options)

    def _cut(self, messages: DataFrame) -> list[int]:
        observation = Observation()
        segmented_df = messages.observe(
            observation, rows_fingerprint(messages.columns).alias("messages")
        ).withColumn("segment", period_number("ingest_time", self.period))
        with self.folder.publishing("waiting") as staging_dir:
            segmented_df.write.partitionBy("segment").parquet(self.folder / staging_dir)
            segment_ids = LogFolder(self.folder / staging_dir).segments(self.spark)
            self.folder.write_json(
                f"{staging_dir}/{_MANIFEST_FILE}",
                observation.get | {"deliveries": segment_ids},
            )
        return segment_ids

    def _resume(self, messages: DataFrame) -> list[int]:
        manifest = self.folder.read_json(f"waiting/{_MANIFEST_FILE}")
        if manifest["messages"] != fingerprint(messages):
            raise ValueError(f"{self.folder.path} holds a replay of other messages")
        return manifest["deliveries"]

    def waiting(self, segment_ids: Iterable[int] | None = None) -> list[int]:
        """Return the IDs of pending segments, optionally restricted to `segment_ids`."""
        pending_ids = LogFolder(self.folder / "waiting").segments(self.spark)
        return (
            pending_ids
            if segment_ids is None
            else sorted(set(segment_ids).intersection(pending_ids))
        )

    def deliver(self, segment_id: int) -> None:
        """Atomically move a segment into the source folder."""
        self.folder.reveal(
            f"waiting/segment={segment_id}", f"{self._topic}/segment={segment_id}"
        )

    def expire(self, segment_id: int) -> None:
        """Delete a segment to simulate topic retention, but only if this instance wrote it."""
        if not self._is_resumed:
            self.folder.withdraw(f"{self._topic}/segment={segment_id}")

    def lose(self, segment_id: int) -> None:
        """Skip a pending segment without any job consuming it."""
        if self._is_resumed:
            self.folder.retire(f"waiting/segment={segment_id}")
        else:
            self.deliver(segment_id)
            self.expire(segment_id)

    def feed(self, job: Job, segment_ids: Iterable[int]) -> None:
        """Deliver the given segments that are still pending, draining the job after each one."""
        self._one_by_one(segment_ids, job.drain)

    def _one_by_one(
        self, segment_ids: Iterable[int], drain: Callable[[], None]
    ) -> None:
        drain()
        for segment_id in self.waiting(segment_ids):
            self.deliver(segment_id)
            drain()
            if not self._retains:
                self.expire(segment_id)

    def settings(self, **overrides) -> JobSettings:
        """Build job settings for this topic with only the specified outputs."""
        return JobSettings(self.source, self.folder / "checkpoint", **overrides)

    def whole_job(self, **overrides) -> JobSettings:
        """Build job settings for this topic with all three outputs."""
        outputs = {
            "valid": self.valid,
            "dead_letters": self.dead_letters,
            "report": self.report,
        }
        return self.settings(**outputs | overrides)

    def run(
        self, settings: JobSettings, segment_ids: Iterable[int] | None = None
    ) -> None:
        """Run a job on the given segments (all by default) and stop it once it has caught up."""
        with Job(self.spark, settings) as job:
            self.feed(job, self.deliveries if segment_ids is None else segment_ids)
            job.finish()

    def run_query(
        self,
        build_writer: Callable[[DataFrame], DataStreamWriter],
        output_paths: Sequence[str],
        spark_settings: Mapping[str, str] | None = None,
    ) -> None:
        """Feed all raw messages to a single checkpointed query that writes to `output_paths`."""
        checkpoint = self.folder / "checkpoint"
        claim_outputs(self.spark, checkpoint, output_paths)
        session = with_settings(self.spark, spark_settings or {})
        stream_df = self.source.subscribe(session, EARLIEST, checkpoint)
        query = build_writer(stream_df).start(checkpointLocation=f"{checkpoint}/query")
        try:
            self._one_by_one(self.deliveries, query.processAllAvailable)
        finally:
            query.stop()

    def published(self) -> DataFrame:
        """Read both output topics as stored: `destination`, `batch` and the message in `value`."""
        valid_df = self.valid.read().withColumn("destination", F.lit(VALID))
        dlq_df = self.dead_letters.read().withColumn("destination", F.lit(DEAD_LETTER))
        return valid_df.unionByName(dlq_df)

    def routed(self) -> DataFrame:
        """Read both output topics and parse their JSON messages into columns."""
        field_ddls = (
            f"{name} {dtype.simpleString()}"
            for name, dtype in (PAYLOAD_FIELD_TYPES | VALIDATION_FIELD_TYPES).items()
        )
        message = F.from_json("value", ", ".join([*field_ddls, MESSAGE_SCHEMA]))
        return (
            self.published()
            .withColumn("message", message)
            .select("destination", "batch", "message.*")
            .withColumnRenamed("timestamp", "raw_timestamp")
        )
