"""Per-user running totals and sessions over the stream of valid transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txgate.functions.times import interval, add_duration
from txgate.operators import windows
from txgate.operators.rules import VALID, filter_by_destination
from txgate.sources.batch_folder import BatchFolder
from txgate.sources.tables import ARRIVAL_ORDER
from txgate.sources.workspace import write_table
from txgate.streaming import event_clock
from txgate.streaming.gate import Batch
from txgate.streaming.monitors import Monitor, large_state_settings
from txgate.streaming.replay import Replay
from txgate.transactions import ALLOWED_DELAY

SESSION_GAP = timedelta(minutes=3)
SESSION_SCHEMA = (
    "user_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, transaction_count BIGINT, "
    "total_amount BIGINT"
)


class UserTotals:
    """A sink that upserts each user's totals and latest transaction.

    Each batch appends one delta row per user in that batch, and deltas are merged on read. Every
    `compact_every` batches, a compacted snapshot of all users is written instead, and readers
    start from that snapshot.
    """

    _SCHEMA = (
        "user_id STRING, transaction_count BIGINT, total_amount BIGINT, first_time TIMESTAMP, "
        "latest STRUCT<event_time: TIMESTAMP, ingest_time: TIMESTAMP, partition_id: BIGINT, "
        "log_offset: BIGINT, amount: BIGINT, source: STRING>"
    )

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 256):
        self.path = path
        self._batches = BatchFolder(spark, path, self._SCHEMA)
        self._compact_every = compact_every

    def __call__(self, batch: Batch) -> None:
        transaction_struct = F.struct("event_time", *ARRIVAL_ORDER, "amount", "source")
        batch_totals = (
            filter_by_destination(batch.rows, VALID)
            .groupBy("user_id")
            .agg(
                *windows.count_and_sum(),
                F.min("event_time").alias("first_time"),
                F.max(transaction_struct).alias("latest"),
            )
        )
        active_ids = self._current()
        base_id = active_ids[0] if active_ids else batch.id
        if len(active_ids) < self._compact_every:
            self._batches.publish(batch_totals, batch.id, lambda: {"base": base_id})
        else:
            compacted = self._folded(
                self._batches.read_batch(*active_ids).unionByName(batch_totals)
            )
            self._batches.publish(compacted, batch.id, lambda: {"base": batch.id})
            # Retain the batches just compacted for one more cycle, for in-flight readers.
            self._batches.expire(before=base_id)

    @staticmethod
    def _folded(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("user_id").agg(
            *windows.sum_metrics(),
            F.min("first_time").alias("first_time"),
            F.max("latest").alias("latest"),
        )

    def _current(self) -> list[int]:
        """Return the active batch IDs: the latest compacted snapshot and the deltas after it."""
        stored_ids = self._batches.batch_ids()
        base_id = self._batches.notes(stored_ids[-1])["base"] if stored_ids else 0
        return [batch_id for batch_id in stored_ids if batch_id >= base_id]

    def read(self) -> DataFrame:
        active_ids = self._current()
        partial_totals = (
            self._batches.read_batch(*active_ids)
            if active_ids
            else self._batches.read()
        )
        return self._folded(partial_totals).select(
            "user_id",
            *windows.METRIC_COLUMNS,
            "first_time",
            F.col("latest.event_time").alias("last_time"),
            F.col("latest.amount").alias("last_amount"),
            F.col("latest.source").alias("last_source"),
        )


def stream_user_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each user's count, sum and latest transaction, upserted after each batch."""
    replay = Replay.of_table(spark, data_dir, output)
    totals = UserTotals(spark, replay.folder / "user-totals")
    replay.run(replay.settings(sinks=[totals]))
    return totals.read()


def closed_sessions(
    path: str, session_gap: timedelta, watermark_delay: timedelta, partitions: int
) -> Monitor:
    """Append each user's session once the watermark has closed it."""

    def build_writer(journal: DataFrame) -> DataStreamWriter:
        sessions = (
            event_clock.with_shifted_watermark(
                filter_by_destination(journal, VALID), watermark_delay
            )
            .groupBy(
                "user_id",
                F.session_window(
                    event_clock.SHIFTED_TIME_COLUMN, interval(session_gap)
                ),
            )
            .agg(F.count("*").alias("count"), F.sum("amount").alias("sum"))
        )
        return (
            _as_sessions(sessions, session_gap)
            .writeStream.format("parquet")
            .option("path", path)
        )

    # Merging before the shuffle reduces a high-volume user to a few partial sessions per task.
    local_merge_settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    settings = large_state_settings(partitions) | local_merge_settings
    return Monitor("sessions", build_writer, spark_settings=settings, path=path)


def read_open_sessions(
    spark: SparkSession, checkpoint: str, session_gap: timedelta
) -> DataFrame:
    """Read open sessions from the checkpointed state store of a `closed_sessions` monitor."""
    return _as_sessions(
        spark.read.format("statestore").load(checkpoint).select("value.*"), session_gap
    )


def _as_sessions(sessions: DataFrame, session_gap: timedelta) -> DataFrame:
    return sessions.select(
        "user_id",
        event_clock.unshift_time("session_window.start").alias("session_start"),
        event_clock.unshift_time(
            add_duration("session_window.end", -session_gap)
        ).alias("session_end"),
        F.col("count").alias("transaction_count"),
        F.col("sum").alias("total_amount"),
    )


def stream_user_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each user's valid transactions, splitting on gaps longer than three minutes."""
    replay = Replay.of_table(spark, data_dir, output)
    path = replay.folder / "closed-sessions"
    parallelism = spark.sparkContext.defaultParallelism
    monitor = closed_sessions(path, SESSION_GAP, ALLOWED_DELAY, partitions=parallelism)
    settings = replay.settings(monitors=[monitor])
    replay.run(settings)

    finalized_sessions = spark.read.schema(SESSION_SCHEMA).parquet(path)
    if not replay.deliveries:
        return finalized_sessions
    open_sessions = read_open_sessions(
        spark, settings.checkpoint_of(monitor.name), SESSION_GAP
    )
    return finalized_sessions.unionByName(
        write_table(open_sessions, replay.folder.path, "open-sessions")
    )
