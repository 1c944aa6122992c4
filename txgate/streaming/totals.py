"""Streaming event-time aggregations: full reports, snapshots, closed windows and sliding windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txgate import transactions
from txgate.functions.times import DAY, MINUTE, floor_time, period_number
from txgate.operators import windows
from txgate.operators.dedup import drop_duplicates_within_watermark
from txgate.operators.records import with_parameters
from txgate.operators.rules import VALID, filter_by_destination
from txgate.sources.batch_folder import BatchFolder
from txgate.sources.versioned_table import VersionedTable
from txgate.sources.workspace import staging
from txgate.streaming import event_clock
from txgate.streaming.gate import Batch
from txgate.streaming.monitors import (
    SMALL_STATE_SETTINGS,
    Monitor,
    large_state_settings,
    upsert_table,
)
from txgate.streaming.policies import FIRST
from txgate.streaming.replay import Replay
from txgate.transactions import ALLOWED_DELAY, DEDUP_KEY

SLIDING_WINDOW = timedelta(minutes=5)
SLIDING_SCHEMA = (
    "window_start TIMESTAMP, window_end TIMESTAMP, source STRING, transaction_count BIGINT, "
    "total_amount BIGINT, max_amount BIGINT"
)


def stream_window_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the final report: count, sum and running count of valid transactions per minute."""
    replay = Replay.of_table(spark, data_dir, output)
    replay.run(replay.settings(report=replay.report))
    return replay.report.read()


class ReportHistory:
    """A sink that merges each batch into the previous report and stores a full snapshot.

    Each snapshot is labelled with the start of the `period` containing its batch's first arrival.
    """

    _SCHEMA = f"delivery_start TIMESTAMP, {windows.TOTALS_SCHEMA}, running_total BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: timedelta,
        size: timedelta = MINUTE,
    ):
        self.path = path
        self._reports = BatchFolder(spark, path, self._SCHEMA)
        self._period = period
        self._size = size

    def __call__(self, batch: Batch) -> None:
        has_previous = self._reports.has(batch.id - 1)
        if self._reports.has(batch.id) or not (has_previous or batch.counts.valid_rows):
            return
        totals = windows.window_totals(
            filter_by_destination(batch.rows, VALID), self._size
        )
        if has_previous:
            previous_totals = self._reports.read_batch(batch.id - 1).select(
                totals.columns
            )
            totals = (
                totals.union(previous_totals)
                .groupBy(*windows.WINDOW_COLUMNS)
                .agg(*windows.sum_metrics())
            )
        period_start = floor_time(batch.first_arrival, self._period)
        with staging(totals.sparkSession) as stage:
            report = windows.with_running_total(stage(totals))
            self._reports.publish(
                with_parameters(report, delivery_start=period_start), batch.id
            )

    def read(self) -> DataFrame:
        return self._reports.read().drop("batch")


def stream_report_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a point-in-time snapshot of the report after each replayed batch."""
    replay = Replay.of_table(spark, data_dir, output)
    history = ReportHistory(spark, replay.folder / "snapshots", replay.period)
    replay.run(replay.settings(sinks=[history]))
    return history.read()


def closed_windows(path: str, size: timedelta, watermark_delay: timedelta) -> Monitor:
    """Append each window once, when the watermark passes its end, and evict its state."""

    def build_writer(journal: DataFrame) -> DataStreamWriter:
        # Invalid first occurrences also advance the watermark, so keep them but don't count them.
        deduplicated = event_clock.with_shifted_watermark(
            journal.filter(F.col("fate") == FIRST), watermark_delay
        )
        valid_amount = F.when(F.col("is_valid"), F.col("amount"))
        totals = (
            deduplicated.groupBy(event_clock.window(size))
            .agg(
                F.count(valid_amount).alias("transaction_count"),
                F.sum(valid_amount).alias("total_amount"),
            )
            .filter(F.col("transaction_count") > 0)
            .select(*event_clock.window_bounds(), *windows.METRIC_COLUMNS)
        )
        return totals.writeStream.format("parquet").option("path", path)

    return Monitor(
        "closed-windows", build_writer, spark_settings=SMALL_STATE_SETTINGS, path=path
    )


def stream_closed_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the report for one-minute windows closed by the watermark, using bounded state."""
    replay = Replay.of_table(spark, data_dir, output)
    path = replay.folder / "closed-windows"
    replay.run(replay.settings(monitors=[closed_windows(path, MINUTE, ALLOWED_DELAY)]))
    return windows.with_running_total(
        spark.read.schema(windows.TOTALS_SCHEMA).parquet(path)
    )


def sliding_totals(
    table: VersionedTable, size: timedelta, slide: timedelta, watermark_delay: timedelta
) -> Monitor:
    """Upsert each source's updated sliding windows and evict closed windows from state."""

    def build_writer(journal: DataFrame) -> DataStreamWriter:
        totals = (
            event_clock.with_shifted_watermark(
                filter_by_destination(journal, VALID), watermark_delay
            )
            .groupBy(event_clock.window(size, slide), transactions.source_label())
            .agg(*windows.count_and_sum(), F.max("amount").alias("max_amount"))
            .select(
                *event_clock.window_bounds(),
                "source",
                *windows.METRIC_COLUMNS,
                "max_amount",
            )
        )
        return upsert_table(totals, table, ["window_start", "source"])

    # Closing a window updates no rows, so eviction can wait for the next non-empty batch.
    settings = SMALL_STATE_SETTINGS | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }
    return Monitor(
        "sliding-totals",
        build_writer,
        spark_settings=settings,
        in_step=True,
        path=table.path,
    )


def stream_sliding_source_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return five-minute totals per source with a one-minute slide, upserted after each batch."""
    replay = Replay.of_table(spark, data_dir, output)
    day_partition = period_number("window_start", DAY)
    table = VersionedTable(
        spark, replay.folder / "sliding-totals", SLIDING_SCHEMA, day_partition
    )
    monitor = sliding_totals(table, SLIDING_WINDOW, MINUTE, ALLOWED_DELAY)
    replay.run(replay.settings(monitors=[monitor]))
    return table.read()


def count_distinct_keys_per_window(
    messages: DataFrame, size: timedelta, watermark_delay: timedelta
) -> DataFrame:
    """Count distinct on-time deduplication keys per window, directly from the decoded stream.

    It doesn't matter which duplicate is kept, so Spark's state store handles the deduplication.
    """
    timestamped_keys = messages.select(*DEDUP_KEY, "event_time").dropna(
        subset="event_time"
    )
    return (
        drop_duplicates_within_watermark(
            event_clock.with_shifted_time(timestamped_keys),
            DEDUP_KEY,
            event_clock.SHIFTED_TIME_COLUMN,
            watermark_delay,
        )
        .groupBy(event_clock.window(size))
        .agg(F.count("*").alias("identities"))
        .select(*event_clock.window_bounds(), "identities")
    )


def stream_identity_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count distinct on-time transactions per closed one-minute window, before validation."""
    replay = Replay.of_table(spark, data_dir, output)
    path = replay.folder / "identity-counts"

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        counts = count_distinct_keys_per_window(
            transactions.decode(messages), MINUTE, ALLOWED_DELAY
        )
        return counts.writeStream.format("parquet").option("path", path)

    replay.run_query(
        build_writer,
        [path],
        large_state_settings(spark.sparkContext.defaultParallelism),
    )
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, identities BIGINT"
    return spark.read.schema(schema).parquet(path)
