"""Per-batch message metrics, and auditing and backfill of late data dropped by the watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.functions.times import SECOND, elapsed_units, floor_time
from txgate.operators import windows
from txgate.operators.dedup import first_per_key
from txgate.operators.records import with_parameters
from txgate.operators.rules import VALID, filter_by_destination
from txgate.sources.batch_folder import BatchFolder
from txgate.sources.tables import ARRIVAL_ORDER, POSITION_COLUMNS
from txgate.sources.workspace import materialize, write_table
from txgate.streaming.gate import JOURNAL_SCHEMA, Batch, BatchCounts
from txgate.streaming.policies import LATE
from txgate.streaming.replay import Replay
from txgate.transactions import DEDUP_KEY

_COUNTED = ("event_time", "amount")


class LateMessageSink:
    """A job's `late` sink, which stores messages dropped by the watermark with their payloads."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._output = BatchFolder(
            spark, path, f"{JOURNAL_SCHEMA}, watermark TIMESTAMP"
        )

    def __call__(self, batch: Batch) -> None:
        late_df = batch.rows.filter(F.col("fate") == LATE)
        self._output.publish(
            with_parameters(late_df, watermark=batch.watermark), batch.id
        )

    def read(self) -> DataFrame:
        return self._output.read()


def stream_late_drops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the messages dropped by the watermark and how far behind it they were."""
    replay = Replay.of_table(spark, data_dir, output)
    late_sink = LateMessageSink(spark, replay.folder / "late")
    replay.run(replay.settings(late=late_sink))
    lateness = elapsed_units("event_time", "watermark", SECOND).alias("seconds_behind")
    return late_sink.read().select(
        *POSITION_COLUMNS,
        "user_id",
        "amount",
        "event_time",
        "watermark",
        lateness,
        "is_valid",
    )


def filter_recoverable(late_df: DataFrame, routed_df: DataFrame) -> DataFrame:
    """Return the late messages that a job without a watermark would have accepted."""
    deduplicated_df = first_per_key(late_df.drop("payload"), DEDUP_KEY, ARRIVAL_ORDER)
    return deduplicated_df.filter("is_valid").join(
        routed_df, list(DEDUP_KEY), "left_anti"
    )


def stream_late_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the valid transactions dropped by the watermark and return the corrected report.

    The corrected totals match the result of reprocessing the whole topic in one batch.
    """
    replay = Replay.of_table(spark, data_dir, output)
    late_sink = LateMessageSink(spark, replay.folder / "late")
    replay.run(replay.whole_job(late=late_sink, report=None))

    routed_df = materialize(replay.routed().select("destination", *DEDUP_KEY, "amount"))
    backfill_df = filter_recoverable(late_sink.read(), routed_df).select(
        transactions.encode_message(), *_COUNTED
    )
    recovered_df = write_table(backfill_df, replay.folder.path, "recovered")
    streamed_df = transactions.with_event_time(
        filter_by_destination(routed_df, VALID)
    ).select(*_COUNTED)
    combined_df = recovered_df.unionByName(streamed_df, allowMissingColumns=True)
    totals_df = windows.window_totals(combined_df, recovered_count=F.count("value"))
    return windows.with_running_total(materialize(totals_df))


class BatchMetricsSink:
    """A sink that writes one row per batch with its message counts by outcome.

    Each row is labelled with the start of the `period` containing the batch's first arrival.
    """

    def __init__(self, spark: SparkSession, path: str, period: timedelta):
        counts_schema = ", ".join(f"{name} BIGINT" for name in BatchCounts._fields)
        schema = f"delivery_start TIMESTAMP, watermark TIMESTAMP, {counts_schema}"
        self.path = path
        self._output = BatchFolder(spark, path, schema)
        self._one_row = spark.range(0, 1, numPartitions=1).drop("id")
        self._period = period

    def __call__(self, batch: Batch) -> None:
        if not batch.counts.messages:
            return
        metrics_df = with_parameters(
            self._one_row,
            delivery_start=floor_time(batch.first_arrival, self._period),
            watermark=batch.watermark,
            **{
                name: F.lit(count).cast("long")
                for name, count in batch.counts._asdict().items()
            },
        )
        self._output.publish(metrics_df, batch.id)

    def read(self) -> DataFrame:
        return self._output.read().drop("batch")


def stream_delivery_accounting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each delivery's watermark and late, duplicate, rejected and valid message counts."""
    replay = Replay.of_table(spark, data_dir, output)
    metrics_sink = BatchMetricsSink(spark, replay.folder / "accounting", replay.period)
    replay.run(replay.settings(sinks=[metrics_sink]))
    return metrics_sink.read()
