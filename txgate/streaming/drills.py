"""Recovery drills that simulate restarts, crashes and data loss, and return the job's output."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate import transactions
from txgate.operators import windows
from txgate.operators.rules import VALID, filter_by_destination
from txgate.sources.topics import LATEST, MessageFolder
from txgate.streaming.outcomes import ROUTED_COLUMNS
from txgate.streaming.replay import Replay


def restart_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the job halfway and resume it; return both outputs with the run that wrote each row."""
    # The topic retains consumed messages, so a job that lost its offsets would reprocess them.
    replay = Replay.of_table(spark, data_dir, output, retains=True)
    half = len(replay.deliveries) // 2
    run_no = F.lit(1)
    # The last run has no new input; anything it wrote would show up as run 3.
    for run, deliveries in enumerate(
        (replay.deliveries[:half], replay.deliveries[half:], []), 1
    ):
        replay.run(replay.whole_job(), deliveries)
        last_batch_id = replay.folder.remember(
            f"_run-{run}.json", lambda: max(replay.valid.batch_ids(), default=-1)
        )
        run_no += (F.col("batch") > last_batch_id).cast("int")
    return replay.routed().select(run_no.alias("run_no"), *ROUTED_COLUMNS)


@dataclass
class CrashAfterWriteOutput:
    """A sink that fails once, immediately after writing the given batch."""

    output: MessageFolder
    batch_id: int
    crashed: bool = False

    @property
    def path(self) -> str:
        return self.output.path

    def publish(self, df: DataFrame, batch_id: int) -> None:
        self.output.publish(df, batch_id)
        if batch_id == self.batch_id and not self.crashed:
            self.crashed = True
            raise RuntimeError(
                f"recovery drill: planned crash after writing batch {batch_id}"
            )


def crash_and_recover(replay: Replay, batch_id: int) -> None:
    """Run the full job, crash between a batch's valid output write and its commit, then resume."""
    failing_sink = CrashAfterWriteOutput(replay.valid, batch_id)
    expect_crash = bool(replay.waiting(replay.deliveries[batch_id : batch_id + 1]))
    try:
        replay.run(
            replay.whole_job(valid=failing_sink), replay.deliveries[: batch_id + 1]
        )
    except StreamingQueryException:
        if not failing_sink.crashed:
            raise
    else:
        if expect_crash:
            raise RuntimeError(
                f"recovery drill: the job did not crash in batch {batch_id}"
            )
    replay.run(replay.whole_job(), replay.deliveries[batch_id + 1 :])


def recover_after_crash(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crash the job on its middle delivery; reconcile the final report with the valid output."""
    replay = Replay.of_table(spark, data_dir, output)
    crash_and_recover(replay, (len(replay.deliveries) - 1) // 2)

    valid_df = transactions.with_event_time(
        filter_by_destination(replay.routed(), VALID)
    )
    written_df = windows.window_totals(valid_df).toDF(
        *windows.WINDOW_COLUMNS, "written_count", "written_amount"
    )
    report_df = replay.report.read().select(
        *windows.WINDOW_COLUMNS, *windows.METRIC_COLUMNS, "running_total"
    )
    return report_df.join(written_df, list(windows.WINDOW_COLUMNS), "full")


def start_at_latest_offsets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Start a new job at the latest offsets after the first delivery; return the routed rows."""
    replay = Replay.of_table(spark, data_dir, output)
    for delivery in replay.waiting(replay.deliveries[:1]):
        replay.deliver(delivery)
    replay.run(replay.whole_job(start_at=LATEST), replay.deliveries[1:])
    return replay.routed().select(*ROUTED_COLUMNS)


def resume_after_data_loss(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expire the third delivery while the job is down; return both outputs after it resumes."""
    replay = Replay.of_table(spark, data_dir, output)
    replay.run(replay.whole_job(), replay.deliveries[:2])
    for delivery in replay.waiting(replay.deliveries[2:3]):
        replay.lose(delivery)
    replay.run(replay.whole_job(), replay.deliveries[3:])
    return replay.routed().select(*ROUTED_COLUMNS)
