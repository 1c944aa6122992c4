"""Stateful streaming queries that consume a job's journal on independent triggers."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from txgate.operators import windows
from txgate.operators.rules import VALID, filter_by_destination
from txgate.session import cached
from txgate.sources.topics import Output
from txgate.sources.versioned_table import UpdateId, VersionedTable

# For state that grows with time rather than data volume, such as per-minute totals.
# Each state partition writes files on every trigger, so thousands of them would only add overhead.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

_log = logging.getLogger(__name__)


def large_state_settings(num_partitions: int) -> dict[str, str]:
    """Return RocksDB settings for state that grows with data volume and may exceed executor heaps.

    The partition count is fixed for the lifetime of a checkpoint. One per cluster core is best.
    """
    prefix = "spark.sql.streaming.stateStore"
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        f"{prefix}.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{prefix}.rocksdb.trackTotalNumberOfRows": "false",
    }


@dataclass(frozen=True, eq=False)
class Monitor:
    """A streaming query over the journal, with optional Spark setting overrides.

    With no interval it runs as rows arrive. If `in_step` is set, draining the job waits for it.
    `path` is its dedicated output folder, if any.
    """

    name: str
    writer: Callable[[DataFrame], DataStreamWriter]
    interval: timedelta = timedelta(0)
    spark_settings: Mapping[str, str] = field(default_factory=dict)
    in_step: bool = False
    path: str | None = None


def complete_report(
    output: Output, window_size: timedelta, trigger_interval: timedelta
) -> Monitor:
    """Build a monitor that publishes all windows and their running total when new data arrives."""

    def publish(snapshot_df: DataFrame, batch_id: int) -> None:
        with cached(snapshot_df):
            # count() evaluates every partition, which the state store needs in order to commit.
            if window_count := snapshot_df.count():
                now = F.lit(datetime.now(timezone.utc))
                output.publish(windows.report(snapshot_df, now), batch_id)
                _log.info("report %d: %d windows", batch_id, window_count)

    def build_writer(journal_df: DataFrame) -> DataStreamWriter:
        totals_df = windows.window_totals(
            filter_by_destination(journal_df, VALID), window_size
        )
        return totals_df.writeStream.outputMode("complete").foreachBatch(publish)

    return Monitor("report", build_writer, trigger_interval, SMALL_STATE_SETTINGS)


def replace_table(agg_df: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Overwrite a table with the complete result of a streaming aggregation on every trigger."""
    return _foreach_batch_writer(agg_df, "complete", table.replace)


def upsert_table(
    agg_df: DataFrame, table: VersionedTable, keys: list[str]
) -> DataStreamWriter:
    """Upsert the changed rows of a streaming aggregation on every trigger."""
    return _foreach_batch_writer(
        agg_df, "update", lambda df, update_id: table.upsert(df, keys, update_id)
    )


def _foreach_batch_writer(
    agg_df: DataFrame,
    output_mode: str,
    apply_update: Callable[[DataFrame, UpdateId], bool],
) -> DataStreamWriter:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not apply_update(batch_df, UpdateId("stream", batch_id)):
            # The table already has this batch, but the state store commits only if it is evaluated.
            batch_df.count()

    return agg_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
