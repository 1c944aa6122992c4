"""End-to-end streaming job: read, deduplicate, validate, route to two topics, and report."""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txgate import transactions
from txgate.functions.times import MINUTE, interval
from txgate.operators.rules import DEAD_LETTER, VALID, filter_by_destination
from txgate.session import run_concurrently, with_settings
from txgate.sources.ownership import claim_outputs
from txgate.sources.tables import POSITION_COLUMNS
from txgate.sources.topics import EARLIEST, LATEST, Output, Source
from txgate.streaming.gate import Batch, PolicyProcessor
from txgate.streaming.monitors import Monitor, complete_report
from txgate.streaming.policies import Policy, WatermarkPolicy

Sink = Callable[[Batch], None]

# Fields a dead letter needs so that the original message can be located or replayed.
RECOVERY_FIELDS = (*POSITION_COLUMNS, "ingest_time", "payload")

_POLL_SECONDS = 0.1
_HOUSEKEEPING_SECONDS = 1.0

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobSettings:
    """Source, policy and output configuration for a job. All outputs are optional.

    `start_at` applies only to a new checkpoint. `*_members` are journal columns appended to each
    output message after the four transaction fields and the validation result. `sinks` receive
    every batch before it is committed, and late messages are kept only if a `late` sink is set.
    `monitors` are additional queries that consume the journal. Any output with a `path` is owned
    by one checkpoint, and a job fails to start if another checkpoint owns one of its folders.
    """

    source: Source
    checkpoint: str
    valid: Output | None = None
    dead_letters: Output | None = None
    report: Output | None = None
    policy: Policy = WatermarkPolicy()
    window: timedelta = MINUTE
    routing_interval: timedelta = timedelta(0)
    report_interval: timedelta = timedelta(seconds=30)
    start_at: str = LATEST
    valid_members: Sequence[str] = ()
    dead_letter_members: Sequence[str] = ()
    late: Sink | None = None
    sinks: Sequence[Sink] = ()
    monitors: Sequence[Monitor] = ()

    def __post_init__(self) -> None:
        if self.start_at not in (LATEST, EARLIEST):
            raise ValueError(
                f"start_at must be {LATEST!r} or {EARLIEST!r}, got {self.start_at!r}"
            )

    def checkpoint_of(self, query_name: str) -> str:
        return f"{self.checkpoint}/{query_name}"

    def output_paths(self) -> list[str]:
        outputs = (
            self.valid,
            self.dead_letters,
            self.report,
            self.late,
            *self.sinks,
            *self.monitors,
        )
        return [output.path for output in outputs if getattr(output, "path", None)]


def _create_topic_sink(
    topic: Output, destination: str, extra_columns: Sequence[str]
) -> Sink:
    message = transactions.encode_message(
        [*transactions.VALIDATION_FIELD_TYPES, *extra_columns]
    )

    def publish(batch: Batch) -> None:
        topic.publish(
            filter_by_destination(batch.rows, destination).select(message), batch.id
        )

    return publish


class Job:
    """Context manager that starts a routing query and its monitors, and stops them together."""

    def __init__(self, spark: SparkSession, settings: JobSettings):
        self._spark = spark
        self._settings = settings
        claim_outputs(spark, settings.checkpoint, settings.output_paths())
        journal_path = settings.checkpoint_of("journal")
        keep_late = settings.late is not None
        self._gate = PolicyProcessor(
            spark, journal_path, settings.policy, keep_late=keep_late
        )
        routes = [
            (settings.valid, VALID, settings.valid_members),
            (settings.dead_letters, DEAD_LETTER, settings.dead_letter_members),
        ]
        self._sinks = [
            *(_create_topic_sink(*route) for route in routes if route[0]),
            *settings.sinks,
        ]
        if keep_late:
            self._sinks.append(settings.late)
        self._monitors = list(settings.monitors)
        if settings.report:
            report_monitor = complete_report(
                settings.report, settings.window, settings.report_interval
            )
            self._monitors.append(report_monitor)
        self._router: StreamingQuery | None = None
        self._followers: dict[Monitor, StreamingQuery] = {}

    def __enter__(self) -> "Job":
        try:
            for monitor in self._monitors:
                self._follow(monitor, processingTime=interval(monitor.interval))
            self._router = self._start_router()
        except BaseException:
            self.stop()
            raise
        return self

    def __exit__(self, *_) -> None:
        self.stop()

    @property
    def queries(self) -> list[StreamingQuery]:
        return [query for query in (self._router, *self._followers.values()) if query]

    def drain(self) -> None:
        """Block until all available input has reached the topics, sinks and `in_step` monitors."""
        self._router.processAllAvailable()
        for monitor, query in self._followers.items():
            if monitor.in_step:
                query.processAllAvailable()
        self._raise_any_failure()

    def finish(self) -> None:
        """Flush all outputs without waiting for the next processing-time trigger, then stop."""
        self.drain()
        self._router.stop()
        for monitor in self._monitors:
            if monitor.interval:
                _stop_between_triggers(self._followers[monitor])
                self._raise_any_failure()
                self._follow(monitor, availableNow=True).awaitTermination()
            else:
                self._followers[monitor].processAllAvailable()
        self.stop()
        self._expire_journal()

    def await_termination(
        self,
        timeout: timedelta | None = None,
        until: Callable[["Job"], bool] | None = None,
    ) -> None:
        """Block until a query ends or `timeout` elapses. If one fails, stop all and raise its error.

        Journal batches that are no longer needed are removed while waiting. The job finishes as
        soon as `until` returns true.
        """
        deadline = time.monotonic() + (
            float("inf") if timeout is None else timeout.total_seconds()
        )
        while all(query.isActive for query in self.queries):
            if until and until(self):
                self.finish()
                break
            self._expire_journal()
            remaining = deadline - time.monotonic()
            if remaining <= 0:
                return
            time.sleep(
                min(remaining, _POLL_SECONDS if until else _HOUSEKEEPING_SECONDS)
            )
        self.stop()
        self._raise_any_failure()

    def stop(self) -> None:
        """Stop all queries immediately. An interrupted batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()

    def _start_router(self) -> StreamingQuery:
        settings = self._settings
        stream_df = settings.source.subscribe(
            self._spark, settings.start_at, settings.checkpoint
        )
        writer = self._gate.check(stream_df).writeStream.foreachBatch(self._route)
        return self._start(
            writer, "router", processingTime=interval(settings.routing_interval)
        )

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = self._gate.admit(batch_df, batch_id)
        run_concurrently(self._spark, *(partial(sink, batch) for sink in self._sinks))
        _log.info("batch %d: %s", batch_id, batch.counts)

    def _follow(self, monitor: Monitor, **trigger_options) -> StreamingQuery:
        journal_df = self._gate.journal.read_stream(
            with_settings(self._spark, monitor.spark_settings)
        )
        journal_df = journal_df.observe("journal", F.max("batch").alias("batch"))
        self._followers[monitor] = self._start(
            monitor.writer(journal_df), monitor.name, **trigger_options
        )
        return self._followers[monitor]

    def _start(
        self, writer: DataStreamWriter, name: str, **trigger_options
    ) -> StreamingQuery:
        checkpoint = self._settings.checkpoint_of(name)
        return writer.trigger(**trigger_options).start(
            queryName=checkpoint, checkpointLocation=checkpoint
        )

    def _raise_any_failure(self) -> None:
        for query in self.queries:
            if failure := query.exception():
                raise failure

    def _expire_journal(self) -> None:
        """Expire old batches, except those unread by a monitor or needed to retry the last batch."""
        router_progress = self._router.lastProgress
        consumed_ids = [
            _last_consumed_batch_id(query) for query in self._followers.values()
        ]
        self._gate.expire(
            before=min(
                [router_progress.batchId - 1 if router_progress else 0, *consumed_ids]
            )
        )


def _last_consumed_batch_id(query: StreamingQuery) -> int:
    progress = query.lastProgress
    metrics = progress and progress.observedMetrics.get("journal")
    return (metrics and metrics["batch"]) or 0


def _stop_between_triggers(query: StreamingQuery) -> None:
    while query.isActive and query.status["isTriggerActive"]:
        time.sleep(_POLL_SECONDS)
    query.stop()
