"""Tests for the streaming job: reporting, restarts, failure handling and cleanup."""

import time
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import time_at, payload, make_replay, write_tables
from tests.compare import query_rows, collect_sorted_rows, collect_sorted_values
from txgate.functions.times import MINUTE
from txgate.operators.windows import WINDOW_COLUMNS, METRIC_COLUMNS
from txgate.sources.ownership import OutputOwnershipError
from txgate.sources.reports import PrintedReport
from txgate.sources.topics import EARLIEST, LATEST
from txgate.streaming import drills
from txgate.streaming.alerts import stream_reject_rate_alerts
from txgate.streaming.drills import crash_and_recover
from txgate.streaming.job import Job
from txgate.streaming.outcomes import stream_valid_topic
from txgate.streaming.totals import ReportHistory, closed_windows, stream_window_report
from txgate.streaming.users import UserTotals, stream_user_sessions
from txgate.transactions import ALLOWED_DELAY

REPORT_COLUMNS = ("window_start", *METRIC_COLUMNS, "running_total")


class FailingOutput:
    def publish(self, df, batch_id):
        raise OSError("planned outage")


def test_final_report_has_all_windows_and_single_timestamp(spark, data_dir):
    started_at = datetime.now(timezone.utc).replace(tzinfo=None)
    report_df = stream_window_report(spark, data_dir)
    expected = query_rows(data_dir, "SELECT * FROM stream_report")
    assert (
        collect_sorted_rows(
            report_df, *WINDOW_COLUMNS, *METRIC_COLUMNS, "running_total"
        )
        == expected
    )
    timestamps = set(collect_sorted_values(report_df, "timestamp"))
    assert len(timestamps) == min(len(expected), 1) and all(
        ts > started_at for ts in timestamps
    )


def test_report_uses_configured_trigger_interval_and_window_size(spark, tmp_path):
    replay = make_replay(
        spark, tmp_path, [payload(time=0), payload(time=299), payload(time=300)]
    )
    settings = replay.whole_job(
        window=timedelta(minutes=5), report_interval=timedelta(seconds=1)
    )
    with Job(spark, settings) as job:
        replay.feed(job, replay.deliveries)
        deadline = time.monotonic() + 120
        while replay.report.read().isEmpty() and time.monotonic() < deadline:
            job.await_termination(timedelta(seconds=0.2))
    assert collect_sorted_rows(replay.report.read(), *REPORT_COLUMNS) == [
        (time_at(0), 2, 200, 2),
        (time_at(300), 1, 100, 3),
    ]


def test_no_report_before_first_valid_transaction(spark, tmp_path, capfd):
    replay = make_replay(
        spark, tmp_path, [payload(amount=0)], [payload("bob", amount=4321)]
    )
    settings = replay.settings(report=PrintedReport(spark, replay.folder / "printed"))
    replay.run(settings, replay.deliveries[:1])
    assert capfd.readouterr().out == ""
    replay.run(settings, replay.deliveries[1:])
    assert "4321" in capfd.readouterr().out


def test_restart_restores_offsets_watermark_dedup_state_and_totals(spark, tmp_path):
    duplicate = payload("ann", 600)
    late = payload("late", 0)
    replay = make_replay(
        spark, tmp_path, [duplicate], [duplicate, late, payload("bob", 601)]
    )
    first_delivery, second_delivery = replay.deliveries
    replay.deliver(first_delivery)
    replay.run(replay.whole_job(start_at=EARLIEST), [])
    # Delivered while the job is down. Checkpointed offsets take precedence over start_at=LATEST.
    replay.deliver(second_delivery)
    for _ in range(2):
        replay.run(replay.whole_job(start_at=LATEST), [])
        assert collect_sorted_rows(replay.routed(), "user_id", "batch") == [
            ("ann", 0),
            ("bob", 1),
        ]
        assert collect_sorted_rows(replay.report.read(), *REPORT_COLUMNS) == [
            (time_at(600), 2, 200, 2)
        ]


def test_crash_recovery_writes_output_exactly_once(spark, tmp_path):
    deliveries = ([payload("good", n), payload("bad", n, amount=0)] for n in range(3))
    replay = make_replay(spark, tmp_path, *deliveries)
    crash_and_recover(replay, batch_id=1)
    expected = [
        (destination, batch) for destination in ("dlq", "valid") for batch in range(3)
    ]
    assert collect_sorted_rows(replay.routed(), "destination", "batch") == expected
    assert collect_sorted_rows(replay.report.read(), *REPORT_COLUMNS) == [
        (time_at(0), 3, 300, 3)
    ]


def test_crash_drill_raises_if_job_does_not_crash(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(drills.CrashAfterWriteOutput, "publish", lambda *_: None)
    with pytest.raises(RuntimeError, match="did not crash"):
        crash_and_recover(make_replay(spark, tmp_path, [payload()]), batch_id=0)


def test_skips_input_deleted_after_offsets_are_logged(spark, tmp_path, monkeypatch):
    replay = make_replay(spark, tmp_path, [payload("lost")], [payload("bob")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Job, "_route", FailingOutput.publish)
        replay.run(replay.settings(valid=replay.valid))
    assert (tmp_path / "checkpoint" / "router" / "offsets" / "0").exists()

    original_route = Job._route

    def expire_input_then_route(job, messages_df, batch_id):
        if batch_id == 0:
            replay.expire(replay.deliveries[0])
        original_route(job, messages_df, batch_id)

    monkeypatch.setattr(Job, "_route", expire_input_then_route)
    replay.run(replay.settings(valid=replay.valid))
    assert collect_sorted_values(replay.routed(), "user_id") == ["bob"]


def test_new_checkpoint_cannot_reuse_existing_output_dirs(spark, tmp_path):
    replay = make_replay(spark, tmp_path, [payload()])
    sinks = [UserTotals(spark, replay.folder / "users")]
    replay.run(replay.whole_job(sinks=sinks))
    for output in (
        {"valid": replay.valid},
        {"report": replay.report},
        {"sinks": sinks},
    ):
        with pytest.raises(OutputOwnershipError):
            Job(
                spark,
                replace(replay.settings(**output), checkpoint=replay.folder / "new"),
            )
    assert not (tmp_path / "new" / "router").exists()


def test_replay_resumes_from_pending_deliveries(spark, tmp_path):
    deliveries = [payload("ann")], [payload("ann"), payload("bob")]
    initial = make_replay(spark, tmp_path, *deliveries)
    initial.run(initial.settings(valid=initial.valid), initial.deliveries[:1])
    resumed = make_replay(spark, tmp_path, *deliveries)
    resumed.run(resumed.settings(valid=resumed.valid))
    assert collect_sorted_rows(resumed.routed(), "user_id", "batch") == [
        ("ann", 0),
        ("bob", 1),
    ]
    with pytest.raises(ValueError, match="other messages"):
        make_replay(spark, tmp_path, [payload("cy")])


@pytest.mark.parametrize(
    "job", [stream_valid_topic, stream_reject_rate_alerts, drills.restart_after_stop]
)
def test_replay_job_is_idempotent(spark, tmp_path, job):
    messages = [
        (0, n, time_at(n // 10 * 86400), payload(time=n, amount=n % 2))
        for n in range(20)
    ]
    data_dir = write_tables(tmp_path / "data", txn_messages=messages)
    output = f"{tmp_path}/output"
    first_run_rows = collect_sorted_rows(job(spark, data_dir, output))
    assert (
        first_run_rows
        and collect_sorted_rows(job(spark, data_dir, output)) == first_run_rows
    )


@pytest.mark.parametrize("output", ["dead_letters", "report"])
def test_output_failure_stops_all_queries(spark, tmp_path, output):
    replay = make_replay(spark, tmp_path, [payload()])
    settings = replay.whole_job(
        report_interval=timedelta(0), **{output: FailingOutput()}
    )
    with Job(spark, settings) as job:
        replay.deliver(replay.deliveries[0])
        with pytest.raises(StreamingQueryException, match="planned outage"):
            job.await_termination(timedelta(minutes=2))
        assert not any(query.isActive for query in job.queries)


def test_removes_consumed_journal_batches_after_keys_expire(spark, tmp_path):
    replay = make_replay(
        spark, tmp_path, *([payload(time=n)] for n in (0, 1, 200, 201, 202))
    )
    replay.run(replay.settings(valid=replay.valid))
    batch_dirs = sorted(
        path.name for path in (tmp_path / "checkpoint" / "journal").iterdir()
    )
    assert batch_dirs == ["batch=2", "batch=3", "batch=4"]
    assert replay.valid.batch_ids() == [0, 1, 2, 3, 4]


def test_user_totals_writes_only_updated_users_between_compactions(spark, tmp_path):
    initial_batch = [payload(f"user {n}") for n in range(20)]
    replay = make_replay(
        spark, tmp_path, initial_batch, *([payload("user 0", n)] for n in range(1, 6))
    )
    user_totals = UserTotals(spark, replay.folder / "users", compact_every=2)
    replay.run(replay.settings(sinks=[user_totals]))
    batch_counts_df = spark.read.parquet(user_totals.path).groupBy("batch").count()
    assert collect_sorted_rows(batch_counts_df) == [(2, 20), (3, 1), (4, 20), (5, 1)]
    assert collect_sorted_values(user_totals.read(), "transaction_count") == [
        1
    ] * 19 + [6]


def test_sinks_are_idempotent_per_batch(spark, tmp_path):
    newer = payload(time=100, amount=1, source=None)
    older = payload(time=50, amount=2)
    replay = make_replay(spark, tmp_path, [newer], [older])
    user_totals = UserTotals(spark, replay.folder / "users")
    history = ReportHistory(spark, replay.folder / "history", replay.period)

    def write_batch_twice(batch):
        for sink in (user_totals, history) * 2:
            sink(batch)

    replay.run(replay.settings(sinks=[write_batch_twice]))
    assert collect_sorted_rows(user_totals.read()) == [
        ("ann", 2, 3, time_at(50), time_at(100), 1, None)
    ]
    assert collect_sorted_rows(history.read(), "delivery_start", *REPORT_COLUMNS) == [
        (time_at(0), time_at(60), 1, 1, 1),
        (time_at(60), time_at(0), 1, 2, 1),
        (time_at(60), time_at(60), 1, 1, 2),
    ]


def test_closed_windows_are_written_once_and_evicted_from_state(spark, tmp_path):
    rejected = payload(time=300, amount=0)
    replay = make_replay(
        spark, tmp_path, [payload(time=0), payload(time=120)], [rejected]
    )
    monitor = closed_windows(replay.folder / "closed", MINUTE, ALLOWED_DELAY)
    settings = replay.settings(monitors=[monitor])
    replay.run(settings)

    assert collect_sorted_rows(spark.read.parquet(replay.folder / "closed")) == [
        (time_at(0), time_at(60), 1, 100)
    ]
    state_df = spark.read.format("statestore").load(
        settings.checkpoint_of(monitor.name)
    )
    assert state_df.count() == 2


def test_later_arrival_merges_two_sessions(spark, tmp_path):
    arrival_and_event_times = [(0, 0), (0, 181), (0, -181), (6 * 3600, 180)]
    messages = [
        (0, offset, time_at(arrival_time), payload(time=event_time))
        for offset, (arrival_time, event_time) in enumerate(arrival_and_event_times)
    ]
    sessions_df = stream_user_sessions(
        spark, write_tables(tmp_path, txn_messages=messages)
    )
    assert collect_sorted_rows(
        sessions_df, "session_start", "session_end", "transaction_count"
    ) == [
        (time_at(-181), time_at(-181), 1),
        (time_at(0), time_at(181), 3),
    ]


def test_rejects_unknown_starting_position(spark, tmp_path):
    with pytest.raises(ValueError, match="start_at"):
        make_replay(spark, tmp_path).settings(start_at="middle")
