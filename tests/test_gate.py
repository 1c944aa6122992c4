"""Test how each policy handles late, duplicate and future-dated messages across micro-batches."""

from datetime import datetime, timedelta

import pytest
from pyspark import TaskContext

from tests.builders import time_at, make_df, make_message_rows, payload
from tests.compare import collect_sorted_rows, count_scanned_rows, collect_sorted_values
from txgate.functions.times import to_micros
from txgate.operators.rules import filter_by_destination
from txgate.sources.tables import MESSAGE_SCHEMA
from txgate.streaming import gate as gate_module
from txgate.streaming.gate import Batch, BatchCounts, PolicyProcessor
from txgate.streaming.policies import LosslessPolicy, Policy, WatermarkPolicy

# Synthetic payloads that cannot be parsed.
JUNK, MORE_JUNK = b"junk", b"\xff\x00"


@pytest.fixture
def admit(spark, tmp_path):
    """Process each batch with a new PolicyProcessor, so only persisted state carries over."""

    def process_batches(
        policy: Policy, *payload_batches: list, keep_late: bool = True
    ) -> list[Batch]:
        rows = iter(make_message_rows(*payload_batches))
        batches = []
        for batch_id, payloads in enumerate(payload_batches):
            processor = PolicyProcessor(
                spark, str(tmp_path), policy, keep_late=keep_late
            )
            messages_df = make_df(spark, [next(rows) for _ in payloads], MESSAGE_SCHEMA)
            batches.append(processor.admit(processor.check(messages_df), batch_id))
        return batches

    return process_batches


def routed(batch: Batch, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        batch.rows.dropna(subset="destination"), "user_id", *columns
    )


def get_user_ids_by_outcome(batch: Batch, outcome: str) -> list[str]:
    return collect_sorted_values(
        batch.rows.filter(batch.rows.fate == outcome), "user_id"
    )


def test_deduplication_keeps_first_arrival_even_if_invalid(admit):
    first, second = admit(
        WatermarkPolicy(),
        [
            payload("ann", amount=0),
            payload("ann"),
            payload("bob", amount=1),
            payload("bob"),
        ],
        [payload("ann"), payload("bob"), payload("Bob")],
    )
    assert routed(first, "amount", "destination") == [
        ("ann", 0, "dlq"),
        ("bob", 1, "valid"),
    ]
    assert routed(second) == [("Bob",)]
    assert first.counts == BatchCounts(
        4, late_rows=0, duplicate_rows=2, dlq_rows=1, valid_rows=1
    )
    assert second.counts == BatchCounts(
        3, late_rows=0, duplicate_rows=2, dlq_rows=0, valid_rows=1
    )


def test_invalid_message_advances_watermark_and_boundary_event_is_late(admit):
    first, second = admit(
        WatermarkPolicy(delay=timedelta(seconds=10)),
        [payload("ancient", -(10**8)), payload("invalid", 1000, source="fax")],
        [
            payload("edge", 990),
            payload("inside", 991),
            payload("untimed", timestamp="soon"),
        ],
    )
    assert get_user_ids_by_outcome(first, "late") == []
    assert get_user_ids_by_outcome(second, "late") == ["edge"]
    assert routed(second) == [("inside",), ("untimed",)]


def test_dedup_keys_are_retained_until_watermark_passes(admit):
    *_, third, fourth = admit(
        WatermarkPolicy(),
        [payload("ann", 0)],
        [],
        [payload("ann", 0), payload("bob", 500)],
        [payload("ann", 0)],
    )
    assert (third.counts.duplicate_rows, routed(third)) == (1, [("bob",)])
    assert (fourth.counts.duplicate_rows, get_user_ids_by_outcome(fourth, "late")) == (
        0,
        ["ann"],
    )


@pytest.mark.parametrize("limit", [gate_module.MAX_BROADCAST_KEYS, 0])
def test_small_batch_writes_only_its_own_rows(admit, monkeypatch, limit):
    monkeypatch.setattr(gate_module, "MAX_BROADCAST_KEYS", limit)
    minute_batches = [
        [
            payload(f"user {n}", 60 * minute + second)
            for second in range(60)
            for n in range(50)
        ]
        for minute in range(3)
    ]
    new_payloads = [payload(f"user {n}", 180) for n in range(50)]
    *_, small_batch = admit(
        WatermarkPolicy(),
        *minute_batches,
        [*new_payloads, minute_batches[0][-1], minute_batches[2][0]],
    )
    assert small_batch.rows.count() == 50
    assert small_batch.counts == BatchCounts(
        52, late_rows=0, duplicate_rows=2, dlq_rows=0, valid_rows=50
    )


def test_only_batches_with_overlapping_event_times_are_read(admit, tmp_path):
    prior_batches = [payload(time=0)], [payload(time=60)], [payload(time=120)]
    admit(WatermarkPolicy(), *prior_batches)
    # Corrupt the non-overlapping batches so that any attempt to read them fails.
    for file in tmp_path.glob("batch=[02]/*.parquet"):
        file.write_bytes(JUNK)
    *_, last = admit(
        WatermarkPolicy(), *prior_batches, [payload(time=60), payload(time=61)]
    )
    assert (last.counts.duplicate_rows, last.counts.valid_rows) == (1, 1)


@pytest.mark.parametrize("reject_repeats", [False, True])
def test_late_messages_are_counted_but_not_shuffled_or_stored(
    admit, monkeypatch, reject_repeats
):
    step_name = "_reject_repeats" if reject_repeats else "_count_repeats"
    dedup_step = getattr(gate_module, step_name)
    shuffled_dfs = []
    monkeypatch.setattr(
        gate_module, step_name, lambda df: shuffled_dfs.append(df) or dedup_step(df)
    )
    late_payloads = [payload("late", n) for n in range(20)]
    _, mixed, only_late = admit(
        WatermarkPolicy(reject_repeats=reject_repeats),
        [payload("ahead", 9000)],
        [*late_payloads, payload("punctual", 9000)],
        late_payloads,
        keep_late=False,
    )
    assert (
        collect_sorted_values(mixed.rows, "user_id") == ["punctual"]
        and only_late.rows.isEmpty()
    )
    assert (mixed.counts, only_late.counts) == (
        BatchCounts(21, 20, 0, 0, 1),
        BatchCounts(20, 20, 0, 0, 0),
    )
    assert not any(
        "late" in collect_sorted_values(df, "user_id") for df in shuffled_dfs
    )


def test_keep_late_adds_one_spark_job_once_watermark_is_set(spark, tmp_path):
    sc = spark.sparkContext
    rows = make_message_rows(
        [payload("ahead", 9000)], [payload("late"), payload("punctual", 9000)]
    )

    def count_jobs(keep_late: bool, batch_id: int, messages: list) -> int:
        state_dir = str(tmp_path / str(keep_late))
        processor = PolicyProcessor(
            spark, state_dir, WatermarkPolicy(), keep_late=keep_late
        )
        sc.setLocalProperty("spark.jobGroup.id", f"{state_dir}/{batch_id}")
        try:
            processor.admit(
                processor.check(make_df(spark, messages, MESSAGE_SCHEMA)), batch_id
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(f"{state_dir}/{batch_id}"))

    extra_jobs = [
        count_jobs(True, *batch) - count_jobs(False, *batch)
        for batch in enumerate([rows[:1], rows[1:]])
    ]
    assert extra_jobs == [0, 1]


def test_duplicate_and_invalid_late_messages_are_all_retained(admit):
    late_payloads = [payload("twice"), payload("twice"), payload(None)]
    *_, mixed, only_late, empty = admit(
        WatermarkPolicy(),
        [None],
        [payload("ahead", 9000)],
        [*late_payloads, JUNK, None],
        late_payloads,
        [],
    )
    for batch in (mixed, only_late):
        late_rows = collect_sorted_rows(
            batch.rows.filter("fate = 'late'"), "user_id", "is_valid", "payload"
        )
        assert late_rows == [
            ("twice", True, late_payloads[0]),
            ("twice", True, late_payloads[1]),
            (None, False, late_payloads[2]),
        ]
    assert (mixed.counts, only_late.counts) == (
        BatchCounts(5, 3, 1, 1, 0),
        BatchCounts(3, 3, 0, 0, 0),
    )
    assert empty.rows.isEmpty() and empty.counts == BatchCounts(0, 0, 0, 0, 0)


def test_messages_without_event_time_are_deduplicated_only_within_batch(admit):
    first, second = admit(WatermarkPolicy(), [JUNK, None, payload()], [MORE_JUNK, JUNK])
    assert routed(first, "copies") == [("ann", 1), (None, 2)]
    assert routed(second, "copies") == [(None, 2)]


def test_rejected_duplicates_keep_their_own_validation_errors(admit):
    first, second = admit(
        WatermarkPolicy(reject_repeats=True),
        [payload(), payload(amount=0)],
        [payload(amount=7)],
    )
    assert routed(first, "amount", "error_reason") == [
        ("ann", 0, "AMOUNT_OUT_OF_RANGE | DUPLICATE_EVENT"),
        ("ann", 100, None),
    ]
    assert routed(second, "amount", "error_reason") == [("ann", 7, "DUPLICATE_EVENT")]


@pytest.mark.parametrize(
    ("max_lead", "reasons", "late"),
    [
        (None, [None], ["punctual"]),
        (timedelta(minutes=3), ["FUTURE_TIMESTAMP"] * 2, []),
    ],
)
def test_max_lead_prevents_future_timestamps_from_advancing_watermark(
    admit, max_lead, reasons, late
):
    first, second = admit(
        WatermarkPolicy(max_lead=max_lead),
        [payload("ahead", 9000)] * 2,
        [payload("punctual", 60)],
    )
    assert collect_sorted_values(first.rows, "error_reason") == reasons
    assert get_user_ids_by_outcome(second, "late") == late


def test_lossless_policy_routes_every_message_and_preserves_rejected_payloads(admit):
    late = payload("late", -500)
    mistyped = payload("mistyped", amount="5")
    first, second = admit(
        LosslessPolicy(), [payload(), JUNK, JUNK], [payload(), late, mistyped]
    )
    malformed_row = (None, "MISSING_MANDATORY_FIELD | INVALID_TIMESTAMP_FORMAT", JUNK)
    assert routed(first, "error_reason", "payload") == [
        ("ann", None, None),
        malformed_row,
        malformed_row,
    ]
    assert routed(second, "error_reason", "payload") == [
        ("ann", "DUPLICATE_EVENT", payload()),
        ("late", "LATE_ARRIVAL", late),
        ("mistyped", "MISSING_MANDATORY_FIELD | INVALID_AMOUNT_TYPE", mistyped),
    ]


@pytest.mark.parametrize(
    ("policy", "first_partition"),
    [(LosslessPolicy(grace=timedelta(0)), 1), (LosslessPolicy(), 0)],
)
def test_detects_duplicates_from_lagging_or_new_partition(
    spark, tmp_path, policy, first_partition
):
    messages = [
        (first_partition, 0, time_at(0), payload("ann", 0)),
        (0, 1, time_at(600), payload("bob", 600)),
        (0, 2, time_at(601), payload("bob", 601)),
        (1, 3, time_at(1), payload("ann", 0)),
    ]
    processor = PolicyProcessor(spark, str(tmp_path), policy)
    for batch_id, message in enumerate(messages):
        batch = processor.admit(
            processor.check(make_df(spark, [message], MESSAGE_SCHEMA)), batch_id
        )
        processor.expire(before=batch_id)
    assert routed(batch, "error_reason") == [("ann", "DUPLICATE_EVENT")]

    newer_messages = [
        (partition, 4, time_at(9000), payload("cy", 9000)) for partition in (0, 1)
    ]
    processor.admit(processor.check(make_df(spark, newer_messages, MESSAGE_SCHEMA)), 4)
    processor.expire(before=4)
    assert processor.journal.batch_ids() == [4]


def test_each_lossless_topic_scans_only_its_own_rows(admit):
    valid_payloads = [payload(time=n) for n in range(40)]
    batch, empty = admit(
        LosslessPolicy(),
        [*valid_payloads, *valid_payloads[:7], payload(None), JUNK, None],
        [],
    )
    assert [
        count_scanned_rows(filter_by_destination(batch.rows, name))
        for name in ("valid", "dlq")
    ] == [40, 10]
    assert empty.rows.isEmpty() and empty.counts == BatchCounts(0, 0, 0, 0, 0)


def test_known_partition_clocks_update_in_one_pass_without_caching(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    rows = make_message_rows(
        [payload(time=n) for n in range(6)], [payload(time=n) for n in range(3, 9)]
    )
    first_df = make_df(spark, rows[:6], MESSAGE_SCHEMA)
    second_df = make_df(spark, rows[6:], MESSAGE_SCHEMA)
    processor = PolicyProcessor(spark, str(tmp_path), LosslessPolicy())
    processor.admit(processor.check(first_df), 0)
    monkeypatch.setattr(
        gate_module, "cached", lambda _: pytest.fail("the batch was cached")
    )
    batch = processor.admit(
        processor.check(second_df.mapInArrow(count_rows, second_df.schema)), 1
    )
    assert (rows_read.value, batch.counts) == (
        6,
        BatchCounts(6, 0, 0, dlq_rows=3, valid_rows=3),
    )


@pytest.mark.parametrize("limit", [gate_module.MAX_WATCHED_PARTITIONS, 0])
def test_tracks_max_ingest_time_for_idle_new_and_null_partitions(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(gate_module, "MAX_WATCHED_PARTITIONS", limit)
    steps = [
        ([(0, 10), (1, 20), (2, 5)], {0: 10, 1: 20, 2: 5}),
        ([(0, 30), (0, 30), (1, 15)], {0: 30, 1: 20, 2: 5}),
        ([(7, 1), (1, 40)], {0: 30, 1: 40, 2: 5, 7: 1}),
        ([(None, 2), (7, 50)], {0: 30, 1: 40, 2: 5, 7: 50, None: 2}),
        ([], {0: 30, 1: 40, 2: 5, 7: 50, None: 2}),
    ]
    processor = PolicyProcessor(spark, str(tmp_path), LosslessPolicy())
    for batch_id, (arrivals, expected_clocks) in enumerate(steps):
        rows = [
            (partition, batch_id, time_at(time), None) for partition, time in arrivals
        ]
        batch = processor.admit(
            processor.check(make_df(spark, rows, MESSAGE_SCHEMA)), batch_id
        )
        assert batch.counts.dlq_rows == len(rows)
        assert processor.journal.notes(batch_id)["clocks"] == {
            str(partition): to_micros(time_at(time) - datetime(1970, 1, 1))
            for partition, time in expected_clocks.items()
        }


def test_replayed_batch_id_returns_original_result(admit):
    admit(WatermarkPolicy(), [payload("ann")])
    (replayed,) = admit(WatermarkPolicy(), [payload("bob")])
    assert routed(replayed) == [("ann",)]


def test_task_retries_do_not_lose_or_duplicate_messages(spark, tmp_path):
    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("planned loss of a task")

    processor = PolicyProcessor(spark, str(tmp_path), WatermarkPolicy())
    messages_df = make_df(
        spark,
        make_message_rows([payload(time=n % 50) for n in range(200)]),
        MESSAGE_SCHEMA,
    )
    batch = processor.admit(
        processor.check(messages_df.mapInArrow(fail_first_attempt, messages_df.schema)),
        0,
    )
    assert collect_sorted_rows(batch.rows, "log_offset", "copies") == [
        (n, 4) for n in range(50)
    ]
