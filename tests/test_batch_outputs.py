"""Test batch job outputs and the idempotency of reruns."""

import json
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    time_at,
    make_df,
    make_message_rows,
    payload,
    iso_timestamp_at,
    write_tables,
)
from tests.compare import query_rows, collect_sorted_rows, collect_sorted_values
from txgate import transactions
from txgate.plans import routing
from txgate.plans.dead_letters import repair_dead_letters
from txgate.plans.ledger import Ledger, merge_new_transactions
from txgate.plans.snapshots import MinuteTotals, upsert_window_totals
from txgate.sources.tables import SCHEMAS

DAY = 86400


def read_routed_table(spark, output_dir) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/routed")


def test_reprocessing_overwrites_valid_and_dlq_outputs(spark, tmp_path):
    messages = make_message_rows(
        [payload("ann"), payload("ann", amount=5), payload("bob", source="fax")]
    )
    data_dir = write_tables(tmp_path / "data", txn_messages=messages)
    output_dir = tmp_path / "output"
    for _ in range(2):
        report_df = routing.batch_route_and_report(spark, data_dir, str(output_dir))

    assert collect_sorted_rows(report_df) == [(time_at(0), time_at(60), 1, 100, 1)]
    routed_rows = collect_sorted_rows(
        read_routed_table(spark, output_dir), "destination", "value"
    )
    rejected_payload = payload(
        "bob", source="fax", is_valid=False, error_reason="INVALID_SOURCE"
    )
    assert [(destination, json.loads(value)) for destination, value in routed_rows] == [
        ("dlq", json.loads(rejected_payload)),
        ("valid", json.loads(payload("ann", is_valid=True))),
    ]


@pytest.mark.parametrize("limit", [routing.MAX_BROADCAST_STAMPS, 0])
def test_backfill_date_deduplicates_against_earlier_dates_and_preserves_files(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(routing, "MAX_BROADCAST_STAMPS", limit)
    rows = [
        (0, 0, time_at(0), "ann", 1, iso_timestamp_at(0), "web"),
        (0, 1, time_at(0), None, 2, None, "web"),
    ]
    routing.backfill(make_df(spark, rows, SCHEMAS["txn_archive"]), str(tmp_path))
    original_files = set(read_routed_table(spark, tmp_path).inputFiles())

    rows += [
        (0, 2, time_at(DAY), "ann", 3, iso_timestamp_at(0), "web"),
        (0, 3, time_at(DAY), None, 4, None, "web"),
        (0, 4, time_at(DAY), "bob", 5, iso_timestamp_at(0), "web"),
    ]
    archive_df = make_df(spark, rows, SCHEMAS["txn_archive"])
    for _ in range(2):
        routing.backfill_date(archive_df, str(tmp_path), date(2024, 3, 1))
    routed_df = read_routed_table(spark, tmp_path)
    assert collect_sorted_rows(routed_df, "amount", "destination") == [
        (1, "valid"),
        (2, "dlq"),
        (5, "valid"),
    ]
    assert original_files < set(routed_df.inputFiles())


def test_quality_gate_holds_only_hours_above_error_rate_threshold(spark, tmp_path):
    amounts_by_hour = {0: [1, 1, 1, 1, 0], 1: [2, 2, 2, 0]}
    rows = [
        (
            hour,
            n,
            time_at(3600 * hour),
            f"user {hour}",
            amount,
            iso_timestamp_at(n),
            "web",
        )
        for hour, amounts in amounts_by_hour.items()
        for n, amount in enumerate(amounts)
    ]
    data_dir = write_tables(tmp_path / "data", txn_archive=rows)
    output_dir = tmp_path / "output"
    for _ in range(2):
        routing.quality_gate_publish(spark, data_dir, str(output_dir))
    counts_df = (
        read_routed_table(spark, output_dir).groupBy("destination", "amount").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("dlq", 0, 2),
        ("held", 2, 3),
        ("published", 1, 4),
    ]


def test_corrupt_lines_are_quarantined_unchanged_with_file_name(spark, tmp_path):
    # Both corrupt lines are synthetic test data.
    corrupt_lines = ['  {"user_id": "cut', "[1, 2]"]
    input_file = tmp_path / "lines" / "ingest_date=2024-02-29" / "part.jsonl"
    input_file.parent.mkdir(parents=True)
    input_file.write_text(
        "\n".join([payload().decode(), payload(amount="5").decode(), *corrupt_lines])
    )

    summary_df = routing.ingest_json_folder(
        spark, str(tmp_path / "lines"), str(tmp_path / "output")
    )
    assert collect_sorted_rows(summary_df) == [(date(2024, 2, 29), 4, 2, 1, 1, 100)]
    quarantine_df = read_routed_table(spark, tmp_path / "output").filter(
        "destination = 'quarantine'"
    )
    assert collect_sorted_values(quarantine_df, "corrupt_line") == corrupt_lines
    assert all(
        name.endswith("/part.jsonl")
        for name in collect_sorted_values(quarantine_df, "file_name")
    )


def test_repaired_dead_letters_are_written_for_replay_in_input_format(spark, tmp_path):
    repairable_payload = payload(
        "ann", source=" WEB", timestamp="2024-02-29 07:00:00+07:00"
    )
    dead_letters = make_message_rows(
        [repairable_payload, payload("bob", source="Pos", amount=0)]
    )
    data_dir = write_tables(tmp_path / "data", dlq_messages=dead_letters)
    output_dir = tmp_path / "output"
    for _ in range(2):
        repair_dead_letters(spark, data_dir, str(output_dir))

    def read_messages(table: str) -> list[dict]:
        return list(
            map(
                json.loads,
                collect_sorted_values(
                    spark.read.parquet(str(output_dir / table)), "value"
                ),
            )
        )

    assert read_messages("replay") == [json.loads(payload("ann"))]
    (parked_message,) = read_messages("parked")
    assert (parked_message["source"], parked_message["error_reason"]) == (
        "pos",
        "AMOUNT_OUT_OF_RANGE",
    )


def test_ledger_is_independent_of_batch_boundaries(spark, tmp_path, odd_dir):
    ledger = Ledger(spark, str(tmp_path))
    delivered_df = transactions.read_delivered(spark, odd_dir)
    for batch_id in (0, 1, 1):
        ledger.load(delivered_df.filter(f"log_offset % 2 = {batch_id}"), batch_id)
    columns = (
        "user_id",
        "raw_timestamp",
        "amount",
        "source",
        "first_seen",
        "last_seen",
        "copies",
    )
    expected = query_rows(odd_dir, f"SELECT {', '.join(columns)} FROM ledger")
    assert collect_sorted_rows(ledger.read(), *columns) == expected


def test_merge_new_transactions_is_idempotent(spark, tmp_path, odd_dir):
    columns = (
        "user_id",
        "raw_timestamp",
        "amount",
        "source",
        "first_seen",
        "last_seen",
    )
    first_run_rows = collect_sorted_rows(
        merge_new_transactions(spark, odd_dir, str(tmp_path)), *columns
    )
    rerun_df = merge_new_transactions(spark, odd_dir, str(tmp_path))
    assert collect_sorted_rows(rerun_df, *columns) == first_run_rows
    assert "inserted" not in collect_sorted_values(rerun_df, "merge_action")


def test_interrupted_increment_is_applied_by_next_run(spark, tmp_path, monkeypatch):
    def run_upsert(user: str) -> DataFrame:
        data_dir = write_tables(
            tmp_path / user, txn_messages=make_message_rows([payload(user)])
        )
        return upsert_window_totals(spark, data_dir, f"{tmp_path}/output")

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(MinuteTotals, "_add")
        run_upsert("ann")
    assert collect_sorted_values(run_upsert("bob"), "transaction_count") == [2]


def test_existing_totals_reject_different_initial_snapshot(spark, tmp_path):
    def upsert_from_snapshot(count: int) -> None:
        snapshots = [(0, 0, time_at(60), time_at(0), time_at(60), count, 100)]
        data_dir = write_tables(tmp_path / f"data-{count}", window_snapshots=snapshots)
        upsert_window_totals(spark, data_dir, f"{tmp_path}/output")

    upsert_from_snapshot(1)
    upsert_from_snapshot(1)
    with pytest.raises(ValueError, match="did not start from"):
        upsert_from_snapshot(2)
