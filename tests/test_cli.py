"""Test the command-line interface."""

import re
import time
from datetime import timedelta
from pathlib import Path

import pytest

from tests.builders import time_at, make_df, make_message_rows, payload, write_tables
from tests.compare import collect_sorted_rows
from txgate import cli
from txgate.jobs import JOBS
from txgate.sources.reports import ReportTable
from txgate.sources.tables import MESSAGE_SCHEMA
from txgate.sources.topics import KafkaTopic
from txgate.streaming import live
from txgate.streaming.job import Job, JobSettings
from txgate.streaming.policies import LosslessPolicy, WatermarkPolicy


def parse_service_settings(spark, *args: str) -> JobSettings:
    return cli.build_service_settings(
        spark, cli.build_parser().parse_args(["serve", "checkpoint", *args])
    )


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, *description in lines if description] == list(JOBS)


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\*\*`(\w+)`\*\*", guide, re.MULTILINE) == list(JOBS)


def test_run_writes_job_tables_and_result_to_output_dir(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", txn_messages=make_message_rows([payload()])
    )
    output_dir = tmp_path / "output"
    cli.main(["run", "batch_route_and_report", data_dir, "--output", str(output_dir)])
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "report",
        "result",
        "routed",
    ]
    assert collect_sorted_rows(spark.read.parquet(str(output_dir / "result"))) == [
        (time_at(0), time_at(60), 1, 100, 1)
    ]


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a helper that runs a job on the given payloads, reusing one output directory."""

    def run_job(
        job_name: str, *payloads: bytes, columns: tuple[str, ...]
    ) -> list[tuple]:
        input_dir = tmp_path / f"data-{len(list(tmp_path.iterdir()))}"
        data_dir = write_tables(input_dir, txn_messages=make_message_rows(payloads))
        cli.main(["run", job_name, data_dir, "--output", f"{tmp_path}/output"])
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/output/result"), *columns, "merge_action"
        )

    return run_job


def test_ledger_merges_each_input_exactly_once(run_on):
    def run_merge(*users: str) -> list[tuple]:
        return run_on(
            "merge_new_transactions", *map(payload, users), columns=("user_id",)
        )

    assert run_merge("ann") == [("ann", "inserted")]
    assert run_merge("bob") == [("ann", "untouched"), ("bob", "inserted")]
    assert run_merge("ann") == [("ann", "untouched"), ("bob", "untouched")]
    assert run_merge("ann", "cy") == [
        ("ann", "matched"),
        ("bob", "untouched"),
        ("cy", "inserted"),
    ]


def test_window_totals_count_each_transaction_exactly_once(run_on):
    def run_upsert(*users: str) -> list[tuple]:
        return run_on(
            "upsert_window_totals", *map(payload, users), columns=("total_amount",)
        )

    assert run_upsert("ann") == [(100, "inserted")]
    assert run_upsert("bob") == [(200, "updated")]
    assert run_upsert("ann") == [(200, "untouched")]
    assert run_upsert("ann", "bob", "cy") == [(300, "updated")]


def test_ingest_writes_summary_row_for_every_date(spark, tmp_path):
    for day in range(1, 26):
        partition_dir = tmp_path / "lines" / f"ingest_date=2024-03-{day:02}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part.jsonl").write_bytes(payload(time=day))
    cli.main(["ingest", f"{tmp_path}/lines", f"{tmp_path}/output"])
    assert spark.read.parquet(f"{tmp_path}/output/tally").count() == 25


def test_serve_uses_default_settings(spark):
    settings = parse_service_settings(spark)
    assert (type(settings.report), settings.report.path) == (
        ReportTable,
        "checkpoint/report-table",
    )
    assert settings == JobSettings(
        source=KafkaTopic("localhost:9092", "transactions"),
        checkpoint="checkpoint",
        valid=KafkaTopic("localhost:9092", "transactions_valid"),
        dead_letters=KafkaTopic("localhost:9092", "transactions_dlq"),
        report=settings.report,
        policy=WatermarkPolicy(timedelta(minutes=3)),
        window=timedelta(minutes=1),
        report_interval=timedelta(seconds=30),
        start_at="latest",
    )


def test_serve_options_override_default_settings(spark, tmp_path):
    options = ["--policy=lossless", "--delay=90", "--input-topic=in", "--kafka=a=b=c"]
    settings = parse_service_settings(spark, *options, f"--report={tmp_path}")
    assert settings.source == KafkaTopic("localhost:9092", "in", {"a": "b=c"})
    assert settings.policy == LosslessPolicy(timedelta(seconds=90))
    assert "payload" in settings.dead_letter_members
    assert settings.report.path == str(tmp_path)


def test_serve_runs_on_file_backed_topics_and_logs_routing_counts(
    spark, tmp_path, caplog
):
    messages_df = make_df(
        spark, make_message_rows([payload(), payload(), payload("")]), MESSAGE_SCHEMA
    )
    messages_df.write.parquet(str(tmp_path / "transactions" / "segment=0"))
    argv = [
        "serve",
        f"{tmp_path}/checkpoint",
        f"--folders={tmp_path}",
        "--start-at=earliest",
    ]
    settings = cli.build_service_settings(spark, cli.build_parser().parse_args(argv))
    with caplog.at_level("INFO", "txgate"), Job(spark, settings) as job:
        job.drain()

    assert spark.read.parquet(str(tmp_path / "transactions_valid")).count() == 1
    assert (
        "messages=3, late_rows=0, duplicate_rows=1, dlq_rows=1, valid_rows=1"
        in caplog.text
    )


def test_serve_writes_all_windows_and_updates_earlier_windows(spark, tmp_path):
    def write_segment(segment: int, payloads: list[bytes]) -> None:
        messages_df = make_df(spark, make_message_rows(payloads), MESSAGE_SCHEMA)
        messages_df.write.parquet(f"{tmp_path}/transactions/segment={segment}")

    def read_report() -> list[tuple]:
        report = ReportTable(spark, f"{tmp_path}/checkpoint/report-table")
        return collect_sorted_rows(report.read(), "window_start", "transaction_count")

    argv = [
        "serve",
        f"{tmp_path}/checkpoint",
        f"--folders={tmp_path}",
        "--start-at=earliest",
    ]
    write_segment(0, [payload(time=60 * minute) for minute in range(30)])
    cli.main([*argv, "--until-caught-up"])
    assert read_report() == [(time_at(60 * minute), 1) for minute in range(30)]

    # On this run, the service stops only after a processing-time trigger has updated the report.
    write_segment(1, [payload("bob", 60 * 27)])
    expected = [(time_at(60 * minute), 1 + (minute == 27)) for minute in range(30)]
    deadline = time.monotonic() + 120

    def is_report_updated(job: Job) -> bool:
        assert time.monotonic() < deadline
        return read_report() == expected

    args = cli.build_parser().parse_args([*argv, "--report-every=1"])
    live.serve(spark, cli.build_service_settings(spark, args), until=is_report_updated)
