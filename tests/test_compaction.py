"""Test that compaction preserves every message, even when interrupted."""

from datetime import date

import pytest

from tests.builders import time_at, make_df
from tests.compare import collect_sorted_rows
from txgate import cli
from txgate.plans import compaction
from txgate.plans.compaction import TopicArchive, compact_archive
from txgate.sources.folders import Folder
from txgate.sources.tables import MESSAGE_SCHEMA

# Synthetic messages, six hours apart, with duplicate, malformed and null payloads.
MESSAGES = [
    (0, n, time_at(6 * 3600 * n), [b"{}", b"\xff", None][n % 3]) for n in range(10)
]


def list_valid_parquet_files(archive_dir) -> set:
    return set((archive_dir / "valid").rglob("*.parquet"))


@pytest.fixture
def archive(spark, tmp_path) -> TopicArchive:
    topic_archive = TopicArchive(spark, str(tmp_path))
    for batch_id, rows in [(0, MESSAGES[:3]), (1, MESSAGES[3:]), (1, MESSAGES[3:])]:
        topic_archive.append("valid", make_df(spark, rows, MESSAGE_SCHEMA), batch_id)
    return topic_archive


def test_compacts_closed_partitions_once_and_skips_open_partition(archive, tmp_path):
    open_partition_files = {
        file for file in list_valid_parquet_files(tmp_path) if "03-02" in str(file)
    }
    assert collect_sorted_rows(compact_archive(archive, messages_per_file=3)) == [
        ("valid", date(2024, 2, 29), "compacted", 4, 5, 4, 2),
        ("valid", date(2024, 3, 1), "compacted", 4, 4, 4, 2),
        ("valid", date(2024, 3, 2), "open", 2, 2, 2, 2),
    ]
    files = list_valid_parquet_files(tmp_path)
    archive.compact()
    assert (
        open_partition_files < files == set(tmp_path.rglob("*.parquet"))
        and len(files) == 6
    )
    assert collect_sorted_rows(archive.read().drop("topic", "file")) == MESSAGES


@pytest.mark.parametrize("step", [(compaction, "fingerprint"), (Folder, "retire")])
def test_rerun_completes_interrupted_compaction(
    spark, archive, tmp_path, monkeypatch, step
):
    def simulate_outage(*_):
        raise OSError("planned outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*step, simulate_outage)
        archive.compact()
    assert collect_sorted_rows(archive.read().drop("topic", "file")) == MESSAGES

    cli.main(["compact", str(tmp_path), str(tmp_path / "_output")])
    assert len(list_valid_parquet_files(tmp_path)) == 4
    assert (
        collect_sorted_rows(
            spark.read.parquet(*map(str, list_valid_parquet_files(tmp_path)))
        )
        == MESSAGES
    )


def test_fingerprint_mismatch_preserves_original_files(archive, tmp_path, monkeypatch):
    original_files = list_valid_parquet_files(tmp_path)
    monkeypatch.setattr(compaction, "fingerprint", lambda df: "something else")
    with pytest.raises(RuntimeError, match="would not hold"):
        archive.compact()
    assert set(tmp_path.rglob("*.parquet")) == original_files
