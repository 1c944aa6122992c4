"""Test that writes are atomic and idempotent, and that failed writes leave existing data intact."""

import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import time_at, make_df
from tests.compare import collect_sorted_rows, collect_sorted_values
from txgate.sources.batch_folder import BatchFolder, PartitionedBatchFolder
from txgate.sources.folders import Folder
from txgate.sources.tables import MESSAGE_SCHEMA
from txgate.sources.topics import LATEST, KafkaTopic, as_log
from txgate.sources.versioned_table import UpdateId, VersionedTable
from txgate.sources.workspace import materialize, shared_root, staging, write_table

SCHEMA = "id BIGINT, value STRING"


@pytest.fixture
def failing(spark) -> DataFrame:
    value_col = F.when(F.col("id") == 2, F.raise_error("planned failure")).otherwise(
        "new"
    )
    return spark.range(3).withColumn("value", value_col)


def test_table_is_overwritten_only_after_successful_write(spark, tmp_path, failing):
    write_table(make_df(spark, [(1, "old")], SCHEMA), str(tmp_path), "table")
    with pytest.raises(Exception, match="planned failure"):
        write_table(failing, str(tmp_path), "table")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [
        (1, "old")
    ]

    new_df = write_table(make_df(spark, [(2, "new")], SCHEMA), str(tmp_path), "table")
    assert collect_sorted_rows(new_df) == [(2, "new")]
    (superseded_path,) = tmp_path.glob("_superseded/*/table")
    assert collect_sorted_rows(spark.read.parquet(str(superseded_path))) == [(1, "old")]


def test_table_is_restored_after_crash_between_renames(
    spark, tmp_path, failing, monkeypatch
):
    write_table(make_df(spark, [(1, "old")], SCHEMA), str(tmp_path), "table")
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "reveal", lambda *_: sys.exit())
        write_table(make_df(spark, [(2, "new")], SCHEMA), str(tmp_path), "table")
    assert not (tmp_path / "table").exists()

    with pytest.raises(Exception, match="planned failure"):
        write_table(failing, str(tmp_path), "table")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [
        (1, "old")
    ]


def test_folder_refuses_to_delete_unmanaged_files(spark, tmp_path):
    (tmp_path / "foreign").touch()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).withdraw("foreign")
    assert (tmp_path / "foreign").exists()


def test_batch_publish_is_idempotent_and_atomic(spark, tmp_path, failing):
    folder = BatchFolder(spark, str(tmp_path), SCHEMA)
    folder.publish(make_df(spark, [(1, "first")], SCHEMA), 0, lambda: {"highest": 1})
    folder.publish(make_df(spark, [(2, "again")], SCHEMA), 0, lambda: {"highest": 2})
    with pytest.raises(Exception, match="planned failure"):
        folder.publish(failing, 1)

    assert collect_sorted_rows(folder.read()) == [(1, "first", 0)]
    assert folder.batch_ids() == [0]
    assert folder.notes(0) == {"highest": 1}


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    def open_table() -> VersionedTable:
        return VersionedTable(spark, str(tmp_path), SCHEMA, F.col("id") % 2)

    open_table().replace(
        make_df(spark, [(1, "old"), (2, "old"), (3, "old")], SCHEMA),
        UpdateId("load", 0),
    )
    unaffected_files = {
        file for file in open_table().read().inputFiles() if "part=0" in file
    }

    assert open_table().upsert(
        make_df(spark, [(1, "new"), (5, "new")], SCHEMA), ["id"], UpdateId("fix", 0)
    )
    assert not open_table().upsert(
        make_df(spark, [(1, "again")], SCHEMA), ["id"], UpdateId("fix", 0)
    )
    assert collect_sorted_rows(open_table().read()) == [
        (1, "new"),
        (2, "old"),
        (3, "old"),
        (5, "new"),
    ]
    assert unaffected_files and unaffected_files <= set(
        open_table().read().inputFiles()
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, failing
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [(1, "old")], SCHEMA), UpdateId("test", 0))
    updates_df = make_df(spark, [(2, "new")], SCHEMA)
    with pytest.raises(Exception, match="planned failure"):
        table.merge(
            updates_df, lambda target_df, source_df: failing, UpdateId("test", 1)
        )
    assert collect_sorted_rows(table.read()) == [(1, "old")]

    assert table.merge(updates_df, DataFrame.unionByName, UpdateId("test", 1))
    assert collect_sorted_values(table.read(), "id") == [1, 2]


def test_table_retains_last_two_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version in range(4):
        previous_df = table.read()
        table.replace(
            make_df(spark, [(version, "x")], SCHEMA), UpdateId("test", version)
        )
    assert (
        collect_sorted_values(previous_df, "id"),
        collect_sorted_values(table.read(), "id"),
    ) == ([2], [3])
    assert len(list((tmp_path / "data").iterdir())) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_staged_tables_are_deleted_on_context_exit(spark):
    with staging(spark) as stage:
        files = [
            Path(urlparse(file).path) for file in stage(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_kafka_options():
    topic = KafkaTopic("broker.invalid:9092", "payments", {"maxOffsetsPerTrigger": "5"})
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "maxOffsetsPerTrigger": "5",
    }
    read_options = {
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    assert topic.read_options(LATEST) == common_options | read_options
    assert topic.write_options() == common_options | {"topic": "payments"}


def test_kafka_records_are_converted_to_message_schema(spark):
    kafka_schema = (
        "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP"
    )
    log_df = as_log(make_df(spark, [(None, b"{}", 3, 2**40, time_at(1))], kafka_schema))
    assert collect_sorted_rows(log_df) == [(3, 2**40, time_at(1), b"{}")]
    assert log_df.dtypes == make_df(spark, [], MESSAGE_SCHEMA).dtypes


def test_partitioned_and_unpartitioned_batches_are_read_together(spark, tmp_path):
    path = str(tmp_path / "table")
    schema = "id BIGINT, kind STRING"
    BatchFolder(spark, path, schema).publish(make_df(spark, [(1, "a")], schema), 0)
    table = PartitionedBatchFolder(spark, path, schema, by="kind")
    table.publish(
        make_df(spark, [(2, "a"), (2, "a"), (3, ""), (4, None)], schema), 1, dict
    )
    table.publish(make_df(spark, [], schema), 2)
    expected = [(1, "a", 0), (2, "a", 1), (2, "a", 1), (3, "", 1), (4, None, 1)]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read_batch(0, 1, 2)) == [
        row[:2] for row in expected
    ]

    streamed_rows = []
    writer = table.read_stream(spark).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: streamed_rows.extend(collect_sorted_rows(batch_df))
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert streamed_rows == expected
