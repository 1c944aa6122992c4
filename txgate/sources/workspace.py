"""Output tables, and scratch space in the cluster's shared checkpoint folder."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txgate.sources.folders import Folder

# Writes a DataFrame to storage and reads it back.
Stage = Callable[[DataFrame], DataFrame]


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="txgate-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_root(spark)}/txgate/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, output: str, name: str, *partition_by: str) -> DataFrame:
    """Write the Parquet table `<output>/<name>` and read it back.

    An existing table is replaced only after the write completes, so a failed rerun does not
    corrupt it.
    """
    folder = Folder(df.sparkSession, output)
    with folder.publishing(name, supersede=True) as temp_name:
        df.write.parquet(folder / temp_name, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder / name)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a staging table that is deleted when the application exits.

    The table survives executor loss, and the planner knows its actual size: it broadcasts the
    table only below the broadcast threshold, and above it can split skewed partitions of the
    shuffle join.
    """
    staging_folder = _staging_folder(df.sparkSession)
    staged_df = _stage(staging_folder, df)
    for name in staging_folder.published():
        staging_folder.withdraw_at_exit(name)
    return staged_df


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a `materialize` whose tables are deleted when the block exits, for streaming jobs."""
    staging_folder = _staging_folder(spark)
    try:
        yield partial(_stage, staging_folder)
    finally:
        for name in staging_folder.published():
            staging_folder.withdraw(name)


def _staging_folder(spark: SparkSession) -> Folder:
    return Folder(spark, f"{shared_root(spark)}/txgate/stages")


def _stage(stages: Folder, df: DataFrame) -> DataFrame:
    name = uuid.uuid4().hex
    with stages.publishing(name) as temp_name:
        df.write.parquet(stages / temp_name)
    return df.sparkSession.read.schema(df.schema).parquet(stages / name)
