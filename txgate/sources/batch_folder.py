"""An append-only Parquet table that writes each micro-batch exactly once."""

from collections.abc import Callable, Container, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.session import configured
from txgate.sources.folders import Folder

_METADATA_FILE = "_notes.json"

# Concurrent writers let a task write a batch's partitions without sorting its rows first. Row
# groups a quarter of the default size let up to four open files use the memory of one.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_SMALL_ROW_GROUPS = {"parquet.block.size": str(32 * 2**20)}


class BatchFolder:
    """A table with one subfolder per batch. Batch writes are atomic and idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)
        self._folder.create()

    def has(self, batch_id: int) -> bool:
        return self._folder.has(_batch_folder_name(batch_id))

    def batch_ids(self) -> list[int]:
        return sorted(map(_parse_batch_id, self._folder.names()))

    def publish(
        self,
        data: DataFrame | Sequence[DataFrame],
        batch_id: int,
        get_metadata: Callable[[], dict[str, Any]] | None = None,
    ) -> None:
        """Write a batch unless it exists. `get_metadata` is called after the rows are written.

        Multiple DataFrames are written sequentially and committed together.
        """
        if self.has(batch_id):
            return
        with self._folder.publishing(_batch_folder_name(batch_id)) as temp_name:
            for df in [data] if isinstance(data, DataFrame) else data:
                self._write(df, self._folder / temp_name)
            if get_metadata:
                self._folder.write_json(f"{temp_name}/{_METADATA_FILE}", get_metadata())

    def notes(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata stored when the batch was published."""
        return self._folder.read_json(
            f"{_batch_folder_name(batch_id)}/{_METADATA_FILE}"
        )

    def read_batch(self, batch_id: int, *other_ids: int) -> DataFrame:
        paths = (
            self._folder / _batch_folder_name(id_) for id_ in (batch_id, *other_ids)
        )
        return self._spark.read.schema(self._schema).parquet(*paths)

    def read(self) -> DataFrame:
        """Read all rows, with each row's batch id in the `batch` column."""
        return self._spark.read.schema(f"{self._schema}, batch BIGINT").parquet(
            self._folder.path
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the same rows as `read`, using the given session.

        Batches are listed with a glob, so the listing can skip one that has just expired.
        """
        reader = spark.readStream.schema(f"{self._schema}, batch BIGINT")
        return reader.option("basePath", self._folder.path).parquet(
            self._folder / "batch=*"
        )

    def expire(self, before: int, keep: Container[int] = ()) -> None:
        """Delete batches this instance wrote with ids below `before`, except those in `keep`."""
        for name in self._folder.published():
            if _parse_batch_id(name) < before and _parse_batch_id(name) not in keep:
                self._folder.withdraw(name)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path, mode="append")


class PartitionedBatchFolder(BatchFolder):
    """A `BatchFolder` that partitions each batch by the low-cardinality column `by`.

    A filter on that column skips the other values' files. The column is kept in the data files,
    so unpartitioned batches can be read together with partitioned ones.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, *, by: str):
        super().__init__(spark, path, schema)
        self._by = by

    def read_batch(self, batch_id: int, *other_ids: int) -> DataFrame:
        paths = (
            self._folder / _batch_folder_name(id_) for id_ in (batch_id, *other_ids)
        )
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return _with_batch_id(
            reader.parquet(self._folder.path, recursiveFileLookup=True)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        # The glob matches inside each batch, since its subfolders can also expire during a listing.
        reader = spark.readStream.schema(self._schema)
        return _with_batch_id(
            reader.parquet(self._folder / "batch=*/part*", recursiveFileLookup=True)
        )

    def _write(self, df: DataFrame, path: str) -> None:
        writer = df.withColumn("part", F.col(self._by)).write.options(
            **_SMALL_ROW_GROUPS
        )
        with configured(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.parquet(path, mode="append", partitionBy="part")


def _with_batch_id(df: DataFrame) -> DataFrame:
    batch_id = F.regexp_extract("_metadata.file_path", r".*/batch=(\d+)/", 1)
    return df.withColumn("batch", batch_id.cast("long"))


def _batch_folder_name(batch_id: int) -> str:
    return f"batch={batch_id}"


def _parse_batch_id(name: str) -> int:
    return int(name.removeprefix("batch="))
