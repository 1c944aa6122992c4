"""Atomic, idempotent upserts into plain Parquet, for clusters without a table format."""

import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.session import create_empty_df
from txgate.sources.folders import Folder

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
# Maps each table partition to the name of the data folder that contains it.
_PartitionLocations = dict[str, str]


class UpdateId(NamedTuple):
    """An update's idempotency key. Numbers increase per writer, like streaming batch ids."""

    writer: str
    number: int


class _Version(NamedTuple):
    number: int
    homes: _PartitionLocations
    applied: dict[str, int]

    @property
    def file_name(self) -> str:
        return f"{self.number:012d}.json"

    def includes(self, update_id: UpdateId) -> bool:
        return (
            update_id.writer in self.applied
            and update_id.number <= self.applied[update_id.writer]
        )


class VersionedTable:
    """A copy-on-write table partitioned by an integer expression.

    An update writes the affected partitions to a new folder, then commits a small version file
    with each partition's location. Readers see the previous version until then, so a failed
    update has no effect. Updates that were already applied are skipped. Concurrent writers are
    not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column | None = None
    ):
        self.path = path
        self._spark = spark
        self._no_rows = create_empty_df(spark, schema)
        self._part = (F.lit(0) if part is None else part).alias("part")
        self._data = Folder(spark, f"{path}/data")
        self._versions = Folder(spark, f"{path}/versions")

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays readable until the second subsequent update."""
        locations = self._current().homes
        return self._read(locations, locations)

    def last_applied(self, writer: str) -> int | None:
        """Return the number of the writer's last applied update, if any."""
        return self._current().applied.get(writer)

    def change_named(self, name: str) -> UpdateId:
        """Return an id for an update applied once per name. Each new name gets a higher number."""
        current = self._current()
        return UpdateId(name, current.applied.get(name, current.number + 1))

    def replace(self, df: DataFrame, update_id: UpdateId) -> bool:
        """Overwrite the table with `df`. Return False if the update was already applied."""
        current = self._current()
        if current.includes(update_id):
            return False
        self._publish(current, self._write(df), update_id)
        return True

    def merge(
        self, updates_df: DataFrame, merge_fn: MergeFunction, update_id: UpdateId
    ) -> bool:
        """Merge rows into the table. Return False if the update was already applied.

        Rows in new partitions are written as is. Existing partitions with updates are rewritten as
        `merge_fn(existing_df, new_df)`; all other partitions are neither read nor written.
        """
        current = self._current()
        if current.includes(update_id):
            return False
        locations = self._write(updates_df)
        if overlap := locations.keys() & current.homes.keys():
            existing_df = self._read(current.homes, overlap)
            new_df = self._read(locations, overlap)
            locations |= self._write(merge_fn(existing_df, new_df))
        self._publish(current, current.homes | locations, update_id)
        return True

    def upsert(
        self, updates_df: DataFrame, keys: list[str], update_id: UpdateId
    ) -> bool:
        """Insert rows, replacing existing rows that have the same non-null keys."""

        def replace_by_key(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return (
                existing_df.join(new_df, keys, "left_anti")
                .unionByName(new_df)
                .hint("rebalance")
            )

        return self.merge(updates_df, replace_by_key, update_id)

    def _current(self) -> _Version:
        names = self._versions.names()
        return (
            _Version(**self._versions.read_json(names[-1]))
            if names
            else _Version(0, {}, {})
        )

    def _read(
        self, locations: _PartitionLocations, partitions: Iterable[str]
    ) -> DataFrame:
        paths = [
            self._data / f"{locations[part]}/{part}" for part in sorted(partitions)
        ]
        if not paths:
            return self._no_rows
        return self._spark.read.schema(self._no_rows.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> _PartitionLocations:
        location = uuid.uuid4().hex
        with self._data.publishing(location) as temp_name:
            output_df = df.select(*self._no_rows.columns, self._part)
            output_df.write.partitionBy("part").parquet(self._data / temp_name)
        return dict.fromkeys(self._data.names(location), location)

    def _publish(
        self, old: _Version, locations: _PartitionLocations, update_id: UpdateId
    ) -> None:
        new = _Version(
            old.number + 1,
            locations,
            old.applied | {update_id.writer: update_id.number},
        )
        with self._versions.publishing(new.file_name) as temp_name:
            self._versions.write_json(temp_name, new._asdict())

        for name in self._versions.published() - {old.file_name, new.file_name}:
            self._versions.withdraw(name)
        for name in self._data.published() - {*old.homes.values(), *locations.values()}:
            self._data.withdraw(name)
