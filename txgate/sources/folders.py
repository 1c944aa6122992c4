"""Folder operations on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

SUPERSEDED = "_superseded"
_TEMP_PREFIX = "_draft-"


class Folder:
    """A folder, with the file system operations that DataFrame writers don't provide.

    Like Spark's own checkpoints, publishing relies on atomic renames. An instance can only
    delete entries that it created.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)
        self._made: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, subfolder: str = "") -> None:
        self._files.mkdirs(self._entry(subfolder))

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List non-hidden entries here or in `subfolder`, sorted; empty if it does not exist."""
        if not self.has(subfolder):
            return []
        statuses = self._files.listStatus(self._entry(subfolder))
        names = (statuses[index].getPath().getName() for index in range(len(statuses)))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file, which must not exist yet."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def remember(self, name: str, default_factory: Callable[[], Any]) -> Any:
        """Read a small JSON file, first creating it from `default_factory` if it is missing."""
        if not self.has(name):
            with self.publishing(name) as temp_name:
                self.write_json(temp_name, default_factory())
        return self.read_json(name)

    @contextmanager
    def publishing(self, name: str, *, supersede: bool = False) -> Iterator[str]:
        """Yield a hidden temporary name to write to, and rename it to `name` on success.

        With `supersede`, an existing entry is backed up under `_superseded`, which readers
        ignore, so that a bad run can be rolled back. This takes two renames. If a run crashes
        between them, the entry is missing until the next run restores it before writing.
        """
        if supersede and not self.has(name):
            self._restore(name)
        attempt_id = uuid.uuid4().hex
        temp_name = f"{_TEMP_PREFIX}{attempt_id}"
        try:
            yield temp_name
        except Exception:
            self._files.delete(self._entry(temp_name), True)
            raise
        if supersede and self.has(name):
            self._set_aside(name, attempt_id)
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Publish an entry the caller just wrote by renaming it to `name`, which must not exist."""
        self._rename(temp_name, name)
        self._made.add(name)

    def published(self) -> set[str]:
        """Return the entries that this instance has published and still owns."""
        return set(self._made)

    def withdraw(self, name: str) -> None:
        """Delete an entry that this instance published."""
        self._files.delete(self._give_up(name), True)

    def withdraw_at_exit(self, name: str) -> None:
        """Mark an entry that this instance published for deletion when the application exits."""
        self._files.deleteOnExit(self._give_up(name))

    def retire(self, name: str) -> None:
        """Delete an entry if this instance published it; otherwise move it to `_superseded`."""
        if name in self._made:
            self.withdraw(name)
        else:
            self._set_aside(name, uuid.uuid4().hex)

    def _set_aside(self, name: str, attempt_id: str) -> None:
        backup_name = f"{SUPERSEDED}/{attempt_id}/{name}"
        self.create(backup_name.rpartition("/")[0])
        self._rename(name, backup_name)

    def _restore(self, name: str) -> None:
        """Restore an entry from backup if its replacement was never committed."""
        for attempt_id in self.names(SUPERSEDED):
            backup_name = f"{SUPERSEDED}/{attempt_id}/{name}"
            if self.has(f"{_TEMP_PREFIX}{attempt_id}") and self.has(backup_name):
                self._rename(backup_name, name)
                return

    def _give_up(self, name: str) -> Any:
        if name not in self._made:
            raise PermissionError(f"{self / name} was not written by this run")
        self._made.remove(name)
        return self._entry(name)

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(self / name)

    def _rename(self, src: str, dst: str) -> None:
        if self.has(dst):
            raise FileExistsError(self / dst)
        if not self._files.rename(self._entry(src), self._entry(dst)):
            raise OSError(f"could not rename {self / src} to {self / dst}")
