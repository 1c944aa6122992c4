"""Track which checkpoint owns each output folder.

An output folder accepts each batch id only once. A new checkpoint restarts ids from zero, so an
existing folder would silently skip its batches as duplicates.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from txgate.sources.folders import Folder

_OWNER_FILE = "_checkpoint-id.json"


class OutputOwnershipError(RuntimeError):
    """An output folder was written under another checkpoint."""


def claim_outputs(spark: SparkSession, checkpoint: str, paths: Iterable[str]) -> None:
    """Claim empty, unowned folders for the checkpoint; raise unless it already owns the rest."""
    owner_id = Folder(spark, checkpoint).remember(_OWNER_FILE, lambda: uuid.uuid4().hex)
    folders = [Folder(spark, path) for path in paths]
    for folder in folders:
        if (
            folder.read_json(_OWNER_FILE) != owner_id
            if folder.has(_OWNER_FILE)
            else folder.names()
        ):
            raise OutputOwnershipError(
                f"{folder.path} was not written under the checkpoint {checkpoint}; "
                "resume from its own checkpoint, or choose a new folder"
            )
    for folder in folders:
        folder.remember(_OWNER_FILE, lambda: owner_id)
