"""Write output to a staging directory and commit it by rename once it is complete.

Spark's overwrite mode deletes the old files before the new ones exist, so a job that fails
midway loses the data, and a job cannot overwrite a table it reads. Here a change is staged under
``<path>.changes`` and then renamed into ``<path>``, which remains a plain directory that any
tool can read. Replaced data is retained under ``<path>.changes/done`` to roll back a bad run.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skytally.sources.filesystem import HadoopDirectory


class StagedOutput:
    """An output directory updated through staged commits. Supports only one job at a time.

    Any interrupted commit is completed on initialisation.
    """

    def __init__(self, spark: SparkSession, path: str):
        parent, slash, self._name = path.rstrip("/").rpartition("/")
        self._parent = parent + slash or "./"
        self._folder = HadoopDirectory(spark, self._parent)
        self._changes = f"{self._name}.changes"
        for label in self._folder.names_in(f"{self._changes}/ready"):
            self._move_in(label)

    def exists(self) -> bool:
        return self._folder.has(self._name)

    def is_empty(self) -> bool:
        return not self._folder.names_in(self._name)

    def has_had(self, label: str) -> bool:
        """Return whether the change with this label has been committed."""
        return self._folder.has(f"{self._changes}/done/{label}")

    @contextmanager
    def staging(self, depth: int = 0, label: str | None = None) -> Iterator[str]:
        """Yield a staging path and commit its contents if the block exits without an error.

        Entries ``depth`` levels deep replace those at the same relative path: the whole directory
        at 0, individual partitions or files at greater depths. Hidden siblings of the staging
        path are not committed.
        """
        staging_id = f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{self._changes}/drafts/{staging_id}"
        label = label or staging_id
        yield f"{self._parent}{staging_dir}/new/{depth if self.exists() else 0}"
        self._folder.move(staging_dir, f"{self._changes}/ready/{label}")
        self._move_in(label)

    def _move_in(self, label: str) -> None:
        """Commit a staged change. Each step is one rename, so an interrupted commit can resume."""
        directory = self._folder
        change_dir = f"{self._changes}/ready/{label}"
        for depth in directory.names_in(f"{change_dir}/new"):
            staged_root, subpaths = f"{change_dir}/new/{depth}", [""]
            for _ in range(int(depth)):
                subpaths = [
                    f"{subpath}/{name}"
                    for subpath in subpaths
                    for name in directory.names_in(staged_root + subpath)
                ]
            for subpath in subpaths:
                if directory.has(self._name + subpath):
                    directory.move(
                        self._name + subpath, f"{change_dir}/replaced{subpath}"
                    )
                directory.move(staged_root + subpath, self._name + subpath)
        directory.move(change_dir, f"{self._changes}/done/{label}")
