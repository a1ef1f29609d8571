"""Directory listing, renames and small JSON file I/O on any Hadoop-compatible file system."""

import json

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory at a Hadoop path, such as ``hdfs://...``, ``s3a://...`` or a local path."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._hadoop_path(self._root, name)

    def has(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._resolve(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted non-hidden names in a subdirectory, or ``[]`` if it does not exist."""
        if not self.has(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._resolve(name))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def paths_at(self, depth: int) -> list[str]:
        """Return the relative paths of all non-hidden entries exactly ``depth`` levels deep."""
        paths = self.names_in(".")
        for _ in range(depth - 1):
            paths = [f"{path}/{name}" for path in paths for name in self.names_in(path)]
        return paths

    def make(self, name: str) -> None:
        self._files.mkdirs(self._resolve(name))

    def release_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._root)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        target = self._resolve(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(name), target
        ):
            raise OSError(f"cannot move {name} to {target.toString()}")

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
