"""File operations missing from the DataFrame API, for any file system Spark is configured for."""

import re
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import SparkSession

REPLACED_FOLDER = "replaced"


class Folder:
    """A folder on HDFS, an object store or a local disk. Paths are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(location)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _path(self, name: str = ""):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def has(self, pattern: str) -> bool:
        return bool(self._fs.globStatus(self._path(pattern)))

    def glob(self, pattern: str) -> list[str]:
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            entry.getPath().toString()[len(self.uri) + 1 :] for entry in matches
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder; fail if the target exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(self / target)
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"cannot move {self / source} to {self / target}")

    def set_aside(self, name: str) -> None:
        """Move a file or folder, if it exists, to ``REPLACED_FOLDER`` so it can be replaced."""
        if self.exists(name):
            backup_path = f"{REPLACED_FOLDER}/{uuid4().hex}/{name}"
            self.make(dirname(backup_path))
            self.move(name, backup_path)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_path = f"{name}.{uuid4().hex}.pending"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, name)


def sort_part_files(files: list[str]) -> list[str]:
    """Sort the part files of one Spark write by task, then by file number within the task."""

    def sort_key(file: str) -> tuple[int, ...]:
        return tuple(
            map(int, re.search(r"part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$", file).groups())
        )

    return sorted(files, key=sort_key)


class TemporaryFolder(Folder):
    """A new, uniquely named temporary folder. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make()

    def remove_at_exit(self) -> None:
        """Remove the folder when the Spark application ends."""
        self._fs.deleteOnExit(self._path())

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_) -> None:
        self._fs.delete(self._path(), True)
