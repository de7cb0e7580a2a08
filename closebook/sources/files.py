"""Directory listing and marker file utilities for any storage backend configured in Spark."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._hadoop.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return a fully qualified URI so other libraries resolve `path` the same way as Spark."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def partition_name(self, column: str, value: str) -> str:
        """Return the directory name Spark uses for a partition value."""
        catalog_utils = getattr(
            self._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
        )
        return catalog_utils.getPartitionPathString(column, value)

    def is_folder(self, path: str) -> bool:
        """Return whether `path` is a directory. The path must exist."""
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def names_in(self, folder: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._hadoop.listStatus(self._path(folder))
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        entries = self._hadoop.globStatus(self._path(pattern))
        return [entry.getPath().toString() for entry in entries]

    def read_text(self, path: str) -> str | None:
        """Read a small text file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file; see `create_bytes`."""
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically, failing if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        with closing(self._hadoop.create(temp_path, False)) as stream:
            stream.write(content)
        if not self._hadoop.rename(temp_path, self._path(path)):
            raise OSError(f"Could not create {path}")

    def new_folder(self, parent: str) -> "OwnFolder":
        """Create a uniquely named directory under `parent`."""
        path = f"{parent}/{uuid4().hex}"
        self._hadoop.mkdirs(self._path(path))
        return OwnFolder(self._hadoop, self._path(path), path)


class OwnFolder:
    """A directory created by the current run. The library never deletes anything else."""

    def __init__(self, hadoop_fs, hadoop_path, path: str):
        self._hadoop = hadoop_fs
        self._hadoop_path = hadoop_path
        self.path = path

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._hadoop.delete(self._hadoop_path, True)
