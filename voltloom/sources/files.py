"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._as_path = self._hadoop.Path
        self._root = self._as_path(self.path)
        self._system = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which tasks use to access the folder through PyArrow."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def holds(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden ones. For a file, return its own name."""
        if not self._system.exists(self._root):
            return []
        # Join the paths in the JVM to avoid a Py4J round trip per entry.
        paths = self._hadoop.FileUtil.stat2Paths(self._system.listStatus(self._root))
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @contextmanager
    def temporary(self, name: str) -> Iterator[None]:
        """Create a new subfolder for a `with` block and delete it on exit."""
        if self.holds(name) or not self._system.mkdirs(self._child(name)):
            raise FileExistsError(self / name)
        try:
            yield
        finally:
            self.remove_own(name)

    def remove_own(self, name: str) -> None:
        """Recursively delete an entry. Only use on entries the caller created in this run."""
        self._system.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` rather than overwrite one."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(self / name)

    def _child(self, name: str) -> JavaObject:
        return self._as_path(self / name)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path for use in tasks."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
