"""Path utilities for the cluster's shared file system: HDFS, an object store or local disk."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop FileSystem wrapper for file operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri}/{name}")

    def __str__(self) -> str:
        return self.uri

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def quoted(self) -> str:
        """The URI as an escaped SQL string literal."""
        escaped = self.uri.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self.uri.rpartition("/")[0])

    def absolute(self) -> SharedPath:
        return SharedPath(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def glob(self, pattern: str) -> list[SharedPath]:
        statuses = self._file_system.globStatus((self / pattern)._path)
        return (
            [SharedPath(self.spark, uri) for uri in self._uris(statuses)]
            if statuses
            else []
        )

    def _uris(self, statuses) -> list[str]:
        """Return the URIs of the given file statuses.

        They are fetched as one string, as a Py4J call per file takes seconds for thousands of files.
        """
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        count = len(paths)
        objects = self.spark.sparkContext._gateway.new_array(
            self._java("java.lang.Object"), count
        )
        self._java("java.lang.System").arraycopy(paths, 0, objects, 0, count)
        joined = self._java("org.apache.commons.lang3.StringUtils").joinWith(
            "\0", objects
        )
        return joined.split("\0")

    def modified_at(self) -> float | None:
        """Return the modification time in epoch seconds, or None if the file does not exist."""
        statuses = self._file_system.globStatus(self._path)
        return statuses[0].getModificationTime() / 1000 if statuses else None

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create this directory, which must not exist, and delete it when the application exits.

        Returns a cleanup callback that deletes it earlier. This class provides no other way to
        delete a directory.
        """
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

        def cleanup() -> None:
            self._file_system.cancelDeleteOnExit(self._path)
            self._file_system.delete(self._path, True)

        return cleanup

    def move_to(self, target: SharedPath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def write_from(self, source: SharedPath) -> None:
        """Overwrite this file with the contents of `source`. Fails if this path is a directory."""
        reader = source._file_system.open(source._path)
        try:
            writer = self._file_system.create(self._path, True)
            self._java("org.apache.hadoop.io.IOUtils").copyBytes(
                reader, writer, 1 << 20, True
            )
        finally:
            reader.close()

    def touch(self) -> None:
        """Write an empty marker file at this path."""
        self._file_system.create(self._path, True).close()

    def remove_marker(self) -> None:
        """Delete a marker file that this run created with `touch`."""
        self._file_system.delete(self._path, False)
