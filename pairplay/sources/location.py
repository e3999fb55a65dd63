"""Path utilities and atomic writes for Hadoop-compatible file systems."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A file or directory identified by a path or Hadoop URI."""

    def __init__(self, spark: SparkSession, path: str | PathLike | Location):
        self.spark = spark
        self.path = str(path)
        self._made_here = False

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def absolute_path(self) -> str:
        """Return the absolute path without scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def full_path(self) -> str:
        """Return the fully qualified path, with scheme and host, from which this location can be reconstructed."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which is interpreted the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return sorted(status.getPath().getName() for status in self._matching(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file in this directory that matches a glob pattern, keyed by name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._matching(pattern)
        }

    def _matching(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []

    def any_file(self) -> str:
        """Return the relative path of any non-hidden file under this directory, or an empty string if none exists."""
        files = self._system.listFiles(self._path, True)
        base_path = self.absolute_path()
        while files.hasNext():
            path = (
                files.next()
                .getPath()
                .toUri()
                .getPath()
                .removeprefix(base_path)
                .lstrip("/")
            )
            if not any(segment.startswith(("_", ".")) for segment in path.split("/")):
                return path
        return ""

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, which must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_own_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that the caller can delete with ``withdraw``."""
        subdir = self / f"{prefix}-{uuid.uuid4().hex}"
        subdir.make_folder()
        subdir._made_here = True
        return subdir

    def make_application_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        subdir = self.make_own_folder(prefix)
        self._system.deleteOnExit(subdir._path)
        return subdir

    def require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target``, which must not exist yet."""
        target.require_absent()
        self._system.mkdirs(self._system.makeQualified(target._path).getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a hidden sibling path for staging, and rename it to this location if the block succeeds.

        Readers never see partial output, and a failed run leaves the target path available for a
        retry. Existing output is never overwritten.
        """
        self.require_absent()
        parent = Location(
            self.spark, self._system.makeQualified(self._path).getParent().toString()
        )
        staging = parent / f"_draft-{uuid.uuid4().hex}"
        yield staging
        staging.move_to(self)
        self._made_here = True

    def withdraw(self) -> None:
        """Delete this file or directory. Only the instance that created it in this run may do so."""
        if not self._made_here:
            raise PermissionError(f"{self} was not made by this run")
        self._system.delete(self._path, True)

    def publish_parquet(self, df: DataFrame) -> DataFrame:
        """Atomically write ``df`` to this location as Parquet and return a DataFrame that reads it back."""
        with self.publishing() as staging:
            df.write.parquet(staging.path)
        return self.read_parquet(df.schema)

    def publish_text(self, text: str) -> None:
        """Atomically write a small UTF-8 file to this location."""
        with self.publishing() as staging:
            staging.write_text(text)
