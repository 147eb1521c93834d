"""Path utilities for small table metadata files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from barloom.session import get_parallelism

# Schema of Spark's "binaryFile" source. Files are only listed, not read, unless the content column is selected.
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that limit parallel file listing to one task per core instead of one per directory."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        )
    }


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers interpret paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class SharedPath:
    """A minimal ``pathlib``-style wrapper around a Hadoop path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = self._java("Path")(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    def _java(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._text.rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match ``pattern``, sorted by name."""
        matches = self._system.globStatus(self._java("Path")(self._path, pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        temp_path = self._java("Path")(
            self._path.getParent(), f"_{uuid.uuid4().hex}.draft"
        )
        stream = self._system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            self._rename_over(temp_path)

    def _rename_over(self, temp_path) -> None:
        rename_enum = self._java("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("FileContext").getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(temp_path, self._path, options)

    def set_modified(self, epoch_millis: int) -> None:
        self._system.setTimes(self._path, epoch_millis, -1)

    def new_temporary_folder(self) -> TemporaryFolder:
        """Return a unique temporary directory path under this one."""
        return TemporaryFolder(self)


class TemporaryFolder(SharedPath):
    """A uniquely named temporary directory. Only these paths can be deleted, and only by the run that owns them."""

    def __init__(self, parent: SharedPath):
        super().__init__(parent.spark, f"{parent}/{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._system.delete(self._path, True)

    def discard_partition(self, column: str, value: int) -> None:
        """Delete one partition of the table in this directory to free its space early."""
        self._system.delete((self / f"{column}={value:d}")._path, True)
