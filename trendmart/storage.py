"""Hadoop file system paths, for the few operations that the DataFrame API does not cover."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

# Spark creates this file when a write completes. The writer option enables it on any cluster.
SUCCESS_MARKER = "_SUCCESS"
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
SUCCESS_MARKER_OPTIONS = {_MARKER_OPTION: True}


class StoragePath:
    """A minimal ``pathlib``-style wrapper for local paths and URIs (``hdfs://``, ``s3a://``)."""

    def __init__(self, spark: SparkSession, uri: object):
        self.spark = spark
        self._uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, child: object) -> StoragePath:
        return StoragePath(self.spark, f"{self._uri}/{child}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._uri.rpartition("/")[0])

    def absolute(self) -> StoragePath:
        """Return the fully qualified path, resolved against the working directory."""
        return StoragePath(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def require(self, description: str) -> StoragePath:
        """Return this path if it exists, or raise ``FileNotFoundError`` with ``description``."""
        if not self.exists():
            raise FileNotFoundError(f"{description} is missing: nothing at {self}")
        return self

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def files(self) -> Iterator[StoragePath]:
        """Lazily yield the data files in this folder and all of its subfolders."""
        statuses = self._file_system.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            child = self / status.getPath().getName()
            if not child.name.startswith(("_", ".")):
                yield from child.files() if status.isDirectory() else [child]

    def lines(self) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file."""
        decoder = self._java("java.io.InputStreamReader")(
            self._file_system.open(self._path), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(decoder)) as reader:
            while (line := reader.readLine()) is not None:
                yield line

    def read_text(self) -> str:
        return "\n".join(self.lines())

    def write_text(self, text: str) -> None:
        with closing(self._file_system.create(self._path, True)) as stream:
            stream.write(text.encode("utf-8"))

    def publish_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self.parent / f".draft-{uuid.uuid4().hex}"
        temp_path.write_text(text)
        temp_path.rename(self)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def begin_output(self) -> None:
        """Clear this job output folder with an empty overwrite that writes no success marker."""
        # A partitioned write of an empty DataFrame creates no files.
        writer = (
            self.spark.range(0).selectExpr("id", "id AS part").write.partitionBy("part")
        )
        options = {_MARKER_OPTION: False, "partitionOverwriteMode": "static"}
        writer.options(**options).parquet(self._uri, "overwrite")

    def finish_output(self) -> None:
        """Write the success marker to this job output folder."""
        (self / SUCCESS_MARKER).write_text("")

    def rename(self, target: StoragePath) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder(StoragePath):
    """A new, uniquely named subfolder that is deleted by ``remove`` or on application exit."""

    def __init__(self, parent: StoragePath, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
