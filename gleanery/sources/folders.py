"""File operations missing from the DataFrame API, for any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

MAX_FILES_MEASURED = 64


class Folder:
    """A path to a directory or a single file, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path(self.path))

    def size(self) -> int:
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the fully qualified paths under this directory that match ``pattern``, in descending name order."""
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}")) or []
        )
        return (status.getPath().toString() for status in reversed(statuses))

    def make(self) -> Folder:
        self._files.mkdirs(self._hadoop_path(self.path))
        return self

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def read_text(self, name: str) -> str:
        with closing(
            self._files.open(self._hadoop_path(f"{self.path}/{name}"))
        ) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(
            self._files.create(self._hadoop_path(f"{self.path}/{name}"))
        ) as stream:
            stream.write(bytearray(text.encode()))

    def move_in(self, source: str, name: str) -> None:
        """Move the directory ``source`` into this one as ``name``, using a single rename."""
        if not self.claim(source, name):
            raise FileExistsError(f"{self.path}/{name} exists already.")

    def claim(self, source: str, name: str) -> bool:
        """Like :meth:`move_in`, but leave ``source`` in place and return ``False`` if ``name`` already exists.

        If concurrent writers claim the same name, exactly one succeeds, provided that directory renames are atomic.
        """
        source_path = self._hadoop_path(source)
        target_path = self._hadoop_path(f"{self.path}/{name}")
        if self._files.exists(target_path):
            return False
        renamed = self._files.rename(source_path, target_path)
        # If another writer won the race, the rename nests the source inside that writer's directory.
        nested_path = self._hadoop_path(target_path, source_path.getName())
        if self._files.exists(nested_path):
            if not self._files.rename(nested_path, source_path):
                raise OSError(f"Could not move {source} back.")
            return False
        if not renamed and not self._files.exists(target_path):
            raise OSError(f"Could not move {source} into {self.path}.")
        return renamed


class TemporaryFolder(Folder):
    """A randomly named directory created under ``parent`` and deleted on application exit at the latest.

    These are the only directories that this package ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str = "gleanery"):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._hadoop_path(self.path))

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.delete(self._hadoop_path(self.path), True)
        self._files.cancelDeleteOnExit(self._hadoop_path(self.path))


def input_bytes(df: DataFrame) -> float:
    """Return the total size of the input files of ``df``: 0 if there are none, infinity if too many to measure."""
    # DataFrame.inputFiles would make a separate JVM call for every file name.
    uris = df._jdf.inputFiles()
    if len(uris) > MAX_FILES_MEASURED:
        return math.inf
    return sum(Folder(df.sparkSession, unquote(uri)).size() for uri in uris)


def is_file_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a Parquet scan with only filters and projections, so rows keep their file metadata."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString().lower() == "parquet"
    )
