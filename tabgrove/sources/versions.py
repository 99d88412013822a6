"""Versioned folders with atomic commits.

Each write goes to a new subfolder, which becomes visible only once it contains a commit marker. An
interrupted write leaves a subfolder without a marker: readers ignore it, and a retry uses a new
one. Nothing is overwritten or renamed, so commits are also atomic on object stores. Each folder
supports only one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMIT_MARKER = "_COMMITTED"


class Version(NamedTuple):
    """A committed write. `tag` labels its purpose, such as the name of a load."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """A history of committed versions under `path`, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._written_here: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = (
            self._files.globStatus(
                self._hadoop_path(f"{self.path}/v*/{_COMMIT_MARKER}")
            )
            or []
        )
        return sorted(
            self._version(marker.getPath().getParent().getName()) for marker in markers
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return max(self.versions(), default=None)

    @contextmanager
    def commit(self, tag: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it if the block exits without an error."""
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        version = self._version(
            f"v{number:08d}-{uuid.uuid4().hex[:8]}-{quote(tag, safe='')}"
        )
        yield version
        self._files.create(
            self._hadoop_path(f"{version.path}/{_COMMIT_MARKER}"), False
        ).close()
        self._written_here.append(version)

    def read_parts(
        self, versions: Sequence[Version], subfolder: str, schema: str | StructType
    ) -> DataFrame:
        """Read the Parquet data in `subfolder` across `versions`, skipping versions that lack it."""
        paths = [f"{version.path}/{subfolder}" for version in versions]
        existing_paths = [
            path for path in paths if self._files.exists(self._hadoop_path(path))
        ]
        if not existing_paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*existing_paths)

    def read_partitions(
        self,
        versions: Sequence[Version],
        subfolder: str,
        column: str,
        values: Sequence[int],
        schema: str | StructType,
    ) -> DataFrame:
        """Like `read_parts`, but read only the partitions of `subfolder` where `column` is in `values`.

        `schema` excludes the partition column.
        """
        value_list = ",".join(map(str, values))
        patterns = [
            self._hadoop_path(f"{version.path}/{subfolder}/{column}={{{value_list}}}")
            for version in versions
            if values
        ]
        existing_paths = [
            status.getPath().toString()
            for pattern in patterns
            for status in self._files.globStatus(pattern) or []
        ]
        if not existing_paths:
            return self.spark.createDataFrame([], schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*existing_paths)
        )

    def empty_own_versions(self, before: int) -> None:
        """Delete the data of versions numbered below `before` that this instance wrote, keeping their tags."""
        while self._written_here and self._written_here[0].number < before:
            self._files.delete(
                self._hadoop_path(f"{self._written_here.pop(0).path}/rows"), True
            )

    def discard_own_versions(self, keep: int) -> None:
        """Delete all but the last `keep` versions that this instance wrote. Other versions are unaffected."""
        while len(self._written_here) > keep:
            path = self._written_here.pop(0).path
            self._files.delete(self._hadoop_path(f"{path}/{_COMMIT_MARKER}"), False)
            self._files.delete(self._hadoop_path(path), True)

    def _version(self, dir_name: str) -> Version:
        number, _, tag = dir_name.removeprefix("v").split("-", 2)
        return Version(int(number), unquote(tag), f"{self.path}/{dir_name}")


class SnapshotTable:
    """A table that is overwritten atomically. Readers see the previous snapshot until the new one commits."""

    # Retain recent superseded snapshots for in-flight readers.
    SNAPSHOTS_KEPT = 10

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.folder = VersionedFolder(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        """Return whether a snapshot has been committed."""
        return self.folder.latest() is not None

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame before the first write."""
        return self.folder.read_parts(self.folder.versions()[-1:], "rows", self.schema)

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `rows`, which may be derived from the current snapshot."""
        with self.folder.commit(tag) as version:
            rows.write.parquet(f"{version.path}/rows")
        self.folder.discard_own_versions(keep=self.SNAPSHOTS_KEPT)


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot table at `path` with `rows`, and read the new snapshot back."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()
