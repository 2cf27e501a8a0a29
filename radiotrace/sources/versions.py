"""Versioned output with atomic overwrites and appends that never modify existing files.

Each write goes to a new ``version=N`` directory and becomes visible only once its commit marker
exists. A failed run therefore leaves the previous output readable, and readers never see a partial
write. Nothing is deleted: superseded versions are left to the owner's retention policy. Concurrent
writers to the same directory are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from radiotrace.sources.folders import list_child_names, create_marker
from radiotrace.sources.tables import empty_table

# "whole" is a full snapshot, "increment" appends rows, "amendment" replaces some earlier rows,
# and "bundle" is a compaction that supersedes all earlier increments.
WriteKind = Literal["whole", "increment", "amendment", "bundle"]


class Version(NamedTuple):
    """A committed write."""

    number: int
    extent: WriteKind
    path: str


class VersionLog:
    """The commit log of a versioned directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current(self) -> list[Version]:
        """Return the committed versions that have not been superseded, oldest first."""
        committed = sorted(
            map(self._parse, list_child_names(self.spark, f"{self.folder}/_finished"))
        )
        latest_by_kind = {version.extent: version.number for version in committed}
        return [
            version
            for version in committed
            if version.number >= latest_by_kind.get("whole", 0)
            and (
                version.extent != "increment"
                or version.number > latest_by_kind.get("bundle", 0)
            )
        ]

    def latest_path(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.folder} yet.")
        return versions[-1].path

    @contextmanager
    def write(self, write_kind: WriteKind = "whole") -> Iterator[str]:
        """Yield an unused path and commit it as the latest version if the block succeeds."""
        names = list_child_names(self.spark, self.folder)
        existing = [
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        ]
        next_version = max(existing, default=0) + 1
        yield self._path(next_version)
        create_marker(
            self.spark, f"{self.folder}/_finished/{next_version}.{write_kind}"
        )

    def _parse(self, marker_name: str) -> Version:
        number, write_kind, *_ = marker_name.split(".")
        return Version(int(number), write_kind, self._path(int(number)))

    def _path(self, number: int) -> str:
        return f"{self.folder}/version={number}"


class AppendOnlyTable:
    """A versioned Parquet table with atomic appends."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.versions = VersionLog(spark, folder)
        self._empty = empty_table(spark, schema)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        paths = [version.path for version in self.versions.current()]
        reader = self.versions.spark.read.schema(self._empty.schema)
        return reader.parquet(*paths) if paths else self._empty

    def append(self, df: DataFrame) -> None:
        """Append rows, dropping any columns that are not in the table schema."""
        with self.versions.write("increment") as path:
            df.select(*self._empty.columns).write.parquet(path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from ``read()``."""
        publish(df.select(*self._empty.columns), self.versions.folder)


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new full snapshot in ``folder`` and return the written data."""
    spark = df.sparkSession
    with VersionLog(spark, folder).write() as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version published to ``folder``."""
    return spark.read.parquet(VersionLog(spark, folder).latest_path())


def resolve_latest_version(spark: SparkSession, path: str) -> str:
    """Return the latest committed version under ``path``, or ``path`` itself if there is none."""
    versions = VersionLog(spark, path).current()
    return versions[-1].path if versions else path
