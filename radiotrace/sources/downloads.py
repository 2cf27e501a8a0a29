"""Access to vendor downloads, stored either as files in a folder or as text in a table."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.text import base_name
from radiotrace.sources.files import (
    NOT_FOUND,
    copy_files,
    inspect_files,
    is_valid_path_segment,
    list_files,
    write_files,
)


class Downloads(Protocol):
    """A source of downloaded files, keyed by file name."""

    def examine(self, requested_files: DataFrame) -> DataFrame:
        """Return ``inspect_files`` metadata for each requested ``file_name`` that was downloaded.

        The result includes at least ``size_bytes``, ``header``, ``sha256`` and ``problem``.
        """

    def deliver(self, inspected_files: DataFrame, folder: str) -> DataFrame:
        """Write each file to its ``file_path`` under ``folder`` and return those that succeeded."""


class TableDownloads:
    """Downloads stored as rows of ``file_name`` and ``body``. A null body marks a failed download.

    The first line of a body is always treated as its header.
    """

    def __init__(self, bodies: DataFrame) -> None:
        self.bodies = bodies.selectExpr("file_name", "body AS text").filter(
            "text IS NOT NULL"
        )

    def examine(self, requested_files: DataFrame) -> DataFrame:
        return self.bodies.selectExpr(
            "file_name",
            "bigint(octet_length(text)) AS size_bytes",
            r"substring_index(text, '\n', 1) AS header",
            "sha2(text, 256) AS sha256",
            "string(NULL) AS problem",
        ).join(requested_files, "file_name", "left_semi")

    def deliver(self, inspected_files: DataFrame, folder: str) -> DataFrame:
        return write_files(self.bodies.join(inspected_files, "file_name"), folder)


class FolderDownloads:
    """Downloads stored anywhere under a folder. Duplicate names resolve to the first by path.

    Only requested files are opened. They are copied byte for byte, regardless of encoding or
    compression.

    Args:
        flat: Whether all files are directly in the folder. If so, requested files are opened by
            name without a listing, so sync cost does not grow with the number of old downloads.
    """

    def __init__(self, folder: str, flat: bool = False) -> None:
        self.folder = folder
        self.flat = flat

    def examine(self, requested_files: DataFrame) -> DataFrame:
        return (
            inspect_files(self._paths_of(requested_files), self.folder, digests=True)
            .filter(~F.col("problem").eqNullSafe(NOT_FOUND))
            .withColumn("file_name", base_name("file_path"))
            .withColumnRenamed("file_path", "source_path")
        )

    def deliver(self, inspected_files: DataFrame, folder: str) -> DataFrame:
        return copy_files(inspected_files, self.folder, folder)

    def _paths_of(self, requested_files: DataFrame) -> DataFrame:
        if self.flat:
            return requested_files.filter(
                is_valid_path_segment("file_name")
            ).selectExpr("file_name AS file_path")
        return (
            list_files(requested_files.sparkSession, self.folder)
            .groupBy(base_name("file_path").alias("file_name"))
            .agg(F.expr("min(file_path) AS file_path"))
            .join(requested_files, "file_name", "left_semi")
        )
