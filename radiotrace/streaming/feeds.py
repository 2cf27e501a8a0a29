"""Streaming ingestion of station files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.functions.text import detect_file_kind
from radiotrace.operators.cleaning import (
    prepare_detections,
    deduplicate_within_files,
    filter_valid_readings,
)
from radiotrace.plans.ingest import merge_raw_files
from radiotrace.plans.ledger import FileLedger
from radiotrace.plans.waiting import PendingDetectionStore
from radiotrace.scaling.partitions import in_ranges
from radiotrace.schemas import (
    DETECTION_COLUMNS,
    RAW_DETECTIONS_SCHEMA,
    TABLE_SCHEMAS,
    require_schema,
)
from radiotrace.sources.downloads import Downloads
from radiotrace.sources.files import (
    NOT_FOUND,
    split_file_path,
    list_files,
    build_file_path,
    source_file_path,
    write_files,
)
from radiotrace.sources.problems import report_problems
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.tables import empty_table, stream_options
from radiotrace.sources.versions import AppendOnlyTable
from radiotrace.streaming.job import StreamingJob
from radiotrace.study import Study

UNROUTED = "unrouted"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class StoreFeed(StreamingJob):
    """Cleans the detections in incoming raw files and adds them to a store.

    All rows of a raw file must arrive in the same batch. Replaying a batch is idempotent because
    the store skips rows that it already contains.
    """

    def __init__(
        self, store: DetectionStore, roster: DataFrame, folder: str, study: Study
    ) -> None:
        super().__init__(folder)
        self.store = store
        self.roster = roster
        self.study = study

    def prepare(self, stream: DataFrame) -> DataFrame:
        return require_schema(stream, RAW_DETECTIONS_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.store.add(prepare_detections(batch, self.roster, self.study))

    def read(self) -> DataFrame:
        return self.store.read().select(*DETECTION_COLUMNS)


class LiveRosterFeed(StreamingJob):
    """Like ``StoreFeed``, but for a roster that changes as birds are tagged during the season.

    Every batch calls ``load_roster``. Valid detections with no matching deployment are kept in a
    ``PendingDetectionStore`` under ``folder`` and move to the store once the roster has a match.
    """

    def __init__(
        self,
        store: DetectionStore,
        load_roster: Callable[[], DataFrame],
        folder: str,
        study: Study,
    ) -> None:
        super().__init__(folder)
        self.store = store
        self.waiting = PendingDetectionStore(store, folder, study)
        self.load_roster = load_roster

    def resume(self) -> None:
        if self.waiting.is_in_use:
            self.waiting.apply_roster(self.load_roster())

    def prepare(self, stream: DataFrame) -> DataFrame:
        return require_schema(stream, RAW_DETECTIONS_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.take(batch)

    def take(self, raw: DataFrame) -> None:
        """Clean the detections of complete raw files, then store them or hold them as pending."""
        self.waiting.apply_roster(self.load_roster())
        readings = filter_valid_readings(raw).dropna(subset=["ping_time", "tag_id"])
        self.waiting.store_or_hold(deduplicate_within_files(readings, raw.count()))

    def read(self) -> DataFrame:
        """Return each distinct detection with its ``status``: ``stored`` or ``waiting``."""
        stored = self.store.read().selectExpr(*DETECTION_COLUMNS, "true AS stored")
        pending = self.waiting.read().selectExpr(*DETECTION_COLUMNS, "false")
        return (
            in_ranges(stored.union(pending), "tag_id", "ping_time")
            .groupBy(*DETECTION_COLUMNS)
            .agg(F.expr("if(any(stored), 'stored', 'waiting') AS status"))
        )


class RosterStreamFeed(LiveRosterFeed):
    """A ``LiveRosterFeed`` that reads new roster entries from a second stream.

    The two streams are unioned, so a roster entry takes effect even if no new file arrives.
    """

    def __init__(
        self, store: DetectionStore, roster_stream: DataFrame, folder: str, study: Study
    ) -> None:
        self.entries = roster_stream
        self.roster = AppendOnlyTable(
            store.spark, f"{folder}/roster", TABLE_SCHEMAS["tag_roster"]
        )
        super().__init__(store, self.roster.read, folder, study)

    def prepare(self, stream: DataFrame) -> DataFrame:
        roster_entries = self.entries.select(F.struct("*").alias("entry"))
        return (
            super()
            .prepare(stream)
            .unionByName(roster_entries, allowMissingColumns=True)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        # A replayed batch appends duplicate roster entries, which do not affect deployments.
        roster_entries = batch.filter("entry IS NOT NULL").select("entry.*")
        if not roster_entries.isEmpty():
            self.roster.append(roster_entries)
        super().update(batch.filter("entry IS NULL").drop("entry"), batch_id)


class RawFolderFeed(LiveRosterFeed):
    """A ``LiveRosterFeed`` that ingests a directory of raw CSV files and tolerates corrupt files.

    Use ``arrivals()`` as the input stream. A file that cannot be read in full contributes no rows.
    It is recorded in ``FOLDER/unreadable_files`` and retried on every batch and at startup until it
    is fixed or removed.
    """

    def __init__(
        self,
        raw: str,
        store: DetectionStore,
        load_roster: Callable[[], DataFrame],
        folder: str,
        study: Study,
        batch_bytes: int | None = None,
    ) -> None:
        super().__init__(store, load_roster, folder, study)
        self.raw = raw
        self.batch_bytes = batch_bytes
        schema = "file_path string, problem string"
        self.unreadable = AppendOnlyTable(
            store.spark, f"{folder}/unreadable_files", schema
        )

    def arrivals(self) -> DataFrame:
        """Stream new file paths. Names starting with ``_`` or ``.`` are skipped as temporary."""
        spark = self.store.spark
        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, **stream_options(spark, self.batch_bytes)
        )
        return reader.load(self.raw).select(
            source_file_path(spark, self.raw).alias("file_path")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def resume(self) -> None:
        super().resume()
        if not self.unreadable.read().isEmpty():
            self._take_files(empty_table(self.store.spark, "file_path string"))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._take_files(batch)

    def _take_files(self, new_files: DataFrame) -> None:
        retry_files = (
            self.unreadable.read()
            .filter(F.col("problem") != NOT_FOUND)
            .select("file_path")
        )
        files_to_ingest = retry_files.union(new_files).distinct()
        failed_files = merge_raw_files(
            files_to_ingest, self.raw, self.take, batch_bytes=self.batch_bytes
        )
        if not failed_files.union(self.unreadable.read()).isEmpty():
            report_problems(failed_files, self.unreadable.versions.folder)


class LedgerFeed(StreamingJob):
    """Syncs a ledger with each batch of vendor file listings and retries its files at startup.

    Args:
        held: ``file_path`` and ``size_bytes`` of files already stored elsewhere. Used only to
            initialise a new ledger.
    """

    def __init__(
        self, ledger: FileLedger, downloads: Downloads, held: DataFrame | None = None
    ) -> None:
        super().__init__(f"{ledger.folder}/ledger_feed")
        self.ledger = ledger
        self.downloads = downloads
        self.held = held

    def resume(self) -> None:
        if self.ledger.is_begun:
            self.ledger.sync(None, self.downloads)
        else:
            self.ledger.take_in(self.held)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.ledger.sync(batch, self.downloads)

    def read(self) -> DataFrame:
        return self.ledger.read()


class FileRouter(StreamingJob):
    """Writes each incoming ``body`` unchanged to ``FOLDER/data/KIND/NAME``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(folder)
        self.spark = spark

    def prepare(self, stream: DataFrame) -> DataFrame:
        file_kind = F.coalesce(detect_file_kind("file_name"), F.lit(UNROUTED))
        return stream.filter("body IS NOT NULL").select(
            build_file_path(file_kind, "file_name").alias("file_path"),
            F.col("body").alias("text"),
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        write_files(batch, f"{self.folder}/data")

    def read(self) -> DataFrame:
        files = list_files(self.spark, f"{self.folder}/data")
        with_path_parts = files.withColumns(split_file_path("file_path"))
        return with_path_parts.selectExpr(
            "file_name", "folder", "size_bytes AS n_bytes"
        )
