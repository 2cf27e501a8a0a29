"""Ingestion pipeline from the vendor's listings to the detection store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.text import detect_file_kind
from radiotrace.operators.cleaning import prepare_detections
from radiotrace.operators.deliveries import DATA_FOLDER
from radiotrace.plans.ledger import FileLedger, build_landing_path
from radiotrace.scaling.joins import join_lookup
from radiotrace.schemas import (
    DETECTION_COLUMNS,
    RAW_DETECTIONS_SCHEMA,
    TABLE_SCHEMAS,
    require_schema,
)
from radiotrace.session import get_shared_dir, staging
from radiotrace.sources import csv_files
from radiotrace.sources.downloads import TableDownloads
from radiotrace.sources.files import inspect_files
from radiotrace.sources.folders import temporary_folder
from radiotrace.sources.lines import split_into_batches
from radiotrace.sources.problems import report_problems
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.versions import AppendOnlyTable
from radiotrace.study import Study


def ingest(
    raw: DataFrame, roster: DataFrame, store: DetectionStore, study: Study
) -> str:
    """Clean raw detections and store those made during a deployment.

    Returns:
        The path of the added rows, for use with ``store.read_parts``.

    Raises:
        ValueError: If ``raw`` does not match the expected schema. Nothing is written in that case.
    """
    return store.add(
        prepare_detections(require_schema(raw, RAW_DETECTIONS_SCHEMA), roster, study)
    )


def sync_files(
    responses: DataFrame, external_files: DataFrame, downloads: DataFrame, folder: str
) -> DataFrame:
    """Write offered files that are not yet held to ``FOLDER/data/KIND/NAME``, unmodified.

    Syncs the folder's ``FileLedger`` without screening, so downloads land regardless of content.
    See ``build_file_path`` for how invalid file names are handled.

    Args:
        responses: The vendor's listings: ``response_id``, ``fetched_at`` and ``body``.
        external_files: ``file_path`` and ``size_bytes`` of files stored outside the folder.
        downloads: ``file_name`` and ``body`` of the files that could be fetched.

    Returns:
        Each file that was pending, with its ``status``: ``landed``, ``no_kind``, or ``missing`` if
        there was no download. The last two are retried on the next run.
    """
    ledger = FileLedger(external_files.sparkSession, folder)
    ledger.take_in(elsewhere=external_files)
    attempted = ledger.sync(responses, TableDownloads(downloads), screen=False)
    target_path = F.coalesce("file_path", build_landing_path()).alias("target_path")
    return attempted.select("file_name", "file_id", "kind", target_path, "status")


def sync_then_ingest(
    responses: DataFrame,
    external_files: DataFrame,
    downloads: DataFrame,
    roster: DataFrame,
    store: DetectionStore,
    folder: str,
    study: Study,
) -> DataFrame:
    """Land new files, merge the raw ones into the store, and return the added rows."""
    sync_files(responses, external_files, downloads, folder)
    added_paths: list[str] = []
    ledger = FileLedger(store.spark, folder)
    merge_landed(
        ledger, lambda raw: added_paths.append(ingest(raw, roster, store, study))
    )
    return store.read_parts(added_paths).select(*DETECTION_COLUMNS)


def merge_landed(
    ledger: FileLedger,
    merge: Callable[[DataFrame], None],
    batch_bytes: int | None = None,
) -> None:
    """Call ``merge`` on the detections in each batch of the ledger's unprocessed raw files.

    A file is marked as processed only after its rows are merged, not when it lands, so the next run
    recovers from a failure between the two steps. Unreadable files are reported in
    ``FOLDER/unreadable_files`` and remain unprocessed.
    """
    merged_files = AppendOnlyTable(
        ledger.spark, f"{ledger.folder}/merged_files", "file_path string"
    )
    new_files = ledger.files_in("raw").join(
        merged_files.read(), "file_path", "left_anti"
    )
    data_dir = f"{ledger.folder}/{DATA_FOLDER}"
    unreadable = merge_raw_files(
        new_files, data_dir, merge, merged_files.append, batch_bytes
    )
    report_problems(unreadable, f"{ledger.folder}/unreadable_files")
    if len(merged_files.versions.current()) > ledger.condense_every:
        merged_files.replace(merged_files.read())


def merge_raw_files(
    files: DataFrame,
    folder: str,
    merge: Callable[[DataFrame], None],
    mark_done: Callable[[DataFrame], None] | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Call ``merge`` on the detections in the given raw files, in batches of whole files.

    A file that cannot be fully read is skipped entirely, since the strongest reading of a ping may
    be in the unreadable part.

    Args:
        files: The ``file_path`` of each file, relative to the folder.
        mark_done: Callback invoked with each batch's files after they are merged.

    Returns:
        ``file_path`` and ``problem`` of the skipped files.
    """
    spark = files.sparkSession
    inspected = inspect_files(files, folder)
    for batch in split_into_batches(inspected.filter("problem IS NULL"), batch_bytes):
        with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
            merge(csv_files.read_raw_logs(batch, folder, temp_dir))
        if mark_done:
            mark_done(batch)
    return inspected.filter("problem IS NOT NULL").select("file_path", "problem")


def ingest_health(downloads: DataFrame, history: DataFrame, folder: str) -> DataFrame:
    """Append reports from new node-health files to ``FOLDER/node_health`` and return the table.

    The table is seeded with ``history``. Invalid lines and missing columns are reported in
    ``FOLDER/rejected_health``. Each run is atomic.
    """
    table = AppendOnlyTable(
        history.sparkSession, f"{folder}/node_health", TABLE_SCHEMAS["node_health"]
    )
    if not table.versions.current():
        table.append(history)
    merged_files = table.read().select("file_name").distinct()
    new_files = downloads.join(merged_files, "file_name", "left_anti")
    with staging(history.sparkSession) as stage:
        new_files = stage(
            new_files.filter(detect_file_kind("file_name") == "node_health")
        )
        lines = stage(csv_files.parse_health_reports(new_files))
        file_problems = csv_files.find_health_file_problems(
            new_files, csv_files.FULL_HEALTH_LAYOUT
        )
        rejected = lines.filter("problem IS NOT NULL").select(
            "file_name", "problem", "line"
        )
        report_problems(
            rejected.unionByName(file_problems, True), f"{folder}/rejected_health"
        )
        reports = lines.filter("problem IS NULL")
        if not reports.isEmpty():
            stations = new_files.select("file_name", "station_id")
            table.append(
                join_lookup(reports, stations, ["file_name"], spread_by="line")
            )
    return table.read()
