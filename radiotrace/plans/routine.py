"""The daily pipeline that runs on a study's folder.

The folder must provide these inputs:

- ``listings``: the vendor's JSON responses listing the available files
- ``downloads``: the unmodified station files
- ``roster``: CSV sheets
- ``areas``: GeoJSON files

The pipeline writes ``data`` (landed files, by kind), ``quarantine`` (unreadable downloads),
``ledger`` (which tracks both), ``store``, ``nodes`` and ``reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiotrace.operators.deliveries import DATA_FOLDER
from radiotrace.plans.ingest import merge_landed
from radiotrace.plans.ledger import FileLedger
from radiotrace.plans.maps import publish_node_survey, read_areas
from radiotrace.plans.reports import write_daily_report
from radiotrace.session import checkpoint
from radiotrace.sources import csv_files
from radiotrace.sources.downloads import FolderDownloads
from radiotrace.sources.store import DetectionStore
from radiotrace.streaming.feeds import LiveRosterFeed
from radiotrace.study import Study


def sync_folder(
    store: DetectionStore,
    roster: DataFrame,
    folder: str,
    study: Study,
    rescan: bool = False,
    batch_bytes: int | None = None,
    flat: bool = False,
) -> FileLedger:
    """Land newly listed downloads, ingest their detections, and return the ledger.

    Already processed listings and already landed downloads are skipped without being opened.
    Unreadable downloads are quarantined and retried on the next sync. Pings from a bird that is
    missing from the roster stay pending until it is added.

    Args:
        rescan: First scan ``data`` for files that were added or removed manually.
        batch_bytes: Approximate size of each batch of raw files to merge and mark as processed.
        flat: ``downloads`` has no subfolders, so it need not be listed; see ``FolderDownloads``.
    """
    ledger = FileLedger(store.spark, folder)
    ledger.take_in(rescan=rescan)
    ledger.sync_saved(
        f"{folder}/listings", FolderDownloads(f"{folder}/downloads", flat)
    )
    feed = LiveRosterFeed(
        store, lambda: roster, f"{store.versions.folder}/_feed", study
    )
    feed.resume()
    merge_landed(ledger, feed.take, batch_bytes)
    return ledger


def read_landed_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw detections from a study folder or a plain folder of raw files.

    For a study folder, the file list comes from the ledger. This avoids listing ``data`` and
    ensures that a restored file is read instead of its corrupt copy.
    """
    ledger = FileLedger(spark, folder)
    if not ledger.is_begun:
        return csv_files.read_raw_folder(spark, folder)
    return csv_files.read_raw_folder(
        spark, f"{folder}/{DATA_FOLDER}", ledger.files_in("raw")
    )


def run_study_pipeline(
    spark: SparkSession,
    folder: str,
    study: Study,
    history: DataFrame | None = None,
    flat: bool = False,
    drop_repeats: bool = False,
) -> dict[str, DataFrame]:
    """Sync and ingest files, publish the node survey, write the daily report and return its tables.

    Every step is idempotent, so the whole run can be retried after a failure.

    Args:
        history: Historical detections used to seed a new store.
        flat: See ``sync_folder``.
        drop_repeats: See ``DetectionStore``.
    """
    store = DetectionStore(spark, f"{folder}/store", history, drop_repeats=drop_repeats)
    roster = checkpoint(csv_files.read_roster_sheets(spark, f"{folder}/roster"))
    health_files = sync_folder(store, roster, folder, study, flat=flat).files_in(
        "node_health"
    )
    months = study.survey_months
    health = csv_files.read_health_folder(
        spark, f"{folder}/{DATA_FOLDER}", months, health_files
    )
    areas = read_areas(spark, f"{folder}/areas")
    nodes = publish_node_survey(checkpoint(health), areas, months, f"{folder}/nodes")
    return write_daily_report(store, roster, nodes, f"{folder}/reports", study)
