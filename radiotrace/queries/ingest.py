"""Queries for ingesting detections and maintaining the detection store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiotrace.operators import cleaning
from radiotrace.plans import upkeep
from radiotrace.plans.ingest import ingest, ingest_health, sync_files, sync_then_ingest
from radiotrace.queries.inputs import open_store
from radiotrace.schemas import DETECTION_COLUMNS
from radiotrace.session import new_scratch_dir
from radiotrace.sources.exchange import export_detections, import_detections
from radiotrace.sources.tables import (
    read_table,
    read_table_with_inferred_schema,
    read_tables,
)
from radiotrace.study import Study

_DELIVERY_TABLES = ("file_manifests", "landed_files", "station_downloads")


def sync_station_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Download the manifest files that have not landed yet and return the status of each."""
    return sync_files(
        *read_tables(spark, data_dir, *_DELIVERY_TABLES),
        folder or new_scratch_dir(spark),
    )


def sync_and_ingest(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
) -> DataFrame:
    """Download new station files, ingest their detections and return the inserted rows."""
    folder = folder or new_scratch_dir(spark)
    inputs = read_tables(spark, data_dir, *_DELIVERY_TABLES, "tag_roster")
    store = open_store(spark, data_dir, folder, drop_repeats=True)
    return sync_then_ingest(*inputs, store, folder, study)


def ingest_detections(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
) -> DataFrame:
    """Clean the raw detections, merge them into the store and return all stored detections."""
    store = open_store(
        spark, data_dir, folder or new_scratch_dir(spark), drop_repeats=True
    )
    raw = read_table_with_inferred_schema(spark, data_dir, "raw_detections")
    ingest(raw, read_table(spark, data_dir, "tag_roster"), store, study)
    return store.read().select(*DETECTION_COLUMNS)


def ingest_node_health(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge newly downloaded node health files into the health table and return the full table."""
    inputs = read_tables(spark, data_dir, "station_downloads", "node_health")
    return ingest_health(*inputs, folder or new_scratch_dir(spark))


def store_append_by_date(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
) -> DataFrame:
    """Append new detections to the store and count the existing and added rows per UTC date."""
    store = open_store(spark, data_dir, folder or new_scratch_dir(spark))
    raw, roster = read_tables(spark, data_dir, "raw_detections", "tag_roster")
    return upkeep.compute_growth_by_date(store, ingest(raw, roster, store, study))


def store_backfill(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
) -> DataFrame:
    """Backfill the store after a roster change and return the inserted and deleted rows."""
    folder = folder or new_scratch_dir(spark)
    raw, roster = read_tables(spark, data_dir, "raw_detections", "tag_roster")
    store = open_store(spark, data_dir, folder)
    return upkeep.backfill(store, raw, roster, f"{folder}/backfill_changes", study)


def store_compaction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the store by ping and node, and return the pings that had duplicates."""
    folder = folder or new_scratch_dir(spark)
    return upkeep.compact(
        open_store(spark, data_dir, folder), f"{folder}/compaction_changes"
    )


def store_csv_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the stored detections as time-ordered CSV and read the exported files back."""
    detections = read_table(spark, data_dir, "detection_store")
    path = export_detections(detections, f"{folder or new_scratch_dir(spark)}/csv")
    return import_detections(spark, path)


def clean_detections(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the strongest valid reading per file, ping and node for this season's tags."""
    return cleaning.deduplicate_within_files(
        *_load_season_readings(spark, data_dir, study)
    )


def strongest_across_files(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the strongest valid reading per ping and node, deduplicated across files."""
    return cleaning.deduplicate_across_files(
        *_load_season_readings(spark, data_dir, study)
    )


def ingest_audit(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
) -> DataFrame:
    """Count accepted rows and rejections by rule per raw file, and quarantine the rejected rows."""
    raw, roster = read_tables(spark, data_dir, "raw_detections", "tag_roster")
    return upkeep.audit_raw_rows(
        raw, roster, f"{folder or new_scratch_dir(spark)}/quarantine", study
    )


def unknown_tags(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find validated tags not in this season's roster: returning birds, foreign tags and typos."""
    raw, roster = read_tables(spark, data_dir, "raw_detections", "tag_roster")
    return cleaning.find_unknown_tags(raw, roster, study.season)


def _load_season_readings(
    spark: SparkSession, data_dir: str, study: Study
) -> tuple[DataFrame, int]:
    """Return the valid readings for the season's tags and an upper bound on their row count."""
    raw, roster = read_tables(spark, data_dir, "raw_detections", "tag_roster")
    return (
        cleaning.filter_season_tags(
            cleaning.filter_valid_readings(raw), roster, study.season
        ),
        raw.count(),
    )
