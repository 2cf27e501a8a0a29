"""Queries that write the daily reports."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from radiotrace.functions.signal import ACTIVITY_COLUMNS
from radiotrace.plans import reports
from radiotrace.plans.daily_table import refresh_daily_table
from radiotrace.plans.ingest import ingest
from radiotrace.queries.inputs import open_store
from radiotrace.session import new_scratch_dir
from radiotrace.sources.tables import read_tables
from radiotrace.sources.versions import VersionLog
from radiotrace.study import Study

_INPUT_TABLES = ("detection_store", "tag_roster", "node_map")


def daily_report(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "1 hours",
    folder: str | None = None,
) -> DataFrame:
    """Write the daily report by species and return its yesterday, daily and hourly sections."""
    inputs = read_tables(spark, data_dir, *_INPUT_TABLES)
    report_dir = f"{folder or new_scratch_dir(spark)}/daily_report"
    tables = reports.write_daily_report(*inputs, report_dir, study, window)
    sections = {
        "yesterday": (tables["yesterday"], f"DATE '{study.yesterday}'"),
        "daily": (tables["daily"], "local_date"),
        "hourly": (tables["hourly"], "local_hour"),
    }
    return reports.union_sections(sections).select(
        "section",
        "species",
        "nest_id",
        "tag_id",
        "period_start",
        *ACTIVITY_COLUMNS,
        "closest_node",
    )


def daily_overview(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "6 hours",
    folder: str | None = None,
) -> DataFrame:
    """Write the all-species overview and return its daily, hourly and last-window sections."""
    inputs = read_tables(spark, data_dir, *_INPUT_TABLES)
    report_dir = f"{folder or new_scratch_dir(spark)}/daily_overview"
    tables = reports.write_daily_overview(*inputs, report_dir, study, window)
    sections = {
        "daily": (tables["daily"], "local_date"),
        "hourly": (tables["hourly"], "local_hour"),
        "last": (tables["last"], "time_round"),
    }
    return reports.union_sections(sections).select(
        "section", "nest_id", "tag_id", "period_start", *ACTIVITY_COLUMNS
    )


def daily_report_refresh(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(report_day=date(2023, 7, 10)),
    first_report_day: date = Study.report_day,
    folder: str | None = None,
) -> DataFrame:
    """Ingest, refresh the previous report's daily table, and return the added or restated days."""
    folder = folder or new_scratch_dir(spark)
    raw_df, roster_df = read_tables(spark, data_dir, "raw_detections", "tag_roster")
    store = open_store(spark, data_dir, folder, drop_repeats=True)
    table_path = f"{folder}/daily_table"
    store.take_in_history()
    if not VersionLog(spark, table_path).current():
        refresh_daily_table(
            store, roster_df, table_path, replace(study, report_day=first_report_day)
        )
    ingest(raw_df, roster_df, store, study)
    return refresh_daily_table(store, roster_df, table_path, study).changes


def ingest_then_report(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(report_day=date(2023, 7, 10)),
    folder: str | None = None,
) -> DataFrame:
    """Run the morning job: ingest, then report yesterday's tag status from the updated store."""
    folder = folder or new_scratch_dir(spark)
    raw_df, roster_df = read_tables(spark, data_dir, "raw_detections", "tag_roster")
    store = open_store(spark, data_dir, folder, drop_repeats=True)
    return reports.ingest_and_report_status(
        raw_df, roster_df, store, f"{folder}/morning_status", study
    ).select(
        "species",
        "tag_id",
        "nest_id",
        "n_pings",
        "n_nodes",
        "closest_node_rssi",
        "closest_node",
    )
