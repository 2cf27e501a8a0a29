"""Build and write the tables behind the daily reports' charts and maps.

A report's tables are published together under ``FOLDER/report_day=DATE``. Rerunning a day replaces
them atomically without affecting other days. Reports built from a ``DetectionStore`` also maintain
``FOLDER/daily_table``, which lets the next run reuse the aggregates for unchanged days.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.functions.clock import local_date
from radiotrace.functions.signal import activity_aggregates
from radiotrace.operators.activity import (
    aggregate_daily_activity,
    aggregate_hourly_activity,
    get_yesterday_status,
)
from radiotrace.operators.daylight import filter_recent_daylight_pings
from radiotrace.operators.roster import get_active_tags, tag_list
from radiotrace.operators.sightings import (
    get_final_window_pings,
    aggregate_final_window_activity,
    get_latest_pings,
    signal_map,
)
from radiotrace.operators.tracking import get_tracked_pings, with_local_time
from radiotrace.plans.daily_table import refresh_daily_table
from radiotrace.plans.ingest import ingest
from radiotrace.session import run_concurrently, staged
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.versions import VersionLog
from radiotrace.study import Study

DAILY_TABLE = "daily_table"

_DETAIL_COLUMNS = ("species", "nest_id")


def write_daily_report(
    detections: DetectionStore | DataFrame,
    roster: DataFrame,
    node_map: DataFrame,
    folder: str,
    study: Study,
    window: str = "1 hours",
    extents: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the morning report for the field crews and return its tables.

    ``yesterday``, ``daily`` and ``hourly`` are partitioned by species. ``last_seen`` and
    ``signal_map`` show where to search for each tag, based on its final window of duration
    ``window``. A ``DetectionStore`` is read incrementally (changed days only); a DataFrame is
    scanned once if its per-tag ``extents`` are provided.
    """
    daily, pings = _load_daily_activity_and_pings(
        detections, roster, folder, study, extents
    )
    final_pings = get_final_window_pings(pings, study.zone, window)
    tables = {
        "yesterday": get_yesterday_status(
            pings, get_active_tags(roster, study.season), study
        ),
        "daily": daily,
        "hourly": aggregate_hourly_activity(
            filter_recent_daylight_pings(pings, study), *_DETAIL_COLUMNS
        ),
        "last_seen": get_latest_pings(final_pings).select(
            "tag_id", "ping_time", "local_time", "node_id", "rssi"
        ),
        "signal_map": signal_map(final_pings, node_map),
    }
    return _write_report(roster.sparkSession, tables, folder, study.report_day)


def write_daily_overview(
    detections: DetectionStore | DataFrame,
    roster: DataFrame,
    node_map: DataFrame,
    folder: str,
    study: Study,
    window: str = "6 hours",
    extents: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the overview report across all species and return its tables.

    The tables are ``daily`` and ``hourly`` (activity by nest and tag), ``tag_list``, ``last``
    (activity in each tag's final window) and ``signal_map`` (for the same window).
    """
    daily, pings = _load_daily_activity_and_pings(
        detections, roster, folder, study, extents
    )
    final_pings = get_final_window_pings(pings, study.zone, window)
    tables = {
        "daily": daily.drop("species"),
        "hourly": aggregate_hourly_activity(
            filter_recent_daylight_pings(pings, study), "nest_id"
        ),
        "tag_list": tag_list(roster, study.season),
        "last": aggregate_final_window_activity(final_pings, "nest_id"),
        "signal_map": signal_map(final_pings, node_map),
    }
    return _write_report(roster.sparkSession, tables, folder, study.report_day)


def ingest_and_report_status(
    raw: DataFrame, roster: DataFrame, store: DetectionStore, folder: str, study: Study
) -> DataFrame:
    """Ingest new detections, then write and return yesterday's status from the updated store.

    Both stages are idempotent, so the whole run can be retried if either one fails.
    """
    ingest(raw, roster, store, study)
    pings = get_tracked_pings(store.read(), roster, study, extents=store.extents())
    status = get_yesterday_status(pings, get_active_tags(roster, study.season), study)
    return _write_report(store.spark, {"yesterday": status}, folder, study.report_day)[
        "yesterday"
    ]


def read_report(
    spark: SparkSession, folder: str, report_day: date, table: str
) -> DataFrame:
    """Read one table from the latest version of the given day's report."""
    path = _get_report_versions(spark, folder, report_day).latest_path()
    return spark.read.parquet(f"{path}/{table}").drop("for_species")


def union_sections(sections: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union report tables by column name, adding ``section`` and a local ``period_start``.

    Args:
        sections: Maps each section name to its table and the SQL expression for its period start.
    """
    section_dfs = (
        table.selectExpr(
            "*",
            f"'{name}' AS section",
            f"CAST({period_expr} AS timestamp_ntz) AS period_start",
        )
        for name, (table, period_expr) in sections.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )


def _load_daily_activity_and_pings(
    detections: DetectionStore | DataFrame,
    roster: DataFrame,
    folder: str,
    study: Study,
    extents: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Return daily activity excluding the report day, and the pings needed at row level.

    Row-level pings are needed for the recent days and for each tag's last detection day.
    """
    if not isinstance(detections, DetectionStore):
        return _aggregate_in_single_pass(
            get_tracked_pings(detections, roster, study, extents=extents), study
        )
    daily, _, pings = refresh_daily_table(
        detections, roster, f"{folder}/{DAILY_TABLE}", study
    )
    enriched = daily.join(get_active_tags(roster, study.season), "tag_id")
    return enriched.select(*_DETAIL_COLUMNS, *daily.columns), pings


def _aggregate_in_single_pass(
    pings: DataFrame, study: Study
) -> tuple[DataFrame, DataFrame]:
    """Compute daily activity and row-level pings from a single pass over the input.

    Recent days and each tag's last day stay at ping grain; other days reduce to one row per tag.
    """
    is_recent = F.col("local_date").between(
        study.days_back(study.recent_days), study.yesterday
    )
    needs_detail = is_recent | (
        F.col("local_date") == local_date("latest_ping", study.zone)
    )
    ping_keys = [
        F.when(needs_detail, F.col(name)).alias(name)
        for name in ("ping_time", "node_id", "rssi")
    ]
    day_keys = [*_DETAIL_COLUMNS, "tag_id", "local_date"]
    aggregated = staged(
        pings.groupBy(*day_keys, "latest_ping", *ping_keys).agg(*activity_aggregates())
    )
    detail_pings = aggregated.filter("ping_time IS NOT NULL").selectExpr(
        *day_keys,
        "latest_ping",
        "ping_time",
        "node_id",
        "rssi",
        "explode(sequence(1, n_pings)) AS copy",
    )
    daily = aggregate_daily_activity(detail_pings, *_DETAIL_COLUMNS)
    daily = daily.union(aggregated.filter("ping_time IS NULL").select(*daily.columns))
    return daily.filter(daily["local_date"] != study.report_day), with_local_time(
        detail_pings, study.zone
    )


def _get_report_versions(
    spark: SparkSession, folder: str, report_day: date
) -> VersionLog:
    return VersionLog(spark, f"{folder}/report_day={report_day}")


def _write_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, report_day: date
) -> dict[str, DataFrame]:
    with _get_report_versions(spark, folder, report_day).write() as path:
        write_tasks = [
            partial(_write_table, table, f"{path}/{name}")
            for name, table in tables.items()
        ]
        return dict(zip(tables, run_concurrently(spark, write_tasks)))


def _write_table(table: DataFrame, path: str) -> DataFrame:
    if "species" in table.columns:
        # Partition by a derived column: partition paths cannot distinguish "" from null.
        encoded = F.url_encode("species")
        truncated = F.concat(F.left(encoded, F.lit(64)), F.lit("~"), F.md5("species"))
        partition_value = F.when(F.length(encoded) <= 64, encoded).otherwise(truncated)
        output_df = table.withColumn("for_species", partition_value)
        output_df.hint("rebalance", "for_species").write.partitionBy(
            "for_species"
        ).parquet(path)
    else:
        table.write.parquet(path)
    return (
        table.sparkSession.read.schema(table.schema).parquet(path).drop("for_species")
    )
