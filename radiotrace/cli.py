"""Run a telemetry study's jobs on its files, or run a named query on Parquet tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from radiotrace.operators import sightings
from radiotrace.plans import look_ups, maps, routine, upkeep
from radiotrace.plans.daily_table import refresh_daily_table
from radiotrace.plans.file_audit import audit_files
from radiotrace.plans.ledger import FileLedger
from radiotrace.plans.reports import (
    DAILY_TABLE,
    write_daily_overview,
    write_daily_report,
)
from radiotrace.queries.catalog import get_named_queries
from radiotrace.schemas import DETECTION_COLUMNS
from radiotrace.session import build_session, checkpoint
from radiotrace.sources import csv_files
from radiotrace.sources.downloads import FolderDownloads
from radiotrace.sources.exchange import export_detections, import_detections
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.versions import resolve_latest_version, publish
from radiotrace.streaming.feeds import RawFolderFeed
from radiotrace.study import Study

# Number of rows to preview when a query is run without --out.
_PREVIEW_ROWS = 50

_OPTIONS = {
    "project": {
        "help": "the study's folder, with listings, downloads, roster and areas in it"
    },
    "requests": {
        "help": "CSV sheet with the columns tag_id and date, or a folder of them"
    },
    "raw": {"help": "folder of the stations' raw CSV files"},
    "health": {"help": "folder of the stations' node-health CSV files"},
    "roster": {"help": "roster CSV sheet, or a folder of them"},
    "areas": {"help": "GeoJSON file of study areas, or a folder of them"},
    "nodes": {
        "help": "KML file of node positions, or the folder that 'locate-nodes' wrote"
    },
    "store": {"help": "folder of the detection store"},
    "reports": {"help": "folder that 'report' writes to"},
    "history": {
        "help": "exported CSV of earlier detections that a new store starts from"
    },
    "every": {
        "help": "keep running, and look for new files this often, such as '5 minutes'"
    },
    "batch_bytes": {
        "type": int,
        "help": "bytes of input to take, and commit, at a time",
    },
    "rescan": {
        "action": "store_true",
        "help": "first find changes made to data by hand",
    },
    "flat": {
        "action": "store_true",
        "help": "downloads has no subfolders, so do not list it",
    },
    "repair": {
        "action": "store_true",
        "help": "restore faulty files from their downloads",
    },
    "days": {
        "type": int,
        "help": "check a share a day, so that so many days cover all files",
    },
    "out": {"help": "folder to write the result to"},
    "tables": {"help": "folder of Parquet tables"},
    "folder": {"help": "folder in which a query keeps what it writes, from run to run"},
    "months": {"nargs": "+", "help": "months of the health files to use, as yyyy-MM"},
    "window": {
        "help": "width of a tag's final window, such as '4 minutes' or '6 hours'"
    },
    "tags": {"nargs": "+", "help": "tag ids to look at"},
}
_STUDY_OPTIONS = {
    "season": {"type": int, "help": "year in which the tags were fitted"},
    "report_day": {
        "type": date.fromisoformat,
        "help": "local day to report on, as yyyy-MM-dd",
    },
    "zone": {"help": "time zone of the study"},
    "site_lon": {"type": float, "help": "longitude at which dawn and dusk are taken"},
    "site_lat": {"type": float, "help": "latitude at which dawn and dusk are taken"},
}


def run(
    spark: SparkSession,
    study: Study,
    project: str,
    history: str | None = None,
    flat: bool = False,
) -> None:
    """Run the full pipeline in a study folder: sync, ingest, locate nodes and report."""
    history_df = _load_historical_detections(spark, history)
    routine.run_study_pipeline(
        spark, project, study, history_df, flat, drop_repeats=True
    )


def sync(
    spark: SparkSession,
    study: Study,
    project: str,
    history: str | None = None,
    rescan: bool = False,
    batch_bytes: int | None = None,
    flat: bool = False,
) -> None:
    """Land listed files missing from a study folder and ingest their detections into its store."""
    history_df = _load_historical_detections(spark, history)
    store = DetectionStore(spark, f"{project}/store", history_df, drop_repeats=True)
    roster_df = csv_files.read_roster_sheets(spark, f"{project}/roster")
    routine.sync_folder(store, roster_df, project, study, rescan, batch_bytes, flat)


def pending(spark: SparkSession, project: str, out: str | None = None) -> None:
    """Show or write the listed files still missing from a study folder, with the reasons."""
    pending_df = (
        FileLedger(spark, project).read().filter("status NOT IN ('held', 'landed')")
    )
    output_df = pending_df.select(
        "file_name", "first_offered", "status", "reason", "file_path"
    )
    _show_or_write(output_df.orderBy("file_name"), out)


def audit(
    spark: SparkSession,
    study: Study,
    project: str,
    repair: bool = False,
    days: int = 1,
    out: str | None = None,
) -> None:
    """Show or write the files in a study folder that are missing, modified or unreadable."""
    downloads = FolderDownloads(f"{project}/downloads") if repair else None
    audit_df = audit_files(
        FileLedger(spark, project), downloads, study.report_day.toordinal(), days
    )
    _show_or_write(audit_df.filter("finding <> 'sound'").orderBy("file_name"), out)


def ingest_files(
    spark: SparkSession,
    study: Study,
    raw: str,
    roster: str,
    store: str,
    history: str | None = None,
    every: str | None = None,
    batch_bytes: int | None = None,
) -> None:
    """Ingest new raw files into the store, deferring detections of tags not yet in the roster."""
    load_roster = partial(csv_files.read_roster_sheets, spark, roster)
    target = DetectionStore(
        spark, store, _load_historical_detections(spark, history), drop_repeats=True
    )
    feed = RawFolderFeed(raw, target, load_roster, f"{store}/_feed", study, batch_bytes)
    if every:
        feed.follow(feed.arrivals(), every).awaitTermination()
    else:
        feed.catch_up(feed.arrivals())


def locate_nodes(
    spark: SparkSession,
    study: Study,
    health: str,
    areas: str,
    out: str,
    months: Sequence[str] | None = None,
) -> None:
    """Locate the receivers in the study areas from their GPS reports and write them as KML."""
    months = months or study.survey_months
    health_df = checkpoint(csv_files.read_health_folder(spark, health, months))
    maps.publish_node_survey(health_df, maps.read_areas(spark, areas), months, out)


def report(
    spark: SparkSession,
    study: Study,
    store: str,
    roster: str,
    nodes: str,
    out: str,
    window: str = "1 hours",
) -> None:
    """Write the daily report by species."""
    write_daily_report(
        *_load_report_inputs(spark, store, roster, nodes), out, study, window
    )


def overview(
    spark: SparkSession,
    study: Study,
    store: str,
    roster: str,
    nodes: str,
    out: str,
    window: str = "6 hours",
) -> None:
    """Write the daily overview of all species."""
    write_daily_overview(
        *_load_report_inputs(spark, store, roster, nodes), out, study, window
    )


def restated(
    spark: SparkSession, study: Study, store: str, roster: str, reports: str
) -> None:
    """Refresh the reports' daily table and show the days that were added or changed."""
    inputs = DetectionStore(spark, store), checkpoint(
        csv_files.read_roster_sheets(spark, roster)
    )
    changes_df = refresh_daily_table(*inputs, f"{reports}/{DAILY_TABLE}", study).changes
    _show_or_write(changes_df.orderBy("local_date", "tag_id"), None)


def find(
    spark: SparkSession,
    study: Study,
    store: str,
    roster: str,
    nodes: str,
    tags: Sequence[str],
    window: str = "1 hours",
    out: str | None = None,
) -> None:
    """Show or write each given tag's last detection, final-window pings and strongest nodes."""
    detection_store, roster_df, node_map_df = _load_report_inputs(
        spark, store, roster, nodes
    )
    final_df = checkpoint(
        look_ups.read_final_windows(detection_store, roster_df, study, window, tags)
    )
    latest_df = sightings.get_latest_pings(final_df).select(
        "tag_id", "local_time", "node_id", "rssi"
    )
    tables = {
        "last_seen": latest_df.orderBy("tag_id", "node_id"),
        "signal_map": sightings.signal_map(final_df, node_map_df).orderBy(
            "tag_id", "strength_rank"
        ),
        "pings": final_df.select(*DETECTION_COLUMNS, "local_time").orderBy(
            "tag_id", "ping_time"
        ),
    }
    for name, df in tables.items():
        _show_or_write(df, out and f"{out}/{name}")


def look_up(
    spark: SparkSession,
    study: Study,
    store: str,
    roster: str,
    nodes: str,
    requests: str,
    out: str,
    window: str = "1 hours",
) -> None:
    """For each requested tag and date, write the tag's final window of pings as of that date."""
    detection_store, roster_df, node_map_df = _load_report_inputs(
        spark, store, roster, nodes
    )
    requests_df = csv_files.read_requests(spark, requests)
    publish(
        look_ups.run_look_ups(
            detection_store, roster_df, requests_df, node_map_df, study, window
        ),
        out,
    )


def backfill(
    spark: SparkSession, study: Study, raw: str, roster: str, store: str, out: str
) -> None:
    """Backfill the store after a roster edit and list the changes. RAW may be a study folder."""
    inputs = routine.read_landed_detections(spark, raw), csv_files.read_roster_sheets(
        spark, roster
    )
    upkeep.backfill(DetectionStore(spark, store), *inputs, out, study)


def compact(spark: SparkSession, store: str, out: str) -> None:
    """Deduplicate the store by ping and node, and write the list of pings that had duplicates."""
    upkeep.compact(DetectionStore(spark, store), out)


def export(spark: SparkSession, store: str, out: str) -> None:
    """Export the store as time-ordered CSV."""
    export_detections(DetectionStore(spark, store).read(), out)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected job or query."""
    kwargs = {
        k: v for k, v in vars(_build_parser().parse_args(argv)).items() if v is not None
    }
    job = kwargs.pop("job")
    overrides = {name: kwargs.pop(name) for name in _STUDY_OPTIONS if name in kwargs}
    study_param = inspect.signature(job).parameters.get("study")
    if study_param is not None:
        base_study = (
            _build_current_study(overrides)
            if study_param.default is study_param.empty
            else study_param.default
        )
        kwargs["study"] = replace(base_study, **overrides)
    if "tables" not in kwargs:
        job(build_session(), **kwargs)
        return
    tables_dir = kwargs.pop("tables")
    out = kwargs.pop("out", None)
    result_df = job(build_session(), tables_dir, **kwargs)
    if out:
        publish(result_df, out)
    else:
        result_df.show(_PREVIEW_ROWS, False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="radiotrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    daily_jobs = (
        run,
        sync,
        pending,
        ingest_files,
        locate_nodes,
        report,
        overview,
        find,
        look_up,
    )
    for job in (*daily_jobs, restated, audit, backfill, compact, export):
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, func in get_named_queries().items():
        command = _add_command(query_subparsers, name, func)
        command.add_argument("--tables", required=True, **_OPTIONS["tables"])
        command.add_argument("--out", **_OPTIONS["out"])
    return parser


def _add_command(subparsers, name: str, func: Callable) -> argparse.ArgumentParser:
    """Register ``func`` as a subcommand, with an option for each CLI-configurable parameter."""
    command = subparsers.add_parser(name, help=func.__doc__, description=func.__doc__)
    command.set_defaults(job=func)
    for parameter in inspect.signature(func).parameters.values():
        if parameter.name in _OPTIONS:
            option_spec = {
                **_OPTIONS[parameter.name],
                "required": parameter.default is parameter.empty,
            }
            command.add_argument(f"--{parameter.name.replace('_', '-')}", **option_spec)
        elif parameter.name == "study":
            for option_name, option_spec in _STUDY_OPTIONS.items():
                command.add_argument(
                    f"--{option_name.replace('_', '-')}", **option_spec
                )
    return command


def _build_current_study(overrides: dict) -> Study:
    today = datetime.now(ZoneInfo(overrides.get("zone", Study.zone))).date()
    report_day = overrides.get("report_day", today)
    return Study(season=report_day.year, report_day=report_day)


def _load_historical_detections(
    spark: SparkSession, history: str | None
) -> DataFrame | None:
    return (
        import_detections(spark, resolve_latest_version(spark, history))
        if history
        else None
    )


def _load_report_inputs(
    spark: SparkSession, store: str, roster: str, nodes: str
) -> tuple[DetectionStore, DataFrame, DataFrame]:
    """Return the detection store, a snapshot of the current roster and the node map."""
    roster_df = checkpoint(csv_files.read_roster_sheets(spark, roster))
    return DetectionStore(spark, store), roster_df, maps.read_node_map(spark, nodes)


def _show_or_write(df: DataFrame, out: str | None) -> None:
    """Publish ``df`` to ``out``, or print all rows, collecting one partition at a time."""
    if out:
        publish(df, out)
        return
    print("", *df.columns, "", sep="|")
    for row in df.selectExpr(
        *(f"string({name})" for name in df.columns)
    ).toLocalIterator():
        print("", *row, "", sep="|")
    print()
