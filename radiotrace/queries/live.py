"""Streaming queries that process all available files in a data directory and then stop.

Rerunning a query with the same ``folder`` processes only new files. A backlog is processed and
committed in micro-batches of at most ``batch_bytes``, whose default depends on the cluster.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from radiotrace.plans.ledger import FileLedger
from radiotrace.queries.inputs import open_store
from radiotrace.session import new_scratch_dir
from radiotrace.sources.downloads import TableDownloads
from radiotrace.sources.tables import read_table, read_tables, stream_table
from radiotrace.streaming.activity import LiveDailyActivity, StationaryAlerts
from radiotrace.streaming.feeds import (
    FileRouter,
    LedgerFeed,
    RosterStreamFeed,
    StoreFeed,
)
from radiotrace.streaming.nodes import NodeStatusBoard
from radiotrace.streaming.sightings import LastSeenBoard, LiveSignalMap, SilenceAlerts
from radiotrace.study import Study

LAST_INGEST = datetime(2023, 6, 20, 13, tzinfo=timezone.utc)


def ingest_stream(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream raw detections into the store, including all late data, and return its contents."""
    folder = folder or new_scratch_dir(spark)
    roster = read_table(spark, data_dir, "tag_roster")
    store = open_store(spark, data_dir, folder, drop_repeats=True)
    job = StoreFeed(store, roster, f"{folder}/store_feed", study)
    return job.catch_up(
        stream_table(spark, data_dir, "raw_detections", batch_bytes)
    ).read()


def ingest_live_roster(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Ingest against a streaming roster, buffering pings whose tag has no roster entry yet."""
    folder = folder or new_scratch_dir(spark)
    roster_stream = stream_table(spark, data_dir, "tag_roster")
    store = open_store(spark, data_dir, folder, drop_repeats=True)
    job = RosterStreamFeed(store, roster_stream, f"{folder}/live_roster_feed", study)
    return job.catch_up(
        stream_table(spark, data_dir, "raw_detections", batch_bytes)
    ).read()


def file_ledger(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Track listed and landed files in a ledger, download new ones and quarantine unreadable ones."""
    landed_files, downloads = read_tables(
        spark, data_dir, "landed_files", "station_downloads"
    )
    job = LedgerFeed(
        FileLedger(spark, folder or new_scratch_dir(spark)),
        TableDownloads(downloads),
        landed_files,
    )
    entries = job.catch_up(
        stream_table(spark, data_dir, "file_manifests", batch_bytes)
    ).read()
    return entries.select("file_name", "kind", "first_offered", "status", "n_bytes")


def stream_file_routing(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Route each incoming station file to a directory by file kind and list the routed files."""
    router = FileRouter(spark, f"{folder or new_scratch_dir(spark)}/routed")
    return router.catch_up(
        stream_table(spark, data_dir, "station_downloads", batch_bytes)
    ).read()


def stream_daily_activity(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain daily activity aggregates, updating past days when late pings arrive."""
    roster = read_table(spark, data_dir, "tag_roster")
    job = LiveDailyActivity(
        roster, f"{folder or new_scratch_dir(spark)}/live_activity", study
    )
    return job.catch_up(
        stream_table(spark, data_dir, "detection_store", batch_bytes)
    ).read()


def stream_stationary_alerts(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain a possible-mortality alert for each run of three or more low-activity days."""
    roster = read_table(spark, data_dir, "tag_roster")
    job = StationaryAlerts(
        roster, f"{folder or new_scratch_dir(spark)}/stationary_alerts", study
    )
    return job.catch_up(
        stream_table(spark, data_dir, "detection_store", batch_bytes)
    ).read()


def stream_last_seen(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain the latest detection time and node for each active tag."""
    roster = read_table(spark, data_dir, "tag_roster")
    job = LastSeenBoard(roster, f"{folder or new_scratch_dir(spark)}/last_seen", study)
    return job.catch_up(
        stream_table(spark, data_dir, "detection_store", batch_bytes)
    ).read()


def stream_signal_map(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "1 hours",
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain a signal map for each tag's latest window."""
    roster, node_map = read_tables(spark, data_dir, "tag_roster", "node_map")
    map_dir = f"{folder or new_scratch_dir(spark)}/signal_map"
    job = LiveSignalMap(roster, node_map, map_dir, study, window)
    return job.catch_up(
        stream_table(spark, data_dir, "detection_store", batch_bytes)
    ).read()


def stream_silence_alerts(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    until: datetime | None = LAST_INGEST,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain an alert for each gap of more than a day in a tag's detections."""
    roster = read_table(spark, data_dir, "tag_roster")
    job = SilenceAlerts(
        roster, f"{folder or new_scratch_dir(spark)}/silence_alerts", study, until
    )
    return job.catch_up(
        stream_table(spark, data_dir, "detection_store", batch_bytes)
    ).read()


def stream_node_status(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Maintain each node's latest report time, battery level and position."""
    job = NodeStatusBoard(spark, f"{folder or new_scratch_dir(spark)}/node_status")
    return job.catch_up(
        stream_table(spark, data_dir, "node_health", batch_bytes)
    ).read()
