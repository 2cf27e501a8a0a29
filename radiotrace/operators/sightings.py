"""When and where each tag was last detected.

Tracked pings include their tag's ``latest_ping``, so selecting the latest ones only needs a filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.functions.clock import (
    to_local_micros,
    local_date,
    round_local_micros,
    shift_timestamp,
)
from radiotrace.functions.signal import activity_aggregates, n_nodes, n_pings
from radiotrace.scaling.joins import fits_broadcast, join_lookup
from radiotrace.schemas import DETECTION_COLUMNS
from radiotrace.session import staged

# Window widths used for tag lookups in the daily report.
REPORT_UNITS = ("1 minutes", "4 minutes", "1 hours", "6 hours", "1 days", "2 days")

_MAX_LOCAL_DAY_DURATION = timedelta(hours=48)


def get_latest_pings(pings: DataFrame) -> DataFrame:
    """Return each tag's detections at its latest timestamp, including ties."""
    return pings.filter("ping_time >= latest_ping")


def get_last_day_pings(pings: DataFrame, zone: str) -> DataFrame:
    """Return each tag's detections on the local date of its latest ping."""
    # Evaluate the cheap predicate first so that most rows skip the time zone conversion.
    return pings.filter(
        (F.col("ping_time") >= shift_timestamp("latest_ping", -_MAX_LOCAL_DAY_DURATION))
        & (F.datediff("local_date", local_date("latest_ping", zone)) == 0)
    )


def get_final_window_pings(pings: DataFrame, zone: str, unit: str) -> DataFrame:
    """Return each tag's detections with the same local date and rounded time as its latest ping.

    This is a fixed window in local time (``time_round``), not a trailing interval: with a unit of
    one hour, pings at 10:29 and 10:31 fall in different windows.
    """
    ping_micros = to_local_micros("ping_time", zone)
    latest_micros = to_local_micros("latest_ping", zone)
    return (
        get_last_day_pings(pings, zone)
        .withColumn("time_round", _rounded_if_final(ping_micros, latest_micros, unit))
        .filter("time_round IS NOT NULL")
    )


def aggregate_final_window_activity(
    window_pings: DataFrame, *detail_cols: str
) -> DataFrame:
    """Aggregate ping count, node count and signal spread over each tag's final window.

    ``detail_cols`` are added as the leading grouping columns.
    """
    return window_pings.groupBy(*detail_cols, "tag_id", "time_round").agg(
        *activity_aggregates()
    )


def compare_final_windows(
    pings: DataFrame, zone: str, units: Sequence[str] = REPORT_UNITS
) -> DataFrame:
    """Summarize each tag's final window at several widths in a single pass over its last day."""
    ping_micros = to_local_micros("ping_time", zone)
    latest_micros = to_local_micros("latest_ping", zone)
    ping_stats = (
        get_last_day_pings(pings, zone)
        .groupBy(
            "tag_id", "node_id", ping_micros.alias("now"), latest_micros.alias("last")
        )
        .agg(n_pings(), F.expr("max(rssi) AS rssi"))
    )
    rounded = ping_stats.withColumns(
        {unit: _rounded_if_final(F.col("now"), F.col("last"), unit) for unit in units}
    )
    return (
        rounded.unpivot(
            ["tag_id", "node_id", "n_pings", "rssi"], list(units), "unit", "time_round"
        )
        .filter("time_round IS NOT NULL")
        .groupBy("tag_id", "unit", "time_round")
        .agg(
            F.expr("sum(n_pings) AS n_pings"),
            n_nodes(),
            F.expr("max(rssi) AS max_rssi"),
        )
    )


def signal_map(window_pings: DataFrame, node_map: DataFrame) -> DataFrame:
    """Return the maximum RSSI per tag and mapped node, with its ``strength_rank`` for the tag."""
    rank_window = Window.partitionBy("tag_id").orderBy(F.desc("rssi"), "node_id")
    return (
        window_pings.groupBy("tag_id", "node_id")
        .agg(F.expr("max(rssi) AS rssi"))
        .join(node_map, "node_id")
        .select("tag_id", "node_id", "rssi", "lon", "lat")
        .withColumn("strength_rank", F.row_number().over(rank_window))
    )


def look_up_final_windows(
    pings: DataFrame, requests: DataFrame, node_map: DataFrame, zone: str, unit: str
) -> DataFrame:
    """Look up the final window of each requested ``tag_id`` as of its ``check_date``.

    Only the requested tags are aggregated, and each window is computed once, even if several
    requests resolve to it.

    Returns:
        One row per request and distinct ping in its window, with the request's columns, the ping's
        ``time_round`` and ``is_last`` flag, and its node's maximum RSSI (``node_rssi``), ``lon``
        and ``lat``. A request with no matching ping yields one row with null ping columns.
    """
    request_keys = staged(
        requests.selectExpr("tag_id", "check_date", "true AS asked").dropna().distinct()
    )
    tags = request_keys.select("tag_id").distinct()
    if fits_broadcast(tags):
        pings = pings.join(F.broadcast(tags), "tag_id", "left_semi")
    daily_latest = pings.groupBy("tag_id", F.col("local_date").alias("check_date")).agg(
        F.expr("max(ping_time) AS last")
    )
    as_of_window = Window.partitionBy("tag_id").orderBy("check_date")
    latest_as_of = staged(
        request_keys.join(
            daily_latest.join(tags, "tag_id", "left_semi"),
            ["tag_id", "check_date"],
            "full",
        )
        .withColumn("latest_ping", F.max("last").over(as_of_window))
        .filter("asked AND latest_ping IS NOT NULL")
        .drop("asked", "last")
    )
    last_days = latest_as_of.select(
        "tag_id", "latest_ping", local_date("latest_ping", zone).alias("local_date")
    )
    last_day_pings = join_lookup(
        pings.drop("latest_ping"),
        last_days.distinct(),
        ["tag_id", "local_date"],
        spread_by="ping_time",
    )
    window_pings = staged(
        get_final_window_pings(last_day_pings, zone, unit)
        .selectExpr(*DETECTION_COLUMNS, "time_round", "latest_ping")
        .distinct()
        .withColumn("is_last", F.expr("ping_time = latest_ping"))
    )
    node_key = ["tag_id", "latest_ping", "node_id"]
    nodes = window_pings.groupBy(*node_key).agg(F.expr("max(rssi) AS node_rssi"))
    nodes = nodes.join(node_map.select("node_id", "lon", "lat"), "node_id", "left")
    enriched_pings = join_lookup(window_pings, nodes, node_key, spread_by="ping_time")
    # All requests after a tag's last ping resolve to one window, so both join keys can be skewed.
    packed_requests = requests.select(
        "tag_id", "check_date", F.struct("*").alias("request")
    )
    resolved_requests = join_lookup(
        packed_requests,
        latest_as_of,
        ["tag_id", "check_date"],
        "left",
        spread_by="request",
    )
    joined = join_lookup(
        resolved_requests,
        enriched_pings,
        ["tag_id", "latest_ping"],
        "left",
        spread_by="request",
    )
    return joined.select(
        "request.*", *enriched_pings.drop("tag_id", "latest_ping").columns
    )


def _rounded_if_final(ping_micros: Column, latest_micros: Column, unit: str) -> Column:
    # Spark would turn a plain equality into a join key and evaluate it for every ping of the season.
    final_window = round_local_micros(latest_micros, unit)
    return F.when(round_local_micros(ping_micros, unit) == final_window, final_window)
