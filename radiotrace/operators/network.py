"""Receiver network health: outages, battery trends, coverage and connectivity."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import seconds_between
from radiotrace.functions.signal import n_pings
from radiotrace.scaling.components import (
    compute_component_labels,
    relabel_by_min_vertex,
)
from radiotrace.scaling.joins import join_lookup
from radiotrace.scaling.sequences import (
    compute_block_extents,
    find_gaps,
    with_row_number,
)
from radiotrace.session import checkpoint, staged

# Leave the sign bit unused so that a word can be negated to isolate its lowest set bit.
_BITS_PER_WORD = 63
# In volts per day. A battery that drains more slowly than this outlasts any study.
_MIN_DRAIN_RATE = 0.0001


def find_outages(
    health: DataFrame, until: datetime, gap_threshold: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` in each node's health reports before ``until``.

    ``next_report`` is null for an ongoing outage.
    """
    reports = health.filter("node_id IS NOT NULL").filter(F.col("report_time") < until)
    extents = compute_block_extents(reports, "node_id", "report_time", gap_threshold)
    gap_hours = seconds_between("gap_start", F.coalesce("gap_end", F.lit(until))) / 3600
    return (
        find_gaps(extents, "node_id", gap_threshold, until)
        .withColumn("gap_hours", gap_hours)
        .withColumnsRenamed({"gap_start": "last_report", "gap_end": "next_report"})
    )


def fit_battery_trends(
    health: DataFrame,
    until: datetime,
    lookback: timedelta = timedelta(days=28),
    cutoff_volts: float = 3.3,
    min_readings: int = 5,
) -> DataFrame:
    """Fit a linear trend to each node's recent voltage and project the days left after ``until``.

    Individual readings are noisy, so ``volts`` is the fitted value at ``until``. The fit is null
    when there are too few readings, and ``days_left`` is null for a battery that is above
    ``cutoff_volts`` and not draining.
    """
    is_recent = F.col("report_time").between(until - lookback, until)
    can_fit = f"count(*) >= {min_readings:d} AND min(days) < max(days)"
    return (
        health.dropna(subset=["node_id", "battery_volts"])
        .filter(is_recent)
        .withColumn("days", seconds_between(F.lit(until), "report_time") / 86_400)
        .groupBy("node_id")
        .agg(
            F.expr("count(*) AS n_readings"),
            F.expr(
                f"if({can_fit}, regr_intercept(battery_volts, days), NULL) AS volts"
            ),
            F.expr(
                f"if({can_fit}, regr_slope(battery_volts, days), NULL) AS volts_per_day"
            ),
        )
        .selectExpr(
            "*",
            f"CASE WHEN volts <= {cutoff_volts}D THEN 0 WHEN volts_per_day < -{_MIN_DRAIN_RATE}D"
            f" THEN floor((volts - {cutoff_volts}D) / -volts_per_day) END AS days_left",
        )
    )


def coverage(node_map: DataFrame, health: DataFrame, store: DataFrame) -> DataFrame:
    """Return mapping status, report count and detection statistics for every node in any input."""
    report_counts = (
        health.filter("node_id IS NOT NULL")
        .groupBy("node_id")
        .agg(F.expr("count(*) AS n_reports"))
    )
    detection_stats = store.groupBy("node_id").agg(
        n_pings(),
        F.expr("count(DISTINCT tag_id) AS n_tags"),
        F.expr("max(rssi) AS max_rssi"),
        F.expr("max(ping_time) AS last_ping"),
    )
    return (
        node_map.selectExpr("node_id", "true AS mapped")
        .join(report_counts, "node_id", "full")
        .join(detection_stats, "node_id", "full")
        .fillna({"mapped": False, "n_reports": 0, "n_pings": 0, "n_tags": 0})
    )


def find_node_networks(store: DataFrame) -> DataFrame:
    """Group nodes into connected components, where neighbours are nodes that detected the same ping.

    Avoids enumerating all node pairs. To find components, it is enough to link a ping's nodes to
    one representative. To count neighbours, a ping's nodes are packed into bitmap words, and each
    node takes the bitwise OR of the words of its pings.
    """
    ping_key = ["ping_time", "tag_id"]
    detections = store.select(*ping_key, "node_id")
    node_bits = _assign_node_bits(store)
    ping_bitmaps = staged(
        join_lookup(detections, node_bits, ["node_id"], spread_by="ping_time")
        .groupBy(*ping_key, "word")
        .agg(F.expr("bit_or(bit) AS bits"), F.expr("count(*) AS n"))
    )
    node_counts = ping_bitmaps.groupBy(*ping_key).agg(F.expr("sum(n) AS count"))
    adjacency = checkpoint(
        join_lookup(
            detections, ping_bitmaps, ping_key, spread_by="node_id", counts=node_counts
        )
        .groupBy("node_id", "word", F.expr("bits & -bits AS lowest_bit"))
        .agg(F.expr("bit_or(bits) AS bits"))
    )
    neighbour_counts = (
        adjacency.groupBy("node_id", "word")
        .agg(F.expr("bit_count(bit_or(bits)) AS n"))
        .groupBy("node_id")
        .agg(F.expr("sum(n) - 1 AS n_neighbours"))
    )
    hubs = node_bits.selectExpr("word", "bit AS lowest_bit", "node_id AS a")
    edges = staged(
        adjacency.join(hubs, ["word", "lowest_bit"]).selectExpr("a", "node_id AS b")
    )
    return (
        relabel_by_min_vertex(compute_component_labels(edges))
        .selectExpr(
            "vertex AS node_id", "component AS network_id", "size AS network_size"
        )
        .join(neighbour_counts, "node_id")
    )


def _assign_node_bits(store: DataFrame) -> DataFrame:
    """Assign each node a bitmap word and bit. Nodes detecting the same tag tend to share a word."""
    nodes = store.groupBy("node_id").agg(F.expr("min(xxhash64(tag_id)) AS locality"))
    return with_row_number(nodes, ["locality", "node_id"], "no").selectExpr(
        "node_id",
        f"no div {_BITS_PER_WORD} AS word",
        f"shiftleft(1L, int(no % {_BITS_PER_WORD})) AS bit",
    )
