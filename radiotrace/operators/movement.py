"""Movement analyses: position tracks, visits, transitions, home ranges and study area use."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import round_timestamp, seconds_between
from radiotrace.functions.geometry import convex_hull, distance_m, ring_area_hectares
from radiotrace.functions.signal import strongest_ping, n_nodes, n_pings
from radiotrace.scaling.joins import join_lookup
from radiotrace.scaling.polygons import join_points_to_areas
from radiotrace.scaling.sequences import sessionize, with_previous

SLOT = timedelta(minutes=4)
MAX_GAP = timedelta(minutes=30)

_HULL_SHARDS = 64


def with_slot(pings: DataFrame, width: timedelta = SLOT) -> DataFrame:
    """Add ``slot``, the ping time rounded to the nearest multiple of ``width``."""
    return pings.withColumn("slot", round_timestamp("ping_time", width))


def get_nearest_nodes(
    pings: DataFrame, time_col: str = "ping_time", *extra_keys: str
) -> DataFrame:
    """Return the node with the highest RSSI per tag and time, breaking ties by lowest node ID."""
    return pings.groupBy(time_col, "tag_id", *extra_keys).agg(
        F.expr("min(struct(-rssi, node_id)).node_id AS node_id"),
        F.expr("max(rssi) AS rssi"),
    )


def sessionize_visits(pings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Sessionize each tag's pings into node visits. A gap longer than ``max_gap`` ends a visit."""
    nearest_nodes = get_nearest_nodes(pings)
    return sessionize(
        nearest_nodes, "tag_id", "ping_time", "node_id", "rssi", max_gap
    ).selectExpr(
        "tag_id",
        "node_id",
        "first_time AS arrived_at",
        "last_time AS left_at",
        "n_rows AS n_times",
        "rssi AS max_rssi",
    )


def aggregate_node_transitions(
    pings: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Return the count, distinct tags and mean duration of direct transitions per node pair."""
    return (
        with_previous(
            get_nearest_nodes(pings), "tag_id", "ping_time", ["node_id"], max_gap
        )
        .filter("previous_node_id <> node_id")
        .groupBy(F.expr("previous_node_id AS from_node"), F.expr("node_id AS to_node"))
        .agg(
            F.expr("count(*) AS n_moves"),
            F.expr("count(DISTINCT tag_id) AS n_tags"),
            F.avg(seconds_between("previous_ping_time", "ping_time")).alias(
                "mean_seconds"
            ),
        )
    )


def find_roosts(night_pings: DataFrame) -> DataFrame:
    """Return the most frequent nearest node per tag and night, along with the previous night's."""
    prev_night = (
        "PARTITION BY tag_id ORDER BY night RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    return (
        get_nearest_nodes(night_pings, "ping_time", "night")
        .groupBy("tag_id", "night", "node_id")
        .count()
        .groupBy("tag_id", "night")
        .agg(
            F.expr("min(struct(-count, node_id)).node_id AS node_id"),
            F.expr("sum(count) AS n_times"),
            F.expr("max(count) / sum(count) AS share"),
        )
        .selectExpr("*", f"first(node_id) OVER ({prev_night}) AS previous_node")
    )


def compute_position_track(
    pings: DataFrame, node_map: DataFrame, slot: timedelta = SLOT
) -> DataFrame:
    """Estimate each tag's position per slot as the power-weighted centroid of detecting nodes."""
    by_node = with_slot(pings, slot).groupBy("slot", "tag_id", "node_id")
    signals = by_node.agg(F.expr("max(rssi) AS rssi"))
    return (
        join_lookup(signals, node_map, ["node_id"], spread_by="slot")
        .selectExpr("*", "max(rssi) OVER (PARTITION BY slot, tag_id) AS max_rssi")
        # Normalize power to the strongest node so the total weight cannot overflow or underflow.
        .selectExpr("*", "pow(10, (rssi - max_rssi) / 10) AS weight")
        .groupBy("tag_id", "slot")
        .agg(
            F.expr("sum(weight * lon) / sum(weight) AS lon"),
            F.expr("sum(weight * lat) / sum(weight) AS lat"),
            F.expr("count(*) AS n_nodes"),
            F.expr("max(rssi) AS max_rssi"),
        )
    )


def compute_dispersal(pings: DataFrame, node_map: DataFrame) -> DataFrame:
    """Compute each tag's daily distances from its release point.

    ``closest_node_m`` is the distance to the node with the strongest signal, and
    ``farthest_node_m`` is the maximum distance to any node that detected the tag.
    """
    release_cols = ("species", "est_fledge_date", "longitude", "latitude")
    return (
        pings.groupBy("tag_id", "local_date", "node_id", *release_cols)
        .agg(strongest_ping().alias("closest"))
        .join(node_map.select("node_id", "lon", "lat"), "node_id")
        .withColumn("metres", distance_m("longitude", "latitude", "lon", "lat"))
        .groupBy(
            "tag_id",
            "species",
            "local_date",
            F.expr("datediff(local_date, est_fledge_date) AS days_since_fledging"),
        )
        .agg(
            F.expr("min_by(metres, closest) AS closest_node_m"),
            F.expr("max(metres) AS farthest_node_m"),
        )
    )


def compute_home_ranges(pings: DataFrame, node_map: DataFrame) -> DataFrame:
    """Compute the area in hectares of the convex hull of each tag's mapped nearest nodes.

    The hull of partial hulls equals the hull of all points, so a hull is first computed per shard
    and only its vertices are merged in the final aggregation.
    """
    partial_hulls = (
        get_nearest_nodes(pings)
        .select("tag_id", "node_id")
        .distinct()
        .join(node_map, "node_id")
        .groupBy("tag_id", F.expr(f"pmod(hash(node_id), {_HULL_SHARDS})"))
        .agg(F.expr("collect_list(struct(lon, lat)) AS points"))
        .select(
            "tag_id",
            F.expr("size(points) AS n_nodes"),
            convex_hull("points").alias("corners"),
        )
    )
    return (
        partial_hulls.groupBy("tag_id")
        .agg(
            F.expr("sum(n_nodes) AS n_nodes"),
            F.expr("flatten(collect_list(corners)) AS points"),
        )
        .withColumn("hull", convex_hull("points"))
        .select("tag_id", "n_nodes", ring_area_hectares("hull").alias("hectares"))
    )


def aggregate_area_use(
    pings: DataFrame, node_map: DataFrame, areas: DataFrame
) -> DataFrame:
    """Aggregate pings per area and tag. The point-in-polygon test runs per node, not per ping."""
    node_areas = join_points_to_areas(node_map.select("node_id", "lon", "lat"), areas)
    return (
        pings.groupBy("tag_id", "node_id", "local_date")
        .agg(n_pings(), F.expr("max(rssi) AS rssi"))
        .join(node_areas, "node_id")
        .groupBy("area_id", "tag_id")
        .agg(
            F.expr("sum(n_pings) AS n_pings"),
            n_nodes(),
            F.expr("count(DISTINCT local_date) AS n_days"),
            F.expr("max(rssi) AS max_rssi"),
        )
    )
