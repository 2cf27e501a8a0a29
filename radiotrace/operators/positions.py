"""Receiver positions estimated from their noisy GPS reports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.geometry import distance_m, is_valid_position
from radiotrace.scaling.joins import join_lookup
from radiotrace.scaling.medians import compute_exact_medians
from radiotrace.scaling.polygons import join_points_to_areas
from radiotrace.scaling.proximity import cluster_points
from radiotrace.session import checkpoint


def filter_reports_by_month(health: DataFrame, months: Sequence[str]) -> DataFrame:
    """Keep reports with a node ID whose file name contains a date in ``months`` (``yyyy-MM``)."""
    if not months or not all(re.fullmatch(r"\d{4}-\d{2}", month) for month in months):
        raise ValueError(f"Expected months such as '2023-05', got {months!r}.")
    month_filter = " OR ".join(f"contains(file_name, '{month}-')" for month in months)
    return health.filter(f"node_id IS NOT NULL AND ({month_filter})")


def filter_valid_gps_fixes(health: DataFrame) -> DataFrame:
    """Keep reports with a node ID and valid coordinates, renamed to ``lon`` and ``lat``."""
    return (
        health.filter("node_id IS NOT NULL")
        .filter(is_valid_position("longitude", "latitude"))
        .withColumnsRenamed({"longitude": "lon", "latitude": "lat"})
    )


def compute_median_positions(reports: DataFrame) -> DataFrame:
    """Compute each node's median longitude and latitude, which are robust to outlier fixes."""
    return compute_exact_medians(
        reports, "node_id", {"lon": "longitude", "lat": "latitude"}
    ).dropna()


def locate_nodes_in_areas(
    health: DataFrame, areas: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Return the nodes whose median position in the given months lies in any study area."""
    positions = compute_median_positions(filter_reports_by_month(health, months))
    return join_points_to_areas(positions, areas).drop("area_id").distinct()


def diff_node_map(node_map: DataFrame, surveyed: DataFrame) -> DataFrame:
    """Upsert surveyed positions into the map, adding each node's ``action`` and distance moved."""
    return (
        node_map.selectExpr("node_id", "station_id", "lon AS old_lon", "lat AS old_lat")
        .join(surveyed, "node_id", "full")
        .withColumn("moved_m", distance_m("old_lon", "old_lat", "lon", "lat"))
        .selectExpr(
            "node_id",
            "station_id",
            "CASE WHEN old_lon IS NULL THEN 'insert' WHEN lon IS NULL THEN 'keep'"
            " ELSE 'update' END AS action",
            "nvl(lon, old_lon) AS lon",
            "nvl(lat, old_lat) AS lat",
            "moved_m",
        )
    )


def compute_map_bounds(node_map: DataFrame) -> DataFrame:
    """Compute the bounding box of the nodes per station and overall."""
    agg_exprs = [F.expr("count(*) AS n_nodes")] + [
        F.expr(f"{func}({axis}) AS {func}_{axis}")
        for axis in ("lon", "lat")
        for func in ("min", "max")
    ]
    stations = (
        node_map.groupBy("station_id")
        .agg(*agg_exprs)
        .selectExpr("'station' AS scope", "*")
    )
    return stations.union(
        node_map.agg(*agg_exprs).selectExpr("'all'", "bigint(NULL)", "*")
    )


def validate_station_positions(
    stations: DataFrame, node_map: DataFrame, max_offset_m: float = 5000.0
) -> DataFrame:
    """Validate each station's manually entered position against the median position of its nodes.

    Returns:
        ``station_id``, the ``finding``, the entered position's ``offset_m`` from the median, and
        the corrected ``lon`` and ``lat``. The result can replace ``stations`` in the daylight jobs.
    """
    medians = compute_exact_medians(
        node_map, "station_id", {"mid_lon": "lon", "mid_lat": "lat"}
    )
    finding = (
        F.when(F.expr("lon IS NULL OR lat IS NULL"), "missing")
        .when(F.isnull("mid_lon"), "no_nodes")
        .when(F.col("offset_m") <= max_offset_m, "ok")
        .when(distance_m("lat", "lon", "mid_lon", "mid_lat") <= max_offset_m, "swapped")
        .otherwise("far")
    )
    corrected_coords = [
        f"CASE WHEN finding IN ('missing', 'far') THEN mid_{axis}"
        f" WHEN finding = 'swapped' THEN {other_axis} ELSE {axis} END AS {axis}"
        for axis, other_axis in (("lon", "lat"), ("lat", "lon"))
    ]
    return (
        stations.join(medians, "station_id", "left")
        .withColumn("offset_m", distance_m("lon", "lat", "mid_lon", "mid_lat"))
        .withColumn("finding", finding)
        .selectExpr("station_id", "finding", "offset_m", *corrected_coords)
    )


def compute_fix_quality(
    health: DataFrame, outlier_threshold_m: float = 50.0
) -> DataFrame:
    """Compute error statistics for each node's GPS fixes relative to its median position."""
    is_valid_fix = is_valid_position("longitude", "latitude")
    reports = health.filter("node_id IS NOT NULL").select(
        "node_id",
        F.xxhash64("report_time", "file_name", "longitude").alias("report"),
        F.when(is_valid_fix, F.col("longitude")).alias("lon"),
        F.when(is_valid_fix, F.col("latitude")).alias("lat"),
    )
    median_cols = {"mid_lon": "lon", "mid_lat": "lat"}
    medians = checkpoint(
        compute_exact_medians(
            reports, "node_id", median_cols, F.expr("count(*) AS count")
        )
    )
    joined = join_lookup(
        reports, medians, ["node_id"], spread_by="report", counts=medians
    )
    errors = joined.withColumn(
        "error_m", distance_m("mid_lon", "mid_lat", "lon", "lat")
    )
    return compute_exact_medians(
        errors,
        "node_id",
        {"median_error_m": "error_m"},
        F.expr("count(*) AS n_reports"),
        F.expr("count(error_m) AS n_fixes"),
        F.expr("max(error_m) AS max_error_m"),
        F.count_if(F.col("error_m") > outlier_threshold_m).alias("n_far"),
        spread_by="report",
    ).select(
        "node_id", "n_reports", "n_fixes", "median_error_m", "max_error_m", "n_far"
    )


def find_node_placements(
    health: DataFrame, link_distance_m: float = 15.0, min_fixes: int = 10
) -> DataFrame:
    """Find each node's placements: single-linkage clusters of at least ``min_fixes`` GPS fixes."""
    distinct_positions = (
        filter_valid_gps_fixes(health)
        .groupBy("node_id", "lon", "lat")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(report_time) AS first_report"),
            F.expr("max(report_time) AS last_report"),
        )
    )
    return (
        cluster_points(distinct_positions, "node_id", link_distance_m)
        .groupBy("node_id", "cluster")
        .agg(
            F.expr("sum(n) AS n_fixes"),
            F.expr("sum(n * lon) / sum(n) AS lon"),
            F.expr("sum(n * lat) / sum(n) AS lat"),
            F.expr("min(first_report) AS first_report"),
            F.expr("max(last_report) AS last_report"),
        )
        .filter(F.col("n_fixes") >= min_fixes)
        .drop("cluster")
    )
