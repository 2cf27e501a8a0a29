"""Queries for receiver node positions and health."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from radiotrace.operators import network, positions
from radiotrace.plans import maps
from radiotrace.session import new_scratch_dir
from radiotrace.sources.geojson import explode_vertices
from radiotrace.sources.tables import read_table, read_tables
from radiotrace.study import Study

END_OF_HEALTH_REPORTS = datetime(2023, 7, 10, tzinfo=timezone.utc)


def node_survey(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    months: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Locate the nodes from their GPS reports, and publish those in a study area as KML."""
    health, areas = read_tables(spark, data_dir, "node_health", "study_areas")
    kml_dir = f"{folder or new_scratch_dir(spark)}/kml"
    return maps.publish_node_survey(
        health, areas, months or study.survey_months, kml_dir
    )


def study_area_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the study areas as GeoJSON and return the exported polygon vertices."""
    areas = read_table(spark, data_dir, "study_areas")
    return explode_vertices(
        maps.publish_study_areas(areas, f"{folder or new_scratch_dir(spark)}/geojson")
    )


def node_map_refresh(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    months: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Update the node map from the GPS reports, flagging new and moved nodes."""
    inputs = read_tables(spark, data_dir, "node_map", "node_health", "study_areas")
    map_dir = f"{folder or new_scratch_dir(spark)}/node_map"
    return maps.refresh_node_map(*inputs, months or study.survey_months, map_dir)


def node_map_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map viewport bounds for each station's nodes and for all nodes."""
    return positions.compute_map_bounds(read_table(spark, data_dir, "node_map"))


def node_fix_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread of each node's GPS fixes to assess how reliable its position is."""
    return positions.compute_fix_quality(read_table(spark, data_dir, "node_health"))


def node_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's location history, so a moved node is not reduced to a single median."""
    return positions.find_node_placements(read_table(spark, data_dir, "node_health"))


def node_outages(
    spark: SparkSession, data_dir: str, until: datetime = END_OF_HEALTH_REPORTS
) -> DataFrame:
    """Find node outages longer than three days, which can make nearby tags appear silent."""
    return network.find_outages(read_table(spark, data_dir, "node_health"), until)


def node_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the node map with health reports and detections.

    Identifies nodes that have no detections or are missing from the map.
    """
    return network.coverage(
        *read_tables(spark, data_dir, "node_map", "node_health", "detection_store")
    )


def node_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nodes into networks with contiguous coverage, based on the pings they share."""
    return network.find_node_networks(read_table(spark, data_dir, "detection_store"))


def node_battery_outlook(
    spark: SparkSession, data_dir: str, until: datetime = END_OF_HEALTH_REPORTS
) -> DataFrame:
    """Estimate each node's battery drain rate so the battery can be replaced before an outage."""
    return network.fit_battery_trends(read_table(spark, data_dir, "node_health"), until)


def station_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, swapped or outlying station coordinates, which invalidate dawn and dusk times."""
    return positions.validate_station_positions(
        *read_tables(spark, data_dir, "stations", "node_map")
    )
