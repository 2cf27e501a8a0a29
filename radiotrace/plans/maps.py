"""Read and publish maps of receiver locations and study areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.operators.positions import diff_node_map, locate_nodes_in_areas
from radiotrace.session import checkpoint
from radiotrace.sources.files import read_documents
from radiotrace.sources.geojson import (
    parse_geojson,
    station_id_from_file_name,
    write_geojson,
)
from radiotrace.sources.kml import parse_kml, write_kml
from radiotrace.sources.versions import VersionLog, resolve_latest_version, publish


def read_areas(spark: SparkSession, path: str) -> DataFrame:
    """Read polygons from a GeoJSON file, a folder of such files, or a versioned output folder."""
    return parse_geojson(read_documents(spark, resolve_latest_version(spark, path)))


def read_node_map(spark: SparkSession, path: str) -> DataFrame:
    """Read one position per node from a KML file, a folder of them, or a versioned output folder.

    If a node has several placemarks, the westernmost is used.
    """
    placemarks = parse_kml(read_documents(spark, resolve_latest_version(spark, path)))
    points = placemarks.groupBy("node_id").agg(F.expr("min(struct(lon, lat)) AS point"))
    return points.select("node_id", "point.*")


def publish_node_survey(
    health: DataFrame, areas: DataFrame, months: Sequence[str], folder: str
) -> DataFrame:
    """Locate nodes from the health files for ``months``, and publish those inside an area as KML.

    Returns:
        The placemarks, read back from the written documents.
    """
    spark = health.sparkSession
    with VersionLog(spark, folder).write() as path:
        write_kml(locate_nodes_in_areas(health, areas, months), path)
    return parse_kml(read_documents(spark, path)).drop("file_name")


def publish_study_areas(areas: DataFrame, folder: str) -> DataFrame:
    """Publish each station's areas as GeoJSON, and return them as read back from the documents."""
    spark = areas.sparkSession
    with VersionLog(spark, folder).write() as path:
        write_geojson(areas, path)
    return parse_geojson(read_documents(spark, path)).select(
        station_id_from_file_name("file_name").alias("station_id"),
        "area_id",
        "feature_type",
        "rings",
    )


def refresh_node_map(
    node_map: DataFrame,
    health: DataFrame,
    areas: DataFrame,
    months: Sequence[str],
    folder: str,
) -> DataFrame:
    """Upsert newly surveyed positions into the node map, publish it, and return the changes.

    A new node is assigned to the station that collected its reports, or to the lowest
    ``station_id`` if several did.
    """
    changes = checkpoint(
        diff_node_map(node_map, locate_nodes_in_areas(health, areas, months))
    )
    node_stations = health.groupBy("node_id").agg(
        F.expr("min(station_id) AS collector")
    )
    updated_map = changes.join(node_stations, "node_id", "left").selectExpr(
        "node_id", "nvl(station_id, collector) AS station_id", "lon", "lat"
    )
    publish(updated_map, folder)
    return changes.drop("station_id")
