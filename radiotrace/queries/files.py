"""Queries for parsing station files and field documents and for monitoring file delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiotrace.operators import deliveries
from radiotrace.session import new_scratch_dir
from radiotrace.sources import csv_files, geojson, kml
from radiotrace.sources.manifests import find_manifest_problems, parse_offered_files
from radiotrace.sources.problems import report_problems
from radiotrace.sources.tables import read_table, read_tables


def read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the downloaded raw files into typed detections; malformed values become null."""
    return csv_files.parse_raw_files(read_table(spark, data_dir, "station_downloads"))


def read_health_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse positions from downloaded node-health files and report files with missing columns."""
    downloads = read_table(spark, data_dir, "station_downloads")
    _report(
        csv_files.find_health_file_problems(downloads),
        folder,
        "incomplete_health_files",
    )
    return csv_files.parse_health_files(downloads).toDF(
        "file_name", "node_id", "lon", "lat"
    )


def read_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all archived roster sheets into one typed table of deployments."""
    sheets = read_table(spark, data_dir, "field_files")
    return csv_files.parse_roster_files(sheets).drop("record_no")


def read_node_kml(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse node points from the archived KML maps and report malformed documents."""
    documents = read_table(spark, data_dir, "field_files")
    _report(kml.find_kml_problems(documents), folder, "unreadable_kml")
    return kml.parse_kml(documents).drop("name", "description")


def read_area_geojson(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse polygon vertices from the archived GeoJSON files and report malformed documents."""
    documents = read_table(spark, data_dir, "field_files")
    _report(geojson.find_geojson_problems(documents), folder, "unreadable_geojson")
    return geojson.explode_vertices(geojson.parse_geojson(documents).drop("area_id"))


def manifest_catalog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return every file the vendor has ever listed and report malformed listings."""
    responses = read_table(spark, data_dir, "file_manifests")
    _report(find_manifest_problems(responses), folder, "unreadable_listings")
    return deliveries.build_file_catalog(parse_offered_files(responses))


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize landed files by name, identifying duplicate and misplaced files."""
    return deliveries.build_file_inventory(read_table(spark, data_dir, "landed_files"))


def station_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no raw file from a station, which make its tags appear silent."""
    offered_files = parse_offered_files(read_table(spark, data_dir, "file_manifests"))
    return deliveries.find_raw_file_gaps(offered_files)


def arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arrival delay of each raw file's pings, to detect backlogs and clock skew."""
    raw, landed = read_tables(spark, data_dir, "raw_detections", "landed_files")
    return deliveries.compute_arrival_delays(raw, landed)


def _report(problems: DataFrame, folder: str | None, name: str) -> None:
    report_problems(
        problems, f"{folder or new_scratch_dir(problems.sparkSession)}/{name}"
    )
