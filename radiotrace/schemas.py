"""Explicit schemas for the input tables.

Schema inference is never used: it would parse ids such as ``004512`` or ``71e203`` as numbers and
corrupt them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

RAW_DETECTIONS_SCHEMA = (
    "ping_time timestamp, radio_id bigint, tag_id string, tag_rssi double, node_id string, "
    "validated int, file_name string"
)
DETECTIONS_SCHEMA = (
    "ping_time timestamp, radio_id bigint, tag_id string, rssi double, node_id string"
)
DETECTION_COLUMNS = ("ping_time", "radio_id", "tag_id", "rssi", "node_id")

TABLE_SCHEMAS = {
    "raw_detections": f"{RAW_DETECTIONS_SCHEMA}, station_id bigint",
    "detection_store": DETECTIONS_SCHEMA,
    "tag_roster": (
        "roster_row bigint, station_id bigint, tag_id string, deploy_date date, "
        "deploy_time string, longitude double, latitude double, species string, sex string, "
        "nest_id string, est_fledge_date date, notes string, recovered_on string"
    ),
    "node_health": (
        "report_time timestamp, node_id string, longitude double, latitude double, "
        "battery_volts double, file_name string, station_id bigint"
    ),
    "node_map": "node_id string, station_id bigint, lon double, lat double",
    "study_areas": (
        "area_id bigint, station_id bigint, feature_type string, rings array<array<array<double>>>"
    ),
    "stations": "station_id bigint, station_name string, lon double, lat double",
    "file_manifests": "response_id bigint, station_id bigint, fetched_at timestamp, body string",
    "landed_files": "file_path string, landed_at timestamp, size_bytes bigint",
    "station_downloads": "file_name string, station_id bigint, body string",
    "field_files": "file_name string, station_id bigint, body string",
    "field_checks": "check_id bigint, tag_id string, check_date date, stationary boolean",
}


def require_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns, or raise ``ValueError`` listing any missing or mistyped ones."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("The input does not fit its schema: " + "; ".join(mismatches))
    return df.select(*expected_schema.names)
