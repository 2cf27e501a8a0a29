"""Read and write study areas as GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.text import is_single_json_value, parse_json
from radiotrace.sources.files import write_files

# One schema per nesting level: the depth of the coordinates depends on the geometry type, and one
# malformed feature must not prevent the others from being parsed.
COLLECTION_SCHEMA = "features array<string>"
FEATURE_SCHEMA = "properties string, geometry struct<type string, coordinates string>"
PROPERTIES_SCHEMA = "area_id string, feature_type string"
RINGS_SCHEMA = "array<array<array<string>>>"


def write_geojson(areas: DataFrame, folder: str) -> DataFrame:
    """Write one FeatureCollection per station, ``station-ID.geojson``, to a new or empty folder.

    Returns:
        The files written.
    """
    feature_expr = """named_struct(
        'type', 'Feature',
        'properties', struct(area_id, feature_type),
        'geometry', named_struct('type', 'Polygon', 'coordinates', rings))"""
    features = (
        areas.selectExpr(
            "area_id",
            "concat('station-', station_id, '.geojson') AS file_path",
            f"to_json({feature_expr}, map('ignoreNullFields', 'false')) AS text",
        )
        .repartition("file_path")
        .sortWithinPartitions("file_path", "area_id")
    )
    header = '{"type":"FeatureCollection","features":[\n'
    return write_files(features, folder, header, ",\n", "\n]}\n")


def station_id_from_file_name(file_name: Column | str) -> Column:
    """Extract the station ID from the name of a file written by ``write_geojson``."""
    return F.regexp_extract(file_name, r"\Astation-(-?\d+)\.geojson\z", 1).try_cast(
        "bigint"
    )


def parse_geojson(documents: DataFrame) -> DataFrame:
    """Parse the Polygon features from well-formed ``.geojson`` documents.

    Returns:
        ``file_name``, ``feature_no`` (zero-based position among all features), ``rings``, and the
        properties ``area_id`` and ``feature_type``. Non-numeric coordinates are null.
    """
    rings = parse_json("geometry.coordinates", RINGS_SCHEMA)
    return (
        _filter_geojson_files(documents)
        .select(
            "file_name", F.posexplode(_parse_features()).alias("feature_no", "feature")
        )
        .select(
            "file_name",
            "feature_no",
            F.inline(F.array(parse_json("feature", FEATURE_SCHEMA))),
        )
        .filter("geometry.type = 'Polygon'")
        .withColumns(
            {
                "properties": parse_json("properties", PROPERTIES_SCHEMA),
                "rings": rings.try_cast("array<array<array<double>>>"),
            }
        )
        .selectExpr(
            "file_name",
            "feature_no",
            "try_cast(properties.area_id AS bigint) AS area_id",
            "properties.feature_type",
            "rings",
        )
    )


def find_geojson_problems(documents: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``problem`` for ``.geojson`` documents that do not fully parse."""
    problem = (
        F.when(F.isnull("body"), "no body")
        .when(~is_single_json_value("body"), "malformed JSON")
        .otherwise("no list of features")
    )
    invalid_documents = _filter_geojson_files(documents).filter(
        _parse_features().isNull()
    )
    has_valid_coordinates = (
        "forall(flatten(rings), v -> get(v, 0) + get(v, 1) IS NOT NULL)"
    )
    invalid_features = parse_geojson(documents).filter(
        f"NOT nvl({has_valid_coordinates}, false)"
    )
    return invalid_documents.select("file_name", problem.alias("problem")).union(
        invalid_features.selectExpr(
            "file_name", "concat('unreadable coordinates in feature ', feature_no)"
        )
    )


def explode_vertices(polygons: DataFrame) -> DataFrame:
    """Explode ``rings`` to one row per vertex: ``ring_no``, ``vertex_no``, ``lon`` and ``lat``."""
    other_columns = [column for column in polygons.columns if column != "rings"]
    return (
        polygons.selectExpr(*other_columns, "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(*other_columns, "ring_no", "posexplode(ring) AS (vertex_no, v)")
        .selectExpr(
            *other_columns,
            "ring_no",
            "vertex_no",
            "get(v, 0) AS lon",
            "get(v, 1) AS lat",
        )
    )


def _filter_geojson_files(documents: DataFrame) -> DataFrame:
    return documents.filter("endswith(file_name, '.geojson')")


def _parse_features() -> Column:
    return F.when(
        is_single_json_value("body"), parse_json("body", COLLECTION_SCHEMA)["features"]
    )
