"""Read and write receiver maps as KML."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.text import parse_number
from radiotrace.scaling.buckets import repartition_if_underparallelized
from radiotrace.sources.files import write_files

PLACEMARKS_PER_FILE = 10_000

_PLACEMARK_SCHEMA = "struct<_id string, name string, description string, Point struct<coordinates string>>"
KML_SCHEMA = f"Document array<struct<Folder array<struct<Placemark array<{_PLACEMARK_SCHEMA}>>>>>, damage string"

_KML_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>\n'
    '<kml xmlns="http://www.opengis.net/kml/2.2">\n'
    "<Document><Folder><name>nodes</name>\n"
)
_KML_FOOTER = "\n</Folder></Document>\n</kml>\n"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHAR_PATTERN = r"[^\t\n\r\x20-\ud7ff\ue000-\ufffd\x{10000}-\x{10FFFF}]"

# If a name would not round-trip, the placemark's id is this prefix plus the hex-encoded UTF-8 name.
_EXACT_NAME_PREFIX = "exact-name-"
_EMPTY_OR_PADDED_PATTERN = r"\A\s|\s\z|\A\z"

# Spark's XML reader validates neither the root element's name nor any content after it.
_COMMENT_OR_PI_PATTERN = r"<!--.*?-->|<\?.*?\?>"
_CONTENT_PATTERN = rf"[^<]++|<!\[CDATA\[.*?]]>|{_COMMENT_OR_PI_PATTERN}|<(?!/kml\s*>)"
_ENDS_WITH_ROOT_PATTERN = (
    rf"(?s)\A(?:{_CONTENT_PATTERN})*+</kml\s*>(?:\s++|{_COMMENT_OR_PI_PATTERN})*+\z"
)


def write_kml(
    nodes: DataFrame, folder: str, placemarks_per_file: int = PLACEMARKS_PER_FILE
) -> DataFrame:
    """Write ``node_id``, ``lon`` and ``lat`` as point placemarks to a new or empty folder.

    Each task writes its own documents, kept small enough for a map tool to open. Characters that
    are invalid in XML are displayed as U+FFFD, but ``parse_kml`` restores every ID exactly.

    Returns:
        The files written.
    """
    label = F.regexp_replace("node_id", _INVALID_XML_CHAR_PATTERN, "\ufffd")
    id_attribute = F.concat(
        F.lit(f' id="{_EXACT_NAME_PREFIX}'), F.hex("node_id"), F.lit('"')
    )
    needs_encoding = F.col("node_id").rlike(
        f"{_INVALID_XML_CHAR_PATTERN}|{_EMPTY_OR_PADDED_PATTERN}"
    )
    attributes = F.when(needs_encoding, id_attribute).otherwise("")
    for character, escape in _XML_ESCAPES.items():
        label = F.replace(label, F.lit(character), F.lit(escape))
    placemarks = (
        nodes.repartition("node_id")
        .sortWithinPartitions("node_id")
        .withColumns({"label": label, "attributes": attributes})
        .selectExpr(
            f"concat('nodes-', monotonically_increasing_id() div {placemarks_per_file}, '.kml') AS file_path",
            "concat('<Placemark', attributes,"
            " '><name>', label, '</name><description>', label, '</description>',"
            " '<Point><coordinates>', lon, ',', lat, '</coordinates></Point></Placemark>') AS text",
        )
    )
    return write_files(placemarks, folder, _KML_HEADER, "\n", _KML_FOOTER)


def parse_kml(documents: DataFrame) -> DataFrame:
    """Parse the point placemarks from well-formed ``.kml`` documents.

    Returns:
        ``file_name``, the raw ``name`` and ``description``, ``node_id`` (the original ID passed to
        ``write_kml``, falling back to the trimmed name, or null if empty), ``lon`` and ``lat``.
    """
    encoded_id_pattern = rf"\A{_EXACT_NAME_PREFIX}(\p{{XDigit}}*)\z"
    decoded_id = F.unhex(F.regexp_extract("_id", encoded_id_pattern, 1)).cast("string")
    name = _trim_whitespace("name")
    node_id = F.when(F.col("_id").rlike(encoded_id_pattern), decoded_id).when(
        name != "", name
    )
    coordinates = F.split("Point.coordinates", ",")
    lon, lat = (parse_number(_trim_whitespace(F.get(coordinates, i))) for i in (0, 1))
    return (
        repartition_if_underparallelized(
            _filter_kml_files(documents).filter(_ends_with_root_tag()), "file_name"
        )
        .withColumn("kml", _parse_xml_body())
        .selectExpr("file_name", "inline(if(kml.damage IS NULL, kml.Document, NULL))")
        .selectExpr("file_name", "inline(Folder)")
        .selectExpr("file_name", "inline(Placemark)")
        .withColumns({"node_id": node_id, "lon": lon, "lat": lat})
        .filter("lon IS NOT NULL AND lat IS NOT NULL")
        .select("file_name", "node_id", "name", "description", "lon", "lat")
    )


def find_kml_problems(documents: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``problem`` for ``.kml`` documents that cannot be parsed."""
    is_well_formed = F.when(
        _ends_with_root_tag(), F.isnull(_parse_xml_body()["damage"])
    ).otherwise(False)
    return (
        _filter_kml_files(documents)
        .filter(~is_well_formed)
        .selectExpr(
            "file_name", "if(body IS NULL, 'no body', 'not well-formed KML') AS problem"
        )
    )


def _filter_kml_files(documents: DataFrame) -> DataFrame:
    return documents.filter("endswith(file_name, '.kml')")


def _ends_with_root_tag() -> Column:
    return F.col("body").rlike(_ENDS_WITH_ROOT_PATTERN)


def _parse_xml_body() -> Column:
    options = {
        "columnNameOfCorruptRecord": "damage",
        "ignoreSurroundingSpaces": "false",
    }
    return F.from_xml("body", KML_SCHEMA, options)


def _trim_whitespace(text: Column | str) -> Column:
    return F.trim(text, F.lit(" \t\r\n"))
