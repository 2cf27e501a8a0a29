"""Tests for CSV, JSON, KML and GeoJSON I/O. The malformed documents here are synthetic."""

import csv
import gzip
import io
import json
from datetime import date
from xml.etree import ElementTree

import pytest

from radiotrace.queries import files
from radiotrace.schemas import DETECTIONS_SCHEMA
from radiotrace.session import settings
from radiotrace.sources import csv_files, geojson, kml
from radiotrace.sources.exchange import export_detections, import_detections
from radiotrace.sources.files import read_documents
from radiotrace.sources.manifests import find_manifest_problems, parse_offered_files
from tests.support import assert_rows, read_records, collect_rows, table, utc


def make_documents(spark, bodies):
    return table(spark, "file_name string, body string", bodies.items())


def load_bodies_by_suffix(data_dir, suffix):
    rows = read_records(data_dir, "field_files")
    return {
        row["file_name"]: row["body"]
        for row in rows
        if row["file_name"].endswith(suffix)
    }


def parse_or_none(parser, text):
    try:
        return parser(text)
    except (TypeError, ValueError, ElementTree.ParseError):
        return None


RAW_BODY = (
    "\ufeffTime,RadioId,TagId,TagRSSI,NodeId,Validated\r\n"
    "2023-06-01T08:00:00.5Z,1, 120e12 ,-70.5,004500,1,extra\r\n"
    "\r\n"
    "Time,RadioId,TagId,TagRSSI,NodeId,Validated\n"
    '#?,1.5,"a,""b""",1e999,NA,2\n'
    ',, "AA" ,,lone\rreturn\n'
    '\x00\x00,3,"stray,\n'
    "2023-06-01 08:00:01,2"
)
RAW_ROWS = [
    (utc("2023-06-01 08:00:00.5"), 1, "120e12", -70.5, "004500", 1),
    (None, None, "TagId", None, "NodeId", None),
    (None, None, 'a,"b"', None, None, 2),
    (None, None, "AA", None, "lone\rreturn", None),
    (None, 3, "stray,", None, None, None),
    (utc("2023-06-01 08:00:01"), 2, None, None, None, None),
]


def test_raw_parser_nulls_only_malformed_fields(spark):
    bodies = {
        "s.raw": RAW_BODY,
        "s.gps-raw": RAW_BODY,
        "s.RAW": RAW_BODY,
        "raw1": "",
        "raw2": None,
    }
    parsed = csv_files.parse_raw_files(make_documents(spark, bodies))
    assert_rows(parsed, [("s.raw", *row) for row in RAW_ROWS])


@pytest.mark.parametrize("piece_bytes", [1, 50, 1000, "stream"])
def test_raw_files_from_disk_match_in_memory_parsing(spark, tmp_path, piece_bytes):
    contents = {
        "a b+c.raw.csv": RAW_BODY.encode(),
        "z.csv.gz": gzip.compress(RAW_BODY.encode()),
    }
    for name, content in {**contents, "empty.csv": b""}.items():
        (tmp_path / name).write_bytes(content)
    if piece_bytes == "stream":
        writer = csv_files.stream_raw_folder(spark, str(tmp_path)).writeStream.format(
            "memory"
        )
        writer.trigger(availableNow=True).queryName(
            "raw_rows"
        ).start().awaitTermination()
        parsed = spark.table("raw_rows")
    else:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": str(piece_bytes)}):
            parsed = csv_files.read_raw_folder(spark, str(tmp_path)).toArrow()
    assert_rows(parsed, [(name, *row) for name in contents for row in RAW_ROWS])


def test_health_columns_are_resolved_from_each_file_header(spark):
    health_df = make_documents(
        spark,
        {
            "node-health.1": "\nLatitude,NodeId,Longitude,Latitude\n1.5,007,NaN,9\n2,008\n",
            "node-health.2": "\ufeffNodeId,longitude,Latitude\r\n009,3,4\r\n",
            "node-health.3": "",
        },
    )
    assert_rows(
        csv_files.parse_health_files(health_df).drop("file_name"),
        [("007", None, 1.5), ("008", None, 2.0), ("009", None, 4.0)],
    )
    problems = csv_files.find_health_file_problems(health_df)
    assert_rows(problems, [("node-health.2", "lacks column Longitude")])


def test_health_files_from_disk_match_in_memory_parsing(spark, season_dir, tmp_path):
    rows = read_records(season_dir, "station_downloads")
    bodies = {
        f"2023-05-{row['file_name']}": row["body"]
        for row in rows
        if row["body"] is not None
    }
    for index, (name, body) in enumerate(bodies.items()):
        (tmp_path / name).write_bytes(
            gzip.compress(body.encode()) if index % 2 else body.encode()
        )
    expected = collect_rows(csv_files.parse_health_files(make_documents(spark, bodies)))
    assert expected
    assert_rows(
        csv_files.read_health_folder(spark, str(tmp_path), ["2023-05"]), expected
    )


def reference_parse_roster(bodies):
    csv.field_size_limit(2**30)
    parsers = {"date": date.fromisoformat, "double": float, "string": lambda text: text}
    for name, body in bodies.items():
        for record in csv.DictReader(
            io.StringIO((body or "").lstrip("\ufeff"), newline="")
        ):
            cells = [
                (record.get(header) or "").strip(" ")
                for header, *_ in csv_files.ROSTER_LAYOUT
            ]
            values = [
                None if cell in ("", "NA") else parse_or_none(parsers[dtype], cell)
                for cell, (_, _, dtype) in zip(cells, csv_files.ROSTER_LAYOUT)
            ]
            yield name, *values


def test_roster_parser_matches_csv_module(spark, season_dir):
    expected = reference_parse_roster(load_bodies_by_suffix(season_dir, ".csv"))
    assert_rows(files.read_roster_files(spark, season_dir), expected)


def test_roster_parser_handles_long_quoted_fields_and_special_characters(spark):
    long_note = 'wing 5"", calm,\r\n\r\n' * 20_000
    bodies = {
        "a.csv": (
            f'notes,"tag_id",date\r\n"{long_note}",007,2023-02-30\r\n\r\n5" tall,"",2023-06-01'
        ),
        "b.csv": 'tag_id,notes\n" A ","""é"""\n,\n"NA"',
        "c.csv": None,
        "cut off.csv": 'tag_id,notes\n"A"B,5"" tall\nC,"calm,\nthen ""gone',
    }
    parsed = csv_files.parse_roster_files(make_documents(spark, bodies))
    assert_rows(parsed.drop("record_no"), reference_parse_roster(bodies))


def test_exported_csv_is_sorted_and_round_trips(spark, tmp_path):
    ids = [
        "NA",
        "",
        " 007 ",
        "71e203",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "end\r",
        "\\",
        "#",
        '""',
    ]
    rows = [
        (
            utc(f"2023-06-0{1 + i % 2} 08:00:00.000001"),
            i or None,
            name,
            -70 / (i + 1),
            name,
        )
        for i, name in enumerate(ids)
    ]
    path = export_detections(table(spark, DETECTIONS_SCHEMA, rows), str(tmp_path))
    assert_rows(import_detections(spark, path), rows)

    [file] = tmp_path.rglob("*.csv")
    header, *lines = csv.reader(io.StringIO(file.read_bytes().decode(), newline=""))
    assert header == ["time", "radio_id", "tag_id", "rssi", "node_id"]
    assert lines == sorted(lines, key=lambda line: (line[0], line[2]))
    assert ["2023-06-01T08:00:00.000001Z", "NA", "NA", "-70.0", "NA"] in lines


@pytest.mark.parametrize("start", ["", "\ufeff"])
def test_csv_import_accepts_crlf_and_whole_second_timestamps(spark, tmp_path, start):
    text = (
        "time,radio_id,tag_id,rssi,node_id\r\n2023-06-01T08:00:00Z,NA,007,-70,1e5\r\n"
    )
    (tmp_path / "old.csv").write_bytes((start + text).encode())
    imported = import_detections(spark, str(tmp_path))
    assert_rows(imported, [(utc("2023-06-01 08:00"), None, "007", -70.0, "1e5")])

    (tmp_path / "other.csv").write_text(text.replace("tag_id", "bird"))
    with pytest.raises(Exception, match="other.csv"):
        import_detections(spark, str(tmp_path)).collect()


def test_manifest_parser_skips_malformed_entries(spark):
    file_lists = {
        "a": [{"name": "x"}, 3, None, {"id": "1"}],
        "c": [{"id": "2", "name": "y", "n": []}],
    }
    valid_json = json.dumps({"files": {"b": "none", **file_lists}})
    bodies = [
        valid_json,
        valid_json[:-1],
        valid_json + " and more",
        '{"error": "busy"}',
        None,
    ]
    responses = table(spark, "response_id int, body string", enumerate(bodies))
    assert_rows(
        parse_offered_files(responses), [(0, "a", None, "x"), (0, "c", "2", "y")]
    )
    assert_rows(
        find_manifest_problems(responses),
        [
            (1, "malformed JSON"),
            (2, "malformed JSON"),
            (3, "no map of files"),
            (4, "no body"),
        ],
    )


def reference_parse_placemarks(bodies):
    for name, body in bodies.items():
        root = parse_or_none(ElementTree.fromstring, body)
        for placemark in (
            [] if root is None else root.findall("{*}Document/{*}Folder/{*}Placemark")
        ):
            text = placemark.findtext("{*}Point/{*}coordinates", "")
            point = [parse_or_none(float, part) for part in text.split(",")[:2]]
            if len(point) == 2 and None not in point:
                yield name, placemark.findtext("{*}name", "").strip() or None, *point


def test_kml_parser_matches_element_tree(spark, season_dir):
    expected = reference_parse_placemarks(load_bodies_by_suffix(season_dir, ".kml"))
    assert_rows(files.read_node_kml(spark, season_dir), expected)


def test_malformed_kml_yields_no_rows_and_is_reported(spark):
    point = "<Point><coordinates>\n 1.5 , 2,30 </coordinates></Point>"
    placemarks = [
        f"<name> a &amp; b </name>{point}",
        f"<name><![CDATA[004500]]></name><ExtendedData><name>no</name></ExtendedData>{point}",
        f"<name> </name>{point}",
        "<name>x</name><Point><coordinates>1.5</coordinates></Point>",
        "",
    ]
    inner_xml = "".join(
        f"<Placemark>{placemark}</Placemark>" for placemark in placemarks
    )
    valid_kml = f'<kml xmlns="urn:x"><Document><Folder>{inner_xml}</Folder><Folder/></Document></kml>'
    bodies = {
        "whole.kml": valid_kml + "<!-- end -->\n",
        "cut.kml": valid_kml[:-3],
        "null.kml": None,
    }
    bodies |= {
        "twice.kml": valid_kml * 2,
        "ampersand.kml": valid_kml.replace("&amp;", "&"),
    }
    documents_df = make_documents(spark, bodies)
    expected = list(reference_parse_placemarks(bodies))
    assert len(expected) == 3
    assert_rows(kml.parse_kml(documents_df).drop("name", "description"), expected)
    reported_files = {
        row.file_name for row in kml.find_kml_problems(documents_df).collect()
    }
    assert reported_files == set(bodies) - {"whole.kml"}


def test_written_kml_is_well_formed_and_split_into_small_documents(spark, tmp_path):
    names = ["004500", "1e5", "<a&b>", "é", "z"]
    nodes = [(name, i * 1e-7, 38.1 + i) for i, name in enumerate(names)]
    kml.write_kml(
        table(spark, "node_id string, lon double, lat double", nodes), str(tmp_path), 2
    )
    bodies = {path.name: path.read_bytes() for path in tmp_path.glob("*.kml")}
    assert len(bodies) >= 3
    assert sorted(row[1:] for row in reference_parse_placemarks(bodies)) == sorted(
        nodes
    )
    round_trip_df = kml.parse_kml(read_documents(spark, str(tmp_path)))
    assert_rows(round_trip_df.select("description", "lon", "lat"), nodes)


def reference_parse_vertices(bodies):
    for name, body in bodies.items():
        for feature_no, feature in enumerate(
            (parse_or_none(json.loads, body) or {}).get("features", [])
        ):
            geometry = (feature or {}).get("geometry") or {}
            feature_type = ((feature or {}).get("properties") or {}).get("feature_type")
            rings = geometry["coordinates"] if geometry.get("type") == "Polygon" else []
            for ring_no, ring in enumerate(rings):
                for vertex_no, vertex in enumerate(ring):
                    yield name, feature_no, feature_type, ring_no, vertex_no, float(
                        vertex[0]
                    ), float(vertex[1])


def test_geojson_parser_matches_json_module(spark, season_dir):
    expected = reference_parse_vertices(load_bodies_by_suffix(season_dir, ".geojson"))
    assert_rows(files.read_area_geojson(spark, season_dir), expected)


def test_geojson_parser_skips_non_polygon_geometries(spark):
    ring = [[0, 0, 12.5], [1, 0], [1e-7, 1], [0, 0]]
    features = [
        {"geometry": {"type": "Point", "coordinates": [1, 2]}},
        None,
        {"geometry": {"type": "MultiPolygon", "coordinates": [[ring]]}},
        {
            "geometry": {"coordinates": [ring, ring], "type": "Polygon"},
            "properties": None,
        },
    ]
    valid_json = json.dumps({"features": features}, indent=1)
    bodies = {
        "a.geojson": valid_json,
        "cut.geojson": valid_json[:-1],
        "bare.geojson": "{}",
    }
    documents_df = make_documents(spark, bodies)
    polygons = geojson.parse_geojson(documents_df).drop("area_id")
    assert_rows(geojson.explode_vertices(polygons), reference_parse_vertices(bodies))
    assert_rows(
        geojson.find_geojson_problems(documents_df),
        [("cut.geojson", "malformed JSON"), ("bare.geojson", "no list of features")],
    )


@pytest.mark.parametrize("kind", [None, "", 'a "plot"\n\\ é'])
def test_written_geojson_is_one_valid_collection_per_station(spark, tmp_path, kind):
    rings = [[[0.1, 0.2], [1.0, 0.0], [1e-9, 1.0], [0.1, 0.2]]]
    areas = [(1, 7, kind, rings), (2, 7, kind, rings), (3, -8, kind, rings)]
    geojson.write_geojson(table(spark, "study_areas", areas), str(tmp_path))
    assert json.loads((tmp_path / "station-7.geojson").read_bytes()) == {
        "type": "FeatureCollection",
        "features": [
            {
                "type": "Feature",
                "properties": {"area_id": area_id, "feature_type": kind},
                "geometry": {"type": "Polygon", "coordinates": rings},
            }
            for area_id in (1, 2)
        ],
    }
    round_trip_df = geojson.parse_geojson(read_documents(spark, str(tmp_path)))
    station_id = geojson.station_id_from_file_name("file_name")
    assert_rows(
        round_trip_df.select("area_id", station_id, "feature_type", "rings"), areas
    )


def test_kml_parser_ignores_closing_tags_in_cdata_and_comments(spark):
    placemark = (
        "<Placemark><name>n</name><description><![CDATA[</kml>]]></description><!-- </kml> -->"
        "<Point><coordinates>1,2</coordinates></Point></Placemark>"
    )
    body = f"<kml><Document><Folder>{placemark * 3000}</Folder></Document></kml>"
    parsed = kml.parse_kml(
        make_documents(spark, {"a.kml": body, "trailing.kml": body + "</kml>"})
    )
    assert_rows(parsed.groupBy("file_name", "node_id").count(), [("a.kml", "n", 3000)])


def test_ids_with_invalid_xml_characters_round_trip_through_well_formed_kml(
    spark, tmp_path
):
    ids = ["a\x00", "a\x01", "a\ufffd", "<\uffff", "", " a\n"]
    labels = ["a\ufffd"] * 3 + ["<\ufffd", "", " a\n"]
    kml.write_kml(
        table(spark, "node_map", [(node, 1, 1.0, 2.0) for node in ids]), str(tmp_path)
    )
    assert all(ElementTree.parse(file) for file in tmp_path.glob("*.kml"))
    round_trip_df = kml.parse_kml(read_documents(spark, str(tmp_path)))
    assert_rows(
        round_trip_df.select("node_id", "name", "description"), zip(ids, labels, labels)
    )


def test_non_numeric_altitude_is_ignored_and_non_numeric_position_is_reported(spark):
    polygons = [[[0, 1.5, "high"], [2, 3]]], [[["east", 1]]]
    features = [
        {"geometry": {"type": "Polygon", "coordinates": rings}} for rings in polygons
    ]
    documents_df = make_documents(
        spark, {"a.geojson": json.dumps({"features": features})}
    )
    vertices = geojson.explode_vertices(geojson.parse_geojson(documents_df)).select(
        "feature_no", "lon", "lat"
    )
    assert_rows(vertices, [(0, 0.0, 1.5), (0, 2.0, 3.0), (1, None, 1.0)])
    problem = "unreadable coordinates in feature 1"
    assert_rows(geojson.find_geojson_problems(documents_df), [("a.geojson", problem)])
