"""DuckDB SQL fragments shared by the reference queries. All assume the default ``Study``."""

from __future__ import annotations

ZONE = "'America/New_York'"
DETECTION_COLUMNS = "ping_time, radio_id, tag_id, rssi, node_id"
ACTIVITY_AGGREGATES = "count(*) AS n_pings, count(DISTINCT node_id) AS n_nodes, stddev_samp(rssi) AS sd_rssi"
CLOSEST_NODE = "first(node_id ORDER BY rssi DESC, ping_time, node_id)"
IS_LOW_DAY = "(n_pings <= 60 AND n_nodes <= 2 AND coalesce(sd_rssi, 0) < 3.05)"
FILE_KIND = (
    "replace(nullif(regexp_extract(file_name, 'gps|node-health|raw'), ''), '-', '_')"
)
BASE_NAME = "string_split(file_path, '/')[-1]"


def round_time_sql(timestamp_expr: str, minutes: int) -> str:
    """Build SQL that rounds a timestamp to the nearest ``minutes``, which must divide a day evenly."""
    return f"time_bucket(INTERVAL {minutes} MINUTE, {timestamp_expr} + INTERVAL {minutes * 30} SECOND)"


def distance(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build SQL for the haversine distance between two points, in metres."""
    return f"""(2 * 6371000 * asin(sqrt(sin(radians({lat_b} - {lat_a}) / 2) ** 2
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * sin(radians({lon_b} - {lon_a}) / 2) ** 2)))"""


def _parse_local_time_sql(text_expr: str) -> str:
    """Build SQL that parses a manually entered local time into a timezone-aware timestamp.

    An ambiguous DST time resolves to the earlier instant; DuckDB defaults to the later one.
    """
    pattern = r"'\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d'"
    valid_text = f"if(regexp_full_match({text_expr}, {pattern}), {text_expr}, NULL)"
    local_timestamp = f"try_strptime({valid_text}, '%Y-%m-%d %H:%M')"
    later = f"timezone({ZONE}, {local_timestamp})"
    earlier = f"({later} - INTERVAL 60 MINUTE)"
    return f"if(timezone({ZONE}, {earlier}) = {local_timestamp}, {earlier}, {later})"


STATION_DAYS = """
    SELECT station_id, local_date,
        (local_date - DATE '2000-01-01') + 0.0009e0 - lon / 360 AS d,
        357.5291 + 0.98560028 * d AS m,
        m + 1.9148 * sin(radians(m)) + 0.02 * sin(radians(2 * m)) + 0.0003 * sin(radians(3 * m))
            + 282.9372 AS l,
        asin(sin(radians(23.4397)) * sin(radians(l))) AS tilt,
        d + 0.0053 * sin(radians(m)) - 0.0069 * sin(radians(2 * l)) AS noon,
        (sin(radians(-6)) - sin(radians(lat)) * sin(tilt)) / (cos(radians(lat)) * cos(tilt)) AS c,
        CASE WHEN abs(lon) <= 180 AND abs(lat) < 90 AND abs(c) <= 1
            THEN degrees(acos(c)) / 360 END AS h,
        to_timestamp(946728000 + floor((noon - h) * 86400)) AS dawn,
        to_timestamp(946728000 + floor((noon + h) * 86400)) AS dusk
    FROM stations, (SELECT DISTINCT local_date FROM tracked)"""


def points_in_areas_sql(points_relation: str) -> str:
    """Build a point-in-polygon join that returns the matching ``node_id`` and ``area_id`` pairs."""
    return f"""
    SELECT node_id, area_id
    FROM {points_relation}, (
        SELECT area_id, ring[i][1] AS x1, ring[i][2] AS y1,
            ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
        FROM (SELECT *, unnest(range(1, len(ring))) AS i
              FROM (SELECT area_id, unnest(rings) AS ring FROM study_areas)))
    GROUP BY node_id, area_id
    HAVING count_if((y1 > lat) <> (y2 > lat)
            AND lon < x1 + (lat - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1
        OR bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
            AND (lon - x1) * (lon - x2) <= 0 AND (lat - y1) * (lat - y2) <= 0)"""


ENTRIES_CTE = f"""
entries AS (
    SELECT *, year(deploy_date)::INTEGER AS season,
        {_parse_local_time_sql("(deploy_date || ' ' || deploy_time)")} AS deployed_at,
        {_parse_local_time_sql("recovered_on")} AS recovered_at
    FROM tag_roster)"""

TRACKED_CTE = f"""
active AS (
    SELECT * FROM tag_roster
    WHERE year(deploy_date) = 2023 AND recovered_on IS NULL AND tag_id IS NOT NULL
    QUALIFY roster_row = max(roster_row) OVER (PARTITION BY tag_id)),
tracked AS (
    SELECT *, timezone({ZONE}, ping_time) AS local_time, local_time::DATE AS local_date,
        {round_time_sql("local_time", 60)} AS local_hour
    FROM detection_store JOIN active USING (tag_id)
    QUALIFY ping_time > min(ping_time) OVER (PARTITION BY tag_id) + INTERVAL 60 MINUTE),
recent_daylight AS (
    SELECT * FROM tracked
    WHERE local_date IN ('2023-06-18', '2023-06-19') AND hour(local_hour) BETWEEN 6 AND 20),
tag_days AS (
    SELECT species, nest_id, tag_id, local_date, {ACTIVITY_AGGREGATES}, {CLOSEST_NODE} AS closest_node,
        max(rssi) AS max_rssi
    FROM tracked GROUP BY ALL)"""


def final_window_sql(rounding_expr: str) -> str:
    """Build a query for the tracked pings in each tag's final window, bucketed by ``rounding_expr``."""
    return f"""
    SELECT * FROM (SELECT *, {rounding_expr} AS time_round FROM tracked)
    WINDOW latest AS (PARTITION BY tag_id ORDER BY ping_time DESC)
    QUALIFY local_date = first(local_date) OVER latest
        AND time_round = first(time_round) OVER latest"""


OFFERS_CTE = """
offers AS (
    SELECT response_id, station_id, fetched_at, file_type,
        entry ->> 'id' AS file_id, entry ->> 'name' AS file_name
    FROM (
        SELECT *, unnest(try_cast(files -> file_type AS JSON[])) AS entry
        FROM (SELECT *, unnest(json_keys(files)) AS file_type
              FROM (SELECT *, try_cast(body AS JSON) -> 'files' AS files FROM file_manifests)))
    WHERE file_name IS NOT NULL)"""

# Station files have no quoted fields, so splitting on delimiters is enough to parse them.
STATION_LINES_CTE = f"""
station_files AS (
    SELECT file_name, {FILE_KIND} AS kind, [
        [nullif(nullif(trim(cell, ' '), ''), 'NA') FOR cell IN string_split(line, ',')]
        FOR line IN string_split_regex(ltrim(body, chr(65279)), '\\r?\\n') IF trim(line) <> ''
    ] AS lines
    FROM station_downloads),
station_lines AS (
    SELECT file_name, kind, lines[1] AS header, unnest(lines[2:]) AS cells FROM station_files),
raw_lines AS (
    SELECT file_name,
        timezone('UTC', try_cast(regexp_extract(
            cells[1], '^(\\d{{4}}-\\d\\d-\\d\\d[ T]\\d\\d:\\d\\d:\\d\\d(\\.\\d+)?)Z?$', 1
        ) AS TIMESTAMP)) AS ping_time,
        try_cast(regexp_extract(cells[2], '^[-+]?\\d+$') AS BIGINT) AS radio_id,
        cells[3] AS tag_id, try_cast(cells[4] AS DOUBLE) AS tag_rssi, cells[5] AS node_id,
        try_cast(regexp_extract(cells[6], '^[-+]?\\d+$') AS INTEGER) AS validated
    FROM station_lines WHERE kind = 'raw')"""
