"""DuckDB reference SQL for the ingest queries."""

from __future__ import annotations

from radiotrace.queries.inputs_sql import (
    BASE_NAME,
    DETECTION_COLUMNS,
    ENTRIES_CTE,
    FILE_KIND,
    OFFERS_CTE,
    STATION_LINES_CTE,
)

_IS_DEPLOYED = """EXISTS (
    SELECT 1 FROM entries e
    WHERE e.season = 2023 AND e.tag_id = d.tag_id AND d.ping_time > e.deployed_at
        AND (e.recovered_at IS NULL OR d.ping_time < e.recovered_at))"""
_IS_KNOWN_TAG = """EXISTS (
    SELECT 1 FROM tag_roster e WHERE year(e.deploy_date) = 2023 AND e.tag_id = d.tag_id)"""
_IS_VALID = "validated = 1 AND node_id IS NOT NULL AND tag_rssi IS NOT NULL"
_READING_COLUMNS = "ping_time, radio_id, tag_id, tag_rssi AS rssi, node_id"
_STRONGEST_IN_FILE = """row_number() OVER (
    PARTITION BY file_name, tag_id, ping_time, node_id
    ORDER BY tag_rssi DESC, radio_id NULLS LAST) = 1"""


def _build_added_cte(raw_relation: str) -> str:
    return f"""{ENTRIES_CTE},
    added AS (
        SELECT {_READING_COLUMNS} FROM {raw_relation} d WHERE {_IS_VALID} AND {_IS_DEPLOYED} QUALIFY {_STRONGEST_IN_FILE}
        EXCEPT SELECT {DETECTION_COLUMNS} FROM detection_store)"""


_PENDING_CTE = f"""{OFFERS_CTE},
pending AS (
    SELECT file_name, min(file_id) AS file_id, {FILE_KIND} AS kind
    FROM offers WHERE file_name NOT IN (SELECT {BASE_NAME} FROM landed_files)
    GROUP BY file_name)"""

SYNCED_FILES = f"""
WITH {_PENDING_CTE}
SELECT file_name, file_id, kind, 'data/' || kind || '/' || file_name AS target_path,
    CASE WHEN kind IS NULL THEN 'no_kind' WHEN body IS NULL THEN 'missing'
        ELSE 'landed' END AS status
FROM pending LEFT JOIN station_downloads USING (file_name)"""

DETECTIONS_FROM_NEW_FILES = f"""
WITH {_PENDING_CTE}, {STATION_LINES_CTE},
{_build_added_cte("(SELECT * FROM raw_lines SEMI JOIN pending USING (file_name))")}
SELECT * FROM added"""

MERGED_STORE = f"""
WITH {_build_added_cte("raw_detections")}
SELECT * FROM added UNION SELECT {DETECTION_COLUMNS} FROM detection_store"""

STORED_AND_WAITING = f"""
WITH {_build_added_cte("raw_detections")},
kept AS (SELECT * FROM added UNION SELECT {DETECTION_COLUMNS} FROM detection_store),
candidates AS (
    SELECT {_READING_COLUMNS} FROM raw_detections
    WHERE {_IS_VALID} AND ping_time IS NOT NULL AND tag_id IS NOT NULL QUALIFY {_STRONGEST_IN_FILE})
SELECT *, 'stored' AS status FROM kept
UNION ALL SELECT *, 'waiting' FROM (FROM candidates EXCEPT FROM kept)"""

MERGED_HEALTH = rf"""
WITH {STATION_LINES_CTE},
reports AS (
    SELECT file_name, cells[list_position(header, 'NodeId')] AS node_id,
        regexp_extract(cells[list_position(header, 'Time')],
            '^(\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?)Z?$', 1) AS stamp,
        [if(isfinite(x), x, NULL) FOR x IN [try_cast(cells[list_position(header, c)] AS DOUBLE)
            FOR c IN ['Longitude', 'Latitude', 'Battery']]] AS numbers
    FROM station_lines ANTI JOIN node_health USING (file_name)
    WHERE kind = 'node_health' AND cells IS DISTINCT FROM header)
SELECT * FROM node_health
UNION ALL SELECT timezone('UTC', try_cast(stamp AS TIMESTAMP)), node_id,
    numbers[1], numbers[2], numbers[3], file_name, station_id
FROM reports JOIN station_downloads USING (file_name) WHERE node_id IS NOT NULL"""

STORE_GROWTH_BY_DATE = f"""
WITH {_build_added_cte("raw_detections")}
SELECT timezone('UTC', ping_time)::DATE AS utc_date, count(*) FILTER (NOT is_new) AS n_before,
    count(*) FILTER (is_new) AS n_added, count(*) AS n_after
FROM (SELECT ping_time, true AS is_new FROM added
      UNION ALL SELECT ping_time, false FROM detection_store)
GROUP BY ALL"""

BACKFILL_CHANGES = f"""
WITH {_build_added_cte("raw_detections")}
SELECT 'insert' AS action, * FROM added
UNION ALL SELECT 'delete', {DETECTION_COLUMNS} FROM detection_store d WHERE NOT {_IS_DEPLOYED}"""

COLLAPSED_PINGS = f"""
SELECT {DETECTION_COLUMNS}, count(*) OVER ping - 1 AS n_removed, rssi - min(rssi) OVER ping AS rssi_spread
FROM detection_store
WINDOW ping AS (PARTITION BY tag_id, ping_time, node_id)
QUALIFY n_removed > 0 AND row_number() OVER (ping ORDER BY rssi DESC, radio_id NULLS LAST) = 1"""

EXPORTED_DETECTIONS = f"SELECT {DETECTION_COLUMNS} FROM detection_store"

CLEAN_DETECTIONS = f"""
SELECT file_name, {_READING_COLUMNS} FROM raw_detections d
WHERE {_IS_VALID} AND {_IS_KNOWN_TAG} QUALIFY {_STRONGEST_IN_FILE}"""

STRONGEST_ACROSS_FILES = f"""
SELECT {_READING_COLUMNS}, count(DISTINCT file_name) OVER ping AS n_files
FROM raw_detections d WHERE {_IS_VALID} AND {_IS_KNOWN_TAG} AND ping_time IS NOT NULL
WINDOW ping AS (PARTITION BY tag_id, ping_time, node_id)
QUALIFY row_number() OVER (ping ORDER BY tag_rssi DESC, radio_id NULLS LAST) = 1"""

INGEST_AUDIT = f"""
WITH {ENTRIES_CTE},
known AS (SELECT * EXCLUDE (station_id) FROM raw_detections d WHERE {_IS_KNOWN_TAG}),
complete AS (SELECT * FROM known WHERE node_id IS NOT NULL AND tag_rssi IS NOT NULL),
unrepeated AS (SELECT DISTINCT * FROM complete),
checked AS (SELECT * FROM unrepeated WHERE validated = 1),
strongest AS (SELECT DISTINCT file_name, tag_id, ping_time, node_id FROM checked),
remaining AS (
    SELECT file_name, [{", ".join(f"count(*) FILTER (step = {i})" for i in range(1, 8))}] AS n
    FROM (
        SELECT file_name, 1 AS step FROM raw_detections
        UNION ALL SELECT file_name, 2 FROM known
        UNION ALL SELECT file_name, 3 FROM complete
        UNION ALL SELECT file_name, 4 FROM unrepeated
        UNION ALL SELECT file_name, 5 FROM checked
        UNION ALL SELECT file_name, 6 FROM strongest
        UNION ALL SELECT file_name, 7 FROM strongest d WHERE {_IS_DEPLOYED})
    GROUP BY file_name)
SELECT file_name, n[1] AS n_rows, n[1] - n[2] AS n_unknown_tag, n[2] - n[3] AS n_incomplete,
    n[3] - n[4] AS n_repeated, n[4] - n[5] AS n_unvalidated, n[5] - n[6] AS n_weaker,
    n[6] - n[7] AS n_outside, n[7] AS n_kept
FROM remaining"""

UNKNOWN_TAGS = f"""
SELECT tag_id, count(*) AS n_rows, count(DISTINCT node_id) AS n_nodes,
    count(DISTINCT station_id) AS n_stations, min(ping_time) AS first_ping,
    max(ping_time) AS last_ping,
    (SELECT max(year(deploy_date))::INTEGER FROM tag_roster e
     WHERE e.tag_id = d.tag_id) AS last_season
FROM raw_detections d WHERE validated = 1 AND tag_id IS NOT NULL AND NOT {_IS_KNOWN_TAG}
GROUP BY tag_id"""
