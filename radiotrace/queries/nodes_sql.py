"""DuckDB SQL reference implementations of the receiver node queries."""

from radiotrace.queries.inputs_sql import distance, points_in_areas_sql

_SURVEYED_CTE = f"""
medians AS (
    SELECT node_id, median(longitude) AS lon, median(latitude) AS lat FROM node_health
    WHERE contains(file_name, '2023-05-') OR contains(file_name, '2023-06-') GROUP BY node_id),
surveyed AS (SELECT * FROM medians SEMI JOIN ({points_in_areas_sql("medians")}) USING (node_id))"""

_FIXES_CTE = """
fixes AS (
    SELECT node_id, report_time, longitude AS x, latitude AS y FROM node_health
    WHERE node_id IS NOT NULL AND abs(x) <= 180 AND abs(y) <= 90 AND NOT (x = 0 AND y = 0))"""

SURVEYED_PLACEMARKS = rf"""
WITH {_SURVEYED_CTE}
SELECT node_id,
    regexp_replace(node_id, '[\x00-\x08\v\f\x0E-\x1F\x{{FFFE}}\x{{FFFF}}]', chr(65533), 'g')
        AS name,
    name AS description, lon, lat
FROM surveyed"""

STUDY_AREA_VERTICES = """
SELECT station_id, area_id, feature_type, r::INTEGER AS ring_no, v::INTEGER AS vertex_no,
    rings[r + 1][v + 1][1] AS lon, rings[r + 1][v + 1][2] AS lat
FROM (SELECT *, unnest(range(len(rings[r + 1]))) AS v
      FROM (SELECT *, unnest(range(len(rings))) AS r FROM study_areas))"""

NODE_MAP_CHANGES = f"""
WITH {_SURVEYED_CTE}
SELECT node_id,
    CASE WHEN m.lon IS NULL THEN 'insert' WHEN s.lon IS NULL THEN 'keep'
        ELSE 'update' END AS action,
    coalesce(s.lon, m.lon) AS lon, coalesce(s.lat, m.lat) AS lat,
    {distance("m.lon", "m.lat", "s.lon", "s.lat")} AS moved_m
FROM node_map m FULL JOIN surveyed s USING (node_id)"""

NODE_MAP_BOUNDS = """
SELECT if(grouping(station_id) = 1, 'all', 'station') AS scope, station_id, count(*) AS n_nodes,
    min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat
FROM node_map GROUP BY ROLLUP (station_id)"""

NODE_FIX_QUALITY = f"""
WITH {_FIXES_CTE},
centred AS (
    SELECT *, median(x) OVER node AS lon, median(y) OVER node AS lat
    FROM fixes WINDOW node AS (PARTITION BY node_id))
SELECT node_id, n_reports, count(metres) AS n_fixes, median(metres) AS median_error_m,
    max(metres) AS max_error_m, count(*) FILTER (metres > 50) AS n_far
FROM (SELECT node_id, count(*) AS n_reports FROM node_health WHERE node_id IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT *, {distance("lon", "lat", "x", "y")} AS metres FROM centred) USING (node_id)
GROUP BY ALL"""

NODE_OUTAGES = """
SELECT node_id, report_time AS last_report,
    lead(report_time) OVER (PARTITION BY node_id ORDER BY report_time) AS next_report,
    (epoch_us(coalesce(next_report, '2023-07-10 00:00:00+00')) - epoch_us(report_time)) / 3.6e9
        AS gap_hours
FROM node_health WHERE node_id IS NOT NULL AND report_time < '2023-07-10 00:00:00+00'
QUALIFY gap_hours > 72"""

NODE_COVERAGE = """
SELECT node_id, count(on_map) > 0 AS mapped, count(report) AS n_reports, count(rssi) AS n_pings,
    count(DISTINCT tag_id) AS n_tags, max(rssi) AS max_rssi, max(ping_time) AS last_ping
FROM (
    SELECT node_id, 1 AS on_map FROM node_map
    UNION ALL BY NAME SELECT node_id, 1 AS report FROM node_health
    UNION ALL BY NAME SELECT * FROM detection_store)
WHERE node_id IS NOT NULL GROUP BY node_id"""

NODE_NETWORKS = """
WITH RECURSIVE together AS (
    SELECT DISTINCT a.node_id, b.node_id AS other
    FROM detection_store a JOIN detection_store b USING (tag_id, ping_time)),
reach AS (
    SELECT * FROM together
    UNION SELECT r.node_id, t.other FROM reach r JOIN together t ON r.other = t.node_id)
SELECT node_id, min(other) AS network_id, count(*) AS network_size,
    (SELECT count(*) - 1 FROM together t WHERE t.node_id = r.node_id) AS n_neighbours
FROM reach r GROUP BY node_id"""

NODE_BATTERY_OUTLOOK = """
WITH readings AS (
    SELECT node_id, battery_volts AS y,
        (epoch_us(report_time) - epoch_us(TIMESTAMPTZ '2023-07-10 00:00:00+00')) / 86400e6 AS x
    FROM node_health WHERE node_id IS NOT NULL AND y IS NOT NULL AND x BETWEEN -28 AND 0),
lines AS (
    SELECT node_id, regr_intercept(y, x) AS volts, regr_slope(y, x) AS volts_per_day
    FROM readings GROUP BY node_id HAVING count(*) >= 5 AND count(DISTINCT x) > 1)
SELECT node_id, count(*) AS n_readings, volts, volts_per_day,
    CASE WHEN volts <= 3.3 THEN 0
        WHEN volts_per_day < -0.0001 THEN floor((3.3 - volts) / volts_per_day)
    END::BIGINT AS days_left
FROM readings LEFT JOIN lines USING (node_id) GROUP BY node_id, volts, volts_per_day"""

STATION_POSITION_AUDIT = f"""
WITH judged AS (
    SELECT *, {distance("lon", "lat", "x", "y")} AS offset_m,
        CASE WHEN lon + lat IS NULL THEN ('missing', x, y)
            WHEN x IS NULL THEN ('no_nodes', lon, lat)
            WHEN offset_m <= 5000 THEN ('ok', lon, lat)
            WHEN {distance("lat", "lon", "x", "y")} <= 5000 THEN ('swapped', lat, lon)
            ELSE ('far', x, y) END AS verdict
    FROM stations LEFT JOIN (
        SELECT station_id, median(lon) AS x, median(lat) AS y FROM node_map GROUP BY station_id
    ) USING (station_id))
SELECT station_id, verdict[1] AS finding, offset_m, verdict[2] AS lon, verdict[3] AS lat
FROM judged"""
