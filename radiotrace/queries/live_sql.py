"""DuckDB reference SQL for the streaming queries' results after all input is processed."""

from radiotrace.queries.inputs_sql import (
    BASE_NAME,
    FILE_KIND,
    IS_LOW_DAY,
    OFFERS_CTE,
    TRACKED_CTE,
)
from radiotrace.queries.movement_sql import LAST_OBSERVATION, LAST_SEEN

FILE_LEDGER = f"""
WITH {OFFERS_CTE},
offered AS (SELECT file_name, min(fetched_at) AS first_offered FROM offers GROUP BY ALL),
held AS (SELECT {BASE_NAME} AS file_name, max(size_bytes) AS size FROM landed_files GROUP BY ALL)
SELECT file_name, {FILE_KIND} AS kind, first_offered,
    CASE WHEN size IS NOT NULL THEN 'held' WHEN kind IS NULL THEN 'no_kind'
        WHEN body IS NULL THEN 'missing'
        WHEN body = '' OR kind <> 'gps' AND NOT contains(split_part(body, chr(10), 1), 'NodeId')
        THEN 'quarantined' ELSE 'landed' END AS status,
    coalesce(size, if(kind IS NULL, NULL, strlen(body))) AS n_bytes
FROM offered FULL JOIN held USING (file_name) LEFT JOIN station_downloads USING (file_name)"""

ROUTED_FILES = f"""
SELECT file_name, coalesce({FILE_KIND}, 'unrouted') AS folder, strlen(body) AS n_bytes
FROM station_downloads WHERE body IS NOT NULL"""

ACTIVITY_OF_ALL_DAYS = f"""
WITH {TRACKED_CTE} SELECT tag_id, local_date, n_pings, n_nodes, sd_rssi FROM tag_days"""

STATIONARY_ALERTS = f"""
WITH {TRACKED_CTE},
low AS (
    SELECT *, lag(local_date) OVER (PARTITION BY tag_id ORDER BY local_date)
        IS DISTINCT FROM local_date - 1 AS opens
    FROM tag_days WHERE local_date < '2023-06-20' AND {IS_LOW_DAY})
SELECT tag_id, first_date, max(local_date) AS last_date, count(*)::INTEGER AS n_days
FROM (SELECT *, max(local_date) FILTER (opens) OVER (PARTITION BY tag_id ORDER BY local_date)
          AS first_date FROM low)
GROUP BY ALL HAVING n_days >= 3"""

LAST_SEEN_BOARD = f"""
SELECT tag_id, ping_time AS last_ping, first(node_id ORDER BY rssi DESC, node_id) AS node_id,
    max(rssi) AS rssi, count(DISTINCT node_id) AS n_nodes
FROM ({LAST_SEEN}) GROUP BY tag_id, ping_time"""

NEWEST_SIGNAL_MAP = f"""
SELECT tag_id, node_id, time_round, max(rssi) AS rssi, lon, lat
FROM ({LAST_OBSERVATION}) JOIN node_map USING (node_id) GROUP BY ALL"""

SILENCE_ALERTS = f"""
WITH {TRACKED_CTE}
SELECT tag_id, ping_time AS silent_since,
    lead(ping_time) OVER (PARTITION BY tag_id ORDER BY ping_time) AS heard_again
FROM detection_store SEMI JOIN active USING (tag_id) WHERE ping_time < '2023-06-20 13:00:00+00'
QUALIFY epoch_us(coalesce(heard_again, '2023-06-20 13:00:00+00')) - epoch_us(ping_time) > 86400e6"""

NODE_STATUS = """
WITH reports AS (SELECT * FROM node_health WHERE node_id IS NOT NULL AND report_time IS NOT NULL)
SELECT * FROM (
    SELECT DISTINCT ON (node_id) node_id, report_time AS last_report, battery_volts
    FROM reports ORDER BY report_time DESC, battery_volts NULLS LAST)
LEFT JOIN (
    SELECT DISTINCT ON (node_id) node_id, report_time AS last_fix, longitude AS lon, latitude AS lat
    FROM reports WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT (lon = 0 AND lat = 0)
    ORDER BY report_time DESC, longitude, latitude) USING (node_id)"""
