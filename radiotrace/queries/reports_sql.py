"""DuckDB SQL reference implementations of the report queries."""

from radiotrace.queries.ingest_sql import MERGED_STORE
from radiotrace.queries.inputs_sql import (
    ACTIVITY_AGGREGATES,
    TRACKED_CTE,
    final_window_sql,
    round_time_sql,
)

DAILY_REPORT = f"""
WITH {TRACKED_CTE}
SELECT 'yesterday' AS section, a.species, a.nest_id, a.tag_id,
    TIMESTAMP '2023-06-19' AS period_start,
    coalesce(n_pings, 0) AS n_pings, coalesce(n_nodes, 0) AS n_nodes, sd_rssi,
    coalesce(closest_node, 'NA') AS closest_node
FROM active a LEFT JOIN tag_days d ON a.tag_id = d.tag_id AND local_date = '2023-06-19'
UNION ALL SELECT 'daily', species, nest_id, tag_id, local_date, n_pings, n_nodes, sd_rssi, NULL
FROM tag_days WHERE local_date <> '2023-06-20'
UNION ALL SELECT 'hourly', species, nest_id, tag_id, local_hour, {ACTIVITY_AGGREGATES}, NULL
FROM recent_daylight GROUP BY ALL"""

DAILY_OVERVIEW = f"""
WITH {TRACKED_CTE}
SELECT 'hourly' AS section, nest_id, tag_id, local_hour AS period_start, {ACTIVITY_AGGREGATES}
FROM recent_daylight GROUP BY ALL
UNION ALL SELECT 'daily', nest_id, tag_id, local_date, n_pings, n_nodes, sd_rssi
FROM tag_days WHERE local_date <> '2023-06-20'
UNION ALL SELECT 'last', nest_id, tag_id, time_round, {ACTIVITY_AGGREGATES}
FROM ({final_window_sql(round_time_sql("local_time", 360))}) GROUP BY ALL"""

STATUS_AFTER_INGEST = f"""
WITH merged AS ({MERGED_STORE}), {TRACKED_CTE.replace("detection_store", "merged")}
SELECT a.species, a.tag_id, a.nest_id, coalesce(n_pings, 0) AS n_pings,
    coalesce(n_nodes, 0) AS n_nodes, max_rssi AS closest_node_rssi,
    coalesce(closest_node, 'NA') AS closest_node
FROM active a LEFT JOIN tag_days d ON a.tag_id = d.tag_id AND local_date = '2023-07-09'"""

RESTATED_DAYS = f"""
WITH merged AS ({MERGED_STORE}), earlier AS (SELECT DISTINCT * FROM detection_store),
first_report AS (
    WITH {TRACKED_CTE.replace("detection_store", "earlier")}
    SELECT tag_id, local_date, n_pings AS n FROM tag_days WHERE local_date <> '2023-06-20'),
second_report AS (
    WITH {TRACKED_CTE.replace("detection_store", "merged")}
    SELECT * FROM tag_days WHERE local_date <> '2023-07-10')
SELECT tag_id, local_date, coalesce(n, 0) AS n_before, n_pings, n_nodes, sd_rssi
FROM second_report LEFT JOIN first_report USING (tag_id, local_date) WHERE n_before <> n_pings"""
