"""DuckDB SQL reference implementations of the activity queries."""

from radiotrace.queries.inputs_sql import (
    ACTIVITY_AGGREGATES,
    CLOSEST_NODE,
    DETECTION_COLUMNS,
    IS_LOW_DAY,
    STATION_DAYS,
    TRACKED_CTE,
    ZONE,
)

TRACKED_DETECTIONS = f"""
WITH {TRACKED_CTE}
SELECT {DETECTION_COLUMNS}, species, nest_id, deploy_date, local_time, local_date FROM tracked"""

YESTERDAY_STATUS = f"""
WITH {TRACKED_CTE}
SELECT a.species, a.tag_id, a.nest_id, coalesce(n_pings, 0) AS n_pings,
    coalesce(n_nodes, 0) AS n_nodes, coalesce(closest_node, 'NA') AS closest_node,
    max_rssi AS closest_node_rssi
FROM active a LEFT JOIN tag_days d ON a.tag_id = d.tag_id AND local_date = '2023-06-19'"""

DAILY_ACTIVITY = f"""
WITH {TRACKED_CTE}
SELECT * EXCLUDE (closest_node, max_rssi) FROM tag_days WHERE local_date <> '2023-06-20'"""

HOURLY_DAYLIGHT_ACTIVITY = f"""
WITH {TRACKED_CTE}
SELECT species, nest_id, tag_id, local_hour, {ACTIVITY_AGGREGATES} FROM recent_daylight GROUP BY ALL"""

HOURLY_ACTIVITY_BY_STATION = f"""
WITH {TRACKED_CTE}
SELECT station_id, tag_id, local_hour, {ACTIVITY_AGGREGATES}
FROM tracked JOIN ({STATION_DAYS}) USING (station_id, local_date)
WHERE local_hour BETWEEN timezone({ZONE}, dawn) AND timezone({ZONE}, dusk - INTERVAL 60 MINUTE)
GROUP BY ALL"""

TWILIGHT_CALENDAR = f"""
WITH {TRACKED_CTE} SELECT station_id, local_date, dawn, dusk FROM ({STATION_DAYS})"""

MEAN_NODE_DEVIATION = f"""
WITH {TRACKED_CTE}
SELECT period, tag_id, period_start, count(sd) AS n_nodes_used, avg(sd) AS mean_node_sd
FROM (
    SELECT 'day' AS period, tag_id, local_date::TIMESTAMP AS period_start, node_id,
        stddev_samp(rssi) AS sd
    FROM tracked WHERE local_date <> '2023-06-20' GROUP BY ALL
    UNION ALL
    SELECT 'hour', tag_id, local_hour, node_id, stddev_samp(rssi) FROM recent_daylight GROUP BY ALL)
GROUP BY ALL"""

ACTIVITY_DROP = f"""
WITH {TRACKED_CTE}
SELECT d.tag_id, d.local_date, d.n_pings, d.n_nodes, count(b.tag_id)::INTEGER AS n_baseline_days,
    if(n_baseline_days >= 3, d.n_pings / median(b.n_pings), NULL) AS pings_ratio,
    if(n_baseline_days >= 3, d.n_nodes / median(b.n_nodes), NULL) AS nodes_ratio
FROM tag_days d
LEFT JOIN tag_days b ON d.tag_id = b.tag_id AND d.local_date - b.local_date BETWEEN 1 AND 7
WHERE d.local_date < '2023-06-20' GROUP BY 1, 2, 3, 4"""

DETECTION_CALENDAR = f"""
WITH {TRACKED_CTE},
calendar AS (
    SELECT tag_id,
        unnest(generate_series(deploy_date, DATE '2023-06-19', INTERVAL 1 DAY))::DATE AS local_date
    FROM active)
SELECT tag_id, local_date, coalesce(n_pings, 0) AS n_pings, coalesce(n_nodes, 0) AS n_nodes,
    coalesce(closest_node, 'NA') AS closest_node,
    (SELECT min(c.local_date - h.local_date)::INTEGER FROM tag_days h
     WHERE h.tag_id = c.tag_id AND h.local_date <= c.local_date) AS days_silent
FROM calendar c LEFT JOIN tag_days USING (tag_id, local_date)"""

TAG_SEASON_SUMMARY = f"""
WITH {TRACKED_CTE},
pings AS (
    SELECT *, count(*) OVER (PARTITION BY tag_id, node_id) AS at_node,
        epoch_us(ping_time) - lag(epoch_us(ping_time)) OVER (PARTITION BY tag_id ORDER BY ping_time)
            AS gap
    FROM tracked)
SELECT tag_id, a.species, a.nest_id, min(ping_time) AS first_ping, max(ping_time) AS last_ping,
    count(ping_time) AS n_pings, count(DISTINCT node_id) AS n_nodes,
    count(DISTINCT local_date) AS n_days,
    first(node_id ORDER BY at_node DESC, node_id) AS main_node,
    max(nullif(gap, 0)) / 1e6 AS longest_gap_s
FROM active a LEFT JOIN pings USING (tag_id) GROUP BY ALL"""

_TOTALS = """
    count(DISTINCT tag_id) AS n_tags, count(*) AS n_pings, count(DISTINCT node_id) AS n_nodes"""

SPECIES_NEST_ROLLUP = f"""
WITH {TRACKED_CTE}, pings AS (SELECT * FROM tracked WHERE local_date <> '2023-06-20')
SELECT 'nest' AS grain, local_date, species, nest_id, {_TOTALS} FROM pings GROUP BY ALL
UNION ALL SELECT 'species', local_date, species, NULL, {_TOTALS} FROM pings GROUP BY ALL
UNION ALL SELECT 'all', local_date, NULL, NULL, {_TOTALS} FROM pings GROUP BY ALL"""

ACTIVITY_BY_HOUR_OF_DAY = f"""
WITH {TRACKED_CTE}
SELECT species, hour(local_hour)::INTEGER AS hour_of_day, count(*) AS n_pings,
    count(DISTINCT tag_id) AS n_tags, avg(rssi) AS mean_rssi,
    count(*) / sum(count(*)) OVER (PARTITION BY species) AS share
FROM tracked GROUP BY 1, 2"""

SPECIES_PERSISTENCE = f"""
WITH {TRACKED_CTE},
fates AS (
    SELECT species, (max(local_date) - deploy_date)::INTEGER AS days_out,
        max(local_date) < '2023-06-17' AS lost
    FROM tracked WHERE local_date BETWEEN deploy_date AND '2023-06-19'
    GROUP BY tag_id, species, deploy_date),
steps AS (
    SELECT species, days_out,
        (SELECT count(*) FROM fates o
         WHERE o.species IS NOT DISTINCT FROM f.species AND o.days_out >= f.days_out) AS n_at_risk,
        count(*) FILTER (lost) AS n_lost
    FROM fates f GROUP BY species, days_out)
SELECT *,
    product(1 - n_lost / n_at_risk) OVER (PARTITION BY species ORDER BY days_out) AS share_remaining
FROM steps"""

STATIONARY_DAYS = f"SELECT *, {IS_LOW_DAY} AS stationary FROM ({DAILY_ACTIVITY})"

STATIONARY_RUNS = f"""
WITH low AS (
    SELECT *, lag(local_hour) OVER (PARTITION BY tag_id ORDER BY local_hour)
        IS DISTINCT FROM local_hour - INTERVAL 1 HOUR AS opens
    FROM ({HOURLY_DAYLIGHT_ACTIVITY})
    WHERE n_pings <= 6 AND n_nodes <= 2 AND coalesce(sd_rssi, 0) < 3.05)
SELECT tag_id, first_hour, max(local_hour) AS last_hour, count(*)::INTEGER AS n_hours,
    sum(n_pings)::BIGINT AS n_pings
FROM (SELECT *, max(local_hour) FILTER (opens) OVER (PARTITION BY tag_id ORDER BY local_hour)
          AS first_hour FROM low)
GROUP BY ALL HAVING n_hours >= 3"""

STATIONARY_ONSET = f"""
WITH {TRACKED_CTE},
moving AS (
    SELECT tag_id, max(local_date) FILTER (NOT {IS_LOW_DAY}) AS last_moving_date
    FROM tag_days WHERE local_date < '2023-06-20' GROUP BY tag_id)
SELECT tag_id, last_moving_date, min(local_date) AS onset_date,
    count(DISTINCT local_date) AS n_low_days, {CLOSEST_NODE} AS nearest_node
FROM tracked JOIN moving USING (tag_id)
WHERE local_date < '2023-06-20' AND local_date > coalesce(last_moving_date, '-infinity')
GROUP BY ALL"""

TAG_SEARCH_LIST = f"""
WITH {TRACKED_CTE},
last_days AS (
    SELECT * FROM tag_days WHERE local_date < '2023-06-20'
    QUALIFY local_date = max(local_date) OVER (PARTITION BY tag_id))
SELECT tag_id, a.species,
    CASE WHEN local_date IS NULL THEN 'never_heard' WHEN local_date < '2023-06-19' THEN 'silent'
        WHEN {IS_LOW_DAY} THEN 'stationary' END AS reason,
    local_date AS last_date, closest_node AS node_id, lon, lat
FROM active a LEFT JOIN last_days USING (tag_id) LEFT JOIN node_map m ON m.node_id = closest_node
WHERE deploy_date < '2023-06-19' AND reason IS NOT NULL"""

SILENCE_CAUSES = f"""
WITH {TRACKED_CTE},
last_days AS (
    SELECT * FROM tracked WHERE local_date < '2023-06-20'
    QUALIFY local_date = max(local_date) OVER (PARTITION BY tag_id)),
listening AS (
    SELECT node_id FROM detection_store WHERE timezone({ZONE}, ping_time)::DATE = '2023-06-19'
    UNION SELECT node_id FROM node_health WHERE timezone({ZONE}, report_time)::DATE = '2023-06-19')
SELECT tag_id, local_date AS last_date, count(DISTINCT node_id) AS n_nodes,
    count(DISTINCT node_id) FILTER (node_id IN (FROM listening)) AS n_listening,
    CASE n_listening WHEN 0 THEN 'nodes_quiet' WHEN n_nodes THEN 'tag_gone'
        ELSE 'unclear' END AS cause
FROM last_days WHERE local_date < '2023-06-19' GROUP BY 1, 2"""

STATIONARY_LIMIT_SCORES = f"""
WITH checked AS (
    SELECT * FROM (
        SELECT tag_id, timezone({ZONE}, ping_time)::DATE AS check_date, {ACTIVITY_AGGREGATES}
        FROM detection_store GROUP BY ALL)
    JOIN field_checks USING (tag_id, check_date) WHERE stationary IS NOT NULL
    QUALIFY check_id = max(check_id) OVER (PARTITION BY tag_id, check_date)),
tried AS (
    SELECT *,
        n_pings <= max_pings AND n_nodes <= max_nodes AND coalesce(sd_rssi, 0) < sd_below AS low
    FROM checked, unnest([30, 60, 240]) a(max_pings), unnest([1, 2, 3]) b(max_nodes),
        unnest([2.05e0, 3.05e0, 6.05e0]) c(sd_below))
SELECT max_pings, max_nodes, sd_below, count(*) FILTER (low) AS n_flagged,
    count(*) FILTER (low AND stationary) AS n_found, count(*) FILTER (stationary) AS n_stationary,
    n_found / nullif(n_flagged, 0) AS precision, n_found / nullif(n_stationary, 0) AS recall,
    2 * n_found / nullif(n_flagged + n_stationary, 0) AS f1
FROM tried GROUP BY 1, 2, 3"""
