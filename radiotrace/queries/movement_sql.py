"""DuckDB reference SQL for the movement queries."""

from radiotrace.queries.inputs_sql import (
    DETECTION_COLUMNS,
    STATION_DAYS,
    TRACKED_CTE,
    ZONE,
    distance,
    final_window_sql,
    points_in_areas_sql,
    round_time_sql,
)
from radiotrace.queries.nodes_sql import STATION_POSITION_AUDIT

_SLOT = "to_timestamp(floor((epoch_us(ping_time) + 120000000) / 240000000) * 240)"
_ODD_DAY = "(local_date - ((day(local_date) - 1) % 2)::INTEGER)::TIMESTAMP"
_NEXT_ODD_DAY = (
    f"least({_ODD_DAY} + INTERVAL 2 DAY, (last_day(local_date) + 1)::TIMESTAMP)"
)
_ROUNDING_EXPRS = {
    "1 minutes": round_time_sql("local_time", 1),
    "4 minutes": round_time_sql("local_time", 4),
    "1 hours": round_time_sql("local_time", 60),
    "6 hours": round_time_sql("local_time", 360),
    "1 days": round_time_sql("local_time", 1440),
    "2 days": (
        f"if(local_time - {_ODD_DAY} < {_NEXT_ODD_DAY} - local_time, {_ODD_DAY}, {_NEXT_ODD_DAY})"
    ),
}

_STEPS_CTE = f"""{TRACKED_CTE},
steps AS (
    SELECT *, lag(node_id) OVER by_time AS from_node,
        (epoch_us(ping_time) - lag(epoch_us(ping_time)) OVER by_time) / 1e6 AS seconds
    FROM (SELECT DISTINCT ON (tag_id, ping_time) * FROM tracked ORDER BY rssi DESC, node_id)
    WINDOW by_time AS (PARTITION BY tag_id ORDER BY ping_time))"""

_PRESENCE_CTE = f"""{TRACKED_CTE},
presence AS (
    SELECT tag_id, nest_id, {_SLOT} AS slot, first(node_id ORDER BY rssi DESC, node_id) AS node_id
    FROM tracked GROUP BY 1, 2, 3)"""

LAST_SEEN = f"""
WITH {TRACKED_CTE}
SELECT {DETECTION_COLUMNS}, local_time FROM tracked
QUALIFY ping_time = max(ping_time) OVER (PARTITION BY tag_id)"""

LAST_OBSERVATION = f"""
WITH {TRACKED_CTE}
SELECT {DETECTION_COLUMNS}, nest_id, time_round FROM ({final_window_sql(_ROUNDING_EXPRS["1 hours"])})"""

LAST_SIGNAL_MAP = f"""
WITH {TRACKED_CTE}
SELECT *,
    row_number() OVER (PARTITION BY tag_id ORDER BY rssi DESC, node_id)::INTEGER AS strength_rank
FROM (
    SELECT tag_id, node_id, max(rssi) AS rssi, lon, lat
    FROM ({final_window_sql(_ROUNDING_EXPRS["6 hours"])}) JOIN node_map USING (node_id) GROUP BY ALL)"""

LAST_WINDOW_BY_UNIT = f"WITH {TRACKED_CTE}" + " UNION ALL ".join(
    f"""
    SELECT tag_id, '{unit}' AS unit, time_round, count(*) AS n_pings,
        count(DISTINCT node_id) AS n_nodes, max(rssi) AS max_rssi
    FROM ({final_window_sql(rounding_expr)}) GROUP BY ALL"""
    for unit, rounding_expr in _ROUNDING_EXPRS.items()
)

TAG_POSITION_TRACK = f"""
WITH {TRACKED_CTE}
SELECT tag_id, slot, sum(lon * 10 ** (r / 10)) / sum(10 ** (r / 10)) AS lon,
    sum(lat * 10 ** (r / 10)) / sum(10 ** (r / 10)) AS lat, count(*) AS n_nodes, max(r) AS max_rssi
FROM (SELECT tag_id, {_SLOT} AS slot, node_id, lon, lat, max(rssi) AS r
      FROM tracked JOIN node_map USING (node_id) GROUP BY ALL)
GROUP BY tag_id, slot"""

DISPERSAL_FROM_RELEASE = f"""
WITH {TRACKED_CTE}
SELECT tag_id, species, local_date, (local_date - est_fledge_date)::INTEGER AS days_since_fledging,
    first(metres ORDER BY rssi DESC, ping_time, node_id) AS closest_node_m,
    max(metres) AS farthest_node_m
FROM (SELECT *, {distance("longitude", "latitude", "lon", "lat")} AS metres
      FROM tracked JOIN node_map USING (node_id))
GROUP BY ALL"""

NODE_VISITS = f"""
WITH {_STEPS_CTE}
SELECT tag_id, node_id, arrived_at, max(ping_time) AS left_at, count(*) AS n_times,
    max(rssi) AS max_rssi
FROM (
    SELECT *, max(ping_time) FILTER (from_node IS DISTINCT FROM node_id OR seconds > 1800)
        OVER (PARTITION BY tag_id ORDER BY ping_time) AS arrived_at
    FROM steps)
GROUP BY ALL"""

NODE_TRANSITIONS = f"""
WITH {_STEPS_CTE}
SELECT from_node, node_id AS to_node, count(*) AS n_moves, count(DISTINCT tag_id) AS n_tags,
    avg(seconds) AS mean_seconds
FROM steps WHERE from_node <> node_id AND seconds <= 1800 GROUP BY ALL"""

AREA_USE = f"""
WITH {TRACKED_CTE}
SELECT area_id, tag_id, count(*) AS n_pings, count(DISTINCT node_id) AS n_nodes,
    count(DISTINCT local_date) AS n_days, max(rssi) AS max_rssi
FROM tracked JOIN ({points_in_areas_sql("node_map")}) USING (node_id) GROUP BY ALL"""

TAG_CO_PRESENCE = f"""
WITH {_PRESENCE_CTE}
SELECT a.tag_id AS tag_a, b.tag_id AS tag_b, count(*) AS n_meetings,
    count(DISTINCT node_id) AS n_nodes, min(slot) AS first_met, max(slot) AS last_met,
    coalesce(a.nest_id = b.nest_id, false) AS same_nest
FROM presence a JOIN presence b USING (slot, node_id) WHERE a.tag_id < b.tag_id GROUP BY ALL"""

TAG_GROUPS = f"""
WITH RECURSIVE {_PRESENCE_CTE},
met AS (
    SELECT DISTINCT timezone({ZONE}, slot)::DATE AS local_date, a.tag_id, b.tag_id AS other
    FROM presence a JOIN presence b USING (slot, node_id)),
reach AS (
    SELECT * FROM met
    UNION SELECT r.local_date, r.tag_id, m.other
    FROM reach r JOIN met m ON r.local_date = m.local_date AND r.other = m.tag_id)
SELECT local_date, tag_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

NIGHT_ROOSTS = f"""
WITH {TRACKED_CTE},
mended AS (
    SELECT station_id, coalesce(lon, -78.12) AS lon, coalesce(lat, 38.98) AS lat
    FROM (SELECT DISTINCT station_id FROM active)
        LEFT JOIN ({STATION_POSITION_AUDIT}) USING (station_id)),
times AS (
    SELECT tag_id, ping_time, local_date - (ping_time < dawn)::INTEGER AS night,
        first(node_id ORDER BY rssi DESC, node_id) AS node_id
    FROM tracked JOIN (WITH stations AS (FROM mended) {STATION_DAYS}) USING (station_id, local_date)
    WHERE ping_time NOT BETWEEN dawn AND dusk GROUP BY 1, 2, 3),
roosts AS (
    SELECT tag_id, night, node_id, (sum(count(*)) OVER that_night)::BIGINT AS n_times,
        count(*) / n_times AS share
    FROM times GROUP BY 1, 2, 3 WINDOW that_night AS (PARTITION BY tag_id, night)
    QUALIFY row_number() OVER (that_night ORDER BY count(*) DESC, node_id) = 1)
SELECT r.*, p.node_id AS previous_node
FROM roosts r LEFT JOIN roosts p ON p.tag_id = r.tag_id AND p.night = r.night - 1"""

TAG_LOOK_UPS = f"""
WITH {TRACKED_CTE},
answers AS (
    SELECT DISTINCT check_id, ping_time, radio_id, rssi, node_id, local_hour AS time_round,
        ping_time = first(ping_time) OVER latest AS is_last
    FROM field_checks JOIN tracked USING (tag_id) WHERE local_date <= check_date
    WINDOW latest AS (PARTITION BY check_id ORDER BY ping_time DESC)
    QUALIFY local_date = first(local_date) OVER latest
        AND local_hour = first(local_hour) OVER latest)
SELECT check_id, tag_id, check_date, ping_time, radio_id, rssi, node_id, time_round, is_last,
    max(rssi) OVER (PARTITION BY check_id, node_id) AS node_rssi, lon, lat
FROM field_checks LEFT JOIN answers USING (check_id) LEFT JOIN node_map USING (node_id)"""
