"""DuckDB SQL reference for the path-loss model, the only fitted result with an exact SQL form."""

from radiotrace.queries.inputs_sql import ENTRIES_CTE, distance

SIGNAL_DISTANCE_MODEL = f"""
WITH {ENTRIES_CTE},
samples AS (
    SELECT m.station_id, rssi,
        log10(greatest({distance("longitude", "latitude", "lon", "lat")}, 1)) AS x
    FROM detection_store JOIN node_map m USING (node_id) JOIN entries USING (tag_id)
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
        AND ping_time > deployed_at AND ping_time <= deployed_at + INTERVAL 3600 SECOND
    QUALIFY roster_row = max(roster_row) OVER (PARTITION BY tag_id, ping_time)),
lines AS (
    SELECT station_id, regr_intercept(rssi, x) AS intercept, regr_slope(rssi, x) AS slope
    FROM samples GROUP BY station_id HAVING count(*) >= 3 AND count(DISTINCT x) >= 2)
SELECT station_id, count(*) AS n_samples, intercept, slope,
    sqrt(avg((rssi - intercept - slope * x) ** 2)) AS rmse
FROM samples LEFT JOIN lines USING (station_id) GROUP BY station_id, intercept, slope"""
