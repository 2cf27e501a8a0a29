"""DuckDB reference SQL for the file queries. XML and quoted CSV parsing are not supported."""

from radiotrace.queries.inputs_sql import (
    BASE_NAME,
    FILE_KIND,
    OFFERS_CTE,
    STATION_LINES_CTE,
)

RAW_FILE_ROWS = f"WITH {STATION_LINES_CTE} SELECT * FROM raw_lines"

HEALTH_FILE_ROWS = f"""
WITH {STATION_LINES_CTE}
SELECT file_name, node_id, if(isfinite(x), x, NULL) AS lon, if(isfinite(y), y, NULL) AS lat
FROM (
    SELECT file_name, cells[list_position(header, 'NodeId')] AS node_id,
        try_cast(cells[list_position(header, 'Longitude')] AS DOUBLE) AS x,
        try_cast(cells[list_position(header, 'Latitude')] AS DOUBLE) AS y
    FROM station_lines WHERE kind = 'node_health')"""

MANIFEST_CATALOG = f"""
WITH {OFFERS_CTE}
SELECT station_id, file_type, file_name, min(file_id) AS file_id, count(DISTINCT file_id) AS n_ids,
    count(DISTINCT response_id) AS n_responses, min(fetched_at) AS first_offered,
    max(fetched_at) AS last_offered
FROM offers GROUP BY station_id, file_type, file_name"""

LANDED_FILE_INVENTORY = f"""
SELECT file_name, kind, count(*) AS n_copies, sum(size_bytes)::BIGINT AS total_bytes,
    min(landed_at) AS first_landed,
    coalesce(bool_or(file_path = 'data/' || kind || '/' || file_name), false) AS in_place
FROM (SELECT *, {BASE_NAME} AS file_name, {FILE_KIND} AS kind FROM landed_files) GROUP BY ALL"""

STATION_FILE_GAPS = rf"""
WITH {OFFERS_CTE},
covered AS (
    SELECT DISTINCT station_id,
        try_cast(regexp_extract(file_name, '\d{{4}}-\d\d-\d\d') AS DATE) AS file_date
    FROM offers WHERE {FILE_KIND} = 'raw')
SELECT station_id, a.file_date + 1 AS gap_start, min(b.file_date) - 1 AS gap_end,
    (min(b.file_date) - a.file_date - 1)::INTEGER AS n_days
FROM covered a JOIN covered b USING (station_id) WHERE b.file_date > a.file_date
GROUP BY station_id, a.file_date HAVING n_days > 0"""

ARRIVAL_DELAY = f"""
SELECT file_name, landed_at, count(*) AS n_rows, count(*) FILTER (delay > 172800) AS n_late,
    count(*) FILTER (delay < 0) AS n_ahead, median(delay) AS median_delay_s
FROM (
    SELECT *, (epoch_us(landed_at) - epoch_us(ping_time)) / 1e6 AS delay
    FROM raw_detections LEFT JOIN (
        SELECT {BASE_NAME} AS file_name, min(landed_at) AS landed_at FROM landed_files GROUP BY 1
    ) USING (file_name))
GROUP BY ALL"""
