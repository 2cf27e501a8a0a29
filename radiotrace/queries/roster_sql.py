"""DuckDB SQL reference implementations of the roster queries."""

from radiotrace.queries.inputs_sql import ENTRIES_CTE

ACTIVE_TAG_LIST = """
SELECT row_number() OVER (ORDER BY tag_id) AS list_no, tag_id FROM tag_roster
WHERE tag_id IS NOT NULL AND year(deploy_date) = 2023 AND recovered_on IS NULL"""

DEPLOYMENT_INTERVALS = f"""
WITH {ENTRIES_CTE}
SELECT roster_row, season, tag_id, nest_id, deployed_at, recovered_at
FROM entries WHERE deploy_date IS NOT NULL"""

ROSTER_PROBLEMS = f"""
WITH {ENTRIES_CTE},
lasting AS (
    SELECT *, coalesce(recovered_at, 'infinity') AS ends_at
    FROM entries WHERE deployed_at < ends_at)
SELECT roster_row, tag_id, 'bad_tag' AS problem FROM entries
WHERE tag_id IS NULL OR NOT regexp_full_match(tag_id, '[0-9A-F]{{8}}')
UNION ALL SELECT roster_row, tag_id, 'bad_start' FROM entries WHERE deployed_at IS NULL
UNION ALL SELECT roster_row, tag_id, 'bad_end' FROM entries
WHERE recovered_on IS NOT NULL AND recovered_at IS NULL
UNION ALL SELECT roster_row, tag_id, 'empty_interval' FROM entries WHERE recovered_at <= deployed_at
UNION ALL SELECT DISTINCT a.roster_row, tag_id, 'overlap'
FROM lasting a JOIN lasting b USING (tag_id)
WHERE a.roster_row <> b.roster_row AND a.deployed_at < b.ends_at AND b.deployed_at < a.ends_at"""

PINGS_BY_DEPLOYMENT = f"""
WITH {ENTRIES_CTE},
credited AS (
    SELECT tag_id, ping_time, node_id,
        first(roster_row ORDER BY deployed_at DESC, roster_row DESC) AS roster_row
    FROM raw_detections JOIN entries USING (tag_id)
    WHERE validated = 1 AND tag_rssi IS NOT NULL AND node_id IS NOT NULL
        AND ping_time > deployed_at AND ping_time < coalesce(recovered_at, 'infinity')
    GROUP BY tag_id, ping_time, node_id)
SELECT roster_row, entries.tag_id, season, count(ping_time) AS n_pings,
    count(DISTINCT node_id) AS n_nodes, min(ping_time) AS first_ping, max(ping_time) AS last_ping
FROM entries LEFT JOIN credited USING (roster_row) GROUP BY ALL"""

MISREAD_TAGS = """
WITH listed AS (
    SELECT DISTINCT tag_id AS roster_tag_id, upper(trim(tag_id, ' ')) AS b,
        (SELECT count(*) FROM raw_detections r WHERE r.tag_id = e.tag_id) AS roster_tag_rows
    FROM tag_roster e WHERE year(deploy_date) = 2023 AND tag_id IS NOT NULL),
heard AS (
    SELECT tag_id, upper(trim(tag_id, ' ')) AS a, count(*) AS n_rows,
        count(DISTINCT ping_time) FILTER (validated = 1) AS n_validated
    FROM raw_detections
    WHERE tag_id NOT IN (SELECT roster_tag_id FROM listed) GROUP BY tag_id),
matched AS (
    SELECT DISTINCT ON (tag_id) * FROM heard, listed
    WHERE a = b
        OR (length(a) = 8 AND length(b) = 8 AND len([i FOR i IN range(1, 9) IF a[i] <> b[i]]) = 1)
    ORDER BY a <> b, roster_tag_rows DESC, roster_tag_id)
SELECT tag_id, n_rows, n_validated, roster_tag_id, roster_tag_rows,
    if(a = b, 'spelling', 'one_character') AS difference,
    if(n_rows > roster_tag_rows AND n_validated >= 10
        AND rank() OVER (PARTITION BY roster_tag_id, n_validated >= 10 ORDER BY -n_rows) = 1,
        'roster_typo', 'misread') AS likely_cause
FROM matched"""
