"""DuckDB SQL reference implementations of selected corpus queries. Input ids must be unique."""

_WORDS_SQL = r"regexp_extract_all(lower(coalesce(text, '')), '[\pL\pM\pN]+')"

BACKOFF_SCORES = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS w3, generate_subscripts(w, 1) AS i
    FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)
), ngrams AS (
    SELECT *, lag(w3, 1) OVER text AS w2, lag(w3, 2) OVER text AS w1
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY i)
), counted AS (
    SELECT doc_id, i,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY doc_id, w3) AS c1,
        count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY doc_id, w2, w3) AS c2,
        count(w1) OVER (PARTITION BY w1, w2, w3)
            - count(w1) OVER (PARTITION BY doc_id, w1, w2, w3) AS c3
    FROM ngrams
), scored AS (
    SELECT *, log10(CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER text
        WHEN c2 > 0 THEN c2 / lag(c1) OVER text * pow(0.4, least(i, 3) - 2)
        ELSE greatest(c1, 0.4) / greatest(c0, 1) * pow(0.4, least(i, 3) - 1) END) AS score
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(i) AS n_words, coalesce(sum(score), 0) AS log10_score,
    pow(10, -avg(score)) AS perplexity,
    count(*) FILTER (c1 > 0) AS known_unigrams,
    count(*) FILTER (c2 > 0) AS known_bigrams,
    count(*) FILTER (c3 > 0) AS known_trigrams
FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
        [line FOR line IN string_split(t, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS l
    FROM documents
), windows AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM split)
), repeats AS (
    SELECT doc_id, count(DISTINCT i + k) AS n
    FROM (FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
        range(5) AS offsets(k)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words,
    length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols,
    len(l) - len(list_distinct(l)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= len(l) AND 10 * n_symbols <= n_words + 20
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 5 * length(regexp_replace(t, '[^\pL\pM]', '', 'g')) >= 2 * word_chars
        AND 2 * len(regexp_extract_all(t, '\p{{Lu}}')) <= word_chars AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(text, '') AS t, {_WORDS_SQL} AS w FROM documents
), shingles AS (
    SELECT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts)
    WINDOW five AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i = 1 OR count(*) OVER five = 5
), bags AS (
    SELECT doc_id, shingle, count(*) AS n, sum(count(*)) OVER (PARTITION BY doc_id) AS weight
    FROM shingles GROUP BY doc_id, shingle
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM bags a JOIN bags b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.weight, b.weight
    HAVING 9 * sum(least(a.n, b.n)) >= 4 * (a.weight + b.weight)
    UNION SELECT a.doc_id, b.doc_id FROM texts a JOIN texts b USING (t)
), reached(doc_id, other) AS (
    FROM links UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, min(other) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id
"""


def _lloyd_iteration_sql(number: int) -> str:
    """Build the CTEs for one k-means iteration: brute-force assignment, then centroid update."""
    return f"""
nearest{number} AS MATERIALIZED (
    SELECT vec_id, x, cluster, list_sum([(x[i] - c[i]) * (x[i] - c[i]) FOR i IN range(1, 65)]) AS d
    FROM points, centroids{number}
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY d, cluster) = 1),
centroids{number + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, c) AS c FROM centroids{number} LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY i) AS mean
        FROM (SELECT cluster, i, sum(x[i]) AS total, count(*) AS n
              FROM nearest{number}, range(1, 65) dimensions(i) GROUP BY ALL)
        GROUP BY cluster) USING (cluster))"""


EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id,
        [floor(64 * e::DOUBLE)::BIGINT FOR e IN embedding] AS x
    FROM embeddings WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64),
centroids0 AS (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id), x) - 1 AS cluster, x AS c
    FROM points QUALIFY cluster < 16),
{",".join(map(_lloyd_iteration_sql, range(4)))}
SELECT vec_id, cluster::INTEGER AS cluster, d::BIGINT AS distance,
    (sum(d) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(d) OVER ())::BIGINT AS inertia, sha256(array_to_string(c, ',')) AS centroid_sha256
FROM nearest3 JOIN centroids3 USING (cluster)"""
