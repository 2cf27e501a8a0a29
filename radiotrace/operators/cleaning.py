"""Validation and deduplication of raw station rows, with reporting on rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.signal import strongest_reading
from radiotrace.operators.roster import flag_deployed, filter_by_season, filter_deployed
from radiotrace.scaling.joins import fits_broadcast, join_lookup
from radiotrace.scaling.partitions import compute_num_tasks
from radiotrace.schemas import DETECTION_COLUMNS
from radiotrace.study import Study

REJECTION_REASONS = (
    "unknown_tag",
    "incomplete",
    "repeated",
    "unvalidated",
    "weaker",
    "outside",
)

# ping_time comes first as the most selective key, which shortens comparisons when Spark sorts.
_DEDUP_KEYS = ("ping_time", "tag_id", "node_id")


def filter_valid_readings(raw: DataFrame) -> DataFrame:
    """Keep the raw rows that passed receiver validation and have a non-null node and ``rssi``.

    Apply this before selecting the strongest reading, or a strong misread could replace a valid one.
    """
    valid_rows = raw.filter(
        "validated = 1 AND node_id IS NOT NULL AND tag_rssi IS NOT NULL"
    )
    return valid_rows.withColumnRenamed("tag_rssi", "rssi")


def filter_season_tags(raw: DataFrame, roster: DataFrame, season: int) -> DataFrame:
    """Keep the rows of tags deployed in the season, including recovered tags."""
    return _join_season_tags(raw, roster, season, "left_semi")


def deduplicate_within_files(
    readings: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Keep the strongest reading per ping, node and file, as several radios can log the same ping.

    Deduplication removes few rows, so readings are repartitioned into tasks of bounded size before
    the sort. Each tag's readings for an hour are colocated, so the shuffle and output compress well.

    Args:
        n_rows: An upper bound on the number of readings. Defaults to ``readings.count()``.
    """
    n_tasks = compute_num_tasks(
        readings.sparkSession, readings.count() if n_rows is None else n_rows
    )
    return (
        readings.withColumn("hour", F.expr("unix_seconds(ping_time) div 3600"))
        .repartition(n_tasks, "tag_id", "hour", "file_name")
        .groupBy("tag_id", "ping_time", "node_id", "file_name", "hour")
        .agg(*strongest_reading())
        .select("file_name", *DETECTION_COLUMNS)
    )


def deduplicate_across_files(
    readings: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Keep the strongest reading per timestamped ping and node, with its source file count."""
    return (
        deduplicate_within_files(readings.filter("ping_time IS NOT NULL"), n_rows)
        .groupBy(*_DEDUP_KEYS)
        .agg(*strongest_reading(), F.expr("count(*) AS n_files"))
        .select(*DETECTION_COLUMNS, "n_files")
    )


def prepare_detections(raw: DataFrame, roster: DataFrame, study: Study) -> DataFrame:
    """Return the clean detections made during a deployment. Duplicates across files are retained.

    The deployment filter cannot change which reading of a ping is strongest, so it runs first to
    reduce the number of rows shuffled.
    """
    deployed = filter_deployed(filter_valid_readings(raw), roster, study)
    return deduplicate_within_files(deployed, raw.count()).drop("file_name")


def deduplicate_detections(detections: DataFrame) -> DataFrame:
    """Keep the strongest detection per ping and node, adding ``n_removed`` and ``rssi_spread``."""
    return (
        detections.groupBy(*_DEDUP_KEYS)
        .agg(
            *strongest_reading(),
            F.expr("count(*) - 1 AS n_removed"),
            F.expr("max(rssi) - min(rssi) AS rssi_spread"),
        )
        .select(*DETECTION_COLUMNS, "n_removed", "rssi_spread")
    )


def get_rejected_rows(raw: DataFrame, roster: DataFrame, study: Study) -> DataFrame:
    """Return the raw rows that ingestion rejects, each with the first ``reason`` that applies.

    Identical rows in a file with the same reason are returned once and counted in ``n_copies``.
    """
    raw_cols = (
        "ping_time",
        "radio_id",
        "tag_id",
        "tag_rssi",
        "node_id",
        "validated",
        "file_name",
    )
    distinct_rows = raw.groupBy(*raw_cols).agg(F.expr("count(*) AS n"))
    with_known_flag = _join_season_tags(distinct_rows, roster, study.season, "left")
    flagged = flag_deployed(with_known_flag, roster, study)
    # Only distinct valid readings of the same ping, node and file are ranked against each other;
    # every other row gets its own window partition.
    rank = """row_number() OVER (
        PARTITION BY ping_time, tag_id, node_id, file_name,
            if(flaw IS NULL AND validated = 1, NULL, struct(radio_id, tag_rssi, validated))
        ORDER BY tag_rssi DESC, radio_id NULLS LAST)"""
    return (
        flagged.selectExpr(
            "*",
            "CASE WHEN known IS NULL THEN 'unknown_tag'"
            " WHEN node_id IS NULL OR tag_rssi IS NULL THEN 'incomplete' END AS flaw",
        )
        .selectExpr(
            "*",
            "CASE WHEN NOT validated <=> 1 THEN 'unvalidated'"
            f" WHEN {rank} > 1 THEN 'weaker' WHEN NOT deployed THEN 'outside' END AS fate",
        )
        .selectExpr(
            *raw_cols,
            "stack(2, nvl(flaw, fate), if(flaw IS NULL, 1L, n),"
            " 'repeated', if(flaw IS NULL, n - 1, 0L)) AS (reason, n_copies)",
        )
        .filter("reason IS NOT NULL AND n_copies > 0")
    )


def reconcile_row_counts(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count each file's total rows, rejected rows by reason, and kept rows."""
    count_cols = [f"n_{reason}" for reason in REJECTION_REASONS]
    rejection_counts = rejected.groupBy("file_name").agg(
        *(
            F.expr(f"sum(if(reason = '{r}', n_copies, 0)) AS n_{r}")
            for r in REJECTION_REASONS
        )
    )
    return (
        raw.groupBy("file_name")
        .agg(F.expr("count(*) AS n_rows"))
        .join(rejection_counts, "file_name", "left")
        .fillna(0, count_cols)
        .selectExpr("*", f"n_rows - {' - '.join(count_cols)} AS n_kept")
    )


def find_unknown_tags(raw: DataFrame, roster: DataFrame, season: int) -> DataFrame:
    """Find validated tags missing from the season's roster, with their latest season, if any."""
    detection_stats = (
        raw.filter("validated = 1 AND tag_id IS NOT NULL")
        .groupBy("tag_id", "node_id", "station_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(ping_time) AS first_ping"),
            F.expr("max(ping_time) AS last_ping"),
        )
    )
    last_seasons = roster.groupBy("tag_id").agg(
        F.expr("year(max(deploy_date)) AS last_season")
    )
    return (
        detection_stats.join(
            filter_by_season(roster, season).select("tag_id").distinct(),
            "tag_id",
            "left_anti",
        )
        .groupBy("tag_id")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("count(DISTINCT node_id) AS n_nodes"),
            F.expr("count(DISTINCT station_id) AS n_stations"),
            F.expr("min(first_ping) AS first_ping"),
            F.expr("max(last_ping) AS last_ping"),
        )
        .join(last_seasons, "tag_id", "left")
    )


def _join_season_tags(
    df: DataFrame, roster: DataFrame, season: int, how: str
) -> DataFrame:
    tags = filter_by_season(roster, season).selectExpr("tag_id", "true AS known")
    return join_lookup(
        df,
        tags.distinct(),
        ["tag_id"],
        how,
        spread_by="ping_time",
        small=fits_broadcast(tags),
    )
