"""Operators on the roster, which records each tag's deployments on birds and their time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.functions.clock import parse_local_timestamp
from radiotrace.functions.signal import n_nodes, n_pings
from radiotrace.scaling.intervals import (
    UNBOUNDED_END,
    flatten_intervals,
    join_spans,
    merge_intervals,
)
from radiotrace.scaling.joins import fits_broadcast
from radiotrace.scaling.sequences import with_row_number
from radiotrace.study import Study

TAG_DETAIL_COLUMNS = (
    "species",
    "nest_id",
    "deploy_date",
    "station_id",
    "est_fledge_date",
    "longitude",
    "latitude",
)

_SPAN_SIZING_COLUMNS = ("tag_id", "start", "stop", "roster_row", "deployed_at")


def filter_by_season(roster: DataFrame, season: int) -> DataFrame:
    """Keep entries deployed in the given year. Null tag IDs never match a ping and are dropped."""
    return roster.filter(
        f"tag_id IS NOT NULL AND deploy_date >= make_date({season:d}, 1, 1)"
        f" AND deploy_date <= make_date({season:d}, 12, 31)"
    )


def filter_active_entries(roster: DataFrame, season: int) -> DataFrame:
    """Keep the season's unrecovered entries. An unparseable ``recovered_on`` counts as recovered."""
    return filter_by_season(roster, season).filter("recovered_on IS NULL")


def get_active_tags(roster: DataFrame, season: int) -> DataFrame:
    """Return one row per active tag, with the details of its latest active entry."""
    latest_details = [
        F.expr(f"max_by({name}, roster_row) AS {name}") for name in TAG_DETAIL_COLUMNS
    ]
    return filter_active_entries(roster, season).groupBy("tag_id").agg(*latest_details)


def tag_list(roster: DataFrame, season: int) -> DataFrame:
    """Build the pick list: ``list_no`` and ``tag_id`` of every active entry, numbered by tag ID."""
    entries = filter_active_entries(roster, season).select("tag_id", "roster_row")
    return with_row_number(entries, ["tag_id", "roster_row"], "list_no").drop(
        "roster_row"
    )


def with_deployment_times(roster: DataFrame, zone: str) -> DataFrame:
    """Add ``season`` and the ``deployed_at`` and ``recovered_at`` timestamps (null if invalid)."""
    return roster.withColumns(
        {
            "season": F.year("deploy_date"),
            "deployed_at": parse_local_timestamp(
                F.expr("concat(deploy_date, ' ', deploy_time)"), zone
            ),
            "recovered_at": parse_local_timestamp(F.col("recovered_on"), zone),
        }
    )


def filter_deployed(
    detections: DataFrame, roster: DataFrame, study: Study
) -> DataFrame:
    """Keep detections strictly inside any of their tag's deployments in the season.

    Overlapping deployments do not duplicate rows.
    """
    return _join_deployment_spans(detections, roster, study, "inner").drop(
        "start", "stop"
    )


def flag_deployed(detections: DataFrame, roster: DataFrame, study: Study) -> DataFrame:
    """Add ``deployed``, which is true if ``filter_deployed`` would keep the detection."""
    return _join_deployment_spans(detections, roster, study, "left").selectExpr(
        *detections.columns, "start IS NOT NULL AS deployed"
    )


def build_deployment_spans(roster: DataFrame, study: Study) -> DataFrame:
    """Merge each tag's deployments into disjoint spans, the only roster data ingestion needs."""
    return merge_intervals(_get_season_intervals(roster, study), "tag_id")


def flag_deployed_by_spans(detections: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``deployed`` like ``flag_deployed``, from persisted ``build_deployment_spans`` output."""
    can_broadcast = fits_broadcast(spans, times=2)
    joined = join_spans(
        detections, spans, "tag_id", "ping_time", "left", small=can_broadcast
    )
    return joined.selectExpr(*detections.columns, "start IS NOT NULL AS deployed")


def attribute_pings_to_deployments(
    detections: DataFrame, roster: DataFrame, zone: str
) -> DataFrame:
    """Aggregate the pings within each roster entry's deployment, across all seasons.

    Where entries overlap, the later deployment takes priority, with ties going to the later row.
    """
    entries = with_deployment_times(roster, zone)
    intervals = _to_deployment_intervals(entries).withColumn(
        "claim", F.struct("deployed_at", "roster_row")
    )
    spans = flatten_intervals(intervals, "tag_id", "claim").selectExpr(
        "tag_id", "start", "stop", "claim.roster_row"
    )
    # Each entry has two endpoints, so it adds at most two spans.
    can_broadcast = fits_broadcast(intervals.select(*_SPAN_SIZING_COLUMNS), times=2)
    totals = (
        join_spans(
            detections, spans, "tag_id", "ping_time", "inner", small=can_broadcast
        )
        .select("ping_time", "roster_row", "node_id")
        .distinct()
        .groupBy("roster_row")
        .agg(
            n_pings(),
            n_nodes(),
            F.expr("min(ping_time) AS first_ping"),
            F.expr("max(ping_time) AS last_ping"),
        )
    )
    return (
        entries.select("roster_row", "tag_id", "season")
        .join(totals, "roster_row", "left")
        .fillna(0, ["n_pings", "n_nodes"])
    )


def validate_roster(roster: DataFrame, zone: str) -> DataFrame:
    """Find roster problems that could cause pings to be dropped or double-counted.

    Returns:
        One row of ``roster_row``, ``tag_id`` and ``problem`` per failed check.
    """
    entries = with_deployment_times(roster, zone)
    checks = {
        "bad_tag": r"NOT nvl(tag_id RLIKE r'\A[0-9A-F]{8}\z', false)",
        "bad_start": "deployed_at IS NULL",
        "bad_end": "recovered_on IS NOT NULL AND recovered_at IS NULL",
        "empty_interval": "recovered_at <= deployed_at",
    }
    checks_sql = ", ".join(
        f"if({condition}, '{problem}', NULL)" for problem, condition in checks.items()
    )
    row_problems = entries.selectExpr(
        "roster_row",
        "tag_id",
        f"explode(array_compact(array({checks_sql}))) AS problem",
    )
    overlaps = _find_overlapping_intervals(
        _to_deployment_intervals(entries)
    ).selectExpr("roster_row", "tag_id", "'overlap'")
    return row_problems.union(overlaps)


def _to_deployment_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to non-empty intervals that exclude the deployment and recovery instants."""
    return entries.selectExpr(
        "*",
        "unix_micros(deployed_at) + 1 AS start",
        f"nvl(unix_micros(recovered_at), {UNBOUNDED_END}) AS stop",
    ).filter("tag_id IS NOT NULL AND start < stop")


def _get_season_intervals(roster: DataFrame, study: Study) -> DataFrame:
    return _to_deployment_intervals(
        with_deployment_times(filter_by_season(roster, study.season), study.zone)
    )


def _join_deployment_spans(
    detections: DataFrame, roster: DataFrame, study: Study, how: str
) -> DataFrame:
    intervals = _get_season_intervals(roster, study)
    spans = merge_intervals(intervals, "tag_id")
    can_broadcast = fits_broadcast(intervals.select(*_SPAN_SIZING_COLUMNS))
    return join_spans(
        detections, spans, "tag_id", "ping_time", how, small=can_broadcast
    )


def _find_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Return intervals that overlap another of the same tag, without a pairwise self-join."""
    window = Window.partitionBy("tag_id").orderBy("start")
    max_prior_stop = F.max("latest_stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = (
        intervals.groupBy("tag_id", "start")
        .agg(F.expr("count(*) AS n_starting"), F.expr("max(stop) AS latest_stop"))
        .withColumns(
            {"reach": max_prior_stop, "next_start": F.lead("start").over(window)}
        )
    )
    return intervals.join(starts, ["tag_id", "start"]).filter(
        "n_starting > 1 OR reach > start OR stop > next_start"
    )
