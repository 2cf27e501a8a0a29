"""Daily, hourly and seasonal activity metrics for each tag.

Pings are aggregated first, so a window partitioned by tag or species has one row per day or hour.
Partition size is therefore bounded by the date range, regardless of ping volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.functions.clock import round_local_time, seconds_between, time_bucket
from radiotrace.functions.signal import (
    activity_aggregates,
    strongest_ping,
    n_nodes,
    n_pings,
)
from radiotrace.operators.daylight import filter_recent_daylight_pings
from radiotrace.operators.tracking import filter_before_report_day, exclude_report_day
from radiotrace.study import Study

NO_NODE = "NA"

_NO_ACTIVITY_DEFAULTS = {"n_pings": 0, "n_nodes": 0, "closest_node": NO_NODE}


def aggregate_daily_activity(pings: DataFrame, *tag_cols: str) -> DataFrame:
    """Aggregate ping count, node count and RSSI spread by ``tag_cols``, tag and local date."""
    return pings.groupBy(*tag_cols, "tag_id", "local_date").agg(*activity_aggregates())


def aggregate_hourly_activity(daylight_pings: DataFrame, *tag_cols: str) -> DataFrame:
    """Aggregate ping count, node count and RSSI spread by ``tag_cols``, tag and ``local_hour``."""
    return daylight_pings.groupBy(*tag_cols, "tag_id", "local_hour").agg(
        *activity_aggregates()
    )


def aggregate_daily_activity_with_closest(pings: DataFrame) -> DataFrame:
    """Like ``aggregate_daily_activity``, with the day's strongest detection as ``closest``."""
    return pings.groupBy("tag_id", "local_date").agg(
        *activity_aggregates(), strongest_ping().alias("closest")
    )


def get_yesterday_status(pings: DataFrame, tags: DataFrame, study: Study) -> DataFrame:
    """Return yesterday's activity and closest node for all active ``tags``, detected or not."""
    activity = (
        filter_before_report_day(pings, study, since=study.yesterday)
        .groupBy("tag_id")
        .agg(
            *activity_aggregates(),
            strongest_ping()["node_id"].alias("closest_node"),
            F.expr("max(rssi) AS closest_node_rssi"),
        )
    )
    return (
        tags.join(activity, "tag_id", "left")
        .select("species", "tag_id", "nest_id", *activity.columns[1:])
        .fillna(_NO_ACTIVITY_DEFAULTS)
    )


def compute_mean_node_deviation(pings: DataFrame, study: Study) -> DataFrame:
    """Average each tag's per-node RSSI standard deviation by day and by recent daylight hour.

    Unlike the pooled standard deviation, this stays small for a stationary tag that is detected by
    both a near and a far node.
    """
    reading_cols = ("tag_id", "node_id", "rssi")
    daily_readings = exclude_report_day(pings, study).selectExpr(
        "'day' AS period",
        "CAST(local_date AS timestamp_ntz) AS period_start",
        *reading_cols,
    )
    hourly_readings = filter_recent_daylight_pings(pings, study).selectExpr(
        "'hour'", "local_hour", *reading_cols
    )
    return (
        daily_readings.union(hourly_readings)
        .groupBy("period", "tag_id", "period_start", "node_id")
        .agg(F.expr("stddev_samp(rssi) AS sd"))
        .groupBy("period", "tag_id", "period_start")
        .agg(F.expr("count(sd) AS n_nodes_used"), F.expr("avg(sd) AS mean_node_sd"))
    )


def compare_to_baseline(
    daily_activity: DataFrame, baseline_days: int = 7, min_baseline_days: int = 3
) -> DataFrame:
    """Compute daily ping and node counts as ratios to the tag's median over the preceding days."""
    baseline_window = (
        Window.partitionBy("tag_id")
        .orderBy(F.unix_date("local_date"))
        .rangeBetween(-baseline_days, -1)
    )

    def build_ratio_expr(metric: str) -> str:
        median_terms = [f"{metric}[int((n_baseline_days - {i}) div 2)]" for i in (1, 0)]
        return (
            f"CASE WHEN n_baseline_days >= {max(min_baseline_days, 1)}"
            f" THEN n_{metric} / (({' + '.join(median_terms)}) / 2) END AS {metric}_ratio"
        )

    return (
        daily_activity.withColumns(
            {
                m: F.sort_array(F.collect_list(f"n_{m}").over(baseline_window))
                for m in ("pings", "nodes")
            }
        )
        .withColumn("n_baseline_days", F.size("pings"))
        .selectExpr(
            "tag_id",
            "local_date",
            "n_pings",
            "n_nodes",
            "n_baseline_days",
            build_ratio_expr("pings"),
            build_ratio_expr("nodes"),
        )
    )


def build_detection_calendar(
    pings: DataFrame, tags: DataFrame, study: Study
) -> DataFrame:
    """Build one row per tag and day from release to yesterday, with days since last detection."""
    yesterday = f"DATE '{study.yesterday}'"
    calendar = tags.filter(f"deploy_date <= {yesterday}").selectExpr(
        "tag_id",
        f"explode(sequence(deploy_date, {yesterday})) AS local_date",
        "true AS released",
    )
    running_window = Window.partitionBy("tag_id").orderBy("local_date")
    last_detection_date = F.expr("max(if(n_pings > 0, local_date, NULL))").over(
        running_window
    )
    return (
        calendar.join(
            aggregate_daily_activity_with_closest(
                filter_before_report_day(pings, study)
            ),
            ["tag_id", "local_date"],
            "full",
        )
        .withColumn("days_silent", F.datediff("local_date", last_detection_date))
        .filter("released")
        .selectExpr(
            "tag_id",
            "local_date",
            "n_pings",
            "n_nodes",
            "closest.node_id AS closest_node",
            "days_silent",
        )
        .fillna(_NO_ACTIVITY_DEFAULTS)
    )


def summarize_season(pings: DataFrame, tags: DataFrame) -> DataFrame:
    """Summarize each active tag: first and last ping, counts, main node and longest gap."""
    node_stats = (
        pings.groupBy("tag_id", "node_id")
        .count()
        .groupBy("tag_id")
        .agg(
            F.expr("sum(count) AS n_pings"),
            F.expr("count(*) AS n_nodes"),
            F.expr("min(struct(-count, node_id)).node_id AS main_node"),
        )
    )
    # Gaps are measured within each minute, then between minutes, then between days.
    segments = pings.selectExpr(
        "tag_id",
        "local_date",
        "ping_time AS first_ping",
        "ping_time AS last_ping",
        "double(NULL) AS longest_gap_s",
    ).distinct()
    segments = segments.withColumn(
        "minute", time_bucket("first_ping", timedelta(minutes=1))
    )
    minute_segments = _merge_ping_segments(segments, ["tag_id", "local_date", "minute"])
    day_segments = _merge_ping_segments(minute_segments, ["tag_id", "local_date"])
    time_stats = _merge_ping_segments(
        day_segments, ["tag_id"], F.expr("count(*) AS n_days")
    )
    return (
        tags.join(node_stats.join(time_stats, "tag_id"), "tag_id", "left")
        .fillna(0, ["n_pings", "n_nodes", "n_days"])
        .select(
            "tag_id",
            "species",
            "nest_id",
            "first_ping",
            "last_ping",
            "n_pings",
            "n_nodes",
            "n_days",
            "main_node",
            "longest_gap_s",
        )
    )


def rollup_by_nest_and_species(pings: DataFrame) -> DataFrame:
    """Count tags, pings and nodes per date at the nest, species and study grains.

    Each tag has one nest and is counted at one node only, so tag counts are additive across grains.
    """
    grain = "element_at(map(0, 'nest', 1, 'species', 3, 'all'), int(grouping_id())) AS grain"
    keys = ["local_date", "species", "nest_id"]
    node_rank = F.row_number().over(
        Window.partitionBy("tag_id", "local_date").orderBy("node_id")
    )
    return (
        pings.groupBy(*keys, "tag_id", "node_id")
        .agg(n_pings())
        .withColumn("node_no", node_rank)
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.expr(grain),
            F.expr("count_if(node_no = 1) AS n_tags"),
            F.expr("sum(n_pings) AS n_pings"),
            n_nodes(),
        )
        .select("grain", *keys, "n_tags", "n_pings", "n_nodes")
    )


def compute_hourly_distribution(pings: DataFrame, zone: str) -> DataFrame:
    """Compute the distribution of each species' pings by hour of day."""
    hour_of_day = F.hour(round_local_time("ping_time", zone, "1 hour")).alias(
        "hour_of_day"
    )
    return (
        pings.groupBy("species", hour_of_day)
        .agg(
            n_pings(),
            F.expr("count(DISTINCT tag_id) AS n_tags"),
            F.expr("avg(rssi) AS mean_rssi"),
        )
        .selectExpr("*", "n_pings / sum(n_pings) OVER (PARTITION BY species) AS share")
    )


def compute_persistence_curves(
    pings: DataFrame, study: Study, lost_after_days: int = 3
) -> DataFrame:
    """Compute Kaplan-Meier curves per species: share of tags still detected by days since release.

    A tag detected within the last ``lost_after_days`` full days is right-censored, not lost.
    """
    survival_window = Window.partitionBy("species").orderBy("days_out")
    at_risk_window = Window.partitionBy("species").orderBy(F.desc("days_out"))
    return (
        filter_before_report_day(pings, study)
        .groupBy("tag_id", "species", "deploy_date")
        .agg(F.expr("max(local_date) AS last_date"))
        .filter("last_date >= deploy_date")
        .groupBy("species", F.expr("datediff(last_date, deploy_date) AS days_out"))
        .agg(
            F.expr("count(*) AS n_tags"),
            F.expr(
                f"count_if(last_date < DATE '{study.days_back(lost_after_days)}') AS n_lost"
            ),
        )
        .withColumn("n_at_risk", F.sum("n_tags").over(at_risk_window))
        .withColumn("share_kept", F.expr("1 - n_lost / n_at_risk"))
        .withColumn("share_remaining", F.product("share_kept").over(survival_window))
        .select("species", "days_out", "n_at_risk", "n_lost", "share_remaining")
    )


def _merge_ping_segments(
    segments: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge disjoint ping segments by ``keys``, keeping the longest gap within or between them."""
    previous_end = F.lag("last_ping").over(
        Window.partitionBy(*keys).orderBy("first_ping")
    )
    return (
        segments.withColumn("gap_s", seconds_between(previous_end, "first_ping"))
        .groupBy(*keys)
        .agg(
            F.expr("min(first_ping) AS first_ping"),
            F.expr("max(last_ping) AS last_ping"),
            F.expr("max(greatest(longest_gap_s, gap_s)) AS longest_gap_s"),
            *extra_aggs,
        )
    )
