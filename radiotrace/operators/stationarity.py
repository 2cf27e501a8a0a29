"""Detect tags that stopped moving because they were shed or the bird died."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.functions.signal import is_low_activity, low_activity_sql
from radiotrace.operators.activity import aggregate_daily_activity_with_closest
from radiotrace.operators.tracking import filter_before_report_day
from radiotrace.scaling.sequences import group_by_run
from radiotrace.study import Limits, Study


def flag_stationary(daily_activity: DataFrame, limits: Limits) -> DataFrame:
    """Add ``stationary``, which is true for low-activity rows."""
    return daily_activity.withColumn("stationary", is_low_activity(limits))


def find_low_hour_runs(
    hourly_activity: DataFrame, limits: Limits, min_hours: int = 3
) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive low-activity hours.

    One or two such hours may just be a resting bird. An hour without pings ends a run.
    """
    hour_index = F.expr("unix_date(date(local_hour)) * 24 + hour(local_hour)")
    return (
        group_by_run(
            hourly_activity.filter(is_low_activity(limits)), "tag_id", hour_index
        )
        .agg(
            F.expr("min(local_hour) AS first_hour"),
            F.expr("max(local_hour) AS last_hour"),
            F.expr("int(count(*)) AS n_hours"),
            F.expr("sum(n_pings) AS n_pings"),
        )
        .filter(F.col("n_hours") >= min_hours)
        .drop("run_no")
    )


def find_low_day_runs(
    daily_activity: DataFrame, limits: Limits, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive low-activity days. A day without pings ends a run."""
    return find_consecutive_day_runs(
        daily_activity.filter(is_low_activity(limits))
    ).filter(F.col("n_days") >= min_days)


def find_consecutive_day_runs(tag_days: DataFrame) -> DataFrame:
    """Return ``first_date``, ``last_date`` and ``n_days`` for each tag's runs of consecutive dates."""
    return (
        group_by_run(tag_days, "tag_id", F.unix_date("local_date"))
        .agg(
            F.expr("min(local_date) AS first_date"),
            F.expr("max(local_date) AS last_date"),
            F.expr("int(count(*)) AS n_days"),
        )
        .drop("run_no")
    )


def find_stationary_onset(pings: DataFrame, study: Study) -> DataFrame:
    """Return the onset date and nearest node for each tag whose last day had low activity."""
    last_moving_date = F.max(
        F.when(~is_low_activity(study.low_day), F.col("local_date"))
    )
    return (
        aggregate_daily_activity_with_closest(filter_before_report_day(pings, study))
        .withColumn(
            "last_moving_date", last_moving_date.over(Window.partitionBy("tag_id"))
        )
        .filter("last_moving_date IS NULL OR local_date > last_moving_date")
        .groupBy("tag_id", "last_moving_date")
        .agg(
            F.expr("min(local_date) AS onset_date"),
            F.expr("count(*) AS n_low_days"),
            F.expr("min(closest).node_id AS nearest_node"),
        )
    )


def build_search_list(
    pings: DataFrame, tags: DataFrame, node_map: DataFrame, study: Study
) -> DataFrame:
    """List the tags to search for today, each with a reason and the node to start from.

    Tags deployed yesterday or later are excluded because they do not have a full day of data yet.
    """
    yesterday = f"DATE '{study.yesterday}'"
    last_days = (
        flag_stationary(
            aggregate_daily_activity_with_closest(
                filter_before_report_day(pings, study)
            ),
            study.low_day,
        )
        .groupBy("tag_id")
        .agg(F.expr("max(struct(local_date, stationary, closest.node_id)) AS last"))
    )
    return (
        tags.filter(f"deploy_date < {yesterday}")
        .join(last_days, "tag_id", "left")
        .selectExpr(
            "tag_id",
            "species",
            f"CASE WHEN last IS NULL THEN 'never_heard' WHEN last.local_date < {yesterday}"
            " THEN 'silent' WHEN last.stationary THEN 'stationary' END AS reason",
            "last.local_date AS last_date",
            "last.node_id",
        )
        .filter("reason IS NOT NULL")
        .join(node_map, "node_id", "left")
        .select("tag_id", "species", "reason", "last_date", "node_id", "lon", "lat")
    )


def classify_silence_causes(
    pings: DataFrame, store: DataFrame, health: DataFrame, study: Study
) -> DataFrame:
    """Classify each tag not detected yesterday by whether the nodes from its last day were online.

    A node counts as online if it detected any tag or sent a health report yesterday. If none did,
    the ``cause`` may be a receiver outage, so the receivers should be checked before anyone
    searches for the bird.
    """
    liveness_sources = (store, health.withColumnRenamed("report_time", "ping_time"))
    detecting_nodes, reporting_nodes = (
        filter_before_report_day(df, study, since=study.yesterday).select("node_id")
        for df in liveness_sources
    )
    online_nodes = detecting_nodes.union(reporting_nodes).withColumn(
        "listening", F.lit(True)
    )
    return (
        filter_before_report_day(pings, study)
        .groupBy("tag_id", "node_id")
        .agg(F.expr("max(local_date) AS heard_on"))
        .selectExpr("*", "max(heard_on) OVER (PARTITION BY tag_id) AS last_date")
        .filter(f"heard_on = last_date AND last_date < DATE '{study.yesterday}'")
        .join(online_nodes.distinct(), "node_id", "left")
        .groupBy("tag_id", "last_date")
        .agg(F.expr("count(*) AS n_nodes"), F.expr("count(listening) AS n_listening"))
        .selectExpr(
            "*",
            "CASE n_listening WHEN 0 THEN 'nodes_quiet' WHEN n_nodes THEN 'tag_gone'"
            " ELSE 'unclear' END AS cause",
        )
    )


def evaluate_limits(
    labelled_days: DataFrame, candidates: Sequence[Limits]
) -> DataFrame:
    """Compute precision, recall and F1 against ``label`` for each candidate set of limits.

    All candidates are evaluated in one pass, as the columns of a single aggregation. The result is
    empty if no day is labelled.
    """
    outcome_exprs = [
        f"struct({limits.max_pings:d} AS max_pings, {limits.max_nodes:d} AS max_nodes,"
        f" double('{limits.sd_below}') AS sd_below,"
        f" count_if({low_activity_sql(limits)}) AS n_flagged,"
        f" count_if(label AND {low_activity_sql(limits)}) AS n_found)"
        for limits in candidates
    ]
    return (
        labelled_days.filter("label IS NOT NULL")
        .selectExpr(
            f"if(count(*) > 0, array({', '.join(outcome_exprs)}), NULL) AS outcomes",
            "count_if(label) AS n_stationary",
        )
        .selectExpr("inline(outcomes)", "n_stationary")
        .selectExpr(
            "*",
            "try_divide(n_found, n_flagged) AS precision",
            "try_divide(n_found, n_stationary) AS recall",
            "try_divide(2 * n_found, n_flagged + n_stationary) AS f1",
        )
    )
