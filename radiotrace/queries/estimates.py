"""Approximate and model-based queries, tested against error bounds instead of reference SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from radiotrace.models import behaviour, ranging
from radiotrace.models.day_types import cluster_days
from radiotrace.models.geometric_median import compute_geometric_medians
from radiotrace.operators import sketches
from radiotrace.operators.activity import aggregate_daily_activity
from radiotrace.operators.positions import (
    filter_valid_gps_fixes,
    filter_reports_by_month,
)
from radiotrace.operators.tracking import filter_before_report_day
from radiotrace.plans.learning import train_and_score
from radiotrace.queries.inputs import read_tracked
from radiotrace.session import new_scratch_dir
from radiotrace.sources.tables import read_table, read_tables
from radiotrace.sources.versions import publish
from radiotrace.study import Study


def approx_node_positions(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Estimate each receiver's median position in a single pass, regardless of report count."""
    health = read_table(spark, data_dir, "node_health")
    return sketches.estimate_node_positions(
        filter_reports_by_month(health, study.survey_months)
    )


def approx_rssi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate RSSI quantiles per receiver, for comparing nodes."""
    return sketches.estimate_signal_quantiles(
        read_table(spark, data_dir, "detection_store")
    )


def approx_distinct_tags(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct tags per station by day and season."""
    daily_sketches = sketches.build_daily_tag_sketches(
        read_table(spark, data_dir, "raw_detections")
    )
    published_sketches = publish(
        daily_sketches, f"{folder or new_scratch_dir(spark)}/tag_sketches"
    )
    return sketches.estimate_distinct_tags(published_sketches)


def approx_heavy_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tags that each account for at least 0.5% of the raw rows."""
    return sketches.find_heavy_hitter_tags(
        read_table(spark, data_dir, "raw_detections")
    )


def node_geometric_median(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Estimate each receiver's position as the geometric median of its GPS fixes."""
    health = read_table(spark, data_dir, "node_health")
    return compute_geometric_medians(
        filter_valid_gps_fixes(filter_reports_by_month(health, study.survey_months))
    )


def signal_distance_model(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Fit a path-loss model per station, using pings from birds still at their release points."""
    inputs = read_tables(spark, data_dir, "detection_store", "tag_roster", "node_map")
    return ranging.fit_path_loss(*inputs, study)


def tag_multilateration(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "1 hours",
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Estimate each tag's position in its final window, with a search radius and a lost flag."""
    inputs = read_tables(spark, data_dir, "detection_store", "tag_roster", "node_map")
    return ranging.estimate_last_positions(*inputs, study, window, tags)


def stationary_classifier(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    held_out_days: int = 6,
    folder: str | None = None,
) -> DataFrame:
    """Train a stationary-tag classifier on earlier field checks and score the held-out days."""
    detections, field_checks = read_tables(
        spark, data_dir, "detection_store", "field_checks"
    )
    model_folder = f"{folder or new_scratch_dir(spark)}/stationary_classifier"
    return train_and_score(
        detections, field_checks, study.days_back(held_out_days), model_folder, study
    )


def activity_clusters(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Cluster tag-days into three activity types, to help choose low-activity thresholds."""
    pings = filter_before_report_day(read_tracked(spark, data_dir, study), study)
    return cluster_days(aggregate_daily_activity(pings))


def behaviour_states(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Decode each tag's moving, resting and stationary episodes, to time a death to the hour."""
    series = behaviour.build_hourly_series(read_tracked(spark, data_dir, study))
    return behaviour.decode_behaviour_episodes(
        series, behaviour.fit_behaviour_model(series), study.zone
    )
