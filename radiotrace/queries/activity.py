"""Queries for daily and hourly tag activity and for detecting stationary or silent tags."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from radiotrace.models.stationary import build_labelled_days
from radiotrace.operators import activity, daylight, stationarity
from radiotrace.operators.tracking import filter_before_report_day, exclude_report_day
from radiotrace.queries.inputs import read_active_tags, read_tracked
from radiotrace.schemas import DETECTION_COLUMNS
from radiotrace.sources.tables import read_table, read_tables
from radiotrace.study import Limits, Study

CANDIDATE_LIMITS = tuple(
    starmap(Limits, product((30, 60, 240), (1, 2, 3), (2.05, 3.05, 6.05)))
)


def tracked_detections(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return active tags' stored pings after their warm-up, with bird details and local time."""
    return read_tracked(spark, data_dir, study).select(
        *DETECTION_COLUMNS,
        "species",
        "nest_id",
        "deploy_date",
        "local_time",
        "local_date",
    )


def yesterday_status(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return yesterday's ping count and strongest node per active tag, including silent tags."""
    pings = read_tracked(spark, data_dir, study)
    tags = read_active_tags(spark, data_dir, study)
    return activity.get_yesterday_status(pings, tags, study).drop("sd_rssi")


def daily_activity(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate pings, nodes and RSSI spread per tag and day, excluding the partial report day."""
    pings = exclude_report_day(read_tracked(spark, data_dir, study), study)
    return activity.aggregate_daily_activity(pings, "species", "nest_id")


def hourly_daylight_activity(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate pings, nodes and RSSI spread per tag and daylight hour of recent complete days."""
    pings = daylight.filter_recent_daylight_pings(
        read_tracked(spark, data_dir, study), study
    )
    return activity.aggregate_hourly_activity(pings, "species", "nest_id")


def hourly_activity_by_station(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate the season's activity per tag and daylight hour, using its station's twilight."""
    pings = read_tracked(spark, data_dir, study, reuse=True)
    stations = read_table(spark, data_dir, "stations")
    return activity.aggregate_hourly_activity(
        daylight.filter_daylight_pings_by_station(pings, stations, study), "station_id"
    )


def twilight_calendar(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute civil dawn and dusk for every station on every date with tracked pings."""
    stations = read_table(spark, data_dir, "stations")
    return daylight.compute_station_twilight(
        stations, read_tracked(spark, data_dir, study)
    )


def mean_node_deviation(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Average each tag's per-node RSSI standard deviation by day and recent daylight hour."""
    return activity.compute_mean_node_deviation(
        read_tracked(spark, data_dir, study), study
    )


def activity_drop(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare each tag's daily activity to its previous week, avoiding cross-species thresholds."""
    pings = filter_before_report_day(read_tracked(spark, data_dir, study), study)
    return activity.compare_to_baseline(activity.aggregate_daily_activity(pings))


def detection_calendar(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return one row per tag and day since its release, including days without detections."""
    pings = read_tracked(spark, data_dir, study)
    tags = read_active_tags(spark, data_dir, study)
    return activity.build_detection_calendar(pings, tags, study)


def tag_season_summary(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize how long, how often and where each active tag was detected."""
    pings = read_tracked(spark, data_dir, study)
    tags = read_active_tags(spark, data_dir, study)
    return activity.summarize_season(pings, tags)


def species_nest_rollup(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Roll up daily tag, ping and node counts by nest, by species and for the whole study."""
    pings = exclude_report_day(read_tracked(spark, data_dir, study), study)
    return activity.rollup_by_nest_and_species(pings)


def activity_by_hour_of_day(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate activity by species and hour of day, to distinguish rest from a stationary tag."""
    return activity.compute_hourly_distribution(
        read_tracked(spark, data_dir, study), study.zone
    )


def species_persistence(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute the fraction of tags still detected, by species and days since release."""
    return activity.compute_persistence_curves(
        read_tracked(spark, data_dir, study), study
    )


def stationary_days(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return daily activity, flagging days within the ``study.low_day`` thresholds."""
    return stationarity.flag_stationary(
        daily_activity(spark, data_dir, study), study.low_day
    )


def stationary_runs(
    spark: SparkSession, data_dir: str, study: Study = Study(), min_hours: int = 3
) -> DataFrame:
    """Find runs of at least ``min_hours`` recent daylight hours within ``study.low_hour``."""
    hourly = hourly_daylight_activity(spark, data_dir, study)
    return stationarity.find_low_hour_runs(hourly, study.low_hour, min_hours)


def stationary_onset(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find the date each tag became permanently stationary, and its nearest node."""
    return stationarity.find_stationary_onset(
        read_tracked(spark, data_dir, study), study
    )


def tag_search_list(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """List tags that were silent or stationary yesterday, with a search location for field crews."""
    pings = read_tracked(spark, data_dir, study)
    tags = read_active_tags(spark, data_dir, study)
    return stationarity.build_search_list(
        pings, tags, read_table(spark, data_dir, "node_map"), study
    )


def silence_causes(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Classify whether each tag that was silent yesterday is gone or its nodes were inactive."""
    node_activity_tables = read_tables(
        spark, data_dir, "detection_store", "node_health"
    )
    return stationarity.classify_silence_causes(
        read_tracked(spark, data_dir, study), *node_activity_tables, study
    )


def stationary_limit_scores(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    candidates: Sequence[Limits] = CANDIDATE_LIMITS,
) -> DataFrame:
    """Score candidate low-activity thresholds against field-check labels, for threshold tuning."""
    detections, field_checks = read_tables(
        spark, data_dir, "detection_store", "field_checks"
    )
    return stationarity.evaluate_limits(
        build_labelled_days(detections, field_checks, study.zone), candidates
    )
