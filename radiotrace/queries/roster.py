"""Queries on the tag roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiotrace.operators import roster
from radiotrace.operators.cleaning import filter_valid_readings
from radiotrace.operators.misreads import match_misread_tags
from radiotrace.sources.tables import read_table, read_tables
from radiotrace.study import Study


def active_tag_list(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return a numbered list of the tags deployed this season and not yet recovered."""
    return roster.tag_list(read_table(spark, data_dir, "tag_roster"), study.season)


def deployment_intervals(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return dated roster entries with their local deployment and recovery times as timestamps."""
    dated_roster_df = read_table(spark, data_dir, "tag_roster").filter(
        "deploy_date IS NOT NULL"
    )
    return roster.with_deployment_times(dated_roster_df, study.zone).select(
        "roster_row", "season", "tag_id", "nest_id", "deployed_at", "recovered_at"
    )


def roster_validation(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return roster entries with an invalid ID or time, or an empty or overlapping interval."""
    return roster.validate_roster(read_table(spark, data_dir, "tag_roster"), study.zone)


def pings_by_deployment(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize valid raw pings by the deployment active at ping time, across all seasons."""
    raw_df, roster_df = read_tables(spark, data_dir, "raw_detections", "tag_roster")
    return roster.attribute_pings_to_deployments(
        filter_valid_readings(raw_df), roster_df, study.zone
    )


def misread_tags(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Fuzzy-match detected IDs to the roster and classify each as a roster typo or a misread."""
    return match_misread_tags(
        *read_tables(spark, data_dir, "raw_detections", "tag_roster"), study.season
    )
