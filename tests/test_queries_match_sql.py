"""Tests that every query with an exact result matches its reference SQL statement."""

import pytest

from radiotrace.queries import (
    activity,
    activity_sql,
    estimates,
    estimates_sql,
    files,
    files_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    movement,
    movement_sql,
    nodes,
    nodes_sql,
    reports,
    reports_sql,
    roster,
    roster_sql,
)
from radiotrace.session import settings
from tests.support import (
    assert_matches_sql,
    assert_scalable,
    every_step_scalable,
    run_checks_concurrently,
)

SQL_BY_QUERY = {
    activity.tracked_detections: activity_sql.TRACKED_DETECTIONS,
    activity.yesterday_status: activity_sql.YESTERDAY_STATUS,
    activity.daily_activity: activity_sql.DAILY_ACTIVITY,
    activity.hourly_daylight_activity: activity_sql.HOURLY_DAYLIGHT_ACTIVITY,
    activity.hourly_activity_by_station: activity_sql.HOURLY_ACTIVITY_BY_STATION,
    activity.twilight_calendar: activity_sql.TWILIGHT_CALENDAR,
    activity.mean_node_deviation: activity_sql.MEAN_NODE_DEVIATION,
    activity.activity_drop: activity_sql.ACTIVITY_DROP,
    activity.detection_calendar: activity_sql.DETECTION_CALENDAR,
    activity.tag_season_summary: activity_sql.TAG_SEASON_SUMMARY,
    activity.species_nest_rollup: activity_sql.SPECIES_NEST_ROLLUP,
    activity.activity_by_hour_of_day: activity_sql.ACTIVITY_BY_HOUR_OF_DAY,
    activity.species_persistence: activity_sql.SPECIES_PERSISTENCE,
    activity.stationary_days: activity_sql.STATIONARY_DAYS,
    activity.stationary_runs: activity_sql.STATIONARY_RUNS,
    activity.stationary_onset: activity_sql.STATIONARY_ONSET,
    activity.tag_search_list: activity_sql.TAG_SEARCH_LIST,
    activity.silence_causes: activity_sql.SILENCE_CAUSES,
    activity.stationary_limit_scores: activity_sql.STATIONARY_LIMIT_SCORES,
    estimates.signal_distance_model: estimates_sql.SIGNAL_DISTANCE_MODEL,
    files.read_raw_files: files_sql.RAW_FILE_ROWS,
    files.read_health_files: files_sql.HEALTH_FILE_ROWS,
    files.manifest_catalog: files_sql.MANIFEST_CATALOG,
    files.landed_file_inventory: files_sql.LANDED_FILE_INVENTORY,
    files.station_file_gaps: files_sql.STATION_FILE_GAPS,
    files.arrival_delay: files_sql.ARRIVAL_DELAY,
    ingest.sync_station_files: ingest_sql.SYNCED_FILES,
    ingest.ingest_node_health: ingest_sql.MERGED_HEALTH,
    ingest.sync_and_ingest: ingest_sql.DETECTIONS_FROM_NEW_FILES,
    ingest.ingest_detections: ingest_sql.MERGED_STORE,
    ingest.store_append_by_date: ingest_sql.STORE_GROWTH_BY_DATE,
    ingest.store_backfill: ingest_sql.BACKFILL_CHANGES,
    ingest.store_compaction: ingest_sql.COLLAPSED_PINGS,
    ingest.store_csv_export: ingest_sql.EXPORTED_DETECTIONS,
    ingest.clean_detections: ingest_sql.CLEAN_DETECTIONS,
    ingest.strongest_across_files: ingest_sql.STRONGEST_ACROSS_FILES,
    ingest.ingest_audit: ingest_sql.INGEST_AUDIT,
    ingest.unknown_tags: ingest_sql.UNKNOWN_TAGS,
    live.ingest_live_roster: ingest_sql.STORED_AND_WAITING,
    live.ingest_stream: ingest_sql.MERGED_STORE,
    live.file_ledger: live_sql.FILE_LEDGER,
    live.stream_file_routing: live_sql.ROUTED_FILES,
    live.stream_daily_activity: live_sql.ACTIVITY_OF_ALL_DAYS,
    live.stream_stationary_alerts: live_sql.STATIONARY_ALERTS,
    live.stream_last_seen: live_sql.LAST_SEEN_BOARD,
    live.stream_signal_map: live_sql.NEWEST_SIGNAL_MAP,
    live.stream_silence_alerts: live_sql.SILENCE_ALERTS,
    live.stream_node_status: live_sql.NODE_STATUS,
    movement.last_seen: movement_sql.LAST_SEEN,
    movement.last_observation: movement_sql.LAST_OBSERVATION,
    movement.last_signal_map: movement_sql.LAST_SIGNAL_MAP,
    movement.last_window_by_unit: movement_sql.LAST_WINDOW_BY_UNIT,
    movement.tag_position_track: movement_sql.TAG_POSITION_TRACK,
    movement.dispersal_from_release: movement_sql.DISPERSAL_FROM_RELEASE,
    movement.node_visits: movement_sql.NODE_VISITS,
    movement.node_transitions: movement_sql.NODE_TRANSITIONS,
    movement.area_use: movement_sql.AREA_USE,
    movement.tag_co_presence: movement_sql.TAG_CO_PRESENCE,
    movement.tag_groups: movement_sql.TAG_GROUPS,
    movement.tag_lookup: movement_sql.TAG_LOOK_UPS,
    movement.indexed_last_observation: movement_sql.LAST_OBSERVATION,
    movement.indexed_tag_lookup: movement_sql.TAG_LOOK_UPS,
    movement.night_roosts: movement_sql.NIGHT_ROOSTS,
    nodes.node_survey: nodes_sql.SURVEYED_PLACEMARKS,
    nodes.study_area_export: nodes_sql.STUDY_AREA_VERTICES,
    nodes.node_map_refresh: nodes_sql.NODE_MAP_CHANGES,
    nodes.node_map_bounds: nodes_sql.NODE_MAP_BOUNDS,
    nodes.node_fix_quality: nodes_sql.NODE_FIX_QUALITY,
    nodes.node_outages: nodes_sql.NODE_OUTAGES,
    nodes.node_coverage: nodes_sql.NODE_COVERAGE,
    nodes.node_networks: nodes_sql.NODE_NETWORKS,
    nodes.node_battery_outlook: nodes_sql.NODE_BATTERY_OUTLOOK,
    nodes.station_position_audit: nodes_sql.STATION_POSITION_AUDIT,
    reports.daily_report: reports_sql.DAILY_REPORT,
    reports.daily_overview: reports_sql.DAILY_OVERVIEW,
    reports.daily_report_refresh: reports_sql.RESTATED_DAYS,
    reports.ingest_then_report: reports_sql.STATUS_AFTER_INGEST,
    roster.active_tag_list: roster_sql.ACTIVE_TAG_LIST,
    roster.deployment_intervals: roster_sql.DEPLOYMENT_INTERVALS,
    roster.roster_validation: roster_sql.ROSTER_PROBLEMS,
    roster.pings_by_deployment: roster_sql.PINGS_BY_DEPLOYMENT,
    roster.misread_tags: roster_sql.MISREAD_TAGS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def season_outcomes(request, spark, season_dir):
    def check(query):
        result = query(spark, season_dir)
        assert_scalable(result)
        assert_matches_sql(result, SQL_BY_QUERY[query], season_dir)

    with every_step_scalable(spark):
        return run_checks_concurrently(request, check)


@pytest.fixture(scope="module")
def awkward_outcomes(request, spark, awkward_dir):
    def check(query):
        assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)

    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    with settings(spark, conf_overrides):
        return run_checks_concurrently(request, check)


@parametrize_queries
def test_matches_sql_on_season_data(season_outcomes, query):
    season_outcomes[query].result()


@parametrize_queries
def test_matches_sql_on_edge_cases_with_salting_and_non_default_time_zone(
    awkward_outcomes, query
):
    awkward_outcomes[query].result()
