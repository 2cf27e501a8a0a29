"""Tag movement queries: latest detections, position tracks, home ranges and co-presence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from radiotrace.operators import company, movement, sightings
from radiotrace.operators.daylight import filter_night_pings_by_station
from radiotrace.operators.positions import validate_station_positions
from radiotrace.plans import look_ups
from radiotrace.queries.inputs import open_store, read_active_tags, read_tracked
from radiotrace.schemas import DETECTION_COLUMNS
from radiotrace.session import new_scratch_dir
from radiotrace.sources.tables import read_table, read_tables
from radiotrace.sources.versions import publish
from radiotrace.study import Study


def last_seen(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Return the time, nodes and signal strengths of each active tag's latest ping."""
    pings = read_tracked(spark, data_dir, study, tags=tags)
    return sightings.get_latest_pings(pings).select(*DETECTION_COLUMNS, "local_time")


def last_observation(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "1 hours",
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Return the detections in each tag's final window."""
    pings = read_tracked(spark, data_dir, study, tags=tags)
    final_pings = sightings.get_final_window_pings(pings, study.zone, window)
    return final_pings.select(*DETECTION_COLUMNS, "nest_id", "time_round")


def last_signal_map(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "6 hours",
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Build each tag's signal map: the maximum RSSI per mapped node in its final window."""
    final_pings = last_observation(spark, data_dir, study, window, tags)
    return sightings.signal_map(final_pings, read_table(spark, data_dir, "node_map"))


def last_window_by_unit(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize each tag's final window for window sizes from one minute to two days."""
    return sightings.compare_final_windows(
        read_tracked(spark, data_dir, study), study.zone
    )


def tag_position_track(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Estimate each tag's position every four minutes as a signal-weighted centroid of nodes."""
    node_map = read_table(spark, data_dir, "node_map")
    return movement.compute_position_track(
        read_tracked(spark, data_dir, study), node_map
    )


def dispersal_from_release(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compute each bird's detection distance from its release point by day since fledging."""
    node_map = read_table(spark, data_dir, "node_map")
    return movement.compute_dispersal(read_tracked(spark, data_dir, study), node_map)


def node_visits(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Sessionize each tag's pings into node visits to show where and how long birds stay."""
    return movement.sessionize_visits(read_tracked(spark, data_dir, study))


def node_transitions(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate node-to-node movements into the edges of a directed graph."""
    return movement.aggregate_node_transitions(read_tracked(spark, data_dir, study))


def home_range(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Compute the area, in hectares, of the convex hull of each bird's closest nodes."""
    node_map = read_table(spark, data_dir, "node_map")
    return movement.compute_home_ranges(read_tracked(spark, data_dir, study), node_map)


def area_use(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Aggregate detections by tag and study area polygon."""
    node_map, areas = read_tables(spark, data_dir, "node_map", "study_areas")
    return movement.aggregate_area_use(
        read_tracked(spark, data_dir, study), node_map, areas
    )


def tag_co_presence(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find pairs of birds at the same node in the same time slot, and flag nest mates."""
    pings = read_tracked(spark, data_dir, study)
    active_tags = read_active_tags(spark, data_dir, study)
    return company.compute_co_presence(pings, active_tags)


def tag_groups(spark: SparkSession, data_dir: str, study: Study = Study()) -> DataFrame:
    """Find the daily connected components of co-present birds, to track brood breakup."""
    return company.find_daily_groups(read_tracked(spark, data_dir, study), study.zone)


def night_roosts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Find each bird's roost node per night, with the previous night's node to show changes."""
    pings = read_tracked(spark, data_dir, study, reuse=True)
    stations = validate_station_positions(
        *read_tables(spark, data_dir, "stations", "node_map")
    )
    return movement.find_roosts(filter_night_pings_by_station(pings, stations, study))


def tag_lookup(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "1 hours",
    folder: str | None = None,
) -> DataFrame:
    """For each field check, publish the pings in the tag's final window as of the check date."""
    checks, node_map = read_tables(spark, data_dir, "field_checks", "node_map")
    requests = checks.select("check_id", "tag_id", "check_date")
    pings = read_tracked(spark, data_dir, study, reuse=True)
    results = sightings.look_up_final_windows(
        pings, requests, node_map, study.zone, window
    )
    return publish(results, f"{folder or new_scratch_dir(spark)}/look_ups")


def indexed_last_observation(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "1 hours",
    tags: Sequence[str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read each tag's final window from the store, scanning only the dates of the latest pings."""
    store = open_store(spark, data_dir, folder or new_scratch_dir(spark))
    store.take_in_history()
    roster = read_table(spark, data_dir, "tag_roster")
    final_pings = look_ups.read_final_windows(store, roster, study, window, tags)
    return final_pings.select(*DETECTION_COLUMNS, "nest_id", "time_round")


def indexed_tag_lookup(
    spark: SparkSession,
    data_dir: str,
    study: Study = Study(),
    window: str = "1 hours",
    folder: str | None = None,
) -> DataFrame:
    """Run the field check lookups against the store, scanning only the dates with matching pings."""
    store = open_store(spark, data_dir, folder or new_scratch_dir(spark))
    store.take_in_history()
    roster, checks, node_map = read_tables(
        spark, data_dir, "tag_roster", "field_checks", "node_map"
    )
    requests = checks.select("check_id", "tag_id", "check_date")
    return look_ups.run_look_ups(store, roster, requests, node_map, study, window)
