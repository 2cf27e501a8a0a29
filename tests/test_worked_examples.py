"""Test queries on a small synthetic study against hand-calculated expected rows.

All tags are released on 1 June. A, B and C each have a first ping that morning, which starts
their warm-up period.

- A is detected by three nodes from 13 to 15 June, then by only one on the 17th and 19th, so it
  is classified as stationary.
- B is last detected on 5 June, at a node that detects no other bird. One of its pings is
  misdated to November.
- C is last detected on 13 June, alongside A at noon and then by a node missing from the node map.
- D is never detected.
"""

from datetime import date, timedelta

import pytest

from radiotrace import Limits
from radiotrace.queries import activity, estimates, files, movement, nodes, roster
from tests.support import assert_rows, local, roster_rows, utc, write_tables


def june(day):
    return date(2023, 6, day)


def make_ping(tag_id, local_time, node_id, rssi=-70.0):
    return (local(f"2023-{local_time}"), 1, tag_id, rssi, node_id)


def raw_rows(tag_id, n_rows, validated=1, file_name="other"):
    timestamps = (utc("2023-06-10") + timedelta(days=i) for i in range(n_rows))
    return [(ts, 1, tag_id, -70.0, "a", validated, file_name, 1) for ts in timestamps]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    rssi_by_node = {"a": -70.0, "b": -80.0, "c": -90.0}
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        tag_roster=roster_rows(
            {"tag_id": "A", "species": "WREN"},
            {"tag_id": "B", "species": "WREN", "station_id": 2},
            {"tag_id": "C", "species": "WREN", "station_id": 3},
            {"tag_id": "DDDDDDDD"},
        ),
        detection_store=[
            *(make_ping(tag, "06-01 07:00", "a") for tag in "ABC"),
            *(
                make_ping("A", f"06-{day} 12:00", *signal)
                for day in (13, 14, 15)
                for signal in rssi_by_node.items()
            ),
            make_ping("A", "06-17 12:00", "b", -60.0),
            make_ping("A", "06-19 12:00", "c"),
            make_ping("B", "06-05 02:00", "lone"),
            make_ping("B", "11-20 12:00", "a"),
            make_ping("C", "06-13 12:01", "a"),
            make_ping("C", "06-13 23:00", "unmapped"),
        ],
        node_map=[
            *((node, 1, -78.0, 39.0) for node in "abc"),
            ("lone", 2, -77.0, 38.0),
        ],
        stations=[
            (1, "right", -78.0, 39.0),
            (2, "swapped", 38.0, -77.0),
            (3, "blank", None, None),
        ],
        node_health=[
            (
                utc("2023-06-19 12:00") + timedelta(days),
                "lone",
                -77.0,
                38.0,
                4 - days / 50,
                "f",
                2,
            )
            for days in (0, 17, 18, 19, 20)
        ],
        raw_detections=[
            *raw_rows("DDDDDDD1", 12),
            *raw_rows("DDDDDDD2", 20, validated=0),
            *raw_rows("a", 1),
            *raw_rows("C", 5, file_name="timed"),
        ],
        landed_files=[("data/raw/timed", utc("2023-06-13 12:00"), 1)],
        field_checks=[
            (1, "A", june(14), False),
            (2, "A", june(17), True),
            (3, "C", june(13), False),
            (4, "B", june(4), None),
            (5, "B", june(19), None),
        ],
    )
    return lambda query, **options: query(spark, data_dir, **options)


def test_species_persistence(run):
    expected = [
        ("WREN", 4, 3, 1, 2 / 3),
        ("WREN", 12, 2, 1, 1 / 3),
        ("WREN", 18, 1, 0, 1 / 3),
    ]
    assert_rows(run(activity.species_persistence), expected)


def test_activity_drop(run):
    assert_rows(
        run(activity.activity_drop).filter("local_date >= '2023-06-15'"),
        [
            ("A", june(15), 3, 3, 2, None, None),
            ("A", june(17), 1, 1, 3, 1 / 3, 1 / 3),
            ("A", june(19), 1, 1, 4, 1 / 3, 1 / 3),
        ],
    )


def test_detection_calendar(run):
    assert_rows(
        run(activity.detection_calendar).filter(
            "day(local_date) IN (5, 18) AND tag_id < 'C'"
        ),
        [
            ("A", june(5), 0, 0, "NA", None),
            ("A", june(18), 0, 0, "NA", 1),
            ("B", june(5), 1, 1, "lone", 0),
            ("B", june(18), 0, 0, "NA", 13),
        ],
    )


def test_stationary_onset(run):
    assert_rows(
        run(activity.stationary_onset),
        [
            ("A", june(15), june(17), 2, "b"),
            ("B", None, june(5), 1, "lone"),
            ("C", None, june(13), 1, "a"),
        ],
    )


def test_tag_search_list(run):
    assert_rows(
        run(activity.tag_search_list),
        [
            ("A", "WREN", "stationary", june(19), "c", -78.0, 39.0),
            ("B", "WREN", "silent", june(5), "lone", -77.0, 38.0),
            ("C", "WREN", "silent", june(13), "a", -78.0, 39.0),
            ("DDDDDDDD", None, "never_heard", None, None, None, None),
        ],
    )


def test_tag_season_summary(run):
    first_ping = local("2023-06-13 12:00")
    last_ping = local("2023-06-19 12:00")
    assert_rows(
        run(activity.tag_season_summary).filter("tag_id NOT IN ('B', 'C')"),
        [
            ("A", "WREN", None, first_ping, last_ping, 11, 3, 5, "b", 172_800.0),
            ("DDDDDDDD", None, None, None, None, 0, 0, 0, None, None),
        ],
    )


def test_tag_groups(run):
    assert_rows(
        run(movement.tag_groups).filter("day(local_date) IN (13, 14)"),
        [(june(13), "A", "A", 2), (june(13), "C", "A", 2), (june(14), "A", "A", 1)],
    )


def test_node_outages(run):
    expected = [("lone", utc("2023-06-19 12:00"), utc("2023-07-06 12:00"), 17 * 24.0)]
    assert_rows(run(nodes.node_outages), expected)


def test_arrival_delay(run):
    assert_rows(
        run(files.arrival_delay),
        [
            ("timed", utc("2023-06-13 12:00"), 5, 2, 1, 129_600.0),
            ("other", None, 33, 0, 0, None),
        ],
    )


def test_multilateration_ignores_misdated_ping_and_includes_all_tags(run):
    positions_df = run(estimates.tag_multilateration)
    assert_rows(
        positions_df.selectExpr(
            "tag_id", "last_ping", "n_nodes", "round(lon, 2)", "lost"
        ),
        [
            ("A", local("2023-06-19 12:00"), 1, -78.0, False),
            ("B", local("2023-06-05 02:00"), 1, -77.0, True),
            ("C", local("2023-06-13 23:00"), 0, None, True),
            ("DDDDDDDD", None, 0, None, True),
        ],
    )


def test_night_roosts_handles_swapped_or_missing_station_coordinates(run):
    assert_rows(
        run(movement.night_roosts).select("tag_id", "night", "node_id"),
        [("B", june(4), "lone"), ("C", june(13), "unmapped")],
    )


def test_silence_causes_treats_healthy_node_with_single_tag_as_online(run):
    assert_rows(
        run(activity.silence_causes),
        [("B", june(5), 1, 1, "tag_gone"), ("C", june(13), 2, 0, "nodes_quiet")],
    )


def test_roster_typo_requires_many_validated_pings(run):
    assert_rows(
        run(roster.misread_tags).select(
            "tag_id", "n_validated", "roster_tag_id", "likely_cause"
        ),
        [
            ("DDDDDDD1", 12, "DDDDDDDD", "roster_typo"),
            ("DDDDDDD2", 0, "DDDDDDDD", "misread"),
            ("a", 1, "A", "misread"),
        ],
    )


def test_stationary_limit_scores(run):
    scores_df = run(activity.stationary_limit_scores, candidates=[Limits(1), Limits(2)])
    assert_rows(
        scores_df.select("max_pings", "precision", "recall"),
        [(1, 1.0, 1.0), (2, 0.5, 1.0)],
    )


def test_node_battery_outlook(run):
    assert_rows(run(nodes.node_battery_outlook), [("lone", 5, 3.59, -0.02, 14)])


def test_station_position_audit(run):
    assert_rows(
        run(nodes.station_position_audit).drop("offset_m"),
        [
            (1, "ok", -78.0, 39.0),
            (2, "swapped", -77.0, 38.0),
            (3, "missing", None, None),
        ],
    )


def test_tag_lookup(run):
    result_df = run(movement.tag_lookup).filter("check_id > 2")
    assert_rows(
        result_df.select(
            "check_id", "ping_time", "node_id", "is_last", "node_rssi", "lon"
        ),
        [
            (3, local("2023-06-13 23:00"), "unmapped", True, -70.0, None),
            (4, None, None, None, None, None),
            (5, local("2023-06-05 02:00"), "lone", True, -70.0, -77.0),
        ],
    )
