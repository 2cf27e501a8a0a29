"""Edge-case tests for the analyses, using inputs small enough to verify by hand."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from radiotrace import Limits, Study
from radiotrace.operators import (
    activity,
    company,
    daylight,
    movement,
    positions,
    sightings,
    stationarity,
)
from radiotrace.operators.network import find_node_networks
from radiotrace.operators.roster import get_active_tags
from radiotrace.operators.tracking import get_tracked_pings
from radiotrace.plans.maps import refresh_node_map
from radiotrace.queries import movement_sql
from radiotrace.queries.inputs import read_active_tags, read_tracked
from radiotrace.queries.movement import home_range
from radiotrace.queries.nodes import node_placements
from radiotrace.sources.tables import read_tables
from radiotrace.sources.versions import read_published
from tests import brute_force
from tests.support import (
    STUDY,
    assert_matches_sql,
    assert_rows,
    local,
    read_records,
    roster_of,
    collect_rows,
    run_sql,
    table,
    utc,
)


def make_tracked_pings(spark, pings, study=STUDY, **options):
    """Build tracked pings from ``(tag, local time, node, rssi)``, all after the warm-up period."""
    tags = sorted({tag for tag, *_ in pings})
    rows = [(utc("2020-01-01"), 1, tag, -1.0, "first") for tag in tags]
    rows += [
        (local(ts) if isinstance(ts, str) else ts, 1, t, r, n) for t, ts, n, r in pings
    ]
    roster = roster_of(spark, *({"tag_id": tag} for tag in tags))
    return get_tracked_pings(
        table(spark, "detection_store", rows), roster, study, **options
    )


def pings_at_times(*times):
    """Return one ping per time for a single tag, using the list index as the node ID."""
    return [("A", ts, str(i), -70.0) for i, ts in enumerate(times)]


def joined_node_ids(pings):
    return "".join(sorted(row.node_id for row in pings.select("node_id").collect()))


def test_warm_up_starts_at_first_ping_and_nest_comes_from_latest_roster_entry(spark):
    times = [local(f"2023-06-01 {t}") for t in ("10:00", "11:00", "11:00:01")]
    store = table(
        spark, "detection_store", [(ts, 1, t, -70.0, "n") for t in "AB" for ts in times]
    )
    roster = roster_of(
        spark,
        {"tag_id": "A", "nest_id": "typed first"},
        {"tag_id": "A", "nest_id": None},
        {"tag_id": "A", "nest_id": "recovered", "recovered_on": ""},
        {"tag_id": "B", "recovered_on": "lost"},
    )
    tracked = get_tracked_pings(store, roster, STUDY)
    assert_rows(
        tracked.select("tag_id", "ping_time", "nest_id"), [("A", times[2], None)]
    )


def test_yesterday_closest_node_breaks_rssi_ties_by_earliest_ping(spark):
    pings = [
        ("A", "2023-06-19 09:00", "b", -60.0),
        ("A", "2023-06-19 10:00", "a", -60.0),
    ]
    pings += [
        ("A", "2023-06-20 00:00", "c", -1.0),
        ("B", "2023-06-18 23:59:59", "c", -1.0),
    ]
    tags = get_active_tags(
        roster_of(spark, {"tag_id": "A"}, {"tag_id": "B"}), STUDY.season
    )
    assert_rows(
        activity.get_yesterday_status(make_tracked_pings(spark, pings), tags, STUDY),
        [
            (None, "A", None, 2, 2, 0.0, "b", -60.0),
            (None, "B", None, 0, 0, None, "NA", None),
        ],
    )


def test_overall_rssi_stddev_can_exceed_per_node_stddev(spark):
    signals = [("a", -60.0), ("a", -62.0), ("b", -90.0), ("b", -92.0)]
    pings = make_tracked_pings(
        spark, [("A", "2023-06-10 12:00", *signal) for signal in signals]
    )
    assert activity.aggregate_daily_activity(pings).first().sd_rssi == pytest.approx(
        17.358955
    )
    node_stddev = activity.compute_mean_node_deviation(pings, STUDY)
    assert node_stddev.first().mean_node_sd == pytest.approx(2**0.5)


def test_daylight_filter_uses_rounded_hour_for_any_date_and_site(spark):
    pings = pings_at_times(
        *(f"2024-01-28 {t}" for t in ("06:29", "06:31", "16:29", "16:31"))
    )
    for site_lat, expected in ((38.98, "12"), (-40.0, "0123"), (89.0, "")):
        study = Study(report_day=date(2024, 1, 30), site_lat=site_lat)
        assert (
            joined_node_ids(
                daylight.filter_recent_daylight_pings(
                    make_tracked_pings(spark, pings), study
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    ("unit", "times", "kept"),
    [
        ("1 hours", ["2023-06-10 10:20", "2023-06-10 10:29", "2023-06-10 10:31"], "2"),
        ("6 hours", ["2023-06-10 08:59", "2023-06-10 09:00", "2023-06-10 14:59"], "12"),
        ("1 hours", ["2023-06-10 23:50", "2023-06-11 00:10"], "1"),
        ("1 minutes", [utc("2023-11-05 05:50"), utc("2023-11-05 06:10")], "1"),
        ("1 minutes", [utc("2023-11-05 05:10"), utc("2023-11-05 06:10")], "01"),
    ],
)
def test_final_window_is_aligned_to_local_time(spark, unit, times, kept):
    pings = make_tracked_pings(spark, pings_at_times(*times))
    assert (
        joined_node_ids(sightings.get_final_window_pings(pings, STUDY.zone, unit))
        == kept
    )


def test_tag_lookup_keeps_ties_and_signal_map_drops_unmapped_nodes(spark):
    signals = [("a", -80.0), ("b", -70.0), ("c", -60.0)]
    pings = make_tracked_pings(
        spark, [(t, "2023-06-10 12:00", *s) for t in "AB" for s in signals], tags=["B"]
    )
    assert joined_node_ids(sightings.get_latest_pings(pings)) == "abc"
    node_map = table(spark, "node_map", [("a", 1, 1.0, 2.0), ("b", 1, 3.0, 4.0)])
    assert_rows(
        sightings.signal_map(pings, node_map),
        [("B", "b", -70.0, 3.0, 4.0, 1), ("B", "a", -80.0, 1.0, 2.0, 2)],
    )


def test_low_hour_runs_split_on_missing_hours_and_use_custom_limits(spark):
    hours = table(
        spark,
        "tag_id string, local_hour timestamp_ntz, n_pings long, n_nodes long, sd_rssi double",
        [("A", datetime(2023, 6, 19, hour), 2, 1, None) for hour in (8, 9, 11, 12, 13)],
    )
    expected_run = ("A", datetime(2023, 6, 19, 11), datetime(2023, 6, 19, 13), 3, 6)
    assert_rows(stationarity.find_low_hour_runs(hours, STUDY.low_hour), [expected_run])
    assert (
        stationarity.find_low_hour_runs(hours, STUDY.low_hour, min_hours=2).count() == 2
    )
    assert stationarity.find_low_hour_runs(hours, Limits(max_pings=1)).count() == 0


def test_median_position_is_computed_per_coordinate(spark):
    fixes = [("a", 1.0, 1.0), ("a", 2.0, 2.0), ("a", None, 9.0), ("b", None, 1.0)]
    reports = table(spark, "node_id string, longitude double, latitude double", fixes)
    assert_rows(positions.compute_median_positions(reports), [("a", 1.5, 2.0)])


def test_tiling_does_not_change_co_presence_results(spark, awkward_dir):
    inputs = read_tracked(spark, awkward_dir, STUDY), read_active_tags(
        spark, awkward_dir, STUDY
    )
    co_presence = company.compute_co_presence(*inputs, tags_per_tile=1)
    assert_matches_sql(co_presence, movement_sql.TAG_CO_PRESENCE, awkward_dir)


def test_neighbour_counts_are_exact_when_a_ping_spans_many_bitmap_words(spark):
    rng = random.Random(1)
    noon = utc("2023-06-01 12:00")
    pings = [
        range(200),
        *(rng.sample(range(150, 600), rng.randint(1, 3)) for _ in range(200)),
    ]
    pings = [[str(node) for node in nodes] for nodes in pings]
    rows = [
        (noon + timedelta(seconds=i), 1, str(i % 7), -70.0, node)
        for i, nodes in enumerate(pings)
        for node in nodes
    ]
    edges = {(a, b) for nodes in pings for a in nodes for b in nodes}
    edges_by_node = brute_force.group_by(edges, lambda edge: edge[0])
    assert_rows(
        find_node_networks(table(spark, "detection_store", rows)),
        [
            (node, min(members), len(members), len(edges_by_node[node]) - 1)
            for members in brute_force.components(edges)
            for node in members
        ],
    )


def test_home_ranges_match_brute_force_convex_hulls(spark, data_dir):
    visits_sql = movement_sql.NODE_VISITS
    nodes_sql = f"SELECT DISTINCT tag_id, node_map.* FROM ({visits_sql}) JOIN node_map USING (node_id)"
    by_tag = brute_force.group_by(
        run_sql(nodes_sql, data_dir).to_pylist(), lambda row: row["tag_id"]
    )
    assert_rows(
        home_range(spark, data_dir),
        [
            (
                tag,
                len(nodes),
                brute_force.convex_hull_hectares([(n["lon"], n["lat"]) for n in nodes]),
            )
            for tag, nodes in by_tag.items()
        ],
    )


def test_home_ranges_handle_degenerate_and_large_shapes(spark):
    rng = random.Random(2)
    shapes = {
        "point": [(1.0, 1.0)] * 3,
        "line": [(i / 8, i / 4) for i in range(9)],
        "grid": [(i / 8, j / 8) for i in range(12) for j in range(12)],
        "cloud": [(rng.gauss(0, 0.01), rng.gauss(60, 0.01)) for _ in range(1000)],
    }
    nodes = [
        (f"{tag} {i}", 1, *p)
        for tag, points in shapes.items()
        for i, p in enumerate(points)
    ]
    noon = utc("2023-06-01 12:00")
    pings = [
        (node.split()[0], noon + timedelta(seconds=i), node, -70.0)
        for i, (node, *_) in enumerate(nodes)
    ]
    assert_rows(
        movement.compute_home_ranges(
            make_tracked_pings(spark, pings), table(spark, "node_map", nodes)
        ),
        [
            (tag, len(points), brute_force.convex_hull_hectares(points))
            for tag, points in shapes.items()
        ],
    )


def test_node_placements_match_brute_force_clustering(spark, data_dir):
    fixes = filter(brute_force.is_fix, read_records(data_dir, "node_health"))
    expected = []
    for node, rows in brute_force.group_by(fixes, lambda row: row["node_id"]).items():
        points = np.array([(row["longitude"], row["latitude"]) for row in rows])
        for members in map(list, brute_force.single_linkage_clusters(points, 15)):
            times = [rows[i]["report_time"] for i in members if rows[i]["report_time"]]
            if len(members) >= 10:
                centroid = points[members].mean(axis=0).tolist()
                expected.append((node, len(members), *centroid, min(times), max(times)))
    assert_rows(node_placements(spark, data_dir), expected)


def test_node_map_refresh_is_idempotent(spark, season_dir, tmp_path):
    node_map, *inputs = read_tables(
        spark, season_dir, "node_map", "node_health", "study_areas"
    )
    first = refresh_node_map(node_map, *inputs, STUDY.survey_months, str(tmp_path))
    refreshed = read_published(spark, str(tmp_path))
    assert first.filter("action = 'insert'").count() > 0
    assert refreshed.dropna().count() == first.count()

    second = refresh_node_map(refreshed, *inputs, STUDY.survey_months, str(tmp_path))
    assert second.filter("action = 'insert' OR moved_m > 0").count() == 0
    assert collect_rows(read_published(spark, str(tmp_path))) == collect_rows(refreshed)
