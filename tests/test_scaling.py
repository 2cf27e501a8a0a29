"""Tests that the scaling utilities give exact results on code paths only large data would hit."""

import random
import statistics
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from radiotrace.scaling import intervals, sequences
from radiotrace.scaling.components import connected_components
from radiotrace.scaling.joins import (
    fits_broadcast,
    join_lookup,
    apply_bloom_filter,
    subtract_rows,
)
from radiotrace.scaling.medians import compute_exact_medians
from radiotrace.scaling.polygons import join_points_to_areas
from radiotrace.scaling.proximity import cluster_points
from radiotrace.session import settings
from tests import brute_force
from tests.support import assert_rows, explain_plan, collect_rows, table, utc


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and a fifth have a null key."""
    return spark.range(20_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 1 THEN id % 501 END AS key"
    )


def test_fits_broadcast_uses_measured_bytes_not_row_count(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert fits_broadcast(table(spark, "id string", [("short",), (None,)]))
        assert not fits_broadcast(table(spark, "id string", [("x" * 20_000,)]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup = spark.range(0, 400).selectExpr("id AS key", "id * 2 AS value")
    joined = join_lookup(skewed, lookup, ["key"], how, spread_by="id")
    assert collect_rows(joined) == collect_rows(
        skewed.join(lookup, "key", how).select(*joined.columns)
    )


def test_salting_spreads_hot_and_null_keys_across_partitions(
    spark, skewed, no_broadcast
):
    lookup = spark.range(0, 501).selectExpr("id AS key", "id * 2 AS value")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = join_lookup(skewed, lookup, ["key"], "left", spread_by="id")
        partition_sizes = [
            n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


def test_subtract_rows_is_null_safe(spark):
    left_df = table(spark, "a int, b int", [(1, None), (2, None), (None, 0)])
    right_df = table(spark, "a int, b int", [(1, None), (0, 0), (2, 0)])
    assert_rows(subtract_rows(left_df, right_df), [(2, None), (None, 0)])


@pytest.mark.parametrize("max_values", [2, 1_000_000])
def test_medians_are_exact_for_groups_of_any_size(spark, max_values):
    rng = random.Random(1)
    groups = {
        "large and even": [rng.lognormvariate(0, 3) for _ in range(60_000)],
        "odd": [rng.gauss(0, 1) for _ in range(5_501)],
        "middle pair far apart": [rng.random() + i % 2 * 1e6 for i in range(6_000)],
        "ties at the middle": [float(rng.randint(1, 3)) for _ in range(6_000)],
        "mostly null": [None] * 50 + [1.0, 2.0],
        "all null": [None] * 5,
        "single": [-4.0],
        "large but mostly null": [None] * 6_000 + [1.0, 2.0, 4.0, 8.0],
        "large and all null": [None] * 6_000,
        **{
            f"{n} values": [rng.random() for _ in range(n)]
            for n in [*range(2, 40), 4_998, 4_999]
        },
    }
    rows = [(name, x) for name, values in groups.items() for x in values]
    result = compute_exact_medians(
        table(spark, "name string, x double", rows)
        .repartition(3)
        .selectExpr("*", "-x AS y"),
        "name",
        {"mid_x": "x", "mid_y": "y"},
        F.max("x"),
        max_values=max_values,
    )
    non_null = {
        name: [x for x in values if x is not None] for name, values in groups.items()
    }
    assert_rows(
        result,
        [
            (
                (name, statistics.median(xs), -statistics.median(xs), max(xs))
                if xs
                else (name, None, None, None)
            )
            for name, xs in non_null.items()
        ],
    )


@pytest.mark.parametrize("max_edges", [20, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, max_edges):
    rng = random.Random(2)
    graphs = {
        1: [(f"{i:04}", f"{i + 1:04}") for i in range(400)],
        2: [("hub", f"é{i}") for i in range(200)]
        + [("alone", "alone"), ("Z", "\U0001f426")],
        3: [("a", "a"), ("a\0b", "a\0c")],
        4: [(str(rng.randrange(300)), str(rng.randrange(300))) for _ in range(200)],
    }
    edges = [(graph, a, b) for graph, pairs in graphs.items() for a, b in pairs]
    assert_rows(
        connected_components(
            table(spark, "graph int, a string, b string", edges), max_edges
        ),
        [
            (graph, vertex, min(members), len(members))
            for graph, pairs in graphs.items()
            for members in brute_force.components(pairs)
            for vertex in members
        ],
    )


@pytest.mark.parametrize("small", [True, False])
def test_range_join_matches_highest_priority_covering_interval(spark, small):
    rng = random.Random(3)
    step = 7 * 3_600_000_000
    interval_rows = []
    for priority in range(60):
        start = rng.randint(-40, 40) * step + rng.randint(0, 1)
        stop = (
            intervals.UNBOUNDED_END
            if priority == 3
            else start + rng.randint(1, 9) * step
        )
        interval_rows.append((rng.choice("ab"), start, stop, priority))
    event_rows = [
        (key, i * step + d) for key in "abc" for i in range(-42, 52) for d in (-1, 0, 1)
    ]
    intervals_df = table(
        spark, "key string, start long, stop long, claim int", interval_rows
    )
    events_df = table(spark, "key string, t long", event_rows).withColumn(
        "at", F.timestamp_micros("t")
    )

    def join_events(spans, column):
        joined = intervals.join_spans(
            events_df, spans, "key", "at", "left", small=small
        )
        return joined.selectExpr("key", "t", column)

    expected = [
        (
            key,
            t,
            max(
                (p for k, a, b, p in interval_rows if k == key and a <= t < b),
                default=None,
            ),
        )
        for key, t in event_rows
    ]
    assert_rows(
        join_events(intervals.flatten_intervals(intervals_df, "key", "claim"), "claim"),
        expected,
    )
    assert_rows(
        join_events(intervals.merge_intervals(intervals_df, "key"), "start IS NULL"),
        [(key, t, priority is None) for key, t, priority in expected],
    )


def test_intervals_are_flattened_without_broadcast(spark):
    interval_rows = [
        ("a", 0, intervals.UNBOUNDED_END, 1),
        ("a", 5, 9, 2),
        ("b", 7, 7, 3),
        (None, 1, 2, 4),
    ]
    intervals_df = table(
        spark, "key string, start long, stop long, claim int", interval_rows
    )
    spans = intervals.flatten_intervals(intervals_df, "key", "claim")
    assert_rows(
        spans, [("a", 0, 5, 1), ("a", 5, 9, 2), ("a", 9, intervals.UNBOUNDED_END, 1)]
    )
    assert "Broadcast" not in explain_plan(spans)


@pytest.fixture(scope="module")
def wandering():
    """Return pings for three tags that switch nodes never, occasionally and frequently."""
    rng = random.Random(4)
    rows = []
    for tag, move_probability in (("still", 0), ("calm", 0.05), ("busy", 0.6)):
        ping_time, node = utc("2023-06-01 00:00"), "a"
        for _ in range(400):
            ping_time += timedelta(
                minutes=rng.choices([1, 15, 30, 31, 900], [5, 9, 9, 0.2, 0.1])[0]
            )
            node = rng.choice("ab") if rng.random() < move_probability else node
            rows.append((tag, ping_time, node, rng.randint(0, 99)))
    return rows


def test_sessions_continue_across_time_buckets(spark, wandering):
    gap = timedelta(minutes=30)
    sessions = [[wandering[0]]]
    for previous, row in pairwise(wandering):
        if (previous[0], previous[2]) != (row[0], row[2]) or row[1] - previous[1] > gap:
            sessions.append([])
        sessions[-1].append(row)
    df = table(spark, "tag string, at timestamp, node string, x int", wandering)
    assert_rows(
        sequences.sessionize(df, "tag", "at", "node", "x", gap),
        [
            (s[0][0], s[0][2], s[0][1], s[-1][1], len(s), max(r[3] for r in s))
            for s in sessions
        ],
    )


def test_previous_row_is_found_across_time_buckets(spark, wandering):
    gap = timedelta(minutes=30)
    df = table(spark, "tag string, at timestamp, node string, x int", wandering)
    assert_rows(
        sequences.with_previous(df, "tag", "at", ["node"], gap),
        [
            (*b, a[1], a[2])
            for a, b in pairwise(wandering)
            if a[0] == b[0] and b[1] - a[1] <= gap
        ],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr("if(id % 3 = 0, 7, id % 50) AS key", "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = sequences.with_row_number(df, ["key", "id"], "no")
    assert_rows(
        result, [(i, *row) for i, row in enumerate(sorted(collect_rows(df)), 1)]
    )
    assert sequences.with_row_number(df.filter("id < 0"), ["id"], "no").count() == 0


def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark):
    square = [[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]
    hole = [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]
    concave = [[-10, 0], [-8, 2], [-10, 4], [-4, 2], [-10, 0]]
    tiny_triangle = [[3, 3], [3, 3 + 1e-7], [3 + 1e-7, 3], [3, 3]]
    world = [[-180, -90], [180, -90], [180, 90], [-180, 90], [-180, -90]]
    polygons = {1: [square, hole], 2: [concave], 3: [tiny_triangle], 4: [world]}
    area_ids_by_point = {
        (3, 3): [1, 3],
        (4, 2): [1],
        (0, 0): [1],
        (1, 1.5): [1],
        (1.5, 1.5): [],
        (5, 2): [],
        (-9, 2): [],
        (-7, 2): [2],
        (-9, 1): [2],
    }
    result = join_points_to_areas(
        table(spark, "lon double, lat double", area_ids_by_point),
        table(
            spark, "area_id long, rings array<array<array<double>>>", polygons.items()
        ),
    )
    assert_rows(
        result,
        [
            (float(x), float(y), a)
            for (x, y), ids in area_ids_by_point.items()
            for a in (*ids, 4)
        ],
    )


@pytest.mark.parametrize("max_comparisons", [4, 1_000_000])
def test_clusters_match_brute_force_single_linkage(spark, max_comparisons):
    rng = random.Random(5)
    metre = 1 / 111_195
    groups = {
        "sparse": [
            (rng.uniform(0, 200) * metre, rng.uniform(0, 200) * metre)
            for _ in range(200)
        ],
        "two crowds just apart": [
            (
                10 + (rng.uniform(0, 6) + i % 2 * 21.01) * metre,
                rng.uniform(0, 20) * metre,
            )
            for i in range(400)
        ],
        "two crowds just in reach": [
            (
                10 + (rng.uniform(0, 6) + i % 2 * 20.7) * metre,
                rng.uniform(0, 20) * metre,
            )
            for i in range(400)
        ],
        "date line": [(180 - 4 * metre, 0.0), (-180 + 4 * metre, 0.0), (179.9, 0.0)],
        "pole": [(lon, 90 - 5 * metre) for lon in (0.0, 120.0, -120.0)],
    }
    rows = [
        (name, i, *point)
        for name, points in groups.items()
        for i, point in enumerate(points)
    ]
    points_df = table(spark, "name string, i int, lon double, lat double", rows)
    clusters = brute_force.group_by(
        cluster_points(points_df, "name", 15.0, max_comparisons).collect(),
        lambda row: (row.name, row.cluster),
    )
    assert sorted(
        (name, sorted(r.i for r in rows)) for (name, _), rows in clusters.items()
    ) == sorted(
        (name, sorted(members))
        for name, points in groups.items()
        for members in brute_force.single_linkage_clusters(points, 15.0)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10)
    counts = apply_bloom_filter(df, keys_df, "id").selectExpr(
        "count_if(id % 10 = 0)", "count(*)"
    )
    [(n_true_positives, n_passed)] = counts.collect()
    assert n_true_positives == 10_000 and n_passed < 10_100


@pytest.mark.parametrize(
    ("n_keys", "max_bytes", "most_let_through"),
    [
        (600_000, 1 << 30, 0.015),
        (2_400_000, 1 << 30, 0.015),
        (20_000, 10_240, 0.25),
        (0, 1, 0),
    ],
)
def test_bloom_filter_grows_with_key_count_up_to_max_bytes(
    spark, n_keys, max_bytes, most_let_through
):
    filtered = apply_bloom_filter(
        spark.range(-100_000, n_keys), spark.range(n_keys), "id", max_bytes
    )
    n_true_positives, n_false_positives = filtered.selectExpr(
        "count_if(id >= 0)", "count_if(id < 0)"
    ).first()
    assert (
        n_true_positives == n_keys and n_false_positives <= most_let_through * 100_000
    )


def test_bloom_filter_is_skipped_when_keys_exceed_capacity(spark):
    df = spark.range(100)
    assert apply_bloom_filter(df, spark.range(5000), "id", max_bytes=1024) is df
