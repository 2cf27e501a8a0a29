"""Tests for sketch error bounds and model accuracy on synthetic and held-out data."""

import math
import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from radiotrace.functions.geometry import distance_m
from radiotrace.models import behaviour, geometric_median, ranging
from radiotrace.models.day_types import cluster_days
from radiotrace.models.geometric_median import compute_geometric_medians
from radiotrace.models.stationary import StationaryModel, build_labelled_days
from radiotrace.operators import sketches
from radiotrace.operators.roster import with_deployment_times
from radiotrace.operators.sightings import signal_map
from radiotrace.plans.learning import train_and_score
from radiotrace.queries import estimates
from radiotrace.session import settings
from radiotrace.sources.tables import read_tables
from radiotrace.sources.versions import read_published
from tests import brute_force
from tests.brute_force import group_by
from tests.support import (
    STUDY,
    assert_rows,
    local,
    read_records,
    collect_rows,
    table,
    utc,
)

DAYS_SCHEMA = "n_pings bigint, n_nodes bigint, sd_rssi double"
SIGNALS_SCHEMA = "tag_id string, node_id string, rssi double, latest_ping timestamp"
PATH_LOSS_SCHEMA = (
    "station_id long, n_samples long, intercept double, slope double, rmse double"
)


def assert_is_quantile(estimate, values, p):
    assert min(values) <= estimate <= max(values)
    assert sum(v < estimate for v in values) <= (p + 0.01) * len(values)
    assert sum(v > estimate for v in values) <= (1.01 - p) * len(values)


def in_may_or_june(report):
    return any(month in report["file_name"] for month in ("2023-05-", "2023-06-"))


def test_approx_node_positions_are_close_to_exact_medians(spark, data_dir):
    reports = filter(in_may_or_june, read_records(data_dir, "node_health"))
    actual = {
        row.node_id: row
        for row in estimates.approx_node_positions(spark, data_dir).collect()
    }
    for node, rows in group_by(reports, lambda r: r["node_id"]).items():
        lons, lats = (
            [r[c] for r in rows if r[c] is not None] for c in ("longitude", "latitude")
        )
        if node is not None and lons and lats:
            row = actual.pop(node)
            assert (row.n_lon, row.n_lat) == (len(lons), len(lats))
            assert_is_quantile(row.lon, lons, 0.5)
            assert_is_quantile(row.lat, lats, 0.5)
    assert not actual


def test_approx_rssi_quantiles_are_close_to_exact_quantiles(spark, data_dir):
    by_node = group_by(
        read_records(data_dir, "detection_store"), lambda r: r["node_id"]
    )
    for node, n, *quantiles in estimates.approx_rssi_quantiles(
        spark, data_dir
    ).collect():
        values = [r["rssi"] for r in by_node.pop(node)]
        assert n == len(values)
        for quantile, p in zip(quantiles, (0.05, 0.5, 0.95)):
            assert_is_quantile(quantile, values, p)
    assert not by_node


def test_approx_distinct_tags_are_accurate_at_every_rollup_level(spark, data_dir):
    raw = read_records(data_dir, "raw_detections")
    raw = [r for r in raw if None not in (r["tag_id"], r["ping_time"])]
    groups = {
        **group_by(raw, lambda r: ("day", r["station_id"], r["ping_time"].date())),
        **group_by(raw, lambda r: ("station", r["station_id"], None)),
        ("all", None, None): raw,
    }
    for *key, n_rows, n_tags in estimates.approx_distinct_tags(
        spark, data_dir
    ).collect():
        rows = groups.pop(tuple(key))
        assert n_rows == len(rows)
        assert n_tags == pytest.approx(len({r["tag_id"] for r in rows}), rel=0.03)
    assert not groups


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    raw = spark.range(500_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'flood' WHEN id < 3750 THEN 'just enough'"
        " WHEN id > 497010 THEN 'too few' ELSE hex(id) END AS tag_id"
    )
    # Disable AQE partition coalescing so that some sketch-merge tasks get empty partitions.
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = {
            row.tag_id: row.est_rows
            for row in sketches.find_heavy_hitter_tags(raw).collect()
        }
    assert actual == pytest.approx({"flood": 166_667, "just enough": 2_500}, abs=500)


def test_heavy_hitters_are_within_error_bounds_on_study_data(spark, data_dir):
    counts = Counter(r["tag_id"] for r in read_records(data_dir, "raw_detections"))
    del counts[None]
    total = counts.total()
    actual = estimates.approx_heavy_tags(spark, data_dir).collect()
    assert {tag for tag, n in counts.items() if n >= 0.005 * total} <= {
        r.tag_id for r in actual
    }
    for tag, estimate, total_rows in actual:
        assert (
            counts[tag] >= 0.004 * total
            and abs(estimate - counts[tag]) <= 0.001 * total
        )
        assert total_rows == total


def assert_is_geometric_median(result, points_by_node):
    actual = result.collect()
    assert sorted(row.node_id for row in actual) == sorted(points_by_node)
    for row in actual:
        points = points_by_node[row.node_id]
        mean_m = brute_force.haversine_metres(
            row.lon, row.lat, *np.array(points).T
        ).mean()
        assert row.n_fixes == len(points)
        assert row.mean_distance_m == pytest.approx(mean_m, rel=1e-7, abs=0)
        assert mean_m <= 1.001 * brute_force.min_mean_distance(points), row


def test_geometric_medians_match_brute_force_on_study_data(spark, data_dir):
    fixes = filter(
        brute_force.is_fix,
        filter(in_may_or_june, read_records(data_dir, "node_health")),
    )
    points = {
        node: [(r["longitude"], r["latitude"]) for r in rows]
        for node, rows in group_by(fixes, lambda r: r["node_id"]).items()
    }
    assert_is_geometric_median(estimates.node_geometric_median(spark, data_dir), points)


def test_geometric_medians_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)

    def make_cluster(n, lon, lat, sd=3e-5):
        return [(rng.gauss(lon, sd), rng.gauss(lat, sd)) for _ in range(n)]

    points = {
        "one fix": [(-78.123456, 38.9)] * 7,
        "a fix with just over half": [(1.0, 1.0)] * 51 + make_cluster(50, 1.01, 1.0),
        "moved half-way": make_cluster(501, 5.0, 60.0) + make_cluster(499, 5.01, 60.0),
        "wild fixes": make_cluster(300, -78.0, 39.0) + [(39.0, -78.0), (102.0, -39.0)],
        "triangle": [(0.0, 1.0), (0.01, 1.0), (0.005, 1.008)],
        "three sites": make_cluster(200, 0, 1)
        + make_cluster(200, 0.01, 1)
        + make_cluster(200, 0.005, 1.008),
        "date line": [(179.9999, 0.0), (-179.9999, 0.0001), (-179.9998, -0.0002)],
        "everywhere": [
            (rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(25)
        ],
    }
    rows = [(node, *point) for node, fixes in points.items() for point in fixes]
    fixes = table(spark, "node_id string, lon double, lat double", rows)
    assert_is_geometric_median(compute_geometric_medians(fixes), points)


def test_geometric_median_meets_error_bound_with_250k_distinct_fixes(spark):
    # Equal-sized clusters at the vertices of an equilateral triangle put the optimum at its centre.
    angle_sql = "radians(id % 3 * 120)"
    fixes = spark.range(250_002).selectExpr(
        "'busy' AS node_id",
        f"0.01 * cos({angle_sql}) + 3e-5 * randn(1) AS lon",
        f"0.01 * sin({angle_sql}) + 3e-5 * randn(2) AS lat",
    )
    [actual] = compute_geometric_medians(fixes).collect()
    optimum_m = brute_force.haversine_metres(
        0, 0, *fixes.select("lon", "lat").toPandas().to_numpy().T
    ).mean()
    assert actual.n_fixes == 250_002 and actual.mean_distance_m == pytest.approx(
        optimum_m, rel=1e-4
    )


def test_geometric_median_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(geometric_median, "_STEPS_PER_PASS", 0)
    monkeypatch.setattr(geometric_median, "_CUBES_PER_DISTANCE", (16, 32))
    triangle = [("n", 0.0, 1.0), ("n", 0.01, 1.0), ("n", 0.005, 1.008)]
    with pytest.raises(RuntimeError, match="does not settle"):
        compute_geometric_medians(
            table(spark, "node_id string, lon double, lat double", triangle)
        )


def test_path_loss_shrinkage_decreases_with_station_sample_size(spark):
    fits = [(n, n, -30.0, -30.0, 3.0) for n in (3, 29, 30)] + [
        (99, 10**9, -50.0, -20.0, 3.0)
    ]
    nodes = table(spark, "node_map", [(str(n), n, 0.0, 0.0) for n in (0, 3, 29, 30)])
    shrunk = ranging.shrink_path_loss(table(spark, PATH_LOSS_SCHEMA, fits), nodes)
    slopes = dict(shrunk.select("station_id", "slope").collect())
    assert slopes == pytest.approx({0: -20, 3: -22.31, 29: -27.44, 30: -27.5}, abs=0.01)


def test_fitted_positions_beat_strongest_node_baseline_with_calibrated_radius(spark):
    rng = random.Random(2)
    nodes = [
        (f"{i}/{j}", 1, -78 + i * 0.0017, 39 + j * 0.0013)
        for i in range(6)
        for j in range(6)
    ]
    truth = {
        str(tag): (rng.uniform(-77.998, -77.993), rng.uniform(39.001, 39.005))
        for tag in range(150)
    }
    signals = [
        (
            tag,
            node,
            -30
            - 30 * math.log10(brute_force.haversine_metres(*pos, lon, lat))
            + rng.gauss(0, 3),
        )
        for tag, pos in truth.items()
        for node, _, lon, lat in nodes
    ]
    detected = [signal for signal in signals if signal[2] > -103] + [
        ("one node", "0/0", -90.0)
    ]
    result = ranging.estimate_tag_positions(
        table(spark, SIGNALS_SCHEMA, detected),
        table(spark, "node_map", nodes),
        table(spark, PATH_LOSS_SCHEMA, [(1, 99, -30.0, -30.0, 3.0)]),
    )
    fits = {row.tag_id: row for row in result.collect()}
    assert fits.pop("one node").radius_m == pytest.approx(100, rel=0.5)

    node_coords = {node: (lon, lat) for node, _, lon, lat in nodes}
    strongest = {
        tag: node for tag, node, _ in sorted(detected, key=lambda signal: signal[2])
    }
    errors = np.array(
        [brute_force.haversine_metres(*truth[t], r.lon, r.lat) for t, r in fits.items()]
    )
    baseline_errors = np.array(
        [
            brute_force.haversine_metres(*truth[t], *node_coords[strongest[t]])
            for t in fits
        ]
    )
    assert errors.mean() < 0.5 * baseline_errors.mean()
    assert (errors < [2 * row.radius_m for row in fits.values()]).mean() > 0.9


@pytest.mark.parametrize("stray_rssi", [-95.0, -70.0])
def test_position_fit_is_robust_to_misplaced_node(spark, stray_rssi):
    corners = [(f"{x}{y}", 1, x * 0.002, y * 0.002) for x in (0, 1) for y in (0, 1)]
    signals = [
        (
            "A",
            node,
            -40
            - 25 * math.log10(brute_force.haversine_metres(0.0005, 0.001, lon, lat)),
        )
        for node, _, lon, lat in corners
    ]
    [fit] = ranging.estimate_tag_positions(
        table(spark, SIGNALS_SCHEMA, [*signals, ("A", "stray", stray_rssi)]),
        table(spark, "node_map", [*corners, ("stray", 1, 0.1, 0.0)]),
        table(spark, PATH_LOSS_SCHEMA, []),
    ).collect()
    assert brute_force.haversine_metres(0.0005, 0.001, fit.lon, fit.lat) < 20
    assert fit.residual_db > 10


def test_fitted_positions_beat_baseline_on_held_out_release_points(spark, season_dir):
    names = ("detection_store", "tag_roster", "node_map")
    detections, roster, node_map = read_tables(spark, season_dir, *names)
    releases = with_deployment_times(roster, STUDY.zone).dropna(
        subset=["longitude", "latitude"]
    )
    release_pings = detections.join(
        releases.where("roster_row % 2 = 0"), "tag_id"
    ).where("ping_time BETWEEN deployed_at AND deployed_at + INTERVAL 1 HOUR")
    path_loss = ranging.fit_path_loss(
        detections, roster.where("roster_row % 2 = 1"), node_map, STUDY
    )
    windows = release_pings.selectExpr("*", "deployed_at AS latest_ping")
    fits = ranging.estimate_tag_positions(windows, node_map, path_loss)
    baseline = signal_map(release_pings, node_map).where("strength_rank = 1")
    truth = release_pings.select("tag_id", "longitude", "latitude").distinct()
    error = F.median(distance_m("lon", "lat", "longitude", "latitude"))
    fitted_m, baseline_m = (
        df.join(truth, "tag_id").agg(error).first()[0] for df in (fits, baseline)
    )
    assert fitted_m < 0.5 * baseline_m


def test_classifier_meets_holdout_auc_and_can_be_reloaded(spark, season_dir, tmp_path):
    scored = estimates.stationary_classifier(spark, season_dir, folder=str(tmp_path))
    by_label = group_by(scored.collect(), lambda row: row.label)
    stationary, moving = (
        np.array([r.probability for r in by_label[x]]) for x in (True, False)
    )
    auc = np.mean(np.sign(stationary[:, None] - moving)) / 2 + 0.5
    assert auc >= 0.8

    [metrics] = read_published(
        spark, f"{tmp_path}/stationary_classifier/quality"
    ).collect()
    assert (metrics.n_stationary, metrics.n_moving) == (len(stationary), len(moving))
    assert metrics.auc == pytest.approx(auc, abs=1e-12)

    model = StationaryModel.load(spark, f"{tmp_path}/stationary_classifier/model")
    detections, checks = read_tables(
        spark, season_dir, "detection_store", "field_checks"
    )
    days = build_labelled_days(detections, checks, STUDY.zone)
    rescored = model.score(
        days.where("local_date BETWEEN '2023-06-14' AND '2023-06-19'")
    )
    assert_rows(rescored.select(*scored.columns), collect_rows(scored))


def test_held_out_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    detections, checks = read_tables(
        spark, awkward_dir, "detection_store", "field_checks"
    )
    split = date(2023, 6, 14)
    flipped = checks.withColumn(
        "stationary", F.col("stationary") != (F.col("check_date") >= split)
    )
    original_scores, flipped_scores = (
        train_and_score(detections, labels, split, str(tmp_path), STUDY).drop("label")
        for labels in (checks, flipped)
    )
    assert_rows(flipped_scores, collect_rows(original_scores))


@pytest.mark.parametrize(
    ("label", "expected"), [(True, 1.0), (False, 0.0), (None, 0.0)]
)
def test_single_class_training_data_predicts_base_rate(spark, label, expected):
    days = table(
        spark,
        f"{DAYS_SCHEMA}, label boolean",
        [(1, 1, None, label), (9, 3, 2.0, label)],
    )
    scored = StationaryModel.fit(days).score(days).select("probability", "predicted")
    assert_rows(scored, [(expected, expected == 1)] * 2)


def test_day_clusters_are_close_to_best_of_many_kmeans_restarts(spark, data_dir):
    days = estimates.activity_clusters(spark, data_dir).toPandas()
    points = np.c_[np.log(days.n_pings), np.log(days.n_nodes), days.sd_rssi.fillna(0)]
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def sq_distances_to_centroids(labels):
        centroids = np.array(
            [points[labels == k].mean(axis=0) for k in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(60):
        labels = (
            ((points[:, None] - rng.choice(points, 3)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            labels = sq_distances_to_centroids(labels).argmin(axis=1)
        best_inertia = min(
            best_inertia, sq_distances_to_centroids(labels).min(axis=1).sum()
        )

    sq_distances = sq_distances_to_centroids(days.cluster.to_numpy())
    assert (sq_distances.argmin(axis=1) == days.cluster).mean() >= 0.98
    assert sq_distances[np.arange(len(days)), days.cluster].sum() <= 1.25 * best_inertia
    assert days.groupby("cluster").n_nodes.mean().sort_values().index.tolist() == [
        0,
        1,
        2,
    ]


def test_day_clustering_handles_few_distinct_points(spark):
    days = [(5, 1, None)] * 500 + [(5, 2, 1.0), (5, 9, 1.0)]
    for n_rows, clusters in ((500, {0}), (501, {0, 1}), (502, {0, 1, 2})):
        result = cluster_days(table(spark, DAYS_SCHEMA, days[:n_rows]))
        assert {row.cluster for row in result.collect()} == clusters


def test_behaviour_model_detects_simulated_death_times_and_night_rests(spark):
    rng = random.Random(3)
    start = local("2023-06-01 00:00")
    deaths = {
        f"dead {i}": 24 * rng.randint(3, 7) + rng.randint(8, 16) for i in range(12)
    }
    pings = []
    for tag in [*deaths, *(f"alive {i}" for i in range(20))]:
        for hour in range(240):
            is_dead = hour >= deaths.get(tag, math.inf)
            if rng.random() < (0.7 if is_dead or 6 <= hour % 24 < 20 else 0.08):
                ping_time = start + timedelta(hours=hour, minutes=rng.randrange(60))
                if is_dead:
                    signals = {"a": rng.gauss(-73, 1), "b": rng.gauss(-82, 1)}
                else:
                    nodes = rng.sample("abcdefgh", rng.randint(1, 5))
                    signals = {node: rng.gauss(-85, 8) for node in nodes}
                pings += [
                    (ping_time, 1, tag, rssi, node) for node, rssi in signals.items()
                ]
    pings.append((utc("2023-11-05 06:00"), 1, "alive 0", -80.0, "a"))
    series = behaviour.build_hourly_series(table(spark, "detection_store", pings))
    model = behaviour.fit_behaviour_model(series)
    episodes = (
        behaviour.decode_behaviour_episodes(series, model, STUDY.zone)
        .toArrow()
        .to_pylist()
    )

    def get_start_hour(episode):
        return (episode["started_at"] - start) // timedelta(hours=1)

    predicted = {
        e["tag_id"]: get_start_hour(e) for e in episodes if e["presumed_death"]
    }
    assert predicted == pytest.approx(deaths, abs=4)
    assert np.median([abs(predicted[tag] - hour) for tag, hour in deaths.items()]) <= 1
    assert sum(e["n_pings"] for e in episodes) == len(pings)
    resting = [episode for episode in episodes if episode["state"] == "resting"]
    rest_hours = [
        get_start_hour(episode) + hour
        for episode in resting
        for hour in range(episode["n_hours"])
    ]
    assert np.mean([not 6 <= hour % 24 < 20 for hour in rest_hours]) > 0.8


def test_behaviour_states_agree_with_unseen_field_check_labels(spark, season_dir):
    episodes = estimates.behaviour_states(spark, season_dir).toArrow().to_pylist()
    by_tag = group_by(episodes, lambda episode: episode["tag_id"])
    stopped_by_label = {True: [], False: [], None: []}
    for check in read_records(season_dir, "field_checks"):
        noon = check["check_date"] and local(f"{check['check_date']} 12:00")
        stopped_by_label[check["stationary"]] += [
            e["state"] == "stopped"
            for e in by_tag[check["tag_id"]]
            if noon and e["started_at"] <= noon < e["ended_at"]
        ]
    # Some field check labels are wrong, so perfect agreement is not expected.
    assert np.mean(stopped_by_label[True]) > 0.7
    assert np.mean(stopped_by_label[False]) < 0.05


def test_long_gap_is_treated_as_missing_observations_in_one_sequence():
    model = behaviour.BehaviourModel(*behaviour._initial_parameters(), longest_rest=3)
    hours = np.r_[0:200, 240:400]
    symbols = np.random.default_rng(0).integers(1, 16, 360)
    likelihoods = np.ones((400, 3))
    likelihoods[hours] = model.emissions.T[symbols]
    prior, log_likelihood = model.start, 0.0
    for likelihood in likelihoods:
        log_likelihood += math.log(prior @ likelihood)
        prior = (prior * likelihood / (prior @ likelihood)) @ model.transitions

    series = pd.DataFrame({"hours": [hours], "symbols": [symbols]})
    totals = next(behaviour._compute_expected_counts([series], model))["total"]
    assert totals[0] == pytest.approx(log_likelihood)
    assert (totals[1:4].sum(), totals[4:13].sum()) == pytest.approx((1, 399))
