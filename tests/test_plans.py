"""Tests that physical plans scale: scan counts, pruning, predicate pushdown and skew handling."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from radiotrace.operators import positions
from radiotrace.operators.activity import get_yesterday_status
from radiotrace.operators.tracking import filter_before_report_day, get_tracked_pings
from radiotrace.plans.reports import write_daily_report
from radiotrace.queries import activity, movement, nodes
from radiotrace.scaling.joins import join_lookup
from radiotrace.session import settings, get_shared_dir, new_scratch_dir
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.tables import read_table
from tests.support import (
    STUDY,
    every_step_scalable,
    explain_plan,
    roster_of,
    table,
    utc,
)


def find_store_scans(df):
    return [
        section
        for section in explain_plan(df).split("\n\n")
        if "detection_store.parquet" in section
    ]


def test_yesterday_status_prunes_full_scan_to_two_columns(spark, season_dir):
    scans = find_store_scans(activity.yesterday_status(spark, season_dir))
    [full_scan] = [scan for scan in scans if "GreaterThanOrEqual(ping_time" not in scan]
    assert len(scans) == 2
    assert "ReadSchema: struct<ping_time:timestamp,tag_id:string>" in full_scan


def test_medians_of_small_groups_scan_input_once(spark, season_dir):
    health = read_table(spark, season_dir, "node_health")
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    instrumented = health.mapInArrow(count_rows, health.schema).filter(
        "node_id IS NOT NULL"
    )
    assert positions.compute_median_positions(instrumented).count() > 0
    assert n_rows_read.value == health.count()


def test_tag_filter_is_pushed_down_to_every_scan(spark, season_dir):
    scans = find_store_scans(movement.last_seen(spark, season_dir, tags=["A", "B"]))
    assert scans and all("In(tag_id, [A,B])" in scan for scan in scans)


def test_small_roster_avoids_shuffling_or_sorting_pings(spark, season_dir):
    plan = explain_plan(movement.last_observation(spark, season_dir))
    assert not re.search(r"\) (Exchange|Sort|Window)\nInput .*rssi", plan)


def test_date_filter_prunes_store_partitions(spark, tmp_path):
    store = DetectionStore(spark, str(tmp_path))
    pings = [(utc(f"2023-06-{day} 12:00"), 1, "A", -70.0, "n") for day in (10, 19, 25)]
    store.replace(table(spark, "detection_store", pings))
    recent = filter_before_report_day(store.read(), STUDY, since=STUDY.yesterday)
    assert re.search(
        r"PartitionFilters: .*<= 2023-06-20.*>= 2023-06-19", explain_plan(recent)
    )
    assert recent.count() == 1


def test_salted_join_adds_no_extra_scan(spark, season_dir, no_broadcast):
    with every_step_scalable(spark) as plans:
        plans.append(explain_plan(movement.last_seen(spark, season_dir)))
    assert len(re.findall("Location: .*detection_store.parquet", "\n".join(plans))) == 2


def test_report_scans_store_once_and_status_prunes_partitions(spark, tmp_path):
    store = DetectionStore(spark, f"{tmp_path}/store")
    roster = roster_of(spark, {"tag_id": "A"})
    pings = [(utc(f"2023-06-{day} 12:00"), 1, "A", -70.0, "n") for day in (10, 11, 19)]
    store.add(table(spark, "detection_store", pings))
    extents = store.extents()
    empty_node_map = table(spark, "node_map", [])
    ping_scan_pattern = (
        r"(?:PartitionFilters.*\n)?(?:Pushed.*\n)?ReadSchema: struct<ping_time:"
    )
    with every_step_scalable(spark) as plans:
        write_daily_report(
            store.read(),
            roster,
            empty_node_map,
            f"{tmp_path}/out",
            STUDY,
            extents=extents,
        )
    assert len(re.findall(ping_scan_pattern, "\n".join(plans))) == 1

    tracked = get_tracked_pings(store.read(), roster, STUDY, extents=extents)
    [scan] = re.findall(
        ping_scan_pattern, explain_plan(get_yesterday_status(tracked, roster, STUDY))
    )
    assert re.match(r"PartitionFilters: .*<= 2023-06-20.*>= 2023-06-19", scan)


@pytest.mark.parametrize(
    ("query", "spread"),
    [
        (activity.tag_season_summary, r"tag_id\S+ local_date\S+ minute"),
        (activity.twilight_calendar, r"station_id"),
        (movement.tag_groups, r"slot\S+ node_id\S+ _salt"),
        (movement.tag_co_presence, r"slot\S+ node_id\S+ _salt"),
        (movement.tag_lookup, r"tag_id\S+ latest_ping\S+ _salt"),
        (nodes.node_networks, r"ping_time\S+ tag_id\S+ _salt"),
        (nodes.node_fix_quality, r"node_id\S+ _salt"),
    ],
)
def test_skew_prone_keys_are_spread_across_partitions(
    spark, awkward_dir, no_broadcast, query, spread
):
    with every_step_scalable(spark) as plans:
        plans.append(explain_plan(query(spark, awkward_dir)))
    assert re.search(rf"hashpartitioning\({spread}", "\n".join(plans))


def test_repeated_gps_fix_is_spread_across_partitions(spark, no_broadcast, monkeypatch):
    join_results = []

    def spy_join_lookup(*args, **kwargs):
        join_results.append(join_lookup(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(positions, "join_lookup", spy_join_lookup)
    start = utc("2023-06-01")
    health_rows = [
        (start + timedelta(hours=i), "n", 1.0, 2.0, 3.0, "file", 1) for i in range(400)
    ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        positions.compute_fix_quality(table(spark, "node_health", health_rows))
        partition_sizes = (
            join_results[0].groupBy(F.spark_partition_id()).count().collect()
        )
    assert max(size for _, size in partition_sizes) < 150


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_dir(spark) != new_scratch_dir(spark)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
