"""Tests that pings are shuffled rarely and that partition sizes stay bounded as data grows."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from radiotrace.plans.daily_table import refresh_daily_table
from radiotrace.plans.waiting import PendingDetectionStore
from radiotrace.queries import ingest, ingest_sql, live, reports, reports_sql
from radiotrace.scaling import partitions
from radiotrace.scaling.intervals import UNBOUNDED_END, join_spans
from radiotrace.session import settings
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.tables import read_tables
from tests.support import (
    STUDY,
    assert_matches_sql,
    every_step_scalable,
    sort_rows,
    explain_plan,
    read_records,
    roster_rows,
    collect_rows,
    table,
    utc,
    write_tables,
)

N_PINGS = 400
TASK_SIZE = 40


@pytest.fixture
def study_dir(spark, tmp_path, monkeypatch):
    """Write a study of four tags detected every six hours, with half the raw pings already stored."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", TASK_SIZE)
    times = [utc("2023-06-03") + timedelta(hours=6 * step) for step in range(150)]
    pings = [(time, 1, tag, -70.0, "n") for time in times for tag in "ABCD"]
    return write_tables(
        tmp_path,
        detection_store=pings[:N_PINGS],
        raw_detections=[(*ping, 1, "file", 1) for ping in pings[-N_PINGS:]],
        tag_roster=roster_rows(*({"tag_id": tag} for tag in "ABCD")),
    )


def find_ping_shuffles(plans):
    """Return the input columns and partition count of each shuffle of unaggregated pings."""
    shuffle_pattern = (
        r"\) Exchange\nInput \[\d+\]: (.*ping_time.*)\nArguments: (?:.*, (\d+)\), )?"
    )
    matches = re.findall(shuffle_pattern, "\n".join(plans))
    return [
        (columns, int(n_partitions or 1))
        for columns, n_partitions in matches
        if "node_id" in columns
    ]


def assert_rows_and_shuffles(spark, study_dir, query, sql, n_shuffles):
    """Assert that the query matches the SQL and has `n_shuffles` ping shuffles sized by row count."""
    with every_step_scalable(spark) as plans:
        result = query(spark, study_dir)
    partition_counts = [
        n_partitions
        for _, n_partitions in find_ping_shuffles([*plans, explain_plan(result)])
    ]
    assert (
        len(partition_counts) == n_shuffles
        and min(partition_counts) >= N_PINGS / TASK_SIZE
    )
    assert_matches_sql(result, sql, study_dir)


def find_buffering_operators(plans):
    """For each store write, return the operators that buffer a range partition of pings in memory."""
    write_stages = [
        plan.partition("Exchange")[0] for plan in plans if "rangepartitioning" in plan
    ]
    return [re.findall(r"(HashAggregate|Sort) \(", stage) for stage in write_stages]


def test_refresh_shuffles_pings_only_for_writes(spark, study_dir):
    with every_step_scalable(spark) as plans:
        result = reports.daily_report_refresh(spark, study_dir)
    # Each of the two reports also rebalances its few detail pings to even out file sizes.
    assert sorted(n_partitions for _, n_partitions in find_ping_shuffles(plans)) == [
        1,
        1,
        10,
        10,
        16,
    ]
    assert_matches_sql(result, reports_sql.RESTATED_DAYS, study_dir)


def test_days_too_large_to_broadcast_are_aggregated_map_side(spark, study_dir):
    pings, roster = read_tables(spark, study_dir, "detection_store", "tag_roster")
    store = DetectionStore(spark, f"{study_dir}/store")
    store.replace(pings)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        with every_step_scalable(spark) as plans:
            days = refresh_daily_table(store, roster, f"{study_dir}/days", STUDY).days
    # The only ping shuffle rebalances the reports' few detail pings to even out file sizes.
    assert len(find_ping_shuffles(plans)) == 1
    # Five pings per tag are excluded: one in its warm-up period and four on the report day.
    assert days.groupBy().sum("n_pings").first()[0] == N_PINGS - 4 * 5


def test_live_roster_ingest_shuffles_pings_only_to_clean_store_and_list(
    spark, study_dir
):
    with every_step_scalable(spark) as plans:
        result = live.ingest_live_roster(spark, study_dir)
    assert len(find_ping_shuffles(plans)) == 4
    assert [
        n_partitions for _, n_partitions in find_ping_shuffles([explain_plan(result)])
    ] == [600 / TASK_SIZE]
    assert "Sort" not in explain_plan(result)
    assert_matches_sql(result, ingest_sql.STORED_AND_WAITING, study_dir)


def test_immediately_purged_pending_rows_are_not_recorded_as_admitted(
    spark, study_dir, tmp_path
):
    pings, roster = read_tables(spark, study_dir, "detection_store", "tag_roster")
    pending_store = PendingDetectionStore(
        DetectionStore(spark, f"{study_dir}/store"), study_dir, STUDY
    )
    pending_store.store_or_hold(pings)
    assert (
        pending_store.apply_roster(roster.filter("tag_id <> 'D'")).count()
        == N_PINGS * 3 / 4
    )
    assert pending_store.read().groupBy("tag_id").count().collect() == [
        ("D", N_PINGS / 4)
    ]
    assert not list(tmp_path.glob("admitted/*/utc_date=*"))


def test_ingest_scales_partitions_with_ping_count(spark, study_dir):
    assert_rows_and_shuffles(
        spark, study_dir, ingest.ingest_detections, ingest_sql.MERGED_STORE, 3
    )


def test_streaming_ingest_scales_partitions_with_batch_size(spark, study_dir):
    assert_rows_and_shuffles(
        spark, study_dir, live.ingest_stream, ingest_sql.MERGED_STORE, 3
    )


def test_ingest_then_report_scales_partitions_with_ping_count(spark, study_dir):
    assert_rows_and_shuffles(
        spark, study_dir, reports.ingest_then_report, reports_sql.STATUS_AFTER_INGEST, 3
    )


def test_append_by_date_scales_partitions_with_ping_count(spark, study_dir):
    assert_rows_and_shuffles(
        spark,
        study_dir,
        ingest.store_append_by_date,
        ingest_sql.STORE_GROWTH_BY_DATE,
        3,
    )


def test_hot_key_is_spread_over_more_partitions_than_session_default(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 500)
    pings = table(spark, "tag_id string, t long", [("A", t) for t in range(20_000)])
    pings = pings.withColumn("ping_time", F.timestamp_micros("t"))
    spans = table(
        spark,
        "tag_id string, start long, stop long",
        [("A", 0, 5), ("A", 9, UNBOUNDED_END)],
    )
    joined = join_spans(pings, spans, "tag_id", "ping_time", "inner", small=False)
    partition_sizes = [
        n for _, n in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 - 4 and max(partition_sizes) < 3 * 500


def test_ingest_joins_large_roster_in_one_bounded_shuffle(
    spark, study_dir, no_broadcast
):
    assert_rows_and_shuffles(
        spark, study_dir, ingest.ingest_detections, ingest_sql.MERGED_STORE, 4
    )


def test_streaming_ingest_joins_large_roster_in_one_bounded_shuffle(
    spark, study_dir, no_broadcast
):
    assert_rows_and_shuffles(
        spark, study_dir, live.ingest_stream, ingest_sql.MERGED_STORE, 4
    )


def test_ingest_then_report_joins_large_roster_in_two_bounded_shuffles(
    spark, study_dir, no_broadcast
):
    assert_rows_and_shuffles(
        spark, study_dir, reports.ingest_then_report, reports_sql.STATUS_AFTER_INGEST, 5
    )


def test_append_joins_large_roster_in_one_bounded_shuffle(
    spark, study_dir, no_broadcast
):
    assert_rows_and_shuffles(
        spark,
        study_dir,
        ingest.store_append_by_date,
        ingest_sql.STORE_GROWTH_BY_DATE,
        4,
    )


def test_append_buffers_each_partition_only_once(spark, study_dir, tmp_path):
    with every_step_scalable(spark) as plans:
        result = ingest.store_append_by_date(spark, study_dir, folder=study_dir)
    assert find_buffering_operators(plans) == [["Sort"], ["Sort"]]
    assert_matches_sql(result, ingest_sql.STORE_GROWTH_BY_DATE, study_dir)
    files = [
        pq.ParquetFile(path).read() for path in tmp_path.glob("store/*/*/*.parquet")
    ]
    keys_per_file = [
        [(row["tag_id"], row["ping_time"]) for row in file.to_pylist()]
        for file in files
    ]
    assert keys_per_file and keys_per_file == [sorted(keys) for keys in keys_per_file]


def test_store_add_deduplicates_nulls_nans_and_signed_zeros(spark, tmp_path):
    def make_pings(*readings):
        return [(utc("2023-06-03"), radio, "A", rssi, "n") for radio, rssi in readings]

    nan = float("nan")
    existing = make_pings((None, -70.0), (1, nan), (1, 0.0), (3, -70.0))
    incoming = make_pings(
        (None, -70.0), (1, nan), (1, -0.0), (0, -70.0), (None, nan), (2, -0.0)
    )
    store = DetectionStore(
        spark, str(tmp_path), table(spark, "detection_store", existing)
    )
    added = store.read_parts([store.add(table(spark, "detection_store", incoming * 3))])
    expected = sort_rows(make_pings((0, -70.0), (None, nan), (2, 0.0)))
    assert repr(collect_rows(added.drop("utc_date"))) == repr(expected)


def test_streaming_ingest_buffers_each_partition_only_once(spark, study_dir, tmp_path):
    write_tables(
        tmp_path, detection_store=read_records(study_dir, "detection_store") * 2
    )
    with every_step_scalable(spark) as plans:
        result = live.ingest_stream(spark, study_dir)
    assert find_buffering_operators(plans) == [["Sort"], ["Sort"]]
    assert_matches_sql(result, ingest_sql.MERGED_STORE, study_dir)
