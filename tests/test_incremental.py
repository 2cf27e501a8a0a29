"""Tests that lookups, reports and roster changes scan only the data they need and stay correct."""

import json
import random
import re
from dataclasses import replace
from datetime import date, timedelta

import duckdb
import pytest

from radiotrace.operators import sightings
from radiotrace.operators.activity import aggregate_daily_activity
from radiotrace.operators.tracking import exclude_report_day, get_tracked_pings
from radiotrace.plans import look_ups
from radiotrace.plans.daily_table import refresh_daily_table
from radiotrace.plans.reports import write_daily_report
from radiotrace.plans.waiting import PendingDetectionStore
from radiotrace.queries import live, live_sql, reports, reports_sql
from radiotrace.schemas import DETECTION_COLUMNS, DETECTIONS_SCHEMA
from radiotrace.sources import versions
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.tables import read_tables
from tests.support import (
    STUDY,
    assert_matches_sql,
    assert_rows,
    files_in,
    local,
    roster_of,
    collect_rows,
    table,
    utc,
)


def make_pings(spark, *rows):
    """Build a detections DataFrame from (tag, day of June, local time, optional RSSI) tuples."""
    return table(
        spark,
        DETECTIONS_SCHEMA,
        [
            (local(f"2023-06-{day:02} {time}"), 1, tag, float(*rssi or [-70]), "n")
            for tag, day, time, *rssi in rows
        ],
    )


def june(day):
    return date(2023, 6, day)


def power_cut(*_):
    raise OSError("power cut")


@pytest.fixture
def opened(monkeypatch):
    """Return a function giving the partition day of each store file listed since its last call."""
    original_load, paths = DetectionStore._load, set()

    def spy_load(store, folders):
        df = original_load(store, folders)
        paths.update(df.inputFiles())
        return df

    def pop_scanned_days():
        days = sorted(
            int(re.search(r"utc_date=2023-06-(\d\d)", path)[1]) for path in paths
        )
        paths.clear()
        return days

    monkeypatch.setattr(DetectionStore, "_load", spy_load)
    return pop_scanned_days


@pytest.fixture
def store(spark, tmp_path):
    """Indexed store with two pings a day from 2 June: A to the 19th, B to the 5th, C to the 9th."""
    tag_days = [
        (tag, day)
        for tag, last_day in zip("ABC", (19, 5, 9))
        for day in range(2, last_day + 1)
    ]
    detections = DetectionStore(spark, f"{tmp_path}/store")
    detections.replace(
        make_pings(
            spark,
            *((*tag_day, time) for tag_day in tag_days for time in ("08:00", "12:00")),
        )
    )
    detections.index()
    return detections


@pytest.fixture
def roster(spark):
    return roster_of(spark, {"tag_id": "A"}, {"tag_id": "B"})


def test_tag_lookup_scans_only_partitions_of_last_detection_day(
    spark, store, roster, opened
):
    store.add(
        make_pings(spark, ("B", 5, "19:50"), ("B", 5, "20:10"), ("A", 7, "09:00"))
    )
    store.index()
    opened()
    windows_df = look_ups.read_final_windows(
        store, roster, STUDY, "1 hours", ["B", "C", "unknown"]
    )
    assert_rows(
        windows_df.select("ping_time"),
        [(utc("2023-06-05 23:50"),), (utc("2023-06-06 00:10"),)],
    )
    assert opened() == [5, 5, 6]


def test_lookup_requests_scan_only_partitions_containing_results(
    spark, store, roster, opened
):
    request_rows = [
        ("A", june(11)),
        ("B", june(30)),
        ("B", june(1)),
        ("C", june(8)),
        (None, None),
    ]
    requests = table(spark, "tag_id string, check_date date", request_rows)
    nodes = table(spark, "node_map", [])
    results = collect_rows(
        look_ups.run_look_ups(store, roster, requests, nodes, STUDY, "1 hours")
    )
    assert opened() == [5, 11]
    all_pings = get_tracked_pings(store.read(), roster, STUDY)
    assert_rows(
        sightings.look_up_final_windows(
            all_pings, requests, nodes, STUDY.zone, "1 hours"
        ),
        results,
    )


def count_scanned_rows(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_tag_filter_skips_non_matching_row_groups(spark, tmp_path):
    many_tags_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "timestamp_seconds(1686000000 + id % 1000) AS ping_time",
        "id AS radio_id",
        "lpad(id * 7919 % 60000 * 2, 8, '0') AS tag_id",
        "-70D AS rssi",
        "'n' AS node_id",
    )
    store = DetectionStore(spark, str(tmp_path))
    spark.conf.set("parquet.block.size", str(64 << 10))
    try:
        store.replace(many_tags_df)
    finally:
        spark.conf.unset("parquet.block.size")
    assert 0 < count_scanned_rows(store.read().filter("tag_id = '00060000'")) < 6000
    # This ID is within a row group's min/max range and there is no dictionary encoding,
    # so only the Bloom filter can rule it out.
    assert count_scanned_rows(store.read().filter("tag_id = '00060001'")) == 0
    column_chunks = f"parquet_metadata('{tmp_path}/*/utc*/*.parquet') WHERE path_in_schema = 'tag_id'"
    bloom_filter_only = (
        "bloom_filter_offset > 0 AND NOT contains(encodings, 'DICTIONARY')"
    )
    assert duckdb.sql(
        f"SELECT DISTINCT {bloom_filter_only} FROM {column_chunks}"
    ).fetchall() == [(True,)]


def test_incremental_refresh_scans_only_affected_partitions_and_matches_full_recompute(
    spark, store, roster, opened, tmp_path
):
    def refresh_and_verify(day, roster_df):
        """Refresh, compare with a full recompute, and return the scanned days and the changes."""
        study = replace(STUDY, report_day=june(day))
        store.index()
        opened()
        daily_df, changes, _ = refresh_daily_table(
            store, roster_df, f"{tmp_path}/days", study
        )
        scanned_days = opened()
        all_pings = exclude_report_day(
            get_tracked_pings(store.read(), roster_df, study), study
        )
        assert_rows(daily_df, collect_rows(aggregate_daily_activity(all_pings)))
        counts = changes.selectExpr("tag_id", "day(local_date)", "n_before", "n_pings")
        return scanned_days, collect_rows(counts)

    assert refresh_and_verify(19, roster)[0] == list(range(2, 20))

    # Add a new day and a late-arriving file. Yesterday's aggregate was computed while it was
    # the report day, and is reused.
    store.add(make_pings(spark, ("A", 20, "08:00"), ("A", 10, "09:00", -50)))
    assert refresh_and_verify(20, roster) == (
        [10, 10, 20],
        [("A", 10, 2, 3), ("A", 19, 0, 2)],
    )

    # A late-arriving first ping shifts the warm-up period, so a previously excluded ping now
    # counts in a partition that received no new rows.
    store.add(make_pings(spark, ("B", 1, "12:00")))
    assert refresh_and_verify(20, roster) == ([1, 2], [("B", 2, 1, 2)])

    # Mark one tag as recovered and add another to the roster.
    recovered = {"tag_id": "B", "recovered_on": "2023-06-06 9:00"}
    updated_roster = roster_of(spark, {"tag_id": "A"}, recovered, {"tag_id": "C"})
    scanned_days, changes = refresh_and_verify(20, updated_roster)
    assert scanned_days == list(range(2, 10))
    removals = [("B", day, 2, 0) for day in range(2, 6)]
    assert changes == removals + [
        ("C", day, 0, 1 if day == 2 else 2) for day in range(2, 10)
    ]

    # Apply a correction that leaves the day's count and its first and last ping times unchanged.
    corrected = make_pings(spark, ("A", 15, "12:00", -40))
    store.amend(
        store.read().join(corrected, "ping_time", "left_anti"), corrected, corrected
    )
    assert refresh_and_verify(20, updated_roster) == ([15], [])


def test_failed_refresh_preserves_previous_table(
    spark, store, roster, tmp_path, monkeypatch
):
    folder = f"{tmp_path}/days"
    next_day_study = replace(STUDY, report_day=june(21))
    previous_df = refresh_daily_table(store, roster, folder, STUDY).days
    rows = collect_rows(previous_df)
    store.add(make_pings(spark, ("A", 20, "08:00")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(versions, "create_marker", power_cut)
        refresh_daily_table(store, roster, folder, next_day_study)
    assert (
        collect_rows(previous_df) == rows
        and len(versions.VersionLog(spark, folder).current()) == 1
    )
    changes = refresh_daily_table(store, roster, folder, next_day_study).changes
    assert_rows(changes, [("A", june(20), 0, 1, 1, None)])


def test_repeated_refresh_writes_nothing_and_returns_same_days(
    spark, awkward_dir, tmp_path
):
    reports.daily_report_refresh(spark, awkward_dir, folder=str(tmp_path))
    files_before = files_in(tmp_path / "daily_table")
    rerun_df = reports.daily_report_refresh(spark, awkward_dir, folder=str(tmp_path))
    assert_matches_sql(rerun_df, reports_sql.RESTATED_DAYS, awkward_dir)
    assert files_in(tmp_path / "daily_table") == files_before


def test_incremental_report_matches_full_recompute(spark, awkward_dir, tmp_path):
    detections, *dim_tables = read_tables(
        spark, awkward_dir, "detection_store", "tag_roster", "node_map"
    )
    is_late = "ping_time > '2023-06-19 12:00:00Z' AND tag_id < 'A' OR hash(ping_time) % 40 = 0"
    store = DetectionStore(spark, f"{tmp_path}/store")
    store.replace(detections.distinct().filter(f"NOT ({is_late})"))
    previous_study = replace(
        STUDY, report_day=STUDY.yesterday, warm_up=timedelta(hours=2)
    )
    write_daily_report(store, *dim_tables, f"{tmp_path}/kept", previous_study)
    store.add(detections.filter(is_late))
    incremental_report = write_daily_report(
        store, *dim_tables, f"{tmp_path}/kept", STUDY
    )
    full_report = write_daily_report(
        detections.distinct(), *dim_tables, f"{tmp_path}/new", STUDY
    )
    for name, expected_df in full_report.items():
        assert incremental_report[name].dtypes == expected_df.dtypes
        assert_rows(incremental_report[name], collect_rows(expected_df))


@pytest.fixture
def restarted(spark, tmp_path):
    """Return a function that reopens the pending store, simulating a restart.

    Tag A is on the roster; detections of B and a foreign tag are pending.
    """

    def reopen():
        return PendingDetectionStore(
            DetectionStore(spark, f"{tmp_path}/kept"), f"{tmp_path}/feed", STUDY
        )

    reopen().apply_roster(roster_of(spark, {"tag_id": "A"}))
    tag_days = [
        ("A", 2),
        ("B", 3),
        ("B", 6),
        *(("foreign", day) for day in range(2, 9)),
    ]
    reopen().store_or_hold(
        make_pings(spark, *((*tag_day, "12:00") for tag_day in tag_days))
    )
    return reopen


def test_roster_with_unchanged_deployments_reads_no_pending_rows(
    spark, restarted, opened, tmp_path
):
    files_before = files_in(tmp_path)
    equivalent_roster = roster_of(
        spark, {"tag_id": "A", "notes": "seen"}, {"tag_id": "A"}, {"tag_id": None}
    )
    assert restarted().apply_roster(equivalent_roster).isEmpty()
    assert opened() == [] and files_in(tmp_path) == files_before


def test_new_roster_entry_reads_only_pending_rows_for_its_tag(
    spark, restarted, monkeypatch
):
    original_read_indexed = DetectionStore.read_indexed
    candidates = []

    def spy_read_indexed(pending_store, entries):
        df = original_read_indexed(pending_store, entries)
        candidates.extend(collect_rows(df.select(*DETECTION_COLUMNS)))
        return df

    monkeypatch.setattr(DetectionStore, "read_indexed", spy_read_indexed)
    extended_roster = roster_of(
        spark, {"tag_id": "A"}, {"tag_id": "B", "deploy_date": june(5)}
    )
    assert collect_rows(restarted().apply_roster(extended_roster)) == candidates
    assert candidates == collect_rows(make_pings(spark, ("B", 6, "12:00")))
    assert_rows(
        restarted().read().groupBy("tag_id").count(), [("B", 1), ("foreign", 7)]
    )


def test_restored_roster_entry_admits_pending_pings_after_crash(
    spark, restarted, monkeypatch
):
    restarted().apply_roster(roster_of(spark))
    restarted().store_or_hold(make_pings(spark, ("A", 9, "12:00")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DetectionStore, "amend", power_cut)
        restarted().apply_roster(roster_of(spark, {"tag_id": "A"}))
    restarted().apply_roster(roster_of(spark, {"tag_id": "A"}))
    assert_rows(restarted().store.read().select("utc_date"), [(june(2),), (june(9),)])
    assert restarted().read().filter("tag_id = 'A'").isEmpty()


def test_pending_partition_is_rewritten_only_once_half_its_rows_are_admitted(
    spark, restarted, tmp_path
):
    def apply_roster_and_read_pending(tags):
        restarted().apply_roster(roster_of(spark, *({"tag_id": tag} for tag in tags)))
        return restarted().read().filter("utc_date = '2023-06-04'").select("tag_id")

    restarted().store_or_hold(make_pings(spark, *((tag, 4, "12:00") for tag in "CDE")))
    pending_log = versions.VersionLog(spark, f"{tmp_path}/feed/waiting")
    versions_before = pending_log.current()
    assert_rows(apply_roster_and_read_pending("AC"), [("D",), ("E",), ("foreign",)])
    assert pending_log.current() == versions_before
    assert_rows(apply_roster_and_read_pending("ACD"), [("E",), ("foreign",)])
    assert len(pending_log.current()) == len(versions_before) + 1
    assert DetectionStore(spark, f"{tmp_path}/feed/admitted").read().isEmpty()


def test_pending_store_matches_reference_model_across_roster_changes(spark, tmp_path):
    rng, stored, pending = random.Random(0), set(), set()
    tag_days = [(tag, day) for tag in ("A", "B", "x", "y", "z") for day in (2, 3, 4)]
    for roster_tags in ("", "A", "B", "AB"):
        pending_store = PendingDetectionStore(
            DetectionStore(spark, f"{tmp_path}/kept"), f"{tmp_path}/feed", STUDY
        )
        pending_store.apply_roster(
            roster_of(spark, *({"tag_id": tag} for tag in roster_tags))
        )
        batch = rng.sample(tag_days, 11)
        pending_store.store_or_hold(
            make_pings(spark, *((*ping, "12:00") for ping in batch))
        )
        admitted = {
            (tag, day) for tag, day in pending.union(batch) if tag in roster_tags
        }
        stored, pending = stored | admitted, pending.union(batch) - admitted
        for df, expected in (
            (pending_store.store.read(), stored),
            (pending_store.read(), pending),
        ):
            assert_rows(df.selectExpr("tag_id", "day(utc_date)"), sorted(expected))


def test_backlog_is_committed_in_size_limited_micro_batches(
    spark, awkward_dir, tmp_path
):
    [health_df] = read_tables(spark, awkward_dir, "node_health")
    health_df.repartition(6).write.parquet(f"{tmp_path}/node_health.parquet")
    file_sizes = {
        file.name: file.stat().st_size for file in tmp_path.glob("*/*.parquet")
    }
    max_bytes = 2 * max(file_sizes.values())
    status_df = live.stream_node_status(
        spark, str(tmp_path), str(tmp_path), batch_bytes=max_bytes
    )
    assert_matches_sql(status_df, live_sql.NODE_STATUS, awkward_dir)
    logs = tmp_path.glob("node_status/progress/sources/0/[0-9]*")
    batches = [map(json.loads, log.read_text().splitlines()[1:]) for log in logs]
    batch_sizes = [
        sum(file_sizes[file["path"].rpartition("/")[2]] for file in batch)
        for batch in batches
    ]
    assert len(batch_sizes) == 3 and max(batch_sizes) <= max_bytes
