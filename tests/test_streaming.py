"""Test that streaming jobs match the batch SQL results despite out-of-order data and crashes."""

import os
import random
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from radiotrace.plans.ledger import FileLedger
from radiotrace.queries import ingest_sql, live_sql
from radiotrace.queries.inputs import open_store
from radiotrace.sources import csv_files
from radiotrace.sources.downloads import TableDownloads
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.tables import read_table, read_tables, stream_table
from radiotrace.streaming import upserts
from radiotrace.streaming.activity import LiveDailyActivity, StationaryAlerts
from radiotrace.streaming.feeds import (
    FileRouter,
    LedgerFeed,
    LiveRosterFeed,
    RosterStreamFeed,
    StoreFeed,
)
from radiotrace.streaming.nodes import NodeStatusBoard
from radiotrace.streaming.sightings import LastSeenBoard, LiveSignalMap, SilenceAlerts
from radiotrace.streaming.upserts import UpsertTable
from tests.brute_force import group_by
from tests.support import (
    STUDY,
    arrow_table,
    assert_matches_sql,
    assert_rows,
    local,
    read_records,
    roster_of,
    roster_rows,
    table,
    utc,
)


class Inbox:
    """Streaming source directory for one table. Each new file has an older mtime than the last."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.folder = str(folder)
        self.name = name
        self.files = Path(folder, f"{name}.parquet")
        self.files.mkdir(parents=True)

    def deliver(self, rows):
        file_index = len(list(self.files.iterdir()))
        temp_path = self.files / f"_{file_index}"
        pq.write_table(arrow_table(self.name, rows), temp_path)
        mtime = temp_path.stat().st_mtime - file_index * 60 * 86_400
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self.files / f"{file_index}.parquet")
        return self.stream()

    def stream(self):
        return stream_table(self.spark, self.folder, self.name, max_files_per_batch=1)


def make_pings(tag_id, *timestamps, node="n", rssi=-70.0):
    return [(ts, 1, tag_id, rssi, node) for ts in timestamps]


def make_job(kind, spark, data_dir, folder):
    roster_df = read_table(spark, data_dir, "tag_roster")
    if kind is StoreFeed:
        store = open_store(spark, data_dir, folder, drop_repeats=True)
        return StoreFeed(store, roster_df, folder, STUDY)
    if kind is LedgerFeed:
        landed_df, downloads_df = read_tables(
            spark, data_dir, "landed_files", "station_downloads"
        )
        return LedgerFeed(
            FileLedger(spark, folder), TableDownloads(downloads_df), landed_df
        )
    if kind is LiveSignalMap:
        return LiveSignalMap(
            roster_df, read_table(spark, data_dir, "node_map"), folder, STUDY
        )
    if kind is SilenceAlerts:
        return SilenceAlerts(roster_df, folder, STUDY, until=utc("2023-06-20 13:00"))
    if kind in (FileRouter, NodeStatusBoard):
        return kind(spark, folder)
    return kind(roster_df, folder, STUDY)


JOBS = {
    StoreFeed: ("raw_detections", ingest_sql.MERGED_STORE),
    LedgerFeed: ("file_manifests", live_sql.FILE_LEDGER),
    FileRouter: ("station_downloads", live_sql.ROUTED_FILES),
    LiveDailyActivity: ("detection_store", live_sql.ACTIVITY_OF_ALL_DAYS),
    StationaryAlerts: ("detection_store", live_sql.STATIONARY_ALERTS),
    LastSeenBoard: ("detection_store", live_sql.LAST_SEEN_BOARD),
    LiveSignalMap: ("detection_store", live_sql.NEWEST_SIGNAL_MAP),
    SilenceAlerts: ("detection_store", live_sql.SILENCE_ALERTS),
    NodeStatusBoard: ("node_health", live_sql.NODE_STATUS),
}


@pytest.mark.parametrize("kind", JOBS)
def test_matches_sql_with_out_of_order_data_restarts_and_replay(
    spark, awkward_dir, tmp_path, kind
):
    table_name, expected_sql = JOBS[kind]
    rng = random.Random(1)
    batch_by_file = kind is StoreFeed
    batches = group_by(
        read_records(awkward_dir, table_name),
        lambda row: (
            row["file_name"]
            if batch_by_file
            else rng.choices(range(4), [1, 2, 3, 4])[0]
        ),
    )
    first_batch, second_batch, *remaining_batches = sorted(batches.values(), key=len)
    inbox = Inbox(spark, tmp_path / "in", table_name)

    def restart_job():
        return make_job(kind, spark, awkward_dir, str(tmp_path / "out"))

    restart_job().catch_up(inbox.deliver(first_batch))

    def update_then_crash(batch_df, batch_id):
        restart_job().update(batch_df, batch_id)
        raise OSError("power cut")

    failing_job = restart_job()
    failing_job.update = update_then_crash
    with pytest.raises(Exception, match="power cut"):
        failing_job.catch_up(inbox.deliver(second_batch))

    for batch_rows in remaining_batches:
        inbox.deliver(batch_rows)
    restart_job().catch_up(inbox.stream())
    result_df = restart_job().catch_up(inbox.stream()).read()
    if kind is LedgerFeed:
        result_df = result_df.drop("file_id", "file_path", "sha256", "reason")
    assert_matches_sql(result_df, expected_sql, awkward_dir)


@pytest.mark.parametrize("unfinished", ["warm_ups", "days", "alerts"])
def test_crash_between_commits_does_not_double_count(
    spark, tmp_path, monkeypatch, unfinished
):
    job = StationaryAlerts(
        roster_of(spark, {"tag_id": "A"}), str(tmp_path / "out"), STUDY, 1
    )
    inbox = Inbox(spark, tmp_path / "in", "detection_store")
    job.catch_up(
        inbox.deliver(
            make_pings("A", local("2023-06-10 10:00"), local("2023-06-10 12:00"))
        )
    )
    assert_rows(job.days.read().select("n_pings"), [(1,)])
    original_create_marker = upserts.create_marker

    def fail_for_one_table(session, path, text):
        if f"/{unfinished}/" in path:
            raise OSError("power cut")
        original_create_marker(session, path, text)

    # The late 08:00 ping moves the warm-up period earlier, so the 10:00 ping now counts.
    late_pings = make_pings("A", local("2023-06-10 08:00"), local("2023-06-10 13:00"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(upserts, "create_marker", fail_for_one_table)
        job.catch_up(inbox.deliver(late_pings))
    assert_rows(job.catch_up(inbox.stream()).read().select("n_days"), [(1,)])
    assert_rows(job.days.read().select("n_pings"), [(3,)])


def test_late_ping_retracts_stationary_alert(spark, tmp_path):
    job = StationaryAlerts(
        roster_of(spark, {"tag_id": "A"}), str(tmp_path / "out"), STUDY
    )
    inbox = Inbox(spark, tmp_path / "in", "detection_store")
    ping_times = [local(f"2023-06-{day} 12:00") for day in range(10, 14)]
    job.catch_up(inbox.deliver(make_pings("A", *ping_times)))
    assert_rows(job.read(), [("A", ping_times[1].date(), ping_times[3].date(), 3)])
    job.catch_up(inbox.deliver(make_pings("A", ping_times[2], rssi=-99.0)))
    assert_rows(job.read(), [])


def test_pings_close_and_retract_silence_alerts_without_restart(spark, tmp_path):
    days = [utc(f"2023-06-{day} 12:00") for day in range(10, 14)]
    job = SilenceAlerts(
        roster_of(spark, {"tag_id": "A"}), str(tmp_path / "out"), STUDY, days[3]
    )
    inbox = Inbox(spark, tmp_path / "in", "detection_store")
    query = job.follow(inbox.stream(), "100 milliseconds")
    try:
        for day, expected in (
            (0, [("A", days[0], None)]),
            (2, [("A", days[0], days[2])]),
            (1, []),
        ):
            inbox.deliver(make_pings("A", days[day]))
            query.processAllAvailable()
            assert_rows(job.read(), expected)
    finally:
        query.stop()


def test_signal_map_handles_window_repeated_by_dst_fall_back(spark, tmp_path):
    nodes_df = table(spark, "node_map", [(node, 1, 0.0, 0.0) for node in "abc"])
    job = LiveSignalMap(
        roster_of(spark, {"tag_id": "A"}), nodes_df, str(tmp_path / "out"), STUDY
    )
    inbox = Inbox(spark, tmp_path / "in", "detection_store")
    inbox.deliver(make_pings("A", utc("2023-06-01"), utc("2023-11-05 05:10"), node="a"))
    for time, node, expected in (
        ("05:50", "b", "b"),
        ("06:10", "c", "ac"),
        ("09:00", "unmapped", ""),
    ):
        job.catch_up(
            inbox.deliver(make_pings("A", utc(f"2023-11-05 {time}"), node=node))
        )
        assert_rows(job.read().select("node_id"), [(node_id,) for node_id in expected])


def test_upsert_is_idempotent_and_preserves_previous_version(spark, tmp_path):
    schema = "key int, value int"
    upsert_table = UpsertTable(spark, str(tmp_path), ["key"], schema)
    keys_df = table(spark, "key int", [(0,), (1,), (2,)])
    expected = []
    for batch_id in range(6):
        previous, rows = expected, (
            [(batch_id % 3, batch_id), (batch_id % 3, -batch_id - 1)]
            if batch_id != 4
            else []
        )
        expected = [row for row in previous if row[0] != batch_id % 3] + rows
        for _ in range(2):
            upsert_table.replace(
                batch_id,
                table(spark, schema, rows),
                keys_df.filter(f"key = {batch_id % 3}"),
            )
        assert_rows(upsert_table.before(batch_id, keys_df), previous)
        assert_rows(upsert_table.read(), expected)
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        upsert_table.replace(0, table(spark, schema, [(0, 0)]), keys_df)


def test_upsert_io_per_batch_does_not_grow_with_history(spark, tmp_path):
    schema = "day date, tag_id string"
    daily_table = UpsertTable(spark, str(tmp_path), ["day", "tag_id"], schema)
    seen_files = set()
    for batch_id in range(42):
        day = date(2023, 5, 1) + timedelta(days=batch_id // 2)
        updates_df = table(spark, schema, [(day, "AB"[batch_id % 2])])
        assert (
            len(daily_table.before(batch_id, updates_df).inputFiles()) == batch_id % 2
        )
        daily_table.replace(batch_id, updates_df, updates_df)
        [new_file] = set(tmp_path.rglob("*.parquet")) - seen_files
        assert (
            f"part={day}" in new_file.parts
            and pq.read_metadata(new_file).num_rows == 1 + batch_id % 2
        )
        seen_files.add(new_file)
    assert daily_table.read().count() == 42


def test_upsert_table_adds_buckets_as_it_grows_to_limit_write_amplification(
    spark, tmp_path
):
    upsert_table = UpsertTable(
        spark, str(tmp_path), ["tag_id"], "tag_id string, batch int"
    )
    for batch_id, n_tags in enumerate((10, 30_000, 50)):
        ids_df = spark.range(5 * batch_id, n_tags)
        tags_df = ids_df.selectExpr("string(id) AS tag_id", f"{batch_id} AS batch")
        upsert_table.replace(batch_id, tags_df, tags_df)
    initial_files, rebucketed_files, rewritten_files = (
        list(tmp_path.glob(f"batch-{i}-*/*/*.parquet")) for i in range(3)
    )
    assert (len(initial_files), len(rebucketed_files)) == (1, 256) and len(
        rewritten_files
    ) <= 40
    assert sum(pq.read_metadata(path).num_rows for path in rewritten_files) < 40 * 128
    assert_rows(
        upsert_table.read().groupBy("batch").count(), [(0, 5), (1, 29_955), (2, 40)]
    )


def test_tag_added_to_roster_mid_stream_loses_no_pings(spark, tmp_path):
    roster_path = tmp_path / "tags.csv"
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    store = DetectionStore(spark, str(tmp_path / "store"))
    load_roster = partial(csv_files.read_roster_sheets, spark, str(roster_path))
    feed = LiveRosterFeed(store, load_roster, str(tmp_path / "feed"), STUDY)
    query = feed.follow(
        csv_files.stream_raw_folder(spark, str(raw_dir)), "100 milliseconds"
    )
    try:
        for hour, roster_tags, expected_tags in ((10, "A", "A"), (11, "AB", "AABB")):
            roster_path.write_text(
                "tag_id,date,time"
                + "".join(f"\n{tag},2023-06-01,8:00" for tag in roster_tags)
            )
            lines = (f"\n2023-06-02 {hour}:00:00,1,{tag},-70,n,1" for tag in "ABC")
            (raw_dir / "_draft").write_text("header" + "".join(lines))
            (raw_dir / "_draft").rename(raw_dir / f"{hour}.csv")
            query.processAllAvailable()
            assert_rows(store.read().select("tag_id"), zip(expected_tags))
    finally:
        query.stop()
    assert_rows(feed.waiting.read().select("tag_id"), zip("CC"))


def test_late_roster_entry_backfills_pending_pings(spark, tmp_path):
    raw_inbox, roster_inbox = (
        Inbox(spark, tmp_path / name, name) for name in ("raw_detections", "tag_roster")
    )

    def run_feed():
        store = DetectionStore(spark, str(tmp_path / "store"))
        feed = RosterStreamFeed(
            store, roster_inbox.stream(), str(tmp_path / "feed"), STUDY
        )
        return feed.catch_up(raw_inbox.stream()).read().select("node_id", "status")

    times_by_node = {
        "early": local("2023-06-01 05:00"),
        "later": local("2023-06-01 07:00"),
    }
    raw_inbox.deliver(
        [
            (ts, None, "A", -70.0, node, 1, "file", 1)
            for node, ts in times_by_node.items()
        ]
    )
    assert_rows(run_feed(), [("early", "waiting"), ("later", "waiting")])
    roster_inbox.deliver(roster_rows({"tag_id": "A"}))
    assert_rows(run_feed(), [("early", "waiting"), ("later", "stored")])


def test_file_router_preserves_names_and_prevents_path_traversal(spark, tmp_path):
    valid_names = ["_x", ".x", "a%b", "a:b", "x.csv.gz"]
    invalid_names = ["../../x", "..", ""]
    stream_df = Inbox(spark, tmp_path / "in", "station_downloads").deliver(
        [(name, 1, "é") for name in valid_names + invalid_names]
    )
    routed_df = FileRouter(spark, str(tmp_path / "out")).catch_up(stream_df).read()
    assert_rows(
        routed_df, [(name, "unrouted", 2) for name in valid_names + invalid_names]
    )
    assert sorted(os.listdir(tmp_path / "out/data/unrouted")) == sorted(valid_names)
    assert sorted(os.listdir(tmp_path / "out")) == ["data", "progress"]
