"""Tests for cleaning, deployments, the detection store, idempotency and failure recovery."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from radiotrace import Study
from radiotrace.operators import cleaning
from radiotrace.operators.roster import (
    attribute_pings_to_deployments,
    validate_roster,
    filter_deployed,
)
from radiotrace.plans import upkeep
from radiotrace.plans.ingest import ingest, ingest_health, sync_files, sync_then_ingest
from radiotrace.plans.reports import ingest_and_report_status
from radiotrace.schemas import DETECTIONS_SCHEMA, RAW_DETECTIONS_SCHEMA
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.versions import read_published
from tests.support import (
    STUDY,
    assert_rows,
    files_in,
    local,
    roster_of,
    collect_rows,
    table,
    utc,
)

NOON = local("2023-06-10 12:00")
NEXT_NOON = local("2023-06-11 12:00")


def make_raw_detections(spark, *rows):
    defaults = {
        "ping_time": NOON,
        "radio_id": 1,
        "tag_id": "A",
        "tag_rssi": -70.0,
        "node_id": "n",
    }
    defaults |= {"validated": 1, "file_name": "one"}
    return table(spark, RAW_DETECTIONS_SCHEMA, [defaults | row for row in rows])


@pytest.fixture
def roster(spark):
    return roster_of(spark, {"tag_id": "A"}, {"tag_id": "A"})


@pytest.fixture
def store(spark, tmp_path):
    rows = [(NOON, None, "A", -70.0, "n"), (NOON, 1, "gone", -9.0, "n")]
    history = table(spark, DETECTIONS_SCHEMA, rows)
    return DetectionStore(spark, str(tmp_path / "store"), history)


def test_deduplication_keeps_strongest_valid_reading(spark):
    readings = cleaning.filter_valid_readings(
        make_raw_detections(
            spark,
            {"tag_rssi": -50.0, "validated": 0},
            {"tag_rssi": -60.0, "radio_id": None},
            {"tag_rssi": -60.0, "radio_id": 3},
            {"tag_rssi": -60.0, "radio_id": 2},
            {"tag_rssi": -70.0, "radio_id": 1},
            {"tag_rssi": -80.0, "radio_id": None, "file_name": "two"},
        )
    )
    assert_rows(
        cleaning.deduplicate_within_files(readings),
        [("one", NOON, 2, "A", -60.0, "n"), ("two", NOON, None, "A", -80.0, "n")],
    )
    assert_rows(
        cleaning.deduplicate_across_files(readings), [(NOON, 2, "A", -60.0, "n", 2)]
    )


def test_deployment_bounds_are_exclusive_and_require_parseable_start(spark):
    roster_df = roster_of(
        spark,
        {"tag_id": "A", "deploy_time": "10:00", "recovered_on": "2023-06-01 12:00"},
        {"tag_id": "A", "deploy_time": "12:00", "recovered_on": "lost"},
        {"tag_id": "B", "deploy_time": "noon"},
        {"tag_id": "C", "deploy_date": date(2022, 6, 1)},
    )
    times = [
        local(f"2023-06-01 {t}")
        for t in ("10:00", "10:00:01", "11:59:59", "12:00", "13:00")
    ]
    rows = [(tag, time) for tag in "ABC" for time in times]
    pings = table(spark, "tag_id string, ping_time timestamp", rows)
    assert_rows(
        filter_deployed(pings, roster_df, STUDY), [("A", times[i]) for i in (1, 2, 4)]
    )


def test_attribution_falls_back_to_earlier_deployment_when_later_one_ends(spark):
    roster_df = roster_of(
        spark,
        {"tag_id": "A", "deploy_date": date(2022, 6, 1)},
        {"tag_id": "A", "deploy_time": "10:00", "recovered_on": "2023-06-01 12:00"},
        {"tag_id": "A", "deploy_time": "10:00", "recovered_on": "2023-06-01 11:00"},
        {"tag_id": None},
    )
    times = ("10:00", "10:30", "10:30", "11:00", "11:30", "12:00", "13:00")
    raw = make_raw_detections(
        spark, *({"ping_time": local(f"2023-06-01 {t}")} for t in times)
    )
    attributed_df = attribute_pings_to_deployments(raw, roster_df, STUDY.zone)
    assert_rows(
        attributed_df.select("roster_row", "n_pings"), [(1, 3), (2, 2), (3, 1), (4, 0)]
    )


def test_validate_roster_reports_invalid_entries(spark):
    roster_df = roster_of(
        spark,
        {"tag_id": "0000000A", "recovered_on": "2023-06-01 7:00"},
        {
            "tag_id": "0000000A",
            "deploy_time": "7:00",
            "recovered_on": "2023-06-01 20:00",
        },
        {
            "tag_id": "0000000A",
            "deploy_time": "8:00",
            "recovered_on": "2023-06-01 9:00",
        },
        {"tag_id": "0000000A", "deploy_time": "10:00", "recovered_on": "?"},
        {
            "tag_id": "0000000A",
            "deploy_time": "11:00",
            "recovered_on": "2023-06-01 11:00",
        },
        {"tag_id": "0000000A\n", "deploy_time": "25:10"},
    )
    assert_rows(
        validate_roster(roster_df, STUDY.zone).drop("tag_id"),
        [(row, "overlap") for row in (2, 3, 4)]
        + [(4, "bad_end"), (5, "empty_interval"), (6, "bad_tag"), (6, "bad_start")],
    )


def test_audit_assigns_first_matching_rejection_reason(spark, roster, tmp_path):
    raw = make_raw_detections(
        spark,
        *[{"tag_id": None, "node_id": None}] * 2,
        {"tag_rssi": None, "validated": 0},
        *[{"validated": None, "tag_rssi": -1.0}] * 3,
        {"tag_rssi": -80.0},
        {"ping_time": None},
        {},
    )
    assert_rows(
        upkeep.audit_raw_rows(raw, roster, str(tmp_path), STUDY),
        [("one", 9, 2, 1, 2, 1, 1, 1, 1)],
    )
    quarantine = read_published(spark, str(tmp_path)).filter("reason = 'weaker'")
    assert_rows(
        quarantine.select("file_name", "tag_rssi", "n_copies"), [("one", -80.0, 1)]
    )


def test_ingest_appends_only_new_rows_and_leaves_existing_files_unchanged(
    spark, roster, store
):
    raw = make_raw_detections(
        spark,
        {"radio_id": None},
        {"node_id": "m"},
        {"node_id": "m", "file_name": "two"},
    )
    added = store.read_parts([ingest(raw, roster, store, STUDY)])
    assert_rows(added, [(NOON, 1, "A", -70.0, "m", NOON.date())])
    before = files_in(store.versions.folder)

    assert store.read_parts([ingest(raw, roster, store, STUDY)]).count() == 0
    ingest(make_raw_detections(spark, {"ping_time": NEXT_NOON}), roster, store, STUDY)

    after = files_in(store.versions.folder)
    assert before.items() <= after.items()
    partitions = {
        path.parent.name
        for path in after.keys() - before.keys()
        if path.suffix == ".parquet"
    }
    assert partitions == {"utc_date=2023-06-11"}
    assert DetectionStore(spark, store.versions.folder).read().count() == 4


def test_ingest_rejects_schema_mismatch_before_writing(spark, roster, store):
    numeric_ids = (
        make_raw_detections(spark, {})
        .withColumn("tag_id", F.lit(71e203))
        .drop("validated")
    )
    with pytest.raises(
        ValueError, match="tag_id should be string but is double.*validated"
    ):
        ingest(numeric_ids, roster, store, STUDY)
    assert not store.versions.current()


def test_failed_write_leaves_store_unchanged(spark, roster, store):
    ingest(make_raw_detections(spark, {}), roster, store, STUDY)
    before = collect_rows(store.read())
    failing_df = store.read().withColumn(
        "rssi", F.expr("if(rssi < 0, raise_error('disk full'), 0D)")
    )
    for write in (store.replace, store.add):
        with pytest.raises(Exception, match="disk full"):
            write(failing_df)
    # Simulate a killed application: data files without a commit marker.
    store.read().write.partitionBy("utc_date").parquet(
        f"{store.versions.folder}/version=9"
    )
    assert collect_rows(store.read()) == before

    ingest(make_raw_detections(spark, {"node_id": "m"}), roster, store, STUDY)
    assert store.read().count() == len(before) + 1


def test_backfill_corrects_store_and_is_idempotent(spark, roster, store, tmp_path):
    raw = make_raw_detections(spark, {"node_id": "m"})
    changelog_dir = str(tmp_path / "changes")
    assert_rows(
        upkeep.backfill(store, raw, roster, changelog_dir, STUDY).select(
            "action", "tag_id", "node_id"
        ),
        [("insert", "A", "m"), ("delete", "gone", "n")],
    )
    assert_rows(store.read().select("tag_id", "node_id"), [("A", "m"), ("A", "n")])
    assert upkeep.backfill(store, raw, roster, changelog_dir, STUDY).count() == 0


def test_compaction_keeps_strongest_reading_and_is_idempotent(
    spark, roster, store, tmp_path
):
    ingest(
        make_raw_detections(spark, {}, {"tag_rssi": -75.0, "file_name": "two"}),
        roster,
        store,
        STUDY,
    )
    changelog_dir = str(tmp_path / "changes")
    assert_rows(
        upkeep.compact(store, changelog_dir), [(NOON, 1, "A", -70.0, "n", 2, 5.0)]
    )
    assert store.read().count() == 2
    assert upkeep.compact(store, changelog_dir).count() == 0


def test_backfill_rewrites_only_affected_partitions_and_can_empty_one(
    spark, roster, store, tmp_path
):
    raw = make_raw_detections(spark, {"ping_time": NEXT_NOON})
    ingest(raw, roster, store, STUDY)
    before = files_in(store.versions.folder)

    later_start_roster = roster_of(
        spark, {"tag_id": "A", "deploy_date": NEXT_NOON.date()}
    )
    assert (
        upkeep.backfill(
            store, raw, later_start_roster, str(tmp_path / "changes"), STUDY
        ).count()
        == 2
    )
    assert_rows(store.read().select("ping_time"), [(NEXT_NOON,)])
    new_files = files_in(store.versions.folder).keys() - before.keys()
    assert not [path for path in new_files if path.suffix == ".parquet"]

    ingest(make_raw_detections(spark, {"radio_id": None}), roster, store, STUDY)
    assert_rows(store.read().select("ping_time"), [(NOON,), (NEXT_NOON,)])


def test_bundling_increments_neither_loses_rows_nor_restores_deleted_rows(
    spark, roster, tmp_path
):
    store = DetectionStore(spark, str(tmp_path / "store"), bundle_every=3)
    for rssi in (-80.0, -70.0):
        ingest(make_raw_detections(spark, {"tag_rssi": rssi}), roster, store, STUDY)
    upkeep.compact(store, str(tmp_path / "changes"))
    for node in "ab":
        ingest(make_raw_detections(spark, {"node_id": node}), roster, store, STUDY)

    extents = [version.extent for version in store.versions.current()]
    assert extents == ["amendment", "bundle", "increment"]
    assert_rows(
        store.read().select("node_id", "rssi"), [(node, -70.0) for node in "abn"]
    )


def make_listings_and_downloads(spark, bodies, held=()):
    """Build the manifest, landed-file and download DataFrames for a file sync.

    One manifest lists the files in `bodies` and the other is truncated.
    `held` gives the paths of files that have already landed.
    """
    manifest = json.dumps(
        {"files": {"data": [{"id": "7", "name": name} for name in bodies]}}
    )
    return (
        table(
            spark,
            "file_manifests",
            [(1, 1, NOON, manifest), (2, 1, NOON, manifest[:-1])],
        ),
        table(spark, "landed_files", [(path, NOON, 0) for path in held]),
        table(
            spark,
            "station_downloads",
            [(name, 1, body) for name, body in bodies.items()],
        ),
    )


def test_sync_lands_files_unchanged_once_and_leaves_missing_files_pending(
    spark, tmp_path
):
    bodies = {
        "s.raw.1.csv": "\ufeffé\r\n",
        "s.gps.1.csv": "",
        "s.raw.2.csv": None,
        "boot": "x",
    }
    inputs = make_listings_and_downloads(
        spark, bodies | {"s.raw.0.csv": "x"}, held=["old/s.raw.0.csv"]
    )
    pending = [("s.raw.2.csv", "missing"), ("boot", "no_kind")]

    first_sync = sync_files(*inputs, str(tmp_path)).select("file_name", "status")
    assert_rows(
        first_sync, [("s.raw.1.csv", "landed"), ("s.gps.1.csv", "landed"), *pending]
    )
    landed = files_in(tmp_path / "data")
    assert {str(path.relative_to(tmp_path)): path.read_bytes() for path in landed} == {
        "data/raw/s.raw.1.csv": "\ufeffé\r\n".encode(),
        "data/gps/s.gps.1.csv": b"",
    }
    assert_rows(
        read_published(spark, f"{tmp_path}/unreadable_listings"),
        [(2, "malformed JSON")],
    )

    assert_rows(
        sync_files(*inputs, str(tmp_path)).select("file_name", "status"), pending
    )
    assert files_in(tmp_path / "data") == landed


def test_rerun_ingests_files_landed_by_interrupted_run(spark, roster, store, tmp_path):
    # Synthetic edge-case names: hidden files, path traversal, and a misleading .gz extension.
    preserved_names = ["_s.raw.csv", ".draft-s.raw", "a%b.raw", "s raw+1:[2]%41.csv.gz"]
    names = [*preserved_names, "../../s.raw.csv", "raw" * 100]
    body = "Time,RadioId,TagId,TagRSSI,NodeId,Validated\n2023-06-12T08:00:00Z,1, A ,-60,{},1"
    inputs = make_listings_and_downloads(
        spark, {name: body.format(i) for i, name in enumerate(names)}
    )
    folder = tmp_path / "a project"
    targets = {
        folder / row.target_path for row in sync_files(*inputs, str(folder)).collect()
    }
    assert targets == set(files_in(folder / "data")) and len(targets) == len(names)
    assert {path.name for path in (folder / "data" / "raw").iterdir()} == set(
        preserved_names
    )

    added = sync_then_ingest(*inputs, roster, store, str(folder), STUDY)
    assert_rows(
        added, [(utc("2023-06-12 08:00"), 1, "A", -60.0, node) for node in "012345"]
    )

    versions = store.versions.current()
    assert sync_files(*inputs, str(folder)).count() == 0
    assert sync_then_ingest(*inputs, roster, store, str(folder), STUDY).count() == 0
    assert store.versions.current() == versions


def test_rerun_after_interruption_before_report_does_not_double_count_pings(
    spark, roster, store, tmp_path
):
    raw = make_raw_detections(spark, {"ping_time": NEXT_NOON})
    study = Study(report_day=date(2023, 6, 12))
    ingest(raw, roster, store, study)
    status = ingest_and_report_status(
        raw, roster, store, str(tmp_path / "status"), study
    )
    assert_rows(status.select("tag_id", "n_pings", "closest_node"), [("A", 1, "n")])


def test_extents_update_after_late_arriving_ping_and_backfill(spark, roster, tmp_path):
    store = DetectionStore(spark, str(tmp_path / "store"))
    early_time = local("2023-06-02 12:00")
    ingest(
        make_raw_detections(spark, {}, {"ping_time": NEXT_NOON}), roster, store, STUDY
    )
    assert_rows(store.extents(), [("A", NOON, NEXT_NOON, 2)])
    ingest(make_raw_detections(spark, {"ping_time": early_time}), roster, store, STUDY)
    assert_rows(store.extents(), [("A", early_time, NEXT_NOON, 3)])
    updated_roster = roster_of(
        spark, {"tag_id": "A", "recovered_on": "2023-06-11 8:00"}
    )
    upkeep.backfill(
        store,
        make_raw_detections(spark),
        updated_roster,
        str(tmp_path / "changes"),
        STUDY,
    )
    assert_rows(store.extents(), [("A", early_time, NOON, 2)])


def test_add_leaves_no_checkpoint_files(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("radiotrace-*"))
    DetectionStore(spark, str(tmp_path)).add(
        table(spark, DETECTIONS_SCHEMA, [(NOON, 1, "A", -70.0, "n")])
    )
    assert set(checkpoint_dir.glob("radiotrace-*")) == before


def test_health_ingest_is_idempotent_and_reports_rejected_lines(spark, tmp_path):
    header = "Battery,NodeId,Time,Longitude"
    body = f"{header}\n3.5, 0045 ,2023-06-01T08:00:00Z,x\n{header}\n3.4,NA,,1\n"
    files = [
        ("new.node-health", 2, body),
        ("old.node-health", 1, body),
        ("s.raw", 1, body),
    ]
    existing_row = (NOON, "n", 1.0, 2.0, None, "old.node-health", 1)
    inputs = table(spark, "station_downloads", files), table(
        spark, "node_health", [existing_row, existing_row]
    )
    new_row = (utc("2023-06-01 08:00"), "0045", None, None, 3.5, "new.node-health", 2)
    assert_rows(
        ingest_health(*inputs, str(tmp_path)), [existing_row, existing_row, new_row]
    )
    assert_rows(
        read_published(spark, f"{tmp_path}/rejected_health").select("problem"),
        [("repeats the header",), ("lacks a node",), ("lacks column Latitude",)],
    )
    assert_rows(
        ingest_health(*inputs, str(tmp_path)), [existing_row, existing_row, new_row]
    )


def test_long_species_names_get_distinct_partitions(spark, tmp_path):
    roster = roster_of(
        spark, *({"tag_id": tag, "species": "x" * 300 + tag} for tag in "AB")
    )
    store = DetectionStore(spark, str(tmp_path / "store"))
    ingest_and_report_status(
        make_raw_detections(spark), roster, store, str(tmp_path / "status"), STUDY
    )
    assert len(list(tmp_path.rglob("for_species=*"))) == 2
