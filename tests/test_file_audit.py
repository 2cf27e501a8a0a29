"""Tests for auditing and restoring landed files, using intact and corrupted synthetic files."""

import gzip
import hashlib

import pytest

from radiotrace.cli import main
from radiotrace.plans.file_audit import audit_files
from radiotrace.plans.ledger import FileLedger
from radiotrace.plans.routine import read_landed_detections
from radiotrace.sources import csv_files
from radiotrace.sources.store import DetectionStore
from tests.support import assert_rows
from tests.test_ledger import (
    truncated_gzip,
    make_downloads,
    make_listing_json,
    make_manifests,
    count_pings_by_node,
    put,
    make_raw_csv,
)


def hash_suffixed_path(kind, name, content):
    return f"data/{kind}.{hashlib.sha256(content).hexdigest()[:16]}/{name}"


def test_audit_classifies_failures_and_restores_files_from_valid_downloads(
    spark, tmp_path
):
    names = [
        "sound.raw",
        "gone.raw",
        "short.raw",
        "edited.raw",
        "lost.raw",
        "refused.raw",
    ]
    bodies = {name: make_raw_csv(name, 3).decode() for name in names}
    ledger = FileLedger(spark, str(tmp_path))
    ledger.sync(make_manifests(spark, names), make_downloads(spark, bodies))
    (tmp_path / "data/raw/gone.raw").unlink()
    corrupted = {
        "short.raw": make_raw_csv("short.raw", 2),
        "edited.raw": make_raw_csv("edited.raw", 3).replace(b"-60", b"-61"),
        "lost.raw": b"",
        "refused.raw": make_raw_csv("refused.raw", 4),
    }
    put(tmp_path / "data/raw", corrupted)

    downloads = make_downloads(
        spark, bodies | {"lost.raw": None, "refused.raw": "Try again later"}
    )
    assert_rows(
        audit_files(ledger, downloads).select("file_name", "finding", "restored_path"),
        [
            ("sound.raw", "sound", None),
            ("gone.raw", "gone", "data/raw/gone.raw"),
            (
                "short.raw",
                "truncated",
                hash_suffixed_path("raw", "short.raw", make_raw_csv("short.raw", 3)),
            ),
            (
                "edited.raw",
                "altered",
                hash_suffixed_path("raw", "edited.raw", make_raw_csv("edited.raw", 3)),
            ),
            ("lost.raw", "truncated", None),
            ("refused.raw", "altered", None),
        ],
    )
    unrepaired = audit_files(ledger).filter("finding <> 'sound'")
    assert_rows(unrepaired.select("file_name"), [("lost.raw",), ("refused.raw",)])
    assert {
        name: (tmp_path / "data/raw" / name).read_bytes() for name in corrupted
    } == corrupted
    restored = read_landed_detections(spark, str(tmp_path)).filter(
        "node_id = 'edited.raw'"
    )
    assert_rows(restored.select("tag_rssi"), [(-60.0,)] * 3)


def test_corrupt_file_is_ingested_after_repair(spark, tmp_path, capsys):
    full_csv = make_raw_csv("cut", 5000)
    put(
        tmp_path / "data/raw",
        {"cut.raw.csv.gz": truncated_gzip(full_csv), "ok.raw.csv": make_raw_csv("ok")},
    )
    put(tmp_path / "downloads", {"cut.raw.csv.gz": gzip.compress(full_csv)})
    put(
        tmp_path / "listings",
        {"s.json": make_listing_json(["cut.raw.csv.gz"]).encode()},
    )
    put(tmp_path / "roster", {"tags.csv": b"tag_id,date,time\nA,2023-06-01,8:00"})
    store = DetectionStore(spark, f"{tmp_path}/store")
    project_arg = f"--project={tmp_path}"

    main(["sync", "--season=2023", project_arg])
    assert_rows(count_pings_by_node(store), [("ok", 1)])
    main(["audit", "--repair", project_arg])
    [output_line] = capsys.readouterr().out.splitlines()[1:-1]
    assert output_line.startswith("|cut.raw.csv.gz|data/raw/cut.raw.csv.gz|unreadable|")
    main(["sync", "--season=2023", project_arg])
    assert_rows(count_pings_by_node(store), [("ok", 1), ("cut", 5000)])


def test_audit_shards_cover_each_file_once_and_record_checksums(spark, tmp_path):
    files = {f"{number}.raw": make_raw_csv("n", number) for number in range(12)}
    put(tmp_path / "data/raw", files)
    ledger = FileLedger(spark, str(tmp_path))
    assert audit_files(ledger).isEmpty() and not ledger.is_begun
    ledger.take_in()

    shards = [audit_files(ledger, turn=turn, n_turns=2).collect() for turn in (7, 8)]
    assert all(shards) and sorted(
        row.file_name for rows in shards for row in rows
    ) == sorted(files)
    put(tmp_path / "data/raw", {"5.raw": make_raw_csv("m", 5)})
    failures = audit_files(ledger).filter("finding <> 'sound'")
    assert_rows(failures.select("file_name", "finding"), [("5.raw", "altered")])
    with pytest.raises(ValueError, match="at least one turn"):
        audit_files(ledger, n_turns=0)


def test_download_lands_at_hash_suffixed_path_when_existing_content_differs(
    spark, tmp_path
):
    name = "s.node-health.2023-05-01.csv"
    header = "NodeId,Longitude,Latitude\n"
    bodies = {name: f"{header}new,1,2", "same.raw": "NodeId"}
    ledger = FileLedger(spark, str(tmp_path))
    ledger.take_in()
    # Simulate a sync interrupted before updating the ledger; the vendor then amends one file.
    orphaned = {
        f"node_health/{name}": f"{header}old,1,2".encode(),
        "raw/same.raw": b"NodeId",
    }
    landing_dir = put(tmp_path / "data", orphaned)

    attempts = ledger.sync(make_manifests(spark, bodies), make_downloads(spark, bodies))
    amended_path = hash_suffixed_path("node_health", name, bodies[name].encode())
    assert_rows(attempts.select("file_path"), [(amended_path,), ("data/raw/same.raw",)])
    assert (tmp_path / amended_path).read_text() == bodies[name]
    reports = csv_files.read_health_folder(
        spark, landing_dir, ["2023-05"], ledger.files_in("node_health")
    )
    assert_rows(reports.select("node_id"), [("new",)])
