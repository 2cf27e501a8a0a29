"""Tests for file landing, quarantine and the ledger, using synthetic (some corrupt) station files."""

import gzip
import hashlib
import json
import os
from functools import partial

import pytest

from radiotrace.cli import main
from radiotrace.plans import ledger as ledger_module
from radiotrace.plans.ingest import merge_landed
from radiotrace.plans.ledger import FileLedger
from radiotrace.sources import csv_files, files
from radiotrace.sources import downloads as downloads_module
from radiotrace.sources.downloads import FolderDownloads, TableDownloads
from radiotrace.sources.lines import split_into_batches, read_lines
from radiotrace.sources.manifests import read_listings, read_new_listings
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.versions import AppendOnlyTable, read_published
from radiotrace.streaming.feeds import RawFolderFeed
from tests.support import (
    STUDY,
    assert_rows,
    files_in,
    explain_plan,
    roster_of,
    table,
    utc,
)

HEADER = b"Time,RadioId,TagId,TagRSSI,NodeId,Validated\n"
MAY, JUNE = utc("2023-05-01"), utc("2023-06-01")


def make_raw_csv(node, n_pings=1):
    line = b"2023-06-12 08:00:00.%06d,1,A,-60,%s,1\n"
    return HEADER + b"".join(line % (i, node.encode()) for i in range(n_pings))


def truncated_gzip(content):
    """Return truncated gzip data whose leading lines can still be decompressed."""
    return gzip.compress(content, mtime=0)[:-40]


def put(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_folder_contents(folder):
    return sorted((path.name, path.read_bytes()) for path in files_in(folder))


def make_listing_json(names):
    return json.dumps({"files": {"data": [{"name": name} for name in names]}})


def make_manifests(spark, names, at=JUNE):
    return table(spark, "file_manifests", [(1, 1, at, make_listing_json(names))])


def make_downloads(spark, bodies):
    return TableDownloads(table(spark, "file_name string, body string", bodies.items()))


def count_pings_by_node(store):
    return store.read().groupBy("node_id").count()


def test_sync_lands_files_unchanged_and_quarantines_unreadable_files(
    spark, tmp_path, capsys
):
    valid = {
        "zipped.raw.csv.gz": gzip.compress(make_raw_csv("zipped")),
        "latin-1.raw.csv": make_raw_csv("latin") + b"caf\xe9\r\n",
        "empty-but-for-gps.csv": b"\xff\x00",
    }
    unreadable = {
        "cut.raw.csv.gz": truncated_gzip(make_raw_csv("cut", 5000)),
        "empty.raw.csv": b"",
        "error.node-health.csv": b"<html>Try again later</html>",
    }
    put(tmp_path / "downloads", valid | unreadable)
    put(
        tmp_path / "listings",
        {"s.json": make_listing_json([*valid, *unreadable]).encode()},
    )
    put(tmp_path / "roster", {"tags.csv": b"tag_id,date,time\nA,2023-06-01,8:00"})
    store = DetectionStore(spark, f"{tmp_path}/store")

    main(["sync", "--season=2023", f"--project={tmp_path}"])
    assert read_folder_contents(tmp_path / "data") == sorted(valid.items())
    assert read_folder_contents(tmp_path / "quarantine") == sorted(unreadable.items())
    assert_rows(count_pings_by_node(store), [("zipped", 1), ("latin", 1)])
    main(["pending", f"--project={tmp_path}"])
    reasons = [
        line.split("|")[4] for line in capsys.readouterr().out.splitlines()[1:-1]
    ]
    assert [reason[:12] for reason in reasons] == [
        "damaged gzip",
        "empty",
        "no NodeId in",
    ]

    repaired = {"cut.raw.csv.gz": gzip.compress(make_raw_csv("cut", 5000))}
    put(tmp_path / "downloads", repaired | {"empty.raw.csv": b"busy"})
    main(["sync", "--season=2023", f"--project={tmp_path}"])
    assert read_folder_contents(tmp_path / "data") == sorted((valid | repaired).items())
    quarantined = [*unreadable.items(), ("empty.raw.csv", b"busy")]
    assert read_folder_contents(tmp_path / "quarantine") == sorted(quarantined)
    assert_rows(
        count_pings_by_node(store), [("zipped", 1), ("latin", 1), ("cut", 5000)]
    )
    for entry in FileLedger(spark, str(tmp_path)).read().collect():
        content = (tmp_path / entry.file_path).read_bytes()
        assert (entry.n_bytes, entry.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )


def test_flat_downloads_skip_directory_listing_and_reject_path_traversal(
    spark, tmp_path, monkeypatch
):
    valid = {"new.raw": make_raw_csv("new"), "_a b%20*.raw": make_raw_csv("odd")}
    folder = put(
        tmp_path / "downloads", valid | {"bad.raw": b"", "unwanted.raw": HEADER}
    )
    put(tmp_path, {"outside.raw": HEADER})
    manifests = make_manifests(
        spark, [*valid, "bad.raw", "absent.raw", "../outside.raw", "raw" * 100]
    )

    def run_sync(flat):
        ledger = FileLedger(spark, f"{tmp_path}/flat-{flat}")
        return sorted(ledger.sync(manifests, FolderDownloads(folder, flat)).collect())

    expected = run_sync(flat=False)
    monkeypatch.delattr(downloads_module, "list_files")
    assert run_sync(flat=True) == expected
    assert read_folder_contents(tmp_path / "flat-True/data") == sorted(valid.items())


def test_ledger_lists_data_folder_once_and_writes_only_changes(
    spark, tmp_path, monkeypatch
):
    listed_folders = []

    def spy_list_files(session, folder):
        listed_folders.append(folder)
        return files.list_files(session, folder)

    monkeypatch.setattr(ledger_module, "list_files", spy_list_files)
    put(tmp_path / "data", {"gps/old.raw": b"misfiled", "raw/old.raw": b"x"})
    ledger = FileLedger(spark, str(tmp_path), condense_every=2)
    downloads = make_downloads(
        spark, {"old.raw": "NodeId", "new.raw": "NodeId", "late.raw": None}
    )
    names = ["old.raw", "new.raw", "late.raw", "boot"]
    ledger.sync(make_manifests(spark, names), downloads)
    files_before = files_in(tmp_path / "ledger")
    attempted = ledger.sync(make_manifests(spark, names), downloads)
    assert_rows(attempted.select("file_name"), [("late.raw",), ("boot",)])
    assert files_in(tmp_path / "ledger") == files_before

    ledger.sync(
        make_manifests(spark, ["new.raw"], at=MAY),
        make_downloads(spark, {"late.raw": "NodeId,x"}),
    )
    assert listed_folders == [f"{tmp_path}/data"]
    put(tmp_path / "data", {"raw/by-hand.raw": b"12"})
    ledger.take_in(rescan=True)
    assert_rows(
        ledger.read().select(
            "file_name", "first_offered", "status", "n_bytes", "file_path"
        ),
        [
            ("old.raw", JUNE, "held", 8, "data/raw/old.raw"),
            ("new.raw", MAY, "landed", 6, "data/raw/new.raw"),
            ("late.raw", JUNE, "landed", 8, "data/raw/late.raw"),
            ("boot", JUNE, "no_kind", None, None),
            ("by-hand.raw", None, "held", 2, "data/raw/by-hand.raw"),
        ],
    )
    assert len({file.rpartition("/")[0] for file in ledger.read().inputFiles()}) == 2


def save_listings(folder, **listings):
    """Write one listing file per keyword, given as (mtime in seconds, listed file name)."""
    for name, (mtime, file_name) in listings.items():
        put(folder, {name: make_listing_json([file_name]).encode()})
        os.utime(folder / name, (mtime, mtime))
    return str(folder)


@pytest.mark.parametrize(("times_to_name", "expected"), [(9, "bdf"), (2, "bdef")])
def test_processed_listings_are_not_scanned(spark, tmp_path, times_to_name, expected):
    folder = save_listings(
        tmp_path, **{name: (i + 1, "x") for i, name in enumerate("abcdef")}
    )
    processed = (
        read_listings(spark, folder)
        .filter("response_id IN ('a', 'c', 'e')")
        .drop("body")
    )
    new_listings = read_new_listings(folder, processed, times_to_name)
    assert sorted(row.response_id for row in new_listings.collect()) == list(expected)
    scan = new_listings._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == len(expected)


def test_sync_processes_listings_that_are_backdated_overwritten_or_read_before_crash(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    def run_sync(**listings):
        ledger = FileLedger(spark, str(tmp_path), condense_every=1)
        downloads = make_downloads(spark, {f"{name}.raw": "NodeId" for name in "abc"})
        attempted = ledger.sync_saved(
            save_listings(tmp_path / "listings", **listings), downloads
        )
        return sorted(row.file_name for row in attempted.collect())

    assert run_sync() == []
    assert run_sync(latest=(50, "a.raw"), other=(50, "never.raw")) == [
        "a.raw",
        "never.raw",
    ]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(FileLedger, "_record", simulate_crash)
        run_sync(latest=(60, "b.raw"), restored=(10, "c.raw"))
    assert run_sync() == ["b.raw", "c.raw", "never.raw"]
    files_before = files_in(tmp_path)
    assert run_sync() == ["never.raw"] and files_in(tmp_path) == files_before


def test_rescan_detects_moved_and_missing_files(spark, tmp_path):
    put(tmp_path / "data", {"lost.raw": b"1", "moved.raw": b"2"})
    ledger = FileLedger(spark, str(tmp_path))
    ledger.take_in(
        elsewhere=table(spark, "landed_files", [("archive/old.raw", MAY, 3)])
    )
    for name in ("lost.raw", "moved.raw"):
        (tmp_path / "data" / name).unlink()
    put(tmp_path / "data", {"raw/moved.raw": b"2"})
    ledger.take_in(rescan=True)
    assert_rows(
        ledger.read().selectExpr("file_name", "status", "nvl(file_path, reason)"),
        [
            ("lost.raw", "missing", "gone from data/lost.raw"),
            ("moved.raw", "held", "data/raw/moved.raw"),
            ("old.raw", "held", None),
        ],
    )


def test_sync_recovers_from_crash_before_ledger_append(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise OSError("power cut")

    ledger = FileLedger(spark, str(tmp_path))
    bodies = {"a.raw": "NodeId", "b.raw": ""}
    ledger.take_in()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(AppendOnlyTable, "append", simulate_crash)
        ledger.sync(make_manifests(spark, bodies), make_downloads(spark, bodies))
    files_before = files_in(tmp_path / "data") | files_in(tmp_path / "quarantine")
    ledger.sync(make_manifests(spark, bodies), make_downloads(spark, bodies))
    assert_rows(ledger.read().select("status"), [("landed",), ("quarantined",)])
    assert len(files_before) == 2
    assert files_before == files_in(tmp_path / "data") | files_in(
        tmp_path / "quarantine"
    )


def test_backlog_is_merged_in_batches_and_corrupt_file_stays_pending(spark, tmp_path):
    valid = {f"{node}.csv": make_raw_csv(node) for node in "abcdef"}
    put(
        tmp_path / "data/raw",
        valid | {"z.csv.gz": truncated_gzip(make_raw_csv("z", 5000))},
    )
    ledger = FileLedger(spark, str(tmp_path))
    merged_batches = []
    ledger.take_in()

    def merge(raw_df, fail_after=None):
        if len(merged_batches) == fail_after:
            raise OSError("power cut")
        merged_batches.append([row.node_id for row in raw_df.collect()])

    with pytest.raises(OSError, match="power cut"):
        merge_landed(
            ledger, partial(merge, fail_after=1), batch_bytes=3 * len(make_raw_csv("a"))
        )
    merge_landed(ledger, merge)
    assert all(merged_batches) and sorted(sum(merged_batches, [])) == list("abcdef")
    unreadable = read_published(spark, f"{tmp_path}/unreadable_files").select(
        "file_path"
    )
    assert_rows(unreadable, [("raw/z.csv.gz",)])

    put(tmp_path / "data/raw", {"z.csv.gz": gzip.compress(make_raw_csv("z"))})
    merge_landed(ledger, merge)
    assert merged_batches[-1] == ["z"]


def test_folder_feed_commits_backlog_in_batches_and_retries_corrupt_file(
    spark, tmp_path
):
    contents = {
        "a b.csv": make_raw_csv("a", 400),
        "june/z.csv.gz": truncated_gzip(make_raw_csv("z", 5000)),
    }
    raw_dir = put(tmp_path / "raw", contents)
    store = DetectionStore(spark, f"{tmp_path}/store")
    load_roster = partial(roster_of, spark, {"tag_id": "A"})
    feed = RawFolderFeed(
        raw_dir, store, load_roster, f"{tmp_path}/feed", STUDY, batch_bytes=1000
    )
    feed.catch_up(feed.arrivals())
    assert len(list(tmp_path.glob("feed/progress/commits/[0-9]*"))) == 2
    assert_rows(count_pings_by_node(store), [("a", 400)])
    assert_rows(feed.unreadable.read().select("file_path"), [("june/z.csv.gz",)])

    put(tmp_path / "raw", {"june/z.csv.gz": gzip.compress(make_raw_csv("z", 5000))})
    feed.catch_up(feed.arrivals())
    assert_rows(count_pings_by_node(store), [("a", 400), ("z", 5000)])
    assert feed.unreadable.read().isEmpty()


def test_inspect_files_detects_corrupt_and_missing_files(spark, tmp_path):
    compressed = gzip.compress(make_raw_csv("n", 100))
    contents = {
        "plain": "\ufeff \r\n".encode() + make_raw_csv("n"),
        "two members": compressed + compressed,
        "cut off": compressed[:-1],
        "wrong checksum": compressed[:-8] + bytes(4) + compressed[-4:],
        "trailing rubbish": compressed + bytes(20),
    }
    paths = table(spark, "file_path string", zip([*contents, "gone"]))
    inspected = files.inspect_files(paths, put(tmp_path, contents))
    assert_rows(
        inspected.selectExpr("file_path", "nvl(left(problem, 12), left(header, 4))"),
        [("plain", "Time"), ("two members", "Time"), ("gone", files.NOT_FOUND)]
        + [(name, "damaged gzip") for name in list(contents)[2:]],
    )
    assert (
        csv_files.read_raw_folder(spark, str(tmp_path)).filter("node_id = 'n'").count()
        == 201
    )


def test_download_modified_or_deleted_during_landing_is_not_copied(spark, tmp_path):
    downloads = FolderDownloads(put(tmp_path / "in", dict.fromkeys("abc", b"first")))
    inspected = downloads.examine(table(spark, "file_name string", zip("abc")))
    put(tmp_path / "in", {"a": b"first and more"})
    (tmp_path / "in/b").unlink()
    routed = inspected.selectExpr("*", "file_name AS file_path")
    assert_rows(downloads.deliver(routed, f"{tmp_path}/out"), [("c", 5)])
    assert read_folder_contents(tmp_path / "out") == [("c", b"first")]


def test_read_lines_stages_only_files_with_spark_unsafe_names(spark, tmp_path):
    text = b"header\nline"
    safe_files = {
        "a.csv": text,
        "b (1).csv.gz": gzip.compress(text),
        "day=1/a.csv": text,
    }
    unsafe_files = dict.fromkeys(
        ["_a", "x/.b", "c[1]:*.csv", "plain.gz", "d.bz2", "é" * 120], text
    )
    unsafe_files["packed.csv"] = gzip.compress(text)
    folder = put(tmp_path / "raw files", safe_files | unsafe_files)
    inspected = files.inspect_files(files.list_files(spark, folder), folder)
    lines = read_lines(inspected, folder, f"{tmp_path}/scratch")
    assert_rows(lines, [(name, "line") for name in safe_files | unsafe_files])
    assert len(files_in(tmp_path / "scratch")) == len(unsafe_files)
    assert "Scan csv" in explain_plan(lines) and "Arrow" not in explain_plan(lines)


def test_many_small_files_yield_same_lines_without_per_file_scans(spark, tmp_path):
    dirty = b'\xef\xbb\xbf \r\n\nheader\r\n a,"b\\\r\n\t\n#\xff\xc3\xa9\rc\nlast'
    edge_cases = {
        "dirty": dirty,
        "_packed": gzip.compress(dirty) * 2,
        "empty": b"",
        "bare": b"header",
    }
    edge_cases |= {
        "long": make_raw_csv("n", 3000),
        "large": b"header\n" + (b"x" * 5000 + b"\n") * 900,
    }
    small_files = {f"{i}.csv": b"header\nline" for i in range(600)}

    def write_and_read_lines(contents):
        folder = put(tmp_path / f"{len(contents)} files", contents)
        return read_lines(
            files.inspect_files(files.list_files(spark, folder), folder), folder
        )

    lines = write_and_read_lines(edge_cases | small_files)
    assert [path.rpartition("/")[2] for path in lines.inputFiles()] == ["large"]
    assert_rows(
        lines,
        [
            *write_and_read_lines(edge_cases).collect(),
            *((name, "line") for name in small_files),
        ],
    )


def test_folder_listing_is_paginated_and_split_into_batches(spark, tmp_path):
    contents = {f"{i}": b"12" for i in range(95)} | {"a/b/_deep": b""}
    folder = put(tmp_path, contents)
    listing = files.list_files(spark, folder, page=10)
    assert_rows(listing, [(name, len(content)) for name, content in contents.items()])
    assert files.list_files(spark, f"{folder}/missing").isEmpty()
    for limits in ({"max_files": 40}, {"max_bytes": 70}):
        batch_sizes = [batch.count() for batch in split_into_batches(listing, **limits)]
        assert (
            len(batch_sizes) == 3
            and sum(batch_sizes) == len(contents)
            and max(batch_sizes) < 48
        )
