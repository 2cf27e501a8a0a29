"""Verify a study's files against its ledger and restore the ones that fail.

A sync never reopens a file it already has, so it cannot detect one that was deleted, truncated by a
full disk or overwritten by a spreadsheet. Backfills do reread these files, and the vendor retains
its copies only for a limited time. A file's ``finding`` is the first of these that applies:

- ``gone``: no file exists at its path
- ``truncated``: it is smaller than the recorded size (for a held file, that of its largest copy)
- ``altered``: its SHA-256 differs from the recorded one
- ``unreadable``: it cannot be fully read or decompressed
- ``sound``: none of the above; a held file's digest is recorded the first time it passes an audit

Files are located through the ledger and streamed on the executors, without listing ``data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.plans.ledger import FileLedger
from radiotrace.session import checkpoint, staging
from radiotrace.sources.downloads import Downloads
from radiotrace.sources.files import NOT_FOUND, inspect_files

_FINDING_EXPR = f"""CASE WHEN problem = '{NOT_FOUND}' THEN 'gone'
    WHEN size_bytes < n_bytes THEN 'truncated'
    WHEN found_sha256 <> sha256 THEN 'altered'
    WHEN problem IS NOT NULL THEN 'unreadable'
    ELSE 'sound' END"""


def audit_files(
    ledger: FileLedger,
    downloads: Downloads | None = None,
    turn: int = 0,
    n_turns: int = 1,
) -> DataFrame:
    """Compare the files under a ledger's folder with their ledger entries.

    Args:
        downloads: Source to restore faulty files from. A faulty copy stays in place but is no
            longer read; the next sync adds any detections found only in the restored file.
        turn: Which of ``n_turns`` buckets to audit, hashed by file name. Any ``n_turns``
            consecutive values cover each file once, so a large audit can be spread over days.

    Returns:
        Each file's ``file_name``, ``file_path``, ``finding``, actual ``size_bytes``, and
        ``restored_path``, which is null unless this run restored it.
    """
    if n_turns < 1:
        raise ValueError("An audit takes at least one turn.")
    in_bucket = F.pmod(F.xxhash64("file_name"), F.lit(n_turns)) == turn % n_turns
    with staging(ledger.spark) as stage:
        entries = stage(ledger.on_disk().filter(in_bucket))
        inspected = inspect_files(entries, ledger.folder, digests=True).selectExpr(
            "file_path", "size_bytes", "sha256 AS found_sha256", "problem"
        )
        audited = entries.join(inspected, "file_path").withColumn(
            "finding", F.expr(_FINDING_EXPR)
        )
        audited = checkpoint(audited)
    # Writing would initialize the ledger, so its first sync would skip listing existing files.
    if ledger.is_begun:
        ledger.enter_digests(audited.filter("finding = 'sound'"), "found_sha256")
    findings = audited.select("file_name", "file_path", "finding", "size_bytes")
    faulty = audited.filter("finding <> 'sound'")
    if downloads is None or faulty.isEmpty():
        return findings.withColumn("restored_path", F.lit(None).cast("string"))
    restored = ledger.restore(faulty, downloads)
    restored_paths = restored.selectExpr("file_name", "file_path AS restored_path")
    return findings.join(restored_paths, "file_name", "left")
