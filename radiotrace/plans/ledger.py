"""Ledger of station files, tracking vendor offers, stored files and download outcomes.

A project's ``data`` folder grows daily for every station, so it is listed only once, when the
ledger is initialized. Later syncs use the ledger to find new files. A file's ``status`` is one of:

- ``held``: it predates the ledger, or is stored externally
- ``no_kind``: its target folder cannot be determined from its name
- ``missing``: the vendor offers it, but no download is available
- ``quarantined``: its download is unreadable, and was quarantined intact with a ``reason``
- ``landed``: its download is stored, byte for byte, in ``data/KIND``

Only ``held`` and ``landed`` are final; every sync retries the other files. Files are written before
they are recorded and are never overwritten, so an interrupted sync is safe to rerun. If a file with
different content already exists at the target path, the download lands in ``data/KIND.DIGEST``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.functions.text import base_name, detect_file_kind
from radiotrace.operators.deliveries import DATA_FOLDER
from radiotrace.scaling.joins import fits_broadcast
from radiotrace.session import Stage, checkpoint, staging
from radiotrace.sources.downloads import Downloads
from radiotrace.sources.files import (
    NOT_FOUND,
    split_file_path,
    inspect_files,
    list_files,
    build_file_path,
)
from radiotrace.sources.manifests import (
    LISTING_KEY_SCHEMA,
    find_manifest_problems,
    parse_offered_files,
    read_new_listings,
)
from radiotrace.sources.problems import report_problems
from radiotrace.sources.tables import empty_table
from radiotrace.sources.versions import AppendOnlyTable

QUARANTINE_FOLDER = "quarantine"

_OFFER_FIELDS = {
    "file_name": "string",
    "kind": "string",
    "file_id": "string",
    "first_offered": "timestamp",
}
_OUTCOME_FIELDS = {
    "status": "string",
    "n_bytes": "bigint",
    "file_path": "string",
    "sha256": "string",
    "reason": "string",
}
_COLUMNS = [*_OFFER_FIELDS, *_OUTCOME_FIELDS]
_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in (_OFFER_FIELDS | _OUTCOME_FIELDS).items()
)
_FINAL_STATUS_CONDITION = "nvl(status IN ('held', 'landed'), false)"
# Length of the hex digest prefix used in folder names to keep same-named files from colliding.
_DIGEST_DIGITS = 16

_log = logging.getLogger(__name__)


class FileLedger:
    """The file ledger for a project folder, stored in ``FOLDER/ledger``.

    A sync appends only the entries it changes. The ledger is compacted after ``condense_every``
    such writes, so that reads do not slow down over time.
    """

    def __init__(
        self, spark: SparkSession, folder: str, condense_every: int = 32
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.condense_every = condense_every
        self._entries = AppendOnlyTable(
            spark, f"{folder}/ledger", f"{_SCHEMA}, revision int"
        )
        self._listings = AppendOnlyTable(
            spark, f"{folder}/ledger/_listings", LISTING_KEY_SCHEMA
        )

    @property
    def is_begun(self) -> bool:
        """Whether the ledger has been initialized with the existing files."""
        return bool(self._entries.versions.current())

    def read(self) -> DataFrame:
        """Return the latest entry per ``file_name``.

        ``file_path`` is null unless the file is under the project folder.
        """
        return _get_latest_revisions(self._entries.read())

    def on_disk(self) -> DataFrame:
        """Return the entries for held and landed files under the project folder."""
        return self.read().filter(
            f"{_FINAL_STATUS_CONDITION} AND file_path IS NOT NULL"
        )

    def files_in(self, kind: str) -> DataFrame:
        """Return the files stored under one kind, as ``list_files`` would report for ``data``."""
        folder_pattern = rf"\A{kind}(\.[0-9a-f]{{{_DIGEST_DIGITS}}})?\z"
        return (
            self.read()
            .filter(F.col("file_path").startswith(f"{DATA_FOLDER}/"))
            .selectExpr(f"substring(file_path, {len(DATA_FOLDER) + 2})", "n_bytes")
            .toDF("file_path", "size_bytes")
            .filter(split_file_path("file_path")["folder"].rlike(folder_pattern))
        )

    def take_in(self, elsewhere: DataFrame | None = None, rescan: bool = False) -> None:
        """Register existing files as ``held``, unless they are already held or landed.

        Args:
            elsewhere: ``file_path`` and ``size_bytes`` of files stored outside the folder.
            rescan: List ``data`` even if the ledger is initialized. Manually added files become
                held, and removed files become pending again.
        """
        held = empty_table(
            self.spark, "file_name string, size_bytes bigint, file_path string"
        )
        if not self.is_begun:
            held = self._listed()
        elif rescan:
            held = self._listed()
            self._reopen_all_but(held)
        elif elsewhere is None:
            return
        if elsewhere is not None:
            held = held.union(
                elsewhere.select(base_name("file_path"), "size_bytes", F.lit(None))
            )
        # If a file has several copies, prefer the one in the folder for its kind.
        in_kind_folder = F.col("file_path").startswith(
            F.concat(F.lit(f"{DATA_FOLDER}/"), "kind")
        )
        sort_key = F.struct(F.isnull("file_path"), ~in_kind_folder, "file_path")
        existing = self.read().select("file_name", "file_id", "first_offered", "status")
        self._record(
            held.withColumn("kind", detect_file_kind("file_name"))
            .groupBy("file_name", "kind")
            .agg(F.expr("max(size_bytes) AS n_bytes"), F.min(sort_key).alias("copy"))
            .join(existing, "file_name", "left")
            .filter(f"NOT {_FINAL_STATUS_CONDITION}")
            .selectExpr(*_OFFER_FIELDS, "'held' AS status", "n_bytes", "copy.file_path")
        )

    def sync(
        self, responses: DataFrame | None, downloads: Downloads, screen: bool = True
    ) -> DataFrame:
        """Record the vendor's offers, and land or quarantine every pending file that was fetched.

        Unreadable responses are reported in ``FOLDER/unreadable_listings``. Quarantined files go to
        ``FOLDER/quarantine/DIGEST``, so each bad download with the same name is preserved.

        Args:
            responses: The vendor's listings: ``response_id``, ``fetched_at`` and ``body``. If None,
                only files still pending from earlier listings are retried.
            screen: In addition to corrupt files, quarantine empty files and those with no
                ``NodeId`` in the header, such as error pages. ``gps`` files need no ``NodeId``.

        Returns:
            The updated entries for all files that were pending.
        """
        self.take_in()
        offers = empty_table(
            self.spark, "file_name string, file_id string, fetched_at timestamp"
        )
        if responses is not None:
            report_problems(
                find_manifest_problems(responses), f"{self.folder}/unreadable_listings"
            )
            offers = parse_offered_files(responses)
        with staging(self.spark) as stage:
            candidates = stage(self._due(offers, stage))
            attempted = self._fetch(
                candidates.filter(f"NOT {_FINAL_STATUS_CONDITION}"),
                downloads,
                screen,
                stage,
            )
            entries = attempted.unionByName(candidates.filter(_FINAL_STATUS_CONDITION))
            self._record(
                entries.filter(~F.struct(*_COLUMNS).eqNullSafe(F.col("before")))
            )
        if n_quarantined := attempted.filter("status = 'quarantined'").count():
            _log.warning(
                "%d downloads are unreadable; see %s/ledger", n_quarantined, self.folder
            )
        return attempted.select(*_COLUMNS)

    def sync_saved(self, listings_dir: str, downloads: Downloads) -> DataFrame:
        """Run ``sync`` with the new or changed responses saved in ``listings_dir``.

        Earlier responses are not reread, since their offers are already in the ledger. A response
        is marked as processed only after its offers have been recorded.
        """
        with staging(self.spark) as stage:
            responses = stage(read_new_listings(listings_dir, self._listings.read()))
            if responses.isEmpty():
                return self.sync(None, downloads)
            attempted = self.sync(responses, downloads)
            self._listings.append(responses)
        if len(self._listings.versions.current()) > self.condense_every:
            self._listings.replace(self._listings.read().distinct())
        return attempted

    def restore(self, faulty: DataFrame, downloads: Downloads) -> DataFrame:
        """Download the files for the given entries again, and return the entries that landed.

        A file with no valid download keeps its entry, since a damaged copy is better than none.
        """
        entries = faulty.select(*_COLUMNS, F.struct(*_COLUMNS).alias("before"))
        with staging(self.spark) as stage:
            attempted = self._fetch(entries, downloads, True, stage)
        restored = attempted.filter("status = 'landed'").select(*_COLUMNS)
        self._record(restored)
        return restored

    def enter_digests(self, entries: DataFrame, sha256: str) -> None:
        """Fill in missing digests for the given entries from the column named by ``sha256``."""
        without_digest = entries.filter("sha256 IS NULL")
        self._record(
            without_digest.withColumn("sha256", F.col(sha256)).select(*_COLUMNS)
        )

    def _fetch(
        self, entries: DataFrame, downloads: Downloads, screen: bool, stage: Stage
    ) -> DataFrame:
        """Land or quarantine each entry's download, and return the entries with their outcomes."""
        pending = entries.drop(*_OUTCOME_FIELDS)
        routed = stage(
            _route_downloads(
                downloads.examine(pending.filter("kind IS NOT NULL")), screen
            )
        )
        targets = inspect_files(
            routed.filter("reason IS NULL"), self.folder, digests=True
        )
        fetched = _resolve_path_conflicts(
            routed, targets.filter(~F.col("problem").eqNullSafe(NOT_FOUND))
        )
        delivered = downloads.deliver(fetched.filter("sha256 IS NOT NULL"), self.folder)
        return checkpoint(_build_outcomes(pending, fetched, delivered))

    def _listed(self) -> DataFrame:
        is_renamed = F.col("file_path").rlike(r"\A[^/]*\.renamed/")
        original_name = F.when(is_renamed, split_file_path("file_path")["file_name"])
        return list_files(self.spark, f"{self.folder}/{DATA_FOLDER}").select(
            F.coalesce(original_name, base_name("file_path")).alias("file_name"),
            "size_bytes",
            F.concat(F.lit(f"{DATA_FOLDER}/"), "file_path").alias("file_path"),
        )

    def _reopen_all_but(self, listed_files: DataFrame) -> None:
        removed = self.on_disk().join(listed_files, "file_path", "left_anti")
        self._record(
            removed.selectExpr(
                *_OFFER_FIELDS,
                "if(kind IS NULL, 'no_kind', 'missing') AS status",
                "concat('gone from ', file_path) AS reason",
            )
        )

    def _due(self, offers: DataFrame, stage: Stage) -> DataFrame:
        """Return entries that are pending or changed by offers, with prior state in ``before``."""
        min_aggs = F.expr("min(file_id) AS offered_id"), F.expr(
            "min(fetched_at) AS offered_at"
        )
        earliest_offers = stage(offers.groupBy("file_name").agg(*min_aggs))
        entries = self._entries.read()
        ever_pending = entries.filter(f"NOT {_FINAL_STATUS_CONDITION}").select(
            "file_name"
        )
        file_names = earliest_offers.select("file_name").union(ever_pending)
        # Prefilter with a broadcast join so a small batch does not shuffle the whole ledger.
        if fits_broadcast(file_names):
            entries = entries.join(F.broadcast(file_names), "file_name", "left_semi")
        merged_columns = {
            "before": F.struct(*_COLUMNS),
            "kind": detect_file_kind("file_name"),
            "file_id": F.least("file_id", "offered_id"),
            "first_offered": F.least("first_offered", "offered_at"),
        }
        same_offer = (
            "file_id <=> before.file_id AND first_offered <=> before.first_offered"
        )
        return (
            _get_latest_revisions(entries)
            .join(earliest_offers, "file_name", "full")
            .withColumns(merged_columns)
            .filter(f"NOT ({_FINAL_STATUS_CONDITION} AND {same_offer})")
            .select(*_COLUMNS, "before")
        )

    def _record(self, entries: DataFrame) -> None:
        """Append new and changed entries, filling missing columns with nulls."""
        versions = self._entries.versions.current()
        with staging(self.spark) as stage:
            if versions and (entries := stage(entries)).isEmpty():
                return
            aligned = empty_table(self.spark, _SCHEMA).unionByName(
                entries, allowMissingColumns=True
            )
            revision = F.lit(versions[-1].number + 1 if versions else 1)
            self._entries.append(aligned.withColumn("revision", revision))
        if len(versions) >= self.condense_every:
            self._entries.replace(self.read().withColumn("revision", revision))


def build_landing_path() -> Column:
    """Build the project-relative landing path for ``file_name``, or null if it has no kind."""
    return build_file_path(
        F.concat(F.lit(f"{DATA_FOLDER}/"), detect_file_kind("file_name")), "file_name"
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    latest_entry = F.max_by(F.struct(*_COLUMNS[1:]), "revision").alias("entry")
    return (
        revisions.groupBy("file_name").agg(latest_entry).select("file_name", "entry.*")
    )


def _route_downloads(inspected: DataFrame, screen: bool) -> DataFrame:
    """Add each download's quarantine ``reason``, if any, and its target ``file_path``."""
    reason = F.col("problem")
    if screen:
        has_invalid_header = (detect_file_kind("file_name") != "gps") & ~F.col(
            "header"
        ).contains("NodeId")
        validation_error = F.when(F.col("size_bytes") == 0, "empty").when(
            has_invalid_header, "no NodeId in the header"
        )
        reason = F.coalesce(reason, validation_error)
    quarantine_dir = F.concat(
        F.lit(f"{QUARANTINE_FOLDER}/"), F.substring("sha256", 1, _DIGEST_DIGITS)
    )
    target_path = F.when(reason.isNull(), build_landing_path()).otherwise(
        build_file_path(quarantine_dir, "file_name")
    )
    routed = inspected.withColumns({"reason": reason, "file_path": target_path})
    return routed.drop("header", "size_bytes")


def _resolve_path_conflicts(routed: DataFrame, existing_files: DataFrame) -> DataFrame:
    """Redirect a download to ``data/KIND.DIGEST`` if a different file exists at its target path."""
    existing_digests = existing_files.selectExpr(
        "file_path", "nvl(sha256, '') AS occupant"
    )
    digest = F.substring("sha256", 1, _DIGEST_DIGITS)
    fallback_dir = F.concat(
        F.lit(f"{DATA_FOLDER}/"), detect_file_kind("file_name"), F.lit("."), digest
    )
    fallback_path = F.when(
        F.expr("occupant <> sha256"), build_file_path(fallback_dir, "file_name")
    )
    joined = routed.join(existing_digests, "file_path", "left")
    return joined.withColumn("file_path", F.coalesce(fallback_path, "file_path")).drop(
        "occupant"
    )


def _build_outcomes(
    pending: DataFrame, fetched: DataFrame, delivered: DataFrame
) -> DataFrame:
    status = (
        "CASE WHEN kind IS NULL THEN 'no_kind' WHEN size_bytes IS NULL THEN 'missing'"
        " WHEN reason IS NULL THEN 'landed' ELSE 'quarantined' END AS status"
    )
    file_exprs = (
        f"if(size_bytes IS NULL, NULL, {name}) AS {name}"
        for name in ("file_path", "sha256")
    )
    return pending.join(
        fetched.join(delivered, "file_path", "left"), "file_name", "left"
    ).selectExpr(
        *_OFFER_FIELDS, status, "size_bytes AS n_bytes", *file_exprs, "reason", "before"
    )
