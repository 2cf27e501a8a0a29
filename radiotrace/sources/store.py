"""Parquet store for the season's cleaned detections, partitioned by UTC date.

Rows are sorted by tag and time within each file, so a tag lookup can skip row groups and pages
using min/max statistics. If a tag falls within a row group's ID range but is absent from it, the
row group is skipped using its dictionary, or its Bloom filter if there were too many distinct IDs
for dictionary encoding.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.functions.clock import local_date, utc_date
from radiotrace.functions.signal import ping_range_aggregates
from radiotrace.scaling.joins import (
    get_broadcast_threshold,
    join_lookup,
    apply_bloom_filter,
    subtract_rows,
    estimate_table_bytes,
)
from radiotrace.scaling.partitions import distinct_in_ranges, in_ranges
from radiotrace.scaling.pruning import collect_distinct_dates, filter_by_dates
from radiotrace.schemas import DETECTION_COLUMNS, DETECTIONS_SCHEMA
from radiotrace.session import (
    checkpoint,
    listing_on_all_cores,
    run_concurrently,
    staging,
)
from radiotrace.sources.folders import list_child_names, create_marker
from radiotrace.sources.tables import empty_table
from radiotrace.sources.versions import Version, VersionLog

STORE_SORT_COLUMNS = ("utc_date", "tag_id", "ping_time")

_SCHEMA = f"{DETECTIONS_SCHEMA}, utc_date date, version int"
_INDEX_KEY = ["tag_id", "utc_date", "version"]
_INDEX_SCHEMA = (
    "tag_id string, utc_date date, version int, "
    "first_ping timestamp, latest_ping timestamp, count bigint, checksum bigint"
)
_REPLACED_DATES = "_replaced_dates"
# Maximum number of tags to push down to the scan as an IN filter, so it can skip other tags' rows.
_MAX_PUSHDOWN_TAGS = 500
_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#tag_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#tag_id": "8",
}


class DetectionStore:
    """A versioned folder of detections with atomic appends and overwrites.

    Args:
        history: The store's initial rows, such as a table from legacy tools. The first write
            imports them as they are, after which this argument is ignored.
        bundle_every: Compact the increments once there are this many, to limit small files.
        drop_repeats: Deduplicate ``history``, which requires no additional shuffle on import.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame | None = None,
        bundle_every: int = 64,
        drop_repeats: bool = False,
    ) -> None:
        self.spark = spark
        self.versions = VersionLog(spark, folder)
        self.history = history
        self.bundle_every = bundle_every
        self.drop_repeats = drop_repeats

    def read(self) -> DataFrame:
        """Return all stored rows. Filters on ``utc_date`` benefit from partition pruning."""
        current_versions = self.versions.current()
        if not current_versions and self.history is not None:
            return _with_utc_date(
                self.history.distinct() if self.drop_repeats else self.history
            )
        rows = self._load([version.path for version in current_versions])
        return self._still_valid(rows, current_versions).drop("version")

    def index(self) -> DataFrame:
        """Return an index that locates each tag's pings without rescanning all detections.

        Each entry holds the ``first_ping``, ``latest_ping``, ``count`` and ``checksum`` for one
        ``tag_id``, ``utc_date`` and ``version``. A version's index is built on first use and saved
        in its folder. Versions are immutable, so late pings and backfills cannot make it stale.
        """
        current_versions = self.versions.current()
        if not current_versions:
            return _build_index(self.read().withColumn("version", F.lit(0)))
        paths = run_concurrently(
            self.spark, [partial(self._index_of, v) for v in current_versions]
        )
        return self._still_valid(
            self.spark.read.schema(_INDEX_SCHEMA).parquet(*paths), current_versions
        )

    def extents(self) -> DataFrame:
        """Return each tag's ``first_ping``, ``latest_ping`` and ``count`` from the index."""
        return get_tag_extents(self.index())

    def read_indexed(self, entries: DataFrame, exact: bool = True) -> DataFrame:
        """Read the rows for the given ``index`` entries, listing and opening only their partitions.

        Args:
            exact: If False, the result may include other rows from those partitions, but the rows
                are never shuffled.
        """
        lookup_keys = checkpoint(entries.select(*_INDEX_KEY, "count").distinct())
        # Safe to collect: the date range and version compaction bound the number of partitions.
        partition_dir = F.expr("concat('version=', version, '/utc_date=', utc_date)")
        partition_dirs, size_bytes = lookup_keys.select(
            F.collect_set(partition_dir), estimate_table_bytes(lookup_keys)
        ).first()
        if self.versions.current():
            rows = self._load(
                [f"{self.versions.folder}/{name}" for name in partition_dirs]
            )
        else:
            rows = self.read().withColumn("version", F.lit(0))
        tags = [
            tag
            for (tag,) in lookup_keys.select("tag_id")
            .distinct()
            .take(_MAX_PUSHDOWN_TAGS + 1)
        ]
        if len(tags) <= _MAX_PUSHDOWN_TAGS:
            rows = rows.filter(F.col("tag_id").isin(tags))
        can_broadcast = size_bytes <= get_broadcast_threshold(self.spark)
        if not can_broadcast:
            rows = apply_bloom_filter(rows, lookup_keys, ", ".join(_INDEX_KEY))
        if can_broadcast or exact:
            join_hints = {"small": can_broadcast, "counts": lookup_keys}
            rows = join_lookup(
                rows,
                lookup_keys,
                _INDEX_KEY,
                "left_semi",
                spread_by="ping_time",
                **join_hints,
            )
        return rows.drop("version")

    def read_parts(self, paths: Sequence[str]) -> DataFrame:
        """Read the increments at the given paths, as returned by ``add``."""
        return self._load(paths).drop("version")

    def take_in_history(self) -> None:
        """Import ``history`` now, unless the store has already been written to."""
        if self.history is not None and not self.versions.current():
            partition_fn = distinct_in_ranges if self.drop_repeats else in_ranges
            rows = partition_fn(_with_utc_date(self.history), *STORE_SORT_COLUMNS)
            with self.versions.write() as path:
                _write_sorted(rows, path)

    def add(self, detections: DataFrame) -> str:
        """Append the distinct rows that are not already stored, and return the increment's path.

        New rows are compared only with stored rows that could be duplicates, and no existing file
        is modified. The cost therefore scales with the new data rather than the store's size.
        """
        with staging(self.spark) as stage:
            steps = [
                partial(stage, detections.select(*DETECTION_COLUMNS)),
                self.take_in_history,
            ]
            staged, _ = run_concurrently(self.spark, steps)
            return self.add_written(staged)

    def add_written(self, detections: DataFrame) -> str:
        """Like ``add``, for rows that are already backed by files and need no staging."""
        self.take_in_history()
        duplicate_candidates = _find_duplicate_candidates(self.read(), detections)
        with self.versions.write("increment") as path:
            _write_sorted(
                subtract_rows(
                    _with_utc_date(detections), duplicate_candidates, STORE_SORT_COLUMNS
                ),
                path,
            )
        self._bundle_additions()
        return path

    def replace(self, detections: DataFrame) -> None:
        """Overwrite the store with the given rows, which may be derived from ``read()``."""
        with self.versions.write() as path:
            _write_by_date(detections, path)

    def amend(self, retained: DataFrame, added: DataFrame, changes: DataFrame) -> None:
        """Set the contents to ``retained`` plus ``added``, rewriting only the changed partitions.

        Args:
            retained: The rows of ``read()`` to keep.
            changes: At least one detection from every date on which a row is added or removed.
        """
        updated = retained.select(*DETECTION_COLUMNS, "utc_date").union(
            _with_utc_date(added)
        )
        if not self.versions.current():
            self.replace(updated)
        elif dates := collect_distinct_dates(_with_utc_date(changes), "utc_date"):
            with self.versions.write("amendment") as path:
                _write_by_date(filter_by_dates(updated, "utc_date", dates), path)
                for day in dates:
                    create_marker(self.spark, f"{path}/{_REPLACED_DATES}/{day}")

    def _bundle_additions(self) -> None:
        current_versions = self.versions.current()
        increment_paths = [
            version.path
            for version in current_versions
            if version.extent == "increment"
        ]
        if len(increment_paths) >= self.bundle_every:
            with self.versions.write("bundle") as path:
                _write_by_date(
                    self._still_valid(self._load(increment_paths), current_versions),
                    path,
                )

    def _index_of(self, version: Version) -> str:
        """Return a version's index path, building the index if it is missing.

        Concurrent readers each write their own copy.
        """
        folder = f"{version.path}/_index"
        name = min(list_child_names(self.spark, f"{folder}/finished"), default=None)
        if name is None:
            name = uuid.uuid4().hex
            entries = _build_index(self._load([version.path]))
            entries.sortWithinPartitions("tag_id").write.parquet(f"{folder}/{name}")
            create_marker(self.spark, f"{folder}/finished/{name}")
        return f"{folder}/{name}"

    def _still_valid(
        self, rows: DataFrame, current_versions: list[Version]
    ) -> DataFrame:
        """Filter out rows whose date partition was overwritten by a later version."""
        min_version_by_date = {
            day: version.number
            for version in current_versions
            if version.extent == "amendment"
            for day in list_child_names(self.spark, f"{version.path}/{_REPLACED_DATES}")
        }
        if min_version_by_date:
            map_entries = ", ".join(
                f"DATE '{day}', {number}" for day, number in min_version_by_date.items()
            )
            rows = rows.filter(f"version >= coalesce(map({map_entries})[utc_date], 0)")
        return rows

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, _SCHEMA)
        reader = self.spark.read.schema(_SCHEMA).option(
            "basePath", self.versions.folder
        )
        with listing_on_all_cores(self.spark):
            return reader.parquet(*paths).select(
                *DETECTION_COLUMNS, "utc_date", "version"
            )


def get_tag_extents(index: DataFrame) -> DataFrame:
    """Aggregate a store's index to each tag's ``first_ping``, ``latest_ping`` and ``count``."""
    return index.groupBy("tag_id").agg(
        F.expr("min(first_ping) AS first_ping"),
        F.expr("max(latest_ping) AS latest_ping"),
        F.expr("sum(count) AS count"),
    )


def explode_local_dates(index: DataFrame, time_zone: str) -> DataFrame:
    """Explode each index entry into one row per ``local_date`` on which it has a ping.

    A UTC date overlaps at most two local dates, so the first and latest pings cover them all.
    """
    dates = F.array(
        local_date("first_ping", time_zone), local_date("latest_ping", time_zone)
    )
    return index.withColumn("local_date", F.explode(F.array_distinct(dates)))


def _build_index(rows: DataFrame) -> DataFrame:
    checksum = F.sum(F.hash(*DETECTION_COLUMNS)).alias("checksum")
    return rows.groupBy(*_INDEX_KEY).agg(*ping_range_aggregates(), checksum)


def _find_duplicate_candidates(stored: DataFrame, detections: DataFrame) -> DataFrame:
    """Return stored rows that match a detection's date and tag, possibly with false positives."""
    incoming_keys = _with_utc_date(detections).select("utc_date", "tag_id").distinct()
    [(dates, size_bytes)] = incoming_keys.select(
        F.collect_set("utc_date"), estimate_table_bytes(incoming_keys)
    ).collect()
    pruned = filter_by_dates(stored, "utc_date", dates)
    if size_bytes <= get_broadcast_threshold(stored.sparkSession):
        return pruned.join(
            F.broadcast(incoming_keys), incoming_keys.columns, "left_semi"
        )
    return apply_bloom_filter(pruned, incoming_keys, "utc_date, tag_id")


def _write_by_date(detections: DataFrame, path: str) -> None:
    # Rebalancing keeps the file count per date low while splitting skewed dates across tasks.
    _write_sorted(_with_utc_date(detections).hint("rebalance", "utc_date"), path)


def _write_sorted(df: DataFrame, path: str) -> None:
    sorted_df = df.sortWithinPartitions(*STORE_SORT_COLUMNS)
    sorted_df.write.options(**_BLOOM_FILTER_OPTIONS).partitionBy("utc_date").parquet(
        path
    )


def _with_utc_date(detections: DataFrame) -> DataFrame:
    return detections.select(
        *DETECTION_COLUMNS, utc_date("ping_time").alias("utc_date")
    )
