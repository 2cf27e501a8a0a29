"""Copy-on-write Parquet tables that streaming jobs upsert into."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from radiotrace.session import listing_on_all_cores
from radiotrace.sources.folders import list_child_names, create_marker, read_marker
from radiotrace.sources.tables import empty_table


class _TableSnapshot(NamedTuple):
    """Table metadata after a batch: the bucket count and each partition's version directory."""

    n_buckets: int
    editions: dict[str, str]


def choose_num_buckets(n_rows: float) -> int:
    """Return a power-of-two bucket count that scales with ``sqrt(n_rows)``, or 1 for tiny tables.

    This balances the number of files against the write amplification of updating a key.
    """
    return 1 << math.ceil(math.log2(max(min(n_rows / 128, math.sqrt(8 * n_rows)), 1)))


class UpsertTable:
    """A Parquet table in which each micro-batch replaces all rows for a set of keys.

    The table is partitioned on the first key column: by value if it is a date, and otherwise by
    hash into the number of buckets given by ``choose_num_buckets``. A batch reads and rewrites only
    the affected partitions, unless the table has grown enough to need rebucketing. Partitions are
    written to a new version directory, then published atomically by a commit marker that maps each
    partition to its version.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str], schema: str
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.schema = schema
        struct_type = StructType.fromDDL(schema)
        self.columns = struct_type.names
        self._by_date = struct_type[key[0]].dataType == DateType()

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        snapshot = self._latest_before(math.inf)
        return self._load(snapshot, snapshot.editions)

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Read the rows for ``keys`` as of the start of a batch, even if it has since committed."""
        snapshot = self._found_by(batch_id)
        return self._load(snapshot, self._touched(snapshot, keys)).join(
            keys, self.key, "left_semi"
        )

    def replace(self, batch_id: int, updates: DataFrame, keys: DataFrame) -> None:
        """Replace all rows for ``keys`` with ``updates``, unless the batch is already committed."""
        if self._left_by(batch_id + 1):
            raise RuntimeError(f"{self.folder} is ahead of its stream's progress.")
        if self._left_by(batch_id):
            return
        snapshot = self._found_by(batch_id)
        affected_parts = self._touched(snapshot, keys)
        n_buckets = self._buckets_needed(snapshot, affected_parts, keys)
        if n_buckets > snapshot.n_buckets:
            affected_parts = set(snapshot.editions)
        new_version = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        (
            self._load(snapshot, affected_parts)
            .join(keys, self.key, "left_anti")
            .unionByName(updates.select(*self.columns))
            .withColumn("part", self._part(n_buckets))
            .hint("rebalance", "part")
            .write.partitionBy("part")
            .parquet(f"{self.folder}/{new_version}")
        )
        names = list_child_names(self.spark, f"{self.folder}/{new_version}")
        manifest = {
            part: version
            for part, version in snapshot.editions.items()
            if part not in affected_parts
        }
        manifest |= {
            name.removeprefix("part="): new_version for name in names if "part=" in name
        }
        create_marker(
            self.spark, self._marker(batch_id), json.dumps([n_buckets, manifest])
        )

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/_finished/{batch_id}"

    def _left_by(self, batch_id: int) -> _TableSnapshot | None:
        marker_json = read_marker(self.spark, self._marker(batch_id))
        return _TableSnapshot(*json.loads(marker_json)) if marker_json else None

    def _found_by(self, batch_id: int) -> _TableSnapshot:
        """Return the snapshot before a batch, trying the previous marker to avoid a listing."""
        return self._left_by(batch_id - 1) or self._latest_before(batch_id)

    def _latest_before(self, batch_id: float) -> _TableSnapshot:
        names = list_child_names(self.spark, f"{self.folder}/_finished")
        committed_ids = [int(name) for name in names if not name.startswith(".")]
        earlier_ids = [
            committed_id for committed_id in committed_ids if committed_id < batch_id
        ]
        return self._left_by(max(earlier_ids)) if earlier_ids else _TableSnapshot(1, {})

    def _part(self, n_buckets: int) -> Column:
        key_col = F.col(self.key[0])
        return (key_col if self._by_date else F.pmod(F.hash(key_col), n_buckets)).cast(
            "string"
        )

    def _touched(self, snapshot: _TableSnapshot, keys: DataFrame) -> set[str]:
        """Collect the partitions for ``keys``; the number of dates or buckets bounds the result."""
        if not snapshot.editions:
            return set()
        return set(
            keys.select(F.collect_set(self._part(snapshot.n_buckets))).first()[0]
        )

    def _buckets_needed(
        self, snapshot: _TableSnapshot, affected_parts: set[str], keys: DataFrame
    ) -> int:
        """Estimate the required bucket count from a few buckets, an unbiased sample of the keys."""
        if self._by_date or (snapshot.editions and not affected_parts):
            return snapshot.n_buckets
        n_sampled = min(snapshot.n_buckets, 8)
        existing_keys = self._load(snapshot, map(str, range(n_sampled))).select(
            self.key[0]
        )
        incoming_keys = keys.select(self.key[0]).filter(
            self._part(snapshot.n_buckets) < n_sampled
        )
        n_keys = (
            existing_keys.union(incoming_keys).distinct().count()
            * snapshot.n_buckets
            / n_sampled
        )
        return max(snapshot.n_buckets, choose_num_buckets(n_keys))

    def _load(self, snapshot: _TableSnapshot, parts: Iterable[str]) -> DataFrame:
        existing_parts = snapshot.editions.keys() & parts
        paths = [
            f"{self.folder}/{snapshot.editions[part]}/part={part}"
            for part in existing_parts
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        with listing_on_all_cores(self.spark):
            return self.spark.read.schema(self.schema).parquet(*paths)
