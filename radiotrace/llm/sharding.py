"""Shuffle and shard a larger-than-memory corpus in pure Spark SQL.

The first pass uses a seeded hash to partition records into buckets that each fit in a task's
memory. The second applies a Fisher-Yates shuffle within each bucket. Concatenating the buckets
gives a uniformly random permutation of the corpus (Rao, 1961; Sandelius, 1962), which is split into
equal contiguous shards. Texts are sent over the network only once.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.llm.rows import let, serialise_non_text_columns, text_or_empty
from radiotrace.scaling.joins import join_lookup
from radiotrace.session import Stage, staged, staging

BUCKET_BYTES = 16 << 20

# Estimated in-memory size of a record, excluding its text.
_RECORD_OVERHEAD_BYTES = 128
_COPIES_PER_TASK = 100_000
# Bucket offsets use a two-level prefix sum: within this many bucket ranges, then across them.
_N_RANGES = 256


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    stage: Stage = staged,
) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot``, its zero-based position within the shard.

    Shard sizes differ by at most one row. The order depends only on the rows and the arguments, not
    on the input partitioning. All rows are preserved unchanged, including those with a null id or
    text. Duplicate rows are placed independently, and a text larger than ``bucket_bytes`` only
    enlarges its bucket. Empty input returns no rows. Existing ``shard`` and ``slot`` columns are
    replaced.

    Args:
        stage: Materialises the intermediate tables that the result depends on.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    docs = docs.drop("shard", "slot")
    content = F.struct("text", serialise_non_text_columns(docs).alias("others"))
    records = docs.select(
        F.struct("*").alias("record"),
        content.alias("content"),
        F.xxhash64(content, F.isnull("text")).alias("fingerprint"),
        (F.octet_length(text_or_empty()).cast("long") + _RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
    )
    fingerprint_stats = stage(
        records.groupBy("fingerprint").agg(
            F.expr("count(*) AS count"), F.expr("sum(size) AS size")
        )
    )
    [(total_bytes,)] = fingerprint_stats.selectExpr("nvl(sum(size), 0)").collect()
    n_buckets = max(n_shards, math.ceil(total_bytes / bucket_bytes))
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "fingerprint", "copy"), F.lit(n_buckets)
    ).cast("int")

    records, fingerprint_stats = _add_duplicate_index(records, fingerprint_stats, stage)
    counts = stage(
        fingerprint_stats.groupBy(bucket.alias("bucket")).agg(
            F.expr("int(sum(count)) AS n")
        )
    )
    buckets, n_rows = _with_offsets(counts, n_buckets)
    permutations = buckets.repartitionById(n_buckets, "bucket").select(
        "bucket",
        "offset",
        fisher_yates(F.col("n"), F.lit(seed), F.col("bucket")).alias("places"),
    )
    bucket_window = Window.partitionBy("bucket").orderBy("record.doc_id", "fingerprint")
    return (
        records.select("record", "fingerprint", bucket.alias("bucket"))
        .repartitionById(n_buckets, "bucket")
        .withColumn("item", F.row_number().over(bucket_window) - 1)
        .join(permutations.hint("shuffle_hash"), "bucket")
        .selectExpr("record", "offset + places[item] AS place")
        .withColumn("shard", F.expr(f"int(place * {n_shards} div {max(n_rows, 1)})"))
        .selectExpr(
            "record.*",
            "shard",
            f"place - (shard * {n_rows}L + {n_shards - 1}) div {n_shards} AS slot",
        )
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write shuffled rows to a new directory, partitioned by ``shard``, and read them back.

    Rows are assigned by ``shuffle_into_shards``. Each file holds one shuffled bucket, or the part
    of it that belongs to the shard, sorted by slot.
    """
    with staging(docs.sparkSession) as stage:
        shuffled = shuffle_into_shards(docs, n_shards, seed, bucket_bytes, stage)
        shuffled.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(n: Column, *seeds: Column) -> Column:
    """Return the final position of each of ``n`` items after a Fisher-Yates shuffle (``n >= 1``).

    Step ``i`` swaps position ``i`` with a random position from 0 to ``i``. SQL arrays are
    immutable, so the swaps are traced by pointer jumping instead of applied, in ``n log n`` time:
    item ``i`` moves to the drawn position, and the next step to draw a position moves the item
    there to that step's own position.
    """

    def make_move(position: Column, step: Column, displaced: bool) -> Column:
        return F.struct(
            position.alias("place"), step.alias("step"), F.lit(displaced).alias("out")
        )

    def make_swap(step: Column) -> Column:
        target = F.pmod(F.xxhash64(*seeds, step), step + 1).cast("int")
        return F.array(make_move(target, step, False), make_move(step, step, True))

    def with_next_steps(moves_by_position: Column) -> Column:
        def add_next_step(move: Column, index: Column) -> Column:
            next_move = F.get(moves_by_position, index + 1)
            return F.struct(
                move["out"].alias("out"),
                move["step"].alias("step"),
                move["place"].alias("place"),
                F.when(next_move["place"] == move["place"], next_move["step"]).alias(
                    "next"
                ),
            )

        return F.sort_array(F.transform(moves_by_position, add_next_step))

    def resolve_positions(moves: Column) -> Column:
        insertions = F.slice(moves, 1, n)
        displacements = F.slice(moves, n + 1, n)
        return F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(n))),
            F.transform(
                displacements, lambda move: F.coalesce(move["next"], move["place"])
            ),
            lambda pointers, _: F.transform(
                pointers, lambda position: pointers[position]
            ),
            lambda final_positions: F.transform(
                insertions,
                lambda move: F.coalesce(final_positions[move["next"]], move["place"]),
            ),
        )

    swaps = F.sort_array(F.flatten(F.transform(F.sequence(F.lit(0), n - 1), make_swap)))
    return let(let(swaps, with_next_steps), resolve_positions)


def _add_duplicate_index(
    records: DataFrame, fingerprint_stats: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Add a zero-based ``copy`` index to both tables so that duplicate records hash differently."""
    first_copy = F.lit(0).cast("long").alias("copy")
    duplicate_keys = fingerprint_stats.filter("count > 1").select("fingerprint")
    if duplicate_keys.isEmpty():
        return records.select("*", first_copy), fingerprint_stats.select(
            "*", first_copy
        )
    unique_records, duplicates = (
        join_lookup(
            records,
            duplicate_keys,
            ["fingerprint"],
            how,
            spread_by="size",
            counts=fingerprint_stats,
        )
        for how in ("left_anti", "left_semi")
    )
    indexed_duplicates = stage(
        duplicates.groupBy("fingerprint", "content")
        .agg(F.expr("first(record) AS record"), F.expr("count(*) AS n"))
        .selectExpr("*", f"explode(sequence(0L, n - 1, {_COPIES_PER_TASK})) AS start")
        .repartition("fingerprint", "start")
        .selectExpr(
            "record",
            "fingerprint",
            f"explode(sequence(start, least(start + {_COPIES_PER_TASK}, n) - 1)) AS copy",
        )
    )
    unique_stats = fingerprint_stats.filter("count = 1").select(
        "fingerprint", first_copy, "count"
    )
    return (
        unique_records.select("record", "fingerprint", first_copy).union(
            indexed_duplicates
        ),
        unique_stats.union(indexed_duplicates.selectExpr("fingerprint", "copy", "1")),
    )


def _with_offsets(counts: DataFrame, n_buckets: int) -> tuple[DataFrame, int]:
    """Add each bucket's starting row ``offset``, and also return the total row count."""
    counts = counts.withColumn(
        "range", F.expr(f"int(bucket * {_N_RANGES}L div {n_buckets})")
    )
    totals = dict(counts.groupBy("range").sum("n").collect())
    starts = list(
        accumulate(
            (totals.get(range_id, 0) for range_id in range(_N_RANGES)), initial=0
        )
    )
    range_start = F.expr(f"array({', '.join(map(str, starts))})[range]")
    running_total = F.sum("n").over(Window.partitionBy("range").orderBy("bucket"))
    return (
        counts.withColumn("offset", range_start + running_total - F.col("n")),
        starts[-1],
    )
