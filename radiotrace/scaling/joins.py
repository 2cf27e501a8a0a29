"""Skew-aware joins between a large table and a lookup table of unknown size."""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.scaling.partitions import distinct_in_ranges, compute_num_tasks
from radiotrace.session import checkpoint

# Row size in Spark's binary format, excluding variable-length data.
_BYTES_PER_ROW = 16
_BYTES_PER_COLUMN = 8
# Each salt fills only a fraction of a partition, so two salts colliding in one do not cause skew.
_SALTS_PER_PARTITION = 8
# The Bloom filter is a table with this many 64-bit words per row. A key sets three bits in one word.
_WORDS_PER_ROW = 1 << 6
_FILTER_BYTES_PER_KEY = 2
_MIN_FILTER_BYTES = 1 << 20
_MAX_FILTER_BYTES = 128 << 20
# Above this load, false positives let most rows pass the filter.
_MAX_KEYS_PER_BYTE = 4


def fits_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Return whether ``times`` copies of a flat-schema table fit within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return (
        threshold > 0
        and df.select(estimate_table_bytes(df)).collect()[0][0] * times <= threshold
    )


def estimate_table_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of a flat-schema table."""
    size_exprs = [str(_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(df.columns)) + "L"]
    var_length_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    size_exprs += [f"nvl(octet_length({name}), 0)" for name in var_length_cols]
    return F.expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    condition: Column | None = None,
    small: bool | None = None,
    counts: DataFrame | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, avoiding skew from hot keys.

    If the lookup's measured size is small enough, it is broadcast and ``rows`` is not shuffled.
    Otherwise each hot key is salted across a number of tasks proportional to its row count.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: A column of ``rows`` that varies within a key. It is hashed to derive the salt,
            so partitioning is deterministic across task retries.
        condition: An additional join condition.
        small: The result of ``fits_broadcast`` on a cheaper table that bounds the lookup's size.
            By default the lookup itself is measured.
        counts: Precomputed row ``count`` per key, if available. Saves the salted join a scan of
            ``rows``.
        n_rows: An upper bound on the row count of ``rows``. If set, the salted join sorts them in
            bounded-size tasks, even if the session has few shuffle partitions.
    """
    if small is None:
        small = fits_broadcast(lookup)
    if small:
        return _join(rows, F.broadcast(lookup), keys, how, condition)
    n_tasks = get_shuffle_partitions(rows.sparkSession)
    if n_rows is not None:
        n_tasks = max(n_tasks, compute_num_tasks(rows.sparkSession, n_rows))
    counts = rows.groupBy(*keys).count() if counts is None else counts
    hot_keys = F.broadcast(_find_hot_keys(counts, keys, n_tasks))
    salted_rows = _join(rows, hot_keys, keys, "left", null_safe=True).withColumn(
        "_salt", F.expr(f"pmod(xxhash64({spread_by}), nvl(_n_salts, 1))")
    )
    if n_rows is not None:
        salted_rows = salted_rows.repartition(n_tasks, *keys, "_salt")
    replicated_lookup = _join(lookup, hot_keys, keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, nvl(_n_salts, 1) - 1))")
    )
    joined = _join(
        salted_rows.drop("_n_salts"),
        replicated_lookup.drop("_n_salts"),
        [*keys, "_salt"],
        how,
        condition,
    )
    return joined.drop("_salt")


def apply_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str, max_bytes: int = _MAX_FILTER_BYTES
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus false positives, without shuffling ``rows``.

    Uses a broadcast Bloom filter to prefilter rows before an exact join. The filter is sized from
    the row count of ``keys_df`` for a false positive rate of about 1%, capped at ``max_bytes``.
    If the capped filter would reject less than half of the non-matching rows, it is skipped and all
    rows are returned. ``key`` may list several comma-separated columns, whose types must match in
    both tables.
    """
    n_keys = keys_df.count()
    if n_keys > max_bytes * _MAX_KEYS_PER_BYTE:
        return rows
    n_bytes = min(max(n_keys * _FILTER_BYTES_PER_KEY, _MIN_FILTER_BYTES), max_bytes)
    n_filter_rows = max(n_bytes // (8 * _WORDS_PER_ROW), 1)
    # The row index, word index and bit positions each use a different range of the hash bits.
    row_idx = F.expr(f"pmod(shiftright(xxhash64({key}), 32), {n_filter_rows})")
    word_idx = F.expr(f"int(pmod(shiftright(xxhash64({key}), 18), {_WORDS_PER_ROW}))")
    bit_positions = (
        f"int(shiftright(xxhash64({key}), {shift}) & 63)" for shift in (0, 6, 12)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    zero_rows = rows.sparkSession.range(0, n_filter_rows, 1, 1).selectExpr(
        "id", "0", "0L"
    )
    dense_words = (
        f"transform(sequence(0, {_WORDS_PER_ROW - 1}), word -> nvl(sparse[word], 0L))"
    )
    bitmap = (
        keys_df.select(
            row_idx.alias("_row"), word_idx.alias("word"), mask.alias("bits")
        )
        .union(zero_rows)
        .groupBy("_row", "word")
        .agg(F.expr("bit_or(bits) AS bits"))
        .groupBy("_row")
        .agg(F.expr("map_from_entries(collect_list(struct(word, bits))) AS sparse"))
        .selectExpr("_row", f"{dense_words} AS _words")
    )
    might_contain = (row_idx == F.col("_row")) & (
        mask.bitwiseAND(F.get("_words", word_idx)) == mask
    )
    return rows.join(F.broadcast(bitmap), might_contain, "left_semi")


def subtract_rows(
    rows: DataFrame, other_df: DataFrame, range_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows not in ``other_df``, comparing all columns of ``rows`` null-safely.

    Uses a single aggregation, so duplicates are combined map-side before the only shuffle.
    ``DataFrame.subtract`` would shuffle every duplicate for a join and then shuffle again.

    Args:
        range_cols: If set, deduplicate with ``distinct_in_ranges`` on these columns instead of
            aggregating, which leaves each partition sorted by them. Intended for materialized
            tables with few duplicates.
    """
    combined = rows.selectExpr("*", "false AS _known").union(
        other_df.selectExpr(*rows.columns, "true")
    )
    if range_cols:
        deduplicated = distinct_in_ranges(combined, *range_cols, highest="_known")
    else:
        deduplicated = combined.groupBy(*rows.columns).agg(
            F.expr("bool_or(_known) AS _known")
        )
    return deduplicated.filter("NOT _known").drop("_known")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(counts: DataFrame, keys: Sequence[str], n_tasks: int) -> DataFrame:
    """Return the keys that need multiple salts. Each has a minimum row share, so there are few."""
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    n_salts = F.ceil(row_fraction * n_tasks * _SALTS_PER_PARTITION)
    n_salts = F.least(n_salts, "count").alias("_n_salts")
    return checkpoint(counts.select(*keys, n_salts).filter("_n_salts > 1"))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    eq_op = "<=>" if null_safe else "="
    predicates = [
        F.expr(f"{key} {eq_op} {right_key}") for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, predicates), how
    )
    return joined.drop(*right_keys.values())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(prefix)
