"""Score documents with a word n-gram model using stupid backoff (Brants et al., 2007).

A word's score is ``count(n-gram) / count(its context)`` for the longest known n-gram ending in it,
multiplied by 0.4 for each context word dropped. The count table grows with the corpus, so it is
never collected. For each n, the documents' exploded n-grams are hash-partitioned; each partition
aggregates its slice of the count table and joins it to those n-grams; the counts are then shuffled
back to their documents, where the scores are summed.

One row per n-gram would shuffle many times the corpus size. Instead, documents are batched into
*segments*, n-grams are deduplicated within each segment, and one row holds all of a segment's
n-grams for one partition. This also avoids hot keys. Words are case-insensitive runs of letters,
marks and digits, and n-grams are identified by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from radiotrace.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    unflatten_lists,
    concat_ranges,
    splitmix64,
    configure_arrow_batch_size,
)
from radiotrace.llm.rows import doc_id, text_or_empty
from radiotrace.llm.words import (
    SEGMENT_BYTES,
    extract_alphanumeric_words,
    iter_segments,
)
from radiotrace.scaling.joins import get_shuffle_partitions
from radiotrace.session import settings, staged, staging

BACKOFF_FACTOR = 0.4
NGRAMS_PER_PARTITION = 1_000_000

_INT64_LIST_TYPE = pa.list_(pa.int64())
_SEGMENTS_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "doc_ids": _INT64_LIST_TYPE,
        "lengths": _INT64_LIST_TYPE,
        "word_hashes": pa.binary(),
        "word_ids": pa.binary(),
    }
)
_NGRAMS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "segment": pa.int64(),
        "keys": _INT64_LIST_TYPE,
        "counts": _INT64_LIST_TYPE,
    }
)
_JOINED_SCHEMA = _NGRAMS_SCHEMA.remove(2)
_SCORE_SUMS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "log10_score": pa.float64(),
        "n_known": _INT64_LIST_TYPE,
    }
)
_SPARK_CONF = {
    # Clean up the shuffle files of each n-gram order before writing those of the next.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows are megabytes in size, so the default batch of thousands of rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "8",
}


def count_ngrams(
    docs: DataFrame, order: int = 3, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return the corpus-wide ``count`` of each ``n``-gram up to ``order``, by hash ``key``.

    Save this table to score other documents against a high-quality reference corpus.
    """
    segments = staged(_build_segments(docs, segment_bytes))
    counts_by_order = (
        _partition_ngrams(segments, n, 1).selectExpr(
            f"{n} AS n", "inline(arrays_zip(keys, counts))"
        )
        for n in range(1, order + 1)
    )
    return (
        reduce(DataFrame.union, counts_by_order)
        .groupBy("n", F.col("keys").alias("key"))
        .agg(F.expr("sum(counts) AS count"))
    )


def score_documents(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = 3,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Score each row's full text against ``counts``, or by default against all other rows.

    The default is leave-one-out: a document's own n-grams are excluded from the counts, since it
    would otherwise predict itself perfectly. N-grams from its duplicates are not excluded, so
    deduplicate first. The first words of a text are not penalised for their shorter context. An
    out-of-vocabulary word counts as 0.4 occurrences. A null or empty text has no words, a score of
    0 and null perplexity. Rows with a null or duplicate id are scored independently, other columns
    are ignored, and empty input returns no rows.

    Args:
        counts: Output of ``count_ngrams`` with at least this ``order``.

    Returns:
        ``doc_id``, ``n_words``, ``log10_score``, ``n_known`` (how many of the text's 1-grams,
        2-grams and so on have a nonzero count) and ``perplexity`` (lower is more typical).
    """
    spark = docs.sparkSession
    with staging(spark) as stage:
        segments = stage(_build_segments(docs, segment_bytes))
        n_words = _sum_counts(segments.selectExpr("explode(lengths) AS count"))
        total = n_words if counts is None else _sum_counts(counts.where("n = 1"))
        n_partitions = max(
            max(n_words, total) // NGRAMS_PER_PARTITION + 1,
            get_shuffle_partitions(spark),
        )
        with settings(spark, _SPARK_CONF):
            joined_by_order = [
                stage(_join_counts(segments, counts, n, n_partitions))
                for n in range(order, 0, -1)
            ]
            score = partial(
                _score_segment, order=order, total=total, own=counts is None
            )
            grouped_segments, grouped_counts = (
                df.repartition(n_partitions, "segment").groupBy("segment")
                for df in (segments, reduce(DataFrame.union, joined_by_order))
            )
            cogrouped = grouped_segments.cogroup(grouped_counts)
            schema = from_arrow_schema(_SCORE_SUMS_SCHEMA)
            score_sums = staged(
                cogrouped.applyInArrow(lambda rows, joined: score(rows, joined), schema)
            )
    return score_sums.withColumn(
        "perplexity", F.expr("pow(10, -log10_score / nullif(n_words, 0))")
    )


def _sum_counts(df: DataFrame) -> int:
    return df.selectExpr("nvl(sum(count), 0)").collect()[0][0]


def _build_segments(docs: DataFrame, limit: int) -> DataFrame:
    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment, rows in iter_segments(batches, limit):
            words = extract_alphanumeric_words(rows["text"])
            # Split the ids into byte planes so that their high bytes compress to almost nothing.
            byte_planes = words.ids.astype("<i4").view(np.uint8).reshape(-1, 4).T
            values = (
                segment,
                rows["doc_id"],
                np.diff(words.bounds),
                words.hashes().tobytes(),
            )
            yield pa.record_batch(
                [[value] for value in (*values, byte_planes.tobytes())],
                schema=_SEGMENTS_SCHEMA,
            )

    configure_arrow_batch_size()
    rows = docs.select(doc_id(), text_or_empty().alias("text"))
    return rows.mapInArrow(encode_segments, from_arrow_schema(_SEGMENTS_SCHEMA))


def _extract_ngram_keys(
    segment: pa.StructScalar, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of a segment's n-grams and the positions of their last words."""
    byte_planes = np.frombuffer(segment["word_ids"].as_buffer(), np.uint8).reshape(
        4, -1
    )
    vocab_hashes = np.frombuffer(segment["word_hashes"].as_buffer(), np.uint64)
    word_hashes = vocab_hashes[np.ascontiguousarray(byte_planes.T).view("<i4").ravel()]
    positions = np.flatnonzero(
        concat_ranges(0, segment["lengths"].values.to_numpy()) >= n - 1
    )
    keys = word_hashes[positions]
    for lag in range(1, n):
        keys = splitmix64(keys) ^ word_hashes[positions - lag]
    return keys.view(np.int64), positions


def _partition_ngrams(segments: DataFrame, n: int, n_partitions: int) -> DataFrame:
    """Return each segment's distinct n-grams, sorted and range-partitioned by hash."""

    def count_segment_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in (row for batch in batches for row in batch.to_struct_array()):
            keys, counts = np.unique(
                _extract_ngram_keys(segment, n)[0], return_counts=True
            )
            partition_ids, sizes = np.unique(
                (keys >> 32) * n_partitions >> 32, return_counts=True
            )
            list_columns = [
                unflatten_lists(values, lengths_to_offsets(sizes))
                for values in (keys, counts)
            ]
            segment_ids = pa.repeat(segment["segment"], len(partition_ids))
            yield pa.record_batch(
                [partition_ids, segment_ids, *list_columns], schema=_NGRAMS_SCHEMA
            )

    return segments.mapInArrow(count_segment_ngrams, from_arrow_schema(_NGRAMS_SCHEMA))


def _join_counts(
    segments: DataFrame, counts: DataFrame | None, n: int, n_partitions: int
) -> DataFrame:
    """Join n-grams to the count table. Key order is preserved, so the keys can be dropped."""
    ngrams = _partition_ngrams(segments, n, n_partitions)
    has_reference = counts is not None
    if has_reference:
        partition_expr = f"int(shiftright(shiftright(key, 32) * {n_partitions}, 32))"
        reference = counts.where(F.col("n") == n).selectExpr(
            partition_expr, "NULL", "array(key)", "array(count)"
        )
        ngrams = ngrams.union(reference)

    def count_and_join(partition: pa.Table) -> pa.Table:
        (keys, offsets), (occurrences, _) = flatten_lists(
            partition["keys"]
        ), flatten_lists(partition["counts"])
        is_probe = partition["segment"].is_valid().to_numpy()
        key_ids, _ = pd.factorize(keys.to_numpy())
        totals = np.bincount(
            key_ids,
            occurrences.to_numpy()
            * np.repeat(is_probe != has_reference, np.diff(offsets)),
        )
        joined = unflatten_lists(totals.astype(np.int64)[key_ids], offsets)
        columns = [partition["part"], partition["segment"], joined]
        return pa.table(columns, schema=_JOINED_SCHEMA).filter(is_probe)

    partitions = ngrams.repartitionById(n_partitions, "part").groupBy("part")
    joined = partitions.applyInArrow(count_and_join, from_arrow_schema(_JOINED_SCHEMA))
    return joined.withColumn("n", F.lit(n))


def _score_segment(
    rows: pa.Table, joined: pa.Table, order: int, total: int, own: bool
) -> pa.Table:
    """Compute each word's backoff score and sum the log scores per document.

    ``own`` is true if the counts include these documents, whose contribution is then subtracted.
    """
    segment = rows.to_struct_array()[0]
    lengths = segment["lengths"].values.to_numpy()
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)

    def get_counts_by_end_position(n: int) -> np.ndarray:
        key_ids, positions = _sort_by_key(*_extract_ngram_keys(segment, n))
        count_lists = joined.filter(joined["n"].to_numpy() == n).sort_by("part")[
            "counts"
        ]
        counts = np.zeros(len(doc_indices))
        counts[positions] = flatten_lists(count_lists)[0].to_numpy()[key_ids]
        if own:
            run_boundaries = np.diff(
                key_ids << 32 | doc_indices[positions], prepend=-1, append=-1
            )
            run_lengths = np.diff(np.flatnonzero(run_boundaries))
            counts[positions] -= np.repeat(run_lengths, run_lengths)
        return counts

    context_counts = np.maximum(total - lengths * own, 1)[doc_indices]
    scores, n_known = 1 / context_counts, []
    for n in range(1, order + 1):
        counts = get_counts_by_end_position(n)
        scores[concat_ranges(0, lengths) >= n - 1] *= BACKOFF_FACTOR
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        n_known.append(np.bincount(doc_indices[counts > 0], minlength=len(lengths)))
        context_counts = np.roll(counts, 1)
    score_sums = np.bincount(doc_indices, np.log10(scores), len(lengths))
    n_known = unflatten_lists(
        np.ravel(n_known, "F"), order * np.arange(len(lengths) + 1)
    )
    return pa.table(
        [segment["doc_ids"].values, lengths, score_sums, n_known],
        schema=_SCORE_SUMS_SCHEMA,
    )


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort n-grams by key, then position. Return their zero-based dense key ranks and positions."""
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    packed = np.sort(
        np.cumsum(np.diff(keys, prepend=keys[:1]) != 0) << 32 | positions[sort_indices]
    )
    return packed >> 32, packed.astype(np.int32)
