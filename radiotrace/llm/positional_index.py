"""Build a positional inverted index of a corpus and run phrase and proximity searches on it.

The index is a Parquet table split into *segments* of whole documents, so posting lists do not grow
with the corpus, even for very common terms. Each row holds a ``segment``, a ``term``, its number of
occurrences ``n`` in that segment and their sorted ``positions``, as word offsets from the start of
the segment. The row with the empty term is the segment's document directory: its positions are the
boundary offsets of the documents listed in ``documents``.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from radiotrace.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    flatten_lists,
    unflatten_lists,
    offsets_to_parent_indices,
    concat_ranges,
    slice_by_weight,
    configure_arrow_batch_size,
)
from radiotrace.llm.rows import doc_id, text_key, text_or_empty
from radiotrace.llm.words import SEGMENT_BYTES, iter_segments, extract_words_by_mask
from radiotrace.scaling.joins import fits_broadcast, join_lookup
from radiotrace.session import Stage, staged

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES_PER_BLOCK = 200_000

_WORD_BYTE_TABLE = bytes(code >= 128 or chr(code).isalnum() for code in range(256))
_DOCUMENTS_TYPE = pa.list_(pa.struct({"doc_id": pa.int64(), "text_key": pa.binary()}))
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "n": pa.int32(),
        "positions": pa.list_(pa.int32()),
        "documents": _DOCUMENTS_TYPE,
    }
)
_MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(
        ["segment", "document", "phrase_id", "start", "end", "gaps"], pa.int64()
    )
)


def extract_words(text: Column) -> Column:
    """Tokenize a text column using the same rules as the index."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def build_index(
    docs: DataFrame, output_dir: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write the postings for every word of every row to a new directory and return the index.

    No shuffle is needed. Later jobs can read the directory as Parquet to reuse the index.
    """
    configure_arrow_batch_size()
    rows = docs.select(
        doc_id(), text_key().alias("text_key"), text_or_empty().alias("text")
    )
    index = rows.mapInArrow(
        partial(_build_postings, limit=segment_bytes), from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.option("parquet.enable.dictionary", "false").parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(index.schema).parquet(output_dir)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment``, ``document``, ``doc_id``, ``text_key`` and ``n_words`` per document."""
    doc_struct_expr = "(d, i) -> struct(i, d.doc_id, d.text_key, bigint(positions[i + 1] - positions[i]))"
    return index.where("term = ''").selectExpr(
        "segment",
        f"inline(transform(documents, {doc_struct_expr})) AS (document, doc_id, text_key, n_words)",
    )


def search_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    block_size: int = PHRASES_PER_BLOCK,
    stage: Stage = staged,
) -> DataFrame:
    """Find in-order matches of each phrase, allowing at most ``slop`` intervening words.

    A phrase is routed only to the segments that contain its rarest term. There, that term's
    positions are intersected with those of the other terms, shifted by their offsets, rarest first.
    Each task processes one segment and one block of about ``block_size`` phrases at a time.

    Args:
        phrases: A long ``phrase_id``, which need not be unique, and a non-empty array ``terms``.
        stage: Function that materialises the intermediate tables the result depends on.

    Returns:
        ``segment`` and ``document`` as in ``get_indexed_documents``, ``phrase_id``, the word span
        from ``start`` to ``end`` (exclusive), and ``gaps``, the number of other words in the span
        (0 for an exact match). Each matching occurrence of the rarest term produces one row, with
        its shortest span.
    """
    phrases = stage(
        phrases.selectExpr("phrase_id", "array_join(terms, ' ') AS phrase").distinct()
    )
    n_blocks = max(1, math.ceil(phrases.count() / block_size))
    terms = phrases.selectExpr(
        "*",
        f"pmod(xxhash64(phrase_id, phrase), {n_blocks}) AS block",
        "explode(split(phrase, ' ')) AS term",
    )
    directory_terms = index.sparkSession.range(n_blocks).selectExpr(
        "'' AS term", "id AS block"
    )
    query_terms = stage(terms.select("term", "block").distinct().union(directory_terms))
    join_on_term = partial(
        join_lookup, keys=["term"], small=fits_broadcast(query_terms)
    )

    frequencies = stage(
        join_on_term(
            index.select("segment", "term", "n"),
            query_terms,
            how="left_semi",
            spread_by="segment",
        )
        .groupBy("term")
        .agg(F.expr("sum(n) AS frequency"), F.expr("count(*) AS count"))
    )
    rarest_terms = stage(
        join_on_term(terms, frequencies, how="left", spread_by="phrase")
        .groupBy("block", "phrase_id", "phrase")
        .agg(F.expr("min_by(term, struct(nvl(frequency, 0), term)) AS term"))
    )
    probes = join_lookup(
        index.select("segment", "term"),
        rarest_terms,
        ["term"],
        spread_by="segment",
        counts=frequencies,
    )
    postings = join_on_term(
        index.select("segment", "term", "positions"), query_terms, spread_by="segment"
    )
    # Both sides derive from the index, so re-alias the columns to avoid ambiguous references.
    probes = probes.toDF(*probes.columns)
    return (
        postings.groupBy("segment", "block")
        .cogroup(probes.groupBy("segment", "block"))
        .applyInArrow(
            lambda left, right: _search_segment(left, right, slop),
            from_arrow_schema(_MATCHES_SCHEMA),
        )
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for segment, rows in iter_segments(batches, limit):
        data, offsets = flatten_strings(rows["text"])
        lowered = data.tobytes().lower()
        word_mask = np.frombuffer(lowered.translate(_WORD_BYTE_TABLE), bool)
        words = extract_words_by_mask(
            np.frombuffer(lowered, np.uint8), offsets, word_mask
        )
        documents = unflatten_lists(
            rows.drop_columns("text").to_struct_array(), np.array([0, len(rows)])
        )
        yield pa.record_batch(
            [[segment], [""], [0], [words.bounds], documents], schema=_INDEX_SCHEMA
        )

        counts = np.bincount(words.ids)
        packed_postings = np.sort(
            words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
        )
        positions = unflatten_lists(
            packed_postings.astype(np.int32), lengths_to_offsets(counts)
        )
        columns = [np.full(len(counts), segment), words.distinct, counts, positions]
        yield pa.record_batch(
            [*columns, pa.nulls(len(counts), _DOCUMENTS_TYPE)], schema=_INDEX_SCHEMA
        )


def _search_segment(postings: pa.Table, probes: pa.Table, slop: int) -> pa.Table:
    if not len(probes):
        return _MATCHES_SCHEMA.empty_table()
    positions, list_offsets = flatten_lists(postings["positions"])
    positions = positions.to_numpy()
    indexed_terms = postings["term"].combine_chunks()
    directory_row = indexed_terms.index("").as_py()
    doc_offsets = positions[
        list_offsets[directory_row] : list_offsets[directory_row + 1]
    ]
    # Pack all posting lists into one sorted array, with sentinels to keep searches in bounds.
    keys = np.concatenate(
        [
            [-1 << 62],
            offsets_to_parent_indices(list_offsets) << 32 | positions,
            [1 << 62],
        ]
    )

    terms, phrase_offsets = flatten_lists(pc.split_pattern(probes["phrase"], " "))
    lengths = np.diff(phrase_offsets)
    in_phrase = np.arange(lengths.max()) < lengths[:, None]
    term_ids = np.full(in_phrase.shape, -1)
    term_ids[in_phrase] = (
        pc.index_in(terms, indexed_terms).fill_null(len(indexed_terms)).to_numpy()
    )
    list_sizes = np.append(np.diff(list_offsets), 0)
    rarest_first = np.argsort(np.where(in_phrase, list_sizes[term_ids], np.inf), axis=1)
    anchor_ids = pc.index_in(probes["term"], indexed_terms).to_numpy()
    anchor_offsets = np.argmax(term_ids == anchor_ids[:, None], axis=1)

    matches = []
    for chunk in slice_by_weight(list_sizes[anchor_ids], 1 << 20):
        n_anchors = list_sizes[anchor_ids[chunk]]
        phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), n_anchors)
        anchor_pos = positions[
            concat_ranges(list_offsets[anchor_ids[chunk]], n_anchors)
        ].astype(np.int64)
        for term_offsets in rarest_first.T:
            shift = term_offsets[phrase_idx] - anchor_offsets[phrase_idx]
            min_key = (
                (term_ids[phrase_idx, term_offsets[phrase_idx]] << 32)
                + anchor_pos
                + shift
                - slop * (shift < 0)
            )
            within_slop = keys[np.searchsorted(keys, min_key)] <= min_key + slop
            is_candidate = within_slop | (
                term_offsets[phrase_idx] >= lengths[phrase_idx]
            )
            phrase_idx = phrase_idx[is_candidate]
            anchor_pos = anchor_pos[is_candidate]
        first, last = _find_tightest_spans(
            keys, term_ids[phrase_idx], anchor_offsets[phrase_idx], anchor_pos
        )
        doc_idx = np.searchsorted(doc_offsets, anchor_pos, "right") - 1
        doc_start = doc_offsets[doc_idx]
        gaps = last + 1 - first - lengths[phrase_idx]
        is_match = (
            (gaps <= slop) & (first >= doc_start) & (last < doc_offsets[doc_idx + 1])
        )
        probe_rows = probes.select(["segment", "phrase_id"]).take(phrase_idx)
        columns = [
            probe_rows["segment"],
            doc_idx,
            probe_rows["phrase_id"],
            first - doc_start,
            last + 1 - doc_start,
        ]
        matches.append(
            pa.table([*columns, gaps], schema=_MATCHES_SCHEMA).filter(is_match)
        )
    return pa.concat_tables(matches)


def _find_tightest_spans(
    keys: np.ndarray,
    term_ids: np.ndarray,
    anchor_offsets: np.ndarray,
    anchor_pos: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand a span outwards from each anchor to the nearest occurrence of each successive term."""
    first, last = anchor_pos.copy(), anchor_pos.copy()
    for offset in range(term_ids.shape[1]):
        active = (offset > anchor_offsets) & (term_ids[:, offset] >= 0)
        key_prefix = term_ids[active, offset] << 32
        next_key = keys[np.searchsorted(keys, key_prefix + last[active], "right")]
        last[active] = np.minimum(next_key - key_prefix, 1 << 31)
    for offset in reversed(range(term_ids.shape[1])):
        active = offset < anchor_offsets
        key_prefix = term_ids[active, offset] << 32
        prev_key = keys[np.searchsorted(keys, key_prefix + first[active]) - 1]
        first[active] = np.maximum(prev_key - key_prefix, -1)
    return first, last
