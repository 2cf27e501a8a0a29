"""Count tokens per document map-side, using cached counts to skip most of the encoding.

A text's token count is the sum of its pre-tokens' counts. These are looked up in two tiers: a
broadcast table of frequent pre-tokens, then a per-worker cache that persists across tasks.
Pre-tokens that miss both tiers are encoded and cached. Pre-tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from radiotrace.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    flatten_strings,
    splitmix64,
    value_lengths,
    sliced_udf,
    slice_by_weight,
)
from radiotrace.llm.bpe import broadcast_vocabulary, encode_words
from radiotrace.llm.rows import sample_texts, text_or_empty
from radiotrace.llm.vocabulary import Vocabulary, pre_tokenize

# Maximum total size of the sample used to find frequent pre-tokens, which runs in a single task.
SAMPLE_BYTES = 128 << 20

# A key is a zero-padded pre-token plus a length byte. Pre-tokens that do not fit are never cached.
_KEY_BYTES = 24


class TokenCountCache(NamedTuple):
    """A fixed-size hash table mapping pre-tokens to token counts, using 25 bytes per slot.

    Each slot stores the full pre-token, so a collision can cause a miss but never a wrong count.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def empty(cls, n_slots: int) -> TokenCountCache:
        """Create an empty cache with ``n_slots`` slots."""
        return cls(
            np.zeros((n_slots, _KEY_BYTES // 8), np.uint64), np.zeros(n_slots, np.uint8)
        )

    def get(self, words: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 on a cache miss."""
        keys, slots = self._locate(words)
        return np.where(
            (self.keys[slots] == keys).all(axis=1), self.lengths[slots], 0
        ).astype(int)

    def put(self, words: pa.Array, lengths: np.ndarray) -> None:
        """Store token counts, evicting existing entries. If new keys collide, the first is kept."""
        keys, slots = self._locate(words)
        cacheable = np.flatnonzero(value_lengths(words) < _KEY_BYTES)
        slots, first = np.unique(slots[cacheable], return_index=True)
        self.keys[slots], self.lengths[slots] = (
            keys[cacheable[first]],
            lengths[cacheable[first]],
        )

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_strings(words)
        n_bytes = np.minimum(np.diff(offsets), _KEY_BYTES)
        windows = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)
        keys = (
            windows[offsets[:-1]]
            * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)[n_bytes]
        )
        keys[:, -1] = n_bytes
        keys = keys.view(np.uint64)
        hashes = reduce(
            lambda acc, chunk: splitmix64(acc ^ chunk), keys.T, np.uint64(0)
        )
        return keys, (hashes % np.uint64(len(self.lengths))).astype(np.int64)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sample_size: int = 4_000,
    table_slots: int = 1 << 18,
    cache_slots: int = 1 << 20,
) -> DataFrame:
    """Add ``n_tokens``, the exact number of tokens that ``bpe.encode`` produces for the full text.

    Null or empty text has 0 tokens. All rows are preserved, and an existing ``n_tokens`` column is
    replaced. Empty input returns no rows. The last three arguments affect only speed and memory.

    Args:
        tokenizer_path: Path to the tokenizer file; see ``load_vocabulary``.
        sample_size: Maximum number of documents sampled to find frequent pre-tokens.
        table_slots: Number of slots in the broadcast table.
        cache_slots: Number of slots in each worker's cache.
    """
    spark = docs.sparkSession
    vocabulary_bc = broadcast_vocabulary(spark, tokenizer_path)

    def find_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(*vocabulary_bc.value)
        empty_counts = pa.table(
            {"word": pa.array([], pa.large_string()), "n": np.zeros(0, int)}
        )
        top = reduce(
            partial(_update_top_counts, vocabulary, table_slots // 2),
            batches,
            empty_counts,
        )
        for words in top["word"].chunks:
            lengths = value_lengths(encode_words(vocabulary, words))
            yield pa.record_batch({"word": words.cast(pa.binary()), "length": lengths})

    sample = sample_texts(
        docs, sample_size, SAMPLE_BYTES / max(sample_size, 1)
    ).coalesce(1)
    frequent_words = sample.mapInArrow(
        find_frequent_words, "word binary, length long"
    ).toArrow()
    table = TokenCountCache.empty(table_slots)
    table.put(
        frequent_words["word"].combine_chunks(), frequent_words["length"].to_numpy()
    )
    # Each worker loads a broadcast value once, so a cache added to it persists across tasks.
    tiers_bc = spark.sparkContext.broadcast({"frequent": tuple(table)})

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        if "cache" not in tiers_bc.value:
            tiers_bc.value["cache"] = tuple(TokenCountCache.empty(cache_slots))
        frequent, cache = (
            TokenCountCache(*tiers_bc.value[tier]) for tier in ("frequent", "cache")
        )
        vocabulary = Vocabulary(*vocabulary_bc.value)
        words = pre_tokenize(vocabulary, texts)
        lengths = frequent.get(words.distinct)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = cache.get(words.distinct.take(misses))
        misses = np.flatnonzero(lengths == 0)
        uncached_words = words.distinct.take(misses)
        lengths[misses] = value_lengths(encode_words(vocabulary, uncached_words))
        cache.put(uncached_words, lengths[misses])
        return pa.array(np.diff(lengths_to_offsets(lengths[words.ids])[words.bounds]))

    return docs.withColumn(
        "n_tokens", sliced_udf(count_batch_tokens, "long")(text_or_empty())
    )


def _update_top_counts(
    vocabulary: Vocabulary, keep: int, top: pa.Table, batch: pa.RecordBatch
) -> pa.Table:
    """Merge a batch into the running top ``keep`` pre-tokens, sorted by descending frequency."""
    for row_slice in slice_by_weight(value_lengths(batch["text"]), SLICE_BYTES):
        words = pre_tokenize(vocabulary, batch["text"][row_slice])
        counts = pa.table({"word": words.distinct, "n": np.bincount(words.ids)})
        counts = counts.filter(value_lengths(words.distinct) < _KEY_BYTES)
        totals = (
            pa.concat_tables([top, counts]).group_by("word").aggregate([("n", "sum")])
        )
        top = totals.rename_columns({"n_sum": "n"}).sort_by([("n", "descending")])[
            :keep
        ]
    return top
