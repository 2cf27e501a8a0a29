"""Speculative byte-level BPE encoding, and decoding. Neither requires a shuffle.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, that is, the encoding of its own bytes (Berglund and van der Merwe, 2023). The encoder
therefore tokenizes by greedy longest match, validates all adjacent pairs, and falls back to exact
BPE merging only for words that fail. Each step is vectorised over all distinct words in a slice of
documents.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.llm.arrays import (
    SLICE_BYTES,
    flatten_strings,
    flatten_lists,
    unflatten_lists,
    offsets_to_parent_indices,
    concat_ranges,
    sliced_udf,
    unflatten_strings,
)
from radiotrace.llm.rows import text_or_empty
from radiotrace.llm.vocabulary import (
    NO_MERGE_RANK,
    NO_TOKEN,
    Vocabulary,
    load_vocabulary,
    pre_tokenize,
)

# Words with more bytes than this almost always fail validation, so they skip the greedy pass.
_LONG_WORD_THRESHOLD = 256
_STALE = -1
_REMEMBERED_BYTES = 16 << 20


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``, matching the tokenizers library.

    No special tokens are added, but any that appear in the text are encoded as such. Null or empty
    text produces no tokens. All rows are kept, and an existing ``token_ids`` column is replaced.
    Empty input returns no rows.

    Args:
        tokenizer: Path to the tokenizer file; see ``load_vocabulary``.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer)
    cache = _WordCache()
    encode_udf = sliced_udf(
        lambda texts: _encode_texts(Vocabulary(*vocab_broadcast.value), texts, cache),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf(text_or_empty()))


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``, including special tokens.

    Unknown and null ids are skipped, a null list is treated as empty, and invalid UTF-8 becomes
    U+FFFD. All rows are kept, and an existing ``decoded`` column is replaced. Empty input returns
    no rows.
    """
    spellings_broadcast = df.sparkSession.sparkContext.broadcast(
        load_vocabulary(tokenizer).spellings
    )
    fields, [(_, ids_type)] = ["token_ids", "decoded"], df.select("token_ids").dtypes

    # Return the ids with the decoded text so that nothing else reads the input column. Spark then
    # runs a preceding ``encode`` in the same Python worker instead of a second one per task.
    def decode_batch(token_lists: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [token_lists, _decode_token_lists(spellings_broadcast.value, token_lists)],
            fields,
        )

    decode_udf = sliced_udf(
        decode_batch, f"token_ids {ids_type}, decoded string", SLICE_BYTES // 8
    )
    decoded_df = df.withColumn("_spelled", decode_udf("token_ids"))
    return decoded_df.withColumns(
        {name: F.col("_spelled")[name] for name in fields}
    ).drop("_spelled")


def encode_with_round_trip_check(
    docs: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Encode like ``encode``, and add or replace ``lossless``: whether the text round-trips.

    Unlike calling ``decode`` after ``encode``, the decoded text never leaves the Python worker.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer)
    cache = _WordCache()

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        vocabulary = Vocabulary(*vocab_broadcast.value)
        ids = _encode_texts(vocabulary, texts, cache)
        lossless = pc.equal(_decode_token_lists(vocabulary.spellings, ids), texts)
        return pa.StructArray.from_arrays([ids, lossless], ["token_ids", "lossless"])

    result = sliced_udf(encode_and_verify, "token_ids array<int>, lossless boolean")(
        text_or_empty()
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "lossless")})


def broadcast_vocabulary(spark: SparkSession, tokenizer: str | None) -> Broadcast:
    """Broadcast the fields of a ``Vocabulary``, whose size depends only on the tokenizer file.

    Tokens that are not the BPE encoding of their own bytes are unreachable, so they are excluded
    from greedy matching.
    """
    vocabulary = load_vocabulary(tokenizer)
    data, offsets = flatten_strings(vocabulary.spellings.take(vocabulary.merged))
    slots = vocabulary.byte_tokens[data]
    _merge_vectorised(
        vocabulary, slots, np.arange(len(data)), offsets_to_parent_indices(offsets)
    )
    unreachable = vocabulary.merged[slots[offsets[:-1]] != vocabulary.merged]
    vocabulary.trie_tokens[np.isin(vocabulary.trie_tokens, unreachable)] = NO_TOKEN
    return spark.sparkContext.broadcast(tuple(vocabulary))


def encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return the token ids of each pre-token.

    During encoding, each token is stored in ``slots`` at the position of its first byte.
    """
    data, offsets = flatten_strings(words)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    word_indices = offsets_to_parent_indices(offsets)
    slots = np.full(len(data), NO_TOKEN, np.int32)
    added_indices = pc.index_in(words, pa.array(list(vocabulary.added), words.type))
    is_regular = added_indices.is_null().to_numpy(zero_copy_only=False)
    slots[starts[~is_regular]] = np.take(
        list(vocabulary.added.values()), added_indices.drop_null()
    )
    is_short = is_regular & (lengths <= _LONG_WORD_THRESHOLD)
    _greedy_tokenize(vocabulary, slots, data, starts[is_short], offsets[1:][is_short])

    positions = np.flatnonzero(slots != NO_TOKEN)
    pair_starts = np.flatnonzero(
        word_indices[positions[:-1]] == word_indices[positions[1:]]
    )
    compatible = is_compatible_pair(
        vocabulary, slots[positions[pair_starts]], slots[positions[pair_starts + 1]]
    )
    failed_words = pd.unique(word_indices[positions[pair_starts[~compatible]]])

    positions = concat_ranges(starts[failed_words], lengths[failed_words])
    slots[positions] = vocabulary.byte_tokens[data[positions]]
    _merge_vectorised(vocabulary, slots, positions, word_indices[positions])
    for word in np.flatnonzero(is_regular & ~is_short):
        span = slice(offsets[word], offsets[word + 1])
        slots[span] = _merge_by_heap(vocabulary, vocabulary.byte_tokens[data[span]])
    positions = np.flatnonzero(slots != NO_TOKEN)
    return unflatten_lists(slots[positions], np.searchsorted(positions, offsets))


def is_compatible_pair(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return whether each token pair is the BPE encoding of its own bytes.

    The merges that produced the two tokens are undone in reverse order. A pair is incompatible if
    the tokens on either side of the boundary would have merged earlier. Merges of equal rank are
    applied left to right.
    """
    codes, pairs = pd.factorize(left.astype(np.int64) << 32 | right)
    left, right, merge_pairs = (
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        vocabulary.pairs.to_numpy(),
    )
    compatible, pending, min_rank = (
        np.ones(len(pairs), bool),
        np.arange(len(pairs)),
        NO_MERGE_RANK,
    )
    while len(pending):
        compatible[pending] = vocabulary.ranks(left, right) >= min_rank
        last_rank = np.maximum(vocabulary.made_at[left], vocabulary.made_at[right])
        active = compatible[pending] & (last_rank >= 0)
        pending, left, right, last_rank = (
            x[active] for x in (pending, left, right, last_rank)
        )
        undo_right = vocabulary.made_at[right] == last_rank
        left = np.where(undo_right, left, merge_pairs[last_rank] & 0xFFFFFFFF)
        right = np.where(undo_right, merge_pairs[last_rank] >> 32, right)
        min_rank = last_rank + undo_right
    return compatible[codes]


class _WordCache:
    """Per-task cache of encoded words. Keeps the first words seen, which include frequent ones."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
        """Encode like ``encode_words``, reusing cached results. ``words`` must be distinct."""
        matches = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        indices = np.full(len(words), -1)
        indices[matches[hits]] = hits
        misses = np.flatnonzero(indices < 0)
        indices[misses], new_words = len(self.words) + np.arange(
            len(misses)
        ), words.take(misses)
        tokens = pa.concat_arrays([self.tokens, encode_words(vocabulary, new_words)])
        if self.words.nbytes + self.tokens.nbytes < _REMEMBERED_BYTES:
            self.words, self.tokens = pa.concat_arrays([self.words, new_words]), tokens
        return tokens.take(indices)


def _encode_texts(
    vocabulary: Vocabulary, texts: pa.Array, cache: _WordCache
) -> pa.Array:
    words = pre_tokenize(vocabulary, texts)
    tokens, offsets = flatten_lists(
        cache.encode(vocabulary, words.distinct).take(words.ids)
    )
    return unflatten_lists(tokens, offsets[words.bounds])


def _decode_token_lists(spellings: pa.Array, token_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(token_lists)
    ids = ids.fill_null(NO_TOKEN).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(spellings)))
    data, token_offsets = flatten_strings(spellings.take(valid_ids))
    text_bytes = unflatten_strings(data, token_offsets[offsets]).cast(pa.large_binary())
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_pylist()], pa.string()
    )


def _greedy_tokenize(
    vocabulary: Vocabulary,
    slots: np.ndarray,
    data: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> None:
    """Tokenize each word left to right by longest match, writing the tokens to ``slots``."""
    while len(start):
        match_end = start.copy()
        word = np.arange(len(start))
        pos = start
        node = np.zeros_like(start)
        while len(word):
            node = vocabulary.trie_edges.get_indexer(node << 8 | data[pos]) + 1
            pos = pos + 1
            token = vocabulary.trie_tokens[node]
            matched = np.flatnonzero(token != NO_TOKEN)
            slots[start[word[matched]]], match_end[word[matched]] = (
                token[matched],
                pos[matched],
            )
            active = np.flatnonzero((node > 0) & (pos < end[word]))
            word = word[active]
            pos = pos[active]
            node = node[active]
        start = match_end[match_end < end]
        end = end[match_end < end]


def _merge_vectorised(
    vocabulary: Vocabulary, slots: np.ndarray, at: np.ndarray, word: np.ndarray
) -> None:
    """Run exact BPE in place on ``slots[at]``, applying each word's lowest-rank merge per pass."""
    ranks = np.full(len(at), _STALE)
    while len(at):
        word_starts = np.flatnonzero(np.diff(word, prepend=-1))
        ranks[word_starts - 1] = NO_MERGE_RANK
        stale = np.flatnonzero(ranks == _STALE)
        ranks[stale] = vocabulary.ranks(slots[at[stale]], slots[at[stale + 1]])
        best = np.minimum.reduceat(ranks << 32 | np.arange(len(at)), word_starts)
        has_merge = best >> 32 < NO_MERGE_RANK
        pair = best[has_merge] & 0xFFFFFFFF
        slots[at[pair]], slots[at[pair + 1]] = vocabulary.merged[ranks[pair]], NO_TOKEN
        ranks[pair] = ranks[pair - 1] = _STALE
        active = np.repeat(has_merge, np.diff(word_starts, append=len(at)))
        active[pair + 1] = False
        at = at[active]
        word = word[active]
        ranks = ranks[active]


def _merge_by_heap(vocabulary: Vocabulary, tokens: np.ndarray) -> list[int]:
    """Run exact BPE on one long word in ``O(n log n)`` time and return its slots."""
    n, slots = len(tokens), tokens.tolist()
    prev_pos = list(range(-1, n))
    next_pos = list(range(1, n + 1))

    def get_merge_rank(at: int) -> int:
        if at < 0 or next_pos[at] == n or slots[at] == NO_TOKEN:
            return NO_MERGE_RANK
        pair = slots[at] << 32 | slots[next_pos[at]]
        return (
            vocabulary.pairs.get_loc(pair)
            if pair in vocabulary.pairs
            else NO_MERGE_RANK
        )

    ranks = [*vocabulary.ranks(tokens[:-1], tokens[1:]).tolist(), NO_MERGE_RANK]
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank < NO_MERGE_RANK)
    while heap:
        rank, pos = heapq.heappop(heap)
        if rank == ranks[pos]:
            removed = next_pos[pos]
            slots[pos], slots[removed], ranks[removed] = (
                int(vocabulary.merged[rank]),
                NO_TOKEN,
                NO_MERGE_RANK,
            )
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for changed in (prev_pos[pos], pos):
                ranks[changed] = get_merge_rank(changed)
                if ranks[changed] < NO_MERGE_RANK:
                    heapq.heappush(heap, (ranks[changed], changed))
    return slots
