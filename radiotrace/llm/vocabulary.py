"""Lookup tables and pre-tokenization for a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers

from radiotrace.llm.arrays import flatten_strings, unflatten_strings
from radiotrace.llm.words import TokenizedTexts, classify_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
NO_TOKEN = -1
NO_MERGE_RANK = 1 << 30

# Contraction suffixes that the byte-level split pattern keeps attached to an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Example letter, digit and symbol. A character that groups with none of them is whitespace.
_CLASS_EXAMPLES = "a1!"
_SPACE_CLASS = len(_CLASS_EXAMPLES)


class Vocabulary(NamedTuple):
    """An array-backed tokenizer. A merge's *rank* is its position in the merge order."""

    spellings: pa.Array
    added: dict[str, int]
    byte_tokens: np.ndarray
    # Indexed by rank: the input token pair and the resulting token.
    pairs: pd.Index
    merged: np.ndarray
    # Indexed by token id: the rank of the merge that produces the token, or -1.
    made_at: np.ndarray
    # Trie of token bytes. Edge ``i``, keyed by parent node and byte, points to node ``i + 1``.
    trie_edges: pd.Index
    trie_tokens: np.ndarray

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE_RANK`` if it has no merge."""
        indices = self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, NO_MERGE_RANK, indices)


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, by default from the ``$TOKENIZER_DIR`` directory.

    The file only needs to exist on the driver.

    Raises:
        ValueError: If the tokenizer is not plain byte-level BPE with merges in training order.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(file.read_text(encoding="utf-8"))
    if not _is_plain_byte_level(spec):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
    token_ids = spec["model"]["vocab"]
    alphabet = _build_byte_alphabet()
    merges = [
        p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]
    ]
    triples = [(token_ids[a], token_ids[b], token_ids[a + b]) for a, b in merges]
    left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

    char_to_byte = {ord(character): byte for byte, character in enumerate(alphabet)}
    bytes_by_id = {token: content.encode() for content, token in added_tokens.items()}
    bytes_by_id |= {
        token: name.translate(char_to_byte).encode("latin-1")
        for name, token in token_ids.items()
        if token not in bytes_by_id
    }
    token_bytes = [bytes_by_id.get(token, b"") for token in range(max(bytes_by_id) + 1)]
    token_ranks = np.full(len(token_bytes), -1)
    ranks = np.arange(len(merged))
    token_ranks[merged] = ranks
    if (
        (token_ranks[merged] != ranks)
        | (token_ranks[left] >= ranks)
        | (token_ranks[right] >= ranks)
    ).any():
        raise ValueError(
            f"In {file}, each token must be made once, and after its parts."
        )

    byte_tokens = np.array([token_ids[character] for character in alphabet])
    edges, token_by_node = {}, {}
    for token in [*byte_tokens.tolist(), *merged.tolist()]:
        node = 0
        for byte in token_bytes[token]:
            node = edges.setdefault(node << 8 | byte, len(edges) + 1)
        token_by_node[node] = token
    return Vocabulary(
        spellings=pa.array(token_bytes, pa.large_binary()),
        added=added_tokens,
        byte_tokens=byte_tokens,
        pairs=pd.Index(left << 32 | right),
        merged=merged,
        made_at=token_ranks,
        trie_edges=pd.Index(list(edges)),
        trie_tokens=np.array(
            [token_by_node.get(node, NO_TOKEN) for node in range(len(edges) + 1)]
        ),
    )


def pre_tokenize(vocabulary: Vocabulary, texts: pa.Array) -> TokenizedTexts:
    """Split texts into pre-tokens, the units that BPE encodes independently.

    Pre-tokens are added tokens, contractions, and runs of letters, digits, other characters or
    whitespace. The last whitespace character before non-whitespace becomes its own pre-token,
    unless it is a space, which is attached to the following pre-token.
    """
    data, offsets = flatten_strings(texts)
    added_spans = _find_added_token_spans(vocabulary, data, offsets)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[added_spans.ravel()] = True
    classes = classify_bytes(data, _classify_character)
    is_start = is_hard_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    is_space = classes == _SPACE_CLASS
    last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1])
    is_start[last_space + 1] = data[last_space] != ord(" ")
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space -= is_continuation_byte
    is_start[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + i]]
            matches = matches[data[matches + i] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    for start, end in added_spans:
        is_start[start + 1 : end] = False
    split_offsets = np.flatnonzero(is_start)
    return TokenizedTexts.of(
        unflatten_strings(data, split_offsets), np.searchsorted(split_offsets, offsets)
    )


def _find_added_token_spans(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    raw = data.tobytes()
    found_tokens = [
        content for content in map(str.encode, vocabulary.added) if content in raw
    ]
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(found_tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(offsets.tolist()) if found_tokens else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(raw, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version differs from Python's."""
    split = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = (
        len(split(example + character)) == 1 for example in _CLASS_EXAMPLES
    )
    return next(
        (class_id for class_id, is_match in enumerate(class_matches) if is_match),
        _SPACE_CLASS,
    )


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or spec["normalizer"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]
        )
    )
