"""Compute language-agnostic, document-level text statistics."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from radiotrace.llm.arrays import (
    flatten_strings,
    offsets_to_parent_indices,
    splitmix64,
    value_lengths,
    sliced_udf,
)
from radiotrace.llm.matrices import matrix_to_vectors
from radiotrace.llm.rows import text_or_empty
from radiotrace.llm.words import TokenizedTexts, classify_bytes, extract_words_by_mask

_CHARACTER_CLASSES = (
    "blanks",
    "small_letters",
    "capitals",
    "digits",
    "stops",
    "symbols",
)
_BLANK, _SMALL_LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL = range(len(_CHARACTER_CLASSES))
# Punctuation found in ordinary prose.
_PUNCTUATION = ".,;:?'\"。、"
_SHORT_WORD_LENGTH = 3
_PHRASE_WORDS = 3
_SLICE_BYTES = 1 << 20

# The first three are log1p-transformed; the rest are ratios in [0, 1].
STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    *_CHARACTER_CLASSES,
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_phrases",
    "repeated_lines",
)


def text_statistics() -> Column:
    """Return the ``STATISTICS`` of ``text`` as an array, all zeros for null or empty text."""
    statistics_udf = sliced_udf(
        lambda texts: matrix_to_vectors(compute_text_statistics(texts)),
        "array<double>",
        _SLICE_BYTES,
        row_weight=64,
    )
    return statistics_udf(text_or_empty())


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text. Words are split on whitespace, and lengths are in bytes."""
    data, offsets = flatten_strings(texts)
    classes = classify_bytes(data, _classify_character)
    n_texts = len(texts)
    flat_counts = np.bincount(
        offsets_to_parent_indices(offsets) * len(_CHARACTER_CLASSES) + classes,
        minlength=n_texts * len(_CHARACTER_CLASSES),
    )
    class_counts = flat_counts.reshape(n_texts, len(_CHARACTER_CLASSES))
    n_bytes = np.diff(offsets)
    words = extract_words_by_mask(data, offsets, classes != _BLANK)
    lines = extract_words_by_mask(data, offsets, data != ord("\n"))
    n_words = np.diff(words.bounds)
    text_indices = offsets_to_parent_indices(words.bounds)
    n_short_words = np.bincount(
        text_indices,
        value_lengths(words.distinct)[words.ids] <= _SHORT_WORD_LENGTH,
        n_texts,
    )
    repeated_word_ratio, top_word_ratio = _compute_repetition_ratios(
        text_indices, words.ids, n_texts
    )
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(_safe_ratio(n_bytes - class_counts[:, _BLANK], n_words)),
            np.log1p(_safe_ratio(n_words, np.diff(lines.bounds))),
            _safe_ratio(class_counts, n_bytes[:, None]),
            _safe_ratio(n_short_words, n_words),
            top_word_ratio,
            repeated_word_ratio,
            _compute_repetition_ratios(*_extract_phrases(words), n_texts)[0],
            _compute_repetition_ratios(
                offsets_to_parent_indices(lines.bounds), lines.ids, n_texts
            )[0],
        ]
    )


def _classify_character(character: str) -> int:
    if character.isspace():
        return _BLANK
    if character in _PUNCTUATION:
        return _STOP
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL_LETTER
    return _DIGIT if category[0] == "N" else _SYMBOL


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _extract_phrases(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and dictionary-encoded id of each n-gram of ``_PHRASE_WORDS`` words."""
    text_indices = offsets_to_parent_indices(words.bounds)
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + _PHRASE_WORDS <= words.bounds[text_indices + 1]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(_PHRASE_WORDS):
        hashes = splitmix64(hashes + words.ids[starts + offset].astype(np.uint64))
    return text_indices[starts], pa.array(hashes).dictionary_encode().indices.to_numpy()


def _compute_repetition_ratios(
    text_indices: np.ndarray, item_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of duplicate items and its top item's relative frequency."""
    pairs, counts = np.unique(text_indices << 32 | item_ids, return_counts=True)
    n_items = np.bincount(text_indices, minlength=n_texts)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    n_distinct = np.bincount(pairs >> 32, minlength=n_texts)
    return _safe_ratio(n_items - n_distinct, n_items), _safe_ratio(max_counts, n_items)
