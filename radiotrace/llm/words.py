"""Vectorised word tokenisation that avoids creating a Python object per token."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext

from radiotrace.llm.arrays import (
    flatten_strings,
    value_lengths,
    slice_by_weight,
    unflatten_strings,
)

SEGMENT_BYTES = 8 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. Text ``i`` has the words ``distinct[ids[bounds[i]:bounds[i+1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        """Dictionary-encode the words so that each distinct word is processed only once."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def lowered(self) -> list[str]:
        """Return the distinct words in lower case. Words must not contain a line feed."""
        data, offsets = flatten_strings(self.distinct)
        lines = np.insert(data, offsets[1:], ord("\n")).tobytes()
        return lines.decode(errors="replace").lower().split("\n")[:-1]

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each distinct word."""
        hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, self.lowered()))
        return np.fromiter(hashes, np.uint64, len(self.distinct))


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the character class of each UTF-8 byte. Invalid bytes are classified as U+FFFD."""
    ascii_table = bytes(classify(chr(code_point)) for code_point in range(128)).ljust(
        256
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii_indices = np.flatnonzero(data >= 128)
    if len(non_ascii_indices):
        text = data[non_ascii_indices].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(
            text.encode("utf-32-le", "surrogatepass"), np.uint32
        )
        class_table, byte_lengths = np.zeros((2, code_points.max() + 1), np.uint8)
        for code_point in np.flatnonzero(np.bincount(code_points)):
            encoded = chr(code_point).encode(errors="surrogateescape")
            class_table[code_point], byte_lengths[code_point] = classify(
                encoded.decode(errors="replace")
            ), len(encoded)
        classes[non_ascii_indices] = np.repeat(
            class_table[code_points], byte_lengths[code_points]
        )
    return classes


def extract_words_by_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    """Tokenise each text into maximal runs of the bytes selected by ``word_mask``."""
    follows_word_byte = np.insert(word_mask, 0, False)
    follows_word_byte[offsets] = False
    is_word_start = word_mask & ~follows_word_byte[:-1]
    word_bytes = data[word_mask]
    words = unflatten_strings(
        word_bytes, np.append(np.flatnonzero(is_word_start[word_mask]), len(word_bytes))
    )
    return TokenizedTexts.of(
        words, np.searchsorted(np.flatnonzero(is_word_start), offsets)
    )


def extract_alphanumeric_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts into runs of Unicode letters, marks and digits, in any script."""
    data, offsets = flatten_strings(texts)
    word_mask = classify_bytes(
        data, lambda character: unicodedata.category(character)[0] in "LMN"
    )
    return extract_words_by_mask(data, offsets, word_mask.view(bool))


def iter_segments(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into segments of about ``limit`` bytes of ``text``, with globally unique IDs.

    The IDs depend on the input partitioning, so materialise them before using them as a join key.
    """
    segments = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_weight(value_lengths(batch["text"]), limit)
    )
    return enumerate(segments, TaskContext.get().partitionId() << 32)
