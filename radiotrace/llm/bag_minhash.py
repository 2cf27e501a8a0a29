"""Word shingle multisets (bags) and their BagMinHash signatures (Ertl, 2018).

A shingle that occurs ``w`` times occupies weight levels 0 to ``w - 1``. Each level of each shingle
has a Poisson process whose points are assigned to random signature components, and each component
keeps its minimum arrival time. Two bags then match in a component with probability equal to their
weighted Jaccard similarity: the sum of the minimum counts divided by the sum of the maximum counts.

For speed, a range of levels is treated as one process with the sum of their rates, and is bisected
only when its next point is early enough to affect the signature. Most shingles therefore need only
one random number, regardless of the signature size.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from radiotrace.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    splitmix64,
)
from radiotrace.llm.words import extract_alphanumeric_words

# Use integer ticks so that arrival times do not depend on the order waiting times are summed in.
_TICKS_PER_UNIT = float(1 << 44)
_NO_POINT = np.iinfo(np.int64).max


class ShingleBags(NamedTuple):
    """Parallel arrays of text index, shingle hash and count for each text's distinct shingles."""

    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and a hash for each occupied weight level.

        The Jaccard similarity of these hash sets equals the bags' weighted Jaccard similarity.
        """
        levels = concat_ranges(0, self.weight).astype(np.uint64)
        hashes = np.repeat(self.shingle, self.weight) ^ splitmix64(levels)
        return np.repeat(self.text, self.weight), hashes.view(np.int64)


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count the shingles of ``width`` words in each text, ignoring case and punctuation.

    A text with fewer words yields a single shingle, or none if it has no words.
    """
    words = extract_alphanumeric_words(texts)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than the shingle width still fills a shingle.
    word_hashes = np.insert(
        words.hashes()[words.ids], np.repeat(words.bounds[1:], width), 0
    )
    rolling_hashes = word_hashes
    for shift in range(1, width):
        rolling_hashes = splitmix64(rolling_hashes[:-1]) ^ word_hashes[shift:]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_hashes = rolling_hashes[
        concat_ranges(lengths_to_offsets(word_counts + width)[:-1], shingle_counts)
    ]
    text_idx = offsets_to_parent_indices(lengths_to_offsets(shingle_counts))
    codes, _ = pd.factorize(shingle_hashes + text_idx.astype(np.uint64))
    first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))
    return ShingleBags(
        text_idx[first_idx], shingle_hashes[first_idx], np.bincount(codes)
    )


def compute_signatures(
    bags: ShingleBags, n_texts: int, signature_size: int
) -> np.ndarray:
    """Return ``signature_size`` minimum arrival times per text; all ``_NO_POINT`` for an empty bag.

    Points are sampled up to a time horizon by which a bag of that weight has probably filled every
    component. The few bags that have not are retried with the horizon doubled.
    """
    signatures = np.full((n_texts, signature_size), _NO_POINT)
    total_weights = np.bincount(bags.text, bags.weight, n_texts)
    horizon = (
        signature_size
        * (math.log(signature_size) + 2)
        * _TICKS_PER_UNIT
        / np.maximum(total_weights, 1)
    )
    while len(bags.text):
        _record_points(signatures, horizon, *_find_levels_before_horizon(bags, horizon))
        needs_retry = (signatures.max(axis=1) > horizon)[bags.text]
        bags, horizon = (
            ShingleBags(*(field[needs_retry] for field in bags)),
            2 * horizon,
        )
    return signatures


def _find_levels_before_horizon(
    bags: ShingleBags, horizon: np.ndarray
) -> list[np.ndarray]:
    """Return the text index, first arrival time and seed of each occupied level within the horizon.

    The roots of the binary trees are the level ranges 0, 1, 2-3, 4-7 and so on.
    """
    n_roots = np.frexp(bags.weight - 1)[1] + 1
    entry_idx = offsets_to_parent_indices(lengths_to_offsets(n_roots))
    high = 1 << concat_ranges(0, n_roots)
    low, rate = high >> 1, high - (high >> 1)
    seed = splitmix64(bags.shingle[entry_idx] + high.astype(np.uint64))
    time = _exponential_wait_time(seed) // rate
    leaves = []
    while len(entry_idx):
        is_active = (time <= horizon[bags.text[entry_idx]]) & (
            low < bags.weight[entry_idx]
        )
        leaf_idx = np.flatnonzero(is_active & (rate == 1))
        split_idx = np.flatnonzero(is_active & (rate > 1))
        leaves.append((bags.text[entry_idx[leaf_idx]], time[leaf_idx], seed[leaf_idx]))
        # One half inherits the point. The other, being memoryless, draws a new wait from that time.
        parent_idx = np.repeat(split_idx, 2)
        is_upper = np.tile([False, True], len(split_idx))
        needs_draw = (seed[parent_idx] & np.uint64(1)) != is_upper
        entry_idx = entry_idx[parent_idx]
        rate = rate[parent_idx] // 2
        seed = splitmix64(seed[parent_idx] + is_upper)
        low = low[parent_idx] + is_upper * rate
        time = time[parent_idx] + needs_draw * (_exponential_wait_time(seed) // rate)
    return [np.concatenate(field) for field in zip(*leaves)]


def _record_points(
    signatures: np.ndarray,
    horizon: np.ndarray,
    text_idx: np.ndarray,
    time: np.ndarray,
    seed: np.ndarray,
) -> None:
    """Sample each level's points up to the horizon, updating ``signatures`` in place.

    The number of points drawn per level grows with each iteration, as fewer levels remain active.
    """
    signature_size = signatures.shape[1]
    time = time[:, None]
    point_seeds = seed[:, None]
    while len(text_idx):
        component = (point_seeds & np.uint64(0xFFFF)).astype(
            np.int64
        ) * signature_size >> 16
        np.minimum.at(
            signatures.ravel(),
            (text_idx[:, None] * signature_size + component).ravel(),
            time.ravel(),
        )
        active_idx = np.flatnonzero(time[:, -1] <= horizon[text_idx])
        text_idx = text_idx[active_idx]
        seed = seed[active_idx]
        batch_size = time.shape[1]
        n_drawn = batch_size * (batch_size + 1) // 2
        point_seeds = splitmix64(
            seed[:, None]
            + np.arange(n_drawn, n_drawn + batch_size + 1, dtype=np.uint64)
        )
        time = time[active_idx, -1:] + _exponential_wait_time(point_seeds).cumsum(
            axis=1
        )


def _exponential_wait_time(seed: np.ndarray) -> np.ndarray:
    """Draw an Exp(1) waiting time in ticks from the high 48 bits; the low 16 select a component."""
    uniform = ((seed >> np.uint64(16)).astype(np.int64) + 1) / float(1 << 48)
    return (np.log(uniform) * -_TICKS_PER_UNIT).astype(np.int64)
