"""Helpers for ragged arrays (flat values plus offsets) and for slicing Arrow batches in UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
BATCH_BYTES = 7 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(31)
    return values


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string array. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the output of ``flatten_strings``, without validating UTF-8."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated elements and offsets of a list array. Nulls are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lengths_to_offsets(value_lengths(lists))


def unflatten_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from the output of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string, or the element count of each list."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into balanced slices of weight at most ``limit``, excluding each one's last row."""
    offsets = lengths_to_offsets(weights + 1)
    n_slices = -(-offsets[-1] // limit)
    split_points = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_slices + 1))
    )
    return [slice(start, stop) for start, stop in pairwise(split_points.tolist())]


def configure_arrow_batch_size() -> None:
    """Set the session's maximum Arrow batch size to ``BATCH_BYTES`` unless already configured.

    Spark's default is nine times larger, and every task holds several off-heap copies of a batch.
    The setting does not affect results, and is not restored because DataFrames are evaluated lazily.
    """
    conf = SparkSession.active().conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    conf.set(key, conf.get(key, str(BATCH_BYTES)))


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SLICE_BYTES,
    row_weight: int = 0,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``limit`` bytes or elements.

    Rows are never split. This bounds the working memory of ``func`` regardless of Spark's batch
    size. ``row_weight`` accounts for the fixed memory overhead of each row, even an empty one.
    """
    configure_arrow_batch_size()

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_weight(value_lengths(batch) + row_weight, limit):
                yield func(batch[row_slice])

    return F.arrow_udf(apply_in_slices, return_type)
