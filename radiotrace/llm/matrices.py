"""Tall matrices, one row per DataFrame row, stored as NumPy blocks on the executors."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.llm.arrays import unflatten_lists, configure_arrow_batch_size
from radiotrace.session import get_shared_dir, staged
from radiotrace.sources.folders import temporary_folder

CELLS_PER_TASK = 8 << 20
STEPS_PER_CHECKPOINT = 8


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and has no null, infinite or NaN elements."""
    all_finite = F.forall(
        vector, lambda element: F.abs(element.cast("double")) < math.inf
    )
    return F.coalesce(all_finite & (F.size(vector) > 0), F.lit(False))


def quantise(vector: Column, scale: int) -> Column:
    """Multiply each element by ``scale`` and floor it to a long; null if NaN or out of range."""

    def quantise_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return F.when(F.abs(scaled) < float(1 << 62), F.floor(scaled))

    return F.transform(vector, quantise_element)


def matrix_of(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to the rows of a matrix, skipping null lists."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists; the inverse of ``matrix_of``."""
    return unflatten_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``batch_fn`` returns for each batch; zeros for empty input.

    Each partition sums its own batches, then Spark aggregates the partial sums element-wise, so the
    driver receives a single array regardless of the number of partitions.
    """
    configure_arrow_batch_size()

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": indices, "value": total[indices]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.flat[indices.to_numpy()] = values.to_numpy()
    return total


class CachedBlocks:
    """State of an iterative algorithm, stored as row blocks cached on the executors.

    Use as a context manager. Each step transforms every block where it is cached, without a shuffle.
    After the first step, and then every ``STEPS_PER_CHECKPOINT`` steps, the blocks are checkpointed
    to the shared directory, so losing an executor only recomputes its blocks from that checkpoint.

    Args:
        df: A DataFrame with at least one row.
        to_block: Converts a record batch to a block.
        n_cells: Total number of matrix elements, used to coalesce small partitions.
        replay: Cache only the checkpoints, and recompute the steps since the last one on each pass.
            Use this when steps are cheaper to recompute than to cache.
    """

    def __init__(
        self,
        df: DataFrame,
        to_block: Callable[[pa.RecordBatch], Any],
        n_cells: int,
        replay: bool = False,
    ) -> None:
        configure_arrow_batch_size()

        def serialise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch({"batch": [pickle.dumps(batch)]})

        self._spark = df.sparkSession
        n_tasks = max(
            self._spark.sparkContext.defaultParallelism, n_cells // CELLS_PER_TASK
        )
        serialised_df = df.coalesce(n_tasks).mapInArrow(
            serialise_batches, "batch binary"
        )
        self._blocks = serialised_df.rdd.map(
            lambda row: to_block(pickle.loads(row.batch))
        )
        self._cached = self._blocks
        self._snapshot = ExitStack()
        self._replay = replay
        self._n_steps = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()
        self._snapshot.close()

    def advance(
        self, step_fn: Callable[[Any], Any], stats_fn: Callable[[Any], tuple]
    ) -> tuple:
        """Apply ``step_fn`` to each block and return the sum of ``stats_fn`` over the new blocks."""
        previous, self._blocks = self._cached, self._blocks.map(step_fn)
        if checkpoint_due := self._n_steps % STEPS_PER_CHECKPOINT == 0:
            self._take_snapshot()
        if checkpoint_due or not self._replay:
            self._cached = self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        self._n_steps += 1
        total = self._blocks.map(stats_fn).treeReduce(
            _add_elementwise, depth=self._tree_depth()
        )
        if previous is not self._cached:
            previous.unpersist()
        return total

    def to_table(
        self, to_batch: Callable[[Any], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Convert the blocks with ``to_batch`` into a staged DataFrame that outlives this context."""

        def deserialise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from map(pickle.loads, batch["batch"].to_pylist())

        serialised_rdd = self._blocks.map(
            lambda block: (pickle.dumps(to_batch(block)),)
        )
        serialised_df = self._spark.createDataFrame(serialised_rdd, "batch binary")
        return staged(serialised_df.mapInArrow(deserialise_batches, schema))

    def _take_snapshot(self) -> None:
        with self._snapshot.pop_all():
            checkpoint_dir = temporary_folder(self._spark, get_shared_dir(self._spark))
            path = f"{self._snapshot.enter_context(checkpoint_dir)}/blocks"
            self._blocks.saveAsPickleFile(path, batchSize=1)
            self._blocks = self._spark.sparkContext.pickleFile(path, minPartitions=1)

    def _tree_depth(self) -> int:
        """Return the ``treeReduce`` depth that caps the fan-in of each task and the driver at 256."""
        return max(1, math.ceil(math.log(self._blocks.getNumPartitions(), 256)))


def _add_elementwise(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right))
