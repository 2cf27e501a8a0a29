"""k-means on embeddings that rescans only the vectors whose cluster may have changed.

Implements the heap method of Hamerly and Drake (2015). A vector's *gap* is a lower bound on the
distance to its second-nearest centroid minus an upper bound on the distance to its nearest. When
centroids move, a cluster's gaps shrink by at most its *drift*: the shift of its own centroid plus
the largest shift of any other. Each cluster keeps a min-heap of gaps, offset by the cumulative
drift at the time they were measured, and a round pops only the entries at or below the current
cumulative drift. No other vectors or bounds are updated.

Each block of rows has its own heaps, so even a large cluster is distributed across tasks, and only
per-cluster deltas are sent to the driver. Vectors are quantised to integers, so the result exactly
matches Lloyd's algorithm on the quantised vectors, regardless of partitioning.
"""

from __future__ import annotations

import heapq
import math
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.llm.arrays import sliced_udf
from radiotrace.llm.matrices import CachedBlocks, matrix_of, quantise
from radiotrace.llm.rows import column
from radiotrace.sources.tables import empty_table

ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"

# Bounds are square roots, so widen them by this relative tolerance to stop rounding hiding a tie.
_TOLERANCE = 1e-9


class ClusterModel(NamedTuple):
    """Quantised centroids, one row per cluster, and the ``scale`` factor used to quantise them."""

    centroids: np.ndarray
    scale: int


class ClusteringResult(NamedTuple):
    """The result of ``k_means``, in quantised units.

    Attributes:
        assignments: Each ``vec_id`` with its ``cluster`` and squared ``distance`` to the centroid.
        model: The fitted model, which ``assign`` applies to new vectors.
        rescanned: The number of vectors compared with all centroids in each assignment step.
    """

    assignments: DataFrame
    model: ClusterModel
    rescanned: list[int]

    @property
    def centroids(self) -> np.ndarray:
        """The quantised centroids, one row per cluster."""
        return self.model.centroids


class _Block(NamedTuple):
    """A block of vectors, a heap of ``(expiry, row)`` per cluster, and the last round's deltas."""

    ids: pa.Array
    points: np.ndarray
    heaps: list[list[tuple[float, int]]]
    changes: tuple


def k_means(
    vectors: DataFrame,
    k: int,
    width: int,
    rounds: int = 20,
    scale: int = 1024,
    seed: int = 0,
    vector: str = "embedding",
) -> ClusteringResult:
    """Cluster vectors of dimension ``width``, quantising each element as ``floor(x * scale)``.

    The initial centroids are the first ``k`` vectors ordered by the SHA-256 of ``SEED:VEC_ID``;
    null ids sort last and ties are broken by vector. Each round assigns every vector to its nearest
    centroid (the lowest index on a tie) and updates each centroid to the floor of its cluster's
    mean. Empty clusters keep their centroid. A final assignment step follows the last round.

    A vector is dropped if it is null, has the wrong dimension, or has an element that is null,
    non-finite, or so large that a squared distance could overflow a long. Duplicate rows all count.
    Fewer than ``k`` vectors produce fewer clusters, and empty input produces none. Other columns
    are ignored.
    """
    if k < 1 or width < 1 or rounds < 0:
        raise ValueError(
            "k and width must be positive, and rounds must not be negative."
        )
    points = vectors.select(
        F.col("vec_id").cast("long"), quantise(column(vector), scale).alias("point")
    ).filter(_is_valid_point(F.col("point"), width))
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = points.orderBy(sample_key.asc_nulls_last(), "point").take(k)
    centroids = np.array([row.point for row in initial_rows], np.int64).reshape(
        -1, width
    )
    if not initial_rows:
        empty_df = empty_table(vectors.sparkSession, ASSIGNMENTS_SCHEMA)
        return ClusteringResult(empty_df, ClusterModel(centroids, scale), [])

    sums = np.zeros(centroids.shape, object)
    sizes = np.zeros(len(centroids), np.int64)
    drift, rescanned = np.zeros(len(centroids)), []
    with CachedBlocks(
        points, partial(_build_block, width=width), vectors.count() * width
    ) as blocks:
        while True:
            step = partial(_reassign_points, centroids=centroids, drift=drift)
            sum_deltas, size_deltas, n_rescanned = blocks.advance(
                step, attrgetter("changes")
            )
            rescanned.append(n_rescanned)
            sums, sizes = sums + sum_deltas, sizes + size_deltas
            means = (sums // np.maximum(sizes, 1)[:, None]).astype(np.int64)
            new_centroids = np.where(sizes[:, None] > 0, means, centroids)
            if len(rescanned) > rounds or np.array_equal(new_centroids, centroids):
                break
            centroids, drift = new_centroids, drift + _compute_drift(
                centroids, new_centroids
            )
        assignments = blocks.to_table(
            partial(_build_assignment_batch, centroids=centroids), ASSIGNMENTS_SCHEMA
        )
    return ClusteringResult(assignments, ClusterModel(centroids, scale), rescanned)


def assign(
    vectors: DataFrame, model: ClusterModel, vector: str = "embedding"
) -> DataFrame:
    """Add each vector's nearest ``cluster`` (the lowest index on a tie) and squared ``distance``.

    All rows are kept, no shuffle is needed, and existing columns with these names are replaced.
    Both are null for vectors that ``k_means`` would drop, and for every row if the model has no
    clusters. Empty input returns no rows.
    """
    centroids = model.centroids
    width = model.centroids.shape[1]

    def assign_batch(batch: pa.Array) -> pa.Array:
        is_valid = np.asarray(batch.is_valid())
        points = matrix_of(batch, width)
        clusters, _ = _find_nearest_centroids(points, centroids)
        distances = ((points - centroids[clusters]) ** 2).sum(axis=1)
        assignments = pa.StructArray.from_arrays(
            [clusters, distances], ["cluster", "distance"]
        )
        return assignments.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    point = quantise(column(vector), model.scale)
    valid_point = F.when(
        _is_valid_point(point, width) & F.lit(len(centroids) > 0), point
    )
    result = sliced_udf(assign_batch, "cluster long, distance long")(valid_point)
    return vectors.withColumns(
        {"cluster": result.cluster.cast("int"), "distance": result.distance}
    )


def summarise_clusters(assignments: DataFrame) -> DataFrame:
    """Return ``size``, ``inertia`` (distance sum) and ``farthest`` (max) per non-empty cluster."""
    return assignments.groupBy("cluster").agg(
        F.expr("count(*) AS size"),
        F.expr("sum(CAST(distance AS decimal(28))) AS inertia"),
        F.expr("max(distance) AS farthest"),
    )


def _is_valid_point(point: Column, width: int) -> Column:
    max_abs_value = math.isqrt(((1 << 63) - 1) // width) // 2
    return (F.size(point) == width) & F.forall(
        point, lambda x: F.abs(x) <= max_abs_value
    )


def _compute_drift(old_centroids: np.ndarray, new_centroids: np.ndarray) -> np.ndarray:
    """Return an upper bound on how much each cluster's gaps have shrunk."""
    shifts = np.sqrt(((new_centroids - old_centroids) ** 2).sum(axis=1))
    second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
    return (shifts + np.where(shifts == largest, second_largest, largest)) * (
        1 + _TOLERANCE
    )


def _build_block(batch: pa.RecordBatch, width: int) -> _Block:
    points = matrix_of(batch["point"], width)
    min_dtype = np.min_scalar_type(-int(np.abs(points).max()) - 1)
    return _Block(batch["vec_id"], points.astype(min_dtype), [], ())


def _reassign_points(block: _Block, centroids: np.ndarray, drift: np.ndarray) -> _Block:
    """Pop vectors whose gap has expired, rescan them, and push each onto its new cluster's heap."""
    heaps = [heap.copy() for heap in block.heaps] or [[] for _ in centroids]
    popped = [_pop_expired(heap, limit) for heap, limit in zip(heaps, drift.tolist())]
    rows = np.concatenate(popped) if block.heaps else np.arange(len(block.points))
    points = block.points[rows].astype(np.int64)
    nearest, gaps = _find_nearest_centroids(points, centroids)
    expiries = (gaps + drift[nearest]).tolist()
    for cluster, expiry, row in zip(nearest.tolist(), expiries, rows.tolist()):
        heapq.heappush(heaps[cluster], (expiry, row))

    n_removed = np.array([len(removed) for removed in popped])
    sum_deltas = -np.array(
        [block.points[removed].sum(axis=0, dtype=np.int64) for removed in popped]
    )
    np.add.at(sum_deltas, nearest, points)
    size_deltas = np.bincount(nearest, minlength=len(centroids)) - n_removed
    return _Block(
        block.ids,
        block.points,
        heaps,
        (sum_deltas.astype(object), size_deltas, len(rows)),
    )


def _pop_expired(heap: list[tuple[float, int]], drift: float) -> np.ndarray:
    rows = []
    while heap and heap[0][0] <= drift:
        rows.append(heapq.heappop(heap)[1])
    return np.array(rows, np.int64)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and gap, using exact distances, one centroid at a time."""
    squared_norms = np.einsum("ij,ij->i", points, points)
    nearest = np.zeros(len(points), np.int64)
    best = second_best = np.full(len(points), np.iinfo(np.int64).max)
    for cluster, centroid in enumerate(centroids):
        distance = squared_norms - 2 * (points @ centroid) + centroid @ centroid
        nearest[distance < best] = cluster
        best, second_best = np.minimum(best, distance), np.minimum(
            second_best, np.maximum(best, distance)
        )
    return nearest, np.sqrt(second_best) * (1 - _TOLERANCE) - np.sqrt(best) * (
        1 + _TOLERANCE
    )


def _build_assignment_batch(block: _Block, centroids: np.ndarray) -> pa.RecordBatch:
    clusters = np.zeros(len(block.points), np.int32)
    for cluster, heap in enumerate(block.heaps):
        clusters[[row for _, row in heap]] = cluster
    residuals = block.points - centroids[clusters]
    distances = np.einsum("ij,ij->i", residuals, residuals)
    return pa.record_batch(
        {"vec_id": block.ids, "cluster": clusters, "distance": distances}
    )
