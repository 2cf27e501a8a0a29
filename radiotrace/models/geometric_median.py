"""Spherical geometric median: the point that minimises the mean distance to a node's GPS fixes."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.geometry import EARTH_RADIUS_M, to_cartesian, distance_m
from radiotrace.scaling.buckets import apply_in_buckets
from radiotrace.scaling.joins import join_lookup
from radiotrace.session import staged

_SCHEMA = (
    "node_id string, n_fixes bigint, lon double, lat double, mean_distance_m double"
)
_CUBES_PER_DISTANCE = (16, 32, 64, 128, 128, 128)
# With gradient norm g, the mean distance is at most (1 + g) / (1 - g) times the optimum.
# Treating fixes within a fraction s of that distance as coincident with the point adds at most 2s.
_ACCEPTED_GRADIENT_NORM = 4e-4
_COINCIDENT_DISTANCE_TOLERANCE = 5e-5
_STEPS_PER_PASS = 1000
_CONVERGED_GRADIENT_NORM = 1e-4
_SAME_POINT_TOLERANCE = 1e-13
_FAR_RADIANS = 0.1


def compute_geometric_medians(fixes: DataFrame) -> DataFrame:
    """Return each node's ``n_fixes``, geometric median ``lon`` and ``lat``, and ``mean_distance_m``.

    The mean distance is within 0.1% of the optimum for any number of fixes. Each pass solves on a
    bounded coreset per node, then validates the result with an aggregation over all fixes. Nodes
    that fail are retried with a finer coreset. For fixes dispersed over much of the globe the check
    only guarantees a local optimum, so the best of many starting points is used.

    Raises:
        RuntimeError: If any node has not converged after the last pass.
    """
    points_df = staged(
        fixes.groupBy("node_id", "lon", "lat").agg(F.expr("count(*) AS n"))
    )
    centres_df = points_df.groupBy("node_id").agg(
        *(F.percentile_approx(axis, 0.5).alias(axis) for axis in ("lon", "lat")),
        F.expr("0D AS mean_distance_m"),
    )
    converged_dfs = []
    for resolution in _CUBES_PER_DISTANCE:
        coreset_df = staged(
            _build_coreset(_join_centres(points_df, centres_df), resolution)
        )
        medians_df = apply_in_buckets(
            coreset_df, ["node_id"], coreset_df.count(), _solve_medians, _SCHEMA
        )
        evaluated_df = staged(_with_gradient_norm(_join_centres(points_df, medians_df)))
        converged_dfs.append(
            evaluated_df.where(F.col("pull") <= _ACCEPTED_GRADIENT_NORM).drop("pull")
        )
        centres_df = evaluated_df.where(F.col("pull") > _ACCEPTED_GRADIENT_NORM)
        if centres_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs)
    raise RuntimeError(
        f"The position of node {centres_df.first().node_id!r} does not settle."
    )


def _join_centres(points_df: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Join points to their node's centre, adding the distance ``metres`` and ``x``, ``y``, ``z``."""
    lookup_df = centres_df.selectExpr(
        "node_id", "lon AS mid_lon", "lat AS mid_lat", "mean_distance_m"
    )
    return join_lookup(
        points_df, staged(lookup_df), ["node_id"], spread_by="lon, lat"
    ).withColumns(
        {
            "metres": distance_m("lon", "lat", "mid_lon", "mid_lat"),
            **to_cartesian("lon", "lat"),
        }
    )


def _build_coreset(points_df: DataFrame, resolution: int) -> DataFrame:
    """Aggregate points into weighted centroids of grid cells that grow with distance from the estimate.

    Merging distant fixes barely changes the gradient, and nearby fixes are rarely merged. The
    number of cells depends only on the logarithm of the range of distances.
    """
    x, y, z = (f"sum(n * {axis})" for axis in "xyz")
    return (
        points_df.selectExpr(
            "*", f"pow(2, floor(log2(metres + 1e-6))) / {resolution} AS side"
        )
        .groupBy(
            "node_id", "side", *(F.expr(f"floor({axis} / side)") for axis in "xyz")
        )
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"if(count(*) = 1, max(lon), degrees(atan2({y}, {x}))) AS lon"),
            F.expr(
                f"if(count(*) = 1, max(lat), degrees(atan2({z}, hypot({x}, {y})))) AS lat"
            ),
            F.expr("max(mid_lon) AS mid_lon"),
            F.expr("max(mid_lat) AS mid_lat"),
        )
        .select("node_id", "n", "lon", "lat", "mid_lon", "mid_lat")
    )


def _with_gradient_norm(points_df: DataFrame) -> DataFrame:
    """Compute each centre's exact mean distance and gradient norm (the ``pull`` column).

    The gradient norm is the length of the mean unit direction to the fixes. Fixes that coincide
    with the centre have no direction, so their full weight is subtracted from the norm instead.
    """
    normal = {
        axis: value / EARTH_RADIUS_M
        for axis, value in to_cartesian("mid_lon", "mid_lat").items()
    }
    tangent = {axis: F.col(axis) - F.col("height") * normal[axis] for axis in normal}
    is_coincident = f"metres <= {_COINCIDENT_DISTANCE_TOLERANCE} * mean_distance_m + {2 * _SAME_POINT_TOLERANCE * EARTH_RADIUS_M}"
    direction_sum_exprs = (
        f"nvl(sum(if({is_coincident}, 0, n * try_divide({axis}, hypot(hypot(x, y), z)))), 0)"
        for axis in normal
    )
    return (
        points_df.withColumn(
            "height", sum(F.col(axis) * normal[axis] for axis in normal)
        )
        .withColumns(tangent)
        .groupBy("node_id", "mid_lon", "mid_lat")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n * metres) AS total_m"),
            F.expr(f"sum(if({is_coincident}, n, 0)) AS resistance"),
            reduce(F.hypot, map(F.expr, direction_sum_exprs)).alias("force"),
        )
        .selectExpr(
            "node_id",
            "n AS n_fixes",
            "mid_lon AS lon",
            "mid_lat AS lat",
            "total_m / n AS mean_distance_m",
            "(force - resistance) / n AS pull",
        )
    )


class _WeightedPoints(NamedTuple):
    """Unit vectors stored contiguously by node, each weighted by its fraction of the node's fixes."""

    points: np.ndarray
    shares: np.ndarray
    counts: np.ndarray

    def per_spot(self, node_values: np.ndarray) -> np.ndarray:
        return np.repeat(node_values, self.counts, axis=-1)

    def per_node(
        self, point_values: np.ndarray, reducer: np.ufunc = np.add
    ) -> np.ndarray:
        return reducer.reduceat(
            point_values, np.cumsum(self.counts) - self.counts, axis=-1
        )

    def angles(self, centres: np.ndarray) -> np.ndarray:
        return 2 * np.arcsin(
            np.minimum(_vector_norm(self.points - self.per_spot(centres)) / 2, 1)
        )

    def cost(self, centres: np.ndarray) -> np.ndarray:
        return self.per_node(self.shares * self.angles(centres))

    def best_of(self, candidates: list[np.ndarray]) -> np.ndarray:
        best_indices = np.argmin([self.cost(centres) for centres in candidates], axis=0)
        return np.array(candidates)[best_indices, :, np.arange(len(best_indices))].T

    def samples(self, n: int) -> list[np.ndarray]:
        """Return ``n`` points per node, evenly spaced by cumulative weight."""
        cumulative_weights = np.cumsum(self.shares)
        node_indices = np.arange(len(self.counts))
        return [
            self.points[
                :, np.searchsorted(cumulative_weights, node_indices + (i + 0.5) / n)
            ]
            for i in range(n)
        ]

    def only(self, nodes: np.ndarray) -> _WeightedPoints:
        point_mask = self.per_spot(nodes)
        return _WeightedPoints(
            self.points[:, point_mask], self.shares[point_mask], self.counts[nodes]
        )


def _solve_medians(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values(["node_id", "lon", "lat"])
    nodes = frame.groupby("node_id", sort=False, as_index=False).agg(
        n_spots=("n", "size"),
        n_fixes=("n", "sum"),
        lon=("lon", "first"),
        lat=("lat", "first"),
    )
    counts = nodes.pop("n_spots").to_numpy()
    coreset = _WeightedPoints(
        _to_unit_vectors(frame[["lon", "lat"]]),
        frame["n"].to_numpy() / np.repeat(nodes["n_fixes"].to_numpy(), counts),
        counts,
    )
    previous_estimates = _to_unit_vectors(
        frame[["mid_lon", "mid_lat"]].iloc[counts.cumsum() - 1]
    )
    centres = _run_weiszfeld(
        coreset, coreset.best_of([previous_estimates, *coreset.samples(5)])
    )

    # Globally dispersed fixes can have several local optima, so use multi-start for those nodes.
    is_dispersed = (
        coreset.per_node(coreset.shares * (coreset.angles(centres) > _FAR_RADIANS))
        > 0.25
    )
    if is_dispersed.any():
        dispersed_points = coreset.only(is_dispersed)
        candidates = [
            _run_weiszfeld(dispersed_points, start)
            for start in dispersed_points.samples(32)
        ]
        centres[:, is_dispersed] = dispersed_points.best_of(
            [centres[:, is_dispersed], *candidates]
        )

    x, y, z = centres
    return nodes.assign(
        lon=np.where(counts == 1, nodes["lon"], np.degrees(np.arctan2(y, x))),
        lat=np.where(
            counts == 1, nodes["lat"], np.degrees(np.arctan2(z, np.hypot(x, y)))
        ),
        mean_distance_m=coreset.cost(centres) * EARTH_RADIUS_M,
    )


def _run_weiszfeld(coreset: _WeightedPoints, start: np.ndarray) -> np.ndarray:
    """Run Weiszfeld's algorithm on the sphere, increasing the step size while that lowers the cost."""
    result = start.copy()
    active_nodes = np.arange(start.shape[1])
    step_scale = np.full(start.shape[1], 2.0)
    for _ in range(_STEPS_PER_PASS):
        estimates = result[:, active_nodes]
        step, gradient_norm, nearest = _weiszfeld_step(coreset, estimates)
        unconverged = gradient_norm > _CONVERGED_GRADIENT_NORM
        if not unconverged.any():
            break
        coreset = coreset.only(unconverged)
        active_nodes = active_nodes[unconverged]
        step_scale = step_scale[unconverged]
        estimates = estimates[:, unconverged]
        step = step[:, unconverged]
        nearest = nearest[:, unconverged]
        extrapolated = _normalise_vectors(estimates + step_scale * step)
        result[:, active_nodes] = coreset.best_of(
            [_normalise_vectors(estimates + step), extrapolated, nearest]
        )
        step_scale = np.where(
            (result[:, active_nodes] == extrapolated).all(axis=0), 2 * step_scale, 2.0
        )
    return result


def _weiszfeld_step(
    coreset: _WeightedPoints, estimates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's Weiszfeld step, gradient norm and nearest point.

    A point that coincides with the estimate has its full weight subtracted from the gradient norm
    (Vardi and Zhang, 2000). The nearest point is returned as an extra candidate because convergence
    is slow when the optimum lies on a data point.
    """
    centres = coreset.per_spot(estimates)
    angles = coreset.angles(estimates)
    noncoincident_weights = coreset.shares * (angles > _SAME_POINT_TOLERANCE)
    offsets = coreset.points - centres
    directions = _normalise_vectors(offsets - (offsets * centres).sum(axis=0) * centres)
    descent_direction = coreset.per_node(noncoincident_weights * directions)
    gradient_norm = np.maximum(
        _vector_norm(descent_direction)
        - coreset.per_node(coreset.shares - noncoincident_weights),
        0,
    )
    inverse_distance_sum = coreset.per_node(
        noncoincident_weights / np.maximum(angles, _SAME_POINT_TOLERANCE)
    )
    is_nearest = angles == coreset.per_spot(coreset.per_node(angles, np.minimum))
    nearest_indices = coreset.per_node(is_nearest * np.arange(len(angles)), np.maximum)
    return (
        _normalise_vectors(descent_direction)
        * gradient_norm
        / np.maximum(inverse_distance_sum, _SAME_POINT_TOLERANCE),
        gradient_norm,
        coreset.points[:, nearest_indices],
    )


def _to_unit_vectors(positions: pd.DataFrame) -> np.ndarray:
    lon, lat = np.radians(positions.to_numpy().T)
    return np.array([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _vector_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=0))


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_vector_norm(vectors), np.finfo(float).tiny)
