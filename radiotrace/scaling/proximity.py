"""Exact single-linkage clustering of positions without an all-pairs comparison.

Space is partitioned into cubes small enough that any two points in the same cube are linked.
Clustering then reduces to finding the neighbouring cubes that contain a linked pair of points and
computing the connected components of that graph.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.geometry import EARTH_RADIUS_M, to_cartesian
from radiotrace.scaling.components import connected_components
from radiotrace.session import staged

MAX_COMPARISONS = 50_000

_AXES = "xyz"
_EDGE_COLUMNS = ["graph", "a", "b"]
_NEIGHBOUR_RADIUS_CUBES = 2
_CUBES_PER_BLOCK = 8
_SPLIT_FACTOR = 4


def cluster_points(
    points: DataFrame,
    key_col: str,
    link_distance_m: float,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Add a single-linkage ``cluster`` id per key, linking points within ``link_distance_m``.

    Args:
        points: Must contain the key column, ``lon`` and ``lat``. Other columns are preserved.
        max_comparisons: Maximum number of point-to-point comparisons for a cube pair that its
            bounding boxes cannot resolve. Denser pairs are subdivided and reclassified.
    """
    chord_m = 2 * EARTH_RADIUS_M * math.sin(link_distance_m / (2 * EARTH_RADIUS_M))
    cube_size = 0.999 * chord_m / math.sqrt(3)
    indexed_points = staged(
        _assign_cubes(points.withColumns(to_cartesian("lon", "lat")), cube_size)
    )

    cube_points = indexed_points.selectExpr(f"{key_col} AS graph", "cube", *_AXES)
    pairs = _find_neighbour_pairs(_compute_bounding_boxes(cube_points), cube_size)
    edge_dfs = []
    while True:
        classified = staged(_classify_pairs(pairs, chord_m, max_comparisons))
        edge_dfs.append(classified.filter("verdict = 'linked'").select(*_EDGE_COLUMNS))
        # After a split, one linked pair of sub-cubes resolves the original pair, so skip the rest.
        unresolved = (
            classified.join(edge_dfs[-1], _EDGE_COLUMNS, "left_anti")
            if len(edge_dfs) > 1
            else classified
        )
        edge_dfs.append(
            _compare_points(
                unresolved.filter("verdict = 'compare'"), cube_points, chord_m
            )
        )
        dense_pairs = unresolved.filter("verdict = 'split'")
        if dense_pairs.isEmpty():
            break
        cube_size /= _SPLIT_FACTOR
        cube_points, pairs = _split_dense_cubes(dense_pairs, cube_points, cube_size)

    clusters = connected_components(reduce(DataFrame.union, edge_dfs)).selectExpr(
        f"graph AS {key_col}", "vertex AS cube", "component AS cluster"
    )
    return indexed_points.join(clusters, [key_col, "cube"]).select(
        *points.columns, "cluster"
    )


def _assign_cubes(points: DataFrame, cube_size: float) -> DataFrame:
    indices_sql = ", ".join(f"floor({axis} / {cube_size!r}D)" for axis in _AXES)
    return points.withColumn("cube", F.expr(f"concat_ws(':', {indices_sql})"))


def _compute_bounding_boxes(cube_points: DataFrame, *keys: str) -> DataFrame:
    """Compute each cube's point count, bounding box and representative point (``witness``)."""
    bounds_sql = ", ".join(
        f"min({axis}) AS min_{axis}, max({axis}) AS max_{axis}" for axis in _AXES
    )
    box_sql = f"struct(cube, count(*) AS n, min(struct(x, y, z)) AS witness, {bounds_sql}) AS box"
    return cube_points.groupBy("graph", "cube", *keys).agg(F.expr(box_sql)).drop("cube")


def _find_neighbour_pairs(boxes: DataFrame, cube_size: float) -> DataFrame:
    """Pair each cube with itself and its neighbours using an equi-join on fixed-size blocks."""
    left = boxes.withColumnRenamed("box", "p")
    right = boxes.withColumnRenamed("box", "q")
    for axis in _AXES:
        own_block, first_block, last_block = (
            f"floor((floor({box}.min_{axis} / {cube_size!r}D) + {offset}) / {_CUBES_PER_BLOCK})"
            for box, offset in (
                ("p", 0),
                ("q", -_NEIGHBOUR_RADIUS_CUBES),
                ("q", _NEIGHBOUR_RADIUS_CUBES),
            )
        )
        left = left.selectExpr("*", f"{own_block} AS {axis}")
        right = right.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS {axis}"
        )
    return (
        left.join(right, ["graph", *_AXES])
        .filter("p.cube <= q.cube")
        .selectExpr("graph", "p.cube AS a", "q.cube AS b", "p", "q")
    )


def _classify_pairs(
    pairs: DataFrame, chord_m: float, max_comparisons: int
) -> DataFrame:
    """Drop out-of-range cube pairs and label the rest ``linked``, ``compare`` or ``split``.

    ``p_cube`` is the cube with fewer points.
    """
    box_gaps = [
        f"greatest(p.min_{a} - q.max_{a}, q.min_{a} - p.max_{a}, 0)" for a in _AXES
    ]
    witness_deltas = [f"p.witness.{axis} - q.witness.{axis}" for axis in _AXES]
    return pairs.filter(_within_distance_sql(box_gaps, chord_m)).selectExpr(
        "graph",
        "a",
        "b",
        "if(p.n <= q.n, p.cube, q.cube) AS p_cube",
        "if(p.n <= q.n, q.cube, p.cube) AS q_cube",
        f"CASE WHEN {_within_distance_sql(witness_deltas, chord_m)} THEN 'linked'"
        f" WHEN double(p.n) * q.n <= {max_comparisons} THEN 'compare' ELSE 'split' END AS verdict",
    )


def _compare_points(
    pairs: DataFrame, cube_points: DataFrame, chord_m: float
) -> DataFrame:
    """Return one edge between two cubes for every pair of their points within ``chord_m``."""
    p_points = cube_points.selectExpr("graph", "cube AS p_cube", "struct(x, y, z) AS p")
    q_points = cube_points.selectExpr(
        "graph AS q_graph", "cube", "struct(x, y, z) AS q"
    )
    in_range_sql = _within_distance_sql(
        [f"p.{axis} - q.{axis}" for axis in _AXES], chord_m
    )
    return (
        pairs.join(p_points, ["graph", "p_cube"])
        .join(q_points, F.expr(f"graph = q_graph AND q_cube = cube AND {in_range_sql}"))
        .select(*_EDGE_COLUMNS)
    )


def _split_dense_cubes(
    dense_pairs: DataFrame, cube_points: DataFrame, cube_size: float
) -> tuple[DataFrame, DataFrame]:
    """Subdivide dense cubes and return their reassigned points and each pair's sub-cube pairs."""
    parent_cubes = dense_pairs.selectExpr(
        "graph", "explode(array(p_cube, q_cube)) AS cube"
    )
    parent_points = cube_points.join(parent_cubes, ["graph", "cube"], "left_semi")
    child_points = staged(
        _assign_cubes(
            parent_points.withColumnRenamed("cube", "parent"), cube_size
        ).distinct()
    )
    boxes = _compute_bounding_boxes(child_points, "parent")
    pairs = dense_pairs
    for box in "pq":
        child_boxes = boxes.selectExpr(
            "graph", f"parent AS {box}_cube", f"box AS {box}"
        )
        pairs = pairs.join(child_boxes, ["graph", f"{box}_cube"])
    return child_points.drop("parent"), pairs.select("graph", "a", "b", "p", "q")


def _within_distance_sql(deltas: list[str], chord_m: float) -> str:
    return " + ".join(f"({d}) * ({d})" for d in deltas) + f" <= {chord_m**2!r}D"
