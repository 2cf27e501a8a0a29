"""Connected components for graphs of any size and diameter.

Graphs are contracted using joins and aggregations: each vertex merges into the neighbour with the
lowest hash rank, which removes a constant fraction of the vertices in expectation regardless of
topology (randomised contraction; Boegeholz, Brand and Todor, 2020). Components are first computed
locally within each batch of edges, so a vertex can merge beyond its direct neighbours and fewer
iterations are needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.scaling.buckets import apply_in_buckets, shipped
from radiotrace.scaling.joins import fits_broadcast, join_lookup
from radiotrace.session import Stage, checkpoint, staged

MAX_EDGES_PER_TASK = 500_000


def compute_component_labels(edges: DataFrame, stage: Stage = staged) -> DataFrame:
    """Label each vertex of a single graph with an arbitrary representative of its component.

    Each task holds at most one Arrow batch of edges at a time, regardless of component size.

    Args:
        edges: Non-null columns ``a`` and ``b`` of the same atomic type. Scanned more than once.
        stage: Function that materializes each iteration's intermediate tables.

    Returns:
        A DataFrame with columns ``vertex`` and ``component``.
    """
    _, merges = _contract_until(
        edges.selectExpr("0 AS graph", "a", "b"), DataFrame.isEmpty, stage
    )
    if not merges:
        return edges.selectExpr("a AS vertex", "a AS component").limit(0)
    root_labels = merges.pop().selectExpr("graph", "vertex", "target AS component")
    return _expand_labels(root_labels, merges, stage).drop("graph")


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label the vertices of multiple graphs with their component's minimum vertex and size.

    All graphs are contracted until none has more than ``max_edges`` edges. Each remaining graph is
    then small enough to label within a single task.

    Args:
        edges: Non-null columns ``graph``, ``a`` and ``b``. Vertices are strings and belong to one
            graph. Add a self-loop to ensure that a vertex appears in the output.

    Returns:
        A DataFrame with columns ``graph``, ``vertex``, ``component`` and ``size``.
    """
    schema = f"graph {dict(edges.dtypes)['graph']}, vertex string, component string, size bigint"
    edges, merges = _contract_until(
        checkpoint(edges.select("graph", "a", "b").distinct()),
        lambda df: df.groupBy("graph").count().where(f"count > {max_edges}").isEmpty(),
        staged,
    )
    labels = apply_in_buckets(
        edges, ["graph"], edges.count(), _label_small_graphs, schema
    )
    return (
        relabel_by_min_vertex(_expand_labels(labels, merges, staged), "graph")
        if merges
        else labels
    )


def relabel_by_min_vertex(labels: DataFrame, *group_cols: str) -> DataFrame:
    """Relabel each ``component`` with its minimum ``vertex`` and add its ``size``."""
    keys = [*group_cols, "component"]
    stats = labels.groupBy(*keys).agg(
        F.expr("min(vertex) AS lowest"), F.expr("count(*) AS size")
    )
    return join_lookup(labels, stats, keys, spread_by="vertex").selectExpr(
        *group_cols, "vertex", "lowest AS component", "size"
    )


@shipped
def lowest_reachable(n_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the lowest vertex reachable from each 0-indexed vertex via the edges ``a``-``b``."""
    root = np.arange(n_vertices)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_until(
    edges: DataFrame, should_stop: Callable[[DataFrame], bool], stage: Stage
) -> tuple[DataFrame, list[DataFrame]]:
    merges = []
    while not should_stop(edges):
        merges.append(stage(_choose_targets(edges, seed=len(merges))))
        edges = stage(_contract(edges, merges[-1]))
    return edges, merges


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked = edges.selectExpr(
        "*", *(f"xxhash64({seed}, {side}) AS rank_{side}" for side in "ab")
    )
    template = edges.selectExpr(
        "graph", "a AS vertex", "a AS target", "0L AS rank", "0L AS count"
    )
    return (
        ranked.mapInArrow(_propose_targets, template.schema)
        .groupBy("graph", "vertex")
        .agg(
            F.expr("min(struct(rank, target)).target AS target"),
            F.expr("sum(count) AS count"),
        )
    )


def _propose_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each vertex's degree and lowest-ranked reachable vertex within each batch."""
    for batch in batches:
        graph, vertex, rank = (
            pa.concat_arrays([batch[a], batch[b]])
            for a, b in (("graph", "graph"), ("a", "b"), ("rank_a", "rank_b"))
        )
        codes = [
            key.dictionary_encode().indices.to_numpy().astype(int)
            for key in (graph, vertex)
        ]
        rank_order = np.argsort(rank)
        vertex_ids = np.empty(len(rank), int)
        vertex_ids[rank_order] = pd.factorize((codes[0] << 32 | codes[1])[rank_order])[
            0
        ]
        _, first_idx, degrees = np.unique(
            vertex_ids, return_index=True, return_counts=True
        )
        target_idx = first_idx[
            lowest_reachable(len(first_idx), *vertex_ids.reshape(2, -1))
        ]
        candidates = {
            "target": vertex.take(target_idx),
            "rank": rank.take(target_idx),
            "count": degrees,
        }
        yield pa.record_batch(
            {
                "graph": graph.take(first_idx),
                "vertex": vertex.take(first_idx),
                **candidates,
            }
        )


def _contract(edges: DataFrame, targets: DataFrame) -> DataFrame:
    can_broadcast = fits_broadcast(targets)
    for side, other_side in ("ab", "ba"):
        mapping = targets.selectExpr(
            "graph", f"vertex AS {side}", f"target AS new_{side}", "count"
        )
        edges = join_lookup(
            edges,
            mapping.drop("count"),
            ["graph", side],
            spread_by=other_side,
            small=can_broadcast,
            counts=mapping,
        )
    return (
        edges.where("new_a <> new_b")
        .selectExpr("graph", "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _expand_labels(
    labels: DataFrame, merges: list[DataFrame], stage: Stage
) -> DataFrame:
    """Undo the contractions, propagating each vertex's label to the vertices merged into it."""
    for targets in reversed(merges):
        target_labels = labels.selectExpr("graph", "vertex AS target", "component")
        joined = join_lookup(
            targets, target_labels, ["graph", "target"], "left", spread_by="vertex"
        )
        labels = stage(
            joined.selectExpr("graph", "vertex", "nvl(component, target) AS component")
        )
    return labels


def _label_small_graphs(edges: pd.DataFrame) -> pd.DataFrame:
    by_vertex = edges.melt(id_vars="graph", value_name="vertex").groupby(
        ["graph", "vertex"]
    )
    a, b = by_vertex.ngroup().to_numpy().reshape(2, -1)
    vertices = by_vertex.size().index.to_frame(index=False)
    root = lowest_reachable(len(vertices), a, b)
    return vertices.assign(
        component=vertices["vertex"].to_numpy()[root], size=np.bincount(root)[root]
    )
