"""Tests that heap-accelerated k-means skips work but exactly matches Lloyd's algorithm."""

from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from radiotrace.llm import queries
from radiotrace.llm.clustering import ClusterModel, assign, summarise_clusters, k_means
from radiotrace.llm.queries_sql import EMBEDDING_CLUSTERS
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    assert_matches_sql,
    make_embeddings,
    invalid_vector_rows,
)
from tests.support import arrow_table, assert_rows, explain_plan


def reference_kmeans(rows, k, rounds):
    """Return the assignments and centroids from Lloyd's algorithm on integer-valued vectors."""

    def sampling_key(row):
        return row[0] is None, sha256(f"0:{row[0]}".encode()).hexdigest(), row[1]

    points = np.array([vector for _, vector in rows], np.int64)
    centroids = np.array(
        [vector for _, vector in sorted(rows, key=sampling_key)[:k]], np.int64
    )
    for iteration in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < rounds else ():
            members = points[nearest == cluster]
            centroids[cluster] = members.sum(axis=0) // len(members)
    ids = [vec_id for vec_id, _ in rows]
    return list(zip(ids, nearest.tolist(), distances.min(axis=1).tolist())), centroids


def assert_matches_reference_kmeans(spark, rows, k, rounds, others=()):
    vectors_df = make_embeddings(spark, [*rows, *others]).repartition(3)
    result = k_means(vectors_df, k, len(rows[0][1]), rounds, scale=1)
    assignments, centroids = reference_kmeans(rows, k, rounds)
    assert_rows(result.assignments, assignments)
    assert result.centroids.tolist() == centroids.tolist()
    return result


def test_query_matches_reference_sql(spark, corpus_dir):
    result = queries.embedding_clusters(spark, corpus_dir)
    assert_matches_sql(result, EMBEDDING_CLUSTERS, corpus_dir, "embeddings")


def test_later_rounds_rescan_few_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(0, 2000, (8, 6))[rng.integers(8, size=3000)]
    rows = list(
        enumerate(np.floor(centres + rng.normal(0, 400, centres.shape)).tolist())
    )
    result = assert_matches_reference_kmeans(spark, rows, k=8, rounds=12)
    assert result.rescanned[0] == 3000 and result.rescanned[-1] < 600


@pytest.mark.parametrize("seed", range(3))
def test_breaks_distance_ties_by_lowest_cluster_id(spark, seed):
    points = np.random.default_rng(seed).integers(-4, 5, (400, 2)).astype(float)
    assert_matches_reference_kmeans(
        spark, list(enumerate(points.tolist())), k=9, rounds=5
    )


def test_handles_edge_case_rows_and_heavily_duplicated_vector(spark):
    rows = [(7, [5.0, -300.0])] * 50 + [
        (None, [0.0, 1.0]),
        (None, [9.0, 9.0]),
        (7, [1e8, 2.0]),
    ]
    invalid_rows = [*invalid_vector_rows(2), (1, [1e300, 0.0]), (2, [1e12, 0.0])]
    result = assert_matches_reference_kmeans(
        spark, rows, k=3, rounds=3, others=invalid_rows
    )
    assert sum(
        row.size for row in summarise_clusters(result.assignments).collect()
    ) == len(rows)


@pytest.mark.parametrize(("k", "rounds"), [(1, 2), (5, 2), (2, 0)])
def test_handles_boundary_values_of_k_and_rounds(spark, k, rounds):
    assert_matches_reference_kmeans(
        spark, [(1, [-1.0]), (2, [-4.0]), (3, [127.0])], k, rounds
    )


def test_assign_reproduces_training_assignments_without_shuffle(spark):
    points = np.random.default_rng(0).normal(size=(300, 3))
    vectors_df = make_embeddings(spark, list(enumerate(points.tolist())))
    result = k_means(vectors_df, k=7, width=3, rounds=4, scale=4)
    assigned_df = assign(vectors_df, result.model).select(result.assignments.columns)
    assert sorted(assigned_df.collect()) == sorted(result.assignments.collect())
    assert "Exchange" not in explain_plan(assigned_df)


def test_assign_preserves_all_rows_including_invalid_vectors(spark):
    model = ClusterModel(np.array([[0, 0], [4, 0], [4, 0]]), scale=2)
    valid_rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [2.4, -0.1])]
    invalid_rows = [*invalid_vector_rows(2), (2, [1e12, 0.0])]
    vectors_df = make_embeddings(spark, valid_rows + invalid_rows)
    assert "cluster" in vectors_df.columns
    unassigned_rows = [(vec_id, None, None) for vec_id, _ in invalid_rows]
    assert_rows(
        assign(vectors_df, model).select("vec_id", "cluster", "distance"),
        [(1, 0, 4), (1, 0, 4), (None, 1, 1), *unassigned_rows],
    )
    unclustered_df = assign(
        vectors_df, k_means(vectors_df.limit(0), k=3, width=2).model
    )
    assert [row.cluster for row in unclustered_df.collect()] == [None] * len(
        valid_rows + invalid_rows
    )
    assert assign(vectors_df.limit(0), model).collect() == []


def test_empty_input_returns_no_rows(spark, tmp_path):
    pq.write_table(arrow_table(EMBEDDINGS_SCHEMA, []), tmp_path / "embeddings.parquet")
    assert queries.embedding_clusters(spark, str(tmp_path)).collect() == []
