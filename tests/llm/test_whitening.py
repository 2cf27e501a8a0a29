"""Test PCA whitening against a dense eigendecomposition."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from radiotrace.llm import queries, whitening
from radiotrace.llm.matrices import STEPS_PER_CHECKPOINT, CachedBlocks
from radiotrace.session import get_shared_dir
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    assert_extra_columns_preserved,
    make_embeddings,
    invalid_vector_rows,
)
from tests.support import arrow_table, explain_plan


def matrix_to_rows(matrix):
    return list(enumerate(matrix.tolist()))


def reference_eigendecomposition(matrix):
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    return eigenvalues[::-1], eigenvectors.T[::-1]


def test_query_matches_dense_reference_and_exact_integer_arithmetic(
    spark, corpus_dir, sample
):
    embeddings = sorted(
        (row["vec_id"], row["embedding"]) for row in sample("embeddings")
    )
    x = (
        np.floor(64 * np.array([vector for _, vector in embeddings])).astype(np.int64)
        + 1_000_000
    )
    eigenvalues, eigenvectors = reference_eigendecomposition(x - 1_000_000)
    result = queries.whitened_embeddings(spark, corpus_dir)
    actual = result.toPandas().sort_values(["vec_id", "component"])

    def as_matrix(column):
        return actual[column].to_numpy().reshape(len(x), 32)

    expected = (x - x.mean(axis=0)) @ eigenvectors[:32].T / np.sqrt(eigenvalues[:32])
    signs = np.sign((as_matrix("whitened") * expected).sum(axis=0))
    assert np.abs(as_matrix("whitened") - expected * signs).max() < 1e-9
    assert np.allclose(
        as_matrix("explained"), eigenvalues[:32] / eigenvalues.sum(), rtol=1e-9, atol=0
    )
    assert (
        as_matrix("deviation").T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (as_matrix("component") == np.arange(1, 33)).all() and set(actual.n) == {
        len(x)
    }
    assert actual.identity_error.max() < 1e-12
    assert "Exchange" not in explain_plan(result)


def test_fast_decaying_spectrum_converges_in_few_steps(spark):
    rng = np.random.default_rng(1)
    rotation, _ = np.linalg.qr(rng.normal(size=(200, 200)))
    matrix = (rng.normal(size=(300, 200)) * 0.5 ** np.arange(200)) @ rotation
    model = whitening.fit(make_embeddings(spark, matrix_to_rows(matrix)), 3)
    eigenvalues, eigenvectors = reference_eigendecomposition(matrix)
    assert model.n_steps < 15
    assert np.allclose(model.deviations**2, eigenvalues[:3], rtol=1e-12)
    assert np.allclose(
        np.abs(model.components @ eigenvectors[:3].T), np.eye(3), atol=1e-12
    )


def test_recovers_repeated_eigenvalues(spark):
    axes = np.diag([3.0, 3.0, 3.0, 2.0, 2.0, 1.0])
    model = whitening.fit(
        make_embeddings(spark, matrix_to_rows(np.vstack([axes, -axes]))), 4
    )
    assert np.allclose(model.deviations * np.sqrt(6), [3, 3, 3, 2], rtol=1e-12)
    assert np.allclose(model.components @ model.components.T, np.eye(4), atol=1e-12)


def test_invalid_rows_are_kept_but_not_fitted_and_zero_variance_components_are_dropped(
    spark,
):
    matrix = np.random.default_rng(2).normal(size=(4, 8))[[0, 1, 2, 3, 3, 3]] + 1e6
    valid_rows = [(None, vector) for vector in matrix.tolist()]
    vectors = make_embeddings(spark, valid_rows + invalid_vector_rows(8))
    model = whitening.fit(vectors, 6)
    assert model.n_rows == 6
    assert np.allclose(model.deviations**2, reference_eigendecomposition(matrix)[0][:3])
    result = whitening.whiten(vectors, model)
    assert whitening.identity_error(result, model) < 1e-9
    actual = result.toArrow()
    assert (
        actual["whitened"].is_valid().to_pylist()
        == actual["vec_id"].is_null().to_pylist()
    )
    assert_extra_columns_preserved(actual)


def test_identity_error_detects_drift(spark):
    matrix = np.random.default_rng(3).normal(size=(50, 2))
    model = whitening.fit(make_embeddings(spark, matrix_to_rows(matrix)), 2)
    drifted = whitening.whiten(
        make_embeddings(spark, matrix_to_rows(2 * matrix + 5)), model
    )
    assert whitening.identity_error(drifted, model) == pytest.approx(3)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.1, 0.7])] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, rows):
    pq.write_table(
        arrow_table(EMBEDDINGS_SCHEMA, rows), tmp_path / "embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("replay", [False, True])
def test_cached_blocks_survive_eviction_and_clean_up_temp_files(spark, replay):
    files_before = set(os.listdir(get_shared_dir(spark)))
    df = spark.range(0, 100, 1, 2)
    with CachedBlocks(df, lambda batch: batch["id"].to_numpy(), 100, replay) as blocks:
        for n_steps in range(1, STEPS_PER_CHECKPOINT + 3):
            [total] = blocks.advance(
                lambda block: block + 1, lambda block: (block.sum(),)
            )
            assert total == 4950 + 100 * n_steps
            if n_steps % 3 == 0:
                for rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
                    rdd.unpersist(True)
    assert set(os.listdir(get_shared_dir(spark))) == files_before
