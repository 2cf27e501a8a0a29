"""Tests for model persistence and for recovery from cache eviction during fitting."""

import numpy as np
import pytest

from radiotrace.llm import quality_classifier, whitening
from radiotrace.llm.clustering import ClusterModel, assign, k_means
from radiotrace.llm.matrices import STEPS_PER_CHECKPOINT, CachedBlocks
from radiotrace.llm.saved_models import load_model, save_model
from tests.llm.corpus import make_documents, make_embeddings, random_text

WIDTH = STEPS_PER_CHECKPOINT + 2


@pytest.fixture(scope="module")
def vectors(spark):
    points = np.random.default_rng(0).normal(size=(400, WIDTH))
    return make_embeddings(spark, list(enumerate(points.tolist()))).repartition(
        3, "vec_id"
    )


def assert_save_load_round_trip(df, model, transform, model_dir):
    save_model(df.sparkSession, model, str(model_dir))
    loaded = load_model(df.sparkSession, type(model), str(model_dir))
    np.testing.assert_equal(loaded, model)
    assert sorted(transform(df, loaded).collect()) == sorted(
        transform(df, model).collect()
    )


@pytest.mark.parametrize("n_fitted", [0, 400])
def test_whitening_model_round_trip(vectors, tmp_path, n_fitted):
    model = whitening.fit(vectors.limit(n_fitted), n_components=3)
    assert_save_load_round_trip(vectors, model, whitening.whiten, tmp_path)


def test_cluster_model_round_trip(vectors, tmp_path):
    assert_save_load_round_trip(
        vectors, k_means(vectors, 4, WIDTH, rounds=1).model, assign, tmp_path
    )


def test_classifier_model_round_trip(spark, tmp_path):
    docs = make_documents(
        spark, [(doc_id, random_text(doc_id, 3 + 5 * doc_id)) for doc_id in range(40)]
    )
    labels = docs.selectExpr("doc_id", "int(doc_id > 15) AS quality")
    model = quality_classifier.train(quality_classifier.measure(docs), labels)
    assert_save_load_round_trip(docs, model, quality_classifier.classify, tmp_path)


def test_load_returns_latest_model_and_validates_type(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, ClusterModel, str(tmp_path))
    for scale in (1, 2):
        save_model(spark, ClusterModel(np.array([[1, -2]]), scale), str(tmp_path))
    assert load_model(spark, ClusterModel, str(tmp_path)).scale == 2
    with pytest.raises(ValueError, match="Whitening"):
        load_model(spark, whitening.Whitening, str(tmp_path))


def test_fits_are_unaffected_by_cache_eviction_at_every_step(
    spark, vectors, monkeypatch
):
    def fit_models():
        result = k_means(vectors, 6, WIDTH, rounds=STEPS_PER_CHECKPOINT + 1)
        clusters = sorted(result.assignments.collect()), result.rescanned
        return clusters, whitening.fit(vectors, n_components=3).components

    def advance_and_evict(blocks, *args):
        total = original_advance(blocks, *args)
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted.append(rdd.unpersist(True))
        return total

    (clusters, components), original_advance, evicted = (
        fit_models(),
        CachedBlocks.advance,
        [],
    )
    monkeypatch.setattr(CachedBlocks, "advance", advance_and_evict)
    recovered_clusters, recovered_components = fit_models()
    assert evicted and recovered_clusters == clusters
    assert np.abs(recovered_components - components).max() < 1e-12
