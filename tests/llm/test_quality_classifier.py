"""Test classifier components against reference implementations, and accuracy on held-out labels."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from radiotrace.llm import queries
from radiotrace.llm.quality_classifier import (
    FourierFeatureMap,
    classify,
    fit_isotonic,
    measure,
    train,
)
from radiotrace.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    random_text,
)
from tests.support import explain_plan, table

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic data: only medium-length texts are positive, so the classes are not linearly separable.
LENGTHS = [3 + i % 5 for i in range(40)] + [60, 70, 80] * 20 + [900, 1100] * 20
TEXTS = [
    (doc_id, random_text(doc_id, n_words)) for doc_id, n_words in enumerate(LENGTHS)
]
LABEL_ROWS = [
    (doc_id, int(50 < n_words < 100)) for doc_id, n_words in enumerate(LENGTHS)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (9001, None), (9002, 7), (12345, 1), *LABEL_ROWS[:5]]
    docs = make_documents(spark, TEXTS + TEXTS[:9] + EDGE_CASE_ROWS)
    return train(
        measure(docs), table(spark, LABELS_SCHEMA, LABEL_ROWS + edge_case_labels)
    )


def reference_statistics(text):
    words = text.split()
    lines = [line for line in text.split("\n") if line]
    trigrams = list(zip(words, words[1:], words[2:]))

    def ratio(count, items):
        return count / max(len(items), 1)

    return {
        "words": math.log1p(len(words)),
        "word_length": math.log1p(ratio(len("".join(words).encode()), words)),
        "words_per_line": math.log1p(ratio(len(words), lines)),
        "capitals": ratio(
            len("".join(filter(str.isupper, text)).encode()), text.encode()
        ),
        "digits": ratio(text.count("7"), text.encode()),
        "stops": ratio(text.count("."), text.encode()),
        "symbols": ratio(text.count("#"), text.encode()),
        "short_words": ratio(sum(len(word.encode()) <= 3 for word in words), words),
        "commonest_word": ratio(max(Counter(words).values(), default=0), words),
        "repeated_words": ratio(len(words) - len(set(words)), words),
        "repeated_phrases": ratio(len(trigrams) - len(set(trigrams)), trigrams),
        "repeated_lines": ratio(len(lines) - len(set(lines)), lines),
    }


@given(
    st.lists(
        st.none() | st.text("aaÉ7.#漢    \n ", max_size=60), min_size=1, max_size=5
    )
)
def test_statistics_match_reference(texts):
    for text, row in zip(texts, compute_text_statistics(pa.array(texts, pa.string()))):
        actual, expected = dict(
            zip(STATISTICS, row, strict=True)
        ), reference_statistics(text or "")
        assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 4))
    features = FourierFeatureMap(
        np.zeros(4), np.full(4, 2.0), rng.normal(size=(4, 20_000))
    )(points)
    kernel = np.exp(-(((points[:, None] - points) / 2) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


@given(
    st.lists(st.tuples(st.integers(1, 5), st.integers(0, 5)), min_size=1, max_size=12)
)
def test_isotonic_calibration_matches_max_min_formula(label_counts):
    counts = np.array([n_neg + n_pos for n_neg, n_pos in label_counts], float)
    positives = np.array([n_pos for _, n_pos in label_counts], float)
    n = len(label_counts)

    def positive_rate(first, last):
        return positives[first : last + 1].sum() / counts[first : last + 1].sum()

    fitted = [
        max(min(positive_rate(a, b) for b in range(i, n)) for a in range(i + 1))
        for i in range(n)
    ]
    knots, probabilities = fit_isotonic(np.arange(n), counts, positives)
    assert probabilities.tolist() == sorted(set(fitted)) and (np.diff(knots) > 0).all()


def test_aggregated_normal_equations_match_full_ridge_fit(model):
    features = model.features(
        compute_text_statistics(pa.array([text for _, text in TEXTS]))
    )
    kernel = features @ features.T + model.penalty * np.eye(len(TEXTS))
    expected = features.T @ np.linalg.solve(kernel, [label for _, label in LABEL_ROWS])
    assert np.allclose(model.weights, expected, atol=1e-8)


def test_learns_nonlinear_decision_boundary(spark, model):
    unseen_docs = make_documents(
        spark, [(n_words, random_text("new", n_words)) for n_words in (4, 72, 1000)]
    )
    result = classify(unseen_docs, model)
    assert dict(result.select("doc_id", "predicted").collect()) == {
        4: 0,
        72: 1,
        1000: 0,
    }
    assert "Exchange" not in explain_plan(result)


def test_edge_case_scores_depend_only_on_text(spark, model):
    result = classify(make_documents(spark, EDGE_CASE_ROWS), model).toArrow()
    scores = {(row["text"] or "", round(row["score"], 9)) for row in result.to_pylist()}
    assert len(result) == len(EDGE_CASE_ROWS) and len(scores) == len(
        {text or "" for _, text in EDGE_CASE_ROWS}
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert_extra_columns_preserved(result)
    assert classify(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([(1, 1), (2, 1)], 1), ([(1, 0)], 0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, score):
    docs = make_documents(spark, TEXTS[:5])
    constant_model = train(
        measure(docs), table(spark, LABELS_SCHEMA, marks), n_frequencies=8
    )
    assert {row.score for row in classify(docs, constant_model).collect()} == {score}


def test_query_is_accurate_on_held_out_labels(spark, season_dir):
    result = queries.quality_scores(spark, season_dir).toPandas()
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in result.doc_id
    ]
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.5)).all()
    )
    labels = spark.read.parquet(f"{season_dir}/labels.parquet").toPandas()
    held_out = result[result.held_out].merge(labels)
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
