"""Tests that MinHash signatures are unbiased and duplicate classes match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from radiotrace.llm.bag_minhash import ShingleBags, compute_signatures
from radiotrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    assign_duplicate_classes,
)
from radiotrace.llm.queries import near_duplicate_classes
from radiotrace.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    make_documents,
    plain_words,
    random_text,
)
from tests.support import assert_rows


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force_clusters(texts):
    bags = [
        Counter(words[i : i + 5] for i in range(max(len(words) - 4, 1)))
        for words in map(plain_words, texts)
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total():
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(i, label, labels.count(label)) for i, label in enumerate(labels)]


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [2]),
        ([5, 1, 0], [6, 1, 1]),
        ([1000, 3, 70], [650, 3, 90]),
        ([1] * 300 + [0] * 50, [0] * 50 + [1] * 300),
        ([2] * 9000, [2] * 500 + [0] * 8500),
    ],
)
def test_signature_collision_rate_matches_weighted_jaccard_similarity(first, second):
    weights, n_trials = np.array([first, second]), 50
    text_idx, shingle_idx = np.nonzero(np.tile(weights, (n_trials, 1)))
    hashes = np.random.default_rng(0).integers(
        0, 1 << 64, (n_trials, len(first)), np.uint64
    )
    bags = ShingleBags(
        text_idx, hashes[text_idx // 2, shingle_idx], weights[text_idx % 2, shingle_idx]
    )
    signatures = compute_signatures(bags, 2 * n_trials, 256)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.015
    )


def test_classes_match_brute_force_near_similarity_threshold(spark, no_broadcast):
    base = random_text("base", 120)
    passage = random_text("passage", 100)
    chain = [random_text("chain", 150)]
    for step in range(8):
        chain.append(apply_random_edits(chain[-1], step, 2))
    texts = [
        *(apply_random_edits(base, seed, 2) for seed in range(60)),
        *(f"{passage} {random_text(seed, 13 + seed)}" for seed in range(30)),
        *chain,
        *("spam " * n for n in (44, 54, 68)),
        random_text("at the threshold", 84),
        random_text("at the threshold", 104),
        random_text("just below it", 83),
        random_text("just below it", 104),
        "Two words",
        "two, WORDS!",
    ]
    expected = brute_force_clusters(texts)
    assert 5 < len({label for _, label, _ in expected[:60]}) < 55
    classes_df = assign_duplicate_classes(
        make_documents(spark, enumerate(texts)), SimilarityConfig(cell_weight=4000)
    )
    assert_rows(classes_df.select("doc_id", "class_id", "class_size"), expected)


def test_keeps_one_row_per_duplicate_class(spark):
    text = random_text("hot", 300)
    duplicates = [(i, apply_random_edits(text, i, i % 2)) for i in range(5, 400)] + [
        (None, text),
        (5, text + "!"),
    ]
    long_duplicate = (9008, apply_random_edits(EDGE_CASE_ROWS[-1][1], 0, 100))
    result = drop_near_duplicates(
        make_documents(spark, [*duplicates, *EDGE_CASE_ROWS, long_duplicate])
    ).toArrow()
    expected_ids = [5, 9001, 9003, 9004, None, 9005, 9005, 9006, 9007]
    assert_rows(result.select(["doc_id"]), zip(expected_ids))
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    classes_df = near_duplicate_classes(spark, corpus_dir)
    assert_matches_sql(classes_df, NEAR_DUPLICATE_CLASSES, corpus_dir)
