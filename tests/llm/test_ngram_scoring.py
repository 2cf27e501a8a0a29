"""Tests that Stupid Backoff scores match a recursive reference implementation."""

import math
from collections import Counter

import pytest

from radiotrace.llm.ngram_scoring import count_ngrams, score_documents
from radiotrace.llm.queries import backoff_scores
from radiotrace.llm.queries_sql import BACKOFF_SCORES
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    make_documents,
    plain_words,
    random_text,
)
from tests.support import assert_rows

ROWS = [
    *((i, random_text(i, 3 * i, vocabulary=9).title()) for i in range(30)),
    *EDGE_CASE_ROWS,
]


def reference_ngram_counts(text, order):
    words = plain_words(text)
    spans = (
        (i, i + n) for n in range(order + 1) for i in range(len(words) - max(n, 1) + 1)
    )
    return Counter(words[start:end] for start, end in spans)


def reference_score(text, counts, order):
    def score_ngram(ngram):
        if counts[ngram]:
            return counts[ngram] / counts[ngram[:-1]]
        return 0.4 * (score_ngram(ngram[1:]) if ngram[1:] else 1 / max(counts[()], 1))

    words = plain_words(text)
    ends = range(1, len(words) + 1)
    return len(words), math.fsum(
        math.log10(score_ngram(words[max(e - order, 0) : e])) for e in ends
    )


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_reference(spark, order):
    corpus_counts = sum(
        (reference_ngram_counts(text, order) for _, text in ROWS), Counter()
    )
    expected = [
        (
            i,
            *reference_score(
                t, corpus_counts - reference_ngram_counts(t, order), order
            ),
        )
        for i, t in ROWS
    ]
    scores_df = score_documents(
        make_documents(spark, ROWS), order=order, segment_bytes=500
    )
    assert_rows(scores_df.select("doc_id", "n_words", "log10_score"), expected)


def test_scores_against_counts_from_another_corpus(spark):
    training_rows = [(1, random_text("model", 400, vocabulary=7)), (2, None)]
    scores_df = score_documents(
        make_documents(spark, ROWS), count_ngrams(make_documents(spark, training_rows))
    )
    expected = [
        (i, *reference_score(text, reference_ngram_counts(training_rows[0][1], 3), 3))
        for i, text in ROWS
    ]
    assert_rows(scores_df.select("doc_id", "n_words", "log10_score"), expected)


def test_scores_match_hand_computed_example(spark):
    scores_df = score_documents(
        make_documents(spark, [(1, "a b c a b d"), (2, "A b, c d z"), (3, None)])
    )
    log10_score = math.log10(2 / 6 * 2 / 2 * 1 / 2 * 0.4**2 / 6 * 0.4**3 / 6)
    expected = [
        (2, 5, log10_score, [4, 2, 1], 10 ** (-log10_score / 5)),
        (3, 0, 0.0, [0, 0, 0], None),
    ]
    assert_rows(scores_df.filter("doc_id > 1"), expected)


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(backoff_scores(spark, corpus_dir), BACKOFF_SCORES, corpus_dir)
