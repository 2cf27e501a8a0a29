"""Tests for language identification by whole words, with backoff to shorter character n-grams."""

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from radiotrace.llm import language
from radiotrace.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    random_text,
)
from tests.support import assert_rows, explain_plan, collect_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Two synthetic languages. The word "kiki" is labelled "round", but its n-grams resemble "spiky".
TRAINING_ROWS = [
    (1, "bouba boubo malouma ôlou kiki", "round"),
    (None, "louma bouba", "round"),
    (3, "kikiki takete kikite tikiki zik", "spiky"),
    (4, "unlabelled", None),
    (5, None, "silent"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(make_documents(spark, TRAINING_ROWS, LABELLED_SCHEMA))


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark, model):
    expected = {
        "KIKI": "round",
        "kikikiki": "spiky",
        "xboubx": "round",
        "xzix": "spiky",
        "xÔx": "round",
        "takete " * 20_000 + "bouba " * 30_000: "round",
    }
    predictions_df = language.identify(
        make_documents(spark, list(enumerate(expected))), model
    )
    assert model.languages == ["round", "spiky"]
    assert_rows(
        predictions_df.filter("score > 0.9").select("text", "lang_pred"),
        expected.items(),
    )


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, "12 \u0301"), (2, "漢字")]
    ).withColumn("score", F.lit(9))
    result = language.identify(docs_df, model).toArrow()
    predictions = {
        row["doc_id"]: (row["lang_pred"], row["score"]) for row in result.to_pylist()
    }
    assert {predictions[doc_id] for doc_id in (1, 9001, 9002, 9003, 9004)} == {
        ("und", 0)
    }
    assert predictions[2] == ("round", 0)
    assert len(result) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= s <= 1 for _, s in predictions.values()
    )
    assert_extra_columns_preserved(result)


def test_filter_keeps_confident_predictions_in_requested_languages(spark, model):
    docs_df = make_documents(
        spark, [(1, "bouba"), (1, "bouba"), (2, "takete"), (3, "漢字"), (4, None)]
    )
    filtered_df = language.filter_by_language(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and explain_plan(filtered_df).count(") ArrowEvalPython") == 1
    )
    assert_rows(filtered_df.select("doc_id"), [(1,), (1,), (2,)])
    assert_rows(
        language.filter_by_language(docs_df, model, ["spiky"]).select("doc_id"), [(2,)]
    )


def extract_word_features(word):
    """Return the word followed by its character n-grams, grouped from longest to shortest."""
    padded = f" {word} "
    ngrams = [
        [padded[i : i + n] for i in range(len(word) + 3 - n)] for n in (5, 4, 3, 2)
    ]
    return [[word], *ngrams, list(word)]


def reference_predictions(training_rows, texts):
    """Yield ``(text, lang, score)``, given ``(text, lang)`` rows with the most frequent language first."""
    counts = {lang: [Counter() for _ in range(6)] for _, lang in training_rows}
    for text, lang in set(training_rows):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            for counter, features in zip(counts[lang], extract_word_features(word)):
                counter.update(features)
    totals = {lang: [counter.total() for counter in counts[lang]] for lang in counts}
    for text in texts:
        words, log_scores, n_known = (
            re.findall(r"[^\W\d_]+", text.lower()),
            dict.fromkeys(counts, 0),
            0,
        )
        for word in words:
            for level, features in enumerate(extract_word_features(word)):
                if known := [
                    f for f in features if any(f in c[level] for c in counts.values())
                ]:
                    n_known += 1
                    for lang in counts:
                        frequencies = (
                            counts[lang][level][f] / totals[lang][level] for f in known
                        )
                        log_scores[lang] += sum(
                            math.log(max(freq * 1e7, 1)) for freq in frequencies
                        ) / len(known)
                    break
        best_lang = max(log_scores, key=log_scores.get)
        vocabulary = counts[best_lang][0]
        expected_in_vocab = len(words) * (
            1 - list(vocabulary.values()).count(1) / totals[best_lang][0]
        )
        coverage_ratio = min(
            (sum(word in vocabulary for word in words) + 3) / (expected_in_vocab + 3), 1
        )
        softmax_sum = sum(
            math.exp((score - log_scores[best_lang]) / len(words) ** 0.5)
            for score in log_scores.values()
        )
        yield text, best_lang, n_known / len(words) * coverage_ratio / softmax_sum


@pytest.fixture(scope="module")
def two_dialects(spark):
    training_rows = [(random_text(i, 150, 900), "wide") for i in range(3)] + [
        (random_text(9, 200, 150), "narrow")
    ]
    return training_rows, language.train(
        make_documents(spark, [(1, *row) for row in training_rows], LABELLED_SCHEMA)
    )


@pytest.mark.parametrize("broadcast_bytes", [language.MAX_BROADCAST_BYTES, 3000, 0])
def test_predictions_match_reference_at_any_broadcast_limit(
    spark, two_dialects, broadcast_bytes
):
    training_rows, dialect_model = two_dialects
    texts = [f"{random_text(-i, i, 40 * i)} xwaex Xe qqq" for i in range(1, 40)] * 2
    predictions_df = language.identify(
        make_documents(spark, list(enumerate(texts))), dialect_model, broadcast_bytes
    )
    assert ("Join" in explain_plan(predictions_df)) == (
        broadcast_bytes < language.MAX_BROADCAST_BYTES
    )
    result = predictions_df.toArrow()
    for actual, expected in zip(
        collect_rows(result.select(["text", "lang_pred", "score"])),
        collect_rows(
            pa.table(
                list(zip(*reference_predictions(training_rows, texts))),
                ["text", "lang", "score"],
            )
        ),
        strict=True,
    ):
        assert actual == (*expected[:2], pytest.approx(expected[2], abs=1e-5))
    assert_extra_columns_preserved(result)


def test_join_and_broadcast_paths_agree_on_edge_case_rows(spark, two_dialects):
    docs_df, (_, dialect_model) = make_documents(spark, EDGE_CASE_ROWS), two_dialects
    assert_rows(
        language.identify(docs_df, dialect_model, 0),
        collect_rows(language.identify(docs_df, dialect_model)),
    )


def test_long_words_are_not_truncated_and_ties_go_to_more_frequent_language(spark):
    long_word = "ab" * 500
    training_rows = [(1, f"{long_word} same", "a"), (2, "abab", "z"), (3, "same", "z")]
    trained_model = language.train(
        make_documents(spark, training_rows, LABELLED_SCHEMA)
    )
    docs_df = make_documents(spark, [(1, long_word), (2, "same"), (3, "ab")])
    predictions_df = language.identify(docs_df, trained_model).select(
        "doc_id", "lang_pred", F.round("score", 2)
    )
    assert collect_rows(predictions_df)[:2] == [(1, "a", 1.0), (2, "z", 0.5)]


def test_training_downsamples_only_large_languages(spark):
    rows = [(i, "x" + "a" * i, "large") for i in range(400)] + [(1, "b", "small")]
    trained_model = language.train(
        make_documents(spark, rows, LABELLED_SCHEMA), docs_per_language=40
    )
    words_df = trained_model.features.filter(f"n > {language.MAX_NGRAM_LENGTH}")
    n_words = Counter(row.languages[0] for row in words_df.collect())
    assert 20 < n_words[0] < 60 and n_words[1] == 1


def test_filter_drops_unseen_latin_script_languages(spark, corpus_dir, sample):
    # Synthetic Polish and Finnish sentences, and keyboard gibberish.
    foreign_texts = [
        "Wczoraj wieczorem poszliśmy do lasu, a potem długo rozmawialiśmy o planach na wakacje.",
        "Eilen illalla kävelimme metsässä ja puhuimme pitkään ensi kesän suunnitelmista.",
        "asdf qwer zxcv uiop hjkl mnbv",
    ]
    corpus_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    trained_model = language.train(corpus_df.filter("doc_id > 30"))
    held_out_rows = [
        (row["doc_id"], row["text"])
        for row in sample("documents")
        if row["doc_id"] <= 30
    ]
    docs_df = make_documents(
        spark, [(None, text) for text in foreign_texts] + held_out_rows
    )
    retained_ids = [
        row.doc_id
        for row in language.filter_by_language(docs_df, trained_model).collect()
    ]
    assert None not in retained_ids and len(retained_ids) >= 0.9 * len(held_out_rows)


def test_handles_empty_inputs(spark, model):
    empty_df = make_documents(spark, [], LABELLED_SCHEMA)
    docs_df = make_documents(spark, [(1, "bouba"), (2, "1")])
    empty_model = language.train(empty_df)
    assert language.identify(empty_df, model).isEmpty()
    assert_rows(
        language.identify(docs_df, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert language.filter_by_language(docs_df, empty_model).count() == 1


def test_predicts_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    rows = sample("documents")
    true_labels = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2
    }
    masked_rows = [
        {**row, "lang": "leak"} if row["doc_id"] in true_labels else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    predictions = predicted_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == set(true_labels)
    assert sum(
        true_labels.get(row.doc_id) == row.lang_pred for row in predictions
    ) >= 0.97 * len(true_labels)
