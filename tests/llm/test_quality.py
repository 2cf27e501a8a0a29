"""Tests for quality metrics, filter rules, rule ordering and short-circuit evaluation."""

import re
from collections import Counter

from pyspark.sql import functions as F

from radiotrace.llm import quality
from radiotrace.llm.quality import Rule
from radiotrace.llm.queries import quality_verdicts
from radiotrace.llm.queries_sql import QUALITY_VERDICTS
from radiotrace.llm.rows import sample_texts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    make_documents,
    random_text,
)
from tests.support import assert_rows, explain_plan, collect_rows

GOOD_TEXT = random_text("good", 60)
# Deliberately low-quality texts, keyed by the rule that should reject them.
BAD_TEXTS = {
    "too_short": random_text("short", 9),
    "repetitive": f"{GOOD_TEXT} {GOOD_TEXT}",
    "repeated_lines": "".join(f"home\nnext\n{word}\n" for word in GOOD_TEXT.split()),
    "symbols": GOOD_TEXT.replace(" ", "## "),
    "word_length": " ".join(word * 5 for word in GOOD_TEXT.split()),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "shouting": GOOD_TEXT.upper(),
}


def reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases_and_repetitive_texts(spark):
    texts = [random_text(i, i, vocabulary=2) for i in range(40)] + [
        "a\n \na\r\na\n \n<b>",
        "a " * 6,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs = make_documents(spark, rows).withColumn("n_words", F.lit("old"))
    metrics = [getattr(quality, name) for name in metric_names]
    result = quality.apply_quality_rules(docs, quality.BASE_RULES, metrics).toArrow()
    assert_rows(
        result.select(["doc_id", *metric_names]),
        [(i, *reference_metrics(t or "")) for i, t in rows],
    )
    assert_extra_columns_preserved(result)


def test_each_rule_rejects_its_target_text_regardless_of_order(spark):
    cases = [
        *BAD_TEXTS.items(),
        (None, GOOD_TEXT),
        (None, f"{GOOD_TEXT} put trash in the trash bin"),
    ]
    docs = make_documents(spark, cases, "kind string, text string")
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert all(
            a == b
            for a, b in docs.select(
                "kind", quality.first_rejecting_rule(rules)
            ).collect()
        )


def test_filter_keeps_passing_rows_unchanged(spark):
    filtered = quality.filter_by_quality(
        make_documents(spark, [*enumerate(BAD_TEXTS.values()), *EDGE_CASE_ROWS])
    ).toArrow()
    assert_rows(
        filtered.select(["doc_id"]), [(None,), (9005,), (9005,), (9005,), (9007,)]
    )
    assert_extra_columns_preserved(filtered)


def test_rejection_short_circuits_later_rules(spark):
    def raise_if_empty(text):
        return F.when(text == "", F.raise_error("reached")).otherwise(0)

    rules = [quality.RULES[0], Rule("later", [raise_if_empty], lambda value: value > 0)]
    verdicts = make_documents(spark, [(1, ""), (2, GOOD_TEXT)]).select(
        quality.first_rejecting_rule(rules)
    )
    assert_rows(verdicts, [("too_short",), (None,)])


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def expensive_length(text):
        digest = F.aggregate(
            F.sequence(F.lit(1), F.lit(30_000)), text, lambda acc, _: F.md5(acc)
        )
        return F.length(digest) - 32 + F.length(text)

    rules = [
        Rule("rare", [expensive_length], lambda n: n > 95),
        Rule("dear", [expensive_length], lambda n: n > 40),
        Rule("cheap", [F.length], lambda n: n > 50),
    ]
    docs = spark.range(100).selectExpr("repeat('x', int(id)) AS text")
    profiles = quality.profile_rules(docs, rules)
    assert [profile.rule.name for profile in profiles] == ["cheap", "dear", "rare"]
    assert [round(profile.selectivity, 1) for profile in profiles] == [0.5, 0.6, 0.0]


def test_sampling_is_independent_of_partitioning(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    sample = collect_rows(sample_texts(docs, 50))
    assert 30 < len(sample) <= 50 and sample == collect_rows(
        sample_texts(docs.repartition(7), 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.filter_by_quality(
        make_documents(spark, []), quality.BASE_RULES
    ).isEmpty()


def test_query_matches_sql_without_python_udfs_or_shuffle(spark, corpus_dir):
    verdicts = quality_verdicts(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", explain_plan(verdicts))
    assert_matches_sql(verdicts, QUALITY_VERDICTS, corpus_dir)
