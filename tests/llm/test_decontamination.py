"""Tests that index-based decontamination matches a brute-force n-gram scan of every document."""

import hashlib
import re
from collections import defaultdict
from pathlib import Path

import pytest

from radiotrace.llm.decontamination import measure_contamination, drop_contaminated
from radiotrace.llm.positional_index import (
    WORD_PATTERN,
    build_index,
    get_indexed_documents,
    search_phrases,
)
from radiotrace.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    random_text,
)
from tests.support import assert_rows, table

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM = random_text("item", 25)
ITEMS = [
    (2, ITEM),
    (2, ITEM),
    (10, " ".join(ITEM.split()[5:16])),
    (3, "Short, ITEM!"),
    (4, "la " * 12),
    (5, None),
    (6, "..."),
    (None, "nameless Über"),
]
ROWS = [
    (1, f"{random_text(1, 40)} {ITEM.upper().replace(' ', ', ')} {random_text(2, 40)}"),
    (2, " ".join(ITEM.split()[:9])),
    (3, " ".join(ITEM.split()[9:18])),
    (4, "short item and short"),
    (5, "item short items"),
    (6, "la " * 30 + "stop " + "la " * 9),
    (7, "NAMELESS Über, nameless über"),
    (None, " ".join(ITEM.split()[-10:])),
    *EDGE_CASE_ROWS,
]


def words(text):
    return tuple(re.findall(WORD_PATTERN, (text or "").encode().lower().decode()))


def brute_force_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, terms in (
        (item_id, words(text)) for item_id, text in items if words(text)
    ):
        for start in range(max(len(terms) - 9, 1)):
            item_ids_by_ngram[terms[start : start + 10]].add(item_id)
    for doc_id, terms in ((doc_id, words(text)) for doc_id, text in rows):
        matched_positions, matched_ids = set(), set()
        for n in set(map(len, item_ids_by_ngram)):
            for start in range(len(terms) - n + 1):
                if terms[start : start + n] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_ids |= item_ids_by_ngram[terms[start : start + n]]
        yield doc_id, len(terms), len(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions)


@pytest.mark.parametrize("segment_bytes", [200, 1 << 20])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, tmp_path, segment_bytes
):
    index = build_index(
        make_documents(spark, ROWS), str(tmp_path / "index"), segment_bytes
    )
    report_df = measure_contamination(
        index, make_documents(spark, ITEMS, BENCHMARK_SCHEMA)
    ).drop("text_key", "n_near")
    assert_rows(report_df, brute_force_contamination(ROWS, ITEMS))


def test_proximity_search_respects_term_order_and_document_boundaries(spark, tmp_path):
    texts = [
        "a b c",
        "x a y b y c",
        "a y y y b c",
        "c b a",
        "x a",
        "b c",
        "a a b b c c",
    ]
    index = build_index(
        make_documents(spark, list(enumerate(texts))).coalesce(1), str(tmp_path / "i")
    )
    phrases_df = table(
        spark, "phrase_id long, terms array<string>", [(7, [*"abc"]), (8, [*"az"])]
    )
    matches_df = search_phrases(index, phrases_df, slop=2, block_size=1)
    matches_df = matches_df.join(get_indexed_documents(index), ["segment", "document"])
    spans = {
        tuple(row)
        for row in matches_df.select("doc_id", "start", "end", "gaps").collect()
    }
    assert {(0, 0, 3, 0), (1, 1, 6, 2), (6, 0, 5, 2), (6, 1, 5, 1)} == spans


def test_drops_only_contaminated_rows(spark, no_broadcast):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("radiotrace-*"))
    result = drop_contaminated(
        make_documents(spark, ROWS), table(spark, BENCHMARK_SCHEMA, ITEMS)
    ).toArrow()
    assert len(set(checkpoint_dir.glob("radiotrace-*")) - existing_paths) == 1
    clean_rows = [
        row
        for row, report in zip(ROWS, brute_force_contamination(ROWS, ITEMS))
        if not report[-1]
    ]
    assert_rows(result.select(["doc_id", "text"]), clean_rows)
    assert_extra_columns_preserved(result)


@pytest.mark.parametrize("rows, items", [([], ITEMS), (ROWS[:2], [])])
def test_handles_empty_inputs(spark, rows, items):
    clean_df = drop_contaminated(
        make_documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert clean_df.count() == len(rows)


def test_query_matches_brute_force(spark, corpus_dir, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    items = [(row["item_id"], row["text"]) for row in sample("benchmark")]

    def hash_ids(ids):
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    expected = [
        (*row[:3], len(row[3]), hash_ids(row[3]), row[4])
        for row in brute_force_contamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows(benchmark_overlap(spark, corpus_dir).drop("n_near"), expected)
