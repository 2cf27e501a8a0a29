"""Tests that each corpus pipeline stage is applied and that clean documents are retained."""

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run_pipeline
from radiotrace.session import staged
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    random_text,
)
from tests.support import arrow_table, assert_rows

SCHEMA = "doc_id long, text string, lang string"
ITEM = random_text("item", 20)
ROWS = [
    (1, random_text(1, 200), "xx"),
    (2, random_text(1, 199), "xx"),
    (3, f"{random_text(3, 50)} {ITEM} {random_text(4, 50)}", "xx"),
    (4, random_text(5, 10) * 20, "xx"),
    (5, "это слова на языке которого модель никогда не видела и потому не знает", None),
    (6, random_text(6, 20_000), "xx"),
    (
        7,
        "these latin letters are all familiar while not one whole term in them is known",
        None,
    ),
    *((*row, None) for row in EDGE_CASE_ROWS),
]
EXPECTED_IDS_AFTER_STAGE = {
    "language_id": [1, 2, 3, 4, 6, None, 9005, 9005, 9005, 9007],
    "quality_rules": [1, 2, 3, 6, None, 9005, 9005, 9005, 9007],
    "near_dedup": [1, 3, 6, None, 9005, 9005, 9007],
    "decontamination": [1, 6, None, 9005, 9005, 9007],
}
# IDs retained when each stage runs in isolation on the edge-case rows.
EXPECTED_EDGE_CASE_IDS = {
    "quality_rules": [None, 9005, 9005, 9005, 9007],
    "near_dedup": [9001, 9003, 9004, None, 9005, 9005, 9006, 9007],
    "decontamination": [doc_id for doc_id, _ in EDGE_CASE_ROWS],
    "bpe_encoding": [doc_id for doc_id, _ in EDGE_CASE_ROWS],
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = arrow_table("item_id long, text string", [(1, ITEM)])
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    pq.write_table(arrow_table(SCHEMA, []), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows(spark, folder, library):
    docs_df = make_documents(spark, ROWS, SCHEMA)
    for name, stage_fn in STAGES[:-1]:
        filtered_df = staged(stage_fn(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert_rows(filtered_df.select("doc_id"), zip(EXPECTED_IDS_AFTER_STAGE[name]))
        docs_df = filtered_df
    encoded = STAGES[-1][1](spark, docs_df, folder).toArrow()
    expected = [
        (row.doc_id, library.encode(row.text).ids, True) for row in docs_df.collect()
    ]
    assert_rows(encoded.select(["doc_id", "token_ids", "lossless"]), expected)
    assert_extra_columns_preserved(encoded)


@pytest.mark.parametrize("name", EXPECTED_EDGE_CASE_IDS)
def test_downstream_stages_handle_null_and_empty_texts(spark, folder, name):
    result_df = dict(STAGES)[name](spark, make_documents(spark, EDGE_CASE_ROWS), folder)
    assert_rows(result_df.select("doc_id"), zip(EXPECTED_EDGE_CASE_IDS[name]))


def test_end_to_end_run_encodes_retained_documents_and_labels_language(spark, folder):
    pq.write_table(arrow_table(SCHEMA, ROWS), f"{folder}/documents.parquet")
    expected = [
        (doc_id, "xx", True) for doc_id in EXPECTED_IDS_AFTER_STAGE["decontamination"]
    ]
    assert_rows(
        run_pipeline(spark, folder).select("doc_id", "lang", "lossless"), expected
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    assert run_pipeline(spark, folder).isEmpty()
