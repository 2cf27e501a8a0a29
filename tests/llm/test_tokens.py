"""Test BPE encoding, decoding and token counting against the ``tokenizers`` library."""

import hashlib
import json
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from radiotrace.llm import bpe
from radiotrace.llm.queries import bpe_round_trip, token_counts
from radiotrace.llm.token_counts import TokenCountCache, count_tokens
from radiotrace.llm.vocabulary import load_vocabulary, pre_tokenize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    random_text,
)
from tests.support import assert_rows, explain_plan

TEXT_FRAGMENTS = [
    *"'stmdS1!\t\n\x1c\x85\xa0\u3000é",
    " ",
    " ",
    "'",
    "re",
    "ll",
    "<|endoftext|>",
    "<|end",
]
EDGE_CASE_TEXTS = [
    "it's we'LL ''s 'tis I'm'd",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>'s <|endof",
    "text|> ends with blanks  ",
    "a" * 30_001,
    random_text("one word", 2000).replace(" ", ""),
    " " * 700 + "=" * 333,
]
ROWS = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)
    )
)
def test_pre_tokenization_and_encoding_match_reference(vocabulary, library, texts):
    words = pre_tokenize(vocabulary, pa.array(texts, pa.string()))
    tokens = bpe.encode_words(vocabulary, words.distinct).take(words.ids).to_pylist()
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        assert sum(tokens[start:end], []) == reference_token_ids(library, text)


def test_pair_is_compatible_iff_retokenizing_reproduces_it(vocabulary, library):
    pairs = np.random.default_rng(0).integers(0, 2000, (5000, 2))
    pairs[:1000, 1] = pairs[:1000, 0]
    words = ("".join(map(library.id_to_token, pair)) for pair in pairs)
    retokenized = [
        [token.id for token in library.model.tokenize(word)] for word in words
    ]
    expected = [ids == pair for ids, pair in zip(retokenized, pairs.tolist())]
    assert bpe.is_compatible_pair(vocabulary, *pairs.T).tolist() == expected
    assert 100 < expected.count(False) < 2500


def test_encodes_counts_and_decodes_edge_case_rows(spark, library):
    docs = make_documents(spark, ROWS).withColumns(
        dict.fromkeys(["token_ids", "n_tokens"], F.lit("x"))
    )
    counted = count_tokens(docs, sample_size=3, table_slots=8, cache_slots=8)
    result = bpe.decode(bpe.encode(counted)).toArrow()
    expected = [
        (
            i,
            reference_token_ids(library, t),
            len(reference_token_ids(library, t)),
            t or "",
        )
        for i, t in ROWS
    ]
    assert_rows(result.select(["doc_id", "token_ids", "n_tokens", "decoded"]), expected)
    assert_extra_columns_preserved(result)


def test_round_trip_check_is_lossless_and_uses_one_udf_call(spark, library):
    result = bpe.encode_with_round_trip_check(make_documents(spark, ROWS)).select(
        "doc_id", "token_ids", "lossless"
    )
    assert explain_plan(result).count("in_slices(") == 1
    assert_rows(
        result, [(i, reference_token_ids(library, text), True) for i, text in ROWS]
    )


def test_encode_and_decode_share_one_python_worker(spark):
    result = bpe.decode(bpe.encode(make_documents(spark, ROWS))).select(
        "token_ids", "decoded"
    )
    assert explain_plan(result).count(") ArrowEvalPython") == 1
    assert explain_plan(result).count("in_slices(") == 2


@pytest.mark.parametrize(("room", "last"), [(1 << 20, []), (20, [" roost"])])
def test_word_cache_avoids_reencoding_until_full(
    vocabulary, library, monkeypatch, room, last
):
    original_encode_words = bpe.encode_words
    encoded_batches = []
    cache = bpe._WordCache()

    def spy_encode_words(vocab, words):
        encoded_batches.append(words.to_pylist())
        return original_encode_words(vocab, words)

    monkeypatch.setattr(bpe, "encode_words", spy_encode_words)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", room)
    for text in ("fledglings disperse", "fledglings roost disperse", " roost disperse"):
        ids = bpe._encode_texts(vocabulary, pa.array([text]), cache)
        assert ids.to_pylist() == [reference_token_ids(library, text)]
    assert encoded_batches == [["fledglings", " disperse"], [" roost"], last]


def test_decode_handles_invalid_sequences_and_unknown_ids(spark, library):
    rng = random.Random(0)
    id_lists = [[rng.randrange(300) for _ in range(6)] for _ in range(300)] + [
        [64, 60_000, 50_256]
    ]
    df = make_documents(
        spark, [(ids,) for ids in [*id_lists, None, [None]]], "token_ids array<int>"
    )
    expected = [*library.decode_batch(id_lists, skip_special_tokens=False), "", ""]
    assert_rows(bpe.decode(df).select("decoded"), zip(expected))


def test_token_unreachable_by_merges_is_not_emitted(spark, library, tmp_path):
    spec = json.loads(library.to_str())
    tokens = [*map(library.id_to_token, range(256)), "bc", "ab", "abc"]
    spec["added_tokens"] = []
    spec["model"]["vocab"] = {token: token_id for token_id, token in enumerate(tokens)}
    spec["model"]["merges"] = [["b", "c"], ["a", "b"], ["ab", "c"]]
    (tmp_path / "tiny.json").write_text(json.dumps(spec))
    encoded = bpe.encode(
        make_documents(spark, [(1, "abc")]), str(tmp_path / "tiny.json")
    )
    assert (
        encoded.first().token_ids
        == reference_token_ids(Tokenizer.from_str(json.dumps(spec)), "abc")
        != [258]
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_count_cache_may_miss_but_never_returns_wrong_count():
    words = pa.array(["a", "a\x00", "b" * 23, "b" * 24, "b" * 25])
    large_cache = TokenCountCache.empty(1000)
    small_cache = TokenCountCache.empty(1)
    for cache in (large_cache, small_cache):
        cache.put(words, np.arange(1, 6))
    assert large_cache.get(words).tolist() == [1, 2, 3, 0, 0]
    assert small_cache.get(words).tolist() == [1, 0, 0, 0, 0]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert len(
        bpe.decode(bpe.encode(count_tokens(make_documents(spark, rows)))).collect()
    ) == len(rows)


def test_queries_match_reference_without_shuffle(spark, corpus_dir, sample, library):
    rows = [
        (r["doc_id"], r["text"], reference_token_ids(library, r["text"]))
        for r in sample("documents")
    ]
    round_trip = bpe_round_trip(spark, corpus_dir)
    counts = token_counts(spark, corpus_dir)
    digests = [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(t)) for i, t, ids in rows
    ]
    assert_rows(round_trip, digests)
    assert_rows(
        counts, [(i, len(t.encode()), len(ids), len(ids) > 1024) for i, t, ids in rows]
    )
    assert "Exchange" not in explain_plan(round_trip) + explain_plan(counts)
