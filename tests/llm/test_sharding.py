"""Test that the external shuffle preserves all rows, balances shards and matches Fisher-Yates."""

import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from radiotrace.llm.queries import shuffled_shards
from radiotrace.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from radiotrace.session import get_shared_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
)
from tests.support import assert_rows, assert_scalable, explain_plan, collect_rows


def assert_balanced_and_contiguous(result, n_shards):
    shard_sizes = Counter(result["shard"].to_pylist())
    assert (
        set(shard_sizes) == set(range(n_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    expected_slots = [
        (shard, slot) for shard, n in shard_sizes.items() for slot in range(n)
    ]
    assert_rows(result.select(["shard", "slot"]), expected_slots)


def test_fisher_yates_matches_sequential_swaps(spark):
    cases = spark.range(120).selectExpr("id", "int(id * id % 67 + 1) AS n")
    swap_indices_col = F.expr(
        "transform(sequence(0, n - 1), i -> pmod(xxhash64(id, i), i + 1))"
    )
    for swap_indices, positions in cases.select(
        swap_indices_col, fisher_yates(F.col("n"), F.col("id"))
    ).collect():
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert [items.index(item) for item in sorted(items)] == positions


def spark_xxhash64(*values):
    """Compute Spark's xxhash64 over strings and ``(integer, width in bytes)`` tuples."""
    state = 42
    for value in values:
        is_text = isinstance(value, str)
        data = (
            value.encode()
            if is_text
            else value[0].to_bytes(value[1], "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def test_shards_and_slots_match_reference_two_pass_shuffle(spark):
    rows = [(i % 40, f"text {i % 40}") for i in range(70)]
    n_shards = 6
    seed = 5
    buckets = [[] for _ in range(n_shards)]
    occurrences = Counter()
    for row in sorted(rows):
        fingerprint = spark_xxhash64(row[1], f'{{"doc_id":{row[0]}}}', (0, 4))
        buckets[
            spark_xxhash64((seed, 4), (fingerprint, 8), (occurrences[row], 8))
            % n_shards
        ].append(row)
        occurrences[row] += 1
    for bucket_id, bucket in enumerate(buckets):
        for i in range(len(bucket)):
            j = spark_xxhash64((seed, 4), (bucket_id, 4), (i, 4)) % (i + 1)
            bucket[i], bucket[j] = bucket[j], bucket[i]
    shards = [position * n_shards // len(rows) for position in range(len(rows))]
    assignments = enumerate(zip(sum(buckets, []), shards))
    expected = [
        (*row, shard, position - shards.index(shard))
        for position, (row, shard) in assignments
    ]
    docs = make_documents(spark, rows).select("doc_id", "text")
    assert_rows(shuffle_into_shards(docs, n_shards, seed), expected)


def test_duplicate_rows_are_sharded_independently(spark):
    docs = spark.range(1000).selectExpr("id div 2 AS doc_id", "'twice' AS text")
    colocated_pairs = (
        shuffle_into_shards(docs, 10)
        .groupBy("doc_id", "shard")
        .count()
        .where("count = 2")
    )
    assert 25 < colocated_pairs.count() < 80


def test_permutations_are_uniformly_distributed(spark):
    permutation_counts = (
        spark.range(12_000)
        .groupBy(fisher_yates(F.lit(4), F.col("id")))
        .count()
        .collect()
    )
    assert len(permutation_counts) == 24 and all(
        400 < n < 600 for _, n in permutation_counts
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    files_before = set(os.listdir(get_shared_dir(spark)))
    written = write_shards(
        make_documents(spark, EDGE_CASE_ROWS), str(tmp_path / "out"), 3
    ).toArrow()
    assert set(os.listdir(get_shared_dir(spark))) == files_before
    assert_rows(written.select(["doc_id", "text"]), EDGE_CASE_ROWS)
    assert_balanced_and_contiguous(written, 3)
    assert_extra_columns_preserved(written)
    for file in tmp_path.glob("out/shard=*/*.parquet"):
        assert (np.diff(pq.read_table(file)["slot"]) == 1).all()


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(600).selectExpr(
        "id AS doc_id", "'same' AS text", "'old' AS slot"
    )
    baseline = collect_rows(shuffle_into_shards(docs, 1, seed=1, bucket_bytes=20_000))
    assert baseline == collect_rows(
        shuffle_into_shards(docs.repartition(5), 1, 1, bucket_bytes=20_000)
    )
    assert baseline != collect_rows(
        shuffle_into_shards(docs, 1, seed=2, bucket_bytes=20_000)
    )
    assert (
        abs(np.corrcoef([(row[0], row[-1]) for row in baseline], rowvar=False)[0, 1])
        < 0.15
    )


def test_heavily_duplicated_rows_do_not_skew_partitions(spark, no_broadcast):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'copy' AS text"
    )
    shuffled = (
        shuffle_into_shards(docs, 10)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert_balanced_and_contiguous(shuffled, 10)
    assert shuffled["doc_id"].null_count == 1000
    assert max(Counter(shuffled["task"].to_pylist()).values()) < 400


def test_texts_are_shuffled_once_without_python_udfs(spark, corpus_dir):
    shuffled = shuffle_into_shards(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), 4
    )
    assert_scalable(shuffled)
    assert len(re.findall(r"\) Exchange\nInput .*record", explain_plan(shuffled))) == 1
    assert not re.search("Python|Arrow|Pandas", explain_plan(shuffled))


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(make_documents(spark, []), str(tmp_path / "out"), 3).isEmpty()


def test_query_returns_every_document(spark, corpus_dir, sample):
    result = shuffled_shards(spark, corpus_dir).toArrow()
    texts = {row["doc_id"]: row["text"].encode() for row in sample("documents")}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows(result.select(["doc_id", "size", "text_crc32", "law"]), expected)
    assert_balanced_and_contiguous(result, 40)
