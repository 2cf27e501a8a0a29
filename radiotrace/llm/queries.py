"""Queries that run each operator on a full table in a data directory and summarise results per row.

The tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html), ``conversations`` (conv_id, turn, role, text), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import operator
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.llm import bpe, language, quality, quality_classifier, whitening
from radiotrace.llm.chat import render_maximal_conversations
from radiotrace.llm.clustering import summarise_clusters, k_means
from radiotrace.llm.decontamination import measure_contamination
from radiotrace.llm.matrices import quantise
from radiotrace.llm.near_duplicates import assign_duplicate_classes
from radiotrace.llm.ngram_scoring import score_documents
from radiotrace.llm.positional_index import build_index
from radiotrace.llm.sharding import write_shards
from radiotrace.llm.token_counts import count_tokens
from radiotrace.llm.url_filter import apply_url_rules, create_rule_table
from radiotrace.session import staged, new_scratch_dir
from radiotrace.sources.tables import read_table_with_inferred_schema

N_SHARDS = 40
CONTEXT_TOKENS = 1024
# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Embeddings are quantised to an integer grid so that their sums are exact.
GRID_SCALE = 64
GRID_OFFSET = 1_000_000


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 40 shuffled shards with equal row counts and return the manifest."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    return write_shards(
        docs, output_dir or new_scratch_dir(spark), N_SHARDS
    ).selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 16L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the documents and report each one's matched benchmark items and overlap in words."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    index = build_index(docs, output_dir or new_scratch_dir(spark))
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return measure_contamination(
        index, read_table_with_inferred_schema(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to its aliases' rules."""
    pages = read_table_with_inferred_schema(spark, data_dir, "pages")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    scores = score_documents(
        read_table_with_inferred_schema(spark, data_dir, "documents"), order=3
    )
    known_ngram_exprs = (
        f"n_known[{i}] AS known_{prefix}grams"
        for i, prefix in enumerate(["uni", "bi", "tri"])
    )
    return scores.selectExpr(
        "doc_id", "n_words", "log10_score", "perplexity", *known_ngram_exprs
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and whether it fails either base rule or passes all rules."""
    report = [
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    ]
    columns = {measure: F.col(measure.__name__) for measure in report}
    base_rejections = (
        rule.rejects(*map(columns.get, rule.measures)) for rule in quality.BASE_RULES
    )
    return quality.apply_quality_rules(
        read_table_with_inferred_schema(spark, data_dir, "documents"), report=report
    ).select(
        "doc_id",
        *columns.values(),
        reduce(operator.or_, base_rejections).alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    return bpe.decode(bpe.encode(docs, tokenizer), tokenizer).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents into classes, each identified by its lowest id."""
    classes = assign_duplicate_classes(
        read_table_with_inferred_schema(spark, data_dir, "documents")
    )
    return classes.select("doc_id", "class_id", "class_size")


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop conversations that are snapshots of another and render the rest as training text."""
    return render_maximal_conversations(
        read_table_with_inferred_schema(spark, data_dir, "conversations")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` quarter."""
    docs = read_table_with_inferred_schema(spark, data_dir, "documents")
    predictions = language.identify(docs, language.train(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    return count_tokens(
        read_table_with_inferred_schema(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(octet_length(nvl(text, ''))) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's whitened coordinate on each of the top 32 principal components.

    Each row also has the component's explained variance ratio, the overall error against the
    identity matrix, and ``deviation``: the vector's exact squared distance from the mean, times
    ``n`` squared, or null if that overflows a long. A vector is dropped if ``whitening.fit`` cannot
    use it, or if one of its elements is too large to quantise.
    """
    shifted_vector = F.transform(
        quantise(F.col("embedding"), GRID_SCALE), lambda x: x + GRID_OFFSET
    )
    embeddings = read_table_with_inferred_schema(spark, data_dir, "embeddings")
    points = staged(embeddings.select("vec_id", shifted_vector.alias("x")))
    model = whitening.fit(points, n_components=32, vector="x")
    points = points.filter(model.accepts(F.col("x")))
    whitened = whitening.whiten(points, model, vector="x")
    dimension_sums = (
        points.select(F.posexplode("x")).groupBy("pos").agg(F.try_sum("col"))
    )
    sums = _array_literal(
        [total for _, total in sorted(dimension_sums.collect())], "long"
    )
    n = F.lit(model.n_rows).cast("long")
    scaled_diffs = F.zip_with(
        "x", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    deviation = F.aggregate(
        scaled_diffs, n * 0, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    coordinates = whitened.withColumn("deviation", deviation).select(
        "*", F.posexplode("whitened")
    )
    return coordinates.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(_array_literal(model.explained.tolist(), "double"), "pos").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(whitened, model)).alias("identity_error"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the ``held_out`` third."""
    docs, labels = (
        read_table_with_inferred_schema(spark, data_dir, name)
        for name in ("documents", "labels")
    )
    doc_stats = staged(quality_classifier.measure(docs))
    is_held_out = held_out(parts=3, part=1)
    model = quality_classifier.train(doc_stats, labels.filter(~is_held_out))
    return doc_stats.select(
        "doc_id",
        is_held_out.alias("held_out"),
        model.score(F.col("statistics")).alias("score"),
    ).withColumn("predicted", F.expr("int(score >= 0.5)"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=16, three iterations) and return assignments, inertias and centroid digests.

    An inertia that overflows a long is null.
    """
    embeddings = read_table_with_inferred_schema(spark, data_dir, "embeddings")
    clustering = k_means(embeddings, k=16, width=64, rounds=3, scale=GRID_SCALE, seed=1)
    inertia_by_cluster = dict(
        summarise_clusters(clustering.assignments)
        .select("cluster", "inertia")
        .collect()
    )
    inertias = [
        str(inertia_by_cluster.get(cluster, 0))
        for cluster in range(len(clustering.centroids))
    ]
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.withColumns(
        {
            "cluster_inertia": F.get(_array_literal(inertias, "long"), "cluster"),
            "inertia": F.lit(str(sum(map(int, inertias)))).try_cast("long"),
            "centroid_sha256": F.get(_array_literal(digests, "string"), "cluster"),
        }
    )


def held_out(parts: int = 4, part: int = 2) -> Column:
    """Return whether a document is in the holdout split. A null id is never held out."""
    return F.expr(f"crc32(string(doc_id)) % {parts} <=> {part}")


def _array_literal(values: list, element_type: str) -> Column:
    return F.lit(values).try_cast(f"array<{element_type}>")
