"""Filter, deduplicate and tokenise raw documents for language model training.

    spark-submit corpus_pipeline.py TABLES OUT

``TABLES`` contains ``documents.parquet`` and ``benchmark.parquet``. Each stage reads the previous
stage's output from ``spark.checkpoint.dir``, so losing an executor recomputes only part of a stage.

Every stage except the last filters rows and preserves all columns, regardless of name. Texts are
not truncated, a null id is treated like any other id, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.llm import bpe, language, quality
from radiotrace.llm.decontamination import drop_contaminated
from radiotrace.llm.near_duplicates import drop_near_duplicates
from radiotrace.session import build_session, staged, staging
from radiotrace.sources.tables import read_table_with_inferred_schema


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on rows with a ``lang`` and drop texts in unknown languages.

    Null texts and texts without letters are dropped. If no row has a ``lang``, all other texts are
    kept; otherwise a missing ``lang`` on a kept row is filled with the predicted language.
    """
    return language.filter_by_language(docs, language.train(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail a quality rule, including null and empty texts."""
    return quality.filter_by_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(
        docs, read_table_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; a null text has no tokens.

    ``lossless`` flags whether the tokens decode back to the text. Existing columns with these
    names are overwritten.
    """
    encoded_df = bpe.encode_with_round_trip_check(docs).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_copy),
    ("decontamination", drop_benchmark_quotes),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the last stage's output is retained."""
    docs = read_table_with_inferred_schema(spark, sf_dir, "documents")
    *filter_stages, (_, final_transform) = STAGES
    with staging(spark) as stage:
        for _, transform in filter_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return staged(final_transform(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.tables).write.parquet(arguments.out)
