"""Detect and remove training documents that contain benchmark text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.llm.positional_index import (
    build_index,
    get_indexed_documents,
    search_phrases,
    extract_words,
)
from radiotrace.llm.rows import let, text_key, text_or_empty
from radiotrace.scaling.joins import join_lookup
from radiotrace.session import Stage, get_shared_dir, staged, staging
from radiotrace.sources.folders import temporary_folder

WINDOW_WORDS = 10


def build_benchmark_windows(
    benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's sliding windows of ``window_size`` words as search phrases.

    The integer ``item_id`` becomes the ``phrase_id``. An item shorter than ``window_size`` produces
    one window, and an item with no words produces none.
    """

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_size + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(words, start, window_size))

    return benchmark.select(
        F.col("item_id").cast("long").alias("phrase_id"),
        F.explode(let(extract_words(text_or_empty()), build_windows)).alias("terms"),
    ).filter("size(terms) > 0")


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 2,
    stage: Stage = staged,
) -> DataFrame:
    """Measure the benchmark overlap of every row in an indexed corpus.

    Each row is evaluated on its own full text, even if its id is null or duplicated. Null or empty
    text has no words and is never contaminated, nor is any text if the benchmark is empty. Items
    with the same id are treated as one item. Items with a null id count towards matched words but
    are omitted from ``item_ids``. Other columns are ignored, and an empty corpus returns no rows.

    Returns:
        ``doc_id``, ``text_key``, ``n_words``; ``n_hit``, the number of words covered by exact
        window matches; ``item_ids``, the items with an exact match; ``contaminated``, whether there
        is any exact match; and ``n_near``, the number of words covered by matches with up to
        ``slop`` inserted words.
    """
    matches = search_phrases(
        index, build_benchmark_windows(benchmark, window_size), slop, stage=stage
    )
    preceding_rows = (
        Window.partitionBy("segment", "document")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered_words(end: Column) -> Column:
        return F.greatest(
            end - F.greatest("start", F.max(end).over(preceding_rows)), F.lit(0)
        )

    match_stats = (
        matches.withColumns(
            {
                "hit": count_newly_covered_words(F.expr("if(gaps = 0, `end`, 0)")),
                "near": count_newly_covered_words(F.col("end")),
            }
        )
        .groupBy("segment", "document")
        .agg(
            F.expr("sum(hit) AS n_hit"),
            F.expr("sum(near) AS n_near"),
            F.expr(
                "sort_array(collect_set(if(gaps = 0, phrase_id, NULL))) AS item_ids"
            ),
        )
    )
    return (
        get_indexed_documents(index)
        .join(match_stats, ["segment", "document"], "left")
        .selectExpr(
            "doc_id",
            "text_key",
            "n_words",
            "nvl(n_hit, 0) AS n_hit",
            "nvl(item_ids, array()) AS item_ids",
            "nvl(n_hit, 0) > 0 AS contaminated",
            "nvl(n_near, 0) AS n_near",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows that contain an exact match of any benchmark window, preserving all columns.

    Each row is evaluated on its full text. Rows with null or empty text are kept, and empty input
    returns no rows.
    """
    spark = docs.sparkSession
    with temporary_folder(spark, get_shared_dir(spark)) as temp_dir, staging(
        spark
    ) as stage:
        index = build_index(docs, f"{temp_dir}/index")
        report = measure_contamination(
            index, benchmark, window_size, slop=0, stage=stage
        )
        key_counts = staged(report.groupBy("text_key", "contaminated").count())
    keyed_docs = docs.select(
        F.struct("*").alias("record"), text_key().alias("text_key")
    )
    contaminated_keys = key_counts.filter("contaminated").select("text_key")
    return join_lookup(
        keyed_docs,
        contaminated_keys,
        ["text_key"],
        "left_anti",
        spread_by="record.doc_id",
        counts=key_counts,
    ).select("record.*")
