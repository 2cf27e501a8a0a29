"""Helpers for distributing expensive per-row or per-group work evenly across tasks."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Sequence
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from radiotrace.scaling.joins import get_shuffle_partitions

ROWS_PER_BUCKET = 250_000


def apply_in_buckets(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    func: Callable[..., pd.DataFrame],
    schema: str,
    rows_worth_a_task: int = 25_000,
) -> DataFrame:
    """Apply a pandas function to hash buckets that each contain many complete groups.

    With tiny groups, one call per group would be dominated by Python overhead. The bucket count
    scales with ``n_rows``, the table's row count; the caller must bound the size of each group.
    Python workers are expensive to start, so an extra core is used only if it would receive at
    least ``rows_worth_a_task`` rows.

    String columns are passed to ``func`` as bytes, because pandas truncates strings at a NUL
    character when grouping.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        math.ceil(n_rows / ROWS_PER_BUCKET),
        min(n_cores, n_rows // rows_worth_a_task),
        1,
    )
    n_tasks = min(n_buckets, max(n_cores, get_shuffle_partitions(df.sparkSession)))
    bucket_func = shipped(func)
    output_schema = StructType.fromDDL(schema)
    string_cols = [
        field.name for field in output_schema if field.dataType == StringType()
    ]
    udf_schema = StructType(
        [
            StructField(f.name, BinaryType()) if f.name in string_cols else f
            for f in output_schema
        ]
    )
    return (
        df.withColumns(
            {c: F.expr(f"binary({c})") for c, dtype in df.dtypes if dtype == "string"}
        )
        .withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int"))
        .repartitionById(n_tasks, "_bucket")
        .groupBy("_bucket")
        .applyInPandas(lambda pdf: bucket_func(pdf.drop(columns="_bucket")), udf_schema)
        .withColumns({c: F.expr(f"string({c})") for c in string_cols})
    )


def shipped(function: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors don't need this package."""
    base_func = function.func if isinstance(function, partial) else function
    cloudpickle.register_pickle_by_value(sys.modules[base_func.__module__])
    return function


def repartition_if_underparallelized(df: DataFrame, *spread_by: str) -> DataFrame:
    """Repartition a batch input before expensive parsing if it has fewer partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores, *spread_by)
