"""Repartitioning by row count, so that task size stays constant as a table grows.

Spark sizes tasks by compressed bytes, and a ping is twenty times larger in memory than in Parquet.
An aggregation that keeps nearly every row would therefore hold tens of millions of rows in the scan
task and spill. Such inputs are repartitioned by row count first and aggregated after the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 750_000
_MIN_ROWS_PER_TASK = 25_000


def compute_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return enough tasks to stay within ``ROWS_PER_TASK``, or more if cores would be idle."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / ROWS_PER_TASK), usable_cores, 1)


def in_ranges(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition by ``order``, so grouping by a superset of these columns needs no shuffle.

    The input is counted and sampled first, so it should be cheap to scan.
    """
    return rows.repartitionByRange(
        compute_num_tasks(rows.sparkSession, rows.count()), *order
    )


def distinct_in_ranges(
    rows: DataFrame, *order: str, highest: str | None = None
) -> DataFrame:
    """Deduplicate null-safely, leaving rows range-partitioned and locally sorted by ``order``.

    A single sort serves both the deduplication and a later write in that order, so each task holds
    its rows only once. With ``distinct`` it would also hold them in two hash tables.

    Args:
        highest: A column excluded from the comparison. Among duplicates, the row with the highest
            value in this column is kept.
    """
    other_cols = [name for name in rows.columns if name not in (*order, highest)]
    window = Window.partitionBy(*order, *other_cols).orderBy(
        F.desc(highest) if highest else F.lit(0)
    )
    # Adding zero normalizes -0.0 to 0.0, as grouping does, so any duplicate gives the same result.
    normalized_floats = {
        name: F.col(name) + 0
        for name, dtype in rows.dtypes
        if dtype in ("float", "double")
    }
    return (
        in_ranges(rows, *order)
        .withColumn("_copy_no", F.row_number().over(window))
        .filter("_copy_no = 1")
        .drop("_copy_no")
        .withColumns(normalized_floats)
    )
