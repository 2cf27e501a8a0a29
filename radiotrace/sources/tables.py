"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radiotrace.scaling.joins import get_shuffle_partitions
from radiotrace.schemas import TABLE_SCHEMAS

BATCH_BYTES_PER_TASK = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, so that a job can validate it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that processes each file once, regardless of its age."""
    options = stream_options(spark, batch_bytes, max_files_per_batch)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**options)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def stream_options(
    spark: SparkSession,
    batch_bytes: int | None = None,
    max_files_per_batch: int | None = None,
) -> dict[str, str]:
    """Build file source options that include old files and limit the micro-batch size.

    By default, Spark skips files a week older than the newest one and processes any backlog as a
    single batch, which must be redone in full after a failure. With these options, a batch contains
    whole files totalling at most ``batch_bytes``, or one larger file. Spark allows only one limit,
    so ``max_files_per_batch`` replaces the byte limit.
    """
    if batch_bytes and max_files_per_batch:
        raise ValueError(
            "A batch can be limited in bytes or in files, but not in both."
        )
    rate_limit = {"maxBytesPerTrigger": str(batch_bytes or default_batch_bytes(spark))}
    if max_files_per_batch:
        rate_limit = {"maxFilesPerTrigger": str(max_files_per_batch)}
    return {"maxFileAge": "36500d", **rate_limit}


def default_batch_bytes(spark: SparkSession) -> int:
    """Return a batch size large enough to saturate the cluster but small enough to retry."""
    n_tasks = max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    return n_tasks * BATCH_BYTES_PER_TASK
