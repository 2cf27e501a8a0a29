"""Read a given set of station files with Spark's native reader, regardless of their names.

Spark treats some names as hidden files or glob patterns, and infers the compression codec from the
extension. A file that it would skip or misread is first copied to a safe name; all other files are
read in place.

The native reader has a per-file overhead on the driver, which dominates when there are many small
files. In that case tasks read the small files directly, and Spark splits their text into the same
lines.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.session import listing_on_all_cores, new_scratch_dir
from radiotrace.sources.files import (
    copy_files,
    from_hex_path,
    read_blocks,
    source_file_path,
    to_hex_path,
)
from radiotrace.sources.tables import empty_table, default_batch_bytes

FILES_PER_BATCH = 20_000
MANY_SMALL_FILES_THRESHOLD = 500
# The CSV reader only skips the header and returns whole lines, so one parser splits all fields.
WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "lineSep": "\n",
    "sep": "\uffff",
    "quote": "\ufffe",
}

_SMALL_FILE_BYTES = 4 << 20
_SAFE_PATH_PATTERN = r"\A(?:[A-Za-z0-9][\w .+=()-]*+(?:/|\z))++\z"
# Suffixes that make Spark select a compression codec or treat a file as still being copied.
_SPECIAL_SUFFIX_PATTERN = (
    r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd|_COPYING_)\z"
)


def split_into_batches(
    files: DataFrame, max_bytes: int | None = None, max_files: int = FILES_PER_BATCH
) -> list[DataFrame]:
    """Hash-partition files into enough batches that the average batch is within both limits.

    Spark plans a scan file by file on the driver, so a backlog must be processed in batches.
    """
    n_files, n_bytes = files.selectExpr("count(*)", "nvl(sum(size_bytes), 0)").first()
    n_batches_by_size = math.ceil(
        n_bytes / (max_bytes or default_batch_bytes(files.sparkSession))
    )
    n_batches = max(min(n_batches_by_size, n_files), math.ceil(n_files / max_files))
    return [
        files.filter(f"pmod(xxhash64(file_path), {n_batches}) = {i}")
        for i in range(n_batches)
    ]


def split_off_small_files(files: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Return the small files and the remaining files, or ``(None, files)`` if few are small.

    Small files that are split off are exempt from the limit on files per batch.
    """
    is_small = F.col("size_bytes") <= _SMALL_FILE_BYTES
    if files.filter(is_small).count() < MANY_SMALL_FILES_THRESHOLD:
        return None, files
    return files.filter(is_small), files.filter(~is_small)


def read_lines(
    batch: DataFrame, folder: str, scratch_dir: str | None = None
) -> DataFrame:
    """Read each ``line`` after the header, with its file's relative path as ``file_name``.

    Large uncompressed files are split across tasks. Invalid UTF-8 bytes are read as U+FFFD.

    Args:
        batch: One batch from ``split_into_batches`` of files that passed ``inspect_files``.
        scratch_dir: A new folder for any copied files. It must exist for as long as the result is
            being read.
    """
    spark = batch.sparkSession
    small_files, batch = split_off_small_files(batch)

    def scan(paths: list[str], file_name: Column) -> DataFrame:
        reader = spark.read.options(**WHOLE_LINE_CSV_OPTIONS, recursiveFileLookup=True)
        with listing_on_all_cores(spark):
            return reader.csv(paths, "line string").select(
                file_name.alias("file_name"), "line"
            )

    path = F.col("file_path")
    is_gzip = F.col("zipped")
    suffix_matches_codec = F.when(is_gzip, path.endswith(".gz")).otherwise(
        ~path.rlike(_SPECIAL_SUFFIX_PATTERN)
    )
    is_safe = path.rlike(_SAFE_PATH_PATTERN) & suffix_matches_codec
    safe_paths_agg = F.collect_list(F.when(is_safe, path))
    safe_paths, n_unsafe = batch.select(safe_paths_agg, F.count_if(~is_safe)).first()
    scans = [empty_table(spark, "file_name string, line string")]
    if small_files is not None:
        lines = read_blocks(small_files, folder).select(
            "file_path", F.explode(F.split("text", "\n"))
        )
        scans.append(lines.filter(F.col("col").rlike(r"[^\x00- ]")))
    if safe_paths:
        scans.append(
            scan(
                [f"{folder}/{path}" for path in safe_paths],
                source_file_path(spark, folder),
            )
        )
    if n_unsafe:
        scratch_dir = scratch_dir or new_scratch_dir(spark)
        encoded_path = F.concat(to_hex_path(path), F.when(is_gzip, ".gz").otherwise(""))
        unsafe_files = batch.filter(~is_safe).withColumns(
            {"source_path": path, "file_path": encoded_path}
        )
        if copy_files(unsafe_files, folder, scratch_dir).count() < n_unsafe:
            raise FileNotFoundError(
                f"Files in {folder} changed while they were being read."
            )
        scans.append(
            scan([scratch_dir], from_hex_path(source_file_path(spark, scratch_dir)))
        )
    return reduce(DataFrame.union, scans)
