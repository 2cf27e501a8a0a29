"""Parse dirty CSV station logs and roster sheets into typed DataFrames.

The ``parse_`` functions take *documents*: rows of ``file_name`` and ``body``. A malformed cell
becomes null and never causes its row or file to be dropped. A file on disk that cannot be read in
full, such as a truncated gzip file, is skipped entirely without affecting other files.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.functions.clock import parse_date, parse_utc
from radiotrace.functions.text import (
    clean_cell,
    split_csv_cells,
    split_csv_records,
    detect_file_kind,
    parse_number,
    strip_bom,
)
from radiotrace.scaling.buckets import repartition_if_underparallelized
from radiotrace.scaling.joins import fits_broadcast, join_lookup
from radiotrace.scaling.sequences import with_row_number
from radiotrace.session import staged
from radiotrace.sources.files import (
    inspect_files,
    list_files,
    read_documents,
    source_file_name,
)
from radiotrace.sources.lines import (
    WHOLE_LINE_CSV_OPTIONS,
    split_into_batches,
    read_lines,
    split_off_small_files,
)
from radiotrace.sources.tables import stream_options

Layout = Sequence[tuple[str, str, str]]

# Layout entries are (header, column, type). Raw files are mapped by position, the rest by header.
RAW_LAYOUT = (
    ("Time", "ping_time", "timestamp"),
    ("RadioId", "radio_id", "bigint"),
    ("TagId", "tag_id", "string"),
    ("TagRSSI", "tag_rssi", "double"),
    ("NodeId", "node_id", "string"),
    ("Validated", "validated", "int"),
)
HEALTH_LAYOUT = (
    ("NodeId", "node_id", "string"),
    ("Longitude", "longitude", "double"),
    ("Latitude", "latitude", "double"),
)
FULL_HEALTH_LAYOUT = (
    ("Time", "report_time", "timestamp"),
    *HEALTH_LAYOUT,
    ("Battery", "battery_volts", "double"),
)
ROSTER_LAYOUT = (
    ("tag_id", "tag_id", "string"),
    ("date", "deploy_date", "date"),
    ("time", "deploy_time", "string"),
    ("longitude", "longitude", "double"),
    ("latitude", "latitude", "double"),
    ("species", "species", "string"),
    ("sex", "sex", "string"),
    ("nest_id", "nest_id", "string"),
    ("est_fledge_date", "est_fledge_date", "date"),
    ("notes", "notes", "string"),
    ("recovered_on", "recovered_on", "string"),
)
REQUEST_LAYOUT = (("tag_id", "tag_id", "string"), ("date", "check_date", "date"))

_RECORDS_PER_CHUNK = 10_000
_PARSERS = {"timestamp": parse_utc, "date": parse_date, "double": parse_number}
_HADOOP_CHECKSUM_PATTERN = r"(\A|/)\.[^/]*\.crc\z"

_log = logging.getLogger(__name__)


def parse_raw_files(documents: DataFrame) -> DataFrame:
    """Parse detections from the raw files in ``documents``, keeping the source ``file_name``."""
    return _to_raw_detections(
        _rows(_split_records(_filter_by_kind(documents, "raw"), multiline=False))
    )


def parse_health_files(documents: DataFrame) -> DataFrame:
    """Parse GPS reports from the node-health files in ``documents``, matching columns by header."""
    files = _split_records(_filter_by_kind(documents, "node_health"), multiline=False)
    return _select_by_header(files, HEALTH_LAYOUT).drop("record_no")


def parse_health_reports(documents: DataFrame) -> DataFrame:
    """Like ``parse_health_files``, but also return the report time, battery level and raw ``line``.

    For lines that are not valid reports, ``problem`` holds the reason.
    """
    files = _split_records(_filter_by_kind(documents, "node_health"), multiline=False)
    problem_sql = (
        "CASE WHEN transform(cells, cell -> trim(cell)) = header THEN 'repeats the header'"
        " WHEN node_id IS NULL THEN 'lacks a node' END"
    )
    return (
        _select_by_header(
            files, FULL_HEALTH_LAYOUT, "record AS line", "cells", "header"
        )
        .withColumn("problem", F.expr(problem_sql))
        .drop("record_no", "cells", "header")
    )


def find_health_file_problems(
    documents: DataFrame, layout: Layout = HEALTH_LAYOUT
) -> DataFrame:
    """Return ``file_name`` and ``problem`` for each required column a node-health file lacks."""
    required_headers = F.lit([header for header, _, _ in layout])
    return (
        _split_records(_filter_by_kind(documents, "node_health"), multiline=False)
        .select(
            "file_name",
            F.explode(F.array_except(required_headers, _parse_header())).alias(
                "header"
            ),
        )
        .selectExpr("file_name", "concat('lacks column ', header) AS problem")
    )


def parse_roster_files(documents: DataFrame) -> DataFrame:
    """Parse roster entries with ``record_no`` from ``.csv`` documents. Missing columns are null."""
    sheets = documents.filter("endswith(file_name, '.csv')")
    return _select_by_header(_split_records(sheets, multiline=True), ROSTER_LAYOUT)


def read_roster_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read a roster from a CSV file or folder, numbering entries by file name, then record."""
    entries = parse_roster_files(read_documents(spark, path))
    roster = with_row_number(entries, ["file_name", "record_no"], "roster_row")
    return roster.withColumn("station_id", F.expr("bigint(NULL)")).drop(
        "file_name", "record_no"
    )


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV lookup requests (``tag_id``, ``date``) with ``file_name`` and ``record_no``."""
    return _select_by_header(
        _split_records(read_documents(spark, path), multiline=True), REQUEST_LAYOUT
    )


def read_raw_logs(
    batch: DataFrame, folder: str, scratch: str | None = None
) -> DataFrame:
    """Read detections from a batch of raw files, regardless of file name. See ``read_lines``."""
    return _to_raw_detections(_parse_csv_lines(read_lines(batch, folder, scratch)))


def read_raw_folder(
    spark: SparkSession, folder: str, files: DataFrame | None = None
) -> DataFrame:
    """Read detections from all files under a folder, skipping unreadable ones with a warning.

    Args:
        files: Precomputed file listing. If omitted, the folder is listed.
    """
    files = list_files(spark, folder) if files is None else files
    return _read_valid_files(files, folder, read_raw_logs)


def read_health_folder(
    spark: SparkSession,
    folder: str,
    months: Sequence[str],
    files: DataFrame | None = None,
) -> DataFrame:
    """Read GPS reports from the node-health files dated in one of ``months`` (``yyyy-MM``).

    Args:
        files: Precomputed file listing. If omitted, the folder is listed.
    """
    files = list_files(spark, folder) if files is None else files
    in_months = F.col("file_path").rlike(
        "|".join(re.escape(f"{month}-") for month in months)
    )
    health_files = files.filter(
        in_months & (detect_file_kind("file_path") == "node_health")
    )
    return _read_valid_files(health_files, folder, _read_health_batch)


def stream_raw_folder(
    spark: SparkSession,
    folder: str,
    batch_bytes: int | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream detections from a folder of raw files, reading each file once and in full.

    Uses Spark's file source, which ignores names starting with ``_`` or ``.`` as in-progress
    writes and fails on a corrupt file. ``RawFolderFeed`` quarantines corrupt files instead.
    """
    options = stream_options(spark, batch_bytes, max_files_per_batch)
    lines = spark.readStream.options(**WHOLE_LINE_CSV_OPTIONS, **options).csv(
        folder, "line string"
    )
    return _to_raw_detections(
        _parse_csv_lines(lines.withColumn("file_name", source_file_name()))
    )


def _read_valid_files(
    files: DataFrame, folder: str, read_batch: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    inspected = inspect_files(
        files.filter(~F.col("file_path").rlike(_HADOOP_CHECKSUM_PATTERN)), folder
    )
    unreadable_files, valid_files = (
        inspected.filter(f"problem IS {check}") for check in ("NOT NULL", "NULL")
    )
    n_unreadable, example_path = unreadable_files.selectExpr(
        "count(*)", "min(file_path)"
    ).first()
    if n_unreadable:
        _log.warning(
            "Skipped %d unreadable files in %s, such as %s",
            n_unreadable,
            folder,
            example_path,
        )
    small_files, remaining_files = split_off_small_files(valid_files)
    batches = split_into_batches(remaining_files)
    if len(batches) <= 1:
        return read_batch(valid_files, folder)
    if small_files is not None:
        batches.append(small_files)
    return reduce(
        DataFrame.union, (staged(read_batch(batch, folder)) for batch in batches)
    )


def _read_health_batch(batch: DataFrame, folder: str) -> DataFrame:
    headers = batch.selectExpr("file_path AS file_name", "array(header) AS records")
    column_positions = _with_column_positions(headers, HEALTH_LAYOUT).select(
        "file_name", "places"
    )
    can_broadcast = fits_broadcast(batch.select("file_path", "header"))
    rows = _parse_csv_lines(read_lines(batch, folder))
    # Use file size as a proxy for row count, so detecting skew doesn't need another scan of every file.
    file_sizes = batch.selectExpr("file_path AS file_name", "size_bytes + 1 AS count")
    join_options = {"small": can_broadcast, "counts": file_sizes}
    joined = join_lookup(
        rows, column_positions, ["file_name"], spread_by="record", **join_options
    )
    return _select_by_position(joined, HEALTH_LAYOUT)


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    records = lines.withColumn(
        "record", F.explode(split_csv_records(F.col("line"), multiline=False))
    )
    return records.withColumn("cells", split_csv_cells(F.col("record")))


def _to_raw_detections(rows: DataFrame) -> DataFrame:
    cell_exprs = [
        f"get(cells, {i}) AS {column}" for i, (_, column, _) in enumerate(RAW_LAYOUT)
    ]
    return _cast_columns(rows.selectExpr("file_name", *cell_exprs), RAW_LAYOUT)


def _filter_by_kind(documents: DataFrame, kind: str) -> DataFrame:
    return documents.filter(detect_file_kind("file_name") == kind)


def _split_records(documents: DataFrame, multiline: bool) -> DataFrame:
    records = split_csv_records(strip_bom("body"), multiline)
    return documents.select("file_name", records.alias("records"))


def _parse_header() -> Column:
    return F.transform(split_csv_cells(F.get("records", 0)), lambda cell: F.trim(cell))


def _rows(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode non-header records into rows of ``cells``, chunking large files for parallelism."""
    chunk_sql = f"slice(records, first + 2, {_RECORDS_PER_CHUNK})"
    offsets_sql = f"sequence(0, greatest(size(records), 0), {_RECORDS_PER_CHUNK})"
    chunks = files.selectExpr(
        "file_name",
        *extra_cols,
        f"inline(transform({offsets_sql}, first -> struct(first, {chunk_sql}))) AS (first, chunk)",
    )
    return (
        repartition_if_underparallelized(chunks, "file_name", "first")
        .selectExpr(
            "file_name", *extra_cols, "first", "posexplode(chunk) AS (place, record)"
        )
        .withColumns(
            {
                "record_no": F.expr("first + place"),
                "cells": split_csv_cells(F.col("record")),
            }
        )
    )


def _select_by_header(files: DataFrame, layout: Layout, *extra_cols: str) -> DataFrame:
    rows = _rows(_with_column_positions(files, layout), "places", "header")
    return _select_by_position(rows, layout, "record_no", *extra_cols)


def _with_column_positions(files: DataFrame, layout: Layout) -> DataFrame:
    """Add each file's parsed ``header`` and the indices of the layout's columns as ``places``."""
    positions_sql = ", ".join(
        f"int(array_position(header, '{header}')) - 1" for header, _, _ in layout
    )
    return files.withColumn("header", _parse_header()).withColumn(
        "places", F.expr(f"array({positions_sql})")
    )


def _select_by_position(rows: DataFrame, layout: Layout, *extra_cols: str) -> DataFrame:
    cell_exprs = [
        f"get(cells, places[{i}]) AS {column}"
        for i, (_, column, _) in enumerate(layout)
    ]
    return _cast_columns(rows.selectExpr("file_name", *extra_cols, *cell_exprs), layout)


def _cast_columns(df: DataFrame, layout: Layout) -> DataFrame:
    def cast_column(column: str, dtype: str) -> Column:
        if dtype == "string":
            return clean_cell(column)
        return (
            _PARSERS[dtype](F.trim(column))
            if dtype in _PARSERS
            else F.trim(column).try_cast(dtype)
        )

    return df.withColumns(
        {column: cast_column(column, dtype) for _, column, dtype in layout}
    )
