"""Write, copy, list and inspect whole files with explicit control over their names.

Spark's writers generate their own file names and append line terminators, and its listings skip
empty files and names that start with ``_`` or ``.``. These jobs therefore run on the executors
through Arrow's file systems (local, HDFS, S3, GCS, Azure). They stream bytes and never load a whole
file into memory.
"""

from __future__ import annotations

import codecs
import hashlib
import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import cache, partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from radiotrace.scaling.buckets import shipped
from radiotrace.scaling.joins import get_shuffle_partitions
from radiotrace.session import checkpoint
from radiotrace.sources.folders import create_folder, resolve_location

NOT_FOUND = "not found"
LISTING_BATCH_SIZE = 10_000

_CHUNK_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 16
_TEMP_FILE_MARKER = ".draft-"
_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
_INSPECTION_SCHEMA = pa.schema(
    [*_LISTING_SCHEMA, ("zipped", pa.bool_())]
    + [(name, pa.string()) for name in ("header", "sha256", "problem")]
)
_BLOCK_SCHEMA = pa.schema({"file_path": pa.string(), "text": pa.string()})
_WHITESPACE_BYTES = bytes(range(ord(" ") + 1))
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_GZIP_MAGIC = b"\x1f\x8b"
_ENCODED_NAME_DIR = ".renamed/"
_INVALID_SEGMENT_PATTERN = r"\A\.{0,2}\z|[/\x00]"
_MAX_SEGMENT_LENGTH = 255


def build_file_path(folder: Column | str, name: Column | str) -> Column:
    """Build the relative path of a file in a subfolder: ``FOLDER/NAME``.

    To prevent path traversal, a name that is not a valid path segment, such as ``../x``, is
    hex-encoded and placed under ``FOLDER.renamed`` instead.
    """
    plain = F.concat(F.lit("/"), name)
    encoded = F.concat(F.lit(_ENCODED_NAME_DIR), to_hex_path(name))
    return F.concat(
        folder, F.when(is_valid_path_segment(name), plain).otherwise(encoded)
    )


def is_valid_path_segment(name: Column | str) -> Column:
    """Check whether a name is valid as a single path segment."""
    return ~F.rlike(name, F.lit(_INVALID_SEGMENT_PATTERN)) & (
        F.octet_length(name) <= _MAX_SEGMENT_LENGTH
    )


def split_file_path(file_path: str) -> dict[str, Column]:
    """Split a path from ``build_file_path`` back into its ``folder`` and ``file_name``."""
    folder, encoded_marker, remainder = (
        F.regexp_extract(
            file_path,
            rf"(?s)\A([^/]*?)(?:({re.escape(_ENCODED_NAME_DIR)})|/)(.*)",
            group,
        )
        for group in (1, 2, 3)
    )
    name = F.when(encoded_marker == "", remainder).otherwise(from_hex_path(remainder))
    return {"folder": folder, "file_name": name}


def to_hex_path(text: Column | str) -> Column:
    """Hex-encode text as a relative path that is safe for every file system and reader."""
    return F.concat(F.regexp_replace(F.hex(text), ".{200}", "$0/"), F.lit("x"))


def from_hex_path(path: Column) -> Column:
    """Decode a path from ``to_hex_path``, ignoring any suffix appended after encoding."""
    return F.unhex(F.translate(F.substring_index(path, "x", 1), "/", "")).cast("string")


def write_files(
    fragments: DataFrame,
    folder: str,
    header: str = "",
    separator: str = "",
    footer: str = "",
) -> DataFrame:
    """Write rows of ``file_path`` and ``text``, as UTF-8 or bytes, to files under a folder.

    The fragments of a file must be contiguous within one partition, because they are streamed
    rather than collected. Each file is written under a temporary name and renamed once complete,
    and existing files are skipped. Task retries and reruns therefore produce neither partial files
    nor duplicates.

    Returns:
        ``file_path`` and ``size_bytes`` of every file, as found on disk after the write.
    """
    create_folder(fragments.sparkSession, folder)
    write_fn = partial(
        shipped(_write_partition),
        uri=_qualified_uri(fragments.sparkSession, folder),
        frame=(header.encode(), separator.encode(), footer.encode()),
    )
    binary_fragments = fragments.selectExpr("file_path", "CAST(text AS binary) AS text")
    return checkpoint(
        binary_fragments.mapInArrow(write_fn, from_arrow_schema(_LISTING_SCHEMA))
    )


def copy_files(files: DataFrame, source: str, folder: str) -> DataFrame:
    """Copy each row's ``source_path`` under ``source`` to its ``file_path`` under ``folder``.

    The write guarantees and result schema are those of ``write_files``. A non-null ``sha256`` is
    verified during the copy. Files that fail this check or no longer exist are skipped and omitted
    from the result.
    """
    spark = files.sparkSession
    create_folder(spark, folder)
    copy_fn = partial(
        shipped(_copy_partition),
        source=_qualified_uri(spark, source),
        uri=_qualified_uri(spark, folder),
    )
    files_to_copy = _repartition_files(
        files.select("file_path", "source_path", "sha256")
    )
    return checkpoint(
        files_to_copy.mapInArrow(copy_fn, from_arrow_schema(_LISTING_SCHEMA))
    )


def list_files(
    spark: SparkSession, folder: str, page: int = LISTING_BATCH_SIZE
) -> DataFrame:
    """Recursively list the relative ``file_path`` and ``size_bytes`` of all files under a folder.

    The folders at each depth are distributed across tasks, which emit ``page`` names per batch.
    No names are collected to the driver. A mounted folder is also read incrementally, whereas Arrow
    fetches the full listing of a remote folder at once. A missing folder yields an empty result.
    """
    list_fn = partial(
        shipped(_list_partition), uri=_qualified_uri(spark, folder), page=page
    )
    folders = spark.range(0, 1, 1, 1).selectExpr("'' AS file_path")
    listings = []
    while True:
        listings.append(
            checkpoint(folders.mapInArrow(list_fn, from_arrow_schema(_LISTING_SCHEMA)))
        )
        subfolders = listings[-1].where("size_bytes IS NULL").select("file_path")
        if subfolders.isEmpty():
            return reduce(DataFrame.union, listings).where("size_bytes IS NOT NULL")
        folders = _repartition_files(subfolders)


def inspect_files(files: DataFrame, folder: str, digests: bool = False) -> DataFrame:
    """Check whether each ``file_path`` under a folder is fully readable.

    Gzip files are detected by their magic bytes rather than their extension, and are fully
    decompressed to verify their integrity.

    Returns:
        ``file_path``, ``size_bytes``, ``zipped``, ``header`` (the first non-blank line), ``sha256``
        (only if ``digests`` is set) and ``problem`` (null for a readable file).
    """
    uri = _qualified_uri(files.sparkSession, folder)
    inspect_fn = partial(shipped(_inspect_partition), uri=uri, digests=digests)
    paths = _repartition_files(files.select("file_path"))
    return checkpoint(
        paths.mapInArrow(inspect_fn, from_arrow_schema(_INSPECTION_SCHEMA))
    )


def read_blocks(files: DataFrame, folder: str) -> DataFrame:
    """Read each inspected ``file_path`` as ``text`` blocks of whole lines, skipping the header.

    Paths are never collected to the driver, so this scales to any number of files. Each file is
    read by a single task, however.
    """
    read_fn = partial(
        shipped(_read_partition), uri=_qualified_uri(files.sparkSession, folder)
    )
    paths = _repartition_files(files.select("file_path", "zipped"))
    return paths.mapInArrow(read_fn, from_arrow_schema(_BLOCK_SCHEMA))


def read_documents(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the non-empty files under a folder that match a glob as ``file_name`` and ``body``."""
    documents = spark.read.text(
        folder, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return documents.select(
        source_file_name().alias("file_name"), F.col("value").alias("body")
    )


def source_file_name() -> Column:
    """Return the name of a row's source file, decoded because Spark reports it URL-encoded."""
    return _decode_uri_part(F.col("_metadata.file_name"))


def source_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the path of a row's source file, relative to an ancestor folder."""
    depth = resolve_location(spark, folder)[2].rstrip("/").count("/")
    prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/"
    return _decode_uri_part(F.regexp_replace("_metadata.file_path", prefix_pattern, ""))


def _decode_uri_part(uri_part: Column) -> Column:
    return F.url_decode(F.replace(uri_part, F.lit("+"), F.lit("%2B")))


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition to a fixed count, since row size does not reflect the work needed per file."""
    return files.repartition(get_shuffle_partitions(files.sparkSession), "file_path")


def _qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI, since executors would resolve a bare path to local disk."""
    scheme, authority, path = resolve_location(spark, folder)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"


class _FileChangedError(Exception):
    """Raised when a file was modified or deleted after it was inspected."""


class _FolderFileSystem:
    """Executor-side file system rooted at a folder. All paths are relative to that root."""

    def __init__(self, uri: str) -> None:
        self.file_system, self.root = pyarrow.fs.FileSystem.from_uri(uri)
        self._create_dir = cache(self.file_system.create_dir)

    def open(self, path: str) -> pa.NativeFile:
        return self.file_system.open_input_file(f"{self.root}/{path}")

    def create(self, path: str, chunks: Iterable[bytes]) -> dict:
        """Write a file if it does not exist, and return its ``file_path`` and ``size_bytes``."""
        target = f"{self.root}/{path}"
        if not self.file_system.get_file_info(target).is_file:
            self._create_dir(posixpath.dirname(target))
            temp_path = (
                f"{posixpath.dirname(target)}/{_TEMP_FILE_MARKER}{uuid.uuid4().hex}"
            )
            try:
                with self.file_system.open_output_stream(
                    temp_path, buffer_size=1 << 16
                ) as out:
                    out.writelines(chunks)
            except _FileChangedError:
                self.file_system.delete_file(temp_path)
                raise
            self.file_system.move(temp_path, target)
        return {
            "file_path": path,
            "size_bytes": self.file_system.get_file_info(target).size,
        }

    def children(self, path: str) -> Iterator[tuple[str, int | None]]:
        """Yield the name and size of each direct child of a folder; subfolders have size None."""
        folder = f"{self.root}/{path}"
        if not isinstance(self.file_system, pyarrow.fs.LocalFileSystem):
            selector = pyarrow.fs.FileSelector(folder, allow_not_found=True)
            for info in self.file_system.get_file_info(selector):
                yield info.base_name, info.size if info.is_file else None
        elif os.path.isdir(folder):
            with os.scandir(folder) as entries:
                for entry in entries:
                    with suppress(FileNotFoundError):
                        size = None if entry.is_dir() else entry.stat().st_size
                        yield os.fsencode(entry.name).decode(errors="replace"), size


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema, batch_size: int
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _iter_chunks(file: pa.NativeFile | io.BufferedReader) -> Iterator[bytes]:
    return iter(partial(file.read, _CHUNK_BYTES), b"")


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, frame: tuple[bytes, bytes, bytes]
) -> Iterator[pa.RecordBatch]:
    fs, (header, separator, footer) = _FolderFileSystem(uri), frame

    def iter_content(fragments: Iterator[tuple]) -> Iterator[bytes]:
        yield header
        for i, (_, text) in enumerate(fragments):
            yield separator + text if i else text
        yield footer

    rows_by_path = groupby(_rows(batches), key=itemgetter(0))
    written_files = (
        fs.create(path, iter_content(fragments)) for path, fragments in rows_by_path
    )
    return _to_record_batches(written_files, _LISTING_SCHEMA, LISTING_BATCH_SIZE)


def _copy_partition(
    batches: Iterator[pa.RecordBatch], source: str, uri: str
) -> Iterator[pa.RecordBatch]:
    source_fs = _FolderFileSystem(source)
    target_fs = _FolderFileSystem(uri)

    def read_and_verify(path: str, sha256: str | None) -> Iterator[bytes]:
        digest = hashlib.sha256()
        try:
            with source_fs.open(path) as file:
                for chunk in _iter_chunks(file):
                    digest.update(chunk)
                    yield chunk
        except FileNotFoundError:
            raise _FileChangedError from None
        if sha256 not in (None, digest.hexdigest()):
            raise _FileChangedError

    def copy_all() -> Iterator[dict]:
        for path, source_path, sha256 in _rows(batches):
            with suppress(_FileChangedError):
                yield target_fs.create(path, read_and_verify(source_path, sha256))

    return _to_record_batches(copy_all(), _LISTING_SCHEMA, LISTING_BATCH_SIZE)


def _list_partition(
    batches: Iterator[pa.RecordBatch], uri: str, page: int
) -> Iterator[pa.RecordBatch]:
    fs = _FolderFileSystem(uri)
    is_temp_file = re.compile(re.escape(_TEMP_FILE_MARKER) + "[0-9a-f]{32}").fullmatch
    entries = (
        {"file_path": posixpath.join(parent, name), "size_bytes": size}
        for (parent,) in _rows(batches)
        for name, size in fs.children(parent)
        if not is_temp_file(name)
    )
    return _to_record_batches(entries, _LISTING_SCHEMA, page)


def _inspect_partition(
    batches: Iterator[pa.RecordBatch], uri: str, digests: bool
) -> Iterator[pa.RecordBatch]:
    fs = _FolderFileSystem(uri)

    def inspect_path(path: str) -> dict:
        result = {"file_path": path}
        try:
            with fs.open(path) as file:
                for name, value in _inspect_file(file, digests):
                    result[name] = value
        except FileNotFoundError:
            result["problem"] = NOT_FOUND
        except OSError as error:
            result["problem"] = (
                f"{'damaged gzip' if result.get('zipped') else 'unreadable'}: {error}"
            )
        return result

    return _to_record_batches(
        (inspect_path(path) for (path,) in _rows(batches)), _INSPECTION_SCHEMA, 100
    )


def _read_partition(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs = _FolderFileSystem(uri)

    def iter_blocks() -> Iterator[dict]:
        for path, is_gzip in _rows(batches):
            with fs.open(path) as file:
                reader = io.BufferedReader(
                    pa.CompressedInputStream(file, "gzip") if is_gzip else file
                )
                header = reader.readline().removeprefix(codecs.BOM_UTF8)
                while header and not header.strip(_WHITESPACE_BYTES):
                    header = reader.readline()
                while block := reader.read(_BLOCK_BYTES) + reader.readline():
                    yield {"file_path": path, "text": block.decode(errors="replace")}

    return _to_record_batches(iter_blocks(), _BLOCK_SCHEMA, 200)


def _inspect_file(file: pa.NativeFile, digests: bool) -> Iterator[tuple[str, object]]:
    """Yield metadata fields one at a time, so a corrupt file still gives partial results."""
    yield "size_bytes", file.size()
    if digests:
        yield "sha256", hashlib.file_digest(file, "sha256").hexdigest()
    is_gzip = file.read_at(len(_GZIP_MAGIC), 0) == _GZIP_MAGIC
    yield "zipped", is_gzip
    file.seek(0)
    reader = io.BufferedReader(
        pa.CompressedInputStream(file, "gzip") if is_gzip else file
    )
    lines = iter(partial(reader.readline, _CHUNK_BYTES), b"")
    decoded_lines = (
        line.decode("utf-8-sig", "replace").rstrip("\r\n") for line in lines
    )
    yield "header", next(
        (line for line in decoded_lines if max(line, default=" ") > " "), ""
    )
    while is_gzip and reader.read(_CHUNK_BYTES):
        pass
