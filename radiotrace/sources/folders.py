"""Folder and marker file helpers for any Hadoop file system that Spark can resolve."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's direct children, excluding Hadoop checksum files; empty if it is missing."""
    file_system, path = _get_fs_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return [
        name for name in names if not (name.startswith(".") and name.endswith(".crc"))
    ]


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named subfolder of ``parent`` and delete only that subfolder on exit."""
    folder = f"{parent}/radiotrace-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def create_marker(spark: SparkSession, file: str, text: str = "") -> None:
    """Atomically create a marker file with the given text, failing if it already exists."""
    file_system, path = _get_fs_and_path(spark, file)
    if not text:
        file_system.create(path, False).close()
        return
    _, temp_path = _get_fs_and_path(
        spark, f"{file.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path, False)) as out:
        out.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(file)


def read_marker(spark: SparkSession, file: str) -> str | None:
    """Return the text of a marker file, or None if it does not exist."""
    file_system, path = _get_fs_and_path(spark, file)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def resolve_location(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    """Return the scheme, authority and absolute path that Spark resolves a folder to."""
    file_system, path = _get_fs_and_path(spark, folder)
    uri = file_system.makeQualified(path).toUri()
    return uri.getScheme(), uri.getAuthority() or "", uri.getPath()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
