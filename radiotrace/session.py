"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from radiotrace.sources.folders import temporary_folder

Result = TypeVar("Result")
Stage = Callable[[DataFrame], DataFrame]

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Performance tuning only. Results do not depend on these settings, including the session time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
}
_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A feed batch generates more classes than the default limit of 100, and later batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
# Prevents a race in which threads overriding the same setting restore each other's value.
_listing_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the recommended settings the cluster has not configured.

    Omit ``master`` under spark-submit. ``settings`` take precedence over all other configuration.
    """
    settings = {**_STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("radiotrace").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not cluster_conf.contains(name) and name not in settings:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Where the setting is absent a local session gets a temporary folder. A cluster gets an error,
    because a folder on one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="radiotrace-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/radiotrace-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(table.sparkSession)
    return table.checkpoint()


def staged(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. Prefer this to ``checkpoint`` for large data or in loops.

    Downstream reads get column pruning and accurate size statistics. A checkpoint would inherit
    its plan's size estimate, which compounds with every iteration of a loop containing a join.
    """
    return _materialize_to_parquet(table, new_scratch_dir(table.sparkSession))


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``staged`` whose output is deleted when the context exits."""
    with temporary_folder(spark, get_shared_dir(spark)) as staging_dir:
        yield lambda table: _materialize_to_parquet(
            table, f"{staging_dir}/{uuid.uuid4().hex}"
        )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def listing_on_all_cores(spark: SparkSession) -> Iterator[None]:
    """Make readers created in this context list files with one task per core, not one per path."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _listing_lock, settings(
        spark, {conf_key: str(spark.sparkContext.defaultParallelism)}
    ):
        yield


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions in a thread pool to make use of otherwise idle cores."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _materialize_to_parquet(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
