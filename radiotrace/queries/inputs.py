"""Input readers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from radiotrace.operators.roster import get_active_tags
from radiotrace.operators.tracking import get_tracked_pings
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.tables import read_table, read_tables
from radiotrace.study import Study


def read_tracked(
    spark: SparkSession,
    data_dir: str,
    study: Study,
    *,
    tags: Sequence[str] | None = None,
    reuse: bool = False,
) -> DataFrame:
    """Read the tracked pings from ``data_dir``; see ``get_tracked_pings``."""
    detections, roster = read_tables(spark, data_dir, "detection_store", "tag_roster")
    return get_tracked_pings(detections, roster, study, tags=tags, reuse=reuse)


def read_active_tags(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read the tags that are still deployed from ``data_dir``; see ``get_active_tags``."""
    return get_active_tags(read_table(spark, data_dir, "tag_roster"), study.season)


def open_store(
    spark: SparkSession, data_dir: str, folder: str, *, drop_repeats: bool = False
) -> DetectionStore:
    """Open the store at ``<folder>/store``, seeded from the ``detection_store`` table on first use.

    Args:
        drop_repeats: Drop duplicate rows from the seed table, as required for a merge. Jobs that
            audit the stored rows read the table unchanged.
    """
    history = read_table(spark, data_dir, "detection_store")
    return DetectionStore(spark, f"{folder}/store", history, drop_repeats=drop_repeats)
