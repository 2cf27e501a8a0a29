"""Detection store maintenance: audits, backfills and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.operators.cleaning import (
    reconcile_row_counts,
    deduplicate_detections,
    get_rejected_rows,
    prepare_detections,
)
from radiotrace.operators.roster import flag_deployed
from radiotrace.scaling.joins import subtract_rows
from radiotrace.schemas import DETECTION_COLUMNS
from radiotrace.sources.store import DetectionStore
from radiotrace.sources.versions import publish
from radiotrace.study import Study


def audit_raw_rows(
    raw: DataFrame, roster: DataFrame, quarantine_path: str, study: Study
) -> DataFrame:
    """Publish rejected raw rows to a quarantine folder and reconcile row counts per file."""
    return reconcile_row_counts(
        raw, publish(get_rejected_rows(raw, roster, study), quarantine_path)
    )


def compute_growth_by_date(store: DetectionStore, added_part: str) -> DataFrame:
    """Return row counts per UTC date: before ``added_part``, added by it, and the current total."""
    added_counts = (
        store.read_parts([added_part])
        .groupBy("utc_date")
        .agg(F.expr("count(*) AS n_added"))
    )
    return (
        store.read()
        .groupBy("utc_date")
        .agg(F.expr("count(*) AS n_after"))
        .join(added_counts, "utc_date", "left")
        .fillna(0)
        .selectExpr("utc_date", "n_after - n_added AS n_before", "n_added", "n_after")
    )


def backfill(
    store: DetectionStore,
    raw: DataFrame,
    roster: DataFrame,
    change_log: str,
    study: Study,
) -> DataFrame:
    """Reconcile a store with an edited roster, using the raw rows it was loaded from.

    All changes, including deleted rows, are published to ``change_log`` before the store is
    rewritten, so every deletion has an audit record.

    Returns:
        One row per change, with its ``action``: ``insert`` or ``delete``.
    """
    stored = store.read()
    flagged = flag_deployed(stored, roster, study)
    inserts = subtract_rows(prepare_detections(raw, roster, study), stored)
    changes = publish(
        inserts.selectExpr("'insert' AS action", "*").union(
            flagged.filter("NOT deployed").selectExpr("'delete'", *DETECTION_COLUMNS)
        ),
        change_log,
    )
    store.amend(
        flagged.filter("deployed"), changes.filter("action = 'insert'"), changes
    )
    return changes


def compact(store: DetectionStore, change_log: str) -> DataFrame:
    """Deduplicate rows from overlapping files, keeping the strongest signal per ping and node.

    Returns:
        The retained row from each group of duplicates, as published to ``change_log``.
    """
    stored = store.read()
    changes = publish(
        deduplicate_detections(stored).filter("n_removed > 0"), change_log
    )
    unchanged = stored.join(changes, ["ping_time", "tag_id", "node_id"], "left_anti")
    store.amend(unchanged, changes, changes)
    return changes
