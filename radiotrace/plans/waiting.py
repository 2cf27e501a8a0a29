"""Storage for pending detections, whose bird has not been added to the roster yet.

Foreign and misread tags stay pending indefinitely, so the table keeps growing and must not be
re-evaluated on every roster read. The last applied deployment spans are therefore stored with it.
No pending row falls within those spans, so only a new or changed deployment can admit rows to the
main store, and only rows for its own tag, which are looked up through the index.

Admitted rows are not deleted from their files immediately, since that would rewrite the foreign
tags' rows on the same dates for every bird added. Instead, they are recorded as tombstones in a
separate table, and a date is compacted once at least half its rows have been admitted, so
compaction never rewrites more rows than were admitted. A date is compacted earlier only if a
deployment covering its admitted rows is withdrawn. Rows whose date is compacted at admission time
need no tombstone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.operators.roster import build_deployment_spans, flag_deployed_by_spans
from radiotrace.scaling.joins import subtract_rows
from radiotrace.scaling.pruning import collect_distinct_dates, filter_by_dates
from radiotrace.schemas import DETECTION_COLUMNS
from radiotrace.session import Stage, run_concurrently, staging
from radiotrace.sources.store import STORE_SORT_COLUMNS, DetectionStore
from radiotrace.sources.versions import AppendOnlyTable
from radiotrace.study import Study

_SPANS_SCHEMA = "tag_id string, start bigint, stop bigint"


class PendingDetectionStore:
    """Holds detections back from the main store until a roster deployment covers them.

    Pending rows are in ``FOLDER/waiting`` and the last applied spans in ``FOLDER/deployments``.
    ``FOLDER/admitted`` holds tombstones for rows that were admitted but not yet compacted away.
    """

    def __init__(self, store: DetectionStore, folder: str, study: Study) -> None:
        self.store = store
        self.study = study
        self._rows = DetectionStore(store.spark, f"{folder}/waiting")
        self._admitted = DetectionStore(store.spark, f"{folder}/admitted")
        self._spans = AppendOnlyTable(
            store.spark, f"{folder}/deployments", _SPANS_SCHEMA
        )

    @property
    def is_in_use(self) -> bool:
        """Whether any detections have been processed yet."""
        return bool(self._rows.versions.current())

    def read(self) -> DataFrame:
        """Return the pending detections, excluding tombstoned rows."""
        dates = collect_distinct_dates(self._admitted.read(), "utc_date")
        unaffected = self._rows.read().filter(
            ~F.col("utc_date").isin(dates) | F.isnull("utc_date")
        )
        return unaffected.union(self._left_on(self._rows.read(), dates))

    def apply_roster(self, roster: DataFrame) -> DataFrame:
        """Move pending rows covered by the roster to the store and return the newly inserted rows.

        If no deployment has changed since the last call, no pending rows are read and nothing is
        written. Rows are written to the store before they leave the pending table, and the roster
        is recorded as applied only after both steps, so a crash at any point loses no data.
        Shortening a deployment does not delete stored rows; use a backfill for that.
        """
        added_parts = []
        flag_columns = ("present", "applied")
        with staging(self.store.spark) as stage:
            spans = stage(
                build_deployment_spans(roster, self.study)
                .selectExpr("*", "true AS present", "false AS applied")
                .union(self._spans.read().selectExpr("*", "false", "true"))
                .groupBy("tag_id", "start", "stop")
                .agg(
                    F.expr("any(present) AS present"), F.expr("any(applied) AS applied")
                )
            )
            has_new_spans, has_removed_spans = spans.selectExpr(
                "any(NOT applied)", "any(NOT present)"
            ).first()
            if has_new_spans and self.is_in_use:
                added_parts = self._admit(
                    spans.filter("NOT applied").drop(*flag_columns), stage
                )
            if has_removed_spans and self._admitted.versions.current():
                # Clear tombstones of rows no longer covered, so they can be pending again if resent.
                flagged = flag_deployed_by_spans(
                    self._admitted.read(), spans.filter("present").drop(*flag_columns)
                )
                dates = collect_distinct_dates(
                    flagged.filter("NOT deployed"), "utc_date"
                )
                self._sweep(self._rows.read(), dates)
            if has_new_spans or has_removed_spans:
                self._spans.replace(spans.filter("present"))
        return self.store.read_parts(added_parts).select(*DETECTION_COLUMNS)

    def store_or_hold(self, detections: DataFrame) -> None:
        """Store detections covered by the last applied roster and hold the rest as pending."""
        with staging(self.store.spark) as stage:
            flagged = stage(flag_deployed_by_spans(detections, self._spans.read()))
            targets = {"deployed": self.store, "NOT deployed": self._rows}
            write_tasks = [
                partial(target.add_written, flagged.filter(predicate))
                for predicate, target in targets.items()
            ]
            run_concurrently(self.store.spark, write_tasks)

    def _admit(self, spans: DataFrame, stage: Stage) -> list[str]:
        tag_bounds = spans.groupBy("tag_id").agg(
            F.expr("min(start) AS start"), F.expr("max(stop) AS stop")
        )
        overlaps = (
            "unix_micros(latest_ping) >= start AND unix_micros(first_ping) < stop"
        )
        index = self._rows.index()
        index_entries = index.join(tag_bounds, "tag_id").filter(overlaps)
        admitted = stage(
            flag_deployed_by_spans(
                self._rows.read_indexed(index_entries), spans
            ).filter("deployed")
        )
        dates = collect_distinct_dates(admitted, "utc_date")
        if not dates:
            return []
        added_part = self.store.add_written(admitted)
        all_admitted = admitted.drop("deployed").union(
            _filter_outside_spans(self._admitted.read(), spans)
        )
        compact_dates = _find_dates_to_compact(
            *(filter_by_dates(df, "utc_date", dates) for df in (index, all_admitted))
        )
        if tombstone_dates := sorted(set(dates) - set(compact_dates)):
            self._admitted.add_written(
                filter_by_dates(admitted, "utc_date", tombstone_dates)
            )
        if compact_dates:
            self._sweep(
                _filter_outside_spans(
                    filter_by_dates(self._rows.read(), "utc_date", compact_dates), spans
                ),
                compact_dates,
            )
        return [added_part]

    def _left_on(self, pending: DataFrame, dates: Sequence[date]) -> DataFrame:
        tables = pending, self._admitted.read()
        return subtract_rows(
            *(filter_by_dates(df, "utc_date", dates) for df in tables),
            STORE_SORT_COLUMNS,
        )

    def _sweep(self, pending: DataFrame, dates: Sequence[date]) -> None:
        """Compact the given dates, keeping only the rows of ``pending`` that have no tombstone.

        Tombstones are deleted last, since an orphaned tombstone is harmless.
        """
        if dates:
            existing = filter_by_dates(self._rows.read(), "utc_date", dates)
            tombstones = filter_by_dates(self._admitted.read(), "utc_date", dates)
            self._rows.amend(
                self._left_on(pending, dates), tombstones.limit(0), existing
            )
            self._admitted.amend(tombstones.limit(0), tombstones.limit(0), tombstones)


def _filter_outside_spans(detections: DataFrame, spans: DataFrame) -> DataFrame:
    return (
        flag_deployed_by_spans(detections, spans)
        .filter("NOT deployed")
        .drop("deployed")
    )


def _find_dates_to_compact(index_entries: DataFrame, admitted: DataFrame) -> list[date]:
    total_counts = index_entries.groupBy("utc_date").agg(F.expr("sum(count) AS n_held"))
    counts = total_counts.join(admitted.groupBy("utc_date").count(), "utc_date")
    return collect_distinct_dates(counts.filter("2 * count >= n_held"), "utc_date")
