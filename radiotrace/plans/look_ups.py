"""Tag lookups that use the store's index to read only the relevant dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.operators import sightings
from radiotrace.operators.roster import filter_active_entries
from radiotrace.operators.tracking import get_tracked_pings
from radiotrace.sources.store import (
    DetectionStore,
    explode_local_dates,
    get_tag_extents,
)
from radiotrace.study import Study


def read_final_windows(
    store: DetectionStore,
    roster: DataFrame,
    study: Study,
    unit: str,
    tags: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``sightings.get_final_window_pings`` for active tags, optionally limited to ``tags``."""
    index = store.index()
    if tags is not None:
        index = index.filter(F.col("tag_id").isin(list(tags)))
    days = _get_detection_dates(index, roster, study)
    last_days = days.groupBy("tag_id").agg(F.expr("max(local_date) AS local_date"))
    pings = _read_tracked_pings_for_days(last_days, store, index, roster, study)
    return sightings.get_final_window_pings(pings, study.zone, unit)


def run_look_ups(
    store: DetectionStore,
    roster: DataFrame,
    requests: DataFrame,
    node_map: DataFrame,
    study: Study,
    unit: str,
) -> DataFrame:
    """Run ``sightings.look_up_final_windows`` for each requested ``tag_id`` and ``check_date``."""
    requested_days = (
        requests.selectExpr("tag_id", "check_date AS day").dropna().distinct()
    )
    index = store.index().join(requested_days, "tag_id", "left_semi")
    detection_days = _get_detection_dates(index, roster, study).withColumn(
        "day", F.col("local_date")
    )
    last_days = (
        detection_days.unionByName(requested_days, allowMissingColumns=True)
        .selectExpr(
            "*", "max(local_date) OVER (PARTITION BY tag_id ORDER BY day) AS last_heard"
        )
        .filter("local_date IS NULL")
        .selectExpr("tag_id", "last_heard AS local_date")
    )
    pings = _read_tracked_pings_for_days(
        last_days, store, index, roster, study, reuse=True
    )
    return sightings.look_up_final_windows(pings, requests, node_map, study.zone, unit)


def _get_detection_dates(
    index: DataFrame, roster: DataFrame, study: Study
) -> DataFrame:
    """Return the local dates on which each active tag has a stored ping."""
    active_tags = (
        filter_active_entries(roster, study.season).select("tag_id").distinct()
    )
    days = (
        explode_local_dates(index, study.zone).select("tag_id", "local_date").distinct()
    )
    return days.join(active_tags, "tag_id", "left_semi")


def _read_tracked_pings_for_days(
    days: DataFrame,
    store: DetectionStore,
    index: DataFrame,
    roster: DataFrame,
    study: Study,
    reuse: bool = False,
) -> DataFrame:
    """Read tracked pings for the given tag-days, plus the rest of the UTC dates they overlap."""
    entries = explode_local_dates(index, study.zone).join(
        days, ["tag_id", "local_date"], "left_semi"
    )
    stored_pings = store.read_indexed(entries)
    return get_tracked_pings(
        stored_pings, roster, study, reuse=reuse, extents=get_tag_extents(index)
    )
