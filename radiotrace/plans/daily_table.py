"""Incrementally maintained table of daily activity.

Each tag-day is stored with a ``basis`` fingerprint covering the stored pings that could fall on
that day, the time zone, and the end of the warm-up if it overlaps the day. Current fingerprints are
computed from the store's index without reading any pings. Days with an unchanged fingerprint are
reused, and only the others are read. This handles new and late files, a late first ping that shifts
the warm-up, backfills, compactions, and tags added to or removed from the roster.

Pings for the days a report shows in detail (recent days and each tag's last day) are persisted
between runs too. Otherwise, the last date of every silent tag would be reread daily.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.functions.clock import local_date, shift_timestamp
from radiotrace.functions.signal import ACTIVITY_COLUMNS
from radiotrace.operators.activity import aggregate_daily_activity
from radiotrace.operators.roster import filter_active_entries
from radiotrace.operators.tracking import get_tracked_pings
from radiotrace.scaling.joins import fits_broadcast, join_lookup, apply_bloom_filter
from radiotrace.schemas import DETECTION_COLUMNS, DETECTIONS_SCHEMA
from radiotrace.session import run_concurrently, staging
from radiotrace.sources.store import (
    DetectionStore,
    explode_local_dates,
    get_tag_extents,
)
from radiotrace.sources.tables import empty_table
from radiotrace.sources.versions import VersionLog
from radiotrace.study import Study

_TAG_DAY_KEYS = ["tag_id", "local_date"]
_TABLE_SCHEMAS = {
    "days": (
        "tag_id string, local_date date, n_before bigint, n_pings bigint, n_nodes bigint, "
        "sd_rssi double, basis bigint, detailed boolean, report_day date"
    ),
    "pings": f"{DETECTIONS_SCHEMA}, local_date date",
}


class DailyTable(NamedTuple):
    """The output of ``refresh_daily_table``.

    Attributes:
        days: Pings, nodes and signal spread per active tag and local date, except the report day.
        changes: Days whose ``n_pings`` differs from ``n_before``, the count in the previous
            version. Either may be 0, for a day that was added or removed.
        pings: The tracked pings for the study's recent days and each tag's last day.
    """

    days: DataFrame
    changes: DataFrame
    pings: DataFrame


def refresh_daily_table(
    store: DetectionStore, roster: DataFrame, folder: str, study: Study
) -> DailyTable:
    """Incrementally refresh the table in ``folder``, reading only days that may have changed.

    The result matches a full recompute, and the write is atomic. A rerun for the same report day
    with no new data writes nothing and returns the previous result.
    """
    versions = VersionLog(store.spark, folder)
    index = store.index()
    days, pings = _read_latest_version(store.spark, versions)
    with staging(store.spark) as stage:
        day_diff = stage(_diff_days(days, _get_current_days(index, roster, study)))
        needs_update = F.expr(
            f"stale OR basis IS NULL OR report_day <> DATE '{study.report_day}'"
        )
        if not versions.current() or not day_diff.filter(needs_update).isEmpty():
            reloaded_pings = _read_stale_pings(
                store, index, day_diff.filter("stale"), study
            )
            _write_version(day_diff, pings, reloaded_pings, versions, study)
    days, pings = _read_latest_version(store.spark, versions)
    reported = days.filter("local_date <> report_day")
    return DailyTable(
        reported.filter("n_pings > 0").select(*_TAG_DAY_KEYS, *ACTIVITY_COLUMNS),
        reported.filter("n_pings <> n_before").select(
            *_TAG_DAY_KEYS, "n_before", *ACTIVITY_COLUMNS
        ),
        get_tracked_pings(
            pings.drop("local_date"), roster, study, extents=get_tag_extents(index)
        ),
    )


def _read_latest_version(spark: SparkSession, versions: VersionLog) -> list[DataFrame]:
    if not versions.current():
        return [empty_table(spark, schema) for schema in _TABLE_SCHEMAS.values()]
    path = versions.latest_path()
    return [
        spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in _TABLE_SCHEMAS.items()
    ]


def _get_current_days(index: DataFrame, roster: DataFrame, study: Study) -> DataFrame:
    """Return each day an active tag was detected, with its ``basis`` and ``detailed`` flag."""
    tags = (
        get_tag_extents(index)
        .join(
            filter_active_entries(roster, study.season).select("tag_id").distinct(),
            "tag_id",
        )
        .select(
            "tag_id",
            shift_timestamp("first_ping", study.warm_up).alias("warm_until"),
            "latest_ping",
        )
    )
    warm_up_cutoff = F.expr("if(first_ping <= warm_until, warm_until, NULL)")
    is_recent = F.col("local_date").between(
        study.days_back(study.recent_days), study.yesterday
    )
    is_last_day = F.col("local_date") == local_date("latest_ping", study.zone)
    return (
        explode_local_dates(index, study.zone)
        .groupBy(*_TAG_DAY_KEYS)
        .agg(
            F.expr("sum(count) AS count"),
            F.expr("sum(checksum) AS checksum"),
            F.expr("min(first_ping) AS first_ping"),
        )
        .join(tags, "tag_id")
        .select(
            *_TAG_DAY_KEYS,
            "count",
            "warm_until",
            F.xxhash64("count", "checksum", F.lit(study.zone), warm_up_cutoff).alias(
                "basis"
            ),
            (is_recent | is_last_day).alias("detailed"),
        )
    )


def _diff_days(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Join previous and current days and flag ``stale`` ones. Removed days have null ``basis``."""
    renames = {"basis": "old_basis", "detailed": "was_detailed"}
    is_stale = "basis IS NOT NULL AND (NOT basis <=> old_basis OR detailed AND NOT was_detailed)"
    return (
        previous.filter("basis IS NOT NULL")
        .withColumnsRenamed(renames)
        .join(current, _TAG_DAY_KEYS, "full")
        .withColumn("stale", F.expr(is_stale))
    )


def _read_stale_pings(
    store: DetectionStore, index: DataFrame, stale_days: DataFrame, study: Study
) -> DataFrame:
    """Read the pings for stale days and add ``local_date``. May include pings from other days."""
    entries = explode_local_dates(index, study.zone).join(
        stale_days, _TAG_DAY_KEYS, "left_semi"
    )
    stored_pings = store.read_indexed(entries, exact=False)
    return stored_pings.withColumn("local_date", local_date("ping_time", study.zone))


def _aggregate_activity_for_days(pings: DataFrame, days: DataFrame) -> DataFrame:
    """Aggregate activity for the given days into a ``new`` struct column.

    The result may include partial aggregates for other days of the same tags. Pings are joined only
    to the per-tag warm-up cutoffs, not the much larger days table, so they can be pre-aggregated
    before any shuffle.
    """
    tags = days.groupBy("tag_id", "warm_until").agg(F.expr("sum(count) AS count"))
    activity = aggregate_daily_activity(_exclude_warm_up(pings, tags, ["tag_id"]))
    return activity.select(*_TAG_DAY_KEYS, F.struct(*ACTIVITY_COLUMNS).alias("new"))


def _filter_pings_for_days(pings: DataFrame, days: DataFrame) -> DataFrame:
    """Return the tracked pings for exactly the given days."""
    days = days.select(*_TAG_DAY_KEYS, "count", "warm_until")
    can_broadcast = fits_broadcast(days)
    candidates = (
        pings
        if can_broadcast
        else apply_bloom_filter(pings, days, ", ".join(_TAG_DAY_KEYS))
    )
    return _exclude_warm_up(candidates, days, _TAG_DAY_KEYS, can_broadcast).select(
        *DETECTION_COLUMNS, "local_date"
    )


def _exclude_warm_up(
    pings: DataFrame, cutoffs: DataFrame, keys: list[str], small: bool | None = None
) -> DataFrame:
    after_warm_up = F.expr("ping_time > warm_until")
    return join_lookup(
        pings,
        cutoffs,
        keys,
        spread_by="ping_time",
        condition=after_warm_up,
        small=small,
        counts=cutoffs,
    )


def _write_version(
    day_diff: DataFrame,
    saved_pings: DataFrame,
    reloaded_pings: DataFrame,
    versions: VersionLog,
    study: Study,
) -> None:
    recomputed = _aggregate_activity_for_days(reloaded_pings, day_diff.filter("stale"))
    is_reusable = "basis IS NOT NULL AND NOT stale"
    days = day_diff.join(recomputed, _TAG_DAY_KEYS, "left").selectExpr(
        *_TAG_DAY_KEYS,
        "if(local_date <> report_day, n_pings, 0) AS n_before",
        f"if({is_reusable}, n_pings, nvl(new.n_pings, 0)) AS n_pings",
        f"if({is_reusable}, n_nodes, nvl(new.n_nodes, 0)) AS n_nodes",
        f"if({is_reusable}, sd_rssi, new.sd_rssi) AS sd_rssi",
        "basis",
        "detailed",
        f"DATE '{study.report_day}' AS report_day",
    )
    reused_days = day_diff.filter(f"detailed AND {is_reusable}").select(
        *_TAG_DAY_KEYS, "count"
    )
    saved_pings = join_lookup(
        saved_pings,
        reused_days,
        _TAG_DAY_KEYS,
        "left_semi",
        spread_by="ping_time",
        counts=reused_days,
    )
    pings = saved_pings.union(
        _filter_pings_for_days(reloaded_pings, day_diff.filter("stale AND detailed"))
    )
    with versions.write() as path:
        tables = {"days": days, "pings": pings.hint("rebalance")}
        writes = [
            partial(df.write.parquet, f"{path}/{name}") for name, df in tables.items()
        ]
        run_concurrently(versions.spark, writes)
