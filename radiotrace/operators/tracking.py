"""Tracked pings: the base table for all bird analyses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import local_date, local_time, shift_timestamp
from radiotrace.functions.signal import ping_range_aggregates
from radiotrace.operators.roster import (
    TAG_DETAIL_COLUMNS,
    filter_active_entries,
    get_active_tags,
)
from radiotrace.scaling.joins import fits_broadcast, join_lookup
from radiotrace.session import checkpoint
from radiotrace.study import Study


def get_tracked_pings(
    store: DataFrame,
    roster: DataFrame,
    study: Study,
    *,
    tags: Sequence[str] | None = None,
    reuse: bool = False,
    extents: DataFrame | None = None,
) -> DataFrame:
    """Return the stored pings of active tags, excluding each tag's warm-up period.

    The warm-up starts at the tag's earliest stored ping, which is aggregated and joined back. A
    window function would put a tag's entire history in one task and block predicate pushdown of
    later time filters.

    Args:
        tags: Restrict the result to these tag IDs.
        reuse: Checkpoint the per-tag table, for when the result will be read several times.
        extents: The result of ``DetectionStore.extents``, which avoids a full scan of the history.

    Returns:
        The store's columns, the tag's roster details, its ``latest_ping``, and each ping's
        ``local_time`` and ``local_date``. Spark prunes any columns that are not used.
    """
    if tags is not None:
        tag_filter = F.col("tag_id").isin(list(tags))
        store = store.filter(tag_filter)
        roster = roster.filter(tag_filter)
    extents = (
        store.groupBy("tag_id").agg(*ping_range_aggregates())
        if extents is None
        else extents
    )
    can_broadcast = fits_broadcast(
        filter_active_entries(roster, study.season).select(
            "tag_id", *TAG_DETAIL_COLUMNS
        )
    )
    n_rows = None
    if not can_broadcast:
        extents = checkpoint(extents)
        n_rows = extents.selectExpr("nvl(sum(count), 0)").first()[0]
    tag_lookup = extents.select(
        "tag_id",
        shift_timestamp("first_ping", study.warm_up).alias("warm_until"),
        "latest_ping",
    ).join(get_active_tags(roster, study.season), "tag_id")
    pings = join_lookup(
        store,
        checkpoint(tag_lookup) if reuse else tag_lookup,
        ["tag_id"],
        spread_by="ping_time",
        condition=F.expr("ping_time > warm_until"),
        small=can_broadcast,
        counts=extents,
        n_rows=n_rows,
    )
    return with_local_time(pings.drop("warm_until"), study.zone)


def with_local_time(pings: DataFrame, zone: str) -> DataFrame:
    """Add ``local_time`` and ``local_date``."""
    return pings.withColumns(
        {
            "local_time": local_time("ping_time", zone),
            "local_date": local_date("ping_time", zone),
        }
    )


def filter_before_report_day(
    pings: DataFrame, study: Study, since: date | None = None
) -> DataFrame:
    """Keep pings from complete local days before the report day, optionally starting at ``since``.

    The bounds are timestamp literals, which allows row group skipping. A store partitioned by date
    also gets date bounds for partition pruning.
    """
    bounds = {"<": study.midnight(study.report_day)}
    if since is not None:
        bounds[">="] = study.midnight(since)
    predicates = [
        f"ping_time {op} TIMESTAMP '{bound.isoformat()}'"
        for op, bound in bounds.items()
    ]
    if "utc_date" in pings.columns:
        predicates += [
            f"utc_date {op[0]}= DATE '{bound.date()}'" for op, bound in bounds.items()
        ]
    return pings.filter(" AND ".join(predicates))


def exclude_report_day(pings: DataFrame, study: Study) -> DataFrame:
    """Exclude the incomplete report day, whose counts would look like a drop in activity."""
    start, end = (study.midnight(study.days_back(days)).isoformat() for days in (0, -1))
    return pings.filter(
        f"ping_time < TIMESTAMP '{start}' OR ping_time >= TIMESTAMP '{end}'"
    )
