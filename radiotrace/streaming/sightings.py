"""Streaming views of when and where each tag was last detected, and alerts for silent tags.

Per-tag state is kept in Spark's state store, and a tag's full result is re-emitted whenever a batch
contains that tag. Timestamps and local times are stored in the state as microseconds.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import (
    local_date,
    to_micros,
    round_local_time,
    shift_timestamp,
    time_bucket,
)
from radiotrace.streaming.job import StatefulJob
from radiotrace.streaming.tag_state import (
    transform_with_tag_state,
    aggregate_over_tag,
    reduced,
)
from radiotrace.streaming.upserts import UpsertTable
from radiotrace.streaming.warm_up import (
    SUMMARY_SCHEMA,
    split_at_warm_up,
    summarise_pings,
)
from radiotrace.study import Study

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SPAN_EXPRS = ("unix_micros(ping_time) AS first", "unix_micros(ping_time) AS last")
_SPAN_AGGS = {"first": ("first", "min"), "last": ("last", "max")}
_SIGNAL_AGGS = {**_SPAN_AGGS, "strongest": ("strongest", "max")}

_SESSION_SCHEMA = pa.schema(map(SUMMARY_SCHEMA.field, ["tag_id", *_SPAN_AGGS]))
_SIGHTING_SCHEMA = pa.schema(
    map(SUMMARY_SCHEMA.field, ["tag_id", "node_id", *_SIGNAL_AGGS])
)
_SIGNAL_SCHEMA = pa.schema(
    map(SUMMARY_SCHEMA.field, [*_SIGHTING_SCHEMA.names, "day", "window"])
)


class LastSeenBoard(StatefulJob):
    """Maintains the latest ping and its strongest node for each active tag past its warm-up."""

    def __init__(self, roster: DataFrame, folder: str, study: Study) -> None:
        super().__init__(folder)
        self.roster = roster
        self.study = study
        schema = "tag_id string, last_ping timestamp, node_id string, rssi double, n_nodes bigint"
        self.board = UpsertTable(
            roster.sparkSession, f"{folder}/board", ["tag_id"], schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        pings = stream.selectExpr(
            "tag_id", "node_id", *_SPAN_EXPRS, "rssi AS strongest"
        )
        update_fn = partial(
            _update_last_sighting, warm_up=to_micros(self.study.warm_up)
        )
        return transform_with_tag_state(
            pings, self.roster, self.study, _SIGHTING_SCHEMA, _latest_by_node, update_fn
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        last_seen = changes.groupBy(
            "tag_id", F.expr("timestamp_micros(last) AS last_ping")
        ).agg(
            F.expr("min(struct(-strongest, node_id)).node_id AS node_id"),
            F.expr("max(strongest) AS rssi"),
            F.expr("count(*) AS n_nodes"),
        )
        self.board.replace(batch_id, last_seen, changes)

    def read(self) -> DataFrame:
        return self.board.read()


class LiveSignalMap(StatefulJob):
    """Maintains the maximum RSSI at each mapped node in each tag's latest time window."""

    def __init__(
        self,
        roster: DataFrame,
        node_map: DataFrame,
        folder: str,
        study: Study,
        window: str = "1 hours",
    ) -> None:
        super().__init__(folder)
        self.roster = roster
        self.study = study
        self.window = window
        self.node_map = node_map
        schema = (
            "tag_id string, node_id string, time_round timestamp_ntz, rssi double, "
            "lon double, lat double"
        )
        self.map = UpsertTable(roster.sparkSession, f"{folder}/map", ["tag_id"], schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        local_time_cols = {
            "day": F.unix_date(local_date("ping_time", self.study.zone)),
            "time_round": round_local_time("ping_time", self.study.zone, self.window),
        }
        pings = stream.withColumns(local_time_cols).selectExpr(
            "tag_id",
            "node_id",
            "day",
            f"(time_round - {_EPOCH_NTZ}) div INTERVAL 1 MICROSECOND AS window",
            "unix_micros(ping_time) AS at",
            "rssi",
        )
        callbacks = (
            partial(fn, warm_up=to_micros(self.study.warm_up))
            for fn in (summarise_pings, _update_latest_window)
        )
        return transform_with_tag_state(
            pings, self.roster, self.study, _SIGNAL_SCHEMA, *callbacks
        ).selectExpr(
            "tag_id",
            "node_id",
            f"{_EPOCH_NTZ} + window * INTERVAL 1 MICROSECOND AS time_round",
            "strongest AS rssi",
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        self.map.replace(batch_id, changes.join(self.node_map, "node_id"), changes)

    def read(self) -> DataFrame:
        return self.map.read()


class SilenceAlerts(StatefulJob):
    """Maintains one alert per long gap in an active tag's pings.

    Late pings can shorten or retract an alert. The table stores the end of each session of pings
    and the start of the next. The open gap after the last session is compared with ``longer_than``
    at read time.

    Args:
        until: Ignore pings at or after this timestamp, and measure open gaps up to it. By default,
            all pings are included and open gaps are measured up to the time of the read.
    """

    def __init__(
        self,
        roster: DataFrame,
        folder: str,
        study: Study,
        until: datetime | None = None,
        longer_than: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(folder)
        self.roster = roster
        self.study = study
        self.until = until
        self.longer_than = longer_than
        schema = "tag_id string, silent_since timestamp, heard_again timestamp"
        self.silences = UpsertTable(
            roster.sparkSession, f"{folder}/alerts", ["tag_id"], schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        if self.until:
            stream = stream.filter(F.col("ping_time") < self.until)
        bucketed = stream.withColumn(
            "block", time_bucket("ping_time", self.longer_than)
        )
        pings = bucketed.selectExpr("tag_id", "block", *_SPAN_EXPRS)
        update_fn = partial(_merge_sessions, slack=to_micros(self.longer_than))
        return transform_with_tag_state(
            pings,
            self.roster,
            self.study,
            _SESSION_SCHEMA,
            _aggregate_block_spans,
            update_fn,
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        gaps = changes.selectExpr(
            "tag_id",
            "timestamp_micros(last) AS silent_since",
            "timestamp_micros(lead(first) OVER (PARTITION BY tag_id ORDER BY last)) AS heard_again",
        )
        self.silences.replace(batch_id, gaps, changes)

    def read(self) -> DataFrame:
        as_of = F.lit(self.until) if self.until else F.current_timestamp()
        exceeds_threshold = F.coalesce("heard_again", as_of) > shift_timestamp(
            "silent_since", self.longer_than
        )
        return self.silences.read().filter(exceeds_threshold)


def _latest_by_node(rows: pa.Table) -> pa.Table:
    """Return one row per node at each tag's latest timestamp, with the tag's minimum ``first``."""
    is_latest = rows["last"].to_numpy() == aggregate_over_tag(rows, "last", "max")
    rows = rows.drop_columns("first").append_column(
        "first", [aggregate_over_tag(rows, "first", "min")]
    )
    return reduced(rows.filter(is_latest), ["tag_id", "node_id"], **_SIGNAL_AGGS)


def _update_last_sighting(rows: pa.Table, warm_up: int) -> tuple[pa.Table, pa.Table]:
    latest = _latest_by_node(rows)
    return latest, latest.filter(
        latest["last"].to_numpy() > latest["first"].to_numpy() + warm_up
    )


def _update_latest_window(rows: pa.Table, warm_up: int) -> tuple[pa.Table, pa.Table]:
    in_warm_up, post_warm_up = split_at_warm_up(rows, warm_up)
    if not len(post_warm_up):
        return in_warm_up, post_warm_up
    post_warm_up = reduced(
        post_warm_up, ["tag_id", "node_id", "day", "window"], **_SIGNAL_AGGS
    )
    day, window, last = (
        post_warm_up[column].to_numpy() for column in ("day", "window", "last")
    )
    latest_idx = last.argmax()
    # Retain more than the latest window: an earlier one can reopen when daylight saving time ends.
    recent = post_warm_up.select(in_warm_up.column_names).filter(
        day >= day[latest_idx] - 1
    )
    latest_window = post_warm_up.filter(
        (day == day[latest_idx]) & (window == window[latest_idx])
    )
    return pa.concat_tables([in_warm_up, recent]), latest_window


def _aggregate_block_spans(pings: pa.Table) -> pa.Table:
    return reduced(pings, ["tag_id", "block"], **_SPAN_AGGS)


def _merge_sessions(spans: pa.Table, slack: int) -> tuple[pa.Table, pa.Table]:
    spans = spans.sort_by("first")
    running_end = np.maximum.accumulate(spans["last"].to_numpy())
    is_new_session = np.r_[
        True, spans["first"].to_numpy()[1:] > running_end[:-1] + slack
    ]
    sessions = reduced(
        spans.append_column("spell", [is_new_session.cumsum()]),
        ["tag_id", "spell"],
        **_SPAN_AGGS,
    )
    return sessions, sessions
