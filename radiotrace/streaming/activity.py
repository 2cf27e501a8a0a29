"""Streaming daily activity aggregates and alerts for stationary tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import local_date, shift_timestamp
from radiotrace.functions.signal import is_low_activity
from radiotrace.operators.roster import filter_active_entries
from radiotrace.operators.stationarity import find_consecutive_day_runs
from radiotrace.scaling.joins import fits_broadcast, join_lookup
from radiotrace.session import run_concurrently, staging
from radiotrace.streaming.job import StreamingJob
from radiotrace.streaming.upserts import UpsertTable
from radiotrace.study import Study

_TAG_DAY_KEY = ["local_date", "tag_id"]


class LiveDailyActivity(StreamingJob):
    """Maintains ping count, node count and RSSI standard deviation per tag and day.

    Late pings update the affected days. A tag's first ping time can only decrease, so a ping after
    the warm-up period can be aggregated immediately. Only warm-up pings are buffered, until an
    older ping arrives and moves the cutoff before them. Each daily row stores its node set, mean
    and sum of squared deviations, which is enough to merge in new pings incrementally.
    """

    def __init__(self, roster: DataFrame, folder: str, study: Study) -> None:
        super().__init__(folder)
        self.roster = roster
        self.study = study
        daily_schema = (
            "tag_id string, local_date date, n_pings bigint, n_nodes bigint, sd_rssi double, "
            "nodes array<string>, mean double, squares double"
        )
        self.days = UpsertTable(
            roster.sparkSession, f"{folder}/days", _TAG_DAY_KEY, daily_schema
        )
        ping_schema = "tag_id string, ping_time timestamp, node_id string, rssi double"
        self.warm_ups = UpsertTable(
            roster.sparkSession, f"{folder}/warm_ups", ["tag_id"], ping_schema
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        active_tags = (
            filter_active_entries(self.roster, self.study.season)
            .select("tag_id")
            .distinct()
        )
        tag_stats = batch.groupBy("tag_id").agg(
            F.expr("min(ping_time) AS earliest"), F.expr("count(*) AS count")
        )
        with staging(batch.sparkSession) as stage:
            batch_tags = stage(tag_stats.join(active_tags, "tag_id", "left_semi"))
            buffered_pings = self.warm_ups.before(batch_id, batch_tags)
            first_pings = buffered_pings.groupBy("tag_id").agg(
                F.expr("min(ping_time) AS first")
            )
            cutoffs = batch_tags.join(first_pings, "tag_id", "left").withColumn(
                "warm_until",
                shift_timestamp(F.least("earliest", "first"), self.study.warm_up),
            )
            join_hints = {
                "small": fits_broadcast(batch_tags, times=2),
                "counts": batch_tags,
            }
            pings = batch.select(*buffered_pings.columns).union(buffered_pings)
            pings = join_lookup(
                pings, cutoffs, ["tag_id"], spread_by="ping_time", **join_hints
            )
            has_new_warm_up_pings = F.expr("earliest <= warm_until")

            def upsert_warm_up_pings() -> None:
                warm_up_pings = pings.filter("ping_time <= warm_until").filter(
                    has_new_warm_up_pings
                )
                self.warm_ups.replace(
                    batch_id, warm_up_pings, cutoffs.filter(has_new_warm_up_pings)
                )

            def upsert_daily_aggregates() -> None:
                post_warm_up = pings.filter("ping_time > warm_until")
                self.apply(
                    stage(_aggregate_by_node(post_warm_up, self.study.zone)), batch_id
                )

            run_concurrently(
                batch.sparkSession, [upsert_warm_up_pings, upsert_daily_aggregates]
            )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Merge the partial aggregates of new post-warm-up pings into the daily table."""
        partial_aggs = (
            self.days.before(batch_id, changes).select(*changes.columns).union(changes)
        )
        self.days.replace(batch_id, _merge_daily_aggregates(partial_aggs), changes)

    def read(self) -> DataFrame:
        return self.days.read().drop("nodes", "mean", "squares")


class StationaryAlerts(LiveDailyActivity):
    """Maintains one alert per run of consecutive low-activity days before the report day.

    Late pings can update or retract an alert. Runs shorter than ``min_days`` are stored too, so
    that runs can be recomputed from the changed days alone.
    """

    def __init__(
        self, roster: DataFrame, folder: str, study: Study, min_days: int = 3
    ) -> None:
        super().__init__(roster, folder, study)
        self.min_days = min_days
        schema = "tag_id string, first_date date, last_date date, n_days int"
        self.runs = UpsertTable(
            roster.sparkSession, f"{folder}/alerts", ["tag_id"], schema
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        super().apply(changes, batch_id)
        updated_low_days = self.days.before(batch_id + 1, changes).filter(
            is_low_activity(self.study.low_day)
        )
        low_days = (
            self.runs.before(batch_id, changes)
            .selectExpr(
                "explode(sequence(first_date, last_date)) AS local_date", "tag_id"
            )
            .join(changes, _TAG_DAY_KEY, "left_anti")
            .union(updated_low_days.select(*_TAG_DAY_KEY))
        )
        self.runs.replace(batch_id, find_consecutive_day_runs(low_days), changes)

    def read(self) -> DataFrame:
        # Truncate runs at read time so the stored table stays valid as the report day advances.
        return (
            self.runs.read()
            .withColumn("last_date", F.least("last_date", F.lit(self.study.yesterday)))
            .withColumn("n_days", F.expr("datediff(last_date, first_date) + 1"))
            .filter(F.col("n_days") >= self.min_days)
        )


def _aggregate_by_node(pings: DataFrame, zone: str) -> DataFrame:
    return (
        pings.groupBy(
            "tag_id", local_date("ping_time", zone).alias("local_date"), "node_id"
        )
        .agg(
            F.expr("count(*) AS n_pings"),
            F.expr("array(node_id) AS nodes"),
            F.expr("avg(rssi) AS mean"),
            F.expr("count(*) * var_pop(rssi) AS squares"),
        )
        .drop("node_id")
    )


def _merge_daily_aggregates(partial_aggs: DataFrame) -> DataFrame:
    """Merge partial aggregates per tag-day. The pooled mean avoids catastrophic cancellation."""
    over_day = f"OVER (PARTITION BY {', '.join(_TAG_DAY_KEY)})"
    return (
        partial_aggs.selectExpr(
            "*",
            f"sum(n_pings * mean) {over_day} / sum(n_pings) {over_day} AS pooled_mean",
        )
        .groupBy(*_TAG_DAY_KEY)
        .agg(
            F.expr("sum(n_pings) AS n_pings"),
            F.expr("array_distinct(flatten(collect_set(nodes))) AS nodes"),
            F.expr("max(pooled_mean) AS mean"),
            F.expr("sum(squares + n_pings * pow(mean - pooled_mean, 2)) AS squares"),
        )
        .selectExpr(
            "*",
            "bigint(size(nodes)) AS n_nodes",
            "sqrt(try_divide(squares, n_pings - 1)) AS sd_rssi",
        )
    )
