"""Single-pass approximations with bounded memory and known error, for tables too large to sort."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import utc_date

# Bounds the rank error of quantile sketches to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
_MERGE_GROUPS = 256


def estimate_node_positions(reports: DataFrame) -> DataFrame:
    """Estimate each node's median longitude and latitude, with the non-null count of each."""
    return (
        reports.groupBy("node_id")
        .agg(
            F.expr("count(longitude) AS n_lon"),
            F.expr("count(latitude) AS n_lat"),
            F.percentile_approx("longitude", 0.5, _QUANTILE_ACCURACY).alias("lon"),
            F.percentile_approx("latitude", 0.5, _QUANTILE_ACCURACY).alias("lat"),
        )
        .filter("n_lon > 0 AND n_lat > 0")
    )


def estimate_signal_quantiles(store: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th RSSI percentiles for each node."""
    quantiles = F.percentile_approx("rssi", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        store.groupBy("node_id")
        .agg(F.expr("count(*) AS n_pings"), quantiles.alias("q"))
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS rssi_p05", "q[1] AS rssi_p50", "q[2] AS rssi_p95"
        )
    )


def build_daily_tag_sketches(raw: DataFrame) -> DataFrame:
    """Build a row count and a mergeable HyperLogLog sketch of tag IDs per station and UTC date."""
    return (
        raw.filter("tag_id IS NOT NULL AND ping_time IS NOT NULL").groupBy(
            "station_id", utc_date("ping_time").alias("utc_date")
        )
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            F.expr("count(*) AS n_rows"),
            F.hll_sketch_agg(F.xxhash64("tag_id"), _HLL_BITS).alias("tags"),
        )
    )


def estimate_distinct_tags(sketches: DataFrame) -> DataFrame:
    """Return row counts and distinct tag estimates per station and day, per station, and overall."""
    merge_exprs = [
        F.expr("nvl(sum(n_rows), 0) AS n_rows"),
        F.expr("hll_union_agg(tags) AS tags"),
    ]
    station_totals = sketches.groupBy("station_id").agg(*merge_exprs)
    rollup = sketches.withColumn("grain", F.lit("day"))
    for grain, totals in (
        ("station", station_totals),
        ("all", station_totals.agg(*merge_exprs)),
    ):
        rollup = rollup.unionByName(
            totals.withColumn("grain", F.lit(grain)), allowMissingColumns=True
        )
    return rollup.selectExpr(
        "grain",
        "station_id",
        "utc_date",
        "n_rows",
        "hll_sketch_estimate(tags) AS n_tags",
    )


def find_heavy_hitter_tags(
    raw: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all tags with at least ``min_share`` of the rows, and none below ``min_share - tolerance``.

    Each task builds a frequent-items sketch, so the long tail of misread IDs is never shuffled.
    Sketches are merged in two stages because one task could not handle them all on a large cluster.
    """
    # A sketch of m items has an error of at most 3.5 / m of the rows; budget half the tolerance.
    max_items_tracked = math.ceil(7 / tolerance)
    threshold = min_share - tolerance / 2
    top_k = math.ceil(1 / (min_share - tolerance))
    return (
        raw.filter("tag_id IS NOT NULL")
        .selectExpr("tag_id", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k_accumulate(tag_id, {max_items_tracked}) AS tags"),
        )
        # Without a grouping key, Spark also runs the merge on empty partitions, where it fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr("sum(n) AS n"),
            F.expr(f"approx_top_k_combine(tags, {max_items_tracked}) AS tags"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(tags, {top_k}))", "n")
        .toDF("tag_id", "est_rows", "total_rows")
        .filter(F.col("est_rows") >= F.col("total_rows") * threshold)
    )
