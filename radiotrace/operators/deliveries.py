"""Monitoring of station file deliveries: available, landed, late and missing files."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.functions.clock import extract_date, seconds_between
from radiotrace.functions.text import base_name, detect_file_kind
from radiotrace.scaling.joins import join_lookup
from radiotrace.scaling.medians import compute_exact_medians
from radiotrace.session import checkpoint

DATA_FOLDER = "data"


def build_target_path(kind: Column | str, name: Column | str) -> Column:
    """Build a file's target path, ``data/KIND/NAME``, or null if ``kind`` is null."""
    return F.concat(F.lit(f"{DATA_FOLDER}/"), kind, F.lit("/"), name)


def build_file_catalog(file_listings: DataFrame) -> DataFrame:
    """Deduplicate all file listings to one row per station, file type and file name."""
    return file_listings.groupBy("station_id", "file_type", "file_name").agg(
        F.expr("min(file_id) AS file_id"),
        F.expr("count(DISTINCT file_id) AS n_ids"),
        F.expr("count(DISTINCT response_id) AS n_responses"),
        F.expr("min(fetched_at) AS first_offered"),
        F.expr("max(fetched_at) AS last_offered"),
    )


def build_file_inventory(landed_files: DataFrame) -> DataFrame:
    """Summarize landed files by name: kind, copy count and whether one is at its target path."""
    is_at_target_path = F.col("file_path").eqNullSafe(
        build_target_path("kind", "file_name")
    )
    return (
        landed_files.withColumn("file_name", base_name("file_path"))
        .withColumn("kind", detect_file_kind("file_name"))
        .groupBy("file_name", "kind")
        .agg(
            F.expr("count(*) AS n_copies"),
            F.expr("sum(size_bytes) AS total_bytes"),
            F.expr("min(landed_at) AS first_landed"),
            F.bool_or(is_at_target_path).alias("in_place"),
        )
    )


def find_raw_file_gaps(file_listings: DataFrame) -> DataFrame:
    """Find each station's date ranges with no raw file between two dates that have one."""
    return (
        file_listings.filter(detect_file_kind("file_name") == "raw")
        .select("station_id", extract_date("file_name").alias("day"))
        .distinct()
        .selectExpr(
            "station_id",
            "day + 1 AS gap_start",
            "lead(day) OVER (PARTITION BY station_id ORDER BY day) - 1 AS gap_end",
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS n_days")
    )


def compute_arrival_delays(
    raw: DataFrame, landed_files: DataFrame, late_after: timedelta = timedelta(days=2)
) -> DataFrame:
    """Summarize each raw file's ping-to-first-arrival delays. Negative ones indicate clock skew."""
    arrival_times = landed_files.groupBy(base_name("file_path").alias("file_name")).agg(
        F.expr("min(landed_at) AS landed_at")
    )
    files = checkpoint(
        raw.groupBy("file_name").count().join(arrival_times, "file_name", "left")
    )
    delays = join_lookup(
        raw, files.drop("count"), ["file_name"], spread_by="ping_time"
    ).withColumn("delay_s", seconds_between("ping_time", "landed_at"))
    return compute_exact_medians(
        delays,
        "file_name",
        {"median_delay_s": "delay_s"},
        F.expr("min(landed_at) AS landed_at"),
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if(delay_s > {late_after.total_seconds()}D) AS n_late"),
        F.expr("count_if(delay_s < 0) AS n_ahead"),
    ).select("file_name", "landed_at", "n_rows", "n_late", "n_ahead", "median_delay_s")
