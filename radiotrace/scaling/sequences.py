"""Order-dependent operations that avoid sorting all of a key's rows in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from radiotrace.functions.clock import shift_timestamp, time_bucket
from radiotrace.session import checkpoint

BLOCK_DURATION = timedelta(hours=1)


def with_previous(
    df: DataFrame,
    key_col: str,
    time_col: str,
    columns: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Add the previous row's timestamp and ``columns`` as ``previous_NAME``, per key.

    Rows with no previous row within ``max_gap`` are dropped. Timestamps must be unique within a
    key. Each time block is sorted independently, with an overlap copied from the preceding block.
    """
    width = max(BLOCK_DURATION, max_gap)
    own_block = time_bucket(time_col, width)
    blocks = F.sequence(
        own_block, time_bucket(shift_timestamp(time_col, max_gap), width)
    )
    block_window = Window.partitionBy(key_col, "_block").orderBy(time_col)
    return (
        df.withColumn("_block", F.explode(blocks))
        .withColumns(
            {f"previous_{c}": F.lag(c).over(block_window) for c in (time_col, *columns)}
        )
        .filter(F.col("_block") == own_block)
        .filter(F.col(time_col) <= shift_timestamp(f"previous_{time_col}", max_gap))
        .drop("_block")
    )


def sessionize(
    df: DataFrame,
    key_col: str,
    time_col: str,
    location_col: str,
    value_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Group each key's rows into sessions, split on a location change or a gap over ``max_gap``.

    Timestamps must be unique within a key. Partial sessions are computed per time block. Only the
    first and last in each block can cross a block boundary, so only those are merged in a window
    over the whole key.

    Returns:
        One row per session with the key, the location, ``first_time``, ``last_time``, ``n_rows``
        and the maximum of ``value_col``.
    """
    block_window = Window.partitionBy(key_col, "block").orderBy(time_col)
    partial_sessions = (
        df.withColumn("block", time_bucket(time_col, BLOCK_DURATION))
        .withColumns(
            {
                "opens": _is_session_start(
                    block_window, location_col, time_col, time_col, max_gap
                ),
                "at_edge": F.isnull(F.lag(time_col).over(block_window))
                | F.isnull(F.lead(time_col).over(block_window)),
            }
        )
        .withColumn("piece_no", F.count_if("opens").over(block_window))
        .groupBy(key_col, "block", "piece_no", location_col)
        .agg(
            *_build_session_aggregates(time_col, time_col, "1L", value_col),
            F.expr("bool_or(at_edge) AS at_edge"),
        )
    )
    # Interior sessions stay partitioned by block. Sessions from the same block are never merged.
    merge_window = Window.partitionBy(key_col, "inner_block").orderBy("first_time")
    same_block = F.col("block") == F.lag("block").over(merge_window)
    is_new_session = same_block | _is_session_start(
        merge_window, location_col, "first_time", "last_time", max_gap
    )
    return (
        partial_sessions.withColumn("inner_block", F.expr("if(at_edge, NULL, block)"))
        .withColumn("opens", is_new_session)
        .withColumn("series_no", F.count_if("opens").over(merge_window))
        .groupBy(key_col, "inner_block", "series_no", location_col)
        .agg(*_build_session_aggregates("first_time", "last_time", "n_rows", value_col))
        .drop("inner_block", "series_no")
    )


def compute_block_extents(
    df: DataFrame, key_col: str, time_col: str, width: timedelta
) -> DataFrame:
    """Return ``first_time`` and ``last_time`` per key and time block.

    Any gap longer than ``width`` falls between two extents, never inside one.
    """
    return (
        df.groupBy(key_col, time_bucket(time_col, width).alias("_block"))
        .agg(F.min(time_col).alias("first_time"), F.max(time_col).alias("last_time"))
        .drop("_block")
    )


def find_gaps(
    extents: DataFrame, key_col: str, longer_than: timedelta, until: datetime
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each gap that exceeds ``longer_than``.

    A key's extents must not overlap. The gap after its last extent is measured up to ``until``
    and has a null ``gap_end``.
    """
    next_start = F.lead("first_time").over(
        Window.partitionBy(key_col).orderBy("first_time")
    )
    return extents.select(
        key_col, F.col("last_time").alias("gap_start"), next_start.alias("gap_end")
    ).filter(
        F.coalesce("gap_end", F.lit(until)) > shift_timestamp("gap_start", longer_than)
    )


def group_by_run(periods: DataFrame, key_col: str, period_index: Column) -> GroupedData:
    """Group each key's daily or hourly rows into runs of consecutive periods (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(period_index))
    return periods.withColumn("run_no", period_index - row_number).groupBy(
        key_col, "run_no"
    )


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number in a total order, without shuffling to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition. Checkpointing freezes
    the sampled range bounds, so the offsets can be derived from per-partition row counts.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    start_rows = accumulate((count for _, _, count in partition_stats), initial=1)
    offsets = {
        part: start - min_id
        for (part, min_id, _), start in zip(partition_stats, start_rows)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(part, 0)}L" for part in range(max(offsets, default=0) + 1)
    )
    return sorted_df.selectExpr(
        f"_id + array({offsets_sql})[_part] AS {output_col}", *df.columns
    )


def _is_session_start(
    order: WindowSpec,
    location_col: str,
    start_col: str,
    end_col: str,
    max_gap: timedelta,
) -> Column:
    location_changed = F.col(location_col) != F.lag(location_col).over(order)
    return location_changed | (
        F.col(start_col) > shift_timestamp(F.lag(end_col).over(order), max_gap)
    )


def _build_session_aggregates(
    start_col: str, end_col: str, count_sql: str, value_col: str
) -> list[Column]:
    return [
        F.expr(f"min({start_col}) AS first_time"),
        F.expr(f"max({end_col}) AS last_time"),
        F.expr(f"sum({count_sql}) AS n_rows"),
        F.expr(f"max({value_col}) AS {value_col}"),
    ]
