"""Point-in-interval joins by key.

An interval is a row with a key and a half-open range ``[start, stop)`` in epoch microseconds.
Intervals are first converted to *spans*, which do not overlap within a key. A timestamp then
matches at most one span, so the join does not fan out and needs no aggregation afterwards.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.functions.clock import DAY
from radiotrace.scaling.joins import join_lookup

_LEVELS = 58
UNBOUNDED_END = 2**_LEVELS


def merge_intervals(intervals: DataFrame, key: str, slack: int = 0) -> DataFrame:
    """Merge each key's overlapping intervals into spans, bridging gaps of up to ``slack``.

    Intervals are pre-aggregated by start, so duplicates do not inflate the window partition.
    """
    window = Window.partitionBy(key).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(key, "start")
        .agg(F.expr("max(stop) AS stop"))
        .withColumn("opens", F.col("start") > prev_max_stop + slack)
        .withColumn("span_no", F.count_if("opens").over(window))
        .groupBy(key, "span_no")
        .agg(F.expr("min(start) AS start"), F.expr("max(stop) AS stop"))
        .drop("span_no")
    )


def flatten_intervals(intervals: DataFrame, key: str, priority_col: str) -> DataFrame:
    """Split overlapping intervals into spans, each with the highest ``priority_col`` covering it.

    Comparing every span with every interval would be quadratic per key. Instead, this builds a
    segment tree with one aggregation and queries it with one equi-join: each interval is decomposed
    into a few aligned power-of-two blocks, and each span looks up the blocks containing its start.
    The tree is built over each key's endpoints, numbered from 1, so it is shallow for a key with
    few intervals.

    Spark's size estimates ignore the exploded rows, so merge hints prevent broadcast joins.
    """
    window = Window.partitionBy(key).orderBy("start")
    endpoints = (
        intervals.selectExpr(key, "explode(array(start, stop)) AS start")
        .distinct()
        .withColumn("stop", F.lead("start").over(window))
        .withColumn("place", F.row_number().over(window))
    )
    indexed = intervals.filter("start < stop").select(
        key, priority_col, "start", "stop"
    )
    for endpoint_col, index_col in (("start", "low"), ("stop", "high")):
        indices = endpoints.selectExpr(
            key, f"start AS {endpoint_col}", f"place AS {index_col}"
        )
        indexed = indexed.join(indices.hint("merge"), [key, endpoint_col])

    def explode_levels(value_expr: str) -> str:
        return f"explode(sequence(0, length(bin({value_expr})) - 1)) AS level"

    block_priorities = (
        indexed.selectExpr("*", explode_levels("high - low"))
        .selectExpr(
            "*",
            "-shiftright(-low, level) AS first",
            "shiftright(high, level) - 1 AS last",
        )
        .filter("first <= last")
        .selectExpr(
            key,
            priority_col,
            "level",
            "stack(2, if(first % 2 <> 0, first, NULL), if(last % 2 = 0, last, NULL)) AS block",
        )
        .filter("block IS NOT NULL")
        .groupBy(key, "level", "block")
        .agg(F.max(priority_col).alias(priority_col))
    )
    return (
        endpoints.filter("stop IS NOT NULL")
        .selectExpr("*", explode_levels("place"))
        .selectExpr("*", "shiftright(place, level) AS block")
        .join(block_priorities.hint("merge"), [key, "level", "block"])
        .groupBy(key, "start", "stop")
        .agg(F.max(priority_col).alias(priority_col))
    )


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    key: str,
    timestamp_col: str,
    how: str,
    *,
    small: bool,
) -> DataFrame:
    """Join each row to the span containing its timestamp (``inner`` or ``left``).

    Spans are binned by start day (``_chapter``). Each row is matched to a bin first and then to a
    span within it, so comparisons per row are bounded by the calendar rather than the span count.

    Args:
        small: Whether the spans are known to be small enough to broadcast. If not, each bin's spans
            are collected into an array, so ``df`` is shuffled only once, into bounded-size tasks.
    """
    ts_micros = f"unix_micros({timestamp_col})"
    in_bin = F.expr(f"{ts_micros} >= _from AND {ts_micros} < _to")
    join = partial(join_lookup, how=how, spread_by=timestamp_col, small=small)
    span_struct = F.struct(*spans.drop(key).columns)
    spans = spans.selectExpr("*", f"start div {DAY} AS _chapter")
    by_bin = spans.groupBy(key, "_chapter")
    bounds = F.expr("min(start) AS _from"), F.expr("max(stop) AS _to")
    if small:
        in_span = F.expr(f"{ts_micros} >= start AND {ts_micros} < stop")
        df = join(df, by_bin.agg(*bounds), [key], condition=in_bin)
        df = join(df, spans, [key, "_chapter"], condition=in_span)
    else:
        bins = by_bin.agg(*bounds, F.collect_list(span_struct).alias("_spans"))
        df = join(df, bins, [key], condition=in_bin, n_rows=df.count())
        matches = F.expr(
            f"filter(_spans, span -> {ts_micros} >= span.start AND {ts_micros} < span.stop)"
        )
        df = df.select(
            "*", F.inline(matches) if how == "inner" else F.inline_outer(matches)
        )
    return df.drop("_chapter", "_from", "_to", "_spans")
