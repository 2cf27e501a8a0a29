"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radiotrace.scaling.joins import join_lookup
from radiotrace.session import checkpoint, staged

MAX_VALUES_PER_GROUP = 250_000

_QUANTILES = 1000
_ACCURACY = 10 * _QUANTILES
# Below this many values the sketch's error is less than half a rank, so it retains every value.
_MAX_UNCOMPRESSED_VALUES = _ACCURACY // 2


def compute_exact_medians(
    df: DataFrame,
    key: str,
    median_cols: Mapping[str, str],
    *extra_aggs: Column,
    spread_by: str | None = None,
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Compute exact medians per non-null key, ignoring nulls and averaging the two middle values.

    The first pass builds a bounded-memory quantile sketch per group, which is exact for small
    groups. For larger groups the sketch gives a narrow bracket around the median. A second pass
    then sorts only the values inside the bracket, at most ``max_values``, and counts the rest.

    Args:
        median_cols: Mapping from each output column to the double column to take the median of.
        extra_aggs: Additional aggregate expressions.
        spread_by: Salt columns, which vary within a group even if its values do not. Defaults to
            all columns.
    """
    percentiles = [
        0.5 - 2 / _QUANTILES,
        0.5,
        0.5 + 0.25 / _MAX_UNCOMPRESSED_VALUES,
        0.5 + 2 / _QUANTILES,
    ]
    sketches = (
        F.percentile_approx(value_col, percentiles, _ACCURACY).alias(name)
        for name, value_col in median_cols.items()
    )
    groups = checkpoint(
        df.groupBy(key).agg(*sketches, *extra_aggs, F.expr("count(*) AS _size"))
    )
    large_groups = groups.filter(F.col("_size") >= _MAX_UNCOMPRESSED_VALUES)
    median_exprs = {
        name: F.expr(f"{name}[1] / 2 + {name}[2] / 2") for name in median_cols
    }
    if not large_groups.isEmpty():
        spread_by = spread_by or ", ".join(df.columns)
        large_medians = _compute_bracketed_medians(
            df, large_groups, key, median_cols, spread_by, max_values
        )
        groups = groups.join(large_medians, key, "left")
        median_exprs = {
            name: F.coalesce(f"_found.{name}", expr)
            for name, expr in median_exprs.items()
        }
    return groups.withColumns(median_exprs).drop("_size", "_found")


def _compute_bracketed_medians(
    df: DataFrame,
    large_groups: DataFrame,
    key: str,
    median_cols: Mapping[str, str],
    spread_by: str,
    max_values: int,
) -> DataFrame:
    """Return the key of each large group and its medians in the struct column ``_found``."""
    needs_narrowing = not large_groups.filter(
        _may_exceed_limit("_size", max_values)
    ).isEmpty()
    bracketed, agg_exprs, median_exprs = df, [], []
    for name, value_col in median_cols.items():
        low_col = f"_low_{name}"
        high_col = f"_high_{name}"
        brackets = large_groups.selectExpr(
            key, f"{name}[0] AS _low", f"{name}[3] AS _high"
        )
        if needs_narrowing:
            brackets = _narrow_brackets(
                df, brackets, key, value_col, spread_by, max_values
            )
        bounds = brackets.toDF(key, low_col, high_col)
        sizes = large_groups.selectExpr(key, "_size AS count")
        bracketed = join_lookup(
            bracketed, bounds, [key], spread_by=spread_by, counts=sizes
        )
        value_in_bracket = f"if({value_col} <= {low_col} OR {value_col} >= {high_col}, NULL, {value_col})"
        agg_exprs.append(
            f"struct(count({value_col}) AS n, count_if({value_col} <= {low_col}) AS n_below,"
            f" sort_array(collect_list({value_in_bracket})) AS inside,"
            f" max({low_col}) AS low, max({high_col}) AS high) AS {name}"
        )
        lower, upper = (_value_at_rank(name, f"({name}.n - {i}) div 2") for i in (1, 0))
        median_exprs.append(
            f"if({name}.n > 0, {lower} / 2 + {upper} / 2, NULL) AS {name}"
        )
    stats = bracketed.groupBy(key).agg(*map(F.expr, agg_exprs))
    return stats.selectExpr(key, f"struct({', '.join(median_exprs)}) AS _found")


def _may_exceed_limit(count_col: str, max_values: int) -> Column:
    """Check whether a bracket, which spans under five quantile steps, may exceed ``max_values``."""
    return F.col(count_col) * 5 / _QUANTILES > max_values


def _value_at_rank(stats_col: str, rank: str) -> str:
    """Return SQL for the value at a 0-based middle rank. Outside the bracket it equals a bound."""
    offset = f"{rank} - {stats_col}.n_below"
    return (
        f"CASE WHEN {offset} < 0 THEN {stats_col}.low WHEN {offset} >= size({stats_col}.inside)"
        f" THEN {stats_col}.high ELSE {stats_col}.inside[int({offset})] END"
    )


def _narrow_brackets(
    df: DataFrame,
    brackets: DataFrame,
    key: str,
    value_col: str,
    spread_by: str,
    max_values: int,
) -> DataFrame:
    """Narrow the bracket around each key's median until at most ``max_values`` lie strictly inside.

    Each iteration computes approximate quantiles of the values inside the bracket and moves the
    bounds to one step below and one step above the middle ranks. A step is ten times the sketch's
    maximum error.
    """
    in_bracket = f"{value_col} > _low AND {value_col} < _high"
    percentiles = ", ".join(f"{step / _QUANTILES}D" for step in range(_QUANTILES + 1))
    lower_middle, upper_middle = (
        f"try_divide({rank} - n_below, n_inside) * {_QUANTILES}"
        for rank in ("(n + 1) div 2", "n div 2 + 1")
    )
    # An out-of-range quantile index yields null, in which case the previous bound is kept.
    low_idx = f"least(floor({lower_middle}) - 1, {_QUANTILES})"
    high_idx = f"greatest(ceil({upper_middle}) + 1, 0)"
    while True:
        narrowed = staged(
            join_lookup(df, brackets, [key], spread_by=spread_by)
            .groupBy(key, "_low", "_high")
            .agg(
                F.expr(f"count({value_col}) AS n"),
                F.expr(f"count_if({value_col} <= _low) AS n_below"),
                F.expr(f"count_if({in_bracket}) AS n_inside"),
                F.expr(
                    f"percentile_approx(if({in_bracket}, {value_col}, NULL), array({percentiles}), {_ACCURACY})"
                ).alias("quantiles"),
            )
            .selectExpr(
                key,
                "n_inside",
                f"nvl(get(quantiles, try_cast({low_idx} AS int)), _low) AS _low",
                f"nvl(get(quantiles, try_cast({high_idx} AS int)), _high) AS _high",
            )
        )
        brackets = narrowed.drop("n_inside")
        if narrowed.filter(_may_exceed_limit("n_inside", max_values)).isEmpty():
            return brackets
