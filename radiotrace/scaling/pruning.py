"""Date pruning helpers for reading only the dates affected by a change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame


def collect_distinct_dates(df: DataFrame, date_col: str) -> list[date]:
    """Return a column's distinct dates, sorted. Dates are low-cardinality, so safe to collect."""
    [(dates,)] = df.selectExpr(f"collect_set({date_col})").collect()
    return sorted(dates)


def filter_by_dates(df: DataFrame, date_col: str, dates: Sequence[date]) -> DataFrame:
    """Filter to the given dates with a literal predicate that can be pushed down to the scan."""
    literals = ", ".join(f"DATE '{day}'" for day in dates)
    return df.filter(f"{date_col} IN ({literals})" if dates else "false")
