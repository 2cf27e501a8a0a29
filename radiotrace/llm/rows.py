"""Helpers for identifying rows with null or duplicate ids, and other DataFrame utilities."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key() -> Column:
    """Return a 128-bit digest of ``text``, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def serialise_non_text_columns(docs: DataFrame) -> Column:
    """Serialise all columns except ``text`` to JSON, giving a sort key for any schema."""
    return F.to_json(
        F.struct(*map(column, docs.drop("text").columns)), {"timeZone": "UTC"}
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for use in ``body``.

    An aliased column does not guarantee this: the optimiser may inline it into a lambda function,
    where it is recomputed for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def deterministic_rand(*columns: Column | str) -> Column:
    """Return a hash-based pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_texts(
    docs: DataFrame, sample_size: int, max_bytes: float = math.inf
) -> DataFrame:
    """Deterministically sample ``text`` from about ``sample_size`` rows, never exceeding that.

    Texts longer than ``max_bytes`` are excluded.
    """
    rand = deterministic_rand(text_or_empty(), *{"doc_id"}.intersection(docs.columns))
    candidates = docs.select(text_or_empty().alias("text"), rand.alias("draw"))
    is_sampled = (F.col("draw") * docs.count() < sample_size) & (
        F.octet_length("text") <= max_bytes
    )
    return candidates.filter(is_sampled).orderBy("draw").limit(sample_size).drop("draw")
