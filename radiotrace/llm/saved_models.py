"""Persist fitted models so that whitening, scoring and clustering are consistent across batches.

A model is a named tuple of scalars, arrays and nested named tuples. It is saved as a Parquet table
with one row per field, so it is portable and loading it never executes stored code.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from radiotrace.sources.versions import publish, read_published

Model = TypeVar("Model", bound=tuple)

_MODEL_SCHEMA = "field string, dtype string, shape array<int>, entries array<double>"


def save_model(spark: SparkSession, model: tuple, path: str) -> None:
    """Publish a ``Whitening``, ``QualityModel`` or ``ClusterModel`` as the latest version."""
    rows = [
        (
            field,
            array.dtype.name,
            list(array.shape),
            array.astype(float).ravel().tolist(),
        )
        for field, array in _flatten_fields(model, type(model).__name__)
    ]
    publish(spark.createDataFrame(rows, _MODEL_SCHEMA).coalesce(1), path)


def load_model(spark: SparkSession, model_type: type[Model], path: str) -> Model:
    """Load the latest model saved under ``path``, with no loss of precision.

    Raises:
        FileNotFoundError: If no model has been saved under ``path``.
        ValueError: If the saved model does not match ``model_type``.
    """
    arrays = {
        row.field: np.array(row.entries, row.dtype).reshape(row.shape)
        for row in read_published(spark, path).collect()
    }
    try:
        return _unflatten_fields(model_type, model_type.__name__, arrays)
    except KeyError as missing_field:
        raise ValueError(f"The model in {path} has no {missing_field}.") from None


def _flatten_fields(value: object, field: str) -> Iterator[tuple[str, np.ndarray]]:
    if isinstance(value, tuple):
        for name, child in value._asdict().items():
            yield from _flatten_fields(child, f"{field}.{name}")
    else:
        yield field, np.asarray(value)


def _unflatten_fields(
    field_type: type, field: str, arrays: dict[str, np.ndarray]
) -> object:
    if issubclass(field_type, tuple):
        hints = get_type_hints(field_type).items()
        return field_type(
            *(
                _unflatten_fields(hint, f"{field}.{name}", arrays)
                for name, hint in hints
            )
        )
    return arrays[field] if field_type is np.ndarray else field_type(arrays[field])
