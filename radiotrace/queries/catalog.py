"""Registry of the predefined queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from radiotrace.queries import (
    activity,
    estimates,
    files,
    ingest,
    live,
    movement,
    nodes,
    reports,
    roster,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            files,
            roster,
            nodes,
            activity,
            movement,
            reports,
            live,
            estimates,
        )
        for name, function in vars(module).items()
        if getattr(function, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
