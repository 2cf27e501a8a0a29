"""Report unreadable input without failing the run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from radiotrace.sources.versions import publish

_log = logging.getLogger(__name__)


def report_problems(problems: DataFrame, folder: str) -> DataFrame:
    """Publish and return a table of problems, logging a warning if it is not empty."""
    published = publish(problems, folder)
    if not published.isEmpty():
        _log.warning("Some input could not be read in full; it is listed in %s", folder)
    return published
