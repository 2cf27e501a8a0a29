"""Aggregates over detections. All use partial aggregation, so high-volume tags cause no skew."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from radiotrace.study import Limits

ACTIVITY_COLUMNS = ("n_pings", "n_nodes", "sd_rssi")


def n_pings() -> Column:
    """Return the number of detections."""
    return F.expr("count(*) AS n_pings")


def n_nodes() -> Column:
    """Return the exact number of distinct nodes."""
    return F.expr("count(DISTINCT node_id) AS n_nodes")


def activity_aggregates() -> list[Column]:
    """Return the ping count, distinct node count and sample standard deviation of RSSI.

    The standard deviation is computed across all nodes and is null for a single ping.
    """
    return [n_pings(), n_nodes(), F.expr("stddev_samp(rssi) AS sd_rssi")]


def ping_range_aggregates() -> list[Column]:
    """Return the ``first_ping``, ``latest_ping`` and ``count`` aggregates."""
    return [
        F.expr("min(ping_time) AS first_ping"),
        F.expr("max(ping_time) AS latest_ping"),
        F.expr("count(*) AS count"),
    ]


def strongest_ping() -> Column:
    """Return the strongest detection as a ``(weakness, ping_time, node_id)`` struct.

    Ties are broken by earliest ping, then lowest node id. Results can be re-aggregated with
    ``min`` to get the strongest overall.
    """
    return F.expr("min(struct(-rssi AS weakness, ping_time, node_id))")


def strongest_reading() -> list[Column]:
    """Return the ``radio_id`` and ``rssi`` of the strongest reading.

    Ties are broken by lowest radio id, nulls last.
    """
    return [
        F.expr("min(struct(-rssi, radio_id IS NULL, radio_id)).radio_id AS radio_id"),
        F.expr("max(rssi) AS rssi"),
    ]


def is_low_activity(limits: Limits) -> Column:
    """Check whether an activity row is within all three thresholds.

    A single ping has a null ``sd_rssi``, which passes the standard deviation check.
    """
    return F.expr(low_activity_sql(limits))


def low_activity_sql(limits: Limits) -> str:
    """Return the ``is_low_activity`` predicate as a SQL string."""
    return (
        f"n_pings <= {limits.max_pings:d} AND n_nodes <= {limits.max_nodes:d}"
        f" AND (sd_rssi IS NULL OR sd_rssi < double('{float(limits.sd_below)}'))"
    )
