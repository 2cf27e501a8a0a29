"""Helpers for excluding each tag's warm-up period when pings arrive out of order.

A tag's first ping time can only decrease, so a ping after the warm-up period can be aggregated
immediately. Other pings are buffered until an older ping arrives and moves the cutoff before them.
"""

from __future__ import annotations

import pyarrow as pa

from radiotrace.scaling.buckets import shipped
from radiotrace.streaming.tag_state import aggregate_over_tag, reduced

# A partial aggregate of pings for one tag, node, local ``day`` and ``window``.
SUMMARY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["tag_id", "node_id"], pa.binary()),
        **dict.fromkeys(["day", "window", "first", "last", "n"], pa.int64()),
        **dict.fromkeys(["mean", "variance", "strongest"], pa.float64()),
    }
)


@shipped
def summarise_pings(pings: pa.Table, warm_up: int) -> pa.Table:
    """Aggregate pings known to be past the warm-up; also group the rest by timestamp (``at``)."""
    ping_times = pings["at"].to_numpy()
    warm_up_times = pa.array(
        ping_times, mask=ping_times > aggregate_over_tag(pings, "at", "min") + warm_up
    )
    return reduced(
        pings.append_column("undecided", warm_up_times),
        ["tag_id", "node_id", "day", "window", "undecided"],
        first=("at", "min"),
        last=("at", "max"),
        n=("at", "count"),
        mean=("rssi", "mean"),
        variance=("rssi", "variance"),
        strongest=("rssi", "max"),
    )


def split_at_warm_up(summaries: pa.Table, warm_up: int) -> tuple[pa.Table, pa.Table]:
    """Split one tag's summaries into those within its warm-up period and those after it."""
    start_times = summaries["first"].to_numpy()
    is_post_warm_up = start_times > start_times.min() + warm_up
    return summaries.filter(~is_post_warm_up), summaries.filter(is_post_warm_up)
