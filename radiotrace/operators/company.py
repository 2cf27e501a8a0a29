"""Co-presence analysis. Two tags are co-present if they share a nearest node in a time slot."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radiotrace.functions.clock import local_date, to_micros
from radiotrace.functions.signal import n_nodes
from radiotrace.operators.movement import SLOT, get_nearest_nodes, with_slot
from radiotrace.scaling.components import connected_components
from radiotrace.scaling.joins import join_lookup
from radiotrace.session import staged

TAGS_PER_TILE = 256

_CO_PRESENCE_KEYS = ["slot", "node_id"]


def find_daily_groups(pings: DataFrame, zone: str, slot: timedelta = SLOT) -> DataFrame:
    """Group tags into the connected components of each local date's co-presence graph.

    Each tag is linked to the lowest tag ID at the same node and slot. This yields the same
    components as linking every pair, with only one edge per tag.
    """
    presence = staged(
        get_nearest_nodes(with_slot(pings, slot), "slot").select(
            *_CO_PRESENCE_KEYS, "tag_id"
        )
    )
    min_tags = presence.groupBy(*_CO_PRESENCE_KEYS).agg(
        F.expr("min(tag_id) AS a"), F.expr("count(*) AS count")
    )
    min_tags = staged(min_tags.filter("count > 1"))
    edges = join_lookup(
        presence,
        min_tags,
        _CO_PRESENCE_KEYS,
        "left",
        spread_by="tag_id",
        counts=min_tags,
    ).select(
        local_date("slot", zone).alias("graph"),
        F.expr("nvl(a, tag_id) AS a"),
        F.expr("tag_id AS b"),
    )
    return connected_components(edges).toDF(
        "local_date", "tag_id", "group_id", "group_size"
    )


def compute_co_presence(
    pings: DataFrame,
    tags: DataFrame,
    slot: timedelta = SLOT,
    tags_per_tile: int = TAGS_PER_TILE,
) -> DataFrame:
    """Return slot and node counts, time range and a same-nest flag per pair of co-present tags.

    To avoid generating pairs for every slot, a tag is joined to the others at a node only when it
    arrives, and that match covers all slots until either leaves. Large groups are split into tiles
    that are joined in separate tasks, which limits skew without dropping any pairs.
    """
    presence = staged(_build_presence_intervals(pings, slot))
    groups = staged(
        presence.groupBy(*_CO_PRESENCE_KEYS)
        .agg(F.expr("count(*) AS count"), F.expr("bool_or(arrives) AS changed"))
        .filter("count > 1")
        .withColumn("n_tiles", F.expr(f"int(ceil(count / {tags_per_tile}))"))
    )
    group_members = join_lookup(
        presence,
        groups.filter("changed"),
        _CO_PRESENCE_KEYS,
        spread_by="tag_id",
        counts=groups,
    )
    hash_tile = "pmod(hash(tag_id), n_tiles)"
    all_tiles = "explode(sequence(0, n_tiles - 1))"
    arrivals = group_members.filter("arrives").selectExpr(
        "slot",
        "node_id",
        "struct(tag_id, until) AS new",
        f"{hash_tile} AS i",
        f"{all_tiles} AS j",
    )
    candidates = group_members.selectExpr(
        "slot",
        "node_id",
        "struct(tag_id, until, arrives) AS other",
        f"{all_tiles} AS i",
        f"{hash_tile} AS j",
    )
    pairs = (
        arrivals.join(candidates.hint("merge"), ["slot", "node_id", "i", "j"])
        .filter("NOT other.arrives OR new.tag_id < other.tag_id")
        .selectExpr(
            "least(new.tag_id, other.tag_id) AS tag_a",
            "greatest(new.tag_id, other.tag_id) AS tag_b",
            "node_id",
            "slot",
            "least(new.until, other.until) AS until",
        )
        .groupBy("tag_a", "tag_b")
        .agg(
            F.expr(
                f"sum((unix_micros(until) - unix_micros(slot)) div {to_micros(slot)} + 1)"
            ).alias("n_meetings"),
            n_nodes(),
            F.expr("min(slot) AS first_met"),
            F.expr("max(until) AS last_met"),
        )
    )
    pairs_with_nests = pairs
    for side in "ab":
        nests = tags.selectExpr(f"tag_id AS tag_{side}", f"nest_id AS nest_{side}")
        pairs_with_nests = pairs_with_nests.join(nests, f"tag_{side}")
    return pairs_with_nests.selectExpr(
        *pairs.columns, "nvl(nest_a = nest_b, false) AS same_nest"
    )


def _build_presence_intervals(pings: DataFrame, slot: timedelta) -> DataFrame:
    """Return each tag's node per slot, with an ``arrives`` flag and the visit's end as ``until``.

    Window partitions have one row per slot, so their size is bounded by the date range.
    """
    tag_node_window = Window.partitionBy("tag_id", "node_id").orderBy("slot")
    visit_window = Window.partitionBy("tag_id", "node_id", "stay")
    return (
        get_nearest_nodes(with_slot(pings, slot), "slot")
        .withColumn(
            "stay",
            F.unix_micros("slot")
            - F.count("*").over(tag_node_window) * to_micros(slot),
        )
        .select(
            "slot",
            "node_id",
            "tag_id",
            (F.col("slot") == F.min("slot").over(visit_window)).alias("arrives"),
            F.max("slot").over(visit_window).alias("until"),
        )
    )
