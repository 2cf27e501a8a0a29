"""Group URLs that redirects and canonical links identify as the same page.

The groups are the connected components of the link graph, found by alternating large-star and
small-star operations until every component is a star centred on its minimum URL (Kiveris et al.,
2014). Each operation is an aggregation and a join, so even a hub linked from a third of all pages
never has its edges collected in one task. Neither operation increases the edge count, and the
number of iterations is logarithmic in the length of a redirect chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.scaling.joins import join_lookup
from radiotrace.session import Stage


def find_connected_components(links_df: DataFrame, stage: Stage) -> DataFrame:
    """Return each linked ``address`` with the minimum address in its component as ``root``.

    Args:
        links_df: Undirected edges ``a`` and ``b``. Nulls, self-loops and duplicates are ignored.
        stage: Materialises each iteration's intermediate DataFrames.
    """
    oriented_df = links_df.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges_df = stage(oriented_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_large_star(edges_df, stage))
        edges_df = stage(_small_star(edges_df, stage))
    roots_df = edges_df.selectExpr("low", "low").distinct()
    return edges_df.union(roots_df).toDF("address", "root")


def _large_star(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum of the vertex and its neighbours."""
    min_neighbour_df = stage(
        edges_df.groupBy(F.col("high").alias("via")).agg(F.expr("min(low) AS lowest"))
    )
    joined_df = join_lookup(
        edges_df.toDF("high", "via"),
        min_neighbour_df,
        ["via"],
        "left",
        spread_by="high",
    )
    return joined_df.selectExpr("high", "nvl(lowest, via) AS low").distinct()


def _small_star(edges_df: DataFrame, stage: Stage) -> DataFrame:
    """Connect each vertex and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = stage(edges_df.groupBy("high").agg(F.expr("min(low) AS lowest")))
    joined_df = join_lookup(edges_df, min_neighbour_df, ["high"], spread_by="low")
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every vertex with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (address, leads_down)"
    )
    vertices_df = endpoints_df.groupBy("address").agg(
        F.expr("any(leads_down) AND count(*) > 1 AS unsettled")
    )
    return vertices_df.filter("unsettled").isEmpty()
