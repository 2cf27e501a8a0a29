"""Fuzzy matching of detected tag IDs to the roster, to find receiver misreads and roster typos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radiotrace.operators.roster import filter_by_season

TAG_LENGTH = 8


def match_misread_tags(
    raw: DataFrame, roster: DataFrame, season: int, min_pings: int = 10
) -> DataFrame:
    """Match each detected ID missing from the season's roster to its most likely roster ID.

    Matches differ only in case and surrounding spaces (``spelling``) or, after normalization, in
    ``one_character``. Candidates are ranked by closest match, then most rows, then lowest ID.

    A roster typo causes a bird's pings to be dropped. The ``likely_cause`` is ``roster_typo`` only
    on strong evidence: the ID passed receiver validation at ``min_pings`` or more distinct times
    (``n_validated``), and has more rows than its roster ID and the most of any near match of that
    roster ID that meets the threshold.

    To avoid pairwise comparison, each ID is expanded into its single-character deletion variants,
    which serve as join keys. Each variant keeps only its best roster ID.
    """
    detected_tags = (
        raw.filter("tag_id IS NOT NULL")
        .groupBy("tag_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT if(validated = 1, ping_time, NULL)) AS n_validated"),
        )
    )
    roster_tags = (
        filter_by_season(roster, season)
        .selectExpr("tag_id", "true AS listed")
        .distinct()
    )
    variants = (
        detected_tags.join(roster_tags, "tag_id", "full")
        .fillna(0)
        .selectExpr("*", "upper(trim(tag_id)) AS tidy")
        .selectExpr("*", f"if(length(tidy) = {TAG_LENGTH}, {TAG_LENGTH}, 0) AS n_gaps")
        .selectExpr("*", "explode(sequence(0, n_gaps)) AS gap")
        .selectExpr("*", "if(gap = 0, tidy, overlay(tidy, '', gap, 1)) AS form")
    )
    best_matches = (
        variants.filter("listed")
        .groupBy("gap", "form")
        .agg(
            F.expr("min(struct(gap > 0 AS differs, -n_rows AS rarity, tag_id)) AS best")
        )
    )
    eligible_count = f"if(n_validated >= {min_pings:d}, n_rows, NULL)"
    max_eligible_count = f"max({eligible_count}) OVER (PARTITION BY roster_tag_id)"
    is_most_frequent = (
        f"n_rows > roster_tag_rows AND {eligible_count} = {max_eligible_count}"
    )
    return (
        variants.filter("listed IS NULL")
        .join(best_matches, ["gap", "form"])
        .groupBy("tag_id", "n_rows", "n_validated")
        .agg(F.expr("min(best) AS best"))
        .selectExpr(
            "tag_id",
            "n_rows",
            "n_validated",
            "best.tag_id AS roster_tag_id",
            "-best.rarity AS roster_tag_rows",
            "if(best.differs, 'one_character', 'spelling') AS difference",
        )
        .selectExpr(
            "*", f"if({is_most_frequent}, 'roster_typo', 'misread') AS likely_cause"
        )
    )
