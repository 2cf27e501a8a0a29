"""Filter pages with URL allow and block rules, propagating blocks to aliases.

Redirects and canonical links are edges between URLs of the same page. Each connected component is
therefore a set of aliases, and a block on one member propagates to the others. An explicit allow
takes precedence: an allowed URL is never blocked and blocks do not propagate through it, so a
blocked site cannot get an allowed page's aliases blocked by linking to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radiotrace.llm import urls
from radiotrace.llm.aliases import find_connected_components
from radiotrace.scaling.joins import join_lookup
from radiotrace.session import Stage, staged, staging


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the table for ``apply_url_rules`` from a short list of ``(verdict, host, path)``."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Label every row of ``pages`` as allowed or blocked.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule wins; ties prefer allow, then the lexicographically first rule. A URL with no
    matching rule is blocked if it is an alias of a blocked URL. A null URL, or one without ``://``,
    has an empty host and path and is allowed. Null HTML has no links. Rows with null or duplicate
    ids are evaluated independently, other columns are ignored, and empty input returns no rows.

    Args:
        pages: Rows of ``page_id``, ``url`` and ``html``. The full HTML is scanned for links.
        rules: Any number of rows of ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A
            null path matches all paths. Rules without a host or a valid verdict are ignored.
        redirects: Crawler redirect log of ``url`` and ``target``. Neither has to be in ``pages``.

    Returns:
        ``page_id``, ``url``, ``host``, ``path``, the matching ``rule`` (host plus path),
        ``verdict`` and, for a blocked alias, ``alias_of``: the lexicographically smallest
        rule-blocked URL in its component.
    """
    rules = rules.filter("verdict IN ('allow', 'block') AND host <> ''").select(
        "verdict",
        urls.extract_host(F.concat(F.lit("://"), "host")).alias("domain"),
        F.expr("nvl(path, '') AS prefix"),
    )
    url = F.col("url")
    parsed_pages = staged(
        pages.select(
            "page_id", url, urls.extract_alias_links(url, F.col("html")).alias("to")
        )
    )
    links = parsed_pages.select(url, F.explode("to").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.select(url, urls.resolve_url(url, F.col("target")))
        )
    all_urls = parsed_pages.select(url).union(
        links.select(F.explode(F.array(url, "target")))
    )
    rule_matches = staged(_match_best_rules(all_urls.distinct(), rules))
    with staging(pages.sparkSession) as stage:
        aliases = staged(_find_blocked_aliases(links, rule_matches, stage))

    labelled = join_lookup(
        parsed_pages.drop("to"), rule_matches, ["url"], "left", spread_by="page_id"
    )
    labelled = labelled.withColumn("address", urls.normalise_url(url))
    counts = parsed_pages.groupBy(urls.normalise_url(url).alias("address")).count()
    labelled = join_lookup(
        labelled, aliases, ["address"], "left", spread_by="page_id", counts=counts
    )
    return labelled.select(
        "page_id",
        url,
        urls.extract_host(url).alias("host"),
        urls.path(url).alias("path"),
        "rule",
        F.expr("nvl(verdict, if(alias_of IS NULL, 'allow', 'block')) AS verdict"),
        F.expr("if(rule IS NULL, alias_of, NULL) AS alias_of"),
    )


def _match_best_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each ``url`` that matches any rule.

    Both joins are equi-joins: each URL is expanded to its domain suffixes, then to each path prefix
    length used by that domain's rules. This avoids a cross product of a host's rules and its URLs.
    """
    prefix_lengths = rules.selectExpr("domain", "length(prefix) AS length").distinct()
    candidates = distinct_urls.withColumn(
        "domain", F.explode(urls.domain_suffixes(urls.extract_host(F.col("url"))))
    )
    candidates = join_lookup(
        candidates, prefix_lengths, ["domain"], spread_by="url"
    ).withColumn("prefix", F.left(urls.path(F.col("url")), F.col("length")))
    return (
        join_lookup(candidates, rules.distinct(), ["domain", "prefix"], spread_by="url")
        .withColumn("rule", F.concat("domain", "prefix"))
        .groupBy("url")
        .agg(F.expr("min(struct(-length(rule), verdict, rule)) AS best"))
        .select("url", "best.rule", "best.verdict")
    )


def _find_blocked_aliases(
    links: DataFrame, rule_matches: DataFrame, stage: Stage
) -> DataFrame:
    """Return each ``address`` connected to blocked URLs, with the smallest as ``alias_of``."""
    verdicts = stage(
        rule_matches.groupBy(urls.normalise_url(F.col("url")).alias("address")).agg(
            F.expr("bool_or(verdict = 'allow') AS allowed"), F.expr("min(url) AS url")
        )
    )
    endpoints = urls.normalise_url(F.col("target")).alias("a"), urls.normalise_url(
        F.col("url")
    ).alias("b")
    edges = stage(links.select(*endpoints).distinct()).filter("a <> b")
    for join_key, other_key in ("ab", "ba"):
        allowed = verdicts.filter("allowed").select(F.col("address").alias(join_key))
        edges = join_lookup(
            edges, allowed, [join_key], "left_anti", spread_by=other_key
        )
    components = find_connected_components(edges, stage)
    blocked = (
        components.join(verdicts, "address")
        .groupBy("root")
        .agg(F.expr("min(url) AS alias_of"))
    )
    return join_lookup(components, stage(blocked), ["root"], spread_by="address").drop(
        "root"
    )
