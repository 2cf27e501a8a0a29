"""Tests for URL rule matching and block propagation to aliases. All URLs and pages are synthetic."""

import random
from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from radiotrace.llm import urls
from radiotrace.llm.queries import URL_RULES, url_verdicts
from radiotrace.llm.url_filter import apply_url_rules, create_rule_table
from tests.llm.corpus import make_documents
from tests.support import assert_rows, assert_scalable, table

PAGES_SCHEMA = "page_id long, url string, html string"
REDIRECTS_SCHEMA = "url string, target string"


def canonical_link_html(target):
    return f'<head><link href="{target}" REL=canonical></head>'


def meta_refresh_html(target):
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.NET/en/x?q": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://net/#x": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://É.org/fr/?u=y://a.net/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://a.tie.io/ab": ("a.tie.io", "/ab", "tie.io/ab", "allow"),
        "http://any.io": ("any.io", "", "any.io", "block"),
        f"http://{'a.' * 5000}net/": ("a." * 5000 + "net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("block", "a.tie.io", "/"),
        ("allow", "tie.io", "/ab"),
        ("block", "ANY.io", None),
    ]
    rules = [
        *URL_RULES,
        *extra_rules,
        *extra_rules,
        ("block", None, ""),
        (None, "planet", "/"),
    ]
    rules = table(spark, "verdict string, host string, path string", rules)
    pages = make_documents(
        spark, [(None, url, None) for url in expected] * 2, PAGES_SCHEMA
    )
    result = apply_url_rules(pages, rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_rows(result, [(url, *row) for url, row in expected.items()] * 2)
    assert_scalable(result)


def test_blocks_propagate_to_aliases_but_stop_at_explicit_allow(spark):
    blocked_url = "http://spam.net/"
    allowed_url = "http://example.net/en/a"
    cases = [
        (
            "http://a.com/1",
            "x" * 300_000 + canonical_link_html(blocked_url),
            blocked_url,
        ),
        ("http://a.com/dir/2", meta_refresh_html("../1"), blocked_url),
        ("https://A.com/1?utm_source=feed#top", "", blocked_url),
        ("http://a.com/1?page=2", "", None),
        (
            "http://example.com/de/",
            meta_refresh_html("//mirror.com"),
            "example.com/de/",
        ),
        ("http://mirror.com/", canonical_link_html("/"), "http://example.com/de/"),
        (allowed_url, canonical_link_html(blocked_url), None),
        ("http://b.com/", canonical_link_html(allowed_url), None),
        (
            "http://c.com/",
            f"<!-- {canonical_link_html(blocked_url)} --><script>'{meta_refresh_html(blocked_url)}'",
            None,
        ),
        (
            "http://d.com/",
            f'<link rel="stylesheet" href="{blocked_url}"><a href="{blocked_url}">',
            None,
        ),
    ]
    pages = make_documents(
        spark, [(i, *case[:2]) for i, case in enumerate(cases)], PAGES_SCHEMA
    )
    result = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    assert_rows(
        result.selectExpr(
            "page_id", "verdict", "if(verdict = 'block', nvl(rule, alias_of), NULL)"
        ),
        [
            (i, "block" if reason else "allow", reason)
            for i, (*_, reason) in enumerate(cases)
        ],
    )


def test_handles_chain_cycle_and_star_redirect_graphs(spark, no_broadcast):
    chain = [(f"http://chain.com/{i}", f"/{i + 1}") for i in range(12)]
    cycle = [(f"http://cycle.com/{i}", f"/{(i + 1) % 5}") for i in range(5)]
    star = [(f"http://star.com/{i}", "http://chain.com/0") for i in range(300)]
    redirects = [
        *chain,
        *cycle,
        *star,
        ("http://chain.com/12", "http://end.net/"),
        (None, None),
    ]
    pages = table(
        spark, PAGES_SCHEMA, [(1, url, None) for url, _ in chain + cycle + star]
    )
    result = apply_url_rules(
        pages,
        create_rule_table(spark, URL_RULES),
        table(spark, REDIRECTS_SCHEMA, redirects),
    )
    assert_rows(
        result.groupBy("host", "verdict").count(),
        [
            ("chain.com", "block", 12),
            ("cycle.com", "allow", 5),
            ("star.com", "block", 300),
        ],
    )


def test_block_propagation_matches_union_find_on_random_graph(spark):
    rng = random.Random(4)
    sites = rng.choices(
        ["plain.com/", "spam.net/", "example.net/en/"], [85, 3, 12], k=600
    )
    page_urls = [f"http://{site}{i}" for i, site in enumerate(sites)]
    redirects = [tuple(rng.choices(page_urls, k=2)) for _ in range(420)]
    parent = {url: url for url in page_urls}

    def find(url):
        return url if parent[url] == url else find(parent[url])

    for a, b in redirects:
        if "/en/" not in a + b:
            parent[find(a)] = find(b)
    blocked_url_by_root = {
        find(url): url for url in sorted(page_urls, reverse=True) if "spam" in url
    }
    expected = [
        (
            url,
            "block" if blocked_url else "allow",
            blocked_url if "plain" in url else None,
        )
        for url, blocked_url in zip(
            page_urls, map(blocked_url_by_root.get, map(find, page_urls))
        )
    ]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(page_urls)],
    )
    result = apply_url_rules(
        pages,
        create_rule_table(spark, URL_RULES),
        table(spark, REDIRECTS_SCHEMA, redirects),
    )
    assert_rows(result.select("url", "verdict", "alias_of"), expected)
    assert sum(bool(alias_of) for *_, alias_of in expected) > 50


def test_resolve_url_matches_urljoin(spark):
    bases = ["https://h.com", "https://h.com/a/b/c?q=1"]
    links = [
        "x",
        "./x",
        "../x",
        "../../../x",
        "/x?y",
        "//o.com/x",
        "?p=2",
        "ftp://o.com/",
    ]
    pairs = [(base, link) for base in bases for link in links]
    resolved = table(spark, REDIRECTS_SCHEMA, pairs).select(
        urls.resolve_url(F.col("url"), F.col("target"))
    )
    assert_rows(resolved, [(urljoin(*pair),) for pair in pairs])


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(
        table(spark, PAGES_SCHEMA, []), create_rule_table(spark, [])
    ).isEmpty()


def test_query_matches_brute_force_rule_matching(spark, corpus_dir, sample):
    def expected_row(page):
        _, host, path, *_ = urlsplit(page["url"])
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for verdict, domain, prefix in URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return (
            page["page_id"],
            host,
            path,
            *max(matching_rules, default=(0, None, "allow"))[1:],
            None,
        )

    assert_rows(url_verdicts(spark, corpus_dir), map(expected_row, sample("pages")))
