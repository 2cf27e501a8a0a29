"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"utm_\w*|fbclid|gclid"
# Comments and scripts are matched so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*\shref\s*=\s*["']?\s*([^"'\s]+)"""
)
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def domain_suffixes(host: Column) -> Column:
    """Return a host and all its parent domains, excluding any over the DNS name length limit."""
    truncated_host = F.right(F.concat(F.lit("."), host), F.lit(256))
    return F.regexp_extract_all(truncated_host, F.lit(r"(?s)\.(?=(.*))"))


def normalise_url(url: Column) -> Column:
    """Lowercase a URL's host and strip its scheme, fragment and tracking parameters.

    Returns null if the URL has no host.
    """
    parameters = F.split(F.regexp_extract(url, r"://[^?#]*(?:\?([^#]*))?", 1), "&")
    query = F.array_join(
        F.filter(parameters, lambda p: ~p.rlike(f"^({_TRACKING_PARAM_PATTERN})=")), "&"
    )
    path_or_root = F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/"))
    return F.when(
        extract_host(url) != "",
        F.concat(extract_host(url), path_or_root, F.lit("?"), query),
    )


def extract_alias_links(url: Column, html: Column) -> Column:
    """Extract the absolute target URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_link = F.concat(
            F.regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            F.regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )
        return F.replace(raw_link, F.lit("&amp;"), F.lit("&"))

    links = F.array_remove(
        F.transform(
            F.regexp_extract_all(html, F.lit(_HTML_TAG_PATTERN)), extract_target
        ),
        "",
    )
    return F.array_compact(
        F.transform(F.array_distinct(links), lambda link: resolve_url(url, link))
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve a possibly relative ``link`` against the ``base`` URL."""
    dot_segments = F.regexp_extract(link, r"^(?:\.\.?/)*+", 0)
    path_segments = F.split(path(base), "/")
    depth = F.greatest(
        F.size(path_segments) - 1 - F.regexp_count(dot_segments, F.lit(r"\.\.")),
        F.lit(1),
    )
    origin = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    directory_url = F.concat(
        origin, F.array_join(F.slice(path_segments, 1, depth), "/"), F.lit("/")
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), F.concat(F.regexp_extract(base, "^[^:]*:", 0), link)
        )
        .when(link.startswith("/"), F.concat(origin, link))
        .when(link.startswith("?"), F.concat(origin, path(base), link))
        .when(link.startswith("#"), base)
        .otherwise(F.concat(directory_url, F.substr(link, F.length(dot_segments) + 1)))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
