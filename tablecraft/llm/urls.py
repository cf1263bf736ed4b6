"""Spark SQL expressions for URL hosts and sort keys that tolerate malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures host, port, path and query, skipping the optional scheme and userinfo.
URL_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:]*)(:\d+)?([^?#]*)\??([^#]*)"
)


def extract_host(url_col: str) -> Column:
    """Return the lowercase host, or null if there is none."""
    return F.nullif(_extract_url_part(url_col, 1), F.lit(""))


def url_key(url_col: str) -> Column:
    """Return a SURT-style key that sorts a site's pages together: ``com,example,blog)/a?x=1&y=2``.

    Host labels are reversed and query parameters sorted. Case, the scheme, a leading www, default
    ports and the fragment are ignored. Null and empty URLs both map to ``)/``.
    """
    host = F.regexp_replace(_extract_url_part(url_col, 1), r"^www\d*\.", "")
    port = F.regexp_replace(_extract_url_part(url_col, 2), "^:(80|443)$", "")
    path = F.coalesce(F.nullif(_extract_url_part(url_col, 3), F.lit("")), F.lit("/"))
    query = F.array_join(F.sort_array(F.split(_extract_url_part(url_col, 4), "&")), "&")
    authority = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")")
    )
    key = F.concat_ws("?", F.concat(authority, path), F.nullif(query, F.lit("")))
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def _extract_url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.lower(F.coalesce(url_col, F.lit(""))), URL_PATTERN, group)
