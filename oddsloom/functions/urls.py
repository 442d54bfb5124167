"""Resolve links against a base URL, following RFC 3986 section 5."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from oddsloom.functions.columns import ColumnOrName

# Captures scheme, authority, path and query with their delimiters, to distinguish missing components from empty ones.
_URL_PATTERN = r"\A([A-Za-z][A-Za-z0-9+.-]*+:)?(//[^/?#]*+)?([^?#]*+)(\?[^#]*+)?"
_DOT_SEGMENT = r"(?:\A|/)\.\.?(?:/|\z)"


def _split_url(url: ColumnOrName) -> list[Column]:
    return [regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)]


def site_root(url: ColumnOrName) -> Column:
    """Return a URL's scheme and authority, without a trailing slash."""
    scheme, authority, _, _ = _split_url(url)
    return concat(scheme, authority)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"(?:\A[^/]+|(?<=/)[^/]*)/\z", "")
        return (
            when(segment.isin("..", "../"), parent)
            .when(segment.isin(".", "./"), acc)
            .otherwise(concat(acc, segment))
        )

    return when(
        path.rlike(_DOT_SEGMENT),
        aggregate(split(path, "(?<=/)"), lit(""), apply_segment),
    ).otherwise(path)


def resolve_url(base: ColumnOrName, link: ColumnOrName) -> Column:
    """Resolve a link to an absolute URL and drop its fragment. Case, queries and percent-encoding are preserved."""
    base_scheme, base_authority, base_path, base_query = _split_url(base)
    scheme, authority, path, query = _split_url(link)
    has_scheme_or_authority = (scheme != "") | (authority != "")
    is_same_page = ~has_scheme_or_authority & (path == "")
    base_dir = when((base_authority != "") & (base_path == ""), "/").otherwise(
        regexp_extract(base_path, r"(?s)\A.*/", 0)
    )
    merged_path = when(has_scheme_or_authority | path.startswith("/"), path).otherwise(
        concat(base_dir, path)
    )
    return concat(
        when(scheme != "", scheme).otherwise(base_scheme),
        when(has_scheme_or_authority, authority).otherwise(base_authority),
        when(is_same_page, base_path).otherwise(_remove_dot_segments(merged_path)),
        when(is_same_page & (query == ""), base_query).otherwise(query),
    )
