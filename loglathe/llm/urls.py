"""Spark column expressions for URL parsing and canonicalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    when,
)

# Capture groups: scheme, host, port, path, query.
URL_PATTERN = r"(?s)^\s*([A-Za-z][\w+.-]*)://(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]+)(?::0*(\d*))?([^?#]*)\??([^#]*)"
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w*|gclid|fbclid)(=|$)"
DEFAULT_PORTS = ("http:80", "https:443")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(rtrim(url), URL_PATTERN, group)


def host_of(url: Column) -> Column:
    """Return the lowercase host without a trailing dot, or null if the URL is not absolute."""
    return nullif(rtrim(lower(_extract_url_part(url, 2)), lit(".")), lit(""))


def path_of(url: Column) -> Column:
    """Return the path with dot segments resolved, or "/" if the path is empty."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(
        regexp_replace(_extract_url_part(url, 4), r"(^|/\.\.?)$", "$1/"), "/"
    )
    return array_join(
        aggregate(segments, array().cast("array<string>"), resolve_segment), "/"
    )


def query_of(url: Column) -> Column:
    """Return "?" followed by the sorted non-tracking query parameters, or an empty string if there are none."""
    params = F.filter(
        split(_extract_url_part(url, 5), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    return regexp_replace(array_join(sort_array(params), "&"), r"(?s)^(?=.)", "?")


def canonical_url(url: Column) -> Column:
    """Return the URL with its host, path and query normalized, and user info, default port and fragment removed."""
    scheme = lower(_extract_url_part(url, 1))
    port = _extract_url_part(url, 3)
    is_default_port = (port == "") | concat_ws(":", scheme, port).isin(*DEFAULT_PORTS)
    port_suffix = when(is_default_port, "").otherwise(concat(lit(":"), port))
    return concat(
        scheme, lit("://"), host_of(url), port_suffix, path_of(url), query_of(url)
    )
