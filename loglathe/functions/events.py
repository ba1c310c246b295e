"""The event envelope shared across pipelines: string ``headers`` and an opaque binary ``body``."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    map_concat,
    map_filter,
    try_element_at,
)

from loglathe.functions import ColumnLike, as_column

EVENT_SCHEMA = "headers map<string,string>, body binary"


def _header_map(values: dict[str, ColumnLike]) -> Column:
    pairs = (
        (lit(name), as_column(value).cast("string")) for name, value in values.items()
    )
    headers = create_map(*chain.from_iterable(pairs)).cast("map<string,string>")
    return map_filter(headers, lambda _, value: value.isNotNull())


def event(body: ColumnLike, **headers: ColumnLike) -> list[Column]:
    """Build an event's ``headers`` and ``body`` columns for ``select``. Null-valued headers are omitted."""
    return [
        _header_map(headers).alias("headers"),
        as_column(body).cast("binary").alias("body"),
    ]


def get_header(name: str) -> Column:
    """Return the value of an event header, or null if it is missing."""
    return try_element_at("headers", lit(name))


def with_headers(**values: ColumnLike) -> Column:
    """Return the event's headers with the given ones added or overwritten. A null value removes the header."""
    other_headers = map_filter("headers", lambda name, _: ~name.isin(*values))
    return map_concat(coalesce(other_headers, _header_map({})), _header_map(values))
