"""Parsing for access log request lines: ``client user method path status bytes``."""

import re
from collections.abc import Callable
from urllib.parse import unquote_to_bytes

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, nullif, split, when

from loglathe.functions import ColumnLike, as_column

REQUEST_LINE_PATTERN = r"\A[^ ]+ [^ ]+ [^ ]+ [^ ]+ [0-9]{3} (?:[0-9]{1,18}|-)\z"
REQUEST_FIELDS = {
    "client": "string",
    "user": "string",
    "method": "string",
    "path": "string",
    "status": "string",
    "bytes": "long",
}
MISSING_VALUE = "-"


def split_request(line: ColumnLike) -> Column:
    """Split a request line into its six fields, or return null if it is malformed."""
    return when(as_column(line).rlike(REQUEST_LINE_PATTERN), split(line, " "))


def request_fields(fields_col: str) -> list[Column]:
    """Expand a split request line into named, typed columns, with null for missing values."""
    return [
        nullif(get(fields_col, index), lit(MISSING_VALUE)).cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(REQUEST_FIELDS.items())
    ]


def search_phrase_decoder(parameter: str = "q") -> Callable[[bytes | None], str | None]:
    """Build a function that extracts and URL-decodes the search phrase from a raw request line.

    Unlike Spark's ``url_decode``, it preserves invalid percent escapes instead of failing.
    """
    param_pattern = re.compile(b"[?&]" + re.escape(parameter.encode()) + b"=([^& ]*)")

    def decode(line: bytes | None) -> str | None:
        match = param_pattern.search(line or b"")
        return match and unquote_to_bytes(match[1].replace(b"+", b" ")).decode(
            errors="replace"
        )

    return decode
