"""Text decoding, tokenization and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
)

from loglathe.functions import ColumnLike, as_column

TERM_PATTERN = r"[\p{L}\p{N}]+"
WORD_PATTERN = r"[^ \t\r\n]+"

# Escape sequences for TSV fields. The backslash must come first to avoid double escaping.
LINE_ESCAPES = {"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}
NULL_FIELD = "\\N"


def decode_utf8(data: ColumnLike) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD instead of failing the job."""
    return make_valid_utf8(as_column(data).cast("string"))


def byte_length(value: ColumnLike) -> Column:
    """Return the length in bytes of a binary value or UTF-8 string, or null for null input."""
    return octet_length(value).cast("long")


def total_bytes(value: ColumnLike) -> Column:
    """Sum the byte lengths of a group's values, returning 0 if there are no non-null values."""
    return coalesce(F.sum(octet_length(value)), lit(0))


def extract_terms(lowercase_text: ColumnLike, pattern: str = TERM_PATTERN) -> Column:
    """Extract the terms from text that is already lowercased."""
    return regexp_extract_all(lowercase_text, lit(pattern), 0)


def tokenize(text: ColumnLike, pattern: str = TERM_PATTERN) -> Column:
    """Lowercase text and extract its terms in order. By default, terms are runs of Unicode letters and numbers."""
    return extract_terms(lower(text), pattern)


def words(text: ColumnLike) -> Column:
    """Split text on spaces, tabs and line breaks, preserving case and punctuation."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def to_tsv_line(*columns: ColumnLike) -> Column:
    """Serialize columns as a TSV line, escaped so that every value, including null, can be recovered."""

    def escape_field(column: ColumnLike) -> Column:
        text = as_column(column).cast("string")
        for character, escape in LINE_ESCAPES.items():
            text = replace(text, lit(character), lit(escape))
        return coalesce(text, lit(NULL_FIELD))

    return concat_ws("\t", *map(escape_field, columns))
