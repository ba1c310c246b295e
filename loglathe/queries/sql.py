"""DuckDB SQL fragments shared by the queries."""

# Regexes over hex-encoded bytes, matching valid UTF-8 sequences and the longest prefixes of truncated ones.
_CONTINUATION_BYTE = "[89AB]."
_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_CONTINUATION_BYTE}|ED[89].)"
_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_CONTINUATION_BYTE}|F48.)"
_VALID_UTF8_SEQUENCE = f"[0-7].|(?:C[2-9A-F]|D.){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
_INVALID_UTF8_SEQUENCE = (
    f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|.."
)

_RAW_PRIORITY = "TRY_CAST(regexp_extract(line, '^<([0-9]{1,3})>', 1) AS INTEGER)"
PRIORITY = f"(CASE WHEN {_RAW_PRIORITY} <= 191 THEN {_RAW_PRIORITY} END)"
LINE_BYTES = "coalesce(sum(strlen(line)), 0)::BIGINT"
DISTINCT_REQUESTS = "(SELECT DISTINCT * FROM order_requests)"
DISTINCT_LINES = "(SELECT DISTINCT * FROM syslog_lines)"
MIDNIGHT = "TIMESTAMPTZ '2025-06-10 00:00:00+00'"


def utf8(blob: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    sequences = f"regexp_extract_all(hex({blob}), '{_VALID_UTF8_SEQUENCE}|{_INVALID_UTF8_SEQUENCE}')"
    replace_invalid = f"lambda piece: CASE WHEN regexp_full_match(piece, '{_VALID_UTF8_SEQUENCE}') THEN piece ELSE 'EFBFBD' END"
    return f"decode(unhex(array_to_string(list_transform({sequences}, {replace_invalid}), '')))"


def terms(text: str) -> str:
    """Return SQL that tokenizes text into lowercase terms.

    DuckDB lowercases one character at a time, so Unicode's two special cases (dotted capital I
    and final sigma) are handled explicitly.
    """
    normalized_text = rf"regexp_replace(replace({text}, 'İ', 'i̇'), '(\p{{L}})Σ(\P{{L}}|$)', '\1ς\2', 'g')"
    return rf"regexp_extract_all(lower({normalized_text}), '[\p{{L}}\p{{N}}]+')"


def tokens(table: str, key_col: str, text_col: str = "text") -> str:
    """Return a subquery with one row per token, containing the key column, ``term`` and ``pos``."""
    terms_query = f"SELECT {key_col}, {terms(text_col)} AS listed FROM {table}"
    return f"(SELECT {key_col}, unnest(listed) AS term, generate_subscripts(listed, 1) - 1 AS pos FROM ({terms_query}))"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def bucket(timestamp: str, interval: str = "1 hour") -> str:
    return f"time_bucket(INTERVAL '{interval}', {to_utc(timestamp)})"


def strict_json(blob: str) -> str:
    """Return SQL that decodes bytes as JSON text, yielding null unless they are standard JSON.

    DuckDB's own validation would accept NaN and trailing commas.
    """
    text = f"try(decode({blob}))"
    masked_text = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '0', 'g')"""
    has_nonstandard_syntax = rf"regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]')"
    return f"(CASE WHEN json_valid({text}) AND NOT {has_nonstandard_syntax} THEN {text} END)"
