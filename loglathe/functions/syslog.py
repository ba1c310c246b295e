"""Parsing for BSD syslog lines (RFC 3164): ``<priority>Mmm dd hh:mm:ss sender message``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    substr,
    substring,
    when,
)

from loglathe.functions import ColumnLike, as_column

# A priority has one to three digits and a maximum value of 191.
PRIORITY_PATTERN = r"\A<(0?[0-9]{1,2}|1[0-8][0-9]|19[01])>"
TIMESTAMP_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [ 0-9][0-9] [0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_LENGTH = len("Mmm dd hh:mm:ss")
PRIORITY_AND_HEADER_PATTERN = rf"{PRIORITY_PATTERN}(?:{TIMESTAMP_PATTERN} [^ ]+ )?"

SEVERITY_COUNT = 8
ERROR_SEVERITY = 3
SECURITY_FACILITIES = (4, 10)


def priority(line: ColumnLike) -> Column:
    """Extract a line's leading priority, or return null if it has none."""
    return nullif(regexp_extract(line, PRIORITY_PATTERN, 1), lit("")).cast("int")


def facility(priority: ColumnLike) -> Column:
    """Return the facility code encoded in a priority."""
    return shiftright(priority, 3)


def severity(priority: ColumnLike) -> Column:
    """Return the severity level encoded in a priority, from 0 (emergency) to 7 (debug)."""
    return as_column(priority) % SEVERITY_COUNT


def strip_priority(line: ColumnLike) -> Column:
    """Remove a line's priority prefix, if present."""
    return regexp_replace(line, PRIORITY_PATTERN, "")


def parse_syslog_fields(line: ColumnLike) -> dict[str, Column]:
    """Parse a line into columns for ``withColumns``. Without a priority, the whole line is the message.

    The regex runs once per line, and the fields are sliced from the matched prefix.
    """
    prefix = regexp_extract(line, PRIORITY_AND_HEADER_PATTERN, 0)
    header_start = instr(prefix, ">") + 1
    sender_start = header_start + TIMESTAMP_LENGTH + 1
    priority_value = when(
        prefix != "", substring(prefix, 2, header_start - 3).cast("int")
    )
    has_header = prefix.endswith(" ")
    return {
        "priority": priority_value,
        "facility": facility(priority_value),
        "severity": severity(priority_value),
        "stamp": when(has_header, substring(prefix, header_start, TIMESTAMP_LENGTH)),
        "sender": when(has_header, rtrim(substr(prefix, sender_start))),
        "message": substr(line, length(prefix) + 1),
    }
