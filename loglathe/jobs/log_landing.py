"""Parse raw log files and write their lines to a table partitioned by route and event time."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    try_make_timestamp,
    when,
)

from loglathe.functions.syslog import parse_syslog_fields
from loglathe.functions.text import decode_utf8
from loglathe.functions.times import floor_time, time_label
from loglathe.jobs.log_files import DONE_SUFFIX
from loglathe.sources.folder_watch import watch_folder
from loglathe.sources.raw_files import read_numbered_lines
from loglathe.streaming.delivery import route_by_first_match
from loglathe.streaming.flow import AVAILABLE_NOW, MicroBatch, Pace, for_each_batch
from loglathe.tables.batches import BatchTable

APPLICATION_HEADER_PATTERN = r"\A(?:19[7-9]\d|20\d\d)-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3} [^ ]+ [^ ]+ "
# Log level for each syslog severity, indexed from 0 to 7.
SYSLOG_LEVELS = ["FATAL", "FATAL", "FATAL", "ERROR", "WARN", "INFO", "INFO", "DEBUG"]
MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
PARTITION_COLUMNS = ["route", "bucket"]
LANDED_SCHEMA = (
    "file_name string, line_no long, logged_at timestamp, level string, program string, message string, "
    "route string, bucket string"
)


def _build_log_entry(
    time_fields: Sequence[Column], level: Column, program: Column, message: Column
) -> Column:
    """Build a log entry struct, or null if ``time_fields`` (UTC year, month, day, hour, minute, second) are invalid."""
    *integer_fields, second = time_fields
    timestamp_parts = [
        *(field.cast("int") for field in integer_fields),
        second.cast("decimal(8,6)"),
    ]
    timestamp = try_make_timestamp(*timestamp_parts, lit("UTC"))
    entry_fields = {
        "logged_at": timestamp,
        "level": level,
        "program": program,
        "message": message,
    }
    return when(
        timestamp.isNotNull(),
        struct(*(column.alias(name) for name, column in entry_fields.items())),
    )


def parse_application_line(line: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss,SSS level program message``."""
    date_and_time = [
        line.substr(start, length)
        for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
    ]
    fields = split(line, " ", 5)
    entry = _build_log_entry(
        [*date_and_time, translate(line.substr(18, 6), ",", ".")],
        fields[2],
        fields[3],
        fields[4],
    )
    return when(line.rlike(APPLICATION_HEADER_PATTERN), entry)


def parse_syslog_line(line: Column, year: int) -> Column:
    """Parse a syslog line with a priority and header. Its timestamp has no year, so ``year`` supplies it."""
    fields = parse_syslog_fields(line)
    raw_timestamp = fields["stamp"]
    tag_pattern = r"\A([^ :\[]+)(?:\[\d+\])?: "
    month = array_position(lit(MONTHS), raw_timestamp.substr(1, 3))
    time_fields = [
        lit(year),
        month,
        *(raw_timestamp.substr(start, 2) for start in (5, 8, 11, 14)),
    ]
    program = nullif(regexp_extract(fields["message"], tag_pattern, 1), lit(""))
    level = get(lit(SYSLOG_LEVELS), fields["severity"])
    message = regexp_replace(fields["message"], tag_pattern, "")
    return _build_log_entry(time_fields, level, program, message)


def landed_table(spark: SparkSession, output: str) -> BatchTable:
    """Return the table written by ``land_log_files``."""
    return BatchTable(spark, output, partition_by=PARTITION_COLUMNS)


def land_log_files(
    spark: SparkSession,
    folder: str,
    output: str,
    progress: str,
    line_format: str = "application",
    year: int | None = None,
    rules: Sequence[tuple[str, Column]] | None = None,
    minutes: int = 10,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Parse the lines of each new file in a folder and write them to ``route=<name>/bucket=<start>`` partitions.

    ``line_format`` is 'application' or 'syslog'; syslog timestamps use ``year``, which defaults to the current year.
    ``rules`` may reference ``file_name``, ``logged_at``, ``level``, ``program`` and ``message``; by default errors
    are routed to 'alerts'. Unparseable lines are written in full to ``route=unparsed/bucket=none``. A file must be
    complete when it appears.
    """
    line = col("line")
    entry_by_format = {
        "application": parse_application_line(line),
        "syslog": parse_syslog_line(line, year or datetime.now(UTC).year),
    }
    if line_format not in entry_by_format:
        raise ValueError(
            f"the line format must be one of {', '.join(entry_by_format)}, not {line_format!r}"
        )
    rules = (
        [("alerts", col("level").isin("ERROR", "FATAL"))] if rules is None else rules
    )
    derived_columns = {
        "message": coalesce("message", line),
        "route": route_by_first_match(
            [("unparsed", col("logged_at").isNull()), *rules], "default"
        ),
        "bucket": coalesce(
            time_label(floor_time("logged_at", timedelta(minutes=minutes))), lit("none")
        ),
    }
    table = landed_table(spark, output)
    table.create(LANDED_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        lines = read_numbered_lines(batch.rows, folder).withColumn(
            "line", decode_utf8(line)
        )
        entries = (
            lines.select("*", inline(array(entry_by_format[line_format])))
            .withColumns(derived_columns)
            .drop("line")
        )
        table.append(entries.hint("rebalance", *PARTITION_COLUMNS), batch.label)

    changes = watch_folder(spark, folder, progress, ignore=f"*{DONE_SUFFIX}", pace=pace)
    new_files = changes.filter(col("size_before").isNull()).select("file_name", "size")
    for_each_batch(new_files, process_batch, progress, pace, stepwise=True)
