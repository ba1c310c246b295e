"""Streaming jobs over raw syslog lines: parsing, landing, routing, replication and live statistics."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    lower,
)

from loglathe.functions.syslog import (
    ERROR_SEVERITY,
    SECURITY_FACILITIES,
    facility,
    priority,
    severity,
    parse_syslog_fields,
)
from loglathe.functions.text import total_bytes
from loglathe.functions.times import HOUR, floor_time, time_label, utc_date
from loglathe.operators.joins import lookup
from loglathe.plans.layout import cluster_for_write
from loglathe.schemas import SCHEMAS, read_with_table_schema
from loglathe.sinks.inspection import log_events
from loglathe.sinks.rolling import RollingFileSink
from loglathe.sources.raw_files import read_lines, whole_file_ranges
from loglathe.storage.paths import SharedPath
from loglathe.streaming.dedup import deduplicate_stream
from loglathe.streaming.delivery import (
    FailoverSink,
    Sink,
    fan_out,
    route_by_first_match,
)
from loglathe.streaming.flow import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    for_each_batch,
    write_stream_to_files,
    read_stream,
)
from loglathe.tables.batches import BatchTable
from loglathe.tables.keyed import KeyedTable

log = logging.getLogger(__name__)

WINDOW_STATS_SCHEMA = "window_start timestamp, severity int, row_count long, line_bytes long, last_at timestamp"
ACTIVE_SENDERS_SCHEMA = "hour_start timestamp, row_count long, senders long"
SKETCH_BITS = 14


def stream_lines(
    spark: SparkSession, source: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    return read_stream(spark, source, SCHEMAS["syslog_lines"], pace)


def ingest_syslog(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> int:
    """Parse syslog lines into a table of priority, header and message. No line is dropped.

    Returns the number of lines in this run with no valid priority. Each micro-batch also reports its count to
    Spark's streaming query listeners as the observed metric 'syslog'.
    """
    events_df = (
        stream_lines(spark, source, pace)
        .withColumns(parse_syslog_fields("line"))
        .drop("line")
    )
    observed_df = events_df.observe(
        "syslog", count_if(col("priority").isNull()).alias("without_priority")
    )
    reader = spark.read.schema(events_df.schema)

    def list_output_files() -> set[str]:
        return (
            set(reader.parquet(output).inputFiles())
            if SharedPath(spark, output).exists()
            else set()
        )

    existing_files = list_output_files()
    write_stream_to_files(observed_df, output, progress, pace)
    new_events_df = reader.parquet(*map(unquote, list_output_files() - existing_files))
    missing_priority_count = new_events_df.filter(col("priority").isNull()).count()
    log.info("%d lines had no valid priority", missing_priority_count)
    return missing_priority_count


def show_syslog(
    spark: SparkSession,
    source: str,
    progress: str,
    max_logged: int = 20,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Log the first few parsed lines of each micro-batch without storing them, to smoke test a source."""
    events_df = (
        stream_lines(spark, source, pace)
        .withColumns(parse_syslog_fields("line"))
        .drop("line")
    )
    for_each_batch(
        events_df, lambda batch: log_events(batch.rows, max_logged), progress, pace
    )


def land_in_time_buckets(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    prefix: str = "Syslog",
    minutes: int = 10,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Write lines to ``<output>/<prefix>/bucket=<start>``, partitioned by ``received_at``. Late data is never dropped."""
    bucket = time_label(floor_time("received_at", timedelta(minutes=minutes)))
    lines_df = stream_lines(spark, source, pace).withColumn("bucket", bucket)
    write_stream_to_files(
        cluster_for_write(lines_df, ["bucket"]),
        f"{output}/{prefix}",
        progress,
        pace,
        partition_by=["bucket"],
    )


def write_rolling_files(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    roll_every: str = "30 seconds",
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Write lines to plain text files, rolling over to new files at each interval.

    A file is closed when the interval elapses or its micro-batch ends, and is never reopened.
    """
    interval = spark.range(1).select(expr(f"INTERVAL '{roll_every}'")).first()[0]
    sink = partial(
        RollingFileSink(spark, output).append, roll_seconds=interval.total_seconds()
    )
    lines_df = (
        stream_lines(spark, source, pace).select("line").filter(col("line").isNotNull())
    )
    fan_out(lines_df, [sink], progress, replace(pace, every=roll_every))


def read_rolling_files(spark: SparkSession, output: str) -> DataFrame:
    """Read every ``line`` of the closed files, byte for byte. Spark's text reader would drop a leading BOM (U+FEFF)."""
    return read_lines(
        whole_file_ranges(RollingFileSink(spark, output).files()), output
    ).select(col("line").cast("string"))


def standard_routes() -> list[tuple[str, Column]]:
    """Return the default routing rules in order of precedence: test hosts, unparsed lines, security events, errors."""
    return [
        ("sandbox", lower("environment") == "test"),
        ("unparsed", col("severity").isNull()),
        ("security", col("facility").isin(*SECURITY_FACILITIES)),
        ("alerts", col("severity") <= ERROR_SEVERITY),
    ]


def route_syslog(
    spark: SparkSession,
    source: str,
    hosts: str,
    output: str,
    progress: str,
    rules: Sequence[tuple[str, Column]] | None = None,
    default: str = "default",
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Write each line to the ``route=<name>`` partition of the first rule that it matches.

    Rules may reference the line's columns, its ``severity`` and ``facility``, and the sending host's columns.
    """
    lines_df = stream_lines(spark, source, pace)
    route = route_by_first_match(standard_routes() if rules is None else rules, default)
    table = BatchTable(spark, output, partition_by="route")
    table.create(lines_df.withColumn("route", lit(default)).schema)

    def process_batch(batch: MicroBatch) -> None:
        enriched_df = lookup(
            batch.rows, read_with_table_schema(spark, hosts, "log_hosts"), ["host_id"]
        )
        table.append(
            enriched_df.select(*lines_df.columns, route.alias("route")), batch.label
        )

    parsed_df = lines_df.withColumns(
        {"severity": severity(priority("line")), "facility": facility(priority("line"))}
    )
    for_each_batch(parsed_df, process_batch, progress, pace)


def copy_tables(spark: SparkSession, output: str) -> dict[str, BatchTable]:
    """Return the three output tables of ``copy_syslog``, keyed by name."""
    return {
        "archive": BatchTable(spark, f"{output}/archive"),
        "json": BatchTable(spark, f"{output}/json", file_format="json"),
        "daily": BatchTable(spark, f"{output}/daily", partition_by="log_day"),
    }


def copy_sinks(spark: SparkSession, output: str) -> list[Sink]:
    """Create the tables in ``copy_tables`` and return a sink that appends to each."""
    archive_table, json_table, daily_table = copy_tables(spark, output).values()
    for table in (archive_table, json_table):
        table.create(SCHEMAS["syslog_lines"])
    daily_table.create(f"{SCHEMAS['syslog_lines']}, log_day date")

    def append_by_day(df: DataFrame, label: str) -> None:
        daily_table.append(df.withColumn("log_day", utc_date("received_at")), label)

    return [archive_table.append, json_table.append, append_by_day]


def copy_syslog(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Copy every line to an archive table, a JSON Lines table and a table partitioned by day."""
    fan_out(
        stream_lines(spark, source, pace), copy_sinks(spark, output), progress, pace
    )


def deliver_with_failover(
    spark: SparkSession,
    source: str,
    output: str,
    backup: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Write lines to a table, buffering them in ``backup`` while it is unavailable and resending them once it recovers."""
    failover_sink = FailoverSink(spark, BatchTable(spark, output).append, backup)
    failover_sink.resend()
    fan_out(
        stream_lines(spark, source, pace), [failover_sink], progress, pace, cache=False
    )


def drop_resent_lines(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    remember: str = "6 hours",
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Append lines deduplicated by ``line_id``. Ids expire after ``remember`` so that state stays bounded."""
    write_stream_to_files(
        deduplicate_stream(stream_lines(spark, source, pace), ["line_id"], remember),
        output,
        progress,
        pace,
    )


def window_stats_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``keep_window_stats`` maintains."""
    return KeyedTable(
        spark,
        output,
        WINDOW_STATS_SCHEMA,
        ["window_start", "severity"],
        bucket_by=["window_start"],
    )


def keep_window_stats(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    window: str = "10 minutes",
    max_delay: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Maintain a table of line counts and sizes per time window and severity.

    By default late lines are always counted, and state grows by at most nine rows per window. Setting
    ``max_delay``, such as '2 days', adds a watermark: older windows are finalized and their state is evicted.
    Lines for those windows are then dropped silently; see ``closed_windows`` for a job that accounts for them.
    """
    lines_df = stream_lines(spark, source, pace)
    if max_delay:
        lines_df = lines_df.withWatermark("received_at", max_delay)
    grouped = lines_df.groupBy(
        F.window("received_at", window), severity(priority("line")).alias("severity")
    )
    stats_df = grouped.agg(
        count("*").alias("row_count"),
        total_bytes("line").alias("line_bytes"),
        F.max("received_at").alias("last_at"),
    ).withColumn("window_start", col("window.start"))
    table = window_stats_table(spark, output)
    for_each_batch(
        stats_df,
        lambda batch: table.put(batch.rows, batch.label),
        progress,
        pace,
        "update",
    )


def active_senders_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table that ``keep_active_senders`` maintains."""
    return KeyedTable(spark, output, ACTIVE_SENDERS_SCHEMA, ["hour_start"])


def keep_active_senders(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Maintain an approximate distinct count of sending hosts per hour.

    The state for each hour is one HyperLogLog sketch of at most 16 KiB, with a standard error under 1%.
    """
    grouped = stream_lines(spark, source, pace).groupBy(
        floor_time("received_at", HOUR).alias("hour_start")
    )
    approx_sender_count = hll_sketch_estimate(hll_sketch_agg("host_id", SKETCH_BITS))
    estimates_df = grouped.agg(
        count("*").alias("row_count"), approx_sender_count.alias("senders")
    )
    table = active_senders_table(spark, output)
    for_each_batch(
        estimates_df,
        lambda batch: table.put(batch.rows, batch.label),
        progress,
        pace,
        "update",
    )
