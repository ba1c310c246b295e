"""Queries that stream the stored tables through the log pipelines and return their output."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    map_entries,
    size,
    sort_array,
    transform,
)

from loglathe.functions.events import EVENT_SCHEMA, get_header
from loglathe.functions.text import byte_length, total_bytes, decode_utf8
from loglathe.functions.times import HOUR, floor_time, labelled_time
from loglathe.jobs import collection, syslog, uploads
from loglathe.queries import sql
from loglathe.queries.setting import create_job_paths
from loglathe.schemas import SCHEMAS, read_with_table_schema, read_table, table_path
from loglathe.sources.sequence import land_sequence
from loglathe.streaming.delivery import FailoverSink, fan_out
from loglathe.streaming.rehearsal import deliveries, expecting_crash, failing_sink
from loglathe.tables.batches import BatchTable

LINE_FIGURES_SQL = f"count(*) AS row_count, count(DISTINCT line_id) AS distinct_lines, {sql.LINE_BYTES} AS line_bytes"


def line_metrics() -> list[Column]:
    """Return aggregates for detecting lost, duplicated or modified lines."""
    return [
        count("*").alias("row_count"),
        count_distinct("line_id").alias("distinct_lines"),
        total_bytes("line").alias("line_bytes"),
    ]


def syslog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every syslog line into priority, header and message."""
    paths = create_job_paths(spark, "syslog")
    syslog.ingest_syslog(
        spark, table_path(data_dir, "syslog_lines"), paths.output, paths.progress
    )
    return spark.read.parquet(paths.output).drop("host_id", "received_at", "transport")


SYSLOG_INGEST_SQL = f"""
    WITH prioritized AS (
        SELECT line_id, line, {sql.PRIORITY} AS priority,
               CASE WHEN priority IS NOT NULL THEN substr(line, strpos(line, '>') + 1) END AS rest
        FROM syslog_lines
    ), headed AS (
        SELECT *, nullif(regexp_extract(
            rest, '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [ 0-9][0-9] [0-9][0-9](:[0-9][0-9]){{2}} [^ ]+ '
        ), '') AS head FROM prioritized
    )
    SELECT line_id, priority, priority // 8 AS facility, priority % 8 AS severity, head[1:15] AS stamp,
           head[17:-2] AS sender, coalesce(substr(rest, length(head) + 1), rest, line) AS message
    FROM headed
"""


def http_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from all valid JSON POST requests, with headers as sorted name=value pairs."""
    paths = create_job_paths(spark, "json-posts")
    uploads.ingest_json_posts(
        spark, table_path(data_dir, "http_posts"), paths.output, paths.progress
    )
    header_pairs = transform(
        sort_array(map_entries("headers")),
        lambda pair: concat_ws("=", pair.key, pair.value),
    )
    return (
        BatchTable(spark, f"{paths.output}/events")
        .read()
        .select(
            "post_id",
            "event_no",
            decode_utf8("body").alias("body"),
            size("headers").alias("header_count"),
            array_join(header_pairs, "&").alias("headers"),
        )
    )


HTTP_JSON_INGEST_SQL = f"""
    WITH arrays AS (
        SELECT post_id, json_extract({sql.strict_json("payload")}, '$[*]') AS events
        FROM http_posts WHERE starts_with(lower(content_type), 'application/json')
    ), events AS (
        SELECT post_id, event_no, event, coalesce(json_type(event, '$.headers'), 'NULL') AS headers_type,
               CASE WHEN headers_type = 'OBJECT'
                    THEN list_sort(list_zip(json_keys(event, '$.headers'), event ->> '$.headers.*')) END AS pairs
        FROM (SELECT post_id, unnest(events) AS event, generate_subscripts(events, 1) AS event_no FROM arrays)
    )
    SELECT post_id, event_no::INTEGER AS event_no, event ->> '$.body' AS body,
           coalesce(len(pairs), 0)::INTEGER AS header_count,
           coalesce(array_to_string(list_transform(pairs, lambda pair: pair[1] || '=' || pair[2]), '&'), '') AS headers
    FROM events
    QUALIFY bool_and(
        json_type(event, '$.body') IS NOT DISTINCT FROM 'VARCHAR' AND headers_type IN ('NULL', 'OBJECT')
        AND list_has_all(['VARCHAR'], json_type(event, '$.headers.*'))
    ) OVER (PARTITION BY post_id)
"""


def syslog_bucket_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all syslog lines to ten-minute partitions and return line metrics per partition."""
    paths = create_job_paths(spark, "buckets")
    syslog.land_in_time_buckets(
        spark, table_path(data_dir, "syslog_lines"), paths.output, paths.progress
    )
    lines_df = spark.read.schema(f"{SCHEMAS['syslog_lines']}, bucket string").parquet(
        f"{paths.output}/Syslog"
    )
    metrics_df = lines_df.groupBy(col("bucket").alias("bucket_start")).agg(
        *line_metrics()
    )
    return metrics_df.withColumn("bucket_start", labelled_time("bucket_start"))


SYSLOG_BUCKET_LANDING_SQL = f"""
    SELECT {sql.bucket("received_at", "10 minutes")} AS bucket_start, {LINE_FIGURES_SQL} FROM syslog_lines GROUP BY ALL
"""


def syslog_rolling_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all syslog lines to rolling files and count the occurrences of each distinct line."""
    paths = create_job_paths(spark, "rolling")
    syslog.write_rolling_files(
        spark, table_path(data_dir, "syslog_lines"), paths.output, paths.progress
    )
    return (
        syslog.read_rolling_files(spark, paths.output)
        .groupBy("line")
        .agg(count("*").alias("copies"))
    )


SYSLOG_ROLLING_FILES_SQL = """
    SELECT line, count(*) AS copies
    FROM (SELECT unnest(string_split(line, chr(10))) AS line FROM syslog_lines) GROUP BY line
"""


def contextual_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route assigned to each syslog line by the standard routing rules."""
    paths = create_job_paths(spark, "routes")
    lines_path = table_path(data_dir, "syslog_lines")
    hosts_path = table_path(data_dir, "log_hosts")
    syslog.route_syslog(
        spark,
        lines_path,
        hosts_path,
        paths.output,
        paths.progress,
        syslog.standard_routes(),
        "default",
    )
    return (
        BatchTable(spark, paths.output, partition_by="route")
        .read()
        .select("line_id", "route")
    )


CONTEXTUAL_ROUTING_SQL = f"""
    SELECT line_id, CASE WHEN lower(environment) = 'test' THEN 'sandbox' WHEN priority IS NULL THEN 'unparsed'
                         WHEN priority // 8 IN (4, 10) THEN 'security' WHEN priority % 8 <= 3 THEN 'alerts'
                         ELSE 'default' END AS route
    FROM (SELECT *, {sql.PRIORITY} AS priority FROM syslog_lines) LEFT JOIN log_hosts USING (host_id)
"""


def fan_out_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly line metrics for three sinks after the job crashes between sink writes and restarts."""
    paths = create_job_paths(spark, "copies")
    source_path = table_path(data_dir, "syslog_lines")
    first_sink = syslog.copy_sinks(spark, paths.output)[0]
    with expecting_crash():
        fan_out(
            syslog.stream_lines(spark, source_path),
            [first_sink, failing_sink],
            paths.progress,
        )
    syslog.copy_syslog(spark, source_path, paths.output, paths.progress)

    hour_start = floor_time("received_at", HOUR).alias("hour_start")
    sink_dfs = (
        table.read().select(lit(name).alias("sink"), hour_start, "line_id", "line")
        for name, table in syslog.copy_tables(spark, paths.output).items()
    )
    return (
        reduce(DataFrame.unionByName, sink_dfs)
        .groupBy("sink", "hour_start")
        .agg(*line_metrics())
    )


FAN_OUT_COPIES_SQL = f"""
    SELECT unnest(['archive', 'json', 'daily']) AS sink, {sql.bucket("received_at")} AS hour_start, {LINE_FIGURES_SQL}
    FROM syslog_lines GROUP BY hour_start
"""


def failover_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary table after its sink fails for the first half of the log and recovers for the second."""
    paths = create_job_paths(spark, "failover")
    primary_table = BatchTable(spark, f"{paths.output}/primary")
    backup_path = f"{paths.output}/backup"
    primary_table.create(f"{SCHEMAS['syslog_lines']}, was_parked boolean")
    sink_by_batch = [failing_sink, primary_table.append]
    for batch_index in deliveries(
        read_table(spark, data_dir, "syslog_lines"), paths.inbox
    ):
        failover_sink = FailoverSink(spark, sink_by_batch[batch_index], backup_path)
        fan_out(
            syslog.stream_lines(spark, paths.inbox),
            [failover_sink],
            paths.progress,
            cache=False,
        )
    failover_sink.resend()
    return primary_table.read().select("line_id", "received_at", "line", "was_parked")


def tiered_log_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second-tier events from three sources, deduplicated and enriched with their service."""
    tier1_paths = create_job_paths(spark, "tier-one")
    tier2_paths = create_job_paths(spark, "tier-two")
    source_paths = (
        table_path(data_dir, name)
        for name in ("syslog_lines", "http_posts", "spool_files")
    )
    collection.gather_events(
        spark, *source_paths, tier1_paths.output, tier1_paths.progress
    )
    collection.refine_events(
        spark,
        tier1_paths.output,
        table_path(data_dir, "log_hosts"),
        tier2_paths.output,
        tier2_paths.progress,
    )
    return (
        BatchTable(spark, tier2_paths.output)
        .read()
        .select(
            get_header("origin").alias("origin"),
            get_header("source_id").alias("source_id"),
            get_header("host_id").cast("long").alias("host_id"),
            get_header("service").alias("service"),
            byte_length("body").alias("body_bytes"),
        )
    )


TIERED_LOG_COLLECTION_SQL = f"""
    SELECT origin, source_id, host_id, service, body_bytes FROM (
        SELECT 'syslog' AS origin, line_id::VARCHAR AS source_id, host_id, strlen(line) AS body_bytes FROM {sql.DISTINCT_LINES}
        UNION ALL SELECT 'http', post_id::VARCHAR, host_id, octet_length(payload) FROM http_posts
        UNION ALL SELECT 'spool', file_name, host_id, octet_length(file_bytes) FROM spool_files
    ) LEFT JOIN log_hosts USING (host_id)
"""


def bounded_state_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across two runs, keeping each ID in state for six hours after it arrives."""
    paths = create_job_paths(spark, "unique-lines")
    for _ in deliveries(read_table(spark, data_dir, "syslog_lines"), paths.inbox):
        syslog.drop_resent_lines(
            spark, paths.inbox, paths.output, paths.progress, remember="6 hours"
        )
    return read_with_table_schema(spark, paths.output, "syslog_lines")


BOUNDED_STATE_DEDUP_SQL = f"SELECT * REPLACE ({sql.to_utc('received_at')} AS received_at) FROM {sql.DISTINCT_LINES}"


def sequence_event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one numbered test event per log line, restarting halfway, and aggregate in blocks of 1,000."""
    paths = create_job_paths(spark, "sequence")
    event_count = read_table(spark, data_dir, "syslog_lines").count()
    half_count = max((event_count + 1) // 2, 1)
    for stop_at in (half_count, None):
        land_sequence(
            spark,
            paths.output,
            paths.progress,
            event_count,
            events_per_batch=half_count,
            stop_at=stop_at,
        )
    events_df = spark.read.schema(f"event_no long, {EVENT_SCHEMA}").parquet(
        paths.output
    )
    return events_df.groupBy(expr("event_no div 1000").alias("block_no")).agg(
        count("*").alias("event_count"),
        F.min("event_no").alias("first_no"),
        F.max("event_no").alias("last_no"),
        F.sum("event_no").alias("number_sum"),
        total_bytes("body").alias("body_bytes"),
    )


SEQUENCE_EVENT_SOURCE_SQL = """
    SELECT n // 1000 AS block_no, count(*) AS event_count, min(n) AS first_no, max(n) AS last_no,
           sum(n)::BIGINT AS number_sum, sum(length(n::VARCHAR))::BIGINT AS body_bytes
    FROM (SELECT row_number() OVER () - 1 AS n FROM syslog_lines) GROUP BY ALL
"""
