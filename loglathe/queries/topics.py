"""Message log queries: publishing, consuming, auditing and retention."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, percentile_approx, when

from loglathe.functions.text import byte_length, total_bytes, decode_utf8
from loglathe.jobs import closed_windows, messaging, quarantine
from loglathe.operators.joins import lookup
from loglathe.queries import sql
from loglathe.queries.setting import MIDNIGHT, create_job_paths
from loglathe.schemas import read_with_table_schema, read_table, table_path
from loglathe.storage.workspace import new_scratch_path
from loglathe.streaming.rehearsal import deliveries
from loglathe.tables.batches import BatchTable
from loglathe.tables.versioned import VersionedTable
from loglathe.topics import consumers
from loglathe.topics.log import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    Topic,
    find_offset_gaps,
)
from loglathe.topics.segments import locate_offsets

GROUP_PROGRESS_SQL = """(
    SELECT group_name, topic, partition_id, max(msg_offset) FILTER (did_commit) AS committed, max(msg_offset) AS reached
    FROM consumer_reads GROUP BY ALL
)"""


def _load_messages_and_reads(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "topic_messages"), read_table(
        spark, data_dir, "consumer_reads"
    )


def log_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the syslog lines to a new topic in two loads, split at midnight, and return its messages."""
    source_path = table_path(data_dir, "syslog_lines")
    log_path = new_scratch_path(spark, "message-log")
    messaging.publish_syslog(
        spark, source_path, log_path, "before-midnight", until=MIDNIGHT
    )
    messaging.publish_syslog(
        spark, source_path, log_path, "since-midnight", since=MIDNIGHT
    )
    line_cols = [
        col("message_id").alias("line_id"),
        col("msg_value").cast("string").alias("line"),
    ]
    return (
        Topic(spark, log_path, "syslog")
        .read()
        .select("partition_id", "msg_offset", "folder", *line_cols)
    )


LOG_TOPIC_PUBLISH_SQL = f"""
    SELECT partition_id, row_number() OVER (PARTITION BY partition_id ORDER BY received_at, line_id) AS msg_offset,
           'syslog-' || partition_id AS folder, line_id, line
    FROM (SELECT *, coalesce((host_id % 64 + 64) % 64, 0) AS partition_id FROM {sql.DISTINCT_LINES})
"""


def keyed_topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish key-value commands by key in two loads and return a group's consumed messages and committed offsets."""
    paths = create_job_paths(spark, "keyed-topic")
    source_path = table_path(data_dir, "kv_commands")
    median_seq = (
        read_table(spark, data_dir, "kv_commands")
        .agg(percentile_approx("seq", 0.5))
        .first()[0]
    )
    for load_id, seq_range in {
        "first": (None, median_seq),
        "second": (median_seq, None),
    }.items():
        messaging.publish_commands(spark, source_path, paths.inbox, load_id, *seq_range)
        messaging.consume_topic(spark, paths.inbox, "commands", "replica", paths.output)
    consumed_df = BatchTable(spark, f"{paths.output}/replica").read()
    lag_df = messaging.report_lag(spark, paths.inbox, "commands", "replica")
    command = from_json(
        col("msg_value").cast("string"), "op string, entry_value string"
    )
    return lookup(
        consumed_df.withColumn("command", command), lag_df, ["partition_id"]
    ).select(
        col("message_id").alias("seq"),
        col("msg_key").alias("entry_key"),
        "command.*",
        "partition_id",
        "msg_offset",
        "committed_offset",
    )


def consumer_group_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery to three independent consumer groups: one uninterrupted, one restarted, one started late."""
    paths = create_job_paths(spark, "groups")

    def consume(group: str) -> None:
        messaging.consume_as_group(
            spark, paths.inbox, paths.output, paths.progress, group
        )

    for _ in deliveries(read_table(spark, data_dir, "topic_messages"), paths.inbox):
        consume("metrics")
    consume("billing")
    consume("backup")
    consumed_dfs = (
        read_with_table_schema(
            spark, f"{paths.output}/{group}", "topic_messages"
        ).withColumn("group_name", lit(group))
        for group in ("billing", "metrics", "backup")
    )
    return (
        reduce(DataFrame.unionByName, consumed_dfs)
        .groupBy("group_name", *PARTITION_COLUMNS)
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            total_bytes("msg_value").alias("value_bytes"),
        )
    )


CONSUMER_GROUP_DELIVERY_SQL = """
    SELECT unnest(['billing', 'metrics', 'backup']) AS group_name, topic, partition_id, count(*) AS messages,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
           coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM topic_messages GROUP BY topic, partition_id
"""


def message_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log over two runs, deduplicating resent messages, and return the output."""
    paths = create_job_paths(spark, "unique-messages")
    for _ in deliveries(read_table(spark, data_dir, "topic_messages"), paths.inbox):
        messaging.drop_resent_messages(spark, paths.inbox, paths.output, paths.progress)
    deduplicated_df = read_with_table_schema(spark, paths.output, "topic_messages")
    return deduplicated_df.select(
        "message_id", *POSITION_COLUMNS, byte_length("msg_value").alias("value_bytes")
    )


def throttled_backlog_catch_up(
    spark: SparkSession, data_dir: str, group: str = "archiver"
) -> DataFrame:
    """Consume a group's backlog in batches capped at a quarter of its size, with a restart halfway through."""
    paths = create_job_paths(spark, "catch-up")
    batch_size = max(
        math.ceil(
            consumers.backlog_of(
                *_load_messages_and_reads(spark, data_dir), group
            ).count()
            / 4
        ),
        1,
    )
    source_path = table_path(data_dir, "topic_messages")
    reads_path = table_path(data_dir, "consumer_reads")
    for max_batches in (2, None):
        messaging.catch_up(
            spark,
            source_path,
            reads_path,
            paths.output,
            paths.progress,
            group,
            batch_size,
            max_batches,
        )
    return (
        BatchTable(spark, paths.output)
        .read()
        .select(*POSITION_COLUMNS, "message_id", "batch_no")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's committed offset and lag for every partition of its topics."""
    return consumers.build_lag_report(*_load_messages_and_reads(spark, data_dir))


CONSUMER_LAG_SQL = f"""
    SELECT group_name, topic, partition_id, max(msg_offset) AS end_offset, committed AS committed_offset,
           count(*) FILTER (committed IS NULL OR msg_offset > committed) AS backlog,
           {sql.to_utc("min(produced_at) FILTER (committed IS NULL OR msg_offset > committed)")} AS oldest_waiting_at
    FROM topic_messages
    JOIN (SELECT DISTINCT group_name, topic FROM consumer_reads) USING (topic)
    LEFT JOIN {GROUP_PROGRESS_SQL} USING (group_name, topic, partition_id)
    GROUP BY group_name, topic, partition_id, committed
"""


def uncommitted_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncommitted messages that would be redelivered to each consumer group on restart."""
    uncommitted_df = consumers.get_uncommitted_messages(
        *_load_messages_and_reads(spark, data_dir)
    )
    return uncommitted_df.select(
        "group_name",
        *POSITION_COLUMNS,
        "message_id",
        decode_utf8("msg_value").alias("value_text"),
    )


UNCOMMITTED_REPLAY_SQL = f"""
    SELECT group_name, topic, partition_id, msg_offset, message_id, {sql.utf8("msg_value")} AS value_text
    FROM topic_messages JOIN {GROUP_PROGRESS_SQL} USING (topic, partition_id)
    WHERE (committed IS NULL OR msg_offset > committed) AND msg_offset <= reached
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's lost messages, duplicate reads and reads of offsets missing from the log."""
    return consumers.audit_delivery(*_load_messages_and_reads(spark, data_dir))


DELIVERY_AUDIT_SQL = f"""
    WITH due AS (
        SELECT group_name, topic, partition_id, msg_offset, message_id
        FROM topic_messages JOIN {GROUP_PROGRESS_SQL} USING (topic, partition_id) WHERE msg_offset <= reached
    ), taken AS (SELECT group_name, topic, partition_id, msg_offset, count(*) AS times FROM consumer_reads GROUP BY ALL)
    SELECT group_name, topic, partition_id, msg_offset, coalesce(times, 0) AS read_count, message_id,
           CASE WHEN message_id IS NULL THEN 'unknown' WHEN times IS NULL THEN 'lost' ELSE 'repeated' END AS finding
    FROM due FULL JOIN taken USING (group_name, topic, partition_id, msg_offset)
    WHERE message_id IS NULL OR times IS DISTINCT FROM 1
"""


def consumer_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partition reassignments within each consumer group, the usual cause of duplicate deliveries."""
    return consumers.find_consumer_handovers(
        read_table(spark, data_dir, "consumer_reads")
    )


CONSUMER_HANDOVERS_SQL = """
    SELECT group_name, topic, partition_id, read_id, lag(consumer) OVER reading AS from_consumer,
           consumer AS to_consumer, greatest(lag(msg_offset) OVER reading - msg_offset + 1, 0) AS rewound
    FROM consumer_reads WINDOW reading AS (PARTITION BY group_name, topic, partition_id ORDER BY read_at, read_id)
    QUALIFY row_number() OVER reading > 1 AND from_consumer IS DISTINCT FROM to_consumer
"""


def log_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges within each partition of the log."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_messages"))


LOG_OFFSET_GAPS_SQL = """
    SELECT topic, partition_id, msg_offset + 1 AS first_missing,
           lead(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) - 1 AS last_missing
    FROM topic_messages QUALIFY first_missing <= last_missing
"""


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p95 and p99 produce-to-consume latency per consumer group and topic."""
    return consumers.compute_delivery_latency(
        *_load_messages_and_reads(spark, data_dir),
        {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99},
    )


def late_delivery_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``user_log`` messages that the ``indexer`` group did not read within 30 seconds."""
    paths = create_job_paths(spark, "alerts")
    source_path = table_path(data_dir, "topic_messages")
    reads_path = table_path(data_dir, "consumer_reads")
    messaging.alert_late_deliveries(
        spark, source_path, reads_path, paths.output, paths.progress
    )
    return messaging.alerts_table(spark, paths.output).read()


LATE_DELIVERY_ALERTS_SQL = f"""
    SELECT partition_id, msg_offset, message_id, {sql.to_utc("produced_at")} AS produced_at
    FROM topic_messages m WHERE topic = 'user_log' AND NOT EXISTS (
        FROM consumer_reads r
        WHERE r.group_name = 'indexer' AND r.topic = m.topic AND r.partition_id = m.partition_id
          AND r.msg_offset = m.msg_offset AND epoch_us(r.read_at) - epoch_us(m.produced_at) BETWEEN 0 AND 30000000
    )
"""


def offset_segment_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment file and relative offset for every consumed offset."""
    return locate_offsets(
        read_table(spark, data_dir, "consumer_reads"),
        read_table(spark, data_dir, "topic_segments"),
    )


OFFSET_SEGMENT_LOOKUP_SQL = """
    SELECT r.topic, r.partition_id, msg_offset, base_offset, msg_offset - base_offset AS relative_offset,
           r.topic || '-' || r.partition_id || '/' || lpad(base_offset::VARCHAR, 20, '0') || '.log' AS segment_file
    FROM (SELECT DISTINCT topic, partition_id, msg_offset FROM consumer_reads) r
    ASOF LEFT JOIN topic_segments s
      ON r.topic = s.topic AND r.partition_id = s.partition_id AND msg_offset > base_offset
"""


def segment_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire consumed segments that closed before midnight and report deleted and retained counts per partition."""
    table_paths = (
        table_path(data_dir, name)
        for name in ("topic_messages", "topic_segments", "consumer_reads")
    )
    return messaging.apply_retention(
        spark, *table_paths, new_scratch_path(spark, "retained-log"), MIDNIGHT
    )


SEGMENT_RETENTION_SQL = f"""
    WITH chained AS (
        SELECT topic, partition_id, base_offset,
               lead(base_offset) OVER chain AS last_offset, lead(opened_at) OVER chain AS closed_at
        FROM topic_segments WINDOW chain AS (PARTITION BY topic, partition_id ORDER BY base_offset)
    ), expired AS (
        FROM chained s WHERE closed_at < {sql.MIDNIGHT} AND NOT EXISTS (
            FROM {GROUP_PROGRESS_SQL} g WHERE g.topic = s.topic AND g.partition_id = s.partition_id
                                      AND (g.committed IS NULL OR g.committed < s.last_offset)
        )
    )
    SELECT m.topic, m.partition_id,
           (SELECT count(*) FROM expired e WHERE e.topic = m.topic AND e.partition_id = m.partition_id)
               AS segments_deleted,
           count(base_offset) AS messages_deleted, count(*) - count(base_offset) AS messages_kept,
           min(msg_offset) FILTER (base_offset IS NULL) AS first_offset
    FROM topic_messages m LEFT JOIN expired s
      ON m.topic = s.topic AND m.partition_id = s.partition_id
        AND msg_offset > base_offset AND msg_offset <= last_offset
    GROUP BY m.topic, m.partition_id
"""


def closed_window_stats(
    spark: SparkSession, data_dir: str, delay_minutes: int = 10
) -> DataFrame:
    """Stream the log over two runs and return ten-minute window metrics per partition, with late message counts."""
    paths = create_job_paths(spark, "closed-windows")
    for _ in deliveries(
        read_table(spark, data_dir, "topic_messages"),
        paths.inbox,
        order_by="msg_offset",
    ):
        closed_windows.keep_closed_windows(
            spark, paths.inbox, paths.output, paths.progress, delay_minutes
        )
    return closed_windows.read_window_metrics(spark, paths.output)


CLOSED_WINDOW_STATS_SQL = f"""
    WITH judged AS (
        SELECT topic, partition_id, msg_value, {sql.bucket("produced_at", "10 minutes")} AS window_start,
               {sql.to_utc("max(produced_at) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)")} AS clock,
               {sql.to_utc("max(produced_at) OVER (PARTITION BY topic, partition_id)")} AS last_clock,
               clock >= window_start + INTERVAL 20 MINUTES AS late
        FROM topic_messages
    )
    SELECT topic, partition_id, window_start, count(*) FILTER (NOT late) AS messages,
           coalesce(sum(octet_length(msg_value)) FILTER (NOT late), 0)::BIGINT AS value_bytes,
           count(*) FILTER (late) AS late_messages, max(last_clock) >= window_start + INTERVAL 20 MINUTES AS closed
    FROM judged GROUP BY topic, partition_id, window_start
"""


def quarantine_reprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``user_log`` message's outcome after a strict load and a replay that allows spaces in paths."""
    paths = create_job_paths(spark, "replay")
    source_path = table_path(data_dir, "topic_messages")
    requests_path = f"{paths.output}/requests"
    quarantine_path = f"{paths.output}/quarantine"
    quarantine.load_requests(
        spark, source_path, requests_path, quarantine_path, paths.progress
    )
    quarantine.replay_quarantine(
        spark, requests_path, quarantine_path, quarantine.SPACED_PATH_PATTERN
    )
    outcome = (
        when(col("recovered"), "recovered")
        .when(~col("recovered"), "loaded")
        .otherwise("quarantined")
    )
    combined_df = (
        BatchTable(spark, requests_path)
        .read()
        .unionByName(
            VersionedTable(spark, quarantine_path).read(), allowMissingColumns=True
        )
    )
    quarantined_bytes = byte_length("msg_value").alias("waiting_bytes")
    return combined_df.select(
        "partition_id",
        "msg_offset",
        outcome.alias("outcome"),
        "path",
        "status",
        quarantined_bytes,
    )


QUARANTINE_REPROCESSING_SQL = f"""
    WITH cut AS (
        SELECT partition_id, msg_offset, msg_value, string_split({sql.utf8("msg_value")}, ' ') AS f
        FROM topic_messages WHERE topic = 'user_log'
    ), judged AS (
        SELECT *, array_to_string(f[4:-3], ' ') AS middle,
               (len(f) >= 6 AND NOT list_contains(f[1:3], '') AND middle <> ''
                AND regexp_full_match(f[-2] || ' ' || f[-1], '[0-9]{{3}} ([0-9]{{1,18}}|-)')) IS TRUE AS accepted
        FROM cut
    )
    SELECT partition_id, msg_offset,
           CASE WHEN NOT accepted THEN 'quarantined' WHEN len(f) = 6 THEN 'loaded' ELSE 'recovered' END AS outcome,
           if(accepted, middle, NULL) AS path, if(accepted, f[-2], NULL)::INTEGER AS status,
           if(accepted, NULL, octet_length(msg_value)) AS waiting_bytes
    FROM judged
"""
