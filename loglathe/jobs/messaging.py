"""Jobs that publish to a message log, consume from it and apply retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    struct,
    to_json,
    try_subtract,
)

from loglathe.functions.times import floor_time
from loglathe.operators.ordered import with_window_measures, row_number
from loglathe.schemas import SCHEMAS, read_with_table_schema
from loglathe.sinks.files import write_files
from loglathe.storage.paths import SharedPath
from loglathe.streaming.dedup import deduplicate_stream
from loglathe.streaming.flow import (
    AVAILABLE_NOW,
    LOW_LATENCY,
    MicroBatch,
    Pace,
    build_batch_writer,
    for_each_batch,
    write_stream_to_files,
    read_stream,
    running,
)
from loglathe.tables.batches import BatchTable
from loglathe.tables.history import HistoryTable, span_of
from loglathe.tables.keyed import KeyedTable
from loglathe.tables.versioned import VersionedTable
from loglathe.topics.consumers import backlog_of
from loglathe.topics.log import (
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    Topic,
    partition_by_key,
    read_ranges,
    stream_topic,
)
from loglathe.topics.segments import (
    SegmentedLog,
    expire_segments,
    expire_stored_segments,
    build_retention_report,
)

ALERT_KEY = ["partition_id", "msg_offset"]
ALERT_SCHEMA = (
    "partition_id long, msg_offset long, message_id long, produced_at timestamp"
)
READ_SCHEMA = "partition_id long, msg_offset long, read_at timestamp"
FETCH_ROUND_SCHEMA = (
    "topic string, partition_id long, after long, through long, messages long"
)


def publish_syslog(
    spark: SparkSession,
    source: str,
    log: str,
    load: str,
    since: datetime | None = None,
    until: datetime | None = None,
    topic: str = "syslog",
    partitions: int = 64,
) -> None:
    """Publish the deduplicated lines received from ``since`` (inclusive) to ``until`` (exclusive) as one named load.

    A host's lines go to the same partition, in order. Publishing a load is idempotent.
    """
    lines = read_with_table_schema(spark, source, "syslog_lines")
    lines = lines.filter(col("received_at") >= since) if since else lines
    lines = lines.filter(col("received_at") < until) if until else lines
    messages = lines.select(
        col("line_id").alias("message_id"),
        coalesce(pmod("host_id", lit(partitions)), lit(0)).alias("partition_id"),
        col("received_at").alias("produced_at"),
        col("host_id").cast("string").alias("msg_key"),
        col("line").cast("binary").alias("msg_value"),
    )
    Topic(spark, log, topic).publish(
        load, messages.distinct(), ["produced_at", "message_id"]
    )


def publish_commands(
    spark: SparkSession,
    source: str,
    log: str,
    load: str,
    after_seq: int | None = None,
    through_seq: int | None = None,
    topic: str = "commands",
    partitions: int = 64,
) -> None:
    """Publish the deduplicated key-value commands with ``after_seq < seq <= through_seq`` as one named load.

    A key's commands go to the same partition, in order. The message value is JSON with ``op`` and ``entry_value``.
    """
    commands = read_with_table_schema(spark, source, "kv_commands")
    commands = (
        commands if after_seq is None else commands.filter(col("seq") > after_seq)
    )
    commands = (
        commands if through_seq is None else commands.filter(col("seq") <= through_seq)
    )
    messages = commands.distinct().select(
        col("seq").alias("message_id"),
        col("issued_at").alias("produced_at"),
        col("entry_key").alias("msg_key"),
        to_json(struct("op", "entry_value")).cast("binary").alias("msg_value"),
    )
    partitioned_messages = messages.withColumn(
        "partition_id", partition_by_key(partitions)
    )
    Topic(spark, log, topic).publish(load, partitioned_messages, ["message_id"])


def consume_topic(
    spark: SparkSession, log: str, topic: str, group: str, output: str
) -> None:
    """Copy a consumer group's uncommitted messages from a published topic to ``<output>/<group>``, then commit the offsets."""
    Topic(spark, log, topic).consume(group, BatchTable(spark, f"{output}/{group}"))


def report_lag(spark: SparkSession, log: str, topic: str, group: str) -> DataFrame:
    """Return a consumer group's lag in each partition of a published topic, based on its committed offsets."""
    return Topic(spark, log, topic).lag(group)


def consume_as_group(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    group: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Deliver each message in the log exactly once to a consumer group, which has its own output and checkpoint."""
    write_stream_to_files(
        stream_topic(spark, source, pace=pace),
        f"{output}/{group}",
        f"{progress}/{group}",
        pace,
    )


def drop_resent_messages(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Append messages to a table, deduplicating by ``message_id`` however late a duplicate arrives."""
    write_stream_to_files(
        deduplicate_stream(stream_topic(spark, source, pace=pace), ["message_id"]),
        output,
        progress,
        pace,
    )


def catch_up(
    spark: SparkSession,
    source: str,
    reads: str,
    output: str,
    progress: str,
    group: str,
    batch_limit: int,
    max_batches: int | None = None,
) -> None:
    """Consume a group's backlog, as of the first run, in batches of at most ``batch_limit`` messages.

    The backlog's offsets are split into numbered fetch rounds that preserve per-partition order, and each batch
    reads only its round's offset ranges. The next round is released to the stream only after the previous one is
    written, so the limit also holds right after a restart. ``max_batches`` stops this run early. The log must stay
    append-only until the backlog is consumed; a round whose message count has changed raises an error.
    """
    queue_dir, inbox_dir, completed_dir = (
        SharedPath(spark, progress) / name for name in ("queue", "inbox", "stored")
    )
    output_table = BatchTable(spark, output)
    if not queue_dir.exists():
        backlog = backlog_of(
            read_with_table_schema(spark, source, "topic_messages"),
            read_with_table_schema(spark, reads, "consumer_reads"),
            group,
        )
        _enqueue_fetch_rounds(backlog, batch_limit, queue_dir)
    first_round = len(completed_dir.names())

    def release_round(round_number: int) -> None:
        if (max_batches is None or round_number < first_round + max_batches) and (
            queue_dir / f"turn={round_number}"
        ).exists():
            (queue_dir / f"turn={round_number}").rename(
                inbox_dir / f"turn-{round_number}"
            )

    def process_batch(batch: MicroBatch) -> None:
        messages = _read_offset_ranges(
            read_with_table_schema(batch.rows.sparkSession, source, "topic_messages"),
            batch.rows,
        )
        output_table.append(
            messages.withColumn("batch_no", lit(batch.number).cast("long")), batch.label
        )
        (completed_dir / f"turn-{batch.number}").make_folder()
        release_round(batch.number + 1)

    inbox_dir.make_folder()
    release_round(first_round)
    stream = read_stream(spark, inbox_dir.uri, FETCH_ROUND_SCHEMA, LOW_LATENCY)
    output_table.create(f"{SCHEMAS['topic_messages']}, batch_no long")
    with running(
        spark,
        build_batch_writer(stream, process_batch, progress),
        progress,
        LOW_LATENCY,
    ) as query:
        query.processAllAvailable()


def _enqueue_fetch_rounds(
    backlog: DataFrame, limit: int, queue_dir: SharedPath
) -> None:
    """Write each fetch round's per-partition offset ranges to the queue, without reading message payloads."""
    numbered = with_window_measures(
        backlog.select(*POSITION_COLUMNS),
        [],
        ["msg_offset", *PARTITION_COLUMNS],
        place=row_number(),
    )
    ranges = numbered.groupBy(
        floor((col("place") - 1) / limit).alias("turn"), *PARTITION_COLUMNS
    ).agg(
        try_subtract(F.min("msg_offset"), lit(1)).alias("after"),
        F.max("msg_offset").alias("through"),
        count("*").alias("messages"),
    )
    staging_dir = queue_dir.draft()
    write_files(ranges.repartition("turn"), staging_dir.uri, partition_by=["turn"])
    staging_dir.rename(queue_dir)


def _read_offset_ranges(log: DataFrame, ranges: DataFrame) -> DataFrame:
    messages = read_ranges(log, ranges, "after", "through").select(*log.columns)
    expected_count = ranges.agg(F.sum("messages")).first()[0]
    actual_count = messages.count()
    if actual_count != expected_count:
        raise ValueError(
            f"the log has changed: a turn of {expected_count} messages now holds {actual_count}"
        )
    return messages


def alerts_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``alert_late_deliveries``."""
    return KeyedTable(spark, f"{output}/alerts", ALERT_SCHEMA, ALERT_KEY)


def alert_late_deliveries(
    spark: SparkSession,
    source: str,
    reads: str,
    output: str,
    progress: str,
    topic: str = "user_log",
    group: str = "indexer",
    within_seconds: int = 30,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Maintain a table of the messages that a consumer group has not read within a deadline.

    A stream-stream join with watermarks would drop late rows and delay output for the newest messages.
    Instead, each new message is checked against the stored reads in its time range, and each new read
    within the deadline retracts the matching alert, so arrival order does not matter.
    """
    deadline = timedelta(seconds=within_seconds)
    alerts = alerts_table(spark, output)
    read_history = HistoryTable(
        spark, f"{output}/reads", READ_SCHEMA, ordered_by="read_at"
    )

    def join_within_deadline(
        messages: DataFrame, read_events: DataFrame, how: str
    ) -> DataFrame:
        key_conditions = [
            col(f"message.{name}") == col(f"read.{name}") for name in ALERT_KEY
        ]
        within_deadline = col("read_at").between(
            col("produced_at"), col("produced_at") + deadline
        )
        return messages.alias("message").join(
            read_events.alias("read"), [*key_conditions, within_deadline], how
        )

    def process_batch(batch: MicroBatch) -> None:
        is_read_event = col("read_at").isNotNull()
        new_reads = read_history.append(
            _get_boundary_reads(batch.rows.filter(is_read_event), deadline), batch.label
        )
        messages = batch.rows.filter(~is_read_event).drop("read_at")
        earliest, latest = span_of(messages, "produced_at")
        new_alerts = join_within_deadline(
            messages,
            read_history.between(earliest, latest and latest + deadline),
            "left_anti",
        )
        retracted_alerts = join_within_deadline(
            alerts.read_buckets(new_reads), new_reads, "left_semi"
        )
        alerts.replace(retracted_alerts, new_alerts, batch.label)

    message_stream = stream_topic(spark, source, topic, pace).select(
        *ALERT_KEY, "message_id", "produced_at"
    )
    reads_stream = read_stream(spark, reads, SCHEMAS["consumer_reads"], pace)
    reads_stream = reads_stream.filter(
        (col("topic") == topic) & (col("group_name") == group)
    ).select(*ALERT_KEY, "read_at")
    for_each_batch(
        message_stream.unionByName(reads_stream, allowMissingColumns=True),
        process_batch,
        progress,
        pace,
    )


def _get_boundary_reads(reads: DataFrame, deadline: timedelta) -> DataFrame:
    """Return each message's first and last read in every ``deadline``-sized time bucket.

    Any interval of that length that contains a read also contains one of these, so a message that
    is read repeatedly adds only a few rows to the joins.
    """
    time_buckets = reads.groupBy(*ALERT_KEY, floor_time("read_at", deadline))
    boundaries = time_buckets.agg(
        array(F.min("read_at"), F.max("read_at")).alias("ends")
    )
    return boundaries.select(
        *ALERT_KEY, explode(array_distinct("ends")).alias("read_at")
    )


def apply_retention(
    spark: SparkSession,
    source: str,
    segments: str,
    reads: str,
    output: str,
    closed_before: datetime,
) -> DataFrame:
    """Publish a new version of a log without its expired, consumed segments, and report what was removed.

    Later runs are incremental: they start from the published version, take only newly appended data from
    the source, and rewrite only the files that contain removed messages.
    """
    log_before = SegmentedLog(
        read_with_table_schema(spark, source, "topic_messages"),
        read_with_table_schema(spark, segments, "topic_segments"),
    )
    table = VersionedTable(spark, output)
    consumer_reads = read_with_table_schema(spark, reads, "consumer_reads")
    if table.current().number:
        appended = log_before.beyond(table)
        log_before = SegmentedLog(
            *map(DataFrame.unionByName, SegmentedLog.read_from(table), appended)
        )
        expire_stored_segments(table, appended, consumer_reads, closed_before)
    else:
        expire_segments(log_before, consumer_reads, closed_before).publish_to(
            table, seen=log_before.messages
        )
    return build_retention_report(log_before, SegmentedLog.read_from(table))
