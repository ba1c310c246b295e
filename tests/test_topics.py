from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loglathe.jobs import closed_windows, messaging, quarantine
from loglathe.operators.local import create_local_df
from loglathe.plans.inspection import physical_plan
from loglathe.queries.topics import keyed_topic_publish
from loglathe.schemas import SCHEMAS, read_table
from loglathe.tables.batches import BatchTable
from loglathe.tables.versioned import VersionedTable
from loglathe.topics.log import Topic, read_ranges
from loglathe.topics.segments import (
    SegmentedLog,
    expire_segments,
    build_retention_report,
)
from tests.building import SECONDS_PER_DAY, InputFolder, at, write_table
from tests.comparing import assert_rows_equal, rows_of
from tests.crashing import crash_before_commit


def message(
    offset: int, seconds: float = 0, partition: int = 0, message_id: int | None = None
) -> tuple:
    return message_id or offset, "user_log", partition, offset, at(seconds), None, None


def read(
    offset: int,
    seconds: float = 0,
    partition: int = 0,
    group: str = "indexer",
    commit: bool = True,
) -> tuple:
    return 0, group, None, "user_log", partition, offset, at(seconds), commit


def test_offsets_continue_after_interrupted_publish_and_retry_is_idempotent(
    spark, output, monkeypatch
):
    topic = Topic(spark, output, "news")

    def publish(load_id: str, *rows: tuple) -> None:
        messages = [
            (0, None, partition, None, at(0), key, None) for partition, key in rows
        ]
        topic.publish(
            load_id,
            create_local_df(spark, messages, SCHEMAS["topic_messages"]),
            ["msg_key"],
        )

    def crash(*_) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "finish", crash)
        publish("monday", (0, "b"), (0, "a"), (1, "c"))
    publish("tuesday", (0, "d"), (2, "e"))
    publish("monday", (0, "b"), (0, "a"), (1, "c"))
    publish("friday", (1, "f"))
    assert_rows_equal(
        topic.read().select("partition_id", "msg_offset", "msg_key"),
        [(0, 1, "a"), (0, 2, "b"), (0, 3, "d"), (1, 1, "c"), (1, 2, "f"), (2, 1, "e")],
    )
    assert sorted(path.name for path in Path(output).glob("news/folder=*")) == [
        f"folder=news-{n}" for n in range(3)
    ]


def test_deduplicates_resent_messages_across_restarts(spark, inbox, output, progress):
    for rows in (
        [message(1, SECONDS_PER_DAY)],
        [message(2, 0, partition=1, message_id=1), message(3, 0)],
    ):
        inbox.drop("topic_messages", rows)
        messaging.drop_resent_messages(spark, inbox.path, output, progress)
    assert_rows_equal(
        spark.read.parquet(output).select("message_id", "msg_offset"), [(1, 1), (3, 3)]
    )


def test_catch_up_enforces_batch_size_after_crash_and_stop(
    spark, tmp_path, output, progress
):
    messages = [
        message(offset, partition=partition)
        for partition in (0, 1)
        for offset in range(1, 8)
    ]
    log_path = write_table(tmp_path / "log.parquet", "topic_messages", messages)
    reads_path = write_table(
        tmp_path / "reads.parquet", "consumer_reads", [read(3), read(6, commit=False)]
    )

    def run_catch_up(max_batches: int | None = None) -> list[tuple]:
        messaging.catch_up(
            spark, log_path, reads_path, output, progress, "indexer", 3, max_batches
        )
        return rows_of(
            BatchTable(spark, output)
            .read()
            .select("partition_id", "msg_offset", "batch_no")
        )

    crash_before_commit(run_catch_up)
    assert len(run_catch_up(max_batches=1)) == 6
    delivered = run_catch_up()
    assert sorted(row[:2] for row in delivered) == [row[2:4] for row in messages[3:]]
    assert Counter(row[2] for row in delivered) == {0: 3, 1: 3, 2: 3, 3: 2}

    later_log_path = write_table(
        tmp_path / "later.parquet", "topic_messages", [message(8), message(9)]
    )
    messaging.catch_up(
        spark,
        later_log_path,
        reads_path,
        output,
        str(tmp_path / "later progress"),
        "indexer",
        1,
    )
    assert BatchTable(spark, output).read().count() == len(delivered) + 2


def test_catch_up_queues_only_offset_ranges_and_detects_data_loss(
    spark, tmp_path, output, progress
):
    log_path = write_table(
        tmp_path / "log.parquet",
        "topic_messages",
        [message(offset) for offset in range(1, 5)],
    )
    reads_path = write_table(tmp_path / "reads.parquet", "consumer_reads", [])
    messaging.catch_up(
        spark, log_path, reads_path, output, progress, "indexer", 2, max_batches=1
    )
    assert_rows_equal(
        spark.read.parquet(f"{progress}/queue").drop("turn"), [("user_log", 0, 2, 4, 2)]
    )
    truncated_log_path = write_table(
        tmp_path / "shorter.parquet", "topic_messages", [message(4)]
    )
    with pytest.raises(StreamingQueryException, match="the log has changed"):
        messaging.catch_up(
            spark, truncated_log_path, reads_path, output, progress, "indexer", 2
        )
    assert_rows_equal(
        BatchTable(spark, output).read(), [(*message(1), 0), (*message(2), 0)]
    )


@pytest.mark.parametrize("named", [0, 1, 24])
def test_read_ranges_pushes_down_offset_bounds_without_losing_rows(
    spark, tmp_path, monkeypatch, named
):
    monkeypatch.setattr("loglathe.topics.log.PUSHED_STARTS", named)
    messages = [
        message(offset, partition=partition)
        for partition in range(4)
        for offset in range(1, 10)
    ]
    log_df = spark.read.parquet(
        write_table(tmp_path / "log.parquet", "topic_messages", messages)
    )
    offset_ranges = [
        ("user_log", 0, None, 1),
        ("user_log", 0, 3, 4),
        ("user_log", 1, 5, 7),
        ("user_log", 2, 7, 8),
    ]
    ranges_df = create_local_df(
        spark,
        offset_ranges,
        "topic string, partition_id long, after long, through long",
    )
    result_df = read_ranges(log_df, ranges_df, "after", "through")
    assert_rows_equal(
        result_df.select("partition_id", "msg_offset"),
        [(0, 1), (0, 4), (1, 6), (1, 7), (2, 8)],
    )
    assert "LessThanOrEqual(msg_offset,8)" in physical_plan(result_df)
    assert ("GreaterThan(msg_offset,5)" in physical_plan(result_df)) == (named > 0)


def test_late_delivery_alerts_use_event_time_not_arrival_order(
    spark, inbox, tmp_path, output, progress
):
    reads_inbox = InputFolder(tmp_path / "reads")

    def run_alerts() -> list[int]:
        messaging.alert_late_deliveries(
            spark, inbox.path, reads_inbox.path, output, progress
        )
        return sorted(
            row.msg_offset
            for row in messaging.alerts_table(spark, output).read().collect()
        )

    inbox.drop(
        "topic_messages",
        [message(1, 100), message(2, 100), message(3, SECONDS_PER_DAY)],
    )
    reads_inbox.drop(
        "consumer_reads",
        [
            read(2, 99.999999),
            read(2, 130.000001),
            read(4, 130),
            read(5, 100, group="other"),
        ],
    )
    crash_before_commit(run_alerts)
    assert run_alerts() == [1, 2, 3]
    inbox.drop("topic_messages", [message(4, 100), message(5, 100)])
    reads_inbox.drop(
        "consumer_reads", [read(1, seconds) for seconds in (90, 99, 110, 131, 149)]
    )
    assert run_alerts() == [2, 3, 5]


def test_retention_waits_for_slowest_consumer_group_and_is_idempotent(spark, output):
    messages = [
        message(offset, partition=partition)
        for partition in range(3)
        for offset in (1, 2, 3, 4, 7, 9)
    ]
    open_times = {1: 0, 2: 1, 4: 2, 6: 3, 8: SECONDS_PER_DAY}
    segments = [
        ("user_log", partition, base, at(time))
        for partition in range(3)
        for base, time in open_times.items()
    ]
    log = SegmentedLog(
        create_local_df(spark, messages, SCHEMAS["topic_messages"]),
        create_local_df(spark, segments, SCHEMAS["topic_segments"]),
    )
    consumer_reads = [
        read(9),
        read(3, group="slow"),
        read(9, partition=1),
        read(9, partition=1, group="idle", commit=False),
    ]
    reads_df = create_local_df(spark, consumer_reads, SCHEMAS["consumer_reads"])
    table = VersionedTable(spark, output)

    expire_segments(log, reads_df, at(SECONDS_PER_DAY)).publish_to(table)
    retained = SegmentedLog.read_from(table)
    assert_rows_equal(
        build_retention_report(log, retained).drop("topic"),
        [(0, 1, 1, 5, 1), (1, 0, 0, 6, 1), (2, 3, 3, 3, 1)],
    )
    rerun_report_df = build_retention_report(
        retained, expire_segments(retained, reads_df, at(SECONDS_PER_DAY))
    )
    assert_rows_equal(
        rerun_report_df.select("segments_deleted", "messages_deleted"), [(0, 0)] * 3
    )


def test_retention_keeps_unexpired_segment_between_expired_segments(spark):
    segments = [
        ("user_log", 0, base, at(open_time))
        for base, open_time in {0: 0, 2: 1, 4: SECONDS_PER_DAY, 6: 2}.items()
    ]
    log = SegmentedLog(
        create_local_df(
            spark, [message(offset) for offset in range(8)], SCHEMAS["topic_messages"]
        ),
        create_local_df(spark, segments, SCHEMAS["topic_segments"]),
    )
    retained = expire_segments(
        log, create_local_df(spark, [], SCHEMAS["consumer_reads"]), at(SECONDS_PER_DAY)
    )
    assert_rows_equal(retained.messages.select("msg_offset"), [(0,), (3,), (4,), (7,)])
    assert_rows_equal(retained.segments.select("base_offset"), [(2,), (6,)])


def test_retention_resumes_from_published_log(spark, inbox, tmp_path, output):
    segments_inbox = InputFolder(tmp_path / "segments")
    reads_path = write_table(tmp_path / "reads.parquet", "consumer_reads", [])

    def run_retention() -> list[tuple]:
        report_df = messaging.apply_retention(
            spark,
            inbox.path,
            segments_inbox.path,
            reads_path,
            output,
            at(SECONDS_PER_DAY),
        )
        return rows_of(report_df.drop("topic", "partition_id"))

    inbox.drop("topic_messages", [message(offset) for offset in (1, 2, 3)])
    segments_inbox.drop(
        "topic_segments", [("user_log", 0, 0, at(0)), ("user_log", 0, 2, at(1))]
    )
    assert [run_retention(), run_retention()] == [[(1, 2, 1, 3)], [(0, 0, 1, 3)]]
    inbox.drop("topic_messages", [message(4), message(5)])
    segments_inbox.drop("topic_segments", [("user_log", 0, 4, at(2))])
    assert run_retention() == [(1, 2, 1, 5)]


def test_incremental_retention_rewrites_only_files_with_expired_messages(
    spark, inbox, tmp_path, output
):
    segments = [("user_log", 0, base, at(base)) for base in (0, 2, 4)]
    segments_path = write_table(
        tmp_path / "segments.parquet", "topic_segments", segments
    )
    reads_path = write_table(tmp_path / "reads.parquet", "consumer_reads", [])
    table = VersionedTable(spark, output)

    def run_retention(closed_before: float) -> dict[int, str]:
        messaging.apply_retention(
            spark, inbox.path, segments_path, reads_path, output, at(closed_before)
        )
        return dict(
            rows_of(table.read_with_origin().select("msg_offset", "origin.file"))
        )

    for offsets in ((1, 2, 3), (4, 5)):
        inbox.drop("topic_messages", [message(offset) for offset in offsets])
        files_before = run_retention(0)
    files_after = run_retention(3)
    assert {
        offset: file == files_before[offset] for offset, file in files_after.items()
    } == {3: False, 4: True, 5: True}
    assert table.read().count() == 3


def test_consumer_reads_published_topic_and_commits_offsets(
    spark, inbox, tmp_path, output, progress, monkeypatch
):
    log_path = str(tmp_path / "log")
    inbox.drop(
        "syslog_lines", [(7, 1, at(0), "udp", "é\n"), (8, 1, at(1), "udp", None)]
    )
    messaging.publish_syslog(spark, inbox.path, log_path, "one")
    expected = [
        (7, "syslog", 1, 1, at(0), "1", "é\n".encode()),
        (8, "syslog", 1, 2, at(1), "1", None),
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "publish", lambda *_, **__: 1 / 0)
        messaging.consume_topic(spark, log_path, "syslog", "copy", output)
    assert_rows_equal(
        messaging.report_lag(spark, log_path, "syslog", "copy"), [(1, 2, None, 2)]
    )
    for _ in range(2):
        messaging.consume_topic(spark, log_path, "syslog", "copy", output)
    assert_rows_equal(BatchTable(spark, f"{output}/copy").read(), expected)
    assert_rows_equal(
        messaging.report_lag(spark, log_path, "syslog", "copy"), [(1, 2, 2, 0)]
    )
    messaging.consume_as_group(spark, log_path, output, progress, "stream")
    assert_rows_equal(spark.read.parquet(f"{output}/stream"), expected)


def test_rejects_rows_without_message_schema(spark, inbox, output, progress):
    inbox.drop("syslog_lines", [(7, 1, at(0), "udp", "text")])
    with pytest.raises(ValueError, match="message_id"):
        Topic(spark, output, "news").publish(
            "one", spark.read.parquet(inbox.path), ["line_id"]
        )
    with pytest.raises(StreamingQueryException, match="not a message"):
        messaging.drop_resent_messages(spark, inbox.path, output, progress)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_keyed_publish_delivers_all_commands_in_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    received = sorted(rows_of(keyed_topic_publish(spark, data_dir)))
    commands_df = read_table(spark, data_dir, "kv_commands").select(
        "seq", "entry_key", "op", "entry_value"
    )
    assert_rows_equal(commands_df.distinct(), [row[:4] for row in received])
    partition_sizes = Counter(row[4] for row in received)
    seen_counts = Counter()
    partition_by_key = {}
    for _, key, _, _, partition, offset, committed in received:
        seen_counts[partition] += 1
        assert (offset, committed) == (
            seen_counts[partition],
            partition_sizes[partition],
        ) and 0 <= partition < 64
        assert key is None or partition_by_key.setdefault(key, partition) == partition


def test_closed_windows_stay_closed_after_crash(spark, inbox, output, progress):
    inbox.drop(
        "topic_messages",
        [
            message(1, 0),
            message(2, 1199),
            message(3, 599),
            message(4, 1200),
            message(5, 1),
        ],
    )
    crash_before_commit(
        lambda: closed_windows.keep_closed_windows(spark, inbox.path, output, progress)
    )
    inbox.drop(
        "topic_messages", [message(6, 2), message(7, 600), message(1, 3, partition=1)]
    )
    closed_windows.keep_closed_windows(spark, inbox.path, output, progress)
    metrics_df = closed_windows.read_window_metrics(spark, output).drop(
        "topic", "value_bytes"
    )
    open_windows = [
        (0, at(600), 2, 0, False),
        (0, at(1200), 1, 0, False),
        (1, at(0), 1, 0, False),
    ]
    assert_rows_equal(metrics_df, [(0, at(0), 2, 2, True), *open_windows])
    assert_rows_equal(
        BatchTable(spark, f"{output}/late").read().drop("window_start"),
        [message(5, 1), message(6, 2)],
    )


def test_interrupted_quarantine_replay_resumes_without_loss_or_duplicates(
    spark, inbox, output, progress, monkeypatch
):
    table_paths = f"{output}/requests", f"{output}/quarantine"

    def ingest(*rows: tuple) -> None:
        inbox.drop(
            "topic_messages", [(*message(offset)[:-1], value) for offset, value in rows]
        )
        quarantine.load_requests(spark, inbox.path, *table_paths, progress)

    ingest((1, b"c u GET /a 200 -"), (2, b"c u GET /a b 200 1"), (3, b"\xff"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "publish", lambda *_, **__: 1 / 0)
        quarantine.replay_quarantine(
            spark, *table_paths, quarantine.SPACED_PATH_PATTERN
        )
    ingest((4, b"c u GET /c  d 404 1"))
    assert [
        quarantine.replay_quarantine(
            spark, *table_paths, quarantine.SPACED_PATH_PATTERN
        )
        for _ in range(2)
    ] == [2, 0]
    assert_rows_equal(
        BatchTable(spark, table_paths[0]).read().select("path"),
        [("/a",), ("/a b",), ("/c  d",)],
    )
    assert_rows_equal(
        VersionedTable(spark, table_paths[1]).read().select("msg_value"), [(b"\xff",)]
    )
