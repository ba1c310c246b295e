"""Tests that streaming jobs deliver each row exactly once across restarts, crashes and outages."""

import logging
import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from loglathe.functions.events import get_header
from loglathe.jobs import collection, log_reports, syslog, uploads
from loglathe.plans.settings import session_settings
from loglathe.sources.sequence import land_sequence
from loglathe.streaming.delivery import FailoverSink, fan_out
from loglathe.streaming.flow import Pace, for_each_batch
from loglathe.streaming.rehearsal import expecting_crash, failing_sink
from loglathe.tables.batches import BatchTable
from loglathe.tables.versioned import VersionedTable
from tests.building import SECONDS_PER_DAY, InputFolder, at
from tests.comparing import assert_rows_equal
from tests.crashing import crash_before_commit


def line(
    line_id: int,
    seconds: float = 0,
    text: str | None = "<11>failed",
    host_id: int | None = 1,
) -> tuple:
    return line_id, host_id, at(seconds), "udp", text


def wait_until(condition: Callable[[], bool]) -> None:
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_ingest_resumes_from_checkpoint_and_counts_unparsed_lines(
    spark, inbox, output, progress
):
    inbox.drop("syslog_lines", [line(1), line(2, text="bare"), line(2, text="bare")])
    inbox.drop("syslog_lines", [line(3, text=None)])
    assert (
        syslog.ingest_syslog(spark, inbox.path, output, progress, Pace(max_files=1))
        == 3
    )
    inbox.drop("syslog_lines", [line(4, text="<999>")])
    assert syslog.ingest_syslog(spark, inbox.path, output, progress) == 1
    assert syslog.ingest_syslog(spark, inbox.path, output, progress) == 0
    assert_rows_equal(
        spark.read.parquet(output).select("line_id"), [(1,), (2,), (2,), (3,), (4,)]
    )


def test_file_with_old_modification_time_is_ingested(spark, inbox, output, progress):
    inbox.drop("syslog_lines", [line(1)])
    syslog.ingest_syslog(spark, inbox.path, output, progress)
    inbox.drop("syslog_lines", [line(2)])
    os.utime(Path(inbox.path) / "1.parquet", (SECONDS_PER_DAY, SECONDS_PER_DAY))
    syslog.ingest_syslog(spark, inbox.path, output, progress)
    assert_rows_equal(spark.read.parquet(output).select("line_id"), [(1,), (2,)])


def test_backlog_is_processed_in_bounded_batches(spark, inbox, progress):
    for line_id in range(5):
        inbox.drop("syslog_lines", [line(line_id)])
    batch_sizes = []
    stream_df = syslog.stream_lines(spark, inbox.path, Pace(max_files=2))
    for_each_batch(
        stream_df, lambda batch: batch_sizes.append(batch.rows.count()), progress
    )
    assert batch_sizes == [2, 2, 1]


def test_late_row_is_written_to_its_event_time_bucket(spark, inbox, output, progress):
    for rows in ([line(1, 599), line(2, SECONDS_PER_DAY)], [line(3, 0), line(4, 600)]):
        inbox.drop("syslog_lines", rows)
        syslog.land_in_time_buckets(spark, inbox.path, output, progress)
    assert_rows_equal(
        spark.read.parquet(f"{output}/Syslog").select("line_id", "bucket"),
        [
            (1, "20250609T000000Z"),
            (3, "20250609T000000Z"),
            (4, "20250609T001000Z"),
            (2, "20250610T000000Z"),
        ],
    )


def test_running_query_rolls_files_without_modifying_closed_files(
    spark, inbox, output, progress
):
    def count_committed_batches() -> int:
        return len(list(Path(progress).glob("checkpoint/commits/[0-9]*")))

    def read_output_files() -> dict[str, bytes]:
        return {path.name: path.read_bytes() for path in Path(output).glob("*.txt")}

    inbox.drop("syslog_lines", [line(1, text="first\r")])
    with ThreadPoolExecutor(1) as pool:
        paths = inbox.path, output, progress
        future = pool.submit(
            syslog.write_rolling_files, spark, *paths, "1 second", Pace(follow=True)
        )
        try:
            wait_until(lambda: count_committed_batches() == 1 or future.done())
            closed_files = read_output_files()
            inbox.drop("syslog_lines", [line(2, text="")])
            wait_until(lambda: count_committed_batches() == 2 or future.done())
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert (
        list(closed_files.values()) == [b"first\r\n"]
        and closed_files.items() < read_output_files().items()
    )
    assert_rows_equal(syslog.read_rolling_files(spark, output), [("first\r",), ("",)])


def test_routing_applies_custom_rules_in_order_and_recovers_from_crash(
    spark, inbox, output, progress, odd_dir
):
    rules = [
        ("tcp", col("transport") == "tcp"),
        ("known", col("host_name").isNotNull()),
        ("bad", col("severity") < 4),
    ]
    inbox.drop(
        "syslog_lines",
        [line(1), line(2, host_id=None), line(3, text=None, host_id=999)],
    )

    def route() -> None:
        syslog.route_syslog(
            spark,
            inbox.path,
            f"{odd_dir}/log_hosts.parquet",
            output,
            progress,
            rules,
            "rest",
        )

    crash_before_commit(route)
    route()
    assert_rows_equal(
        spark.read.parquet(output).select("line_id", "route"),
        [(1, "known"), (2, "bad"), (3, "rest")],
    )


def test_partial_fan_out_is_completed_without_duplicates(
    spark, inbox, output, progress
):
    rows = [
        line(1, 0.000001, "é\n"),
        line(1, 0.000001, "é\n"),
        line(2, SECONDS_PER_DAY, None, None),
    ]
    inbox.drop("syslog_lines", rows)
    archive_table, json_table, daily_table = syslog.copy_tables(spark, output).values()
    with expecting_crash():
        fan_out(
            syslog.stream_lines(spark, inbox.path),
            [syslog.copy_sinks(spark, output)[0], failing_sink],
            progress,
        )
    assert (archive_table.read().count(), daily_table.read().count()) == (3, 0)
    syslog.copy_syslog(spark, inbox.path, output, progress)
    for table in (archive_table, json_table, daily_table):
        assert_rows_equal(table.read().drop("log_day"), rows)


def test_expecting_crash_propagates_real_failures(spark, inbox, progress):
    inbox.drop("syslog_lines", [line(1)])
    with pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ), expecting_crash():
        fan_out(
            syslog.stream_lines(spark, inbox.path), [lambda df, label: 1 / 0], progress
        )


def test_batches_are_buffered_during_primary_outage_and_replayed_once(
    spark, inbox, tmp_path, progress
):
    primary_path = tmp_path / "mount" / "primary"
    backup_path = str(tmp_path / "backup")
    # Simulate an outage: writes under a dangling symlink fail until its target directory exists.
    primary_path.parent.symlink_to(tmp_path / "disk")
    for line_id in (1, 2):
        inbox.drop("syslog_lines", [line(line_id)])
        syslog.deliver_with_failover(
            spark, inbox.path, str(primary_path), backup_path, progress
        )
    failover_sink = FailoverSink(spark, failing_sink, backup_path)
    assert not failover_sink.resend() and len(failover_sink.waiting()) == 2

    (tmp_path / "disk").mkdir()
    inbox.drop("syslog_lines", [line(3)])
    crash_before_commit(
        lambda: syslog.deliver_with_failover(
            spark, inbox.path, str(primary_path), backup_path, progress
        )
    )
    syslog.deliver_with_failover(
        spark, inbox.path, str(primary_path), backup_path, progress
    )
    assert (
        failover_sink.waiting() == []
        and VersionedTable(spark, backup_path).read().count() == 0
    )
    delivered_df = BatchTable(spark, str(primary_path)).read()
    assert_rows_equal(
        delivered_df.select("line_id", "was_parked"), [(1, True), (2, True), (3, False)]
    )


def test_deduplication_state_expires_after_ttl(spark, inbox, tmp_path):
    # The second line is a year older than the first and must not be dropped as late data.
    batches = [
        [line(1, 365 * SECONDS_PER_DAY)] * 2,
        [line(2)],
        [line(3)],
        [line(1, 365 * SECONDS_PER_DAY)],
    ]
    for rows in batches:
        inbox.drop("syslog_lines", rows)
    for ttl, expected in {"1 hour": [1, 2, 3], "1 millisecond": [1, 1, 2, 3]}.items():
        output, progress = (
            str(tmp_path / f"{name}-{len(expected)}") for name in ("output", "progress")
        )
        syslog.drop_resent_lines(
            spark, inbox.path, output, progress, ttl, Pace(max_files=1)
        )
        assert_rows_equal(
            spark.read.parquet(output).select("line_id"), list(zip(expected))
        )


def test_window_counts_recover_from_crash_and_include_late_rows(
    spark, inbox, output, progress
):
    inbox.drop("syslog_lines", [line(1, 5), line(2, 9, None), line(3, SECONDS_PER_DAY)])
    crash_before_commit(
        lambda: syslog.keep_window_stats(spark, inbox.path, output, progress)
    )
    inbox.drop("syslog_lines", [line(4, 2), line(5, 10, "bare")])
    syslog.keep_window_stats(spark, inbox.path, output, progress)
    expected = [
        (at(0), 3, 2, 20, at(5)),
        (at(0), None, 2, 4, at(10)),
        (at(SECONDS_PER_DAY), 3, 1, 10, at(SECONDS_PER_DAY)),
    ]
    assert_rows_equal(syslog.window_stats_table(spark, output).read(), expected)


def test_window_is_finalized_after_max_delay(spark, inbox, output, progress):
    for rows in (
        [line(1, 5), line(2, SECONDS_PER_DAY)],
        [line(3, SECONDS_PER_DAY)],
        [line(4, 6), line(5, SECONDS_PER_DAY - 1)],
    ):
        inbox.drop("syslog_lines", rows)
    syslog.keep_window_stats(
        spark, inbox.path, output, progress, max_delay="1 hour", pace=Pace(max_files=1)
    )
    counts_df = (
        syslog.window_stats_table(spark, output)
        .read()
        .select("window_start", "row_count")
    )
    assert_rows_equal(
        counts_df,
        [(at(0), 1), (at(SECONDS_PER_DAY - 600), 1), (at(SECONDS_PER_DAY), 2)],
    )


def test_show_syslog_logs_up_to_max_logged_rows(spark, inbox, progress, caplog):
    inbox.drop(
        "syslog_lines", [line(line_id, text="hello syslog") for line_id in range(9)]
    )
    with caplog.at_level(logging.INFO, "loglathe"):
        syslog.show_syslog(spark, inbox.path, progress, max_logged=3)
    assert caplog.text.count("hello syslog") == 3


def test_distinct_sender_estimates_are_merged_across_restarts(
    spark, inbox, output, progress
):
    for host_ids in (range(30_000), range(20_000, 50_000)):
        inbox.drop(
            "syslog_lines",
            [
                *(line(host_id, host_id=host_id) for host_id in host_ids),
                line(-1, 3600, host_id=None),
            ],
        )
        syslog.keep_active_senders(spark, inbox.path, output, progress)
    busy_hour, null_host_hour = (
        syslog.active_senders_table(spark, output)
        .read()
        .orderBy("hour_start")
        .collect()
    )
    assert (busy_hour.row_count, busy_hour.senders) == (
        60_000,
        pytest.approx(50_000, rel=0.03),
    )
    assert (null_host_hour.row_count, null_host_hour.senders) == (2, 0)


def test_rejected_posts_are_quarantined_once_with_reason(
    spark, inbox, output, progress
):
    inbox.drop(
        "http_posts",
        [(1, 1, at(0), "application/json", b'[{"headers":{"a":"a1"},"body":"text"}]')],
    )
    uploads.ingest_json_posts(spark, inbox.path, output, progress)
    inbox.drop(
        "http_posts",
        [(2, 1, at(0), "application/json", b"{}"), (3, 1, at(0), "image/png", b"{}")],
    )
    crash_before_commit(
        lambda: uploads.ingest_json_posts(spark, inbox.path, output, progress)
    )
    uploads.ingest_json_posts(spark, inbox.path, output, progress)
    assert_rows_equal(
        spark.read.parquet(f"{output}/events").select(
            "post_id", get_header("a"), "body"
        ),
        [(1, "a1", b"text")],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/quarantine").select("payload", "reason"),
        [(b"{}", "not an array")],
    )


def test_tiers_run_independently_and_drop_late_duplicates(
    spark, inbox, tmp_path, odd_dir
):
    http_input = InputFolder(tmp_path / "http")
    spool_input = InputFolder(tmp_path / "spool")
    staging_path = str(tmp_path / "between")
    output = str(tmp_path / "output")

    def run_tier_one() -> None:
        collection.gather_events(
            spark,
            inbox.path,
            http_input.path,
            spool_input.path,
            staging_path,
            str(tmp_path / "one"),
        )

    def run_tier_two() -> None:
        collection.refine_events(
            spark,
            staging_path,
            f"{odd_dir}/log_hosts.parquet",
            output,
            str(tmp_path / "two"),
        )

    inbox.drop("syslog_lines", [line(1)])
    run_tier_one()
    crash_before_commit(run_tier_two)
    inbox.drop("syslog_lines", [line(1)])
    http_input.drop("http_posts", [(1, None, at(0), None, None)])
    run_tier_one()
    run_tier_two()
    events_df = (
        BatchTable(spark, output)
        .read()
        .select(
            get_header("origin"), get_header("source_id"), get_header("service"), "body"
        )
    )
    assert_rows_equal(
        events_df, [("syslog", "1", "Shop", b"<11>failed"), ("http", "1", None, None)]
    )


def test_sequence_resumes_after_stop_and_rerun_is_idempotent(spark, output, progress):
    land_sequence(spark, output, progress, count=10, events_per_batch=4, stop_at=1)
    assert spark.read.parquet(output).count() == 4
    for _ in range(2):
        land_sequence(spark, output, progress, count=10, events_per_batch=4)
    assert_rows_equal(
        spark.read.parquet(output).drop("headers"), [(i, b"%d" % i) for i in range(10)]
    )


def test_unparsed_line_count_is_independent_of_progress_update_retention(
    spark, inbox, tmp_path, progress
):
    for line_id in range(6):
        inbox.drop("syslog_lines", [line(line_id, text="bare")])
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        assert (
            syslog.ingest_syslog(
                spark,
                inbox.path,
                str(tmp_path / "an output"),
                progress,
                Pace(max_files=1),
            )
            == 6
        )


def test_files_roll_by_time_within_one_batch(spark, inbox, output, progress):
    inbox.drop("syslog_lines", [line(i, text=str(i)) for i in range(2500)])
    crash_before_commit(
        lambda: syslog.write_rolling_files(
            spark, inbox.path, output, progress, "1 microsecond"
        )
    )
    syslog.write_rolling_files(spark, inbox.path, output, progress)
    assert len(list(Path(output).glob("[!.]*.txt"))) == 3
    assert_rows_equal(
        syslog.read_rolling_files(spark, output), [(str(i),) for i in range(2500)]
    )


@pytest.mark.parametrize("fault", ["missing_column", "raise_error('missing_column')"])
def test_job_error_does_not_trigger_failover(spark, output, fault):
    failover_sink = FailoverSink(
        spark, lambda df, label: df.selectExpr(fault).collect(), output
    )
    with pytest.raises(Exception, match="missing_column"):
        failover_sink(spark.range(1), "one")
    assert failover_sink.waiting() == []


def test_parsed_lines_are_loaded_incrementally_without_duplicates(spark, inbox, output):
    for rows in ([line(1)], [line(1), line(2)]):
        inbox.drop("syslog_lines", rows)
        log_reports.load_parsed_lines(spark, inbox.path, output)
    assert_rows_equal(
        log_reports.load_parsed_lines(spark, inbox.path, output).select("line_id"),
        [(1,), (2,)],
    )
    assert VersionedTable(spark, output).current().number == 2
