"""Test that micro-batches are delivered to their sinks in full, without redundant reads."""

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from loglathe.jobs import syslog
from loglathe.plans.inspection import physical_plan
from loglathe.plans.settings import session_settings
from loglathe.queries import log_flows
from loglathe.sinks.files import write_files
from loglathe.streaming.dedup import deduplicate_stream
from loglathe.streaming.delivery import FailoverSink, fan_out
from loglathe.streaming.rehearsal import failing_sink
from loglathe.tables import batches, versioned
from loglathe.tables.batches import BatchTable
from tests.building import at, write_tables
from tests.comparing import assert_rows_equal
from tests.crashing import crash_before_commit

# The log lines in this module are synthetic test data.
EDGE_CASE_LINES = [(1, 1, at(0), "udp", "é\n")] * 2 + [
    (2, None, at(1), None, ""),
    (None, None, None, None, None),
]


def line(line_id: int) -> tuple:
    return line_id, 1, at(0), "udp", "up"


def with_row_counter(stream_df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the stream with its rows unchanged, and an accumulator incremented each time a row is computed."""
    row_counter = stream_df.sparkSession.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            row_counter.add(len(record_batch))
            yield record_batch

    return stream_df.mapInArrow(count_rows, stream_df.schema), row_counter


@pytest.fixture(autouse=True)
def one_slice_per_file(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        yield


def test_first_sink_materializes_batch_for_all_sinks(spark, inbox, output, progress):
    for line_id in range(6):
        inbox.drop("syslog_lines", [line(line_id)])
    (stream_df, row_counter), row_counts = (
        with_row_counter(syslog.stream_lines(spark, inbox.path)),
        [],
    )

    def record_row_count(batch_df: DataFrame, label: str) -> None:
        row_counts.append(row_counter.value)

    fan_out(
        stream_df,
        [record_row_count, *syslog.copy_sinks(spark, output), record_row_count],
        progress,
    )
    assert row_counts == [1, 6]


@pytest.mark.parametrize("cache", [True, False])
def test_empty_batch_skips_all_sinks(spark, inbox, progress, cache):
    inbox.drop("syslog_lines", [])
    fan_out(
        syslog.stream_lines(spark, inbox.path), [failing_sink], progress, cache=cache
    )


def test_nulls_and_duplicates_reach_all_sinks_despite_empty_files(
    spark, inbox, output, progress
):
    for rows in ([], EDGE_CASE_LINES, []):
        inbox.drop("syslog_lines", rows)
    syslog.copy_syslog(spark, inbox.path, output, progress)
    for table in syslog.copy_tables(spark, output).values():
        assert_rows_equal(table.read().drop("log_day"), EDGE_CASE_LINES)


def test_dedup_state_is_updated_when_all_sinks_skip_a_batch(
    spark, inbox, output, progress
):
    table = BatchTable(spark, output)
    deduplicated_df = deduplicate_stream(
        syslog.stream_lines(spark, inbox.path), ["line_id"]
    )
    inbox.drop("syslog_lines", [line(line_id) for line_id in range(40)])
    fan_out(deduplicated_df, [lambda batch_df, label: None], progress)
    inbox.drop("syslog_lines", [line(line_id) for line_id in range(80)])
    crash_before_commit(lambda: fan_out(deduplicated_df, [table.append], progress))
    inbox.drop("syslog_lines", [line(line_id) for line_id in range(81)])
    fan_out(deduplicated_df, [table.append], progress)
    assert_rows_equal(table.read(), [line(line_id) for line_id in range(40, 81)])


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each write to a primary or backup table."""
    plans = []

    def capture_plan_and_write(df: DataFrame, *args, **options) -> None:
        plans.append(physical_plan(df.select("*")))
        write_files(df, *args, **options)

    for module in (batches, versioned):
        monkeypatch.setattr(module, "write_files", capture_plan_and_write)
    return plans


def test_failover_delivers_nulls_and_duplicates_without_caching(
    spark, tmp_path, write_plans
):
    delivered_df = log_flows.failover_delivery(
        spark, write_tables(tmp_path, {"syslog_lines": EDGE_CASE_LINES})
    )
    assert_rows_equal(
        delivered_df,
        [(1, at(0), "é\n", True)] * 2
        + [(2, at(1), "", False), (None, None, None, False)],
    )
    assert len(write_plans) == 3 and not any(
        "InMemoryTableScan" in plan for plan in write_plans
    )


def test_healthy_primary_is_written_without_caching(
    spark, inbox, tmp_path, output, progress, write_plans
):
    inbox.drop("syslog_lines", EDGE_CASE_LINES)
    syslog.deliver_with_failover(
        spark, inbox.path, output, str(tmp_path / "backup"), progress
    )
    assert_rows_equal(
        BatchTable(spark, output).read(), [(*row, False) for row in EDGE_CASE_LINES]
    )
    assert len(write_plans) == 1 and "InMemoryTableScan" not in write_plans[0]


def test_backup_receives_full_batch_when_primary_fails_after_reading(
    spark, inbox, output, progress
):
    def read_then_fail(batch_df: DataFrame, label: str) -> None:
        batch_df.collect()
        failing_sink(batch_df, label)

    inbox.drop("syslog_lines", EDGE_CASE_LINES)
    fan_out(
        syslog.stream_lines(spark, inbox.path),
        [FailoverSink(spark, read_then_fail, output)],
        progress,
        cache=False,
    )
    assert_rows_equal(versioned.VersionedTable(spark, output).read(), EDGE_CASE_LINES)


def test_unreadable_source_fails_query_without_writing_to_backup(
    spark, inbox, tmp_path, output, progress
):
    backup_path = str(tmp_path / "backup")
    inbox.drop("syslog_lines", [line(1)])
    # Simulate a corrupt Parquet file with synthetic content.
    (Path(inbox.path) / "damaged.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(StreamingQueryException, match="damaged.parquet"):
        syslog.deliver_with_failover(spark, inbox.path, output, backup_path, progress)
    assert (
        FailoverSink(spark, failing_sink, backup_path).waiting()
        == BatchTable(spark, output).labels()
        == []
    )
