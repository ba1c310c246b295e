"""Test that the second log collection tier avoids redundant batch scans and writes each event exactly once."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from loglathe.functions.events import get_header
from loglathe.jobs import collection
from loglathe.plans.inspection import physical_plan
from loglathe.plans.settings import session_settings
from loglathe.tables import batches
from loglathe.tables.batches import BatchTable
from tests.building import InputFolder, at, write_table
from tests.comparing import assert_rows_equal
from tests.crashing import crash_before_commit

# The hosts and log lines in this module are synthetic test data.
HOSTS = [(1, "web-1", "Shop"), (2, "web-2", None)]


def line(
    line_id: int | None, host_id: int | None = 1, text: str | None = "up"
) -> tuple:
    return line_id, host_id, at(0), "udp", text


@pytest.fixture
def run_tiers(spark, inbox, tmp_path, output, progress) -> Callable[[], None]:
    http = InputFolder(tmp_path / "http")
    spool = InputFolder(tmp_path / "spool")
    staging_path = str(tmp_path / "between")
    hosts_path = write_table(tmp_path / "hosts.parquet", "log_hosts", HOSTS)

    def run() -> None:
        collection.gather_events(
            spark, inbox.path, http.path, spool.path, staging_path, f"{progress}/one"
        )
        collection.refine_events(
            spark, staging_path, hosts_path, output, f"{progress}/two"
        )

    return run


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every count, Arrow collect and batch table write, in order."""
    captured_plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df, *args):
            result = action(df, *args)
            captured_plans.append(physical_plan(df))
            return result

        return wrapper

    dataframe_cls = type(spark.range(0))
    for target, name in (
        (dataframe_cls, "count"),
        (dataframe_cls, "toArrow"),
        (batches, "write_files"),
    ):
        monkeypatch.setattr(target, name, with_plan_capture(getattr(target, name)))
    return captured_plans


def test_broadcast_join_writes_batch_in_one_pass_without_caching(
    inbox, run_tiers, plans
):
    inbox.drop("syslog_lines", [line(1), line(2)])
    run_tiers()
    assert len(plans) == 1
    assert "BroadcastHashJoin" in plans[0] and "InMemoryTableScan" not in plans[0]


def test_shuffle_join_samples_batch_once_and_salts_skewed_host(
    inbox, run_tiers, plans, no_broadcast
):
    inbox.drop("syslog_lines", [line(line_id) for line_id in range(500)])
    run_tiers()
    assert len(plans) == 2
    sample_plan, write_plan = plans
    assert "InMemoryTableScan" in sample_plan and "ReusedExchange" in sample_plan
    assert (
        "InMemoryTableScan" in write_plan
        and "_salt" in write_plan
        and "AdaptiveSparkPlan" in write_plan
    )


def test_preserves_nulls_and_deduplicates_across_crash(
    spark, inbox, run_tiers, output, either_join
):
    rows = [
        line(1),
        line(1),
        line(2, 2, ""),
        line(3, None, None),
        line(4, 99),
        line(None),
        line(None),
    ]
    inbox.drop("syslog_lines", rows)
    crash_before_commit(run_tiers)
    inbox.drop("syslog_lines", [*rows, line(5)])
    run_tiers()
    assert_rows_equal(
        BatchTable(spark, output)
        .read()
        .select(
            get_header("source_id"),
            get_header("host_id"),
            get_header("service"),
            "body",
        ),
        [
            ("1", "1", "Shop", b"up"),
            ("2", "2", None, b""),
            ("3", None, None, None),
            ("4", "99", None, b"up"),
            ("5", "1", "Shop", b"up"),
            (None, "1", "Shop", b"up"),
        ],
    )


def test_batch_without_new_events_creates_no_partition(
    spark, inbox, run_tiers, output, either_join
):
    for rows in ([], [line(1)], [line(1)]):
        inbox.drop("syslog_lines", rows)
        run_tiers()
    table = BatchTable(spark, output)
    assert (
        len(table.labels())
        == len(list(Path(output).glob("batch_label=*")))
        == table.read().count()
        == 1
    )


def test_restart_finalizes_partially_committed_batch(
    spark, inbox, run_tiers, output, monkeypatch
):
    inbox.drop("syslog_lines", [line(1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(BatchTable, "finish", lambda table, label: 1 / 0)
        run_tiers()
    run_tiers()
    assert_rows_equal(
        BatchTable(spark, output).read().select(get_header("source_id")), [("1",)]
    )
