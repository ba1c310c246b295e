"""Tests that heartbeat job results are independent of arrival order and batch boundaries."""

import pytest

from loglathe.jobs import hosts
from loglathe.queries.hosts import (
    HOST_LIVE_PERIODS_SQL,
    HOST_STATE_WATCH_SQL,
    LATEST_STATUS_UPSERT_SQL,
)
from loglathe.streaming.flow import Pace
from loglathe.tables.history import HistoryTable
from tests.building import at
from tests.comparing import assert_matches_sql_result, assert_rows_equal
from tests.crashing import crash_before_commit
from tests.odd_tables import build_edge_case_tables

JOBS = {
    "status": (
        hosts.keep_latest_status,
        lambda *args: hosts.status_table(*args).read(),
        LATEST_STATUS_UPSERT_SQL,
    ),
    "periods": (
        hosts.keep_live_periods,
        hosts.read_live_periods,
        HOST_LIVE_PERIODS_SQL,
    ),
    "changes": (
        hosts.watch_host_states,
        lambda *args: hosts.state_changes_table(*args).read(),
        HOST_STATE_WATCH_SQL,
    ),
}


@pytest.mark.parametrize(("job", "read", "statement"), JOBS.values(), ids=JOBS)
def test_out_of_order_batches_with_crash_match_single_batch_result(
    spark, inbox, output, progress, odd_dir, job, read, statement
):
    heartbeats = build_edge_case_tables()["heartbeats"]
    inbox.drop("heartbeats", heartbeats[:30])
    crash_before_commit(lambda: job(spark, inbox.path, output, progress))
    inbox.drop("heartbeats", heartbeats[20:50])
    inbox.drop("heartbeats", heartbeats[50:])
    job(spark, inbox.path, output, progress, pace=Pace(max_files=1))
    assert_matches_sql_result(read(spark, output), statement, odd_dir)


def test_late_heartbeat_merges_two_live_periods(spark, inbox, output, progress):
    inbox.drop("heartbeats", [(1, at(0)), (1, at(1260))])
    hosts.keep_live_periods(spark, inbox.path, output, progress)
    separate_periods = [(1, at(0), at(0), 1, at(630)), (1, at(1260), at(1260), 1, None)]
    assert_rows_equal(hosts.read_live_periods(spark, output), separate_periods)
    inbox.drop("heartbeats", [(1, at(630)), (1, at(0))])
    hosts.keep_live_periods(spark, inbox.path, output, progress)
    assert_rows_equal(
        hosts.read_live_periods(spark, output), [(1, at(0), at(1260), 3, None)]
    )


def test_late_heartbeat_backdates_state_change(spark, inbox, output, progress):
    for rows in ([(1, at(0), "ready"), (1, at(9), "busy")], [(1, at(5), "busy")]):
        inbox.drop("heartbeats", rows)
        hosts.watch_host_states(spark, inbox.path, output, progress)
    changes_df = hosts.state_changes_table(spark, output).read()
    assert_rows_equal(
        changes_df, [(1, at(0), None, "ready"), (1, at(5), "ready", "busy")]
    )


def test_late_heartbeat_with_unchanged_state_does_not_rescan_history(
    spark, inbox, output, progress, monkeypatch
):
    scan_lower_bounds = []
    original_between = HistoryTable.between
    monkeypatch.setattr(
        HistoryTable,
        "between",
        lambda self, low: scan_lower_bounds.append(low) or original_between(self, low),
    )
    first_batch = [(1, at(0), "ready"), (1, at(9), "busy")]
    for rows in (
        first_batch,
        [(1, at(5), "ready"), (1, at(9), "busy")],
        [(1, at(6), "ready"), (1, at(50), "ready")],
    ):
        inbox.drop("heartbeats", rows)
    hosts.watch_host_states(spark, inbox.path, output, progress, Pace(max_files=1))
    assert [
        (low - scan_lower_bounds[0]).total_seconds() for low in scan_lower_bounds
    ] == [0, 50]
    changes_df = hosts.state_changes_table(spark, output).read()
    assert_rows_equal(
        changes_df,
        [
            (1, at(0), None, "ready"),
            (1, at(9), "ready", "busy"),
            (1, at(50), "busy", "ready"),
        ],
    )
