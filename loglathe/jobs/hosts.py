"""Streaming jobs that monitor hosts through their heartbeats.

A heartbeat may arrive arbitrarily late and is still applied at its event time. Spark's session windows
and watermarks would drop it, so these jobs store their state in tables and update it after each batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from loglathe.functions.times import floor_time
from loglathe.operators.joins import lookup
from loglathe.operators.keys import latest_per_key
from loglathe.operators.ordered import asof_join, with_window_measures, previous_value
from loglathe.plans.reuse import materialized
from loglathe.schemas import SCHEMAS
from loglathe.streaming.dedup import insert_if_absent
from loglathe.streaming.flow import (
    AVAILABLE_NOW,
    MicroBatch,
    Pace,
    for_each_batch,
    read_stream,
)
from loglathe.tables.history import HistoryTable, span_of
from loglathe.tables.keyed import KeyedTable

HEARTBEAT_TIMEOUT_SECONDS = 630
PERIOD_SCHEMA = "host_id long, started_at timestamp, last_beat_at timestamp, beats long"
REPORT_SCHEMA = "host_id long, beat_at timestamp, node_state string"
CHANGE_SCHEMA = "host_id long, changed_at timestamp, old_state string, new_state string"


def _stream_heartbeats(spark: SparkSession, source: str, pace: Pace) -> DataFrame:
    return read_stream(spark, source, SCHEMAS["heartbeats"], pace)


def status_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``keep_latest_status``."""
    return KeyedTable(spark, output, SCHEMAS["heartbeats"], ["host_id"])


def keep_latest_status(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Upsert each host's latest heartbeat into a table. A late, older record never overwrites a newer one."""
    table = status_table(spark, output)
    order_columns = ["beat_at", "used_mb", "node_state"]
    heartbeats = _stream_heartbeats(spark, source, pace)
    for_each_batch(
        heartbeats,
        lambda batch: table.upsert(batch.rows, order_columns, batch.label),
        progress,
        pace,
    )


def merge_liveness_periods(
    periods: DataFrame, heartbeats: DataFrame, timeout: timedelta
) -> DataFrame:
    """Merge new, deduplicated heartbeats into liveness periods. A gap longer than ``timeout`` starts a new period.

    Heartbeats in the same ``timeout``-sized time bucket always share a period, so they are pre-aggregated.
    The number of rows sorted per host is therefore bounded by the time range, regardless of heartbeat rate.
    """
    period_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("last_beat_at").alias("last_beat_at"),
        F.sum("beats").alias("beats"),
    ]
    point_periods = heartbeats.select("host_id", "beat_at", "beat_at", lit(1)).toDF(
        *periods.columns
    )
    bucketed_periods = (
        point_periods.groupBy("host_id", floor_time("started_at", timeout))
        .agg(*period_aggs)
        .select(*periods.columns)
    )
    host_window = Window.partitionBy("host_id").orderBy("started_at")
    previous_end = F.max("last_beat_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = periods.unionByName(bucketed_periods).withColumn(
        "revives", col("started_at") > previous_end + timeout
    )
    sessionized = intervals.withColumn("period", count_if("revives").over(host_window))
    return sessionized.groupBy("host_id", "period").agg(*period_aggs).drop("period")


def _periods_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/periods",
        PERIOD_SCHEMA,
        ["host_id", "started_at"],
        bucket_by=["host_id"],
    )


def keep_live_periods(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    dead_after_seconds: int = HEARTBEAT_TIMEOUT_SECONDS,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Maintain a table of each host's liveness periods. A late heartbeat may merge two periods."""
    periods = _periods_table(spark, output)
    timeout = timedelta(seconds=dead_after_seconds)
    heartbeat_history = HistoryTable(
        spark,
        f"{output}/beats",
        "host_id long, beat_at timestamp",
        ordered_by="beat_at",
    )

    def process_batch(batch: MicroBatch) -> None:
        new_heartbeats = insert_if_absent(
            heartbeat_history, ["host_id", "beat_at"], batch.rows, batch.label
        )
        earliest, _ = span_of(new_heartbeats, "beat_at")
        if earliest:
            candidate_periods = periods.read_buckets(new_heartbeats).filter(
                col("last_beat_at") >= earliest - timeout
            )
            affected_periods = candidate_periods.join(
                new_heartbeats.select("host_id").distinct(), "host_id", "left_semi"
            )
            periods.replace(
                affected_periods,
                merge_liveness_periods(affected_periods, new_heartbeats, timeout),
                batch.label,
            )

    for_each_batch(
        _stream_heartbeats(spark, source, pace).select("host_id", "beat_at"),
        process_batch,
        progress,
        pace,
    )


def read_live_periods(
    spark: SparkSession,
    output: str,
    dead_after_seconds: int = HEARTBEAT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return the stored periods with ``dead_at``, set once the latest heartbeat of any host is past the timeout."""
    periods = _periods_table(spark, output).read()
    dead_at = col("last_beat_at") + timedelta(seconds=dead_after_seconds)
    return periods.withColumn(
        "dead_at", when(dead_at < periods.agg(F.max("last_beat_at")).scalar(), dead_at)
    )


def find_earliest_conflicts(changes: DataFrame, reports: DataFrame) -> DataFrame:
    """Return, per host, the earliest time (``since``) at which a new report conflicts with the stored changes.

    A report that matches the state as of its event time affects no notification, however late it arrives.
    """
    joined = asof_join(
        reports,
        changes.drop("old_state"),
        ["host_id"],
        "beat_at",
        "changed_at",
        inclusive=True,
    )
    conflicts = joined.filter(~col("node_state").eqNullSafe(col("new_state")))
    return materialized(
        conflicts.groupBy("host_id").agg(F.min("beat_at").alias("since"))
    )


def recompute_state_changes(
    changes: DataFrame, reports: DataFrame, start_times: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Recompute the state changes of each host in ``start_times``, from its ``since`` timestamp onward.

    Returns the stale stored changes and their replacements. A host's last change before that
    timestamp provides its initial state, so earlier reports are not needed.
    """
    in_recompute_range = col("changed_at") >= col("since")
    stored_changes = lookup(
        changes.drop("old_state"), start_times, ["host_id"], "inner"
    )
    initial_states = latest_per_key(
        stored_changes.filter(~in_recompute_range), ["host_id"], ["changed_at"]
    )

    reports = reports.select(
        "host_id", col("beat_at").alias("changed_at"), "node_state"
    )
    recent_reports = lookup(reports, start_times, ["host_id"], "inner").filter(
        in_recompute_range
    )
    states = recent_reports.groupBy("host_id", "changed_at", "since").agg(
        F.max("node_state").alias("new_state")
    )
    history = materialized(states.unionByName(initial_states))
    transitions = with_window_measures(
        history, ["host_id"], ["changed_at"], old_state=previous_value("new_state")
    )
    state_changed = ~col("old_state").eqNullSafe(col("new_state"))
    return stored_changes.filter(in_recompute_range), transitions.filter(
        in_recompute_range & state_changed
    )


def state_changes_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``watch_host_states``."""
    return KeyedTable(
        spark,
        f"{output}/changes",
        CHANGE_SCHEMA,
        ["host_id", "changed_at"],
        bucket_by=["host_id"],
    )


def watch_host_states(
    spark: SparkSession,
    source: str,
    output: str,
    progress: str,
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Maintain a table with one notification for each host's initial state and for every state change."""
    changes = state_changes_table(spark, output)
    reports = HistoryTable(
        spark, f"{output}/reports", REPORT_SCHEMA, ordered_by="beat_at"
    )

    def process_batch(batch: MicroBatch) -> None:
        new_reports = reports.append(batch.rows.distinct(), batch.label)
        conflicts = find_earliest_conflicts(
            changes.read_buckets(new_reports), new_reports
        )
        earliest, _ = span_of(conflicts, "since")
        if earliest:
            stale_changes, new_changes = recompute_state_changes(
                changes.read_buckets(conflicts), reports.between(earliest), conflicts
            )
            changes.replace(stale_changes, new_changes, batch.label)

    heartbeats = _stream_heartbeats(spark, source, pace).filter(
        col("node_state").isNotNull()
    )
    for_each_batch(
        heartbeats.select("host_id", "beat_at", "node_state"),
        process_batch,
        progress,
        pace,
    )
