"""Queries over host heartbeats and the log relay network."""

from pyspark.sql import DataFrame, SparkSession

from loglathe.jobs import hosts
from loglathe.jobs.relays import compute_relay_loads, resolve_relay_routes
from loglathe.queries import sql
from loglathe.queries.setting import create_job_paths
from loglathe.schemas import read_table, table_path
from loglathe.streaming.rehearsal import deliveries


def latest_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert heartbeats in two incremental runs and return the latest status for each host."""
    paths = create_job_paths(spark, "status")
    for _ in deliveries(read_table(spark, data_dir, "heartbeats"), paths.inbox):
        hosts.keep_latest_status(spark, paths.inbox, paths.output, paths.progress)
    return hosts.status_table(spark, paths.output).read()


LATEST_STATUS_UPSERT_SQL = f"""
    SELECT host_id, {sql.to_utc("beat_at")} AS beat_at, node_state, used_mb FROM heartbeats
    QUALIFY row_number() OVER (
        PARTITION BY host_id ORDER BY heartbeats.beat_at DESC, used_mb DESC NULLS LAST, node_state DESC NULLS LAST
    ) = 1
"""


def host_live_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize heartbeats into uptime periods, marking a host dead after 630 seconds without a heartbeat."""
    paths = create_job_paths(spark, "live-periods")
    hosts.keep_live_periods(
        spark, table_path(data_dir, "heartbeats"), paths.output, paths.progress
    )
    return hosts.read_live_periods(spark, paths.output)


HOST_LIVE_PERIODS_SQL = f"""
    WITH beats AS (SELECT DISTINCT host_id, {sql.to_utc("beat_at")} AS beat_at FROM heartbeats), gaps AS (
        SELECT *, beat_at > lag(beat_at) OVER (PARTITION BY host_id ORDER BY beat_at) + INTERVAL 630 SECOND AS revives
        FROM beats
    )
    SELECT host_id, min(beat_at) AS started_at, max(beat_at) AS last_beat_at, count(*) AS beats,
           CASE WHEN max(beat_at) + INTERVAL 630 SECOND < (SELECT max(beat_at) FROM beats)
                THEN max(beat_at) + INTERVAL 630 SECOND END AS dead_at
    FROM (SELECT *, count(*) FILTER (revives) OVER (PARTITION BY host_id ORDER BY beat_at) AS period FROM gaps)
    GROUP BY host_id, period
"""


def host_state_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process heartbeats in two incremental runs and return every host state transition."""
    paths = create_job_paths(spark, "state-watch")
    for _ in deliveries(read_table(spark, data_dir, "heartbeats"), paths.inbox):
        hosts.watch_host_states(spark, paths.inbox, paths.output, paths.progress)
    return hosts.state_changes_table(spark, paths.output).read()


HOST_STATE_WATCH_SQL = f"""
    SELECT host_id, {sql.to_utc("beat_at")} AS changed_at,
           lag(max(node_state)) OVER (PARTITION BY host_id ORDER BY beat_at) AS old_state, max(node_state) AS new_state
    FROM heartbeats WHERE node_state IS NOT NULL GROUP BY host_id, beat_at
    QUALIFY old_state IS DISTINCT FROM new_state
"""


def relay_route_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each host's final log destination and hop count, flagging broken and cyclic routes."""
    return resolve_relay_routes(read_table(spark, data_dir, "log_hosts"))


RELAY_ROUTE_RESOLUTION_SQL = """
    WITH RECURSIVE ending AS (
        SELECT h.host_id, CASE WHEN h.forwards_to IS NULL THEN 'delivered' ELSE 'broken' END AS status,
               h.host_id AS last_host_id, 0::BIGINT AS hops
        FROM log_hosts h ANTI JOIN log_hosts target ON h.forwards_to = target.host_id
        UNION ALL
        SELECT h.host_id, status, last_host_id, hops + 1 FROM log_hosts h JOIN ending ON h.forwards_to = ending.host_id
    )
    SELECT host_id, coalesce(status, 'loop') AS status, last_host_id, hops
    FROM log_hosts LEFT JOIN ending USING (host_id)
"""


def relay_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each host's log traffic, including all hosts that forward to it directly or transitively."""
    return compute_relay_loads(
        read_table(spark, data_dir, "log_hosts"),
        read_table(spark, data_dir, "syslog_lines"),
    )


RELAY_LOAD_ROLLUP_SQL = """
    WITH RECURSIVE routes AS (
        SELECT host_id AS source, host_id, forwards_to FROM log_hosts
        UNION
        SELECT source, h.host_id, h.forwards_to FROM routes JOIN log_hosts h ON routes.forwards_to = h.host_id
    ), sent AS (SELECT host_id AS source, count(DISTINCT line_id) AS lines FROM syslog_lines GROUP BY host_id)
    SELECT host_id, coalesce(sum(lines) FILTER (source = host_id), 0)::BIGINT AS own_lines, count(*) AS source_hosts,
           coalesce(sum(lines), 0)::BIGINT AS total_lines
    FROM routes LEFT JOIN sent USING (source) GROUP BY host_id
"""
