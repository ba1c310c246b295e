"""Statistics and models over the syslog lines."""

from pyspark.sql import DataFrame, SparkSession

from loglathe.jobs import syslog
from loglathe.jobs.log_reports import report_on_lines
from loglathe.jobs.severity import learn_severity
from loglathe.jobs.templates import discover_templates
from loglathe.queries import sql
from loglathe.queries.setting import create_job_paths
from loglathe.schemas import table_path
from loglathe.storage.workspace import new_scratch_path
from loglathe.tables.versioned import VersionedTable


def windowed_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return statistics per ten-minute window and severity."""
    paths = create_job_paths(spark, "window-stats")
    syslog.keep_window_stats(
        spark, table_path(data_dir, "syslog_lines"), paths.output, paths.progress
    )
    return syslog.window_stats_table(spark, paths.output).read()


WINDOWED_LOG_STATS_SQL = f"""
    SELECT {sql.bucket("received_at", "10 minutes")} AS window_start, {sql.PRIORITY} % 8 AS severity,
           count(*) AS row_count, {sql.LINE_BYTES} AS line_bytes, {sql.to_utc("max(received_at)")} AS last_at
    FROM syslog_lines GROUP BY window_start, severity
"""


def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the approximate count of distinct senders per hour."""
    paths = create_job_paths(spark, "active-senders")
    syslog.keep_active_senders(
        spark, table_path(data_dir, "syslog_lines"), paths.output, paths.progress
    )
    return syslog.active_senders_table(spark, paths.output).read()


def parse_once_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines and senders by severity, by facility and by hour of day, parsing the log only once."""
    base_dir = new_scratch_path(spark, "line-reports")
    report_on_lines(
        spark,
        table_path(data_dir, "syslog_lines"),
        f"{base_dir}/parsed",
        f"{base_dir}/reports",
    )
    return VersionedTable(spark, f"{base_dir}/reports").read()


PARSE_ONCE_REPORTS_SQL = f"""
    SELECT report, bucket::INTEGER AS bucket, count(*) AS line_count, count(DISTINCT host_id) AS senders FROM (
        SELECT host_id, unnest(['severity', 'facility', 'hour']) AS report,
               unnest([{sql.PRIORITY} % 8, {sql.PRIORITY} // 8, hour({sql.to_utc("received_at")})]) AS bucket
        FROM {sql.DISTINCT_LINES}
    ) GROUP BY ALL
"""


def severity_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a severity model and return its predictions for unlabeled and held-out lines."""
    base_dir = new_scratch_path(spark, "severity")
    learn_severity(
        spark,
        table_path(data_dir, "syslog_lines"),
        f"{base_dir}/model",
        f"{base_dir}/predictions",
    )
    return spark.read.parquet(f"{base_dir}/predictions")


def log_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine log templates and return each distinct line with the template it matches."""
    return discover_templates(
        spark,
        table_path(data_dir, "syslog_lines"),
        new_scratch_path(spark, "templates"),
    )
