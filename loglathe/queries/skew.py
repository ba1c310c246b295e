"""Queries that diagnose key skew and aggregate skewed data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from loglathe.functions.text import byte_length
from loglathe.jobs.key_value import rank_keys
from loglathe.jobs.orders import report_revenue
from loglathe.operators.aggregates import (
    count_of,
    isolated_aggregate,
    lower_median,
    max_of,
    mean_of,
    min_of,
    salted_aggregate,
    sum_of,
)
from loglathe.operators.local import create_local_df
from loglathe.operators.skew import find_hot_keys, skew_report
from loglathe.queries import sql
from loglathe.schemas import read_table, table_path
from loglathe.storage.workspace import new_scratch_path
from loglathe.tables.versioned import VersionedTable

log = logging.getLogger(__name__)


def hot_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top ten hosts by line count, using a 10% sample to keep the cost low."""
    return find_hot_keys(
        read_table(spark, data_dir, "syslog_lines"), ["host_id"], fraction=0.1, count=10
    )


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request skew across products, flagging the null key and keys far above the median row count."""
    return skew_report(read_table(spark, data_dir, "order_requests"), "sku_id")


KEY_SKEW_REPORT_SQL = """
    SELECT sku_id, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share,
           count(*) / median(count(*)) FILTER (sku_id IS NOT NULL) OVER () AS times_typical,
           CASE WHEN sku_id IS NULL THEN 'null_key' WHEN times_typical >= 100 THEN 'skewed' ELSE 'normal' END
               AS verdict
    FROM order_requests GROUP BY sku_id
"""


def hottest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 keys in the command log by command count, as collected to the driver."""
    ranking = rank_keys(read_table(spark, data_dir, "kv_commands"), count=100)
    log.info("the hottest key is %s", ranking.first)
    return create_local_df(
        spark, ranking.rows, "place int, entry_key string, commands long"
    )


HOTTEST_KEYS_SQL = """
    SELECT (row_number() OVER (ORDER BY count(DISTINCT seq) DESC, entry_key))::INTEGER AS place, entry_key,
           count(DISTINCT seq) AS commands
    FROM kv_commands WHERE entry_key IS NOT NULL GROUP BY entry_key QUALIFY place <= 100
"""


def hot_key_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-host statistics, including distinct count and median, regardless of skew.

    Lines are pre-aggregated by distinct text and then into a length histogram, with both stages
    distributed across the cluster. Only the histogram is shuffled by host alone.
    """
    time_range_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    line_counts_df = (
        read_table(spark, data_dir, "syslog_lines")
        .groupBy("host_id", "line")
        .agg(
            count("*").alias("lines"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    length_histogram_df = line_counts_df.groupBy(
        "host_id", byte_length("line").alias("bytes")
    ).agg(F.sum("lines").alias("lines"), count("line").alias("texts"), *time_range_aggs)
    return length_histogram_df.groupBy("host_id").agg(
        F.sum("lines").alias("row_count"),
        F.sum("texts").alias("distinct_texts"),
        zeroifnull(F.sum(col("bytes") * col("lines"))).alias("line_bytes"),
        lower_median("bytes", "lines").alias("median_bytes"),
        *time_range_aggs,
    )


HOT_KEY_AGGREGATE_SQL = f"""
    SELECT host_id, count(*) AS row_count, count(DISTINCT line) AS distinct_texts, {sql.LINE_BYTES} AS line_bytes,
           quantile_disc(strlen(line), 0.5) AS median_bytes,
           {sql.to_utc("min(received_at)")} AS first_at, {sql.to_utc("max(received_at)")} AS last_at
    FROM syslog_lines GROUP BY host_id
"""


def salted_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product totals in two stages: first by product and salt, then by product alone."""
    requests_df = read_table(spark, data_dir, "order_requests").select(
        "request_id", "sku_id", "quantity", "amount"
    )
    return salted_aggregate(
        requests_df,
        ["sku_id"],
        row_count=count_of(),
        units=sum_of("quantity"),
        mean_amount=mean_of("amount"),
    )


SALTED_PRODUCT_TOTALS_SQL = """
    SELECT sku_id, count(*) AS row_count, sum(quantity)::BIGINT AS units,
           sum(amount)::DOUBLE / count(amount) AS mean_amount
    FROM order_requests GROUP BY sku_id
"""


def isolated_host_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute host totals, salting only the hot keys detected by sampling."""
    lines_df = read_table(spark, data_dir, "syslog_lines").select(
        "host_id", "received_at"
    )
    return isolated_aggregate(
        lines_df,
        ["host_id"],
        row_count=count_of(),
        first_at=min_of("received_at"),
        last_at=max_of("received_at"),
    )


ISOLATED_HOST_TOTALS_SQL = f"""
    SELECT host_id, count(*) AS row_count,
           {sql.to_utc("min(received_at)")} AS first_at, {sql.to_utc("max(received_at)")} AS last_at
    FROM syslog_lines GROUP BY host_id
"""


def skew_diagnose_and_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per product after detecting hot keys and filtering out null keys and test traffic."""
    output_path = new_scratch_path(spark, "revenue")
    report_revenue(
        spark,
        table_path(data_dir, "order_requests"),
        table_path(data_dir, "stock_levels"),
        output_path,
    )
    return VersionedTable(spark, output_path).read()


SKEW_DIAGNOSE_AND_REPAIR_SQL = f"""
    SELECT sku_id, category, count(*) AS requests, count(DISTINCT user_id) AS buyers,
           sum(amount)::DECIMAL(22, 2) AS revenue
    FROM {sql.DISTINCT_REQUESTS} LEFT JOIN stock_levels USING (sku_id)
    WHERE sku_id IS NOT NULL AND lower(sales_channel) IS DISTINCT FROM 'test' GROUP BY ALL
"""
