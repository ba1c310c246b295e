"""Queries covering lookup joins, large-table joins, skewed joins and cogroups."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, size, when, year

from loglathe.functions.times import HOUR, floor_time
from loglathe.operators.aggregates import aggregate_with_distinct, count_of, sum_of
from loglathe.operators.joins import JOIN_STRATEGIES, isolated_join, lookup
from loglathe.operators.ordered import cogroup
from loglathe.plans.layout import scale_shuffle_partitions
from loglathe.plans.reuse import materialized
from loglathe.queries import sql
from loglathe.schemas import read_table


def small_table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each customer with their nation and region names."""
    regions = read_table(spark, data_dir, "region").toDF("region_key", "region_name")
    nations = read_table(spark, data_dir, "nation").toDF(
        "c_nationkey", "nation_name", "region_key"
    )
    customers = read_table(spark, data_dir, "customer").select(
        "c_custkey", "c_nationkey"
    )
    enriched_df = lookup(
        lookup(customers, nations, ["c_nationkey"]), regions, ["region_key"]
    )
    return enriched_df.select("c_custkey", "nation_name", "region_name")


SMALL_TABLE_LOOKUP_SQL = """
    SELECT c_custkey, n_name AS nation_name, r_name AS region_name
    FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey LEFT JOIN region ON n_regionkey = r_regionkey
"""


def large_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue by year and brand by joining line items to orders and parts."""

    def is_finite(col_name: str) -> Column:
        return F.abs(col_name) < float("inf")

    net = when(
        is_finite("l_extendedprice") & is_finite("l_discount"),
        col("l_extendedprice") * (1 - col("l_discount")),
    )
    line_items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey", net.alias("net")
    )
    order_years = read_table(spark, data_dir, "orders").select(
        col("o_orderkey").alias("l_orderkey"), year("o_orderdate").alias("order_year")
    )
    part_brands = read_table(spark, data_dir, "part").select(
        col("p_partkey").alias("l_partkey"), col("p_brand").alias("brand")
    )
    # The join keys are evenly distributed, so skip sampling for hot keys; adaptive execution handles any skew.
    # Join orders last so the distinct order count can reuse that join's partitioning.
    joined_df = line_items.join(part_brands, "l_partkey").join(
        order_years, "l_orderkey"
    )
    totals = aggregate_with_distinct(
        joined_df,
        ["order_year", "brand"],
        "l_orderkey",
        "order_count",
        line_count=count_of(),
        net_revenue=sum_of("net"),
    )
    # Each task holds nearly one group per joined row, so partition size must stay bounded as the tables grow.
    with scale_shuffle_partitions(line_items, order_years, part_brands):
        return materialized(
            totals.select(
                "order_year", "brand", "line_count", "order_count", "net_revenue"
            )
        )


LARGE_TABLE_JOIN_SQL = """
    SELECT year(o_orderdate)::INTEGER AS order_year, p_brand AS brand, count(*) AS line_count,
           count(DISTINCT o_orderkey) AS order_count,
           sum(l_extendedprice * (1 - l_discount)) FILTER (isfinite(l_extendedprice) AND isfinite(l_discount))
               AS net_revenue
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey GROUP BY ALL
"""


def hot_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join log lines to host details on a key that is heavily skewed toward one host and null."""
    lines = read_table(spark, data_dir, "syslog_lines").select("line_id", "host_id")
    hosts = read_table(spark, data_dir, "log_hosts").select(
        "host_id", "host_name", "service", "rack"
    )
    joined_df = isolated_join(
        lines, hosts.withColumn("listed", lit(True)), ["host_id"], "left"
    )
    return joined_df.fillna({"listed": False}).select(
        "line_id", "host_id", "listed", "host_name", "service", "rack"
    )


HOT_KEY_JOIN_SQL = """
    SELECT line_id, lines.host_id, hosts.host_id IS NOT NULL AS listed, host_name, service, rack
    FROM syslog_lines lines LEFT JOIN log_hosts hosts ON lines.host_id = hosts.host_id
"""


def join_strategy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count and revenue per category with each join strategy, to compare them on real keys."""
    requests = read_table(spark, data_dir, "order_requests").select(
        "request_id", "sku_id", "amount"
    )
    products = read_table(spark, data_dir, "stock_levels").select("sku_id", "category")
    joined_dfs = (
        join_func(requests, products, ["sku_id"], "left").withColumn(
            "strategy", lit(strategy)
        )
        for strategy, join_func in JOIN_STRATEGIES.items()
    )
    union_df = reduce(DataFrame.unionByName, joined_dfs)
    return union_df.groupBy("strategy", "category").agg(
        count("*").alias("row_count"), F.sum("amount").alias("revenue")
    )


JOIN_STRATEGY_TOTALS_SQL = """
    SELECT unnest(['lookup', 'shuffle_hash', 'sort_merge', 'salted', 'isolated']) AS strategy, category,
           count(*) AS row_count, sum(amount)::DECIMAL(22, 2) AS revenue
    FROM order_requests LEFT JOIN stock_levels USING (sku_id) GROUP BY category
"""


def cogroup_host_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup spool files and HTTP posts by host and hour."""

    def read_uploads(table: str, ts_col: str, id_col: str) -> DataFrame:
        return read_table(spark, data_dir, table).select(
            "host_id", floor_time(ts_col, HOUR).alias("hour_start"), id_col
        )

    files = read_uploads("spool_files", "closed_at", "file_name")
    posts = read_uploads("http_posts", "received_at", "post_id")
    return cogroup(files, posts, ["host_id", "hour_start"]).select(
        "host_id",
        "hour_start",
        size("left").cast("long").alias("file_count"),
        array_join("left.file_name", "/").alias("file_names"),
        size("right").cast("long").alias("post_count"),
        array_join(col("right.post_id").cast("array<string>"), ",").alias("post_ids"),
    )


COGROUP_HOST_UPLOADS_SQL = f"""
    SELECT host_id, hour_start,
           count(file_name) AS file_count, coalesce(string_agg(file_name, '/' ORDER BY file_name), '') AS file_names,
           count(post_id) AS post_count, coalesce(string_agg(post_id, ',' ORDER BY post_id), '') AS post_ids
    FROM (SELECT host_id, {sql.bucket("closed_at")} AS hour_start, file_name FROM spool_files
          UNION ALL BY NAME
          SELECT host_id, {sql.bucket("received_at")} AS hour_start, post_id FROM http_posts)
    GROUP BY ALL
"""
