"""Explicit schemas for the raw tables, so that no job depends on schema inference."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "syslog_lines": "line_id long, host_id long, received_at timestamp, transport string, line string",
    "log_hosts": (
        "host_id long, host_name string, service string, rack string, environment string, "
        "cpu_cores int, forwards_to long"
    ),
    "heartbeats": "host_id long, beat_at timestamp, node_state string, used_mb long",
    "spool_files": (
        "file_name string, host_id long, closed_at timestamp, file_bytes binary, written_md5 string"
    ),
    "http_posts": "post_id long, host_id long, received_at timestamp, content_type string, payload binary",
    "topic_messages": (
        "message_id long, topic string, partition_id long, msg_offset long, produced_at timestamp, "
        "msg_key string, msg_value binary"
    ),
    "topic_segments": "topic string, partition_id long, base_offset long, opened_at timestamp",
    "consumer_reads": (
        "read_id long, group_name string, consumer string, topic string, partition_id long, "
        "msg_offset long, read_at timestamp, did_commit boolean"
    ),
    "kv_snapshot": "entry_key string, entry_value string",
    "kv_commands": "seq long, issued_at timestamp, op string, entry_key string, entry_value string",
    "stock_levels": (
        "sku_id long, title string, category string, tags array<string>, list_price decimal(12,2), "
        "on_hand int"
    ),
    "order_requests": (
        "request_id long, user_id long, sku_id long, requested_at timestamp, quantity int, "
        "amount decimal(12,2), sales_channel string"
    ),
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "part": "p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
    "orders": (
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table under ``data_dir``, either a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_with_table_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read the Parquet data at ``path`` with the schema of the raw table ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table from ``data_dir``."""
    return read_with_table_schema(spark, table_path(data_dir, table_name), table_name)
