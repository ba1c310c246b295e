"""Queries that distribute rows across partitions and files, then report the resulting layout."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    pmod,
    size,
    spark_partition_id,
    when,
)

from loglathe.functions.syslog import ERROR_SEVERITY, priority, severity
from loglathe.functions.text import total_bytes
from loglathe.plans.layout import (
    repartition_and_sort,
    repartition_by_rule,
    resize_partitions,
)
from loglathe.queries import sql
from loglathe.schemas import read_table
from loglathe.sinks.files import write_files
from loglathe.sinks.sorted_files import export_sorted, read_sorted_export
from loglathe.sources.formats import read_with_file_positions
from loglathe.storage.workspace import new_scratch_path

NUM_PARTITIONS = 200
RESIZE_CASES = [(100, 400), (1000, 100), (1000, 1)]


def filter_and_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the log to errors and report stats after raising, moderately cutting and sharply cutting partitions."""
    lines = read_table(spark, data_dir, "syslog_lines").select("line")

    def profile_resize(current: int, target: int) -> DataFrame:
        # Without observe() here, the optimizer would collapse the two repartitions into one.
        input_df = lines.repartition(current).observe(
            f"input_{current}_to_{target}", count("*").alias("lines")
        )
        errors = resize_partitions(
            input_df.filter(severity(priority("line")) <= ERROR_SEVERITY),
            target,
            current,
        )
        return errors.withColumn("slice_no", spark_partition_id()).agg(
            lit(current).alias("from_slices"),
            lit(target).alias("to_slices"),
            count("*").alias("row_count"),
            total_bytes("line").alias("line_bytes"),
            size(collect_set("slice_no")).alias("filled_slices"),
        )

    return reduce(
        DataFrame.unionByName,
        (profile_resize(current, target) for current, target in RESIZE_CASES),
    )


def distribute_and_sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write consumer reads distributed by topic partition and sorted by offset, then return their file positions."""
    reads = read_table(spark, data_dir, "consumer_reads")
    output_dir = new_scratch_path(spark, "slices")
    write_files(
        repartition_and_sort(
            reads, ["topic", "partition_id"], ["msg_offset", "read_id"], NUM_PARTITIONS
        ),
        output_dir,
    )
    written_df = read_with_file_positions(spark, output_dir, reads.schema).toDF(
        *reads.columns, "slice_no", "place"
    )
    return written_df.select(
        "read_id", "topic", "partition_id", "msg_offset", "slice_no", "place"
    )


def range_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export distinct requests to range-partitioned files in descending order of amount and read them back."""
    requests = read_table(spark, data_dir, "order_requests").distinct()
    output_dir = new_scratch_path(spark, "sorted")
    export_sorted(requests, [desc_nulls_last("amount"), "request_id"], output_dir)
    return read_sorted_export(spark, output_dir, requests.schema).select(
        "request_id", "amount", "place", "file_no"
    )


def custom_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-partition stats for a custom partitioner that isolates null hosts and the highest-volume host."""
    lines = read_table(spark, data_dir, "syslog_lines").select("host_id", "line")
    host = col("host_id")
    host_counts = lines.filter(host.isNotNull()).groupBy(host).count()
    hot_keys = [row.host_id for row in host_counts.orderBy(desc("count"), host).take(1)]
    partition_expr = (
        when(host.isNull(), 0)
        .when(host.isin(hot_keys), 1)
        .otherwise(2 + pmod(host, lit(NUM_PARTITIONS - 2)))
    )
    return (
        repartition_by_rule(lines, partition_expr, NUM_PARTITIONS)
        .groupBy("slice_no")
        .agg(
            count("*").alias("row_count"),
            count_distinct(host).alias("senders"),
            total_bytes("line").alias("line_bytes"),
        )
    )


CUSTOM_PARTITION_PROFILE_SQL = f"""
    WITH heaviest AS (
        SELECT host_id FROM syslog_lines WHERE host_id IS NOT NULL
        GROUP BY host_id ORDER BY count(*) DESC, host_id LIMIT 1
    )
    SELECT CASE WHEN host_id IS NULL THEN 0 WHEN host_id = (FROM heaviest) THEN 1
                ELSE 2 + (host_id % 198 + 198) % 198 END::INTEGER AS slice_no,
           count(*) AS row_count, count(DISTINCT host_id) AS senders, {sql.LINE_BYTES} AS line_bytes
    FROM syslog_lines GROUP BY slice_no
"""
