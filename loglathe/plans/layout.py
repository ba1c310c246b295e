"""Control how rows are distributed across Spark partitions and sorted within them."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from loglathe.plans.inspection import estimated_bytes
from loglathe.plans.settings import (
    get_advisory_partition_bytes,
    get_parallelism,
    session_settings,
)

COMPUTE_HEAVY_TASK_BYTES = 64 << 20
SPLITS_PER_WRITER = 4
# Narrow rows take about four times their Parquet size in a shuffle, and far more when sorted and grouped.
SHUFFLE_EXPANSION_FACTOR = 4
SHUFFLE_TASK_BYTES = 16 << 20
MAX_SCALED_PARTITIONS = 1 << 15


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough splits and is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * COMPUTE_HEAVY_TASK_BYTES
        else df
    )


def scale_shuffle_partitions(*inputs: DataFrame) -> AbstractContextManager[None]:
    """Scale the shuffle partition count with the size of ``inputs`` for jobs run inside the ``with`` block.

    Unlike ``repartition``, this still lets Spark broadcast a small join side and split skewed partitions.
    The count is capped at ``MAX_SCALED_PARTITIONS`` because the driver must track every partition, unless
    the session's own setting is higher.
    """
    spark = inputs[0].sparkSession
    task_bytes = min(get_advisory_partition_bytes(spark), SHUFFLE_TASK_BYTES)
    num_partitions = (
        SHUFFLE_EXPANSION_FACTOR * sum(map(estimated_bytes, inputs)) // task_bytes + 1
    )
    settings = {
        "spark.sql.shuffle.partitions": str(
            max(get_parallelism(spark), min(num_partitions, MAX_SCALED_PARTITIONS))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
    }
    return session_settings(spark, settings)


def resize_partitions(
    df: DataFrame, target: int, current: int | None = None, max_ratio: int = 10
) -> DataFrame:
    """Coalesce or repartition to ``target`` partitions, whichever is cheapest while preserving upstream parallelism.

    A moderate reduction uses ``coalesce`` to avoid a shuffle. Coalescing by a factor above ``max_ratio``
    would run the upstream work in too few tasks, so that case uses ``repartition``, as does any increase.
    """
    current = df.rdd.getNumPartitions() if current is None else current
    return (
        df.coalesce(target)
        if target <= current <= target * max_ratio
        else df.repartition(target)
    )


def repartition_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    num_partitions: int,
) -> DataFrame:
    """Hash-partition by ``keys`` and sort each partition by ``keys``, then ``order_by``."""
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys, *order_by)


def sort_by_range(
    df: DataFrame, order_by: Sequence[str | Column], num_partitions: int
) -> DataFrame:
    """Sort globally into non-overlapping range partitions of roughly equal size."""
    return df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )


def repartition_by_rule(
    df: DataFrame, partition_expr: Column, num_partitions: int
) -> DataFrame:
    """Move each row to the partition given by ``partition_expr`` and add its partition ID as ``slice_no``."""
    return df.repartitionById(num_partitions, partition_expr.cast("int")).withColumn(
        "slice_no", spark_partition_id()
    )


def cluster_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by ``partition_cols`` to reduce the number of output files. Also supports streaming DataFrames.

    Each writer receives an output partition's rows from only a few input splits, so a skewed
    output partition is still written by many tasks.
    """
    writer_id = floor(spark_partition_id() / SPLITS_PER_WRITER)
    return df.repartition(get_parallelism(df.sparkSession), *partition_cols, writer_id)
