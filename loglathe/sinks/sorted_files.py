"""Export a table as globally sorted files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.types import StructType

from loglathe.operators.joins import lookup
from loglathe.plans.layout import sort_by_range
from loglathe.plans.reuse import materialize_stats
from loglathe.plans.settings import get_parallelism
from loglathe.sinks.files import write_files
from loglathe.sources.formats import read_with_file_positions

MIN_FILES = 8


def export_sorted(df: DataFrame, order_by: Sequence[Column | str], path: str) -> None:
    """Write range-partitioned files of roughly equal size, globally sorted when read in part-number order.

    End ``order_by`` with a unique tiebreaker column so that a skewed sort key can be split across files.
    """
    write_files(
        sort_by_range(df, order_by, max(get_parallelism(df.sparkSession), MIN_FILES)),
        path,
    )


def read_sorted_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a sorted export, adding ``file_no`` and the global row number ``place`` without re-sorting."""
    df = read_with_file_positions(spark, path, schema)
    preceding_files = Window.orderBy("file_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_offsets = df.groupBy("file_no").agg(
        zeroifnull(F.sum(count("*")).over(preceding_files)).alias("_ahead")
    )
    with_offsets = lookup(df, materialize_stats(row_offsets), ["file_no"])
    return with_offsets.withColumn("place", col("_ahead") + col("row_no")).drop(
        "_ahead", "row_no"
    )
