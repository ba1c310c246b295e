"""Explode one row into many."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from loglathe.functions.numbers import inclusive_range
from loglathe.plans.settings import get_parallelism


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk_size: int = 256
) -> DataFrame:
    """Repeat each row ``count_col`` times with a 1-based ``index_col``, dropping rows whose count is below 1.

    Rows with a small count are exploded without a shuffle. Larger counts are first split into chunks
    and repartitioned across the cluster, so no count is too large for a single task or array.
    """
    repeat_count = col(count_col)
    small_df = df.filter(repeat_count <= chunk_size).withColumn(
        index_col, explode(inclusive_range(1, repeat_count))
    )
    chunks_df = (
        df.filter(repeat_count > chunk_size)
        .withColumn("_first", explode(sequence(lit(1), repeat_count, lit(chunk_size))))
        .repartition(get_parallelism(df.sparkSession))
    )
    chunk_start = col("_first")
    chunk_end = chunk_start + least(repeat_count - chunk_start, lit(chunk_size - 1))
    return small_df.unionByName(
        chunks_df.withColumn(index_col, explode(sequence(chunk_start, chunk_end))).drop(
            "_first"
        )
    )
