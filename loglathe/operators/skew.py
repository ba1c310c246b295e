"""Detect the keys that cause data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, median, struct, when

from loglathe.operators.keys import top_n_rows
from loglathe.plans.settings import get_parallelism

SALT_BUCKETS_PER_TASK = 4


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = 0.1,
    count: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Return the ``count`` most frequent keys in a sample, with their rank (``place``) and ``sampled_rows``."""
    sample_df = df.select(*keys).sample(fraction=fraction, seed=seed)
    counts_df = sample_df.groupBy(*keys).agg(F.count("*").alias("sampled_rows"))
    return top_n_rows(counts_df, [desc("sampled_rows"), *keys], count)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return keys exceeding a quarter of an average task's rows, with the number of ``salts`` needed to balance each.

    There are always fewer than four such keys per task, so the result is safe to broadcast. It is
    computed eagerly so that every consumer sees the same keys.
    """
    spark = df.sparkSession
    counts_df = (
        df.select(*keys).sample(fraction=fraction, seed=seed).groupBy(*keys).count()
    )
    share = col("count") / counts_df.agg(F.sum("count")).scalar()
    salt_counts_df = counts_df.select(
        *keys,
        ceil(share * SALT_BUCKETS_PER_TASK * get_parallelism(spark))
        .cast("int")
        .alias("salts")
    )
    return spark.createDataFrame(
        salt_counts_df.filter(col("salts") > 1).toArrow(), salt_counts_df.schema
    )


def split_invalid_keys(
    df: DataFrame, key: str, is_excluded: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid), where invalid rows have a null key or match ``is_excluded``, such as test traffic.

    Invalid rows are the most common cause of skew, and the only one that filtering before the shuffle can fix.
    """
    is_invalid = col(key).isNull() | is_excluded.eqNullSafe(True)
    return df.filter(~is_invalid), df.filter(is_invalid)


def skew_report(df: DataFrame, key: str, skew_factor: float = 100) -> DataFrame:
    """Report each key's ``row_count``, ``share`` of all rows, ratio to the median (``times_typical``) and ``verdict``.

    The baseline is the exact median row count of the non-null keys. A key with at least ``skew_factor``
    times as many rows is 'skewed'; the null key is reported separately as 'null_key'.
    """
    counts_df = df.groupBy(key).agg(F.count("*").alias("row_count"))
    # The median keeps one counter per distinct count, and n rows yield fewer than sqrt(2n) distinct counts.
    median_count = median(when(col(key).isNotNull(), col("row_count")))
    global_stats = counts_df.agg(
        struct(F.sum("row_count").alias("rows"), median_count.alias("typical"))
    ).scalar()
    row_count = col("row_count")
    return counts_df.withColumn("overall", global_stats).select(
        key,
        row_count,
        (row_count / col("overall.rows")).alias("share"),
        (row_count / col("overall.typical")).alias("times_typical"),
        when(col(key).isNull(), "null_key")
        .when(row_count >= skew_factor * col("overall.typical"), "skewed")
        .otherwise("normal")
        .alias("verdict"),
    )
