"""Helpers for null-safe joins, deduplication by key and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, row_number, struct


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join on ``keys``, treating nulls as equal."""
    right_key_aliases = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_key_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls lowest.

    Map-side partial aggregation means that a skewed key shuffles only one row per task.
    """
    latest_row = max_by(struct(*df.drop(*keys).columns), struct(*version_cols))
    return (
        df.groupBy(*keys)
        .agg(latest_row.alias("_newest"))
        .select(*keys, "_newest.*")
        .select(*df.columns)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, with their 1-based rank in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark limits each key to
    ``n`` rows per task before the shuffle. For larger ``n``, number the rows with ``with_window_measures``.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall without a full sort, with their rank in a leading ``place`` column."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
