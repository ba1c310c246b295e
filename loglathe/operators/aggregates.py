"""Exact aggregations over skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
)

from loglathe.functions import ColumnLike
from loglathe.functions.numbers import row_salt
from loglathe.operators.keys import null_safe_join
from loglathe.operators.skew import find_skewed_keys


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate defined by a partial aggregation and a function that merges the partial results."""

    partial: Column
    merge: Callable[[Column], Column]


def count_of(value: ColumnLike = "*") -> MergeableAggregate:
    return MergeableAggregate(count(value), F.sum)


def sum_of(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(F.sum(value), F.sum)


def min_of(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(F.min(value), F.min)


def max_of(value: ColumnLike) -> MergeableAggregate:
    return MergeableAggregate(F.max(value), F.max)


def mean_of(value: ColumnLike) -> MergeableAggregate:
    """Compute the mean from partial sums and counts, since averaging partial means would be incorrect."""
    partial = struct(F.sum(value).alias("sum"), count(value).alias("count"))
    return MergeableAggregate(
        partial,
        lambda part: try_divide(
            F.sum(part["sum"]).cast("double"), F.sum(part["count"])
        ),
    )


def _aggregate_two_phase(
    df: DataFrame,
    keys: Sequence[str],
    part: Sequence[str],
    aggregates: dict[str, MergeableAggregate],
    *extra_exprs: Column
) -> DataFrame:
    partial_exprs = (
        aggregate.partial.alias(name) for name, aggregate in aggregates.items()
    )
    merge_exprs = (
        aggregate.merge(col(name)).alias(name) for name, aggregate in aggregates.items()
    )
    return (
        df.groupBy(*keys, *part)
        .agg(*partial_exprs)
        .groupBy(*keys)
        .agg(*merge_exprs, *extra_exprs)
    )


def salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    salts: int = 16,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Aggregate each key across ``salts`` salt buckets, then merge the partial results."""
    return _aggregate_two_phase(
        df.withColumn("_salt", row_salt(df, salts)), keys, ["_salt"], aggregates
    )


def isolated_aggregate(
    df: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Like ``salted_aggregate``, but salt only skewed keys, with a bucket count proportional to each key's size."""
    skewed_keys_df = broadcast(
        find_skewed_keys(df, keys).withColumnRenamed("salts", "_salts")
    )
    salt = coalesce(row_salt(df, col("_salts")), lit(0))
    salted_df = null_safe_join(df, skewed_keys_df, keys, "left").withColumn(
        "_salt", salt
    )
    return _aggregate_two_phase(salted_df, keys, ["_salt"], aggregates)


def aggregate_with_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    distinct_count_col: str,
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Compute mergeable aggregates together with the exact distinct count of non-null ``value_col`` values.

    The value acts as the salt: it spreads a skewed key while keeping equal values in the same group.
    """
    return _aggregate_two_phase(
        df, keys, [value_col], aggregates, count(value_col).alias(distinct_count_col)
    )


def lower_median(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression for the exact lower median of a histogram with one row per distinct value.

    Null values are ignored. Each group's histogram is collected into a single array, so this suits
    low-cardinality measures such as lengths.
    """
    histogram_bin = when(col(value_col).isNotNull(), struct(value_col, weight_col))
    sorted_bins = sort_array(collect_list(histogram_bin))
    median_rank = shiftright(F.sum(histogram_bin[weight_col]) + 1, 1)

    def consume_bin(acc: Column, next_bin: Column) -> Column:
        next_acc = struct(
            (acc["left"] - next_bin[weight_col]).alias("left"),
            next_bin[value_col].alias("value"),
        )
        return when(acc["left"] > 0, next_acc).otherwise(acc)

    initial_acc = struct(median_rank.alias("left"), F.min(value_col).alias("value"))
    return F.aggregate(sorted_bins, initial_acc, consume_bin)["value"]
