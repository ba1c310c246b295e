"""Skew-resistant window calculations that do not require all rows of a key in one task.

A plain window sorts all rows of a key in one task. Here rows are range-partitioned by (key, order),
so a skewed key spans many ranges. Each range is sorted independently, and the state it needs from
the key's other ranges, such as their row count, is passed in as one small carry value.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from loglathe.functions import ColumnLike, as_column
from loglathe.functions.numbers import uniform
from loglathe.operators.keys import null_safe_join
from loglathe.plans.settings import get_parallelism

RANGES_PER_TASK = 4
# Range boundaries are embedded in the query plan, so this session setting caps their number.
MAX_RANGES_SETTING = "spark.loglathe.maxRanges"
DEFAULT_MAX_RANGES = "16384"
SAMPLES_PER_RANGE = 16
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class RangePartitioner:
    """Partition rows, ordered by ``columns``, into ranges of similar size.

    Boundaries are sampled once and embedded in the plan as literals, so a row's range is a pure
    function of the row. They affect only load balancing, never the result.
    """

    def __init__(self, sample_of: DataFrame, columns: Sequence[str]):
        self._row = struct(*columns)
        self._type = lit(ArrayType(sample_of.select(*columns).schema).json())
        spark = sample_of.sparkSession
        num_ranges = min(
            RANGES_PER_TASK * get_parallelism(spark),
            int(spark.conf.get(MAX_RANGES_SETTING, DEFAULT_MAX_RANGES)),
        )
        fraction = num_ranges * SAMPLES_PER_RANGE / max(sample_of.count(), 1)
        sample_df = sample_of.filter(uniform(0, *columns) < fraction)
        boundaries = F.filter(
            sort_array(collect_set(self._row)), lambda _, i: i % SAMPLES_PER_RANGE == 1
        )
        self._cuts: list[str] = sample_df.agg(
            transform(
                boundaries,
                lambda boundary: to_json(boundary, MICROSECOND_TIMESTAMP_OPTIONS),
            )
        ).first()[0]

    def cut_points(self) -> Column:
        """Return all range boundaries as an array of structs."""
        return self._literal(self._cuts)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_range``, the number of boundaries less than or equal to the row.

        This is a binary search with one projection per level, each holding only the boundaries it
        may compare against. Unlike iterating over an array, it stays within whole-stage codegen.
        """
        range_id = lit(0)
        for level in reversed(range(max(len(self._cuts).bit_length(), 1))):
            midpoints = self._literal(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            in_upper_half = (get(midpoints, range_id) <= self._row).eqNullSafe(True)
            df = df.withColumn("_range", range_id * 2 + in_upper_half.cast("int"))
            range_id = col("_range")
        return df

    def _literal(self, boundaries: list[str]) -> Column:
        return from_json(
            lit(f"[{','.join(boundaries)}]"), self._type, MICROSECOND_TIMESTAMP_OPTIONS
        )


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation split into three phases so that it can be evaluated per range."""

    summarize: Callable[[Column], Column]
    """Aggregate one range of a key, given the struct of its ordering columns."""
    carry: Callable[[Column, WindowSpec], Column]
    """Combine the summaries of a key's ranges into a carry value for each range."""
    finish: Callable[[Column, WindowSpec], Column]
    """Compute a row's result from the nullable carry value and the window over its own range."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnLike) -> WindowMeasure:
    """Compute the cumulative sum up to and including the current row, treating nulls as 0."""
    value = coalesce(value, lit(0))
    return WindowMeasure(
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: coalesce(carry, lit(0))
        + F.sum(value).over(_cumulative_frame(window)),
    )


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within each key as a 64-bit integer."""
    return running_sum(lit(1))


def total(value: ColumnLike) -> WindowMeasure:
    """Compute the sum over all rows of each key, treating nulls as 0."""
    value = coalesce(value, lit(0))
    return WindowMeasure(
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        lambda carry, window: coalesce(
            carry, F.sum(value).over(_unbounded_frame(window))
        ),
    )


def running_max(value: ColumnLike) -> WindowMeasure:
    """Compute the maximum non-null value up to and including the current row."""
    return WindowMeasure(
        lambda _: F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        lambda carry, window: greatest(
            carry, F.max(value).over(_cumulative_frame(window))
        ),
    )


def previous_value(value: ColumnLike) -> WindowMeasure:
    """Compute the previous row's value within each key, like ``lag``; null for the first row."""
    return WindowMeasure(
        lambda sort_key: max_by(value, sort_key),
        lambda summary, window: lag(summary).over(window),
        lambda carry, window: when(F.row_number().over(window) == 1, carry).otherwise(
            lag(value).over(window)
        ),
    )


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sample_of: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed within each key in ascending ``order_by`` order.

    With no keys, the ordering is global. ``order_by`` must be unique within a key; nulls sort
    first, and null is treated as a regular key. ``sample_of`` is an optional DataFrame that is cheaper
    to scan and has the same key and order distribution, such as the raw table behind ``df``.
    """
    partitioner = RangePartitioner(
        df if sample_of is None else sample_of, [*keys, *order_by]
    )
    carry_cols = [f"_carried_{name}" for name in measures]

    # Only keys that appear in a range boundary can span multiple ranges. This limits both broadcasts
    # below to twice the number of boundaries, regardless of data size.
    multi_range_df = df
    if keys:
        boundary_keys_df = (
            df.sparkSession.range(1, numPartitions=1)
            .select(inline(partitioner.cut_points()))
            .select(*keys)
        )
        multi_range_df = null_safe_join(
            df, broadcast(boundary_keys_df), keys, "left_semi"
        )
    cross_range_window = Window.partitionBy(*keys or [col("_range").isNull()]).orderBy(
        "_range"
    )
    carry_df = (
        partitioner.assign(multi_range_df)
        .groupBy(*keys, "_range")
        .agg(
            *(
                measure.carry(
                    measure.summarize(struct(*order_by)), cross_range_window
                ).alias(name)
                for name, measure in zip(carry_cols, measures.values())
            )
        )
    )

    within_range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)
    result_exprs = {
        name: measure.finish(col(carry_col), within_range_window)
        for carry_col, (name, measure) in zip(carry_cols, measures.items())
    }
    joined_df = null_safe_join(
        partitioner.assign(df), broadcast(carry_df), [*keys, "_range"], "left"
    )
    return joined_df.withColumns(result_exprs).drop("_range", *carry_cols)


def asof_join(
    df: DataFrame,
    bounds_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bound_col: str,
    inclusive: bool = False,
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """As-of join each row to the ``bounds_df`` row with the greatest ``bound_col`` below its ``value_col``.

    With ``inclusive``, a bound equal to the value also matches. Unmatched rows get nulls.
    Both sides are merged in one ordered pass, which avoids a cross join within each key.
    Rows with the same key and value go to one task, so deduplicate highly repeated values first.
    """
    attribute_cols = [
        name for name in bounds_df.columns if name not in (*keys, bound_col)
    ]
    bound_rows_df = bounds_df.filter(col(bound_col).isNotNull()).select(
        *keys,
        col(bound_col).alias("_at"),
        lit(not inclusive).alias("_after"),
        struct(bound_col, *attribute_cols).alias("_bound"),
    )

    def union_with_bounds(input_df: DataFrame) -> DataFrame:
        probe_df = input_df.select(
            "*", col(value_col).alias("_at"), lit(inclusive).alias("_after")
        )
        return probe_df.unionByName(bound_rows_df, allowMissingColumns=True)

    sample_df = None if sample_of is None else union_with_bounds(sample_of)
    filled_df = with_window_measures(
        union_with_bounds(df),
        keys,
        ["_at", "_after"],
        sample_of=sample_df,
        _floor=running_max("_bound"),
    )
    return filled_df.filter(col("_bound").isNull()).select(*df.columns, "_floor.*")


def collect_ordered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: ColumnLike,
    sample_of: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key with an ordered ``values`` array, including nulls and duplicates.

    A skewed key is collected and sorted in chunks across many tasks, and the sorted chunks are then
    concatenated. The final array must still fit in a single row.
    """
    partitioner = RangePartitioner(
        df if sample_of is None else sample_of, [*keys, *order_by]
    )
    sorted_chunk = sort_array(
        collect_list(struct(*order_by, as_column(value).alias("_value")))
    )["_value"]
    chunks_df = (
        partitioner.assign(df)
        .groupBy(*keys, "_range")
        .agg(sorted_chunk.alias("_piece"))
    )
    ordered_values = flatten(
        sort_array(collect_list(struct("_range", "_piece")))["_piece"]
    )
    return chunks_df.groupBy(*keys).agg(ordered_values.alias("values"))


def cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group both sides by key, returning each side's rows in the sorted arrays ``left`` and ``right``.

    A key missing from one side yields an empty array, and null is treated as a regular key. No
    cross product of the two sides is formed.
    """

    def pack_rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*df.drop(*keys).columns).alias(name))

    union_df = pack_rows(left, "left").unionByName(
        pack_rows(right, "right"), allowMissingColumns=True
    )
    grouped_df = collect_ordered(
        union_df, keys, ["left", "right"], struct("left", "right")
    )
    return grouped_df.select(
        *keys,
        *(array_compact(f"values.{side}").alias(side) for side in ("left", "right")),
    )
