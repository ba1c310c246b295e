"""Apply user-defined Python functions to a DataFrame in Arrow batches."""

import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    inline,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from loglathe.functions import ColumnLike

BATCH_ROWS = 10_000
MAX_OPEN_KEYS = 100_000
BRANCHES = 256


def map_values(
    column: ColumnLike,
    func_factory: Callable[[], Callable[[Any], Any]],
    result_type: str,
) -> Column:
    """Apply a function to every value of a column, including nulls.

    ``func_factory`` runs once per partition and returns the function, so expensive initialization,
    such as compiling patterns or loading a model, is shared by all rows in the partition.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for values in batches:
            yield pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return arrow_udf(process_partition, result_type)(column)


def generate_rows(
    df: DataFrame,
    column: ColumnLike,
    func: Callable[[Any], Iterable[tuple]],
    row_schema: str,
) -> DataFrame:
    """Explode each value into the zero or more rows that ``func`` yields, appending their fields as columns."""
    rows = map_values(
        column, lambda: lambda value: list(func(value)), f"array<struct<{row_schema}>>"
    )
    return df.select("*", inline(rows))


def map_partitions(
    df: DataFrame, func: Callable[[int, Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Call ``func`` with each partition's ID and rows, and return the rows it yields."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(
            TaskContext.get().partitionId(),
            (row for batch in batches for row in batch.to_pylist()),
        )
        for rows in batched(results, BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)
        # Drain the input so upstream metrics are complete even if the function stops early.
        deque(batches, maxlen=0)

    return df.mapInArrow(process_partition, schema)


def foreach_partition(df: DataFrame, visitor: Callable[[Iterator[dict]], None]) -> None:
    """Call ``visitor`` on the executors with the rows of each partition, for its side effects.

    A retried task processes its partition again, so ``visitor`` should be idempotent.
    """

    def visit_partition(_: int, rows: Iterator[dict]) -> list[dict]:
        visitor(rows)
        return []

    map_partitions(df, visit_partition, "nothing boolean").write.format("noop").mode(
        "append"
    ).save()


def make_partition_visitor(
    row_callback: Callable[[dict], None],
) -> Callable[[Iterator[dict]], None]:
    """Wrap a per-row callback in a function that calls it for every row of a partition."""

    def visit_partition(rows: Iterator[dict]) -> None:
        for row in rows:
            row_callback(row)

    return visit_partition


@dataclass(frozen=True)
class Combiner:
    """A user-defined aggregation with a mergeable accumulator. ``merge`` must be associative and commutative."""

    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    result_schema: str


def _combine_within_partitions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    combiner: Combiner,
    with_overall: bool,
) -> DataFrame:
    """Pre-aggregate each partition into pickled per-key accumulators before the shuffle (map-side combine)."""
    schema = (
        df.select(*keys)
        .schema.toNullable()
        .add("_overall", "boolean")
        .add("_summary", "binary")
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(accumulators: dict) -> pa.RecordBatch:
        rows = [
            (*key, False, cloudpickle.dumps(acc)) for key, acc in accumulators.items()
        ]
        if with_overall:
            overall_acc = reduce(
                combiner.merge, accumulators.values(), combiner.start()
            )
            rows.append((*[None] * len(keys), True, cloudpickle.dumps(overall_acc)))
        return pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], arrow_schema
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        accumulators = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                key, value = row[:-1], row[-1]
                acc = accumulators[key] if key in accumulators else combiner.start()
                accumulators[key] = acc if value is None else combiner.add(acc, value)
            if len(accumulators) >= MAX_OPEN_KEYS:
                yield to_record_batch(accumulators)
                accumulators = {}
        yield to_record_batch(accumulators)

    return df.select(*keys, value_col).mapInArrow(aggregate_partition, schema)


def combine_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    combiner: Combiner,
    with_overall: bool = False,
) -> DataFrame:
    """Aggregate non-null values by key with a ``Combiner``, or globally if ``keys`` is empty.

    ``with_overall`` adds a grand total row with null keys, computed in the same pass. Only partial
    aggregates are shuffled, and they are merged by tree aggregation, so a hot key that occurs in
    every partition does not overload a single task.
    """

    def merge_partials(partials: list[bytes]) -> Any:
        return reduce(combiner.merge, map(pickle.loads, partials), combiner.start())

    def merge_groups(
        partial_df: DataFrame, by: list[str], convert: Callable[[Any], Any], dtype: str
    ) -> DataFrame:
        collected_df = partial_df.groupBy(*by).agg(
            collect_list("_summary").alias("_summary")
        )
        merged_col = map_values(
            "_summary",
            lambda: lambda partials: convert(merge_partials(partials)),
            dtype,
        )
        return collected_df.withColumn("_summary", merged_col)

    partial_df = _combine_within_partitions(df, keys, value_col, combiner, with_overall)
    if with_overall:
        # An input with no files runs no tasks, but must still produce a grand total row.
        placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
            lit(True).alias("_overall")
        )
        partial_df = partial_df.unionByName(placeholder_df, allowMissingColumns=True)
    partial_df = partial_df.withColumn("_branch", spark_partition_id() % BRANCHES)
    branch_df = merge_groups(
        partial_df, [*keys, "_overall", "_branch"], cloudpickle.dumps, "binary"
    )
    result_df = merge_groups(
        branch_df,
        [*keys, "_overall"],
        combiner.finish,
        f"struct<{combiner.result_schema}>",
    )
    return result_df.select(*keys, "_summary.*")
