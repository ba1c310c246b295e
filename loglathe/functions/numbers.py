"""Deterministic pseudo-random numbers and integer ranges.

This module avoids ``rand``: a task retried after executor loss must send every row to the same
partition as the original attempt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from loglathe.functions import ColumnLike, as_column

DOUBLE_PRECISION_BITS = 53
UNHASHABLE_TYPES = ("map<", "variant")


def uniform(seed: int, *key_cols: ColumnLike) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the key columns."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - DOUBLE_PRECISION_BITS)
        / 2.0**DOUBLE_PRECISION_BITS
    )


def row_salt(df: DataFrame, num_salts: Column | int) -> Column:
    """Return a salt in [0, ``num_salts``) for each row of ``df``.

    The hash covers both the row and its partition ID, so even large numbers of identical rows are
    spread out. It reads every hashable column, so select only the required columns first.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if not any(type_name in dtype for type_name in UNHASHABLE_TYPES)
    ]
    return pmod(xxhash64(spark_partition_id(), *hashable_cols), lit(num_salts)).cast(
        "int"
    )


def inclusive_range(start: Column | int, stop: ColumnLike) -> Column:
    """Return the integers from ``start`` to ``stop`` inclusive, or an empty array if ``stop`` is lower or null."""
    start, stop = lit(start), as_column(stop)
    return when(stop >= start, sequence(start, stop)).otherwise(array())
