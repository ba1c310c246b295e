"""Validation of constraints that Parquet tables cannot enforce."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from loglathe.operators.joins import lookup

Constraint = Callable[[DataFrame, str], DataFrame]
"""Adds a boolean column with the given name that is true for rows that violate the constraint."""


def check(condition: Column) -> Constraint:
    """Build a CHECK constraint. As in SQL, a row violates it only if the condition is false, not if it is null."""
    return lambda df, flag_col: df.withColumn(flag_col, ~condition)


def not_null(column: str) -> Constraint:
    return check(col(column).isNotNull())


def foreign_key(column: str, parent_df: DataFrame, parent_column: str) -> Constraint:
    """Build a foreign key constraint: every non-null value must exist in the parent table."""

    def flag_orphans(df: DataFrame, flag_col: str) -> DataFrame:
        parent_keys_df = parent_df.select(
            col(parent_column).alias(column), lit(True).alias("_known")
        ).distinct()
        is_orphan = col(column).isNotNull() & col("_known").isNull()
        return (
            lookup(df, parent_keys_df, [column])
            .withColumn(flag_col, is_orphan)
            .drop("_known")
        )

    return flag_orphans


def find_violations(
    df: DataFrame, primary_key: Sequence[str], **constraints: Constraint
) -> DataFrame:
    """Return one row per violated constraint and key, with the number of violating rows in ``row_count``.

    Duplicate keys are reported as 'primary_key' violations. All constraints share one scan and one shuffle.
    """
    for name, constraint in constraints.items():
        df = constraint(df, f"_breaks_{name}")
    duplicate_count = when(count("*") > 1, count("*")).alias("primary_key")
    violation_counts = (count_if(f"_breaks_{name}").alias(name) for name in constraints)
    per_key_df = df.groupBy(*primary_key).agg(duplicate_count, *violation_counts)
    report_df = per_key_df.unpivot(
        list(primary_key), None, "constraint_name", "row_count"
    )
    return report_df.filter(col("row_count") > 0).select(
        "constraint_name", *primary_key, "row_count"
    )
