"""UPDATE, DELETE and ALTER for versioned tables. Spark does not support most of these on plain Parquet.

A change that would violate a declared constraint raises ``ChangeRefused`` and leaves the table unchanged.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from loglathe.operators.joins import lookup
from loglathe.tables.declared import validate_and_publish
from loglathe.tables.versioned import TableVersion, VersionedTable, as_part

Transform = Callable[[DataFrame], DataFrame]


def split_files_by_match(
    table: VersionedTable, base: TableVersion, filter_fn: Transform
) -> tuple[TableVersion, list[str], int]:
    """Return ``base`` restricted to files with matching rows, the remaining parts, and the matched row count."""
    match_counts_df = (
        filter_fn(table.read_with_origin(base)).groupBy("origin.file").count()
    )
    matches = match_counts_df.withColumn("part", base.part_holding("file")).collect()
    matched_files = {as_part(match.file) for match in matches}
    affected_parts = set(base.parts) & (
        matched_files | {match.part for match in matches}
    )
    unmatched_files = (
        set(map(as_part, table.read(base.with_parts(affected_parts)).inputFiles()))
        - matched_files
    )
    unchanged_parts = [
        part for part in base.parts if part not in affected_parts
    ] + sorted(unmatched_files)
    return (
        base.with_parts(matched_files),
        unchanged_parts,
        sum(match["count"] for match in matches),
    )


def _rewrite_matching(
    table: VersionedTable, filter_fn: Transform, rewrite_fn: Transform
) -> int:
    """Apply ``rewrite_fn`` only to files that contain matching rows, and return the matched row count."""
    base = table.editable()
    affected_version, unchanged_parts, matched_rows = split_files_by_match(
        table, base, filter_fn
    )
    if matched_rows:
        validate_and_publish(
            table,
            table.stage(base, rewrite_fn(table.read(affected_version))),
            unchanged_parts,
            matched_rows,
        )
    return matched_rows


def update_where(
    table: VersionedTable, condition: Column, assignments: Mapping[str, Column]
) -> int:
    """Update the rows matching ``condition`` and return the number of rows updated.

    All assignments are evaluated against the original row and cast to the column's existing type.
    """

    def apply_assignments(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                    col(name)
                )
                for name, value in assignments.items()
            }
        )

    return _rewrite_matching(table, lambda df: df.filter(condition), apply_assignments)


def delete_where(table: VersionedTable, condition: Column) -> int:
    """Delete the rows where ``condition`` is true (not false or null) and return the number of rows deleted."""
    return _rewrite_matching(
        table,
        lambda df: df.filter(condition),
        lambda df: df.filter(~condition.eqNullSafe(True)),
    )


def delete_matching(
    table: VersionedTable, source_df: DataFrame, keys: Sequence[str]
) -> int:
    """Delete the rows whose ``keys`` appear in ``source_df`` and return the number of rows deleted."""
    keys_df = source_df.select(*keys).distinct()

    def make_join_filter(how: str) -> Transform:
        return lambda df: lookup(df, keys_df, keys, how).select(*df.columns)

    return _rewrite_matching(
        table, make_join_filter("left_semi"), make_join_filter("left_anti")
    )


def alter_table(
    table: VersionedTable,
    add: Mapping[str, str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Collection[str] = (),
    retype: Mapping[str, str] | None = None,
) -> None:
    """Rewrite a table with a new schema. Arguments refer to existing columns by their original names.

    ``add`` and ``retype`` map column names to SQL types. A value that cannot be cast to its new type
    aborts the change, whether or not ANSI mode is enabled.
    """
    add, rename, retype = add or {}, rename or {}, retype or {}
    base = table.editable()
    df = table.read(base)
    if unknown_cols := {*rename, *drop, *retype} - set(df.columns):
        raise ValueError(f"the table has no columns {sorted(unknown_cols)}")

    def cast_column(name: str) -> Column:
        if name not in retype:
            return col(name)
        cast_error = raise_error(f"a value of {name} does not fit {retype[name]}")
        return when(
            col(name).isNotNull(),
            coalesce(col(name).try_cast(retype[name]), cast_error),
        )

    retained_cols = [
        cast_column(name).alias(rename.get(name, name))
        for name in df.columns
        if name not in drop
    ]
    added_cols = [
        lit(None).cast(data_type).alias(name) for name, data_type in add.items()
    ]
    partition_by = [
        rename.get(name, name) for name in base.partition_by if name not in drop
    ]
    validate_and_publish(
        table, table.stage(base, df.select(*retained_cols, *added_cols), partition_by)
    )
