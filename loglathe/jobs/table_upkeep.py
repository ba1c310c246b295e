"""Maintenance jobs for versioned tables, identified by path."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, size
from pyspark.sql.types import StructType

from loglathe.plans.layout import cluster_for_write
from loglathe.tables import changes
from loglathe.tables.batches import BatchTable
from loglathe.tables.compaction import TARGET_FILE_BYTES, compact_files
from loglathe.tables.declared import (
    ChangeRefused,
    add_check_constraint,
    add_foreign_key,
    flag_violations,
    get_violating_rows,
)
from loglathe.tables.versioned import VersionedTable


def insert_rows(
    table: VersionedTable, df: DataFrame, quarantine: str | None = None
) -> None:
    """Append rows to an existing table. Constraint violations go to ``quarantine`` if set, or else fail the whole insert."""
    base_version = table.editable()
    df = table.read(base_version).limit(0).unionByName(df, allowMissingColumns=True)
    if quarantine:
        BatchTable(table.spark, quarantine).append(
            get_violating_rows(df, base_version), f"version-{base_version.number + 1}"
        )
        df = (
            flag_violations(df, base_version).filter(size("broken") == 0).drop("broken")
        )
    elif base_version.notes.keys() & {"checks", "references"} and (
        violation_count := get_violating_rows(df, base_version).count()
    ):
        raise ChangeRefused(df.count(), violation_count)
    table.append(df)


def load_table(
    spark: SparkSession,
    source: str,
    table: str,
    partition_by: str | None = None,
    quarantine: str | None = None,
) -> None:
    """Append Parquet data to a versioned table, creating it with the given partitioning if it does not exist.

    Rows that violate a constraint go to ``quarantine``. If it is not set, any violation fails the whole load.
    """
    target_table = VersionedTable(spark, table)
    source_df = spark.read.parquet(source)
    if target_table.current().number:
        insert_rows(target_table, source_df, quarantine)
    elif partition_by:
        partition_columns = partition_by.split(",")
        target_table.overwrite(
            cluster_for_write(source_df, partition_columns), partition_columns
        )
    else:
        target_table.overwrite(source_df)


def update_rows(spark: SparkSession, table: str, where: str, assignments: str) -> int:
    """Update the rows of a versioned table that match a SQL condition, and return the number updated.

    ``assignments`` is a JSON object mapping column names to SQL expressions.
    """
    update_exprs = {
        name: expr(sql_expr) for name, sql_expr in json.loads(assignments).items()
    }
    return changes.update_where(VersionedTable(spark, table), expr(where), update_exprs)


def alter_table(
    spark: SparkSession,
    table: str,
    add: str = "",
    rename: str = "{}",
    drop: str = "",
    retype: str = "",
) -> None:
    """Alter the schema of a versioned table.

    ``add`` and ``retype`` are DDL strings like 'a int, b string', ``drop`` is a list like 'a,b', and ``rename`` is a JSON object.
    """

    def parse_column_types(ddl: str) -> dict[str, str]:
        return (
            {
                field.name: field.dataType.simpleString()
                for field in StructType.fromDDL(ddl)
            }
            if ddl
            else {}
        )

    drop_columns = drop.split(",") if drop else []
    changes.alter_table(
        VersionedTable(spark, table),
        parse_column_types(add),
        json.loads(rename),
        drop_columns,
        parse_column_types(retype),
    )


def add_check(spark: SparkSession, table: str, condition: str) -> None:
    """Add a CHECK constraint: no load, update or schema change may make the SQL condition false for any row."""
    add_check_constraint(VersionedTable(spark, table), condition)


def add_reference(
    spark: SparkSession, table: str, column: str, parent: str, parent_column: str
) -> None:
    """Add a foreign key from a column to a parent table. It is enforced on subsequent changes to either table."""
    add_foreign_key(
        VersionedTable(spark, table),
        column,
        VersionedTable(spark, parent),
        parent_column,
    )


def check_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the rows of a table that violate its constraints, which can happen after a restore."""
    target_table = VersionedTable(spark, table)
    return get_violating_rows(target_table.read(), target_table.current())


def delete_rows(spark: SparkSession, table: str, where: str) -> int:
    """Delete the rows of a versioned table that match a SQL condition, and return the number deleted."""
    return changes.delete_where(VersionedTable(spark, table), expr(where))


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact the small files of a versioned table, and return the number of partitions rewritten."""
    return compact_files(VersionedTable(spark, table), target_bytes)


def snapshot_table(spark: SparkSession, table: str, label: str) -> None:
    """Save the current version of a table as a labelled snapshot that can be read or restored later."""
    VersionedTable(spark, table).save_snapshot(label)


def restore_table(spark: SparkSession, table: str, label: str) -> None:
    """Restore a table to a labelled snapshot."""
    VersionedTable(spark, table).restore(label)


def list_expired(spark: SparkSession, table: str, keep_versions: int = 10) -> str:
    """List the table directories that no snapshot or recent version references, one per line. Deletes nothing."""
    return "\n".join(VersionedTable(spark, table).expired_folders(keep_versions))
