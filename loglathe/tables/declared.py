"""Constraints stored in versioned table metadata and enforced on subsequent changes."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col, expr, size, when

from loglathe.tables.constraints import check, foreign_key
from loglathe.tables.versioned import TableVersion, VersionedTable


class ChangeRefused(ValueError):
    """A change to ``matched_rows`` was not published, because it would leave ``offending_rows``."""

    def __init__(self, matched_rows: int, offending_rows: int):
        super().__init__(
            f"nothing was changed: {offending_rows} rows would break a constraint"
        )
        self.matched_rows = matched_rows
        self.offending_rows = offending_rows


def flag_violations(
    df: DataFrame,
    version: TableVersion,
    table_overrides: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Add a ``broken`` column listing the constraints declared in ``version`` that each row violates.

    ``table_overrides`` maps the path of a referenced table to a DataFrame to use instead of its current data.
    """
    constraints = {
        condition: check(expr(condition))
        for condition in version.notes.get("checks", [])
    }
    for column, path, parent_column in version.notes.get("references", []):
        parent_df = (table_overrides or {}).get(path) or VersionedTable(
            df.sparkSession, path
        ).read()
        constraints[f"{column} references {path}"] = foreign_key(
            column, parent_df, parent_column
        )
    flagged_df = df.withColumn("broken", array().cast("array<string>"))
    for name, constraint in constraints.items():
        violations = when(col("_breaks"), array_append("broken", name)).otherwise(
            col("broken")
        )
        flagged_df = constraint(flagged_df, "_breaks").withColumn("broken", violations)
    return flagged_df.select(*df.columns, "broken")


def get_violating_rows(
    df: DataFrame,
    version: TableVersion,
    table_overrides: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the rows from ``flag_violations`` that violate at least one constraint."""
    return flag_violations(df, version, table_overrides).filter(size("broken") > 0)


def validate_and_publish(
    table: VersionedTable,
    staged: TableVersion,
    retained_parts: Collection[str] = (),
    matched_rows: int = 0,
) -> None:
    """Publish a staged version unless its new rows, or any referencing table, would violate a constraint."""
    violation_count = 0
    if staged.notes.keys() & {"checks", "references", "referenced_by"}:
        table_overrides = {
            table.path: table.read(staged.with_parts([*retained_parts, *staged.parts]))
        }
        affected_tables = {table.path: (table.read(staged), staged)}
        for path in staged.notes.get("referenced_by", []):
            child = VersionedTable(table.spark, path)
            affected_tables[path] = (
                (table_overrides[path], staged)
                if path == table.path
                else (child.read(), child.current())
            )
        violation_count = sum(
            get_violating_rows(df, version, table_overrides).count()
            for df, version in affected_tables.values()
        )
    if violation_count:
        raise ChangeRefused(matched_rows, violation_count)
    table.publish(staged, retained_parts)


def _next_version_with_note(
    table: VersionedTable, note_key: str, entry: object
) -> TableVersion:
    base = table.current()
    if not base.number:
        raise FileNotFoundError(f"there is no table at {table.path}")
    entries = [
        *(existing for existing in base.notes.get(note_key, []) if existing != entry),
        entry,
    ]
    return replace(
        base, number=base.number + 1, notes={**base.notes, note_key: entries}
    )


def add_check_constraint(table: VersionedTable, condition: str) -> None:
    """Add a CHECK constraint from a SQL condition. Fails if the condition is false for any existing row."""
    validate_and_publish(table, _next_version_with_note(table, "checks", condition))


def add_foreign_key(
    table: VersionedTable, column: str, parent: VersionedTable, parent_column: str
) -> None:
    """Require every non-null value of ``column`` to exist in the parent table. Fails if any existing value does not."""
    parent.publish(_next_version_with_note(parent, "referenced_by", table.path))
    validate_and_publish(
        table,
        _next_version_with_note(
            table, "references", [column, parent.path, parent_column]
        ),
    )
