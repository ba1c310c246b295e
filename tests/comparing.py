"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as hashable tuples, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order but counting duplicates."""
    actual_counts = Counter(rows_of(actual))
    expected_counts = Counter(_normalize_value(list(row)) for row in expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        actual_counts == expected_counts
    ), f"{len(unexpected)} unexpected: {unexpected[:5]}; {len(missing)} missing: {missing[:5]}"


def _normalize_type(arrow_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def assert_matches_sql_result(actual_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's. Floats use a tolerance because summation order can differ."""
    actual, expected = actual_df.toArrow(), run_sql(query, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    assert_rows_equal(
        actual.drop_columns(float_columns),
        rows_of(expected.drop_columns(float_columns)),
    )
    sort_keys = [
        (name, "ascending")
        for name in [*actual.drop_columns(float_columns).column_names, *float_columns]
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in float_columns:
        assert (
            actual[name].is_null().to_pylist() == expected[name].is_null().to_pylist()
        )
        assert actual[name].drop_null().to_pylist() == pytest.approx(
            expected[name].drop_null().to_pylist(), rel=1e-9
        )
