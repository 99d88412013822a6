"""Helpers for comparing a DataFrame against a DuckDB reference query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def query(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(statement).to_arrow_table()


def query_rows(data_dir: str, statement: str) -> list[tuple]:
    return _to_tuples(query(data_dir, statement))


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that the schema and rows match the DuckDB result, ignoring row order and floating-point rounding."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query(data_dir, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*table.to_pydict().values()))


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
