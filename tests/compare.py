"""Compare Spark results with expected rows or with SQL run by DuckDB."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for every Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change which rows are compared."""
    exact_values = [
        (index, repr(value))
        for index, value in enumerate(row)
        if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def _to_python_rows(table: pa.Table) -> list[tuple]:
    """Convert to tuples, casting temporal columns to strings because Python only supports years 1 to 9999."""
    columns = [
        column.cast(pa.string()) if pa.types.is_temporal(column.type) else column
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that column names, types and rows match a DuckDB query over ``data_dir``. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types, strict=True))
        assert (
            result.dtypes == expected_dtypes
        ), f"got {result.dtypes}, wanted {expected_dtypes}"
        expected_rows = _to_python_rows(expected.to_arrow_table())
    assert_rows_equal(_to_python_rows(result.toArrow()), expected_rows)
    return len(expected_rows)
