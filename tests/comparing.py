"""Compare Spark results with DuckDB results or with expected rows computed in plain Python."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lotline.tables import SCHEMAS, table_path


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def records(data_dir: str, name: str) -> list[dict]:
    """Read a table from ``data_dir`` as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with timestamps as naive UTC."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    return _sort_rows(zip(*(column.to_pylist() for column in arrow.columns)))


def column(df: DataFrame, expression) -> list:
    """Collect the values of one expression in row order."""
    return [row[0] for row in df.select(expression).collect()]


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` prints it, without capturing stdout, which all threads share."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "simple"
    )


def assert_rows(
    actual: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared within ``tolerance``."""
    _assert_rows_close(to_sorted_rows(actual), _sort_rows(expected), tolerance)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the DuckDB query result."""
    actual_table = actual.toArrow()
    expected_table = query_duckdb(sql, data_dir)
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} differ from {_column_types(expected_table)}"
    _assert_rows_close(
        to_sorted_rows(actual_table), to_sorted_rows(expected_table), 1e-9
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_decimal(data_type):
            return f"decimal({data_type.precision},{data_type.scale})"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    normalized_rows = (
        tuple(
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    )
    return sorted(normalized_rows, key=sort_key)


def _assert_rows_close(
    actual: list[tuple], expected: list[tuple], tolerance: float
) -> None:
    def is_close(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=tolerance, abs_tol=tolerance
            )
        return actual_value == expected_value

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
