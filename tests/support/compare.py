"""Compare tables regardless of row order, and run the library's SQL statements in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from lapwise.plans import sql
from lapwise.schemas import INPUT_TABLES


def to_records(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def _sort_key(row: dict) -> tuple:
    row_values = [row[column] for column in sorted(row)]
    non_floats = [value for value in row_values if not isinstance(value, float)]
    return repr(non_floats), [value for value in row_values if isinstance(value, float)]


def assert_same_rows(actual, expected) -> None:
    actual = sorted(to_records(actual), key=_sort_key)
    expected = sorted(to_records(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert actual_row == expected_row or all(
            _is_close(actual_row[column], expected_row[column]) for column in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(
    query_name: str, data_dir: str, where: dict[str, str] | None = None
) -> pa.Table:
    """Run the named query in DuckDB over the tables in ``data_dir``, with optional per-table filters."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{files}' WHERE {(where or {}).get(table, 'true')}"
            )
        return pa.table(connection.sql(sql.build_query(query_name)))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values()) for row in to_records(df.select(*columns or df.columns))
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def pick(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}
