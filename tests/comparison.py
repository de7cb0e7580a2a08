"""Helpers for comparing Spark results with DuckDB results or with each other."""

import math
from datetime import UTC, datetime
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_in_duckdb(query: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.create_function(
            "crc32", lambda text: crc32(text.encode()), [str], int
        )
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(tuple(map(_to_utc, row)) for row in zip(*values))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, then by their rounded floats, with nulls first."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
        ]
        floats = [
            (True, float(f"{v:.9g}")) if isinstance(v, float) else (False, 0)
            for v in row
        ]
        return non_floats, floats

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} instead of {right}"


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
