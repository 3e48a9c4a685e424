"""Helpers for comparing Spark and DuckDB results over the same landing tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

TOLERANCE = 1e-9
FLOAT32_TOLERANCE = 2e-7


def connect_duckdb(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per landing table."""
    connection = duckdb.connect()
    for path in Path(landing_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{_type_name(dtype.value_type)}>"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])


def _sort_key(value: object) -> tuple:
    return (1, round(value, 6)) if isinstance(value, float) else (0, repr(value))


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=TOLERANCE)
    return actual == expected


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual_schema, expected_schema = (
        [(f.name, _type_name(f.type)) for f in t.schema] for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} != {expected_schema}"
    tolerances = [
        FLOAT32_TOLERANCE if dtype == "float" else TOLERANCE
        for _, dtype in actual_schema
    ]
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row, tolerances)
        ), f"{row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
