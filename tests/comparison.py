"""Helpers for running reference SQL in DuckDB and comparing results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from spotledger.sources.inputs import SOURCES


def run_reference_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB against the source tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for source in SOURCES:
            path = Path(data_dir, f"{source}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {source} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and tiny float differences."""
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    actual_rows = _to_sorted_rows(actual)
    expected_rows = _to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-7)
    return value == other
