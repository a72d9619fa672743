"""Test helpers for building small DataFrames and input directories and collecting results."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotledger.operators.shape import create_local_df
from spotledger.plans.report import Metrics, RunReport
from spotledger.sources.inputs import SOURCES

FETCHED_AT = datetime(2025, 4, 1, 8)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``id BIGINT, name STRING``."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def make_records(column_names: str, *rows: tuple) -> list[dict]:
    """Build source records from space-separated column names and one tuple per row."""
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def collect_sorted_tuples(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as sorted tuples with nulls first."""
    selected_df = df.selectExpr(*exprs) if exprs else df
    return sort_nulls_first(map(tuple, selected_df.collect()))


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def figures(report: RunReport, subject: str) -> list[Metrics]:
    """Return the metrics of all report entries for the given subject."""
    return [entry.figures for entry in report.entries if entry.subject == subject]


def make_raw_lines(endpoint: str, *records: dict | str) -> list[dict]:
    """Build raw API line rows, serializing dicts to JSON and leaving strings unchanged."""
    lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return [{"endpoint": endpoint, "line": line} for line in lines]


def write_source(path: Path, source: str, rows: Iterable[dict]) -> None:
    """Write source rows to Parquet.

    The first column defaults to the 1-based row number and ingestion timestamps default to
    ``FETCHED_AT``. Other missing values are null.
    """
    schema = SOURCES[source]
    rows_with_defaults = [
        {
            schema.names[0]: row_number,
            "fetched_at": FETCHED_AT,
            "pulled_at": FETCHED_AT,
            **row,
        }
        for row_number, row in enumerate(rows, 1)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(schema)), path
    )


def write_inputs(input_dir: Path, rows_by_source: Mapping[str, Iterable[dict]]) -> str:
    """Write one Parquet file per source and return the directory path."""
    assert set(rows_by_source) <= set(SOURCES)
    for source in SOURCES:
        write_source(
            input_dir / f"{source}.parquet", source, rows_by_source.get(source, [])
        )
    return str(input_dir)
