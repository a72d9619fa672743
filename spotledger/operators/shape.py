"""Conform DataFrames to a schema: select columns, cast types and flatten structs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    LongType,
    NullType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from spotledger.functions.expressions import quoted
from spotledger.functions.numbers import to_bigint, to_double, to_money
from spotledger.functions.text import empty_to_null
from spotledger.functions.times import utc_date, utc_time

# Parsers for raw strings, keyed by target column type.
_TEXT_PARSERS = {
    StringType: empty_to_null,
    LongType: to_bigint,
    DoubleType: to_double,
    DecimalType: to_money,
    TimestampNTZType: utc_time,
    DateType: utc_date,
}


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns, followed by the columns in ``keep``.

    Names are matched case-insensitively and take the schema's casing. Missing columns become typed
    nulls, and extra columns are dropped.
    """
    return _project(df, schema, keep, _cast)


def coerce_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform raw rows to a schema, parsing strings according to the target column type.

    Empty strings, unparseable strings and NaN become null. Ids are floored, or null on overflow.
    """
    return _project(df, schema, keep, _read)


def flatten_structs(
    df: DataFrame, separator: str = "_", keep_lists: bool = True
) -> DataFrame:
    """Recursively flatten structs into columns named after their lowercased field paths.

    Raises ``ValueError`` if two paths produce the same column name.
    """
    paths = [
        path
        for path, data_type in _iter_leaf_fields(df.schema)
        if keep_lists or not isinstance(data_type, ArrayType)
    ]
    names = [separator.join(path).lower() for path in paths]
    _require_unique_names(names)
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(name)}"
            for path, name in zip(paths, names)
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so expensive columns (default: all) are evaluated once per row.

    Spark inlines a column's expression into every filter on it, but never pushes a filter through
    the generator that emits the column.
    """
    barrier_columns = columns or df.columns
    other_columns = [name for name in df.columns if name not in barrier_columns]
    return df.selectExpr(
        *other_columns, f"inline(array(struct({', '.join(barrier_columns)})))"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _project(
    df: DataFrame,
    schema: StructType,
    keep: Sequence[str],
    convert: Callable[[str, DataType, DataType], str],
) -> DataFrame:
    _require_unique_names(name.lower() for name in df.columns)
    source_fields = {field.name.lower(): field for field in df.schema}
    columns = []
    for target in schema:
        source = source_fields.get(target.name.lower())
        if source is None:
            value = _cast("NULL", NullType(), target.dataType)
        else:
            value = convert(quoted(source.name), source.dataType, target.dataType)
        columns.append(f"{value} AS {quoted(target.name)}")
    return df.selectExpr(*columns, *keep)


def _cast(value: str, source: DataType, target: DataType) -> str:
    return value if source == target else f"CAST({value} AS {target.simpleString()})"


def _read(value: str, source: DataType, target: DataType) -> str:
    if isinstance(source, StringType) and type(target) in _TEXT_PARSERS:
        return _TEXT_PARSERS[type(target)](value)
    if isinstance(source, FractionalType) and isinstance(target, LongType):
        return to_bigint(f"CAST({value} AS STRING)")
    if isinstance(source, (FloatType, DoubleType)):
        value = f"IF(isnan({value}), NULL, {value})"
    return (
        value if source == target else f"try_cast({value} AS {target.simpleString()})"
    )


def _iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        path = (*parent_path, field.name)
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, path)
        else:
            yield path, field.dataType


def _require_unique_names(names: Iterable[str]) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Column names collide: {', '.join(duplicates)}")
