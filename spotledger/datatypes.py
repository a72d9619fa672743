"""Shared column types and helpers for declaring schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
BOOLEAN = BooleanType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def fields(data_type: DataType, names: str) -> list[StructField]:
    """Create nullable fields of one type from space-separated names."""
    return [StructField(name, data_type) for name in names.split()]


def struct(*groups: list[StructField] | StructType) -> StructType:
    """Build a schema by concatenating groups of fields."""
    return StructType([field for group in groups for field in group])


def array_of(element_type: DataType) -> ArrayType:
    """Return an array type with nullable elements."""
    return ArrayType(element_type)


def to_ddl(schema: StructType) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
