"""Parse JSON objects against a schema, matching keys case-insensitively.

Spark's JSON functions are case-sensitive, and normalizing a line token by token in SQL is many
times slower than parsing it. Tasks therefore pass lines to Python's JSON parser in Arrow batches.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Callable, Iterator, Mapping
from decimal import ROUND_DOWN, ROUND_FLOOR, ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of lines a worker materializes as Python objects at a time.
SLICE_LINES = 500

_NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_CENT = Decimal("0.01")

# When precision is reduced, these modes preserve any number's floor and nearest cent, respectively.
_FLOOR_CONTEXT = Context(prec=40, rounding=ROUND_FLOOR, traps=[])
_TRUNCATE_CONTEXT = Context(prec=40, rounding=ROUND_DOWN, traps=[])


def parse_case_insensitive(schema: StructType, aliases: Mapping[str, str]) -> Column:
    """Parse a classified line into a struct with lowercase field names, ignoring key case.

    ``aliases`` maps field names to alternative keys. At any depth, a missing, mistyped or
    out-of-range value becomes null without affecting other values. Numeric strings are accepted as
    numbers, and numbers are parsed by the rules of ``spotledger.functions.numbers``.
    """
    convert = _build_converter(schema, aliases)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Decode objects as tuples of key-value pairs, and floats as bytes to keep their exact digits.
        parse = json.JSONDecoder(object_pairs_hook=tuple, parse_float=str.encode).decode
        for batch in batches:
            for start in range(0, len(batch), SLICE_LINES):
                lines = batch.slice(start, SLICE_LINES).to_pylist()
                yield pa.array(
                    [line and convert(parse(line)) for line in lines], arrow_type
                )

    return decode_batches(expr("IF(record IS NULL, NULL, make_valid_utf8(line))"))


def _build_converter(
    data_type: DataType, aliases: Mapping[str, str]
) -> Callable[[object], object]:
    """Build a function that converts a parsed value to ``data_type``, or to None if invalid."""
    if isinstance(data_type, StructType):
        field_converters = [
            (field.name, _build_converter(field.dataType, aliases))
            for field in data_type
        ]
        field_aliases = [
            (name, aliases[name]) for name in data_type.names if name in aliases
        ]

        def convert_object(value: object) -> tuple | None:
            if type(value) is not tuple:
                return None
            values_by_key = {key.lower(): field_value for key, field_value in value}
            for name, alias in field_aliases:
                if values_by_key.get(alias) is not None:
                    values_by_key[name] = values_by_key[alias]
            return tuple(
                [convert(values_by_key.get(name)) for name, convert in field_converters]
            )

        return convert_object
    if isinstance(data_type, ArrayType):
        convert_element = _build_converter(data_type.elementType, aliases)
        return lambda value: (
            list(map(convert_element, value)) if type(value) is list else None
        )
    scalar_converters = {
        StringType: _convert_text,
        BooleanType: _convert_flag,
        LongType: _convert_id,
        DecimalType: _convert_money,
    }
    return scalar_converters[type(data_type)]


def _convert_text(value: object) -> bytes | None:
    """Encode a string as UTF-8. Lone surrogates, allowed in JSON but not in UTF-8, become ``?``."""
    return value.encode(errors="replace") if type(value) is str else None


def _convert_flag(value: object) -> bool | None:
    return value if type(value) is bool else None


def _convert_id(value: object) -> int | None:
    number = value if type(value) is int else _convert_number(value, _FLOOR_CONTEXT)
    return (
        math.floor(number)
        if number is not None and -(2**63) <= number < 2**63
        else None
    )


def _convert_money(value: object) -> Decimal | None:
    number = _convert_number(value, _TRUNCATE_CONTEXT)
    if number is None:
        return None
    rounded = number.quantize(_CENT, ROUND_HALF_UP, _TRUNCATE_CONTEXT)
    return rounded if rounded.is_finite() and rounded.adjusted() < 16 else None


def _convert_number(value: object, context: Context) -> Decimal | None:
    if type(value) is bytes:
        return context.create_decimal(value.decode())
    if type(value) is int or (type(value) is str and _NUMBER_PATTERN.fullmatch(value)):
        return context.create_decimal(value)
    return None
