"""Strict newline-delimited JSON parsing that flags malformed lines instead of failing.

Spark's JSON reader is too permissive for auditing: it accepts ``[]`` and ``{"id": 1} oops`` as
records, and coerces the number 7 to the string "7". Lines are therefore parsed once into VARIANT
values, which preserve the original types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotledger.functions.text import strip_whitespace
from spotledger.operators.shape import with_pushdown_barrier
from spotledger.session import with_settings

# Match a JSON string, a number, and everything up to and including the next unquoted number.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?\d[\d.eE+-]*+"
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})'


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the string column ``line``, adding ``record`` and ``line_status``.

    The status is ``record`` if the line is exactly one JSON object, ``blank`` if it is only
    whitespace, and ``malformed`` otherwise. ``record`` is the object as a VARIANT, or null.

    Duplicate keys resolve to the last value. This requires a session-level setting, so the result
    belongs to an isolated session: stage it before combining it with other DataFrames.
    """
    lines_df = with_settings(lines_df, {"spark.sql.variant.allowDuplicateKeys": "true"})

    # The parser ignores content after the first value. Wrap the line in an array with its hash as
    # a sentinel: the line is a single value if and only if the hash parses as the second element.
    wrapped_expr = (
        "try_parse_json(concat('[', line, ',', xxhash64(line), ']')) AS _wrapped"
    )
    is_single_value = "try_variant_get(_wrapped, '$[1]', 'BIGINT') = xxhash64(line)"
    is_object = r"line RLIKE r'^\s*\{' AND " + is_single_value
    parsed_df = lines_df.selectExpr("*", wrapped_expr).selectExpr(
        "* EXCEPT (_wrapped)",
        f"IF({is_object}, try_variant_get(_wrapped, '$[0]'), NULL) AS record",
    )
    return with_pushdown_barrier(parsed_df, "record").selectExpr(
        "*",
        f"CASE WHEN record IS NOT NULL THEN 'record' WHEN {strip_whitespace('line')} = '' THEN 'blank'"
        " ELSE 'malformed' END AS line_status",
    )


def with_fields(
    classified_df: DataFrame,
    *,
    numbers: Mapping[str, str] | None = None,
    texts: Mapping[str, str] | None = None,
    flags: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract fields of ``record`` into columns, given mappings of column name to dotted path.

    Missing keys and type mismatches yield null. Numbers, which may also arrive as strings, are
    returned as lossless strings to be parsed with ``spotledger.functions.numbers``.
    """
    columns = [
        f"IF({_type_at(path)} = '{sql_type}', {_value_at('record', path, sql_type)}, NULL) AS {name}"
        for sql_type, field_paths in (("STRING", texts), ("BOOLEAN", flags))
        for name, path in (field_paths or {}).items()
    ]
    if not numbers:
        return classified_df.selectExpr("*", *columns)

    # Literals with an exponent or more than 38 digits are parsed as doubles and may lose
    # precision. Reparse those rare lines with their numbers quoted.
    has_double = f"'DOUBLE' IN ({', '.join(map(_type_at, numbers.values()))})"
    reparse_expr = (
        f"""try_parse_json(regexp_replace(line, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"'))"""
    )
    columns += [
        f"{_value_at('_exact', path, 'STRING')} AS {name}"
        for name, path in numbers.items()
    ]
    exact_df = classified_df.selectExpr(
        "*", f"IF({has_double}, {reparse_expr}, record) AS _exact"
    )
    return exact_df.selectExpr("* EXCEPT (_exact)", *columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of a file or directory, with its ``file`` and a sortable ``position``."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS row) AS position",
        "value AS line",
    )


def parse_case_sensitive(schema: StructType) -> str:
    """Return a SQL expression that casts ``record`` to ``schema``, matching keys case-sensitively.

    Missing keys become typed nulls and unknown keys are dropped. Values of another type are cast,
    or become null if the cast fails.
    """
    return f"try_cast(record AS {schema.simpleString()})"


def _type_at(path: str) -> str:
    return f"schema_of_variant(try_variant_get(record, '$.{path}'))"


def _value_at(variant_col: str, path: str, sql_type: str) -> str:
    return f"try_variant_get({variant_col}, '$.{path}', '{sql_type}')"
