"""Small helpers for writing Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

Constant = str | int | date | datetime


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns, for methods such as ``agg`` that do not accept SQL."""
    return [expr(expression) for expression in expressions]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Constant) -> str:
    """Format a Python value as a SQL literal. Naive datetimes are treated as UTC."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        utc = (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
        return f"TIMESTAMP_NTZ '{utc.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def is_in(value: str, choices: Iterable[Constant]) -> str:
    """Build a null-safe ``IN`` predicate that evaluates to false for a null value."""
    return f"coalesce({value} IN ({', '.join(map(literal, choices))}), false)"


def map_value(
    value: str, mapping: Mapping[Constant, Constant], default: str | None = None
) -> str:
    """Look up ``value`` in ``mapping``, falling back to ``default`` if given, else ``value``."""
    fallback = default or value
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {value} {cases} ELSE {fallback} END" if mapping else fallback
