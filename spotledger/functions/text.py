"""SQL expressions for cleaning strings and formatting values as strings."""

from __future__ import annotations

from pyspark.sql.types import DataType, TimestampNTZType

from spotledger.functions.expressions import literal

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)


def empty_to_null(text: str) -> str:
    """Convert empty strings, which the sources use for missing values, to null."""
    return f"nullif({text}, '')"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def as_text(value: str, data_type: DataType) -> str:
    """Cast to string, padding timestamps to six fractional digits so they sort lexicographically."""
    text = f"CAST({value} AS STRING)"
    if isinstance(data_type, TimestampNTZType):
        return f"rpad(IF(contains({text}, '.'), {text}, concat({text}, '.')), 26, '0')"
    return text
