"""SQL expressions for parsing numeric strings and summing monetary amounts."""

from __future__ import annotations

# Matches a numeric string, capturing the sign, integer digits, fractional digits and exponent.
_NUMBER = r"r'^([+-]?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z'"

# Fast path: numeric strings that can be cast losslessly, which covers nearly all input.
_PLAIN_INTEGER = r"r'^-?\d{1,18}\z'"
_PLAIN_DECIMAL = r"r'^-?\d{1,20}(\.\d{1,18})?\z'"


def to_decimal(text: str) -> str:
    """Parse a numeric string as a decimal, preserving its floor and its order against any bigint.

    No numeric type can represent every numeric string, so rare inputs with an exponent or too many
    digits are normalized by shifting the decimal point within the string. Any nonzero fraction
    becomes ``.5``, and the integer part is capped at 20 digits, which still overflows a bigint.
    Non-numeric input yields null.
    """
    sign, integer_part, fraction, exponent = (
        f"regexp_extract(spelled, {_NUMBER}, {group})" for group in (1, 2, 3, 4)
    )
    digits = f"trim(LEADING '0' FROM concat({integer_part}, {fraction}))"
    shift = f"coalesce(try_cast({exponent} AS DOUBLE), 0) - length({fraction})"
    parts = f"struct({sign} AS sign, {digits} AS digits, {shift} AS shift)"

    integer_width = (
        "CAST(least(greatest(length(part.digits) + part.shift, 0), 20) AS INT)"
    )
    fraction_suffix = (
        f"IF(length(trim(TRAILING '0' FROM part.digits)) > {integer_width}, '.5', '')"
    )
    decimal_string = f"concat(part.sign, '0', rpad(part.digits, {integer_width}, '0'), {fraction_suffix})"

    # Use transform on a single-element array to bind an intermediate result within one expression.
    normalized = f"transform(transform(array({text}), spelled -> {parts}), part -> {decimal_string})[0]"
    return (
        f"CAST(CASE WHEN {text} RLIKE {_PLAIN_DECIMAL} THEN {text}"
        f" WHEN {text} RLIKE {_NUMBER} THEN {normalized} END AS DECIMAL(38, 18))"
    )


def overflows_bigint(number: str) -> str:
    """Check whether a decimal is outside the signed 64-bit range."""
    return f"({number} NOT BETWEEN {-(2**63)} AND {2**63 - 1})"


def to_bigint(text: str) -> str:
    """Parse a numeric string and floor it to a bigint; null if invalid or out of range."""
    return (
        f"IF({text} RLIKE {_PLAIN_INTEGER}, try_cast({text} AS BIGINT),"
        f" try_cast(floor({to_decimal(text)}) AS BIGINT))"
    )


def to_double(text: str) -> str:
    """Parse a numeric string as a double; null for non-numeric input, including 'NaN'."""
    return f"IF({text} RLIKE {_NUMBER}, try_cast({text} AS DOUBLE), NULL)"


def to_money(text: str) -> str:
    """Parse an amount and round to cents, half away from zero; null if invalid or out of range."""
    # The decimal cast fails on zeros with extreme exponents, such as 0e99 and 1e-9999999999.
    return (
        f"CASE abs({to_double(text)}) < 0.001 WHEN true THEN 0"
        f" WHEN false THEN try_cast({text} AS DECIMAL(18, 2)) END"
    )


def money_sum(amount: str, over: str = "") -> str:
    """Sum an amount exactly within a group or ``over`` a window, treating nulls as 0."""
    window = f" OVER ({over})" if over else ""
    return f"CAST(coalesce(sum({amount}){window}, 0) AS DECIMAL(28, 2))"


def money_array_sum(amounts: str) -> str:
    """Sum an array of amounts exactly, treating nulls as 0."""
    return (
        f"aggregate({amounts}, CAST(0 AS DECIMAL(28, 2)),"
        " (total, amount) -> CAST(total + coalesce(amount, 0) AS DECIMAL(28, 2)))"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two numbers as doubles, returning null on division by zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
