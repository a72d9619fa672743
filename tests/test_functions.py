"""Tests for the scalar SQL expressions against Python dates and exact decimals."""

from __future__ import annotations

import itertools
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

import pytest

from spotledger.datatypes import TIMESTAMP_NTZ
from spotledger.functions.expressions import literal, map_value, is_in
from spotledger.functions.numbers import (
    overflows_bigint,
    to_bigint,
    to_decimal,
    to_double,
    to_money,
)
from spotledger.functions.text import as_text, strip_whitespace
from spotledger.functions.times import (
    hours_between,
    parse_sheet_month,
    utc_date,
    utc_time,
)
from tests.builders import create_df

INVALID_NUMBER_STRINGS = [
    None,
    "",
    " 7",
    "7 ",
    "7\n",
    *"7. .5 1,5 1e 0x10 NaN 7d ٧ --7".split(),
]


def evaluate(spark, expression, texts):
    """Evaluate a SQL expression on the ``text`` column and map each input string to its result."""
    return dict(
        create_df(spark, "text STRING", zip(texts))
        .selectExpr("text", expression)
        .collect()
    )


def test_timestamps_parse_to_utc_regardless_of_session_time_zone(as_if_large):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2024-12-31T22:00:00.000001-03:00": datetime(2025, 1, 1, 1, 0, 0, 1),
        "2025-01-01T00:00:00+05:45": datetime(2024, 12, 31, 18, 15),
        "2025-01-01T00:00:00-00:30": datetime(2025, 1, 1, 0, 30),
        "2025-01-01T00:00:00+23:59": datetime(2024, 12, 31, 0, 1),
    }
    assert evaluate(as_if_large, utc_time("text"), expected) == expected
    expected_dates = {text: timestamp.date() for text, timestamp in expected.items()}
    assert evaluate(as_if_large, utc_date("text"), expected) == expected_dates


def test_invalid_timestamp_strings_parse_to_null(spark):
    invalid_times = [
        "24:00:00",
        "10:60:00",
        "10:00:60",
        "10:00",
        "10:00:00.",
        "10:00:00.1234567",
    ]
    invalid_offsets = ["z", "+0300", "+03", "+24:00", "+03:60", " UTC", "Z+03:00"]
    texts = [
        None,
        "",
        "2025",
        "2025-1-1",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-02-29",
        "epoch",
    ]
    texts += [
        "0000-01-01",
        "31/03/2025",
        "2025-01-01Z",
        "2025-01-01 10:00:00",
        "２０２５-01-01",
    ]
    texts += [f"2025-01-01T{time_of_day}" for time_of_day in invalid_times]
    texts += [f"2025-01-01T10:00:00{offset}" for offset in invalid_offsets]
    assert evaluate(spark, utc_time("text"), texts) == dict.fromkeys(texts)


def test_flooring_and_overflow_checks_use_exact_values(spark):
    integer_parts = [
        "0",
        "007",
        "922337203685477580",
        str(2**63 - 1),
        str(2**63),
        "1" + "0" * 40,
    ]
    fractional_parts = ["", ".0", ".5", ".7", "." + "9" * 30, "." + "0" * 45 + "1"]
    exponents = ["", "e0", "E+1", "e-1", "e18", "e-22", "e30", "e-400", "e400"]
    texts = list(
        map(
            "".join,
            itertools.product(
                ["", "+", "-"], integer_parts, fractional_parts, exponents
            ),
        )
    )
    decimal_expr = to_decimal("text")
    results = evaluate(
        spark,
        f"struct({to_bigint('text')}, {overflows_bigint(decimal_expr)}, {decimal_expr} != floor({decimal_expr}))",
        texts,
    )
    for text in texts:
        exact = Fraction(text)
        floored, overflows, has_fraction = results[text]
        fits_bigint = -(2**63) <= math.floor(exact) < 2**63
        assert floored == (math.floor(exact) if fits_bigint else None), text
        assert overflows == (not -(2**63) <= exact <= 2**63 - 1), text
        assert overflows or has_fraction == (exact.denominator != 1), text


@pytest.mark.parametrize("reader", [to_bigint, to_decimal, to_double, to_money])
def test_invalid_number_strings_parse_to_null(spark, reader):
    assert evaluate(spark, reader("text"), INVALID_NUMBER_STRINGS) == dict.fromkeys(
        INVALID_NUMBER_STRINGS
    )


def test_money_rounds_to_nearest_cent(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        "+1.25e3": Decimal("1250.00"),
        "0e99": 0,
        "1e-9999999999": 0,
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "9999999999999999.995": None,
        "1e9999999999": None,
    }
    assert evaluate(spark, to_money("text"), expected) == expected


def test_strips_unicode_whitespace(spark):
    expected = {"\xa0 a b\t\u3000\n": "a b", "\u200ba": "\u200ba", " ": "", None: None}
    assert evaluate(spark, strip_whitespace("text"), expected) == expected


def test_sheet_month_parsing_requires_exact_format(spark):
    invalid_months = [
        "13/2025",
        "00/2025",
        "3/2025",
        "03/25",
        " 03/2025",
        "03/2025\n",
        "03/0000",
        None,
    ]
    expected = {"03/2025": date(2025, 3, 1), **dict.fromkeys(invalid_months)}
    assert evaluate(spark, parse_sheet_month("text"), expected) == expected


def test_timestamps_ignore_daylight_saving_time(as_if_large):
    start = literal(datetime(2025, 3, 9, 2, 30))
    end = literal(datetime(2025, 3, 9, 4, 0, 0, 3600))
    expressions = [
        as_text(start, TIMESTAMP_NTZ),
        as_text(end, TIMESTAMP_NTZ),
        hours_between(start, end),
    ]
    assert tuple(as_if_large.range(1).selectExpr(*expressions).first()) == (
        "2025-03-09 02:30:00.000000",
        "2025-03-09 04:00:00.003600",
        pytest.approx(1.500001, abs=1e-12),
    )


def test_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash \\u0041",
        "${env:HOME}",
        'line\n"break"',
        -(2**63),
        date.min,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    aware_datetime = datetime(2025, 1, 1, tzinfo=timezone(timedelta(hours=-3)))
    assert spark.range(1).selectExpr(literal(aware_datetime)).first()[0] == datetime(
        2025, 1, 1, 3
    )


def test_is_in_returns_false_for_null_and_map_value_preserves_null(spark):
    assert evaluate(spark, is_in("text", ["a"]), ["a", None]) == {
        "a": True,
        None: False,
    }
    expected = {"a": "b", "b": "c", "z": "z", None: None}
    assert (
        evaluate(spark, map_value("text", {"a": "b", "b": "c"}), expected) == expected
    )
