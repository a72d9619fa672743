"""Date and time parsing. Every timestamp in the library is a TIMESTAMP_NTZ in UTC."""

from __future__ import annotations

# ISO 8601 components. Spark's cast alone also accepts padded strings, '2025' and 'epoch'.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T\d\d:\d\d:\d\d(\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-]([01]\d|2[0-3]):[0-5]\d"

# The sales sheet's month format: MM/YYYY.
_SHEET_MONTH_PATTERN = r"^(0[1-9]|1[0-2])/(?!0000)\d{4}\z"


def utc_time(text: str) -> str:
    """Parse an ISO 8601 string as a UTC timestamp; null for other formats and invalid dates.

    Accepts a date, optionally followed by a time of day and then by ``Z`` or an offset.
    Values without a time zone are treated as UTC.
    """
    without_offset = f"substr({text}, 1, length({text}) - 6)"
    offset = f"try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)"
    return (
        rf"CASE WHEN {text} RLIKE r'^{_DATE_PATTERN}({_TIME_PATTERN}Z?)?\z'"
        f" THEN try_cast(replace({text}, 'Z') AS TIMESTAMP_NTZ)"
        rf" WHEN {text} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z'"
        f" THEN try_cast({without_offset} AS TIMESTAMP_NTZ) - {offset} END"
    )


def utc_date(text: str) -> str:
    """Parse an ISO 8601 string and return its date after conversion to UTC."""
    return f"CAST({utc_time(text)} AS DATE)"


def is_unparseable(text: str, parsed: str) -> str:
    """Check whether a non-empty string was parsed to null."""
    return f"(coalesce({text}, '') != '' AND {parsed} IS NULL)"


def month_start(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'MONTH')"


def parse_sheet_month(text: str) -> str:
    """Parse an MM/YYYY string as the first day of that month; null for any other input."""
    first_day = f"concat(substr({text}, 4), '-', substr({text}, 1, 2), '-01')"
    return f"IF({text} RLIKE r'{_SHEET_MONTH_PATTERN}', try_cast({first_day} AS DATE), NULL)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds elapsed from ``start`` to ``end``, with microsecond precision."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def hours_between(start: str, end: str) -> str:
    """Return the hours elapsed from ``start`` to ``end``, with microsecond precision."""
    return f"{seconds_between(start, end)} / 3600"
