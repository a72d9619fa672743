"""Shared filtering and validation for endpoints that return raw JSON lines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from spotledger.functions.expressions import literal
from spotledger.operators.skew import salted_join
from spotledger.sources.ndjson import classify_lines

STEP_LOGS = "step_logs"
ACTIVITIES = "activities"

# Source line columns required by ``validate_records``.
LINE_COLUMNS = ("line_id", "line", "line_status")


def filter_endpoint_lines(api_lines: DataFrame, *endpoints: str) -> DataFrame:
    """Filter lines to the given endpoints and classify them."""
    return classify_lines(
        api_lines.filter(f"endpoint IN ({', '.join(map(literal, endpoints))})")
    )


def validate_records(
    records: DataFrame, columns: list[str], rejection_rules: Mapping[str, str]
) -> DataFrame:
    """Return each line's ``line_id`` and ``columns``, with a ``rejection`` reason if invalid.

    The reason is ``blank``, ``malformed``, or the name of the first match in ``rejection_rules``.
    Only rejected rows keep the raw ``line``. Duplicates from ingestion retries are retained,
    since downstream deduplication by id removes them anyway.
    """
    cases = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in rejection_rules.items()
    )
    rejection = (
        f"CASE WHEN line_status != 'record' THEN line_status {cases} END AS rejection"
    )
    return records.selectExpr("*", rejection).selectExpr(
        "line_id", *columns, "rejection", "IF(rejection IS NULL, NULL, line) AS line"
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``validate_records``."""
    return records.filter("rejection IS NULL").drop("rejection", "line")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct non-blank raw lines rejected by ``validate_records``, with reasons."""
    return (
        records.filter("rejection != 'blank'")
        .select("line_id", "rejection", "line")
        .distinct()
    )


def validate_deal_references(
    endpoint: str, records: DataFrame, deals: DataFrame
) -> DataFrame:
    """Check the output of ``validate_records`` for referential integrity against ``deals``.

    Returns the ``id``, ``main_id`` and ``rejection`` of each distinct line. An unmatched deal id is
    rejected as ``unknown_deal``. A null deal id is rejected as ``no_deal`` for step logs, but is
    allowed for activities.
    """
    deduplicated = records.select("line_id", "id", "main_id", "rejection").distinct()
    known_deals = deals.selectExpr("main_id", "true AS is_known")
    joined = salted_join(
        deduplicated,
        known_deals,
        ["main_id"],
        "left",
        spread_by="line_id",
        skewed_like=records,
    )
    missing_deal_reason = "'no_deal'" if endpoint == STEP_LOGS else "NULL"
    return joined.selectExpr(
        f"{literal(endpoint)} AS endpoint",
        "* EXCEPT (rejection, is_known)",
        f"CASE WHEN rejection IS NOT NULL THEN rejection WHEN main_id IS NULL THEN {missing_deal_reason}"
        " WHEN is_known IS NULL THEN 'unknown_deal' END AS rejection",
    )
