"""Audits of the raw JSON lines.

Retried ingestion produces duplicate rows. Each audit deduplicates only after reducing a line to its
findings, to avoid shuffling raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm import lines
from spotledger.crm.activities import TIMESTAMP_FIELD_PATHS
from spotledger.crm.step_log import NUMERIC_FIELD_PATHS
from spotledger.datatypes import BOOLEAN, STRING, fields, struct
from spotledger.functions.expressions import exprs, literal
from spotledger.functions.numbers import overflows_bigint, to_decimal
from spotledger.functions.times import is_unparseable, utc_time
from spotledger.operators.shape import with_pushdown_barrier, create_local_df, union_all
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.sources.ndjson import classify_lines, with_fields
from spotledger.storage.scratch import staged

# The top-level keys that each endpoint is known to send.
EXPECTED_KEYS = {
    lines.STEP_LOGS: "id dealId pipelineId pipelineStepId companyId userId value enterDate".split(),
    lines.ACTIVITIES: (
        "id dealId userOwnerId title notes startDate endDate doneDate isDone isAllDay"
        " organization person company type checkin"
    ).split(),
}


def audit_lines(run: Run) -> DataFrame:
    """Quarantine malformed lines and count lines by status for each endpoint and day."""
    classified_df = classify_lines(run.inputs.read("api_lines")).selectExpr(
        "line_id",
        "endpoint",
        "CAST(fetched_at AS DATE) AS fetch_date",
        "line_status",
        "IF(line_status = 'malformed', line, NULL) AS line",
    )
    classified_df = staged(classified_df.distinct(), run.spark)
    malformed_df = classified_df.filter("line IS NOT NULL").select(
        "line_id", "endpoint", "line"
    )
    run.quarantine("malformed_lines", malformed_df)
    return classified_df.groupBy("endpoint", "fetch_date").agg(
        *exprs(
            "count(*) AS line_count",
            "count_if(line_status = 'record') AS records",
            "count_if(line_status = 'blank') AS blank",
            "count_if(line_status = 'malformed') AS malformed",
        )
    )


def ndjson_line_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count valid, blank and malformed lines per endpoint and day, quarantining malformed ones."""
    return audit_lines(create_trial_run(spark, data_dir))


def profile_key_usage(api_lines_df: DataFrame) -> DataFrame:
    """Count the records where each expected or observed top-level key is populated, null or absent.

    There are few distinct record shapes, so records are aggregated by shape before exploding.
    """
    entries_expr = "map_entries(CAST(record AS MAP<STRING, VARIANT>))"
    usage_expr = (
        "struct(entry.key AS field_name, NOT is_variant_null(entry.value) AS is_filled)"
    )
    shape_expr = f"transform({entries_expr}, entry -> {usage_expr})"
    shape_counts_df = staged(
        lines.filter_endpoint_lines(api_lines_df, *EXPECTED_KEYS)
        .filter("line_status = 'record'")
        .selectExpr("line_id", "endpoint", f"{shape_expr} AS shape")
        .distinct()
        .groupBy("endpoint", "shape")
        .count(),
        api_lines_df.sparkSession,
    )
    expected_keys_df = create_local_df(
        api_lines_df.sparkSession,
        [
            (endpoint, key, True)
            for endpoint, keys in EXPECTED_KEYS.items()
            for key in keys
        ],
        struct(fields(STRING, "endpoint field_name"), fields(BOOLEAN, "expected")),
    )
    key_counts_df = (
        union_all(
            [
                shape_counts_df.selectExpr("endpoint", "count", "inline(shape)"),
                expected_keys_df,
            ]
        )
        .groupBy("endpoint", "field_name")
        .agg(
            *exprs(
                "count(expected) > 0 AS expected",
                "sum(IF(is_filled, count, 0)) AS filled",
                "sum(IF(NOT is_filled, count, 0)) AS nulls",
            )
        )
    )
    totals_df = shape_counts_df.groupBy("endpoint").agg(*exprs("sum(count) AS records"))
    return key_counts_df.join(totals_df, "endpoint", "left").selectExpr(
        "* EXCEPT (records)", "coalesce(records, 0) - filled - nulls AS absent"
    )


def ndjson_schema_drift(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report missing and unexpected keys in the raw records."""
    return profile_key_usage(Inputs.of(spark, data_dir).read("api_lines"))


def find_unparseable_activity_times(api_lines_df: DataFrame) -> DataFrame:
    """Return the activity timestamp fields that are populated but cannot be parsed."""
    activities_df = with_fields(
        lines.filter_endpoint_lines(api_lines_df, lines.ACTIVITIES),
        texts=TIMESTAMP_FIELD_PATHS,
    )
    unpivoted_df = _unpivot_fields(activities_df, TIMESTAMP_FIELD_PATHS)
    invalid_df = unpivoted_df.filter(is_unparseable("raw_text", utc_time("raw_text")))
    return staged(invalid_df.distinct(), api_lines_df.sparkSession)


def validate_activity_times(run: Run) -> DataFrame:
    """Return unparseable activity timestamps, marking the run report as failed if any exist."""
    invalid_df = find_unparseable_activity_times(run.inputs.read("api_lines"))
    counts = {"values": invalid_df.count()}
    if counts["values"]:
        run.report.error(
            "validate_activity_times", "activities have unreadable times", counts
        )
    else:
        run.report.operation("validate_activity_times", "all times are readable")
    return invalid_df


def activity_date_validation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report activity timestamps that a strict load cannot parse; any match fails the run report."""
    run = create_trial_run(spark, data_dir)
    invalid_df = validate_activity_times(run)
    run.save_report_if_failed()
    return invalid_df


def find_invalid_step_log_numbers(api_lines_df: DataFrame) -> DataFrame:
    """Return step-log numbers that are ``unreadable``, ``out_of_range`` or (ids only) ``floored``."""
    step_logs_df = with_fields(
        lines.filter_endpoint_lines(api_lines_df, lines.STEP_LOGS),
        numbers=NUMERIC_FIELD_PATHS,
    )
    unpivoted_df = _unpivot_fields(step_logs_df, NUMERIC_FIELD_PATHS).filter(
        "raw_text != ''"
    )
    parsed_df = with_pushdown_barrier(
        unpivoted_df.selectExpr("*", f"{to_decimal('raw_text')} AS number"), "number"
    )
    outcomes_df = parsed_df.selectExpr(
        "*",
        "CASE WHEN number IS NULL THEN 'unreadable'"
        f" WHEN {overflows_bigint('number')} THEN 'out_of_range'"
        " WHEN field_name != 'value' AND number != floor(number) THEN 'floored' END AS outcome",
    )
    coerced_expr = (
        "IF(outcome = 'floored', try_cast(floor(number) AS BIGINT), NULL) AS coerced"
    )
    invalid_df = outcomes_df.filter("outcome IS NOT NULL").selectExpr(
        "line_id", "field_name", "outcome", coerced_expr
    )
    return staged(invalid_df.distinct(), api_lines_df.sparkSession)


def step_log_number_guard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report step-log numbers that must be floored, nulled or rejected to fit 64-bit columns."""
    return find_invalid_step_log_numbers(Inputs.of(spark, data_dir).read("api_lines"))


def _unpivot_fields(df: DataFrame, field_paths: dict[str, str]) -> DataFrame:
    pairs = ", ".join(
        f"{literal(path)}, {column}" for column, path in field_paths.items()
    )
    return df.selectExpr(
        "line_id", f"stack({len(field_paths)}, {pairs}) AS (field_name, raw_text)"
    )
