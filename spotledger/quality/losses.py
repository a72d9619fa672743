"""Reports on data that the syncs silently drop or override, so it can be fixed at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm import lines
from spotledger.crm.activities import parse_activities
from spotledger.crm.deals import OVERRIDES, get_known_deals
from spotledger.crm.records import get_latest_records
from spotledger.crm.step_log import parse_step_logs
from spotledger.functions.expressions import exprs, literal
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.shape import union_all
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import staged


def find_overridden_values(feed_df: DataFrame) -> DataFrame:
    """Return the values in each deal's latest record that the won/lost rules change."""
    struct_exprs = ", ".join(
        f"struct({literal(column)} AS column_name,"
        f" string({source_expr}) AS delivered_value, string({synced_expr}) AS synced_value)"
        for column, (source_expr, synced_expr) in OVERRIDES.items()
    )
    return (
        get_latest_records(feed_df, f"array({struct_exprs}) AS cells")
        .selectExpr("id AS main_id", "inline(cells)", "record_id")
        .filter("delivered_value IS DISTINCT FROM synced_value")
    )


def deal_overrides(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report where the deals table intentionally differs from the CRM due to the won/lost rules."""
    return find_overridden_values(Inputs.of(spark, data_dir).read("deal_feed"))


def count_line_outcomes(api_lines_df: DataFrame, deals_df: DataFrame) -> DataFrame:
    """Count non-blank lines by endpoint and outcome (accepted, or the reason they were dropped).

    One line per id is ``accepted``, so that count matches the table's row count. Later lines count
    as ``repeated_id``: duplicate step logs are ignored, and duplicate activities merge into the first.
    """
    step_logs_df = parse_step_logs(api_lines_df)
    activities_df = parse_activities(api_lines_df, ["main_id"]).withColumnRenamed(
        "activity_id", "id"
    )
    validated_df = staged(
        union_all(
            lines.validate_deal_references(
                endpoint, df.filter("NOT rejection <=> 'blank'"), deals_df
            )
            for endpoint, df in (
                (lines.STEP_LOGS, step_logs_df),
                (lines.ACTIVITIES, activities_df),
            )
        )
    )
    valid_df = validated_df.filter("rejection IS NULL")
    deduplicated_df = deduplicate_by_rank(
        valid_df, ["endpoint", "id"], [prefer_smallest("line_id")], ["main_id"]
    )
    # Count every valid line as a duplicate, then reclassify the first line of each id as accepted.
    adjustment_expr = "stack(2, 'repeated_id', -1, 'accepted', 1) AS (outcome, lines)"
    return (
        deduplicated_df.selectExpr("endpoint", "main_id", adjustment_expr)
        .union(
            validated_df.selectExpr(
                "endpoint", "main_id", "coalesce(rejection, 'repeated_id')", "1"
            )
        )
        .groupBy("endpoint", "outcome", "main_id")
        .agg(*exprs("sum(lines) AS lines"))
        .filter("lines > 0")
        .groupBy("endpoint", "outcome")
        .agg(*exprs("sum(lines) AS line_count", "count(main_id) AS deal_count"))
    )


def api_line_outcomes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how many step logs and activities are loaded, and why the rest are dropped."""
    inputs = Inputs.of(spark, data_dir)
    deals_df = get_known_deals(inputs.read("stored_deals"), inputs.read("deal_feed"))
    return count_line_outcomes(inputs.read("api_lines"), deals_df)
