"""Preview the changes a sync would make without applying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.billing.dues import extract_dues
from spotledger.crm.deals import extract_deals
from spotledger.crm.organizations import extract_organizations
from spotledger.crm.proposals import extract_items
from spotledger.functions.expressions import literal
from spotledger.functions.text import empty_to_null
from spotledger.operators.merge import get_changed_cells, compare_rows, merge_rows
from spotledger.operators.shape import union_all
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.tables import DEAL_SCHEMA, DEALS, DUES, ITEMS, ORGANIZATIONS


def deal_change_set(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each deal as insert, update, unchanged or stored only, and list changed columns."""
    inputs = Inputs.of(spark, data_dir)
    # The creation date is derived from registerdate, so it does not count as a separate change.
    compare_columns = [
        name for name in DEAL_SCHEMA.names if name not in ("main_id", "criacao_data")
    ]
    incoming = extract_deals(inputs.read("deal_feed"))
    return compare_rows(
        inputs.read("stored_deals"), incoming, "main_id", compare_columns
    ).selectExpr(
        "main_id",
        "change_type",
        "CAST(size(changed_columns) AS BIGINT) AS changed_count",
        empty_to_null("array_join(changed_columns, ',')") + " AS changed_columns",
    )


def dues_changed_cells(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Diff stored and incoming installments by cell, flagging the changes a sync would apply."""
    inputs = Inputs.of(spark, data_dir)
    incoming = extract_dues(inputs.read("deal_feed"))
    changed_cells = get_changed_cells(inputs.read("stored_dues"), incoming, "dues_id")
    return changed_cells.selectExpr("*", "new_value IS NOT NULL AS applied")


def compute_merge_metrics(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Return one row of counts describing the effect of upserting ``incoming`` into ``existing``."""
    change_types = merge_rows(existing, incoming, key).select("change_type")
    counts = change_types.union(existing.selectExpr("'stored'")).selectExpr(
        "count_if(change_type != 'stored') AS incoming",
        "count_if(change_type = 'insert') AS inserted",
        "count_if(change_type = 'update') AS updated",
        "count_if(change_type = 'unchanged') AS unchanged",
        "count_if(change_type = 'stored') AS rows_before",
    )
    return counts.selectExpr(
        "* EXCEPT (rows_before)",
        "rows_before - updated - unchanged AS stored_only",
        "rows_before + inserted AS rows_after",
    )


def report_pending_changes(run: Run) -> DataFrame:
    """Compute dry-run merge metrics for each large table and save them with the run's reports."""
    read = run.inputs.read
    incoming_by_table = {
        DEALS: extract_deals(read("deal_feed")),
        DUES: extract_dues(read("deal_feed")),
        ITEMS: extract_items(
            read("proposal_feed"), run.inputs.lookup("geotarget"), run.report
        ),
        ORGANIZATIONS: extract_organizations(
            read("deal_feed"), read("organization_feed")
        ),
    }
    metrics = union_all(
        compute_merge_metrics(
            run.warehouse.read(table), incoming, table.key
        ).selectExpr(f"{literal(table.name)} AS table_name", "*")
        for table, incoming in incoming_by_table.items()
    )
    output_dir = str(run.report_folder.unique_child("pending_changes"))
    metrics.write.json(output_dir)
    return run.spark.read.json(output_dir, metrics.schema)


def sync_run_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the rows a sync would insert, update or leave unchanged in each large table."""
    return report_pending_changes(
        create_trial_run(spark, data_dir, DEALS, DUES, ITEMS, ORGANIZATIONS)
    )
