"""Repair the dues table: backfill missing values, deduplicate, then prune overpaid deals' dues.

The order matters. A backfilled channel can reveal a duplicate, and a deal may look overpaid only
because of its duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.billing.backfill import BackfillSources, backfill_dues
from spotledger.billing.dues import sync_dues
from spotledger.billing.duplicates import (
    PAYMENT_DEDUP_KEYS,
    deduplicate_payments,
    deduplicate_payments_with_counts,
)
from spotledger.billing.overpayment import mark_outdated
from spotledger.crm.deals import sync_deals
from spotledger.crm.proposals import sync_items
from spotledger.functions.expressions import exprs
from spotledger.functions.numbers import money_sum
from spotledger.functions.times import month_start
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import staged, stage_if_large
from spotledger.storage.warehouse import Snapshot, Table, Warehouse
from spotledger.storage.writes import observe_metrics
from spotledger.tables import DEALS, DUES, ITEMS

_CHANNEL_FILLED = "channel_source != 'stored'"

# The deal and item columns required by the repair and basket steps.
_BILLING_COLUMNS = {
    DEALS: "main_id responsible_id product_id iswon netvalue",
    ITEMS: "item_id main_id product_id channel_id displaylocation_id isgroupingproduct netvalue",
}


def read_billing_table(run: Run, table: Table) -> DataFrame:
    """Read the current deals or items snapshot, resolving its patches once for all readers."""
    return run.once(
        _read_resolved_snapshot, run.warehouse, table, run.warehouse.open(table).version
    )


@step(DUES, after=[sync_deals, sync_dues, sync_items])
def repair_dues(run: Run, stored: Snapshot) -> Snapshot:
    """Backfill, deduplicate and prune dues in one commit, using the current deals and items."""
    sources = BackfillSources(
        deals=read_billing_table(run, DEALS),
        items=read_billing_table(run, ITEMS),
        products=run.inputs.lookup("product"),
        locations=run.inputs.lookup("displaylocation"),
    )
    payments = deduplicate_payments(
        backfill_dues(stored.rows(), sources),
        totals=[
            "count_if(user_filled) AS users_filled",
            f"count_if({_CHANNEL_FILLED}) AS channels_filled",
            "count(*) - 1 AS duplicates",
        ],
    )
    payments, cleanup_metrics = observe_metrics(
        payments,
        users_filled="sum(users_filled)",
        channels_filled="sum(channels_filled)",
        duplicates_deleted="sum(duplicates)",
    )
    flagged_dues, prune_metrics = observe_metrics(
        mark_outdated(staged(payments.select(*DUES.columns)), sources.deals),
        outdated_deleted="count_if(is_outdated)",
    )
    return stored.replaced(flagged_dues.filter("NOT is_outdated")).counted(
        cleanup_metrics.get | prune_metrics.get
    )


def dues_repair(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the dues table after backfilling, deduplicating and pruning outdated installments."""
    return (
        create_trial_run(spark, data_dir, DEALS, DUES, ITEMS).apply(repair_dues).rows()
    )


def summarize_repair_impact(dues: DataFrame, sources: BackfillSources) -> DataFrame:
    """Aggregate the count and net value of dues by month and repair outcome.

    Duplicates of a payment share its month and amount, so their totals follow from their count.
    """
    backfilled = backfill_dues(dues, sources).select(
        "dues_id", "main_id", "registerdate", "channel_source", *PAYMENT_DEDUP_KEYS
    )
    payments = staged(
        deduplicate_payments_with_counts(
            backfilled, dues="true", filled=_CHANNEL_FILLED
        )
    )
    backfill_indicator = f"IF({_CHANNEL_FILLED}, 1L, 0L)"
    outcomes = mark_outdated(payments, sources.deals).selectExpr(
        f"{month_start('duedate')} AS due_month",
        "netvalue",
        f"""stack(3,
            IF(is_outdated, 'pruned', 'kept'), 1L, {backfill_indicator},
            'duplicate', dues_in_deal - 1, filled_in_deal - {backfill_indicator},
            'duplicate_other_deal', dues - dues_in_deal, filled - filled_in_deal
        ) AS (outcome, dues, filled)""",
    )
    return (
        outcomes.filter("dues > 0")
        .groupBy("due_month", "outcome")
        .agg(
            *exprs(
                "sum(dues) AS dues_count",
                f"{money_sum('netvalue * CAST(dues AS DECIMAL(18, 0))')} AS netvalue",
                "sum(filled) AS channels_filled",
            )
        )
    )


def dues_repair_impact(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the monthly billed value the repair would keep or remove, without modifying tables."""
    inputs = Inputs.of(spark, data_dir)
    return summarize_repair_impact(
        inputs.read("stored_dues"), BackfillSources.as_stored(inputs)
    )


def _read_resolved_snapshot(
    warehouse: Warehouse, table: Table, version: int
) -> DataFrame:
    snapshot = warehouse.open(table, version)
    df = snapshot.rows().select(*_BILLING_COLUMNS[table].split())
    return stage_if_large(df) if snapshot.patches else df
