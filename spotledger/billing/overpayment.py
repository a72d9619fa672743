"""Detect won deals billed above their net value and prune their outdated installments.

When a deal is rescheduled, the CRM issues new installments and the old ones stay in the table.
Pruning keeps only the most recently registered installment of such a deal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.expressions import exprs
from spotledger.operators.skew import sparse_salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import delete
from spotledger.tables import DEALS, DUES

# Ignore any excess below this threshold, since installments are rounded to whole cents.
OVERPAYMENT_TOLERANCE = 1


def find_overpaid_deals(dues: DataFrame, deals: DataFrame) -> DataFrame:
    """Return won deals whose total dues exceed their nonzero net value, with both amounts.

    ``spared_at`` is the registration time of the installment to retain. It is null if the latest
    installment is ambiguous, because several tie or one has no registration time.
    """
    per_registration = dues.groupBy("main_id", "registerdate").agg(
        *exprs("count(*) AS dues_count", "sum(netvalue) AS netvalue")
    )
    has_unique_latest = (
        "max_by(dues_count, registerdate) = 1 AND every(registerdate IS NOT NULL)"
    )
    billed_totals = per_registration.groupBy("main_id").agg(
        *exprs(
            "CAST(sum(netvalue) AS DECIMAL(28, 2)) AS dues_netvalue",
            "sum(dues_count) AS dues_count",
            f"IF({has_unique_latest}, max(registerdate), NULL) AS spared_at",
        )
    )
    won_deals = deals.filter("iswon AND netvalue != 0").selectExpr(
        "main_id", "netvalue AS deal_netvalue"
    )
    return won_deals.join(billed_totals, "main_id").filter(
        f"dues_netvalue - deal_netvalue >= {OVERPAYMENT_TOLERANCE}"
    )


def mark_outdated(dues: DataFrame, deals: DataFrame) -> DataFrame:
    """Add ``is_outdated``: true for registered dues of overpaid deals, except the unique latest."""
    overpaid = find_overpaid_deals(dues, deals).selectExpr(
        "main_id", "spared_at", "true AS is_overpaid"
    )
    return sparse_salted_join(
        dues, overpaid, ["main_id"], "left", spread_by="dues_id"
    ).selectExpr(
        *dues.columns,
        "is_overpaid IS NOT NULL AND registerdate IS NOT NULL"
        " AND registerdate IS DISTINCT FROM spared_at AS is_outdated",
    )


def find_outdated_dues(dues: DataFrame, deals: DataFrame) -> DataFrame:
    """Return the dues that pruning would delete."""
    return mark_outdated(dues, deals).filter("is_outdated").drop("is_outdated")


def overpaid_deals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return won deals whose installment total exceeds their net value."""
    inputs = Inputs.of(spark, data_dir)
    return find_overpaid_deals(
        inputs.read("stored_dues"), inputs.read("stored_deals")
    ).selectExpr(
        "main_id",
        "deal_netvalue",
        "dues_netvalue",
        "CAST(dues_netvalue - deal_netvalue AS DECIMAL(28, 2)) AS excess",
        "dues_count",
    )


@step(DUES)
def prune_outdated_dues(run: Run, stored: Snapshot) -> Snapshot:
    """Delete the outdated installments of overpaid deals."""
    return delete(stored, find_outdated_dues(stored.rows(), run.warehouse.read(DEALS)))


def dues_prune_old(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Delete the outdated installments of overpaid deals and return the deleted rows."""
    run = create_trial_run(spark, data_dir, DEALS, DUES)
    before = run.warehouse.open(DUES)
    deleted = run.apply(prune_outdated_dues).written_since(before)
    original_dues = before.rows().select(
        "dues_id", "main_id", "netvalue", "registerdate"
    )
    return original_dues.join(deleted, DUES.key, "left_semi")
