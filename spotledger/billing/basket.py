"""Build the revenue basket, the dashboard's fact table.

An installment pays for a whole media plan, regardless of its own channel. The basket allocates it
across its deal's channels and locations in proportion to the value of the proposal items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spotledger.billing.dues import sync_dues
from spotledger.billing.repair import read_billing_table, repair_dues
from spotledger.crm.proposals import sync_items
from spotledger.functions.expressions import exprs
from spotledger.functions.numbers import money_sum, safe_divide
from spotledger.functions.times import month_start
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import overwrite
from spotledger.tables import BASKET, DUES, ITEMS

_HAS_PLACEMENT = "channel_id IS NOT NULL AND displaylocation_id IS NOT NULL"

# Columns concatenated to form the dashboard's row label, which is not necessarily unique.
_LABEL_PARTS = ("main_id", "user_id", "channel_id", "displaylocation_id", "duedate")


def compute_placement_shares(items: DataFrame) -> DataFrame:
    """Compute each channel and location's share of its deal's total item net value.

    Items without a channel or location count only toward the total, so shares may not sum to 1. If
    the total is 0, the share is null for a zero amount and infinite otherwise.
    """
    placement_totals = (
        items.filter("main_id IS NOT NULL")
        .groupBy("main_id", "channel_id", "displaylocation_id")
        .agg(expr(f"{money_sum('netvalue')} AS channel_netvalue"))
    )
    # Window partitions stay small: after aggregation, a deal has one row per channel and location.
    deal_total_expr = money_sum("channel_netvalue", over="PARTITION BY main_id")
    zero_total_fallback = "nanvl(signum(channel_netvalue) * double('Infinity'), NULL)"
    return (
        placement_totals.selectExpr("*", f"{deal_total_expr} AS total_netvalue")
        .filter(_HAS_PLACEMENT)
        .selectExpr(
            "*",
            f"coalesce({safe_divide('channel_netvalue', 'total_netvalue')}, {zero_total_fallback}) AS share",
        )
    )


def allocate_dues(dues: DataFrame, shares: DataFrame) -> DataFrame:
    """Allocate dues to basket rows by share. A null share (0 / 0) gets the full installment."""
    allocations = salted_join(
        dues.select("dues_id", "main_id", "user_id", "duedate", "netvalue"),
        shares.select("main_id", "channel_id", "displaylocation_id", "share"),
        ["main_id"],
        "inner",
        spread_by="dues_id",
    )
    label_args = ", ".join(
        f"coalesce(CAST({column} AS STRING), 'nan')" for column in _LABEL_PARTS
    )
    return allocations.selectExpr(
        "* EXCEPT (netvalue, share)",
        "nanvl(netvalue * coalesce(share, 1), NULL) AS basket_value",
        f"concat({label_args}) AS basket_id",
    )


@step(BASKET, after=[sync_dues, sync_items, repair_dues])
def rebuild_basket(run: Run, stored: Snapshot) -> Snapshot:
    """Overwrite the basket with allocations computed from the current dues and items."""
    shares = compute_placement_shares(read_billing_table(run, ITEMS))
    return overwrite(stored, allocate_dues(run.warehouse.read(DUES), shares))


def basket_rebuild(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rebuild the basket, allocating each installment across its deal's channels and locations."""
    return create_trial_run(spark, data_dir, DUES, ITEMS).apply(rebuild_basket).rows()


def channel_share(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each channel and location's share of its deal's proposed net value."""
    return compute_placement_shares(Inputs.of(spark, data_dir).read("stored_items"))


def reconcile_allocations(dues: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the ``allocated`` amount of dues and the item ``coverage`` for each billed deal."""
    dues_totals = (
        dues.filter("main_id IS NOT NULL")
        .groupBy("main_id")
        .agg(expr(f"{money_sum('netvalue')} AS dues_netvalue"))
    )
    item_totals = items.groupBy("main_id").agg(
        *exprs(
            f"{money_sum('netvalue')} AS total",
            f"{money_sum(f'IF({_HAS_PLACEMENT}, netvalue, NULL)')} AS placed",
            f"any({_HAS_PLACEMENT}) AS has_placed",
        )
    )
    return dues_totals.join(item_totals, "main_id", "left").selectExpr(
        "main_id",
        "dues_netvalue",
        "coalesce(total, 0) AS items_netvalue",
        "coalesce(placed, 0) AS placed_netvalue",
        "CASE WHEN has_placed IS NULL THEN 'no_items' WHEN NOT has_placed THEN 'unplaced'"
        " WHEN total = 0 THEN 'zero_total' WHEN placed = total THEN 'full'"
        " ELSE 'partial' END AS coverage",
        f"IF(has_placed, dues_netvalue * {safe_divide('placed', 'total')}, 0) AS allocated",
    )


def basket_reconciliation(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how much of each deal's dues is allocated to the basket, and why the rest is not."""
    inputs = Inputs.of(spark, data_dir)
    return reconcile_allocations(
        inputs.read("stored_dues"), inputs.read("stored_items")
    )


def build_revenue_rollup(dues: DataFrame, items: DataFrame) -> DataFrame:
    """Roll up allocated revenue by month, channel and location; ``grain`` identifies the level.

    Dues are aggregated per deal and month before allocation, which avoids building the full basket.
    Deals whose items sum to 0 have no meaningful shares and are excluded.
    """
    monthly_dues = (
        dues.filter("duedate IS NOT NULL AND netvalue IS NOT NULL")
        .groupBy("main_id", expr(f"{month_start('duedate')} AS due_month"))
        .agg(expr("sum(netvalue) AS netvalue"))
    )
    allocations = monthly_dues.join(
        compute_placement_shares(items).filter("total_netvalue != 0"), "main_id"
    )
    totals = allocations.rollup("due_month", "channel_id", "displaylocation_id").agg(
        *exprs(
            "sum(netvalue * share) AS revenue", "count(DISTINCT main_id) AS deal_count"
        )
    )
    return totals.selectExpr(
        "CASE WHEN due_month IS NULL THEN 'total' WHEN channel_id IS NULL THEN 'month'"
        " WHEN displaylocation_id IS NULL THEN 'channel' ELSE 'location' END AS grain",
        "*",
    )


def basket_revenue_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report allocated revenue by month, channel and location, with subtotals, for the dashboard."""
    inputs = Inputs.of(spark, data_dir)
    return build_revenue_rollup(inputs.read("stored_dues"), inputs.read("stored_items"))
