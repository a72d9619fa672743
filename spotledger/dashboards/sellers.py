"""Monthly seller metrics: activities, funnel movement, wins, targets and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger import tables
from spotledger.functions.expressions import exprs
from spotledger.functions.numbers import money_sum
from spotledger.functions.times import month_start, parse_sheet_month
from spotledger.operators.shape import union_all
from spotledger.plans.full_sync import run_trial_sync
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.warehouse import Warehouse


def build_monthly_seller_metrics(warehouse: Warehouse) -> DataFrame:
    """Aggregate step history, activities, wins, sales and basket revenue by seller and month.

    History entries are attributed to the deal's current owner, and revenue includes only won deals.
    Rows with a null month are dropped, and rows with a null seller form one group. The sources are
    unioned and aggregated rather than joined to each other. History and basket rows are
    pre-aggregated by deal and month before being joined to deals.
    """
    deals = warehouse.read(tables.DEALS)
    step_counts = (
        warehouse.read(tables.STEP_HISTORY)
        .groupBy(*exprs("main_id", f"{month_start('enterdate')} AS report_month"))
        .agg(*exprs("count(*) AS entries"))
        .join(
            deals.selectExpr("main_id", "responsible_id AS user_id"), "main_id", "left"
        )
    )
    activities = warehouse.read(tables.ACTIVITIES).selectExpr(
        "user_id",
        f"{month_start('startdate')} AS report_month",
        "activity_id",
        "isdone",
    )
    won_deals = deals.filter("iswon").selectExpr(
        "main_id",
        "responsible_id AS user_id",
        f"{month_start('windate')} AS report_month",
        "iswon",
    )
    sales = warehouse.read(tables.SALES).selectExpr(
        "user_id",
        f"{parse_sheet_month('mes_ano')} AS report_month",
        "meta",
        "realizado",
    )
    revenue = (
        warehouse.read(tables.BASKET)
        .filter("abs(basket_value) < double('Infinity')")
        .groupBy(
            *exprs("main_id", "user_id", f"{month_start('duedate')} AS report_month")
        )
        .agg(*exprs("sum(basket_value) AS revenue"))
        .join(won_deals, "main_id", "left_semi")
    )
    monthly_metrics = (
        union_all([step_counts, activities, won_deals, sales, revenue])
        .filter("report_month IS NOT NULL")
        .groupBy("user_id", "report_month")
        .agg(
            *exprs(
                "coalesce(sum(entries), 0) AS step_entries",
                "count(entries) AS deals_moved",
                "count(activity_id) AS activity_count",
                "count_if(isdone) AS done_count",
                "count(iswon) AS won_deals",
                f"{money_sum('meta')} AS meta",
                f"{money_sum('realizado')} AS realizado",
                "coalesce(sum(revenue), 0) AS revenue",
            )
        )
    )
    user_teams = warehouse.read(tables.USERS).select("user_id", "equipe_id")
    return monthly_metrics.join(user_teams, "user_id", "left").select(
        "user_id", "report_month", "equipe_id", *monthly_metrics.columns[2:]
    )


def warehouse_seller_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return monthly seller metrics, running a full sync first if there is no warehouse."""
    inputs = Inputs.of(spark, data_dir)
    return build_monthly_seller_metrics(
        inputs.warehouse or run_trial_sync(spark, inputs).warehouse
    )
