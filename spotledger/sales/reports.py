"""Reports on the current sales sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.billing.receivables import compute_monthly_billing
from spotledger.functions.expressions import exprs
from spotledger.functions.numbers import money_sum, safe_divide
from spotledger.functions.text import empty_to_null
from spotledger.functions.times import parse_sheet_month
from spotledger.operators.shape import union_all
from spotledger.plans.report import RunReport
from spotledger.sales.sheet import LABELS, get_latest_pull, build_sales_rows
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.tables import SALES


def compute_target_attainment(sales_df: DataFrame) -> DataFrame:
    """Aggregate target and actual sales by month and seller, with year-to-date totals."""
    monthly_df = (
        _with_month(sales_df)
        .groupBy("sales_month", "user_id")
        .agg(
            *exprs(
                f"{money_sum('meta')} AS meta", f"{money_sum('realizado')} AS realizado"
            )
        )
    )
    ytd_window = "PARTITION BY user_id, year(sales_month) ORDER BY sales_month"
    return monthly_df.selectExpr(
        "*",
        f"{money_sum('meta', over=ytd_window)} AS meta_ytd",
        f"{money_sum('realizado', over=ytd_window)} AS realizado_ytd",
        f"{safe_divide('realizado', 'meta')} AS attainment",
    )


def sales_target_attainment(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report monthly and year-to-date sales against target for each seller."""
    return compute_target_attainment(_read_current_sales(Inputs.of(spark, data_dir)))


def reconcile_sales_with_billing(
    sales_df: DataFrame, dues_df: DataFrame, deals_df: DataFrame
) -> DataFrame:
    """Compare sheet sales with the dues of won deals. The total is null for a side with no rows."""
    reported_df = _with_month(sales_df).selectExpr(
        "sales_month", "channel_id", "coalesce(realizado, 0) AS reported"
    )
    billed_df = compute_monthly_billing(dues_df, deals_df).withColumnRenamed(
        "month", "sales_month"
    )
    totals_df = (
        union_all([reported_df, billed_df])
        .groupBy("sales_month", "channel_id")
        .agg(
            *exprs(
                "CAST(sum(reported) AS DECIMAL(28, 2)) AS sheet_value",
                "CAST(sum(billed) AS DECIMAL(28, 2)) AS dues_value",
            )
        )
    )
    difference_expr = "coalesce(sheet_value, 0) - coalesce(dues_value, 0)"
    return totals_df.selectExpr(
        "*", f"CAST({difference_expr} AS DECIMAL(28, 2)) AS difference"
    )


def sheet_vs_dues(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile sheet sales with the installments of won deals, by month and channel."""
    inputs = Inputs.of(spark, data_dir)
    return reconcile_sales_with_billing(
        _read_current_sales(inputs),
        inputs.read("stored_dues"),
        inputs.read("stored_deals"),
    )


def find_unmatched_labels(sales_df: DataFrame) -> DataFrame:
    """Return the labels with no lookup match, with their row counts and sales totals."""
    stack_args = ", ".join(
        f"'{kind}', {empty_to_null(label_col)}, {kind}_id"
        for kind, label_col in LABELS.items()
    )
    unpivot_expr = f"stack({len(LABELS)}, {stack_args}) AS (lookup_kind, label, found)"
    return (
        sales_df.selectExpr("realizado", unpivot_expr)
        .filter("found IS NULL")
        .groupBy("lookup_kind", "label")
        .agg(*exprs("count(*) AS row_count", f"{money_sum('realizado')} AS realizado"))
    )


def sales_unmatched_labels(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report unmatched seller, platform and pipeline labels, with the sales left unassigned."""
    return find_unmatched_labels(_read_sheet_sales(Inputs.of(spark, data_dir)))


def _read_current_sales(inputs: Inputs) -> DataFrame:
    return (
        inputs.warehouse.read(SALES) if inputs.warehouse else _read_sheet_sales(inputs)
    )


def _read_sheet_sales(inputs: Inputs) -> DataFrame:
    # No report uses these columns, but Spark cannot prune them through the whole-row deduplication.
    unused_cols = ("area_negocio", "produto", "negocio", "origem", "porcentagem")
    return build_sales_rows(
        get_latest_pull(inputs.read("sales_sheet")).drop(*unused_cols),
        inputs,
        RunReport(),
    )


def _with_month(sales_df: DataFrame) -> DataFrame:
    with_month_df = sales_df.selectExpr(
        "*", f"{parse_sheet_month('mes_ano')} AS sales_month"
    )
    return with_month_df.filter("sales_month IS NOT NULL")
