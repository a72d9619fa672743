"""Client reports: top clients, cohort retention and active client counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spotledger import policy
from spotledger.functions.expressions import exprs
from spotledger.functions.numbers import money_sum
from spotledger.functions.times import month_start
from spotledger.sources.inputs import DataDir, Inputs

_HAS_CLIENT_AND_DATE = "organization_id IS NOT NULL AND criacao_data IS NOT NULL"

# Each HyperLogLog sketch has 2^14 registers, giving a standard error of 0.8%.
_SKETCH_PRECISION = 14


def filter_purchases(deals: DataFrame) -> DataFrame:
    """Return won deals that have a client and a creation date."""
    return deals.filter(f"iswon AND {_HAS_CLIENT_AND_DATE}")


def get_top_clients(
    items: DataFrame, deals: DataFrame, organizations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` clients per year and channel, ranked by net value of won items."""
    deal_totals = (
        items.filter("channel_id IS NOT NULL AND NOT isgroupingproduct")
        .groupBy("main_id", "channel_id")
        .agg(expr("sum(netvalue) AS netvalue"))
    )
    purchases = filter_purchases(deals).selectExpr(
        "main_id", "organization_id", "year(criacao_data) AS deal_year"
    )
    client_totals = (
        deal_totals.join(purchases, "main_id")
        .groupBy("deal_year", "channel_id", "organization_id")
        .agg(*exprs(f"{money_sum('netvalue')} AS netvalue", "count(*) AS deal_count"))
    )
    # Spark pushes the rank limit down into each task before the shuffle.
    rank_window = (
        "PARTITION BY deal_year, channel_id ORDER BY netvalue DESC, organization_id"
    )
    rank_columns = ["deal_year", "channel_id", "client_rank"]
    return (
        client_totals.selectExpr(
            "*", f"row_number() OVER ({rank_window}) AS client_rank"
        )
        .filter(f"client_rank <= {top_n}")
        .join(
            organizations.select("organization_id", "name"), "organization_id", "left"
        )
        .select(*rank_columns, "organization_id", "name", "netvalue", "deal_count")
    )


def top_clients_per_channel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the top ten clients per channel and year by net value of won items."""
    read = Inputs.of(spark, data_dir).read
    return get_top_clients(
        read("stored_items"), read("stored_deals"), read("stored_organizations")
    )


def compute_cohort_retention(deals: DataFrame) -> DataFrame:
    """Compute client retention and net value by first-purchase quarter and quarters elapsed."""
    quarterly_totals = (
        filter_purchases(deals)
        .groupBy("organization_id", expr("trunc(criacao_data, 'QUARTER') AS quarter"))
        .agg(expr("sum(netvalue) AS netvalue"))
        .selectExpr(
            "*", "min(quarter) OVER (PARTITION BY organization_id) AS cohort_quarter"
        )
    )
    quarters_since = (
        "CAST(months_between(quarter, cohort_quarter) / 3 AS INT) AS quarters_since"
    )
    cohorts = quarterly_totals.groupBy("cohort_quarter", expr(quarters_since)).agg(
        *exprs("count(*) AS active_clients", f"{money_sum('netvalue')} AS netvalue")
    )
    # Every member of a cohort is active in its first quarter, so the maximum is the cohort size.
    return cohorts.selectExpr(
        "* EXCEPT (netvalue)",
        "max(active_clients) OVER (PARTITION BY cohort_quarter) AS cohort_size",
        "netvalue",
    ).selectExpr("*", "active_clients / cohort_size AS retention")


def client_cohort_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how many of each quarter's first-time buyers buy again in later quarters."""
    return compute_cohort_retention(Inputs.of(spark, data_dir).read("stored_deals"))


def estimate_rolling_clients(
    deals: DataFrame, lookback_months: int = policy.CLIENT_LOOKBACK_MONTHS
) -> DataFrame:
    """Count deals and estimate distinct clients per funnel over the trailing ``lookback_months``.

    Only months with at least one deal are reported. Deals are scanned once to build a HyperLogLog
    sketch per funnel and month, and only the sketches are exploded into the rolling windows.
    """
    sketch_expr = f"hll_sketch_agg(organization_id, {_SKETCH_PRECISION}) AS clients"
    monthly_sketches = (
        deals.filter(_HAS_CLIENT_AND_DATE)
        .groupBy("pipeline_id", expr(f"{month_start('criacao_data')} AS month"))
        .agg(*exprs("count(*) AS deals", sketch_expr))
    )
    rolling_counts = (
        monthly_sketches.selectExpr(
            "*", f"explode(sequence(0, {lookback_months - 1})) AS age"
        )
        .groupBy(expr("add_months(month, age) AS report_month"), "pipeline_id")
        .agg(
            *exprs(
                "sum(deals) AS deal_count",
                "hll_sketch_estimate(hll_union_agg(clients)) AS active_clients",
                "min(age) AS youngest",
            )
        )
    )
    return (
        rolling_counts.selectExpr(
            "*", "min(youngest) OVER (PARTITION BY report_month) = 0 AS has_deals"
        )
        .filter("has_deals")
        .drop("youngest", "has_deals")
    )


def approx_active_clients(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the approximate distinct client count per funnel over the trailing 18 months."""
    return estimate_rolling_clients(Inputs.of(spark, data_dir).read("stored_deals"))
