"""Accounts receivable reports: monthly billing, aging and payment delays."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spotledger.functions.expressions import exprs, literal
from spotledger.functions.numbers import money_sum
from spotledger.functions.times import month_start
from spotledger.sources.inputs import DataDir, Inputs

DEFAULT_REPORTING_DATE = date(2025, 4, 1)

# Maximum days overdue (inclusive) for each aging bucket.
AGING_BUCKETS = {"not_due": 0, "1_30": 30, "31_60": 60, "61_90": 90}

DELAY_PERCENTILES = (50, 90, 99)


def compute_monthly_billing(dues: DataFrame, deals: DataFrame) -> DataFrame:
    """Sum the net value of won deals' dated dues as ``billed``, per ``month`` and channel."""
    # Pre-aggregate per deal so that a deal with millions of dues does not skew the join.
    per_deal = (
        dues.filter("duedate IS NOT NULL")
        .groupBy("main_id", expr(f"{month_start('duedate')} AS month"), "channel_id")
        .agg(expr("sum(netvalue) AS netvalue"))
    )
    return (
        per_deal.join(deals.filter("iswon"), "main_id", "left_semi")
        .groupBy("month", "channel_id")
        .agg(expr(f"{money_sum('netvalue')} AS billed"))
    )


def build_aging_report(dues: DataFrame, deals: DataFrame, as_of: date) -> DataFrame:
    """Aggregate the dues of won deals that were unpaid on ``as_of``, by client and aging bucket."""
    as_of_sql = literal(as_of)
    bucket_cases = " ".join(
        f"WHEN datediff({as_of_sql}, duedate) <= {days} THEN '{bucket}'"
        for bucket, days in AGING_BUCKETS.items()
    )
    bucket_expr = f"CASE WHEN duedate IS NULL THEN 'undated' {bucket_cases} ELSE 'over_90' END AS age_band"
    per_deal = (
        dues.filter(f"paymentdate IS NULL OR paymentdate > {as_of_sql}")
        .groupBy("main_id", expr(bucket_expr))
        .agg(
            *exprs(
                "count(*) AS dues",
                "sum(netvalue) AS netvalue",
                "min(duedate) AS oldest",
            )
        )
    )
    return (
        per_deal.join(
            deals.filter("iswon").select("main_id", "organization_id"), "main_id"
        )
        .groupBy("organization_id", "age_band")
        .agg(
            *exprs(
                "sum(dues) AS dues_count",
                "count(*) AS deal_count",
                f"{money_sum('netvalue')} AS netvalue",
                "min(oldest) AS oldest_duedate",
            )
        )
    )


def receivables_aging(
    spark: SparkSession, data_dir: DataDir, as_of: date = DEFAULT_REPORTING_DATE
) -> DataFrame:
    """Summarize each client's unpaid installments by aging bucket."""
    inputs = Inputs.of(spark, data_dir)
    return build_aging_report(
        inputs.read("stored_dues"), inputs.read("stored_deals"), as_of
    )


def compute_delay_percentiles(dues: DataFrame) -> DataFrame:
    """Compute percentiles of the days from due date to payment, per channel and year.

    Delays are whole days, so a histogram is as compact as a quantile sketch and is exact.
    """
    derived_columns = exprs(
        "year(duedate) AS due_year", "datediff(paymentdate, duedate) AS delay"
    )
    histogram = (
        dues.filter("duedate IS NOT NULL AND paymentdate IS NOT NULL")
        .groupBy("channel_id", *derived_columns)
        .count()
    )
    partition_clause = "PARTITION BY channel_id, due_year"
    cumulative_counts = histogram.selectExpr(
        "*",
        f"sum(count) OVER ({partition_clause} ORDER BY delay) AS reached",
        f"sum(count) OVER ({partition_clause}) AS total",
    )
    percentile_exprs = [
        f"min(CAST(delay AS BIGINT)) FILTER (WHERE reached * 100 >= total * {p}) AS p{p}_days"
        for p in DELAY_PERCENTILES
    ]
    return cumulative_counts.groupBy("channel_id", "due_year").agg(
        *exprs("sum(count) AS dues_count", *percentile_exprs)
    )


def approx_payment_delay_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the median and tail percentiles of payment delays per channel and year."""
    return compute_delay_percentiles(Inputs.of(spark, data_dir).read("stored_dues"))
