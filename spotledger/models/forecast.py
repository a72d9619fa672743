"""Forecast monthly billing per channel.

Each channel's time series is short and noisy, so the candidate models are simple: a moving average
plus a weighted linear trend. Each candidate is backtested across all channels, and the one with
the lowest total absolute error produces the forecast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spotledger.billing.receivables import compute_monthly_billing
from spotledger.functions.expressions import exprs, literal
from spotledger.functions.numbers import money_sum
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import staged

DEFAULT_FIRST_MONTH = date(2024, 10, 1)

# Parameter grid for the candidate models: lookback window and trend weight.
_WINDOW_MONTHS = (6, 12, 18, 24)
_TREND_WEIGHTS = (0.0, 0.5, 1.0)

_BACKTEST_MONTHS = 12
_BASELINE_MONTHS = 12


def forecast_billing(
    billing: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Forecast ``horizon`` months of billing for each channel billed before ``first_month``.

    ``billing`` is the output of ``compute_monthly_billing``. The result contains the ``forecast``,
    the ``actual`` value and the ``baseline``, a trailing 12-month mean.
    """
    series = staged(_build_monthly_series(billing, first_month, horizon))
    forecasts = _build_candidate_forecasts(series, horizon)
    backtest_errors = (
        forecasts.filter(
            f"offset >= -{_BACKTEST_MONTHS + horizon} AND offset + ahead < 0"
        )
        .groupBy("candidate")
        .agg(*exprs("sum(CAST(abs(forecast - actual) AS DECIMAL(30, 2))) AS error"))
    )
    best_candidate = backtest_errors.selectExpr(
        "min(struct(error, candidate)).candidate"
    ).scalar()
    return (
        forecasts.withColumn("best", best_candidate)
        .filter("offset = -1 AND candidate = best")
        .selectExpr(
            "channel_id",
            f"add_months({literal(first_month)}, ahead - 1) AS forecast_month",
            "actual",
            "baseline",
            "forecast",
        )
    )


def revenue_forecast(
    spark: SparkSession, data_dir: DataDir, first_month: date = DEFAULT_FIRST_MONTH
) -> DataFrame:
    """Return a three-month billing forecast for each channel, alongside the actuals."""
    inputs = Inputs.of(spark, data_dir)
    billing = compute_monthly_billing(
        inputs.read("stored_dues"), inputs.read("stored_deals")
    )
    return forecast_billing(billing, first_month)


def _build_monthly_series(
    billing: DataFrame, first_month: date, horizon: int
) -> DataFrame:
    """Build a gap-filled ``billed`` series per channel by month ``offset`` from ``first_month``."""
    offsets = (
        f"sequence(-{max(_WINDOW_MONTHS) + _BACKTEST_MONTHS + horizon}, {horizon - 1})"
    )
    billed_offset = (
        f"int(months_between(month, {literal(first_month)})) AS billed_offset"
    )
    channel_billing = billing.filter("channel_id IS NOT NULL").selectExpr(
        "*", billed_offset
    )
    return (
        channel_billing.selectExpr("*", f"explode({offsets}) AS offset")
        .groupBy("channel_id", "offset")
        .agg(
            *exprs(
                f"{money_sum('IF(offset = billed_offset, billed, NULL)')} AS billed",
                "min(billed_offset) < 0 AS has_history",
            )
        )
        .filter("has_history")
    )


def _build_candidate_forecasts(series: DataFrame, horizon: int) -> DataFrame:
    """Compute each candidate's forecasts from every month end, for each month ``ahead``."""
    window_spec = "PARTITION BY channel_id ORDER BY offset"

    def trailing_window(months: int) -> str:
        return f"OVER ({window_spec} ROWS {months - 1} PRECEDING)"

    fit_structs = ", ".join(
        f"struct({span} AS span, avg(double(billed)) {trailing_window(span)} AS level,"
        f" regr_slope(double(billed), offset) {trailing_window(span)} AS slope)"
        for span in _WINDOW_MONTHS
    )
    actual_structs = ", ".join(
        f"struct({step} AS ahead, lead(billed, {step}) OVER ({window_spec}) AS actual)"
        for step in range(1, horizon + 1)
    )
    fitted = series.selectExpr(
        "channel_id",
        "offset",
        f"double(sum(billed) {trailing_window(_BASELINE_MONTHS)}) / {_BASELINE_MONTHS} AS baseline",
        f"array({fit_structs}) AS fits",
        f"array({actual_structs}) AS outcomes",
    )
    return (
        fitted.selectExpr("* EXCEPT (fits)", "inline(fits)")
        .selectExpr("* EXCEPT (outcomes)", "inline(outcomes)")
        .selectExpr("*", f"explode(array{_TREND_WEIGHTS}) AS trend_share")
        .selectExpr(
            "*",
            "struct(trend_share, span) AS candidate",
            "greatest(level + trend_share * slope * ((span - 1) / 2 + ahead), 0) AS forecast",
        )
    )
