"""Classify deals by client history and organizations by deal outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spotledger import policy
from spotledger.functions.expressions import exprs, literal
from spotledger.functions.numbers import money_sum
from spotledger.functions.times import month_start
from spotledger.operators.shape import union_all
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import update, upsert
from spotledger.tables import DEALS, ORGANIZATIONS

_DEAL_STATUS = (
    f"CASE WHEN prior_18m = 0 THEN {literal(policy.NEW_CLIENT)}"
    f" WHEN same_value_2m > 0 THEN {literal(policy.REPEATED_BUSINESS)}"
    f" WHEN season_deals = 1 THEN {literal(policy.SEASONAL_CLIENT)}"
    f" WHEN criacao_data IS NOT NULL THEN {literal(policy.RECURRING_CLIENT)} END"
)
_HISTORY_COUNTS = ("prior_18m", "same_value_2m", "season_deals")

# A prospect has only deals known not to be won. Any unknown outcome makes it an active client.
ORGANIZATION_STATUS = (
    f"CASE WHEN deal_count = 0 THEN {literal(policy.ABSENT_CLIENT)}"
    f" WHEN won_deals + unknown_deals = 0 THEN {literal(policy.PROSPECT)}"
    f" ELSE {literal(policy.ACTIVE_CLIENT)} END"
)

# Maps each count column used for the organization status to its filter condition on deals.
OUTCOME_COUNTS = {
    "deal_count": "true",
    "won_deals": "iswon",
    "unknown_deals": "iswon IS NULL",
}


def with_deal_status(deals: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``deal_status`` and the three client history counts it is derived from.

    ``prior_18m`` counts the client's deals in the 18 months before the deal date, and
    ``season_deals`` those 14 to 10 months before it. ``same_value_2m`` counts deals of equal value
    from 2 months before it onward. To match the dashboards, this includes the deal itself and later
    deals; with ``strict``, only earlier dates count. Deals without a date get nulls.

    To avoid a self-join, deals are counted per client and day, and each range is the difference of
    two running sums. Even the largest client therefore has one window row per calendar day.
    """
    client_keys = ["organization_id"]
    client_value_keys = ["organization_id", "negotiatedvalue"]
    season_count_expr = _month_range_window(
        client_keys, policy.SEASON_START_MONTHS, policy.SEASON_END_MONTHS
    )
    history_counts = _daily_counts(deals, client_keys).selectExpr(
        "* EXCEPT (count)",
        f"{_month_range_window(client_keys, policy.CLIENT_LOOKBACK_MONTHS, 0)} AS prior_18m",
        f"{season_count_expr} AS season_deals",
    )
    same_value_counts = _daily_counts(deals, client_value_keys).selectExpr(
        "* EXCEPT (count)",
        f"{_month_range_window(client_value_keys, policy.REPEAT_MONTHS, 0 if strict else None)} AS same_value_2m",
    )
    deals_with_counts = deals
    for counts, keys in (
        (history_counts, client_keys),
        (same_value_counts, client_value_keys),
    ):
        deals_with_counts = salted_join(
            deals_with_counts,
            counts,
            [*keys, "criacao_data"],
            "left",
            spread_by="main_id",
            skewed_like=deals,
        )
    return deals_with_counts.selectExpr(
        *deals.columns,
        *(
            f"nvl2(criacao_data, coalesce({name}, 0), NULL) AS {name}"
            for name in _HISTORY_COUNTS
        ),
    ).selectExpr("*", f"{_DEAL_STATUS} AS deal_status")


def with_organization_status(organizations: DataFrame, deals: DataFrame) -> DataFrame:
    """Add ``organization_status`` and the ``OUTCOME_COUNTS`` of each organization's deals."""
    outcome_counts = deals.groupBy("organization_id").agg(
        *exprs(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in OUTCOME_COUNTS.items()
            )
        )
    )
    count_exprs = [f"coalesce({name}, 0) AS {name}" for name in OUTCOME_COUNTS]
    return (
        organizations.join(outcome_counts, "organization_id", "left")
        .selectExpr(*organizations.columns, *count_exprs)
        .selectExpr("*", f"{ORGANIZATION_STATUS} AS organization_status")
    )


def deal_status(
    spark: SparkSession, data_dir: DataDir, strict: bool = False
) -> DataFrame:
    """Classify each deal as new, repeated, seasonal or recurring, with the supporting counts."""
    labeled = with_deal_status(Inputs.of(spark, data_dir).read("stored_deals"), strict)
    return labeled.select("main_id", *_HISTORY_COUNTS, "deal_status")


def deal_status_strict(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify deals, requiring an earlier deal of equal value for repeated business."""
    return deal_status(spark, data_dir, strict=True)


def organization_status(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Classify each organization as absent, prospect or active, with the supporting counts."""
    inputs = Inputs.of(spark, data_dir)
    organizations = inputs.read("stored_organizations").select("organization_id")
    return with_organization_status(organizations, inputs.read("stored_deals"))


@step(DEALS)
def label_deals(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert changed deal statuses. A null status never overwrites the stored one."""
    labeled = with_deal_status(
        stored.rows().withColumnRenamed("deal_status", "stored_status")
    )
    # Prune columns to keep the counting narrow; full rows are fetched only for changed deals.
    changes = labeled.filter(_is_status_changed("deal_status")).select(
        "main_id", "deal_status"
    )
    return upsert(stored, changes)


@step(ORGANIZATIONS)
def label_organizations(run: Run, stored: Snapshot) -> Snapshot:
    """Update the organization statuses that have changed."""
    organizations = stored.rows().withColumnRenamed(
        "organization_status", "stored_status"
    )
    labeled = with_organization_status(organizations, run.warehouse.read(DEALS))
    return update(stored, labeled.filter(_is_status_changed("organization_status")))


def refresh_statuses(run: Run) -> DataFrame:
    """Update deal and organization statuses and return the stored values."""
    deals, organizations = run.concurrently(
        run.apply, [label_deals, label_organizations]
    )
    return union_all(
        snapshot.rows().selectExpr(
            f"'{entity}' AS entity",
            f"{snapshot.table.key} AS id",
            f"{entity}_status AS status",
        )
        for entity, snapshot in (("deal", deals), ("organization", organizations))
    )


def client_status_refresh(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Write every deal and organization status to its table and return the statuses."""
    return refresh_statuses(create_trial_run(spark, data_dir, DEALS, ORGANIZATIONS))


def compute_status_breakdown(deals: DataFrame) -> DataFrame:
    """Aggregate deal count, wins and won net value by month, funnel and strict status."""
    status_totals = (
        with_deal_status(deals.filter("criacao_data IS NOT NULL"), strict=True)
        .groupBy(
            expr(f"{month_start('criacao_data')} AS deal_month"),
            "pipeline_id",
            "deal_status",
        )
        .agg(
            *exprs(
                "count(*) AS deal_count",
                "count_if(iswon) AS won_deals",
                f"{money_sum('IF(iswon, netvalue, NULL)')} AS won_netvalue",
            )
        )
    )
    total_deals_expr = "sum(deal_count) OVER (PARTITION BY deal_month, pipeline_id)"
    return status_totals.selectExpr(
        "*", f"deal_count / {total_deals_expr} AS deal_share"
    )


def client_status_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report monthly business from new, repeated, seasonal and recurring clients."""
    return compute_status_breakdown(Inputs.of(spark, data_dir).read("stored_deals"))


def _daily_counts(deals: DataFrame, keys: list[str]) -> DataFrame:
    group_keys = [*keys, "criacao_data"]
    return deals.dropna(subset=group_keys).groupBy(*group_keys).count()


def _month_range_window(
    keys: list[str], start_months: int, end_months: int | None
) -> str:
    """Build a SQL window expression that counts deals in a range relative to each row's date.

    The range runs from ``start_months`` before the date (inclusive) to ``end_months`` before it
    (exclusive). It has no upper bound if ``end_months`` is None.
    """

    def count_since(months: int) -> str:
        return (
            f"sum(count) OVER (PARTITION BY {', '.join(keys)} ORDER BY criacao_data DESC"
            f" RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '{months}' MONTH FOLLOWING)"
        )

    return count_since(start_months) + (
        "" if end_months is None else f" - {count_since(end_months)}"
    )


def _is_status_changed(status_column: str) -> str:
    return f"{status_column} IS NOT NULL AND {status_column} IS DISTINCT FROM stored_status"
