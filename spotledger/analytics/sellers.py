"""Seller performance and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spotledger.crm.activities import load_activities
from spotledger.crm.deals import OUTCOME
from spotledger.functions.expressions import exprs
from spotledger.functions.numbers import money_sum, safe_divide
from spotledger.functions.times import month_start
from spotledger.sources.inputs import DataDir, Inputs, deduplicate_lookup


def build_scorecard(deals: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate deals per seller and year, and rank sellers within their team by won net value.

    ``users`` must have one row per ``user_id``. Sellers without a team are ranked as one group.
    """
    yearly_stats = (
        deals.filter("responsible_id IS NOT NULL AND criacao_data IS NOT NULL")
        .groupBy(*exprs("responsible_id AS user_id", "year(criacao_data) AS deal_year"))
        .agg(
            *exprs(
                "count(*) AS deal_count",
                "count_if(iswon) AS won_deals",
                f"count_if(NOT {OUTCOME}) AS lost_deals",
                "count(DISTINCT organization_id) AS client_count",
                f"{money_sum('IF(iswon, netvalue, NULL)')} AS won_netvalue",
            )
        )
    )
    return yearly_stats.join(
        users.select("user_id", "equipe_id"), "user_id", "left"
    ).selectExpr(
        "user_id",
        "deal_year",
        "equipe_id",
        "* EXCEPT (user_id, deal_year, equipe_id)",
        f"{safe_divide('won_deals', 'won_deals + lost_deals')} AS win_rate",
        "rank() OVER (PARTITION BY deal_year, equipe_id ORDER BY won_netvalue DESC) AS team_rank",
    )


def executive_scorecard(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each seller's won and lost deals per year, with their rank within the team."""
    inputs = Inputs.of(spark, data_dir)
    users = deduplicate_lookup(inputs.lookup("user"), "user_id", "equipe_id")
    return build_scorecard(inputs.read("stored_deals"), users)


def count_monthly_activities(activities: DataFrame) -> DataFrame:
    """Count activities per seller and month. Each row must include its deal's ``won`` flag."""
    activity_month = expr(f"{month_start('startdate')} AS activity_month")
    return activities.groupBy("user_id", activity_month).agg(
        *exprs(
            "count(*) AS activity_count",
            "count_if(isdone) AS done_count",
            "count(checkin_date) AS checkin_count",
            "count(DISTINCT organization_id) AS client_count",
            "count(DISTINCT main_id) AS deal_count",
            "count(DISTINCT main_id) FILTER (WHERE won) AS won_deals",
        )
    )


def activity_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report each seller's monthly planned, done and checked-in activities and related won deals."""
    required_columns = [
        "main_id",
        "organization_id",
        "user_id",
        "startdate",
        "isdone",
        "checkin_date",
    ]
    return count_monthly_activities(
        load_activities(Inputs.of(spark, data_dir), required_columns)
    )
