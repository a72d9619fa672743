"""Reports on how deals move through the sales funnels.

Step history can be heavily skewed toward one deal, so no operator here collects all of a deal's
entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm.records import get_timestamped_records
from spotledger.crm.step_log import load_history
from spotledger.functions.expressions import exprs
from spotledger.functions.times import hours_between, month_start
from spotledger.operators.absorption import compute_success_probabilities
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.timeline import build_validity_periods, with_next
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import staged

_HAS_DATE_AND_STEP = "enterdate IS NOT NULL AND pipelinestep_id IS NOT NULL"


def step_moves(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert each history entry to a transition with ``from_step``, ``to_step`` and ``hours``.

    A deal's last entry has a null ``to_step``.
    """
    entries = history.filter(_HAS_DATE_AND_STEP).select(
        "main_id", "id", "pipelinestep_id", "enterdate", *extra_columns
    )
    entries_with_next = with_next(
        entries, "main_id", "enterdate", "id", ["pipelinestep_id", "enterdate"]
    )
    return entries_with_next.selectExpr(
        "main_id",
        "pipelinestep_id AS from_step",
        "next.pipelinestep_id AS to_step",
        f"{hours_between('enterdate', 'next.enterdate')} AS hours",
        *extra_columns,
    )


def compute_step_durations(history: DataFrame) -> DataFrame:
    """Compute each step pair's transition count, durations and share of outgoing transitions."""
    transition_stats = (
        step_moves(history)
        .groupBy("from_step", "to_step")
        .agg(
            *exprs(
                "count(*) AS moves",
                "count(DISTINCT main_id) AS deal_count",
                "avg(hours) AS mean_hours",
                "max(hours) AS max_hours",
            )
        )
    )
    return transition_stats.selectExpr(
        "* EXCEPT (mean_hours, max_hours)",
        "moves / sum(moves) OVER (PARTITION BY from_step) AS move_share",
        "mean_hours",
        "max_hours",
    )


def funnel_step_durations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report transitions between funnel steps and the time spent in the step before each one."""
    return compute_step_durations(load_history(Inputs.of(spark, data_dir)))


def compute_month_end_snapshots(history: DataFrame) -> DataFrame:
    """Compute the deal count and value in each step at every month end in the history.

    Deals are pre-aggregated by step and month range. Only those totals are exploded to one row per
    month, which avoids exploding individual deals.
    """
    entries = history.filter(_HAS_DATE_AND_STEP).selectExpr(
        "*", f"{month_start('enterdate')} AS since"
    )
    latest_per_month = deduplicate_by_rank(
        entries, ["main_id", "since"], ["enterdate", "id"], ["pipelinestep_id", "value"]
    )
    until_expr = "add_months(lead(since) OVER (PARTITION BY main_id ORDER BY since), -1) AS until"
    period_totals = staged(
        latest_per_month.selectExpr("*", until_expr)
        .groupBy("pipelinestep_id", "since", "until")
        .agg(*exprs("count(*) AS deals", "sum(value) AS value"))
    )
    months_expr = "sequence(since, coalesce(until, last_month), INTERVAL '1' MONTH)"
    return (
        period_totals.withColumn(
            "last_month", period_totals.selectExpr("max(since)").scalar()
        )
        .selectExpr("*", f"explode({months_expr}) AS stock_month")
        .groupBy("stock_month", "pipelinestep_id")
        .agg(
            *exprs(
                "sum(deals) AS deal_count",
                "sum(IF(since = stock_month, deals, 0)) AS entered_in_month",
                "coalesce(sum(value), 0) AS stock_value",
            )
        )
    )


def funnel_month_end_stock(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the deal count and total value in each funnel step at every month end."""
    return compute_month_end_snapshots(load_history(Inputs.of(spark, data_dir)))


def compute_win_probabilities(history: DataFrame) -> DataFrame:
    """Compute the win probability per step. ``history`` must include each deal's ``won`` flag.

    Transitions of closed deals are modeled as a Markov chain, which handles loops and backward
    transitions.
    """
    transitions = staged(
        step_moves(history.filter("won IS NOT NULL"), "won")
        .groupBy(*exprs("from_step AS state", "to_step AS next_state"))
        .agg(
            *exprs(
                "count(*) AS moves", "count_if(to_step IS NULL AND won) AS successes"
            )
        )
    )
    state_totals = transitions.groupBy("state").agg(*exprs("sum(moves) AS moves"))
    return state_totals.join(
        compute_success_probabilities(transitions), "state"
    ).selectExpr("state AS pipelinestep_id", "moves", "probability AS win_probability")


def funnel_win_probability(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the probability that a deal in each funnel step is eventually won."""
    return compute_win_probabilities(load_history(Inputs.of(spark, data_dir)))


def build_deal_versions(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each deal's step, seller, value and outcome by edit time."""
    tracked_columns = {
        "pipelinestep_id": "pipelinestep.id",
        "responsible_id": "responsibleuser.id",
        "negotiatedvalue": "negotiatedvalue",
        "iswon": "iswon",
        "islost": "islost",
    }
    select_exprs = [f"{path} AS {name}" for name, path in tracked_columns.items()]
    records = get_timestamped_records(
        feed, "record_id", *select_exprs
    ).withColumnRenamed("id", "main_id")
    edits = deduplicate_by_rank(
        records,
        ["main_id", "edited_at"],
        [prefer_smallest("record_id")],
        list(tracked_columns),
    )
    return build_validity_periods(edits, "main_id", "edited_at", list(tracked_columns))


def deal_version_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the version history of each deal in the feed, which the deals table does not keep."""
    return build_deal_versions(Inputs.of(spark, data_dir).read("deal_feed"))
