"""Deduplicate installments that were saved more than once under different ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Step
from spotledger.sources.inputs import DataDir
from spotledger.storage.scratch import staged
from spotledger.storage.writes import overwrite
from spotledger.tables import DUES

# Columns that identify a payment. The deal id is excluded because dues get copied between deals.
# The highest-cardinality column comes first, since a sort compares the others only on ties.
PAYMENT_DEDUP_KEYS = ("value", "netvalue", "duedate", "paymentdate", "channel_id")

# Prefer a null registration date, then the latest registration date, then the smallest id.
DEDUP_ORDER = ("registerdate IS NULL", "registerdate", prefer_smallest("dues_id"))


def deduplicate_payments(dues: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Keep one due per payment, with ``totals`` aggregated over its whole duplicate group."""
    return deduplicate_by_rank(
        dues, PAYMENT_DEDUP_KEYS, DEDUP_ORDER, DUES.columns, totals
    )


def deduplicate_payments_with_counts(
    dues: DataFrame, /, **conditions: str
) -> DataFrame:
    """Keep one due per payment, with conditional counts over its duplicate group.

    Each named condition adds two counts, both including the retained row: ``<name>`` over the whole
    group and ``<name>_in_deal`` over the rows in the retained row's deal. Deduplicating per deal
    first yields the second count without joining the retained rows back to their duplicates.
    """
    in_deal_columns = [f"{name}_in_deal" for name in conditions]
    deduped_per_deal = deduplicate_by_rank(
        dues,
        [*PAYMENT_DEDUP_KEYS, "main_id"],
        DEDUP_ORDER,
        dues.columns,
        [
            f"count_if({condition}) AS {name}_in_deal"
            for name, condition in conditions.items()
        ],
    )
    total_exprs = [f"sum({name}_in_deal) AS {name}" for name in conditions]
    return deduplicate_by_rank(
        deduped_per_deal,
        PAYMENT_DEDUP_KEYS,
        DEDUP_ORDER,
        [*dues.columns, *in_deal_columns],
        total_exprs,
    )


def remove_duplicate_dues(run: Run) -> DataFrame:
    """Deduplicate the dues table and return the retained dues with counts of removed duplicates."""
    deduped_dues = staged(
        deduplicate_payments_with_counts(run.warehouse.read(DUES), copies="true")
    )
    run.apply(
        Step(
            "remove_repeated_dues",
            DUES,
            lambda _, stored: overwrite(stored, deduped_dues),
        )
    )
    return deduped_dues.selectExpr(
        "dues_id",
        "main_id",
        "copies - 1 AS removed",
        "copies - copies_in_deal AS removed_other_deal",
    )


def dues_dedup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the deduplicated installments with the number of duplicates removed for each."""
    return remove_duplicate_dues(create_trial_run(spark, data_dir, DUES))
