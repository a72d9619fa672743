"""Run two consecutive full syncs on one warehouse, as a scheduler would.

Each run merges only the records in its own interval, and the warehouse does not track rows deleted
by the repair or dropped by a sync. As a result, a deleted due that is redelivered is reinserted
from that delivery alone and goes through the repair again, and a line that arrives one run before
its deal is lost. Each run's report counts those lines, and the ``late_lines`` job recovers them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.expressions import exprs, literal, is_in
from spotledger.functions.numbers import money_sum
from spotledger.operators.merge import (
    get_new_rows,
    prune_to_incoming_keys,
    filter_by_keys,
)
from spotledger.operators.shape import union_all
from spotledger.plans.full_sync import get_rows_for_totals, sync_everything
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir
from spotledger.storage.scratch import staged, stage_if_large
from spotledger.tables import DEALS, DUES, ITEMS, PROPOSALS

DEFAULT_CUTOFF = datetime(2025, 6, 10)

_NET_VALUE_TABLES = (DEALS, DUES, PROPOSALS, ITEMS)


def sync_twice(first_run: Run, second_run: Run) -> DataFrame:
    """Execute both runs and return each table's row counts and net value after each run.

    ``reinserted`` counts dues deleted by the first run and inserted by the second; ``revived``
    counts those that the second run retained. Raises ``RuntimeError`` as soon as a run fails.
    """
    first_totals = _compute_totals(1, _sync_and_measure(first_run))
    # The first totals read pinned versions, so they can be computed while the second run writes.
    first_totals, second_metrics = first_run.together(
        lambda: staged(first_totals), lambda: _sync_and_measure(second_run)
    )
    return first_totals.union(
        _compute_totals(
            2, union_all([second_metrics, _find_reinserted_dues(second_run)])
        )
    )


def second_full_sync(
    spark: SparkSession, data_dir: DataDir, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Sync records that arrived before ``cut``, then the rest, and return table totals per run."""
    trial_run = create_trial_run(spark, data_dir)
    intervals = trial_run.inputs.during(until=cut), trial_run.inputs.during(since=cut)
    return sync_twice(*(Run(inputs, trial_run.warehouse) for inputs in intervals))


def _sync_and_measure(run: Run) -> DataFrame:
    """Run a full sync and return the union of its table row counts and resulting net values."""
    row_counts = sync_everything(run)
    run.report.raise_if_failed()
    net_values = [
        get_rows_for_totals(run, table).selectExpr(
            f"{literal(table.name)} AS table_name", "netvalue"
        )
        for table in _NET_VALUE_TABLES
    ]
    return union_all([row_counts, *net_values])


def _compute_totals(run_no: int, metrics: DataFrame) -> DataFrame:
    has_net_value = is_in("table_name", (table.name for table in _NET_VALUE_TABLES))
    is_revived = "is_revived" if "is_revived" in metrics.columns else "boolean(NULL)"
    totals = metrics.groupBy("table_name").agg(
        *exprs(
            "sum(rows_before) AS rows_before",
            "sum(rows_after) AS rows_after",
            f"IF({has_net_value}, {money_sum('netvalue')}, NULL) AS netvalue",
            f"count({is_revived}) AS reinserted",
            f"count_if({is_revived}) AS revived",
        )
    )
    return totals.selectExpr(f"{run_no} AS run_no", "*")


def _find_reinserted_dues(run: Run) -> DataFrame:
    """Return dues deleted by the last repair before this run and reinserted by this run's sync."""
    current_snapshot = run.warehouse.open(DUES)
    # A repair commit immediately follows its sync commit.
    previous_sync, previous_repair, current_sync, current_repair = (
        run.warehouse.open(DUES, repair.version - version_offset)
        for repair in (run.state_before(current_snapshot), current_snapshot)
        for version_offset in (1, 0)
    )
    # Only dues written by this sync can be reinserts, so the full tables only need key filtering.
    written_keys = current_sync.written_since(previous_repair).select(DUES.key)
    inserted_keys = get_new_rows(previous_repair.rows(), written_keys, DUES.key)
    previous_keys = previous_sync.rows().select(DUES.key)
    reinserted = stage_if_large(filter_by_keys(previous_keys, inserted_keys, DUES.key))
    retained = prune_to_incoming_keys(
        current_repair.rows(), reinserted, DUES.key
    ).selectExpr(DUES.key, "true AS is_kept")
    return reinserted.join(retained, DUES.key, "left").selectExpr(
        f"{literal(DUES.name)} AS table_name", "is_kept IS NOT NULL AS is_revived"
    )
