"""Mirror the sales sheet to the sales table, including deletes."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.expressions import exprs, literal
from spotledger.operators.mirror import build_mirror_states, with_presence
from spotledger.operators.shape import union_all
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sales.relabel import RelabelRules
from spotledger.sales.sheet import build_sales_rows, screen_sheet
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import staged, stage_if_large
from spotledger.storage.warehouse import Snapshot
from spotledger.tables import SALES

# Metadata key for the sales table's high-water mark: the timestamp of the last applied pull.
LAST_PULL_KEY = "last_pull"


@step(SALES)
def mirror_sales(run: Run, stored: Snapshot) -> Snapshot:
    """Apply all new pulls in chronological order, in a single pass.

    The stored table is the baseline for the first new pull. A pull with no valid rows is a no-op,
    so a sheet that failed to load cannot wipe the table.
    """
    sheet_df = get_new_pulls(run, stored)
    last_pull = _last_pull_literal(stored)
    pulls_df = staged(
        build_sales_rows(sheet_df, run.inputs, run.report).select(
            *SALES.columns, "pulled_at"
        )
    )
    baseline_df = stored.rows().selectExpr("*", f"{last_pull} AS pulled_at")
    states_df = staged(
        build_mirror_states(union_all([baseline_df, pulls_df]), SALES.key, "pulled_at")
    )

    snapshot, pull_counts = run.together(
        lambda: stored.replaced(states_df.filter("is_current")),
        lambda: count_changes_per_pull(states_df)
        .filter(f"pulled_at > {last_pull}")
        .collect(),
    )
    totals = Counter(inserted=0, updated=0, deleted=0)
    for row in sorted(pull_counts):
        counts = {name: row[name] for name in totals}
        run.report.operation("mirror_sales", f"pull of {row.pulled_at}", counts)
        totals.update(counts)
        snapshot = snapshot.marked(LAST_PULL_KEY, row.pulled_at.isoformat())
    return snapshot.counted(dict(totals))


def get_new_pulls(run: Run, stored: Snapshot) -> DataFrame:
    """Return the rows of pulls that have not yet been applied to the sales table."""
    return run.inputs.read("sales_sheet").filter(
        f"pulled_at > {_last_pull_literal(stored)}"
    )


def count_changes_per_pull(states_df: DataFrame) -> DataFrame:
    """Count inserts, updates and deletes per pull in the output of ``build_mirror_states``."""
    events_df = states_df.selectExpr(
        "stack(2, pulled_at, change_type, removed_at, 'delete') AS (pulled_at, change_type)"
    )
    return (
        events_df.filter("pulled_at IS NOT NULL")
        .groupBy("pulled_at")
        .agg(
            *exprs(
                "count_if(change_type = 'insert') AS inserted",
                "count_if(change_type = 'update') AS updated",
                "count_if(change_type = 'delete') AS deleted",
            )
        )
    )


def sales_mirror_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the sales table after applying the inserts, updates and deletes of every pull."""
    return create_trial_run(spark, data_dir).apply(mirror_sales).rows()


def find_deleted_sales(sheet_df: DataFrame, rules: RelabelRules) -> DataFrame:
    """Return the sales deleted by each pull, with the pull in which they reappear, if any."""
    sales_df = screen_sheet(sheet_df, rules).filter("reason IS NULL")
    sale_keys_df = sales_df.select("sale_id", "pulled_at").distinct()
    return (
        with_presence(stage_if_large(sale_keys_df), "sale_id", "pulled_at")
        .filter("removed_at IS NOT NULL")
        .selectExpr(
            "removed_at AS pulled_at", "sale_id", "seen_again_at AS returned_at"
        )
    )


def sales_mirror_deletes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the sales rows deleted by each pull of the sheet, and whether they reappear."""
    inputs = Inputs.of(spark, data_dir)
    return find_deleted_sales(
        inputs.read("sales_sheet"), RelabelRules.load(inputs.read("relabel_rules"))
    )


def _last_pull_literal(stored: Snapshot) -> str:
    return literal(
        datetime.fromisoformat(stored.marks.get(LAST_PULL_KEY, "0001-01-01"))
    )
