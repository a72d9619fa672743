"""Full sync pipeline: load all sources into their tables, repair the dues, rebuild the basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.billing.basket import rebuild_basket
from spotledger.billing.dues import sync_dues
from spotledger.billing.repair import read_billing_table, repair_dues
from spotledger.crm import dimensions
from spotledger.crm.activities import sync_activities, sync_activity_types
from spotledger.crm.deals import sync_deals
from spotledger.crm.organizations import sync_organizations
from spotledger.crm.proposals import sync_items, sync_proposals
from spotledger.crm.step_log import append_step_logs
from spotledger.crm.users import sync_teams, sync_users
from spotledger.datatypes import BIGINT, STRING, fields, struct
from spotledger.functions.expressions import exprs, literal
from spotledger.operators.shape import create_local_df, union_all
from spotledger.plans.accounting import accounted, get_outcome_counts
from spotledger.plans.opening import initialize_table, create_trial_run
from spotledger.plans.run import Run, Step
from spotledger.sales.mirror import mirror_sales
from spotledger.sources.inputs import DataDir
from spotledger.storage.warehouse import Snapshot, Table
from spotledger.tables import ACTIVITIES, BASKET, DEALS, DUES, ITEMS, STEP_HISTORY

# Listed in commit order: each table becomes visible after the tables it references.
SYNC_STEPS = (
    sync_teams,
    sync_users,
    dimensions.sync_companies,
    dimensions.sync_channels,
    dimensions.sync_locations,
    dimensions.sync_products,
    dimensions.sync_formats,
    dimensions.sync_programs,
    dimensions.sync_segments,
    dimensions.sync_portfolios,
    dimensions.sync_pipelines,
    dimensions.sync_pipeline_steps,
    dimensions.sync_deal_types,
    dimensions.sync_persons,
    sync_activity_types,
    sync_organizations,
    sync_deals,
    sync_dues,
    sync_proposals,
    sync_items,
    append_step_logs,
    sync_activities,
    mirror_sales,
)

TABLES = (*(step.table for step in SYNC_STEPS), BASKET)

# These tables only accept lines whose deal is already stored or present in the input.
_DEAL_CHILD_TABLES = (STEP_HISTORY, ACTIVITIES)


def sync_everything(run: Run) -> DataFrame:
    """Sync all tables, repair the dues and rebuild the basket; return before and after row counts.

    A failed step leaves its table unchanged while other steps continue. Only dependent steps are
    skipped: repairing against stale deals or items would permanently delete valid dues. The failure
    is recorded in ``run.report``, which is then saved. Rerunning with the same run id retries the
    steps that did not commit. The report also includes outcome counts for all input rows.
    """
    initial_snapshots: dict[Table, Snapshot] = {}

    def try_open_table(table: Table) -> None:
        with run.report.catching(f"open_{table.name}"):
            initial_snapshots[table] = run.state_before(initialize_table(run, table))

    def check_dependencies(step: Step) -> bool:
        # Writing to a table that failed to open would permanently lose its initial state.
        required_tables = (
            [step.table, DEALS] if step.table in _DEAL_CHILD_TABLES else [step.table]
        )
        missing = [
            f"open_{table.name}"
            for table in required_tables
            if table not in initial_snapshots
        ]
        missing += [
            upstream.name for upstream in step.after if not run.has_committed(upstream)
        ]
        if missing:
            run.report.warning(step.name, f"held back for want of {', '.join(missing)}")
        return not missing

    run.concurrently(try_open_table, TABLES)
    for steps in (map(accounted, SYNC_STEPS), [repair_dues], [rebuild_basket]):
        run.apply_in_order(list(filter(check_dependencies, steps)), keep_going=True)
    for source, outcomes in get_outcome_counts(run).items():
        run.report.operation(f"rows_of_{source}", "accepted and skipped rows", outcomes)
    run.save_report_if_failed()
    return _count_table_rows(
        run, list(initial_snapshots.values()), list(map(run.warehouse.open, TABLES))
    )


def get_rows_for_totals(run: Run, table: Table) -> DataFrame:
    """Return a table's rows after a run, for computing row counts or net value totals.

    Deals and items are read from the copy resolved by the repair step, to avoid a join with patches.
    """
    if table in (DEALS, ITEMS) and run.has_committed(repair_dues):
        return read_billing_table(run, table)
    return run.warehouse.read(table)


def refresh_dues(run: Run) -> None:
    """Sync deals, dues and items, and repair the dues. The first failure stops the run."""
    run.apply_in_order([sync_deals, sync_dues, sync_items])
    run.apply(repair_dues)


def refresh_basket(run: Run) -> DataFrame:
    """Refresh only the basket and its dependencies, and return it. The first failure stops the run."""
    refresh_dues(run)
    return run.apply(rebuild_basket).rows()


def crm_full_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Load all feeds and sheets, repair the dues, rebuild the basket, and return table row counts."""
    return sync_everything(create_trial_run(spark, data_dir))


def run_trial_sync(spark: SparkSession, data_dir: DataDir) -> Run:
    """Run a full sync in a trial run and return the run. Raises ``RuntimeError`` if a step failed."""
    run = create_trial_run(spark, data_dir)
    sync_everything(run)
    run.report.raise_if_failed()
    return run


def sync_row_accounting(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run a full sync and return the accepted and skipped row counts by source and outcome."""
    run = run_trial_sync(spark, data_dir)
    run.report.save(run.report_folder)
    rows = [
        (source, *item)
        for source, counts in get_outcome_counts(run).items()
        for item in counts.items()
    ]
    schema = struct(fields(STRING, "source outcome"), fields(BIGINT, "row_count"))
    return create_local_df(spark, rows, schema)


def feed_to_basket_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the basket after syncing deals, dues and items and repairing the dues."""
    return refresh_basket(create_trial_run(spark, data_dir, DEALS, DUES, ITEMS))


def _count_table_rows(
    run: Run, before: list[Snapshot], after: list[Snapshot]
) -> DataFrame:
    placeholder_rows = [(table.name, None) for table in TABLES]
    labeled_snapshots = [(snapshot, "before", snapshot.rows()) for snapshot in before]
    labeled_snapshots += [
        (snapshot, "after", get_rows_for_totals(run, snapshot.table))
        for snapshot in after
    ]
    dfs = [
        df.selectExpr(
            f"{literal(snapshot.table.name)} AS table_name", f"'{label}' AS moment"
        )
        for snapshot, label, df in labeled_snapshots
        if snapshot.has_files
    ]
    return (
        union_all(
            [
                create_local_df(
                    run.spark,
                    placeholder_rows,
                    struct(fields(STRING, "table_name moment")),
                ),
                *dfs,
            ]
        )
        .groupBy("table_name")
        .agg(
            *exprs(
                "count_if(moment = 'before') AS rows_before",
                "count_if(moment = 'after') AS rows_after",
            )
        )
    )
