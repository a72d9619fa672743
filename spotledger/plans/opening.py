"""Initialize a new warehouse from the legacy database export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from spotledger import tables
from spotledger.plans.run import Run
from spotledger.sources.inputs import EXPORTS, DataDir, Inputs, deduplicate_lookup
from spotledger.storage.scratch import scratch_path
from spotledger.storage.warehouse import Snapshot, Table, Warehouse

# Small dimension tables are seeded from the lookups, filtered by kind.
_LOOKUP_KINDS = {
    tables.USERS: "user",
    tables.CHANNELS: "channel",
    tables.PIPELINES: "pipeline",
    tables.PRODUCTS: "product",
    tables.LOCATIONS: "displaylocation",
}

# Table-specific aliases for the shared lookup columns.
_LOOKUP_ALIASES = (
    "name AS title",
    "name AS channel_name",
    "initials AS channel_initials",
)


def initialize_table(run: Run, table: Table) -> Snapshot:
    """Load a table's seed data, if any, unless the table has already been written."""
    snapshot = run.warehouse.open(table)
    if snapshot.version:
        return snapshot
    if table in EXPORTS:
        return run.inputs.opening_state(snapshot, EXPORTS[table]).commit()
    if table in _LOOKUP_KINDS:
        lookup_df = run.inputs.lookup(_LOOKUP_KINDS[table]).selectExpr(
            "*", *_LOOKUP_ALIASES
        )
        common_columns = [name for name in table.columns if name in lookup_df.columns]
        return snapshot.replaced(
            deduplicate_lookup(lookup_df, table.key, *common_columns)
        ).commit()
    return snapshot


def initialize_tables(run: Run, target_tables: Iterable[Table]) -> list[Snapshot]:
    """Initialize multiple tables concurrently."""
    return run.concurrently(
        lambda table: initialize_table(run, table), list(target_tables)
    )


def initialize_empty_warehouse(warehouse: Warehouse) -> None:
    """Initialize all unwritten tables as empty, for use when there is no legacy database."""
    for table in (*EXPORTS, *_LOOKUP_KINDS):
        snapshot = warehouse.open(table)
        if not snapshot.version:
            snapshot.commit()


def create_trial_run(
    spark: SparkSession, data_dir: DataDir, *seed_tables: Table
) -> Run:
    """Create a run on a new scratch warehouse with only ``seed_tables`` populated.

    Use it to preview a job's output for an input directory without modifying a real warehouse.
    """
    run = Run(
        Inputs.of(spark, data_dir),
        Warehouse(spark, str(scratch_path(spark, "warehouse"))),
    )
    initialize_tables(run, seed_tables)
    return run
