"""Fault-tolerant incremental sync without a streaming query.

Table data and the feed offset are committed atomically. An interrupted run commits neither, so the
next run rereads the same records and each is applied exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.datatypes import BIGINT, STRING, fields, struct
from spotledger.functions.expressions import exprs
from spotledger.operators.merge import filter_by_keys
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir
from spotledger.storage.warehouse import Snapshot, Table
from spotledger.streaming.replay import compute_arrival_cutoffs

_IDENTITY_COLUMNS = ("name", "corporatename", "cpf", "cnpj")

# Each organization's identifying attributes and the number of times the CRM has delivered it.
REGISTER = Table(
    "organization_register",
    struct(
        fields(BIGINT, "organization_id"),
        fields(STRING, " ".join(_IDENTITY_COLUMNS)),
        fields(BIGINT, "deliveries last_record_id"),
    ),
)

# Commit metadata key for the feed offset: the last ingested record ID.
FEED_POSITION_KEY = "feed_position"


def initialize_register(run: Run) -> Snapshot:
    """Return the register's latest snapshot, seeding it from the stored organizations if new."""
    snapshot = run.warehouse.open(REGISTER)
    if snapshot.version:
        return snapshot
    seed_df = run.inputs.read("stored_organizations").selectExpr("*", "0 AS deliveries")
    return snapshot.replaced(seed_df).commit()


def ingest_feed(snapshot: Snapshot, feed: DataFrame, through: int) -> Snapshot:
    """Upsert the records after the saved offset, up to and including record ID ``through``.

    Returns an uncommitted snapshot. The existing row is treated as the oldest record in the merge.
    """
    offset_filter = (
        f"record_id > {snapshot.marks[FEED_POSITION_KEY]}"
        if FEED_POSITION_KEY in snapshot.marks
        else "true"
    )
    incoming = feed.filter(
        f"id IS NOT NULL AND {offset_filter} AND record_id <= {through}"
    ).selectExpr(
        "id AS organization_id",
        *(f"nullif({name}, '') AS {name}" for name in _IDENTITY_COLUMNS),
        "1L AS deliveries",
        "record_id AS last_record_id",
    )
    latest_value_exprs = [
        f"max_by({name}, struct(last_record_id)) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in _IDENTITY_COLUMNS
    ]
    audit_exprs = [
        "sum(deliveries) AS deliveries",
        "max(last_record_id) AS last_record_id",
    ]
    merged = (
        incoming.unionByName(filter_by_keys(snapshot.rows(), incoming, REGISTER.key))
        .groupBy(REGISTER.key)
        .agg(*exprs(*latest_value_exprs, *audit_exprs))
    )
    return snapshot.patched(merged).marked(FEED_POSITION_KEY, through)


def sync_register(run: Run, through: int | None = None) -> Snapshot:
    """Ingest and commit new records, optionally only up to record ID ``through``.

    Nothing is written if there are no new records.
    """
    snapshot = initialize_register(run)
    feed = run.inputs.read("organization_feed")
    if through is None:
        through = feed.selectExpr("max(record_id)").first()[0]
    if through is None or through <= snapshot.marks.get(FEED_POSITION_KEY, through - 1):
        run.report.operation("sync_register", "nothing new")
        return snapshot
    committed = ingest_feed(snapshot, feed, through).commit()
    run.report.operation("sync_register", f"took in the records through {through}")
    return committed


def sync_restart_recovery(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Exercise recovery by syncing organizations in several runs, one of which never commits."""
    run = create_trial_run(spark, data_dir)
    feed = run.inputs.read("organization_feed")
    for batch_index, through in enumerate(
        compute_arrival_cutoffs(feed, "record_id", parts=3)
    ):
        if batch_index == 1:
            # Simulate an interrupted run: write the data files without committing.
            ingest_feed(initialize_register(run), feed, through)
        sync_register(run, through)
    return sync_register(run).rows()
