"""Incremental organization status updates as deals are opened, won and reassigned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.analytics.status import (
    ORGANIZATION_STATUS,
    OUTCOME_COUNTS,
    with_organization_status,
)
from spotledger.crm.deals import IS_WON_IN_FEED
from spotledger.crm.records import get_latest_records
from spotledger.datatypes import BIGINT, BOOLEAN, STRING, fields, struct
from spotledger.functions.expressions import exprs
from spotledger.operators.merge import (
    merge_rows,
    prune_to_incoming_keys,
    filter_by_keys,
)
from spotledger.operators.shape import union_all
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir
from spotledger.storage.warehouse import Table
from spotledger.storage.writes import update
from spotledger.streaming.replay import replay
from spotledger.streaming.runner import MicroBatch, process_available

STATUSES = Table(
    "organization_statuses",
    struct(
        fields(BIGINT, "organization_id deal_count won_deals unknown_deals"),
        fields(STRING, "organization_status"),
    ),
)

# The organization and outcome under which each deal is currently counted in STATUSES.
COUNTED_DEALS = Table(
    "counted_deals",
    struct(fields(BIGINT, "main_id organization_id"), fields(BOOLEAN, "iswon")),
)


def apply_status_deltas(
    statuses_df: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Return the status rows that change when deals are updated from ``old_df`` to ``new_df``.

    Counts are adjusted incrementally, so the cost does not depend on how many deals a client has.
    """
    signed_df = union_all(
        [old_df.selectExpr("*", "-1 AS sign"), new_df.selectExpr("*", "1 AS sign")]
    )
    delta_exprs = [
        f"sum(IF({cond}, sign, 0)) AS more_{name}"
        for name, cond in OUTCOME_COUNTS.items()
    ]
    deltas_df = signed_df.groupBy("organization_id").agg(*exprs(*delta_exprs))
    count_exprs = [f"{name} + more_{name} AS {name}" for name in OUTCOME_COUNTS]
    return (
        prune_to_incoming_keys(statuses_df, deltas_df, "organization_id")
        .join(deltas_df, "organization_id")
        .filter(" OR ".join(f"more_{name} != 0" for name in OUTCOME_COUNTS))
        .selectExpr("organization_id", *count_exprs)
        .selectExpr("*", f"{ORGANIZATION_STATUS} AS organization_status")
    )


def follow_organization_status(run: Run, deal_feed: DataFrame) -> None:
    """Update organization statuses from a stream of deals, starting from the stored deals.

    Streaming state holds the latest record for each deal; nulls are filled from the stored deal.
    """
    stored_deals_df = run.inputs.read("stored_deals").select(*COUNTED_DEALS.columns)
    _initialize_statuses(run, stored_deals_df)

    def process_batch(batch: MicroBatch) -> None:
        old_df = filter_by_keys(
            run.warehouse.read(COUNTED_DEALS), batch.rows, "main_id"
        )
        new_df = merge_rows(stored_deals_df, batch.rows, "main_id")
        # Commit STATUSES first so a batch replayed after a restart still sees the old deal state.
        batch.apply(
            STATUSES,
            lambda stored: update(
                stored, apply_status_deltas(stored.rows(), old_df, new_df)
            ),
        )
        batch.apply(COUNTED_DEALS, lambda stored: stored.patched(new_df))

    latest_df = get_latest_records(
        deal_feed, "organization.id AS organization_id", f"{IS_WON_IN_FEED} AS iswon"
    )
    process_available(
        run,
        "follow_organization_status",
        latest_df.withColumnRenamed("id", "main_id"),
        process_batch,
    )


def stream_organization_status(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay the deal feed and return each organization's client status."""
    run = create_trial_run(spark, data_dir)
    columns = (
        "record_id id lastupdatedate iswon organization pipeline pipelinestep".split()
    )
    replay(run, "deal_feed", follow_organization_status, columns)
    return run.warehouse.read(STATUSES).drop("unknown_deals")


def _initialize_statuses(run: Run, stored_deals_df: DataFrame) -> None:
    counted_deals = run.warehouse.open(COUNTED_DEALS)
    statuses = run.warehouse.open(STATUSES)
    if not counted_deals.version:
        run.inputs.opening_state(counted_deals, "stored_deals").commit()
    if not statuses.version:
        organizations_df = run.inputs.read("stored_organizations").select(
            "organization_id"
        )
        statuses.replaced(
            with_organization_status(organizations_df, stored_deals_df)
        ).commit()
