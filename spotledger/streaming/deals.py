"""Streaming upserts from the deal feed into the deals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm.deals import LATEST_EDIT_ORDER, to_deal_rows
from spotledger.operators.dedup import coalesce_by_rank
from spotledger.plans.opening import initialize_table, create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import DataDir
from spotledger.storage.writes import upsert
from spotledger.streaming.replay import replay
from spotledger.streaming.runner import MicroBatch, process_available
from spotledger.tables import DEAL_SCHEMA, DEALS


def follow_deals(run: Run, deal_feed: DataFrame) -> None:
    """Upsert a stream of deals so that late-arriving records never overwrite newer edits.

    Streaming state holds the latest value and its edit time for each deal and column.
    """
    initialize_table(run, DEALS)

    def process_batch(batch: MicroBatch) -> None:
        batch.apply(DEALS, lambda stored: upsert(stored, batch.rows))

    latest_df = coalesce_by_rank(
        to_deal_rows(deal_feed), [DEALS.key], LATEST_EDIT_ORDER, DEAL_SCHEMA.names
    )
    process_available(run, "follow_deals", latest_df, process_batch)


def stream_deal_upsert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replay the deal feed and return the deals table with the latest value of each column."""
    run = create_trial_run(spark, data_dir)
    replay(
        run, "deal_feed", follow_deals, ["* EXCEPT (dues, company, person)"], parts=3
    )
    return run.warehouse.read(DEALS).drop("deal_status")
