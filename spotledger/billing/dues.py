"""Sync dues (a deal's payment installments) from the deal feed to the dues table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger import policy
from spotledger.crm.records import (
    LATEST_ELEMENT_ORDER,
    LINEAGE_COLUMNS,
    explode_structs,
    get_latest_records,
)
from spotledger.functions.expressions import map_value
from spotledger.operators.dedup import deduplicate_by_rank
from spotledger.operators.merge import filter_by_keys
from spotledger.operators.shape import coerce_to_schema
from spotledger.operators.skew import join_on, salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import upsert
from spotledger.tables import DUES


def extract_dues(deal_feed: DataFrame) -> DataFrame:
    """Return the latest record per installment, remapping retired ids and setting null amounts to 0."""
    raw_dues = explode_structs(deal_feed, "dues", "id AS main_id").filter(
        "id IS NOT NULL"
    )
    normalized_dues = raw_dues.selectExpr(
        "* EXCEPT (value, netvalue)",
        "id AS dues_id",
        "coalesce(value, 0) AS value",
        "coalesce(netvalue, 0) AS netvalue",
        "userid AS user_id",
        "companyid AS company_id",
        f"{map_value('channel.id', policy.RETIRED_CHANNELS)} AS channel_id",
        f"{map_value('displaylocation.id', policy.RETIRED_LOCATIONS)} AS displaylocation_id",
    )
    typed_dues = coerce_to_schema(normalized_dues, DUES.schema, keep=LINEAGE_COLUMNS)
    return deduplicate_by_rank(
        typed_dues, ["dues_id"], LATEST_ELEMENT_ORDER, DUES.columns
    )


@step(DUES)
def sync_dues(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert installments from the deal feed, quarantining those without an id."""
    feed = run.inputs.read("deal_feed")
    dues_without_id = explode_structs(feed, "dues", "id AS main_id").filter(
        "id IS NULL"
    )
    with run.setting_aside("dues_without_id", dues_without_id):
        return upsert(stored, extract_dues(feed))


def dues_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Upsert the installments nested in the deal feed and return the resulting dues table."""
    return create_trial_run(spark, data_dir, DUES).apply(sync_dues).rows()


def keyed_snapshot(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the stored installments whose ids appear in the deal feed, unmodified."""
    inputs = Inputs.of(spark, data_dir)
    incoming_keys = inputs.read("deal_feed").selectExpr("explode(dues.id) AS dues_id")
    return filter_by_keys(inputs.read("stored_dues"), incoming_keys, "dues_id")


def find_unlisted_dues(dues: DataFrame, deal_feed: DataFrame) -> DataFrame:
    """Return dues missing from their deal's latest record, along with that record's id.

    A record that lists no installments is inconclusive, so its deal is skipped.
    """
    latest_deals = get_latest_records(
        deal_feed, "array_compact(dues.id) AS listed"
    ).filter("size(listed) > 0")
    listed_keys = latest_deals.selectExpr("id AS main_id", "explode(listed) AS dues_id")
    candidate_dues = salted_join(
        dues.select("dues_id", "main_id", "netvalue", "duedate"),
        latest_deals.selectExpr("id AS main_id", "record_id"),
        ["main_id"],
        "inner",
        spread_by="dues_id",
    )
    return join_on(candidate_dues, listed_keys, ["dues_id", "main_id"], "left_anti")


def stale_dues(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return stored installments that their deal no longer lists. Upserts never delete these."""
    inputs = Inputs.of(spark, data_dir)
    return find_unlisted_dues(inputs.read("stored_dues"), inputs.read("deal_feed"))
