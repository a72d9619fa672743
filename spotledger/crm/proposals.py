"""Sync proposals (the media plans of deals) and their classic and digital items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger import policy
from spotledger.crm.records import LATEST_RECORD_ORDER, LINEAGE_COLUMNS, explode_structs
from spotledger.functions.expressions import map_value
from spotledger.operators.dedup import (
    coalesce_by_rank,
    deduplicate_by_rank,
    prefer_smallest,
)
from spotledger.operators.guarded_join import Lookup, validate_lookups
from spotledger.operators.shape import coerce_to_schema, flatten_structs, union_all
from spotledger.plans.opening import create_trial_run
from spotledger.plans.report import RunReport
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import upsert
from spotledger.tables import ITEMS, PROPOSALS

# When items in the same record share an id, classic takes precedence over digital.
_LATEST_ITEM_ORDER = (
    *LATEST_RECORD_ORDER,
    prefer_smallest("source_rank"),
    prefer_smallest("position"),
)


def extract_proposals(feed: DataFrame) -> DataFrame:
    """Merge polls in fetch order into one row per proposal, without a separate pass per poll.

    Each poll is deduplicated to its first record per proposal. Each column then takes the most
    recently fetched non-null value, so a late-arriving older update does overwrite a newer one.
    """
    proposals = feed.filter("id IS NOT NULL").selectExpr(
        "*", "id AS proposal_id", "deal.id AS main_id", "executive.id AS executive_id"
    )
    typed = coerce_to_schema(
        proposals, PROPOSALS.schema, keep=["fetched_at", "record_id"]
    )
    first_per_poll = deduplicate_by_rank(
        typed,
        ["proposal_id", "fetched_at"],
        [prefer_smallest("record_id")],
        PROPOSALS.columns,
    )
    return coalesce_by_rank(
        first_per_poll, ["proposal_id"], ["fetched_at"], PROPOSALS.columns
    )


@step(PROPOSALS)
def sync_proposals(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert incoming proposals."""
    feed = run.inputs.read("proposal_feed")
    with run.setting_aside("proposals_without_id", feed.filter("id IS NULL")):
        return upsert(stored, extract_proposals(feed))


def proposal_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the proposals table after applying successive polls as partial updates."""
    return create_trial_run(spark, data_dir).apply(sync_proposals).rows()


def extract_items(
    feed: DataFrame, geotargets: DataFrame, report: RunReport
) -> DataFrame:
    """Return the latest version of each classic or digital item, coerced to the items schema.

    Digital items have no location field, so their location is looked up by geotarget initials.
    """
    parent_columns = ("id AS proposal_id", "deal.id AS main_id")
    classic = flatten_structs(
        explode_structs(feed, "items", *parent_columns, source_rank=0)
    )
    digital = flatten_structs(
        explode_structs(feed, "itemsdigital", *parent_columns, source_rank=1)
    )

    locations_by_initials = geotargets.selectExpr(
        "initials AS geotarget_initials", "displaylocation_id"
    )
    [location_lookup] = validate_lookups(
        Lookup(
            "geotargets",
            locations_by_initials,
            "geotarget_initials",
            ["displaylocation_id"],
        ),
        warn=report.warning,
    )
    items = (
        union_all([classic, location_lookup.join(digital, spread_by="record_id")])
        .filter("id IS NOT NULL")
        .selectExpr(
            "* EXCEPT (channel_id)",
            "id AS item_id",
            f"{map_value('channel_id', policy.RETIRED_CHANNELS)} AS channel_id",
        )
    )
    typed = coerce_to_schema(items, ITEMS.schema, keep=LINEAGE_COLUMNS)
    return deduplicate_by_rank(typed, ["item_id"], _LATEST_ITEM_ORDER, ITEMS.columns)


@step(ITEMS)
def sync_items(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert the items of incoming proposals."""
    feed = run.inputs.read("proposal_feed")
    geotargets = run.inputs.lookup("geotarget")
    # Items make up most of the feed, so the quarantine reads only ids and stores only references.
    stacked_ids = (
        "stack(2, 'items', items.id, 'itemsdigital', itemsdigital.id) AS (list, ids)"
    )
    item_refs = feed.selectExpr("record_id", stacked_ids).selectExpr(
        "record_id", "list", "posexplode(ids) AS (position, id)"
    )
    with run.setting_aside(
        "items_without_id", item_refs.filter("id IS NULL").drop("id")
    ):
        return upsert(stored, extract_items(feed, geotargets, run.report))


def proposal_item_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the items table after upserting the feed's classic and digital items."""
    return create_trial_run(spark, data_dir, ITEMS).apply(sync_items).rows()
