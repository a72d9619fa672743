"""Backfill missing sellers and channels on installments."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spotledger.functions.expressions import exprs
from spotledger.operators.merge import prune_to_incoming_keys
from spotledger.operators.skew import salted_join
from spotledger.sources.inputs import DataDir, Inputs

# Maps each channel source to its candidate column, highest priority first.
CHANNEL_SOURCES = {
    "stored": "channel_id",
    "location": "location_channel",
    "deal_product": "deal_channel",
    "exact_match": "matching_channel",
    "item_product": "item_channel",
}


@dataclass(frozen=True)
class BackfillSources:
    """Source tables used to infer an installment's missing values."""

    deals: DataFrame
    items: DataFrame
    products: DataFrame
    locations: DataFrame

    @classmethod
    def as_stored(cls, inputs: Inputs) -> BackfillSources:
        """Load the source tables as stored, before any feed is merged."""
        return cls(
            inputs.read("stored_deals"),
            inputs.read("stored_items"),
            inputs.lookup("product"),
            inputs.lookup("displaylocation"),
        )


def backfill_dues(dues: DataFrame, sources: BackfillSources) -> DataFrame:
    """Fill null sellers and channels, and add ``user_filled`` and ``channel_source``.

    The seller comes from the deal's responsible user. The channel comes from, in priority order:
    the installment's location, the deal's product, the channel whose item total exactly matches the
    installment, or any item's product. Ties are broken by the smallest id.
    """
    needs_backfill = "user_id IS NULL OR channel_id IS NULL"
    complete_dues = dues.filter(f"NOT ({needs_backfill})").selectExpr(
        "*", "false AS user_filled", "'stored' AS channel_source"
    )
    # Complete dues bypass the joins. After the first repair, that is nearly all of them.
    return complete_dues.unionByName(
        _apply_backfill(dues.filter(needs_backfill), sources)
    )


def dues_backfill(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each installment's seller, channel and channel source after backfilling."""
    inputs = Inputs.of(spark, data_dir)
    backfilled = backfill_dues(
        inputs.read("stored_dues"), BackfillSources.as_stored(inputs)
    )
    return backfilled.select("dues_id", "user_id", "channel_id", "channel_source")


def _apply_backfill(dues: DataFrame, sources: BackfillSources) -> DataFrame:
    location_lookup = _build_channel_lookup(
        sources.locations, "displaylocation_id", "location_channel"
    )
    dues_with_location = salted_join(
        dues, location_lookup, ["displaylocation_id"], "left", spread_by="dues_id"
    )
    # Items are the largest source and are only needed for dues that still lack a channel.
    unresolved_dues = dues_with_location.filter(
        "channel_id IS NULL AND location_channel IS NULL"
    )
    deal_lookup = _build_deal_lookup(
        replace(
            sources,
            items=prune_to_incoming_keys(sources.items, unresolved_dues, "main_id"),
        )
    )
    enriched_dues = salted_join(
        dues_with_location,
        deal_lookup,
        ["main_id"],
        "left",
        spread_by="dues_id",
        skewed_like=dues,
    )
    match_index_expr = "int(array_position(channel_totals.total, CAST(netvalue AS DECIMAL(28, 2)))) - 1"
    candidates = enriched_dues.selectExpr(
        "*", f"get(channel_totals.channel_id, {match_index_expr}) AS matching_channel"
    )

    fill_exprs = {
        "user_id": "coalesce(user_id, responsible_id) AS user_id",
        "channel_id": f"coalesce({', '.join(CHANNEL_SOURCES.values())}) AS channel_id",
    }
    when_clauses = " ".join(
        f"WHEN {column} IS NOT NULL THEN '{name}'"
        for name, column in CHANNEL_SOURCES.items()
    )
    return candidates.selectExpr(
        *(fill_exprs.get(name, name) for name in dues.columns),
        "user_id IS NULL AND responsible_id IS NOT NULL AS user_filled",
        f"CASE {when_clauses} END AS channel_source",
    )


def _build_deal_lookup(sources: BackfillSources) -> DataFrame:
    """Combine deal and item attributes into one row per deal, so dues are shuffled only once.

    ``channel_totals`` has one entry per channel, regardless of how many items the deal has.
    """
    product_lookup = _build_channel_lookup(
        sources.products, "product_id", "product_channel"
    )
    deals = salted_join(
        sources.deals.select("main_id", "responsible_id", "product_id"),
        product_lookup.withColumnRenamed("product_channel", "deal_channel"),
        ["product_id"],
        "left",
        spread_by="main_id",
    )
    billable_items = sources.items.filter(
        "NOT isgroupingproduct AND main_id IS NOT NULL"
    ).select("item_id", "main_id", "product_id", "channel_id", "netvalue")
    channel_totals = (
        salted_join(
            billable_items, product_lookup, ["product_id"], "left", spread_by="item_id"
        )
        .groupBy("main_id", "channel_id")
        .agg(*exprs("sum(netvalue) AS total", "min(product_channel) AS item_channel"))
    )
    deal_attributes = deals.groupBy("main_id").agg(
        *exprs(
            "min(responsible_id) AS responsible_id", "min(deal_channel) AS deal_channel"
        )
    )
    item_attributes = channel_totals.groupBy("main_id").agg(
        *exprs(
            "min(item_channel) AS item_channel",
            "sort_array(collect_list(struct(total, channel_id))"
            " FILTER (WHERE total IS NOT NULL AND channel_id IS NOT NULL)) AS channel_totals",
        )
    )
    return deal_attributes.join(item_attributes, "main_id", "full")


def _build_channel_lookup(dimension: DataFrame, key: str, alias: str) -> DataFrame:
    return dimension.groupBy(key).agg(expr(f"min(channel_id) AS {alias}"))
