"""Enrich installments with lookup columns, guarding against join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.operators.guarded_join import JOIN_MODES, Lookup, validate_lookups
from spotledger.operators.shape import union_all
from spotledger.plans.report import RunReport
from spotledger.sources.inputs import DataDir, Inputs


def with_location_names(
    dues: DataFrame, locations: DataFrame, report: RunReport
) -> DataFrame:
    """Validate the location lookup once, then union its joins to dues for each ``join_mode``."""
    location_names = locations.selectExpr("displaylocation_id", "name AS location_name")
    [lookup] = validate_lookups(
        Lookup("locations", location_names, "displaylocation_id", ["location_name"]),
        warn=report.warning,
    )
    dues_keys = dues.select("dues_id", "displaylocation_id")
    return union_all(
        lookup.join(dues_keys, mode, spread_by="dues_id").selectExpr(
            f"'{mode}' AS join_mode", "*"
        )
        for mode in JOIN_MODES
    )


def guarded_join_modes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join installments to location names using inner, left, right and outer joins."""
    inputs = Inputs.of(spark, data_dir)
    locations = inputs.lookup("displaylocation")
    return with_location_names(inputs.read("stored_dues"), locations, RunReport())


def with_client_and_proposal(
    dues: DataFrame, deals: DataFrame, items: DataFrame, report: RunReport
) -> DataFrame:
    """Add client and proposal ids to dues, with flags for whether each lookup passed validation."""
    client_lookup, proposal_lookup = validate_lookups(
        Lookup("deals", deals, "main_id", ["organization_id"]),
        Lookup("items", items, "main_id", ["proposal_id"]),
        warn=report.warning,
    )
    with_client = client_lookup.join(
        dues.select("dues_id", "main_id"), spread_by="dues_id"
    )
    return proposal_lookup.join(with_client, spread_by="dues_id").selectExpr(
        "*",
        f"{client_lookup.accepted} AS deals_joined",
        f"{proposal_lookup.accepted} AS items_joined",
    )


def guarded_join_large_side(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Enrich installments from deals and items, skipping any join that could fan out."""
    read = Inputs.of(spark, data_dir).read
    return with_client_and_proposal(
        read("stored_dues"), read("stored_deals"), read("stored_items"), RunReport()
    )
