"""Sync organizations (clients and agencies) from their three sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm.records import (
    SOURCE_PRIORITY_ORDER,
    EDITED_AT,
    LATEST_RECORD_ORDER,
    LINEAGE_COLUMNS,
    explode_structs,
    flatten_struct,
)
from spotledger.operators.dedup import deduplicate_by_rank
from spotledger.operators.shape import coerce_to_schema, union_all
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import upsert
from spotledger.tables import ORGANIZATION_SCHEMA, ORGANIZATIONS


def extract_organizations(
    deal_feed: DataFrame, organization_feed: DataFrame
) -> DataFrame:
    """Select one whole source record per organization, coerced to the organization schema.

    Source priority is deal agencies, then deal clients, then the organization feed.
    Segments and portfolios apply only to clients, so they are null for deal agencies.
    """
    client_columns = (
        "get(segments.id, 0) AS segment_id",
        "get(customerportfolios.id, 0) AS portfolio_id",
    )
    agencies = explode_structs(deal_feed, "agencies", source_rank=0)
    clients = flatten_struct(deal_feed, "organization", source_rank=1).selectExpr(
        "*", *client_columns
    )
    feed_organizations = organization_feed.selectExpr(
        "*", *client_columns, EDITED_AT, "0 AS position", "2 AS source_rank"
    )
    candidates = (
        union_all([agencies, clients, feed_organizations])
        .filter("id IS NOT NULL")
        .selectExpr(
            "* EXCEPT (isagency)",
            "id AS organization_id",
            "company.id AS company_id",
            "coalesce(isagency, false) AS isagency",
        )
    )
    typed = coerce_to_schema(candidates, ORGANIZATION_SCHEMA, keep=LINEAGE_COLUMNS)
    return deduplicate_by_rank(
        typed, ["organization_id"], SOURCE_PRIORITY_ORDER, ORGANIZATION_SCHEMA.names
    )


@step(ORGANIZATIONS)
def sync_organizations(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert incoming clients and agencies."""
    feed = run.inputs.read("organization_feed")
    with run.setting_aside("organizations_without_id", feed.filter("id IS NULL")):
        return upsert(stored, extract_organizations(run.inputs.read("deal_feed"), feed))


def organization_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the organization table after upserting agencies, deal clients and feed records."""
    run = create_trial_run(spark, data_dir, ORGANIZATIONS)
    return run.apply(sync_organizations).rows().drop("organization_status")


def extract_contacts(organization_feed: DataFrame, deal_feed: DataFrame) -> DataFrame:
    """Extract email addresses and phone numbers without normalizing them.

    Each contact in the organization feed is assigned to the organization with the latest record
    containing it. Agencies may share a contact.
    """
    feed_contacts = _explode_contacts(organization_feed.selectExpr("*", EDITED_AT))
    latest_contacts = deduplicate_by_rank(
        feed_contacts, ["contact", "kind"], LATEST_RECORD_ORDER, ["id"]
    )
    agency_structs = "arrays_zip(agencies.id, agencies.emails, agencies.phonenumbers)"
    agencies = explode_structs(deal_feed, agency_structs)
    agency_contacts = (
        _explode_contacts(agencies).select("kind", "contact", "id").distinct()
    )
    return union_all(
        df.selectExpr(
            f"'{source}' AS source", "kind", "contact", "id AS organization_id"
        )
        for source, df in (
            ("organization", latest_contacts),
            ("agency", agency_contacts),
        )
    )


def organization_contacts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the email addresses and phone numbers of clients and agencies, one per row."""
    inputs = Inputs.of(spark, data_dir)
    return extract_contacts(inputs.read("organization_feed"), inputs.read("deal_feed"))


def _explode_contacts(organizations: DataFrame) -> DataFrame:
    return (
        organizations.filter("id IS NOT NULL")
        .selectExpr(
            "*", "stack(2, 'email', emails, 'phone', phonenumbers) AS (kind, entries)"
        )
        .selectExpr("*", "explode(entries) AS contact")
        .filter("contact != ''")
    )
