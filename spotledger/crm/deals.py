"""Transform nested deal feed records and sync them to the deals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from spotledger import policy
from spotledger.crm.records import get_latest_records
from spotledger.functions.text import empty_to_null
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.merge import prune_to_incoming_keys
from spotledger.operators.shape import coerce_to_schema, flatten_structs, union_all
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import stage_if_large
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import upsert
from spotledger.tables import DEAL_SCHEMA, DEALS

# Ordering used to rank the rows from ``to_deal_rows`` within each deal.
LATEST_EDIT_ORDER = ("lastupdatedate", prefer_smallest("record_id"))

# Whether a feed record counts as won.
IS_WON_IN_FEED = (
    f"IF(pipeline.id = {policy.WINNING_PIPELINE} AND pipelinestep.id = {policy.WINNING_STEP},"
    " true, iswon)"
)

# Columns the won and lost rules can override, as (source expression, stored expression).
OVERRIDES = {
    "iswon": ("iswon", IS_WON_IN_FEED),
    "pipelinestep_id": (
        "pipelinestep.id",
        f"IF(islost, {policy.LOST_STEP}, pipelinestep.id)",
    ),
    "sequenceorder": (
        "sequenceorder",
        f"IF(islost, {policy.LOST_STEP_POSITION}, sequenceorder)",
    ),
}

# Outcome of a stored deal: true if won, even if also marked lost; false if lost; null while open.
OUTCOME = "CASE WHEN iswon THEN true WHEN islost THEN false END"


def to_deal_rows(feed: DataFrame) -> DataFrame:
    """Map feed records with a non-null id to the deals schema, keeping ``record_id``.

    Deals in the winning step are marked as won, and lost deals are assigned to the lost step.
    """
    mapped = feed.filter("id IS NOT NULL").selectExpr(
        "* EXCEPT (iswon, sequenceorder)",
        "id AS main_id",
        "pipeline.id AS pipeline_id",
        "registeredbyuser.id AS creatoruser_id",
        "responsibleuser.id AS responsible_id",
        "organization.id AS organization_id",
        "dealtype.id AS dealtype_id",
        "get(products.id, 0) AS product_id",
        "get(agencies.id, 0) AS agencies_id",
        "productsquantity AS productquantity",
        "registerdate AS criacao_data",
        *(
            f"{override_expr} AS {name}"
            for name, (_, override_expr) in OVERRIDES.items()
        ),
    )
    return coerce_to_schema(mapped, DEAL_SCHEMA, keep=["record_id"])


def extract_deals(feed: DataFrame) -> DataFrame:
    """Return the latest record for each deal, in the deals table schema."""
    return deduplicate_by_rank(
        to_deal_rows(feed), ["main_id"], LATEST_EDIT_ORDER, DEAL_SCHEMA.names
    )


def get_known_deals(deals: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each distinct stored or incoming ``main_id`` with its stored outcome ``won``."""
    stored = deals.selectExpr("main_id", f"{OUTCOME} AS won")
    incoming = feed.filter("id IS NOT NULL").selectExpr("id AS main_id")
    return union_all([stored, incoming]).groupBy("main_id").agg(expr("max(won) AS won"))


def get_known_deal_ids(run: Run, records: DataFrame) -> DataFrame:
    """Return the known deal ids used to validate the ``main_id`` foreign key of ``records``."""
    stored = prune_to_incoming_keys(run.warehouse.read(DEALS), records, "main_id")
    incoming = run.once(_get_feed_ids, run.inputs.read("deal_feed"))
    return get_known_deals(stored, incoming).select("main_id")


def with_outcome(df: DataFrame, deals: DataFrame, spread_by: str) -> DataFrame:
    """Add a ``won`` column with the outcome of each row's deal."""
    outcomes = deals.selectExpr("main_id", f"{OUTCOME} AS won")
    return salted_join(df, outcomes, ["main_id"], "left", spread_by=spread_by)


@step(DEALS)
def sync_deals(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert incoming deals and quarantine records without an id."""
    feed = run.inputs.read("deal_feed")
    with run.setting_aside("deals_without_id", feed.filter("id IS NULL")):
        return upsert(stored, extract_deals(feed))


def deal_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the deals table after upserting the feed, without overwriting values with nulls."""
    return (
        create_trial_run(spark, data_dir, DEALS)
        .apply(sync_deals)
        .rows()
        .drop("deal_status")
    )


def deal_feed_flatten(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten the structs of every deal feed record for tools that do not support nested data."""
    feed = Inputs.of(spark, data_dir).read("deal_feed")
    struct_columns = [
        field.name for field in feed.schema if isinstance(field.dataType, StructType)
    ]
    records = feed.selectExpr("record_id", "id AS main_id", *struct_columns)
    return flatten_structs(records, keep_lists=False)


def extract_product_lines(feed: DataFrame) -> DataFrame:
    """Explode each deal's latest record into numbered product lines, or line 0 if it has none."""
    exploded = get_latest_records(feed, "products").selectExpr(
        "id AS main_id", "posexplode_outer(products) AS (position, product)"
    )
    return exploded.selectExpr(
        "main_id",
        "coalesce(position + 1L, 0) AS line_no",
        "product.id AS product_id",
        f"{empty_to_null('product.name')} AS product_name",
        "product.dealproductquantity AS quantity",
        "product.dealproducttotalvalue AS total_value",
    )


def deal_product_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return all products of each deal in the feed; the deals table stores only the first."""
    return extract_product_lines(Inputs.of(spark, data_dir).read("deal_feed"))


def _get_feed_ids(feed: DataFrame) -> DataFrame:
    return stage_if_large(feed.select("id"))
