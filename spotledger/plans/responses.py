"""Land a table of raw API responses in the deal, proposal and organization feeds."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spotledger.datatypes import BIGINT, MONEY, STRING, TIMESTAMP_NTZ, fields, struct
from spotledger.functions.expressions import literal, is_in
from spotledger.functions.numbers import money_array_sum
from spotledger.operators.merge import get_new_rows
from spotledger.operators.shape import conform_to_schema, union_all
from spotledger.plans.full_sync import refresh_basket, refresh_dues
from spotledger.plans.landing import append_delivery, decode_responses
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.sources.inputs import SOURCES, DataDir, Inputs, read_deliveries
from spotledger.storage.scratch import scratch_path, scratch_scope, staged
from spotledger.storage.warehouse import Table
from spotledger.storage.writes import append_new
from spotledger.tables import DEALS, DUES, ITEMS

ENDPOINT_FEEDS = {
    "deals": "deal_feed",
    "proposals": "proposal_feed",
    "organizations": "organization_feed",
}

# Unlike the feeds, this table also tracks responses that contained no records.
LANDED_RESPONSES = Table(
    "landed_responses",
    struct(
        fields(BIGINT, "response_id"),
        fields(TIMESTAMP_NTZ, "fetched_at"),
        fields(STRING, "endpoint"),
    ),
)

# Per endpoint, an array expression with one amount per element of a record's main nested arrays.
_ELEMENT_AMOUNTS = {
    "deals": "dues.netvalue",
    "proposals": "flatten(array_compact(array(items.netvalue, itemsdigital.netvalue)))",
    "organizations": "transform(customerportfolios.id, id -> 0)",
}
_RECORD_SUMMARY = struct(
    fields(BIGINT, "record_id"),
    fields(TIMESTAMP_NTZ, "fetched_at"),
    fields(BIGINT, "response_id id"),
    fields(STRING, "lastupdatedate name description"),
    fields(MONEY, "netvalue"),
)


def land_responses(run: Run, responses: DataFrame | None = None) -> None:
    """Decode and land unprocessed responses, read from the run's ``api_responses`` by default.

    Each line containing a JSON object becomes a record, numbered by poll time, response and line.
    Records retain their ``response_id``, so the job is safe to rerun if it is interrupted after
    writing only some of the feeds.
    """
    responses = run.inputs.read("api_responses") if responses is None else responses
    landed = run.warehouse.open(LANDED_RESPONSES)
    supported_responses = responses.filter(is_in("endpoint", ENDPOINT_FEEDS))

    def land_endpoint(endpoint: str) -> None:
        feed = ENDPOINT_FEEDS[endpoint]
        endpoint_df = pending.filter(f"endpoint = {literal(endpoint)}")
        lines = get_new_rows(
            read_landed_records(run.inputs, feed), endpoint_df, "response_id"
        ).selectExpr(
            "fetched_at",
            "response_id",
            r"posexplode(split(body, '\n')) AS (position, line)",
        )
        records = decode_responses(run, feed, lines)
        delivery_name = f"responses-{uuid.uuid4().hex}"
        order_by = ["fetched_at", "response_id", "position"]
        append_delivery(
            run, feed, delivery_name, records, order_by, keep=["response_id"]
        )

    with scratch_scope(run.spark):
        new_responses = get_new_rows(landed.rows(), supported_responses, "response_id")
        pending = staged(new_responses.dropDuplicates(["response_id"]))
        run.concurrently(land_endpoint, ENDPOINT_FEEDS)
        append_new(landed, pending.drop("body")).commit()


def read_landed_records(inputs: Inputs, feed: str) -> DataFrame:
    """Read a feed's current records, including the source ``response_id`` where available."""
    schema = struct(SOURCES[feed], fields(BIGINT, "response_id"))
    path = inputs.path(feed)
    if not path.exists():
        return conform_to_schema(inputs.spark.range(0), schema)
    return read_deliveries(path, schema)


def raw_poll_landing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Decode the raw responses into three new feeds and summarize each landed record."""
    run = _with_empty_feeds(create_trial_run(spark, data_dir))
    land_responses(run)
    return union_all(
        _summarize_records(endpoint, read_landed_records(run.inputs, feed))
        for endpoint, feed in ENDPOINT_FEEDS.items()
    )


def responses_to_basket_run(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the basket after one run over the feeds and a second over the decoded responses."""
    first_run = create_trial_run(spark, data_dir, DEALS, DUES, ITEMS)
    second_run = _with_empty_feeds(first_run)
    first_run.together(
        lambda: refresh_dues(first_run), lambda: land_responses(second_run)
    )
    return refresh_basket(second_run)


def _with_empty_feeds(run: Run) -> Run:
    """Create a new run on the same warehouse, with empty feeds in scratch storage."""
    feeds_dir = str(scratch_path(run.spark, "feeds"))
    return Run(run.inputs.relocated(ENDPOINT_FEEDS.values(), feeds_dir), run.warehouse)


def _summarize_records(endpoint: str, records: DataFrame) -> DataFrame:
    amounts = f"coalesce({_ELEMENT_AMOUNTS[endpoint]}, array())"
    ad_manager_count = (
        "array_size(filter(itemsdigital.issendtoadmanager, flag -> flag))"
    )
    seller_id = "get(customerportfolios.user_id, 0)"
    array_exprs = [
        f"bigint(size({amounts})) AS element_count",
        f"coalesce({ad_manager_count if endpoint == 'proposals' else 'NULL'}, 0L) AS ad_manager_items",
        f"{money_array_sum(amounts)} AS element_netvalue",
        f"bigint({seller_id if endpoint == 'organizations' else 'NULL'}) AS portfolio_user_id",
    ]
    summary = conform_to_schema(records, _RECORD_SUMMARY, keep=array_exprs)
    return summary.selectExpr(f"{literal(endpoint)} AS endpoint", "*")
