"""Maintain the append-only history of deals entering funnel steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm import lines
from spotledger.crm.deals import get_known_deal_ids, get_known_deals, with_outcome
from spotledger.functions.numbers import overflows_bigint, to_decimal, to_double
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.shape import coerce_to_schema
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.sources.ndjson import with_fields
from spotledger.storage.scratch import staged
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import append_new
from spotledger.tables import DEALS, STEP_HISTORY

# Maps each numeric history column to its source JSON key.
NUMERIC_FIELD_PATHS = {
    "id": "id",
    "main_id": "dealId",
    "pipeline_id": "pipelineId",
    "pipelinestep_id": "pipelineStepId",
    "company_id": "companyId",
    "value": "value",
}


def parse_step_logs(api_lines: DataFrame) -> DataFrame:
    """Parse step log lines into history rows, flag invalid rows and stage the result."""
    raw = with_fields(
        lines.filter_endpoint_lines(api_lines, lines.STEP_LOGS),
        numbers=NUMERIC_FIELD_PATHS,
        texts={"enterdate": "enterDate"},
    )
    # A double suffices for most values; only those near the bigint limit need an exact check.
    near_limit = f"abs({to_double('value')}) > 9e18"
    overflow_flag = (
        f"IF({near_limit}, {overflows_bigint(to_decimal('value'))}, false) AS too_large"
    )
    typed = coerce_to_schema(
        raw, STEP_HISTORY.schema, keep=[*lines.LINE_COLUMNS, overflow_flag]
    )
    rejection_rules = {"no_id": "id IS NULL", "out_of_range": "too_large"}
    return staged(
        lines.validate_records(typed, STEP_HISTORY.columns, rejection_rules),
        api_lines.sparkSession,
    )


def extract_history_entries(records: DataFrame, deals: DataFrame) -> DataFrame:
    """Inner-join valid records to ``deals`` and deduplicate by id, keeping the first record.

    ``deals`` must be unique on ``main_id``. Its other columns are included in the result.
    """
    matched = salted_join(
        lines.accepted(records), deals, ["main_id"], "inner", spread_by="line_id"
    )
    return deduplicate_by_rank(matched, ["id"], [prefer_smallest("line_id")]).drop(
        "line_id"
    )


def append_records(run: Run, stored: Snapshot, records: DataFrame) -> Snapshot:
    """Append new entries from the parsed records to the history and quarantine rejected lines."""
    with run.setting_aside("rejected_step_logs", lines.get_rejected_records(records)):
        return append_new(
            stored, extract_history_entries(records, get_known_deal_ids(run, records))
        )


@step(STEP_HISTORY)
def append_step_logs(run: Run, stored: Snapshot) -> Snapshot:
    """Append incoming step logs for known deals."""
    return append_records(
        run, stored, run.once(parse_step_logs, run.inputs.read("api_lines"))
    )


def step_log_append(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the funnel history after appending the raw step logs for known deals."""
    return create_trial_run(spark, data_dir, DEALS).apply(append_step_logs).rows()


def load_history(inputs: Inputs) -> DataFrame:
    """Load the history with each deal's ``won`` outcome from the warehouse, or else raw lines."""
    if inputs.warehouse:
        entries, deals = map(inputs.warehouse.read, (STEP_HISTORY, DEALS))
        return with_outcome(entries, deals, spread_by="id")
    records = parse_step_logs(inputs.read("api_lines"))
    deals = get_known_deals(inputs.read("stored_deals"), inputs.read("deal_feed"))
    return extract_history_entries(records, deals)
