"""Parse and sync sales activities: calls, visits and their check-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm import lines
from spotledger.crm.deals import get_known_deal_ids, get_known_deals, with_outcome
from spotledger.datatypes import STRING, fields, struct
from spotledger.functions.times import is_unparseable
from spotledger.operators.dedup import coalesce_by_rank
from spotledger.operators.shape import coerce_to_schema
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.sources.ndjson import with_fields
from spotledger.storage.scratch import staged
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import upsert
from spotledger.tables import ACTIVITIES, ACTIVITY_TYPES, DEALS

# Activity column names mapped to their source JSON paths.
NUMERIC_FIELD_PATHS = {
    "activity_id": "id",
    "main_id": "dealId",
    "user_id": "userOwnerId",
    "organization_id": "organization.id",
    "person_id": "person.id",
    "company_id": "company.id",
    "type_id": "type.id",
    "latitude": "checkin.latitude",
    "longitude": "checkin.longitude",
}
TIMESTAMP_FIELD_PATHS = {
    "startdate": "startDate",
    "enddate": "endDate",
    "donedate": "doneDate",
    "checkin_date": "checkin.date",
}
STRING_FIELD_PATHS = {
    "title": "title",
    "notes": "notes",
    "type_description": "type.description",
}
BOOLEAN_FIELD_PATHS = {"isdone": "isDone", "isallday": "isAllDay"}


def parse_activities(
    api_lines: DataFrame, columns: list[str] | None = None
) -> DataFrame:
    """Parse and validate activity lines, returning both accepted and rejected records.

    Any unparseable timestamp rejects the whole record. Check-ins without a date are ignored.
    If ``columns`` is given, select only those fields and the id; otherwise select all table
    columns plus ``type_description``. The result is staged.
    """
    raw = with_fields(
        lines.filter_endpoint_lines(api_lines, lines.ACTIVITIES),
        numbers=NUMERIC_FIELD_PATHS,
        texts=TIMESTAMP_FIELD_PATHS | STRING_FIELD_PATHS,
        flags=BOOLEAN_FIELD_PATHS,
    ).selectExpr(
        "*",
        "IF(checkin_date != '', latitude, NULL) AS checkin_latitude",
        "IF(checkin_date != '', longitude, NULL) AS checkin_longitude",
    )
    raw_timestamps_expr = f"struct({', '.join(TIMESTAMP_FIELD_PATHS)}) AS time_texts"
    full_schema = struct(ACTIVITIES.schema, fields(STRING, "type_description"))
    typed = coerce_to_schema(
        raw, full_schema, keep=[*lines.LINE_COLUMNS, raw_timestamps_expr]
    )
    has_invalid_timestamp = " OR ".join(
        is_unparseable(f"time_texts.{name}", name) for name in TIMESTAMP_FIELD_PATHS
    )
    rejection_rules = {
        "no_id": "activity_id IS NULL",
        "unreadable_time": has_invalid_timestamp,
    }
    output_columns = [ACTIVITIES.key, *columns] if columns else full_schema.names
    return staged(
        lines.validate_records(typed, output_columns, rejection_rules),
        api_lines.sparkSession,
    )


def extract_activities(records: DataFrame, deals: DataFrame) -> DataFrame:
    """Return one row per activity, with the latest non-null value of each column.

    Records that reference a deal missing from ``deals`` are dropped; those with a null ``main_id``
    are kept. ``deals`` must be unique on ``main_id``. Each activity also gets the other columns
    of the deal it references after merging.
    """
    deal_structs = deals.selectExpr("main_id", "struct(*) AS deal")
    valid_records = salted_join(
        lines.accepted(records), deal_structs, ["main_id"], "left", spread_by="line_id"
    ).filter("main_id IS NULL OR deal IS NOT NULL")
    columns = [
        name for name in valid_records.columns if name not in ("line_id", "main_id")
    ]
    merged = coalesce_by_rank(valid_records, ["activity_id"], ["line_id"], columns)
    return merged.selectExpr("* EXCEPT (deal)", "deal.*")


@step(ACTIVITIES)
def sync_activities(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert incoming activities and quarantine rejected records."""
    records = run.once(parse_activities, run.inputs.read("api_lines")).drop(
        "type_description"
    )
    with run.setting_aside("rejected_activities", lines.get_rejected_records(records)):
        return upsert(
            stored, extract_activities(records, get_known_deal_ids(run, records))
        )


def activity_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the activities table after upserting raw lines with a known or null deal id."""
    return create_trial_run(spark, data_dir, DEALS).apply(sync_activities).rows()


def load_activities(inputs: Inputs, columns: list[str]) -> DataFrame:
    """Load activities with the deal outcome ``won``, from the warehouse if set, else raw lines."""
    if inputs.warehouse:
        activities, deals = map(inputs.warehouse.read, (ACTIVITIES, DEALS))
        return with_outcome(activities, deals, spread_by="activity_id")
    deals = get_known_deals(inputs.read("stored_deals"), inputs.read("deal_feed"))
    return extract_activities(
        parse_activities(inputs.read("api_lines"), columns), deals
    )


def extract_activity_types(records: DataFrame) -> DataFrame:
    """Return each activity type in the parsed records, with its latest non-null description."""
    with_type = records.filter("type_id IS NOT NULL").selectExpr(
        "*", "type_description AS description"
    )
    return coalesce_by_rank(with_type, ["type_id"], ["line_id"], ["description"])


@step(ACTIVITY_TYPES)
def sync_activity_types(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert the activity types."""
    return upsert(
        stored,
        extract_activity_types(
            run.once(parse_activities, run.inputs.read("api_lines"))
        ),
    )


def activity_type_dim(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the activity type dimension from the raw activity lines."""
    return create_trial_run(spark, data_dir).apply(sync_activity_types).rows()
