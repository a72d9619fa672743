"""Count the accepted and skipped input rows of a full sync, by source and reason.

A row's outcome is the first of these that applies:

* ``blank`` or ``malformed``: a raw line that is not a JSON object.
* ``excluded``: a sheet row that is excluded from sales by its region, seller or place.
* ``no_id``: the row has no valid id.
* ``invalid``: a step log's value is out of range, or an activity's timestamp cannot be parsed.
* ``unknown_deal``: a line's deal is neither stored nor in the input, or a step log has no deal.
* ``already_stored``: a sheet user or step log whose id already exists; both are insert-only.
* ``repeated_id``: all but one of the remaining rows for an id, even if their values are merged.
* ``accepted``.

Each step computes its counts alongside its write, from the same parsed rows, and commits them with
its table so they survive a restart. The counts are aggregates rather than task metrics, which would
double-count the rows of a retried task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from spotledger import tables
from spotledger.crm import lines
from spotledger.crm.activities import parse_activities
from spotledger.crm.deals import get_known_deal_ids
from spotledger.crm.step_log import parse_step_logs
from spotledger.functions.expressions import exprs, literal, map_value
from spotledger.functions.numbers import to_bigint
from spotledger.operators.merge import prune_to_incoming_keys
from spotledger.plans.run import Run, Step
from spotledger.sales.mirror import get_new_pulls
from spotledger.sales.relabel import RelabelRules
from spotledger.sales.sheet import screen_sheet
from spotledger.sources.inputs import Inputs
from spotledger.storage.warehouse import Snapshot, Table

# Row counts by source and outcome.
OutcomeCounts = dict[str, dict[str, int]]

# Table metadata key that stores the outcome counts of the last run to sync the table.
_OUTCOME_COUNTS_KEY = "accounts"

# The sources in each feed, mapped to a SQL expression for the array of their ids in a feed record.
_FEED_SOURCES = {
    "deal_feed": {
        "deals": "array(id)",
        "dues": "dues.id",
        "agencies": "agencies.id",
        "clients": "IF(organization IS NULL, NULL, array(organization.id))",
    },
    "proposal_feed": {
        "proposals": "array(id)",
        "items": "flatten(array_compact(array(items.id, itemsdigital.id)))",
    },
    "organization_feed": {"organizations": "array(id)"},
}

# Maps the sync steps' detailed rejection reasons to reported outcomes.
_OUTCOMES = {
    "out_of_range": "invalid",
    "unreadable_time": "invalid",
    "no_deal": "unknown_deal",
    "region": "excluded",
    "executive": "excluded",
    "place": "excluded",
}


def accounted(step: Step) -> Step:
    """Wrap a step to also count its source rows by outcome, if its table has a counter."""
    if step.table not in _COUNTERS:
        return step

    def change(run: Run, stored: Snapshot) -> Snapshot:
        updated, outcome_counts = run.together(
            lambda: step.change(run, stored), lambda: _COUNTERS[step.table](run, stored)
        )
        return updated.marked(_OUTCOME_COUNTS_KEY, {run.run_id: outcome_counts})

    return replace(step, change=change)


def get_outcome_counts(run: Run) -> OutcomeCounts:
    """Return the outcome counts committed by a run's steps."""
    committed = (
        run.warehouse.open(table).marks.get(_OUTCOME_COUNTS_KEY, {})
        for table in _COUNTERS
    )
    return dict(
        item for by_run in committed for item in by_run.get(run.run_id, {}).items()
    )


def count_outcomes(df: DataFrame, stored: DataFrame | None = None) -> OutcomeCounts:
    """Count rows by outcome, given ``source``, ``id`` and nullable ``rejection`` columns."""
    valid_id = "IF(rejection IS NULL, id, NULL) AS id"
    id_counts = df.groupBy(*exprs("source", "rejection", valid_id)).count()
    outcome = map_value("rejection", _OUTCOMES)
    if stored is not None:
        id_counts = id_counts.join(
            stored.selectExpr("id", "'already_stored' AS known"), "id", "left"
        )
        outcome = f"coalesce({outcome}, known)"
    totals = id_counts.groupBy(*exprs("source", outcome)).agg(
        *exprs("sum(count)", "count(*)")
    )
    outcome_counts: OutcomeCounts = {}
    for source, reason, num_rows, num_ids in totals.collect():
        counts = (
            {reason: num_rows}
            if reason
            else {"accepted": num_ids, "repeated_id": num_rows - num_ids}
        )
        outcome_counts.setdefault(source, {}).update(
            item for item in counts.items() if item[1]
        )
    return outcome_counts


def _make_feed_counter(*sources: str) -> Callable[[Run, Snapshot], OutcomeCounts]:
    def count_source_rows(run: Run, stored: Snapshot) -> OutcomeCounts:
        counts: OutcomeCounts = {}
        for feed, feed_sources in _FEED_SOURCES.items():
            if feed_sources.keys() & sources:
                counts |= run.once(_count_feed, run.inputs, feed)
        return {source: counts[source] for source in sources if source in counts}

    return count_source_rows


def _count_feed(inputs: Inputs, feed: str) -> OutcomeCounts:
    """Count outcomes for all sources in a feed with a single scan."""
    sources = _FEED_SOURCES[feed]
    stack_args = ", ".join(
        f"{literal(source)}, {ids_expr}" for source, ids_expr in sources.items()
    )
    return count_outcomes(
        inputs.read(feed)
        .selectExpr(f"stack({len(sources)}, {stack_args}) AS (source, ids)")
        .selectExpr("source", "explode(ids) AS id")
        .selectExpr("*", "IF(id IS NULL, 'no_id', NULL) AS rejection")
    )


def _count_step_logs(run: Run, stored: Snapshot) -> OutcomeCounts:
    records = run.once(parse_step_logs, run.inputs.read("api_lines"))
    existing = (
        prune_to_incoming_keys(stored.rows(), records, "id")
        if stored.has_files
        else None
    )
    return count_outcomes(_validate_lines(run, lines.STEP_LOGS, records), existing)


def _count_activities(run: Run, stored: Snapshot) -> OutcomeCounts:
    records = run.once(parse_activities, run.inputs.read("api_lines"))
    renamed = records.withColumnRenamed("activity_id", "id")
    return count_outcomes(_validate_lines(run, lines.ACTIVITIES, renamed))


def _validate_lines(run: Run, endpoint: str, records: DataFrame) -> DataFrame:
    validated = lines.validate_deal_references(
        endpoint, records, get_known_deal_ids(run, records)
    )
    return validated.withColumnRenamed("endpoint", "source")


def _count_sales(run: Run, stored: Snapshot) -> OutcomeCounts:
    df = screen_sheet(
        get_new_pulls(run, stored), RelabelRules.load(run.inputs.read("relabel_rules"))
    )
    composite_key = "struct(sale_id, pulled_at) AS id"
    return count_outcomes(
        df.selectExpr("'sales' AS source", composite_key, "reason AS rejection")
    )


def _count_users(run: Run, stored: Snapshot) -> OutcomeCounts:
    ids = run.inputs.read("user_sheet").selectExpr(f"{to_bigint('user_id')} AS id")
    df = ids.selectExpr(
        "'users' AS source", "id", "IF(id IS NULL, 'no_id', NULL) AS rejection"
    )
    return count_outcomes(df, stored.rows().selectExpr("user_id AS id"))


_COUNTERS: dict[Table, Callable[[Run, Snapshot], OutcomeCounts]] = {
    tables.DEALS: _make_feed_counter("deals"),
    tables.DUES: _make_feed_counter("dues"),
    tables.ORGANIZATIONS: _make_feed_counter("agencies", "clients", "organizations"),
    tables.PROPOSALS: _make_feed_counter("proposals"),
    tables.ITEMS: _make_feed_counter("items"),
    tables.STEP_HISTORY: _count_step_logs,
    tables.ACTIVITIES: _count_activities,
    tables.SALES: _count_sales,
    tables.USERS: _count_users,
}
