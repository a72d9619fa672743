"""Buffer and retry step logs and activities that arrive before their deal.

Endpoints are polled independently, so a line can arrive one run before the deal it references. The
full sync drops such lines. This job buffers them in ``waiting_lines`` and retries them every run.

All lines of an affected activity are buffered, including those already stored. Re-merging them in
order ensures the delayed line neither overwrites a newer value nor is overwritten by an older one.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm import lines
from spotledger.crm.activities import extract_activities, parse_activities
from spotledger.crm.deals import get_known_deal_ids, sync_deals
from spotledger.crm.step_log import extract_history_entries, parse_step_logs
from spotledger.functions.expressions import exprs, literal
from spotledger.operators.merge import filter_by_keys
from spotledger.operators.shape import union_all
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.plans.successive import DEFAULT_CUTOFF
from spotledger.sources.inputs import SOURCES, DataDir
from spotledger.storage.scratch import scratch_scope, staged
from spotledger.storage.warehouse import Table
from spotledger.storage.writes import append_new, overwrite, upsert
from spotledger.tables import ACTIVITIES, DEALS, STEP_HISTORY

PENDING_LINES = Table("waiting_lines", SOURCES["api_lines"])

_ENDPOINT_TABLES = {lines.STEP_LOGS: STEP_HISTORY, lines.ACTIVITIES: ACTIVITIES}


def retry_lines(run: Run) -> DataFrame:
    """Store pending and incoming lines that reference known deals, and buffer the rest.

    Returns ``stored_rows`` and ``waiting_lines`` per endpoint. Activities and step history match
    the result of a single run over all lines, except that stored history entries are immutable.
    Writes are idempotent and pending lines are committed last, so the job can follow a full sync
    of the same interval and is safe to rerun after an interruption.
    """
    history, activities, pending = map(
        run.warehouse.open, (STEP_HISTORY, ACTIVITIES, PENDING_LINES)
    )
    candidate_lines = pending.rows().unionByName(run.inputs.read("api_lines"))
    with scratch_scope(run.spark):
        parsed_logs, parsed_activities = run.together(
            partial(parse_step_logs, candidate_lines),
            partial(parse_activities, candidate_lines, ACTIVITIES.columns[1:]),
        )
        keys = _get_line_keys(lines.STEP_LOGS, parsed_logs).union(
            _get_line_keys(lines.ACTIVITIES, parsed_activities)
        )
        deal_ids = staged(get_known_deal_ids(run, keys))
        snapshots = run.together(
            lambda: append_new(history, extract_history_entries(parsed_logs, deal_ids)),
            lambda: upsert(activities, extract_activities(parsed_activities, deal_ids)),
            lambda: overwrite(
                pending, _get_pending_lines(candidate_lines, keys, deal_ids)
            ),
        )
    for snapshot in snapshots:
        message = (
            f"committed version {snapshot.commit().version} of {snapshot.table.name}"
        )
        run.report.operation(f"retry_{snapshot.table.name}", message, snapshot.counts)
    return _count_lines(run)


def late_deal_retry(
    spark: SparkSession, data_dir: DataDir, cut: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Sync in two runs, buffering lines that precede their deal; count stored and pending rows."""
    trial_run = create_trial_run(spark, data_dir, DEALS)
    intervals = trial_run.inputs.during(until=cut), trial_run.inputs.during(since=cut)
    counts = []
    for run_no, inputs in enumerate(intervals, 1):
        run = Run(inputs, trial_run.warehouse)
        run.apply(sync_deals)
        counts.append(retry_lines(run).selectExpr(f"{run_no} AS run_no", "*"))
    return union_all(counts)


def _get_line_keys(endpoint: str, records: DataFrame) -> DataFrame:
    key = _ENDPOINT_TABLES[endpoint].key
    return lines.accepted(records).selectExpr(
        f"{literal(endpoint)} AS endpoint", f"{key} AS id", "line_id", "main_id"
    )


def _get_pending_lines(
    candidate_lines: DataFrame, keys: DataFrame, deal_ids: DataFrame
) -> DataFrame:
    """Return all distinct lines of step logs and activities where any line has an unknown deal."""
    deal_refs = keys.filter("main_id IS NOT NULL")
    unmatched = salted_join(
        deal_refs, deal_ids, ["main_id"], "left_anti", spread_by="line_id"
    )
    pending_ids = staged(unmatched.select("endpoint", "id").distinct())
    pending_keys = salted_join(
        keys, pending_ids, ["endpoint", "id"], "left_semi", spread_by="line_id"
    )
    return filter_by_keys(candidate_lines, pending_keys, "line_id").distinct()


def _count_lines(run: Run) -> DataFrame:
    stored_counts = [
        run.warehouse.read(table).selectExpr(
            f"{literal(endpoint)} AS endpoint", "count(*) AS rows"
        )
        for endpoint, table in _ENDPOINT_TABLES.items()
    ]
    pending_lines = run.warehouse.read(PENDING_LINES).select("endpoint", "line_id")
    agg_exprs = exprs("sum(rows) AS stored_rows", "count(line_id) AS waiting_lines")
    return (
        union_all([*stored_counts, pending_lines]).groupBy("endpoint").agg(*agg_exprs)
    )
