"""Tests for retrying API lines that arrive before the deal they reference."""

from __future__ import annotations

from datetime import datetime

import pytest

from spotledger.crm.deals import sync_deals
from spotledger.plans.late_lines import PENDING_LINES, late_deal_retry, retry_lines
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.statements import statement
from spotledger.tables import ACTIVITIES, DEALS, STEP_HISTORY
from tests.builders import make_raw_lines, collect_sorted_tuples
from tests.comparison import assert_same_rows, run_reference_sql
from tests.faults import stop_at_commit


def make_numbered_lines(start_id: int, *batches: list[dict]) -> list[dict]:
    rows = (row for batch in batches for row in batch)
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows, start_id)]


def test_retried_line_is_merged_in_arrival_order_after_failed_commit(make_run):
    early_lines = make_numbered_lines(
        1,
        make_raw_lines(
            "step_logs", {"id": 1, "dealId": 7}, {"id": 2, "dealId": 8}, {"id": 3}, "{"
        ),
        make_raw_lines(
            "activities",
            {"id": 2, "title": "oldest", "notes": "oldest", "isDone": False},
            {"id": 2, "dealId": 7, "title": "late", "notes": "late"},
        ),
    )
    first_run = make_run(DEALS, api_lines=early_lines * 2)
    assert collect_sorted_tuples(retry_lines(first_run)) == [
        ("activities", 1, 2),
        ("step_logs", 0, 2),
    ]

    newer_lines = make_numbered_lines(
        7, make_raw_lines("activities", {"id": 2, "title": "newest"})
    )
    retry_lines(make_run(api_lines=newer_lines))

    last_run = make_run(deal_feed=[{"id": 7}])
    with stop_at_commit(ACTIVITIES):
        retry_lines(last_run)
    assert collect_sorted_tuples(retry_lines(last_run)) == [
        ("activities", 1, 0),
        ("step_logs", 1, 1),
    ]
    history_df, activities_df, pending_df = map(
        last_run.warehouse.read, (STEP_HISTORY, ACTIVITIES, PENDING_LINES)
    )
    assert collect_sorted_tuples(history_df, "id", "main_id") == [(1, 7)]
    merged_rows = collect_sorted_tuples(
        activities_df, "main_id", "title", "notes", "isdone"
    )
    assert merged_rows == [(7, "newest", "late", False)]
    assert collect_sorted_tuples(pending_df, "line_id") == [(2,)]


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_syncing_lines_before_deals_matches_single_run(
    request, session, data_root, make_inputs
):
    sample_dir = data_root / "sf0.01"
    empty_input_dir = make_inputs()
    trial_run = create_trial_run(
        request.getfixturevalue(session), str(sample_dir), DEALS
    )
    lines_only_run, deals_only_run = (
        Run(trial_run.inputs.relocated([source], empty_input_dir), trial_run.warehouse)
        for source in ("deal_feed", "api_lines")
    )
    counts_before = collect_sorted_tuples(retry_lines(lines_only_run))
    deals_only_run.apply(sync_deals)
    counts_after = collect_sorted_tuples(retry_lines(deals_only_run))

    assert all(
        new[1] > old[1] and new[2] < old[2]
        for old, new in zip(counts_before, counts_after)
    )
    activities = trial_run.warehouse.read(ACTIVITIES).toArrow()
    assert_same_rows(
        activities, run_reference_sql(statement("activity_sync"), sample_dir)
    )
    history = trial_run.warehouse.read(STEP_HISTORY).select("id").toArrow()
    assert_same_rows(
        history,
        run_reference_sql(statement("step_log_append"), sample_dir).select(["id"]),
    )


def test_late_deal_retry_reports_counts_per_run_and_endpoint(spark, make_inputs):
    input_dir = make_inputs(
        api_lines=make_raw_lines(
            "step_logs", {"id": 1, "dealId": 7}, {"id": 2, "dealId": 8}
        ),
        deal_feed=[{"id": 7, "fetched_at": datetime(2025, 6, 20)}],
    )
    assert collect_sorted_tuples(late_deal_retry(spark, input_dir)) == [
        (1, "activities", 0, 0),
        (1, "step_logs", 0, 2),
        (2, "activities", 0, 0),
        (2, "step_logs", 1, 1),
    ]
