"""Tests for the client, seller and funnel reports against hand-computed results."""

from __future__ import annotations

from datetime import date

from spotledger import analytics
from tests.builders import make_raw_lines, make_records, collect_sorted_tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def test_activity_summary_counts_distinct_activities_by_utc_month(spark, make_inputs):
    visit = {
        "userOwnerId": 5,
        "startDate": "2025-01-31T22:00:00-03:00",
        "organization": {"id": 9},
    }
    lines = make_raw_lines(
        "activities",
        {"id": 1, "dealId": 1, **visit},
        {"id": 1, "isDone": True, "checkin": {"date": "2025-02-01"}},
        {"id": 2, "dealId": 1, **visit},
        {"id": 3, "dealId": 2, **visit},
        {"id": 4, "dealId": 99, **visit},
        {"id": 5},
    )
    inputs = make_inputs(
        api_lines=lines, stored_deals=[{"iswon": True}, {"islost": True}]
    )
    assert collect_sorted_tuples(analytics.activity_summary(spark, inputs)) == [
        (None, None, 1, 0, 0, 0, 0, 0),
        (5, FEBRUARY, 3, 1, 1, 1, 2, 1),
    ]


def test_cohorts_count_calendar_quarters_from_first_won_deal(spark, make_inputs):
    deals = make_records(
        "organization_id iswon criacao_data netvalue",
        (1, False, date(2020, 1, 1), 1),
        (1, True, date(2024, 12, 31), 2),
        (1, True, JANUARY, None),
        (1, True, MARCH, None),
        (2, True, date(2024, 10, 1), 4),
        (None, True, JANUARY, 8),
        (3, True, None, 16),
    )
    assert collect_sorted_tuples(
        analytics.client_cohort_retention(spark, make_inputs(stored_deals=deals))
    ) == [
        (date(2024, 10, 1), 0, 2, 2, 6, 1),
        (date(2024, 10, 1), 1, 1, 2, 0, 0.5),
    ]


def test_status_mix_uses_deals_from_prior_days_across_all_funnels(spark, make_inputs):
    deals = make_records(
        "organization_id criacao_data pipeline_id negotiatedvalue iswon netvalue",
        (1, date(2024, 1, 1), None, 5, None, 1),
        (1, JANUARY, 1, 5, True, 2),
        (1, date(2025, 1, 2), 1, 5, True, None),
        (None, JANUARY, 1, 5, True, 4),
        (None, date(2025, 1, 2), 1, 5, False, 8),
        (1, date(2025, 3, 2), 1, None, None, 16),
        (1, None, 1, 5, True, 32),
    )
    assert collect_sorted_tuples(
        analytics.client_status_mix(spark, make_inputs(stored_deals=deals))
    ) == [
        (date(2024, 1, 1), None, "Cliente Novo", 1, 0, 0, 1),
        (JANUARY, 1, "Cliente Novo", 2, 1, 4, 0.5),
        (JANUARY, 1, "Cliente Sazonal", 1, 1, 2, 0.25),
        (JANUARY, 1, "Negócio Repetido", 1, 1, 0, 0.25),
        (MARCH, 1, "Cliente Recorrente", 1, 0, 0, 1),
    ]


def test_tied_sellers_share_rank_within_first_listed_team(spark, make_inputs):
    memberships = [(1, 7), (2, 7), (3, 7), (1, 8)]
    users = [
        {"kind": "user", "user_id": user_id, "equipe_id": team_id}
        for user_id, team_id in memberships
    ]
    deals = make_records(
        "responsible_id criacao_data iswon islost netvalue organization_id",
        (1, JANUARY, True, True, 10, 5),
        (1, MARCH, None, True, 99, 5),
        (2, JANUARY, True, None, 10, None),
        (3, JANUARY, None, None, 99, 6),
        (4, JANUARY, True, None, None, None),
        (None, JANUARY, True, None, 99, None),
        (1, None, True, None, 99, None),
    )
    inputs = make_inputs(stored_deals=deals, lookups=users)
    assert collect_sorted_tuples(analytics.executive_scorecard(spark, inputs)) == [
        (1, 2025, 7, 2, 1, 1, 1, 10, 0.5, 1),
        (2, 2025, 7, 1, 1, 0, 0, 10, 1, 1),
        (3, 2025, 7, 1, 0, 0, 1, 0, None, 3),
        (4, 2025, None, 1, 1, 0, 0, 0, 1, 1),
    ]


def test_funnel_step_is_forward_filled_through_months_without_transitions(
    spark, make_inputs
):
    step_logs = make_records(
        "id dealId pipelineStepId enterDate value",
        (2, 1, 20, "2025-01-10", 5),
        (1, 1, 10, "2025-01-10", 99),
        (3, 2, 20, "2025-01-31T23:59:59", None),
        (4, 2, 30, "2025-02-28T21:00:00-03:00", 7),
        (5, 1, None, "2025-06-01", 99),
        (6, 99, 10, "2025-06-01", 99),
    )
    inputs = make_inputs(
        api_lines=make_raw_lines("step_logs", *step_logs), stored_deals=[{}, {}]
    )
    assert collect_sorted_tuples(analytics.funnel_month_end_stock(spark, inputs)) == [
        (JANUARY, 20, 2, 2, 5),
        (FEBRUARY, 20, 2, 0, 5),
        (MARCH, 20, 1, 0, 5),
        (MARCH, 30, 1, 1, 7),
    ]


def test_ranks_top_ten_clients_and_breaks_ties_by_lowest_id(spark, make_inputs):
    deals = [
        {"organization_id": client_id, "iswon": client_id != 1, "criacao_data": MARCH}
        for client_id in range(1, 14)
    ]
    items = make_records(
        "main_id channel_id isgroupingproduct netvalue",
        *((deal_id, 944, False, None) for deal_id in range(1, 14)),
        *[
            (13, 944, False, 5),
            (12, 944, True, 99),
            (12, 944, None, 99),
            (12, None, False, 99),
        ],
    )
    clients = [{"organization_id": 13, "name": "Largest"}]
    inputs = make_inputs(
        stored_deals=deals, stored_items=items, stored_organizations=clients
    )
    assert collect_sorted_tuples(analytics.top_clients_per_channel(spark, inputs)) == [
        (2025, 944, 1, 13, "Largest", 5, 1),
        *((2025, 944, client_id, client_id, None, 0, 1) for client_id in range(2, 11)),
    ]
