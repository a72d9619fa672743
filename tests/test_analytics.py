"""Tests for deal status boundary cases and for estimates against exact results."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, time
from statistics import fmean

import pytest

from spotledger import analytics, quality
from spotledger.analytics.clients import estimate_rolling_clients
from spotledger.quality.feeds import compute_poll_coverage
from spotledger.sources.inputs import Inputs
from spotledger.statements import statement
from tests.builders import get_physical_plan, collect_sorted_tuples
from tests.comparison import run_reference_sql


def test_month_ranges_are_half_open_and_clamp_to_month_end(spark, make_inputs):
    expected_by_prior_date = {
        date(2023, 2, 27): (0, 0, 0, "Cliente Novo"),
        date(2023, 2, 28): (1, 0, 0, "Cliente Recorrente"),
        date(2023, 6, 29): (1, 0, 0, "Cliente Recorrente"),
        date(2023, 6, 30): (1, 0, 1, "Cliente Sazonal"),
        date(2023, 10, 30): (1, 0, 1, "Cliente Sazonal"),
        date(2023, 10, 31): (1, 0, 0, "Cliente Recorrente"),
        date(2024, 6, 29): (1, 0, 0, "Cliente Recorrente"),
        date(2024, 6, 30): (1, 1, 0, "Negócio Repetido"),
        date(2024, 8, 31): (0, 0, 0, "Cliente Novo"),
    }
    deals = [
        {
            "organization_id": client_id,
            "negotiatedvalue": 5,
            "criacao_data": created_date,
        }
        for client_id, prior_date in enumerate(expected_by_prior_date)
        for created_date in (prior_date, date(2024, 8, 31))
    ]
    labeled = collect_sorted_tuples(
        analytics.deal_status_strict(spark, make_inputs(stored_deals=deals))
    )
    assert [row[1:] for row in labeled[1::2]] == list(expected_by_prior_date.values())


def test_deal_counts_as_its_own_repeat_unless_value_is_null(spark, make_inputs):
    deals = [
        {"organization_id": 1, "criacao_data": date(2024, 1, 1)},
        {"organization_id": 1, "criacao_data": date(2024, 6, 1), "negotiatedvalue": 5},
        {"organization_id": 1, "criacao_data": date(2024, 6, 1)},
        {"organization_id": 1, "negotiatedvalue": 5},
        {"criacao_data": date(2024, 6, 1), "negotiatedvalue": 5},
    ]
    assert collect_sorted_tuples(
        analytics.deal_status(spark, make_inputs(stored_deals=deals))
    )[1:] == [
        (2, 1, 1, 0, "Negócio Repetido"),
        (3, 1, 0, 0, "Cliente Recorrente"),
        (4, None, None, None, None),
        (5, 0, 0, 0, "Cliente Novo"),
    ]


def test_top_clients_limit_is_applied_before_shuffle(spark, data_root):
    plan = get_physical_plan(
        analytics.top_clients_per_channel(spark, str(data_root / "sf0.001"))
    )
    assert "row_number(), 10, Partial" in plan


def test_active_client_estimates_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact = run_reference_sql(statement("exact_active_clients"), data_dir).to_pylist()
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            analytics.approx_active_clients(spark, data_dir)
        )
    }
    assert len(estimates) == len(exact)
    for row in exact:
        deal_count, client_count = estimates[row["report_month"], row["pipeline_id"]]
        assert deal_count == row["deal_count"]
        assert client_count == pytest.approx(row["active_clients"], rel=0.05, abs=1)


def test_client_sketch_handles_high_cardinality_and_skips_inactive_months(spark):
    deals_df = spark.range(600_000).selectExpr(
        "id % 400000 AS organization_id",
        "bigint(NULL) AS pipeline_id",
        "IF(id < 300000, DATE '2024-01-31', DATE '2025-06-01') AS criacao_data",
    )
    assert collect_sorted_tuples(estimate_rolling_clients(deals_df)) == [
        (date(2024, 1, 1), None, 300_000, pytest.approx(300_000, rel=0.03)),
        (date(2025, 6, 1), None, 600_000, pytest.approx(400_000, rel=0.03)),
    ]


def test_win_probability_equals_mean_over_outgoing_transitions(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    closed_deal_transitions_sql = f"""
        SELECT m.pipelinestep_id AS step, to_step, iswon IS TRUE AS won
        FROM ({statement("step_moves")}) m JOIN stored_deals USING (main_id)
        WHERE iswon OR islost"""
    actual = collect_sorted_tuples(analytics.funnel_win_probability(spark, data_dir))
    probabilities = {step: probability for step, _, probability in actual}
    next_probabilities = defaultdict(list)
    for transition in run_reference_sql(
        closed_deal_transitions_sql, data_dir
    ).to_pylist():
        is_terminal = transition["to_step"] is None
        next_probabilities[transition["step"]].append(
            transition["won"] if is_terminal else probabilities[transition["to_step"]]
        )
    assert actual == [
        (step, len(values), pytest.approx(fmean(values), abs=1e-12))
        for step, values in sorted(next_probabilities.items())
    ]


def test_poll_window_includes_start_and_can_span_midnight(spark, make_inputs):
    update_times = [
        "03-31T23:29:59",
        "03-31T20:30:00-03:00",
        "04-01T00:14:59.9",
        "04-01T00:15:00",
    ]
    inputs = make_inputs(
        deal_feed=[
            {"id": 1, "lastupdatedate": f"2025-{updated_at}"}
            for updated_at in update_times
        ]
    )
    window_df = quality.incremental_window(
        spark, inputs, end=datetime(2025, 4, 1, 0, 15)
    )
    assert collect_sorted_tuples(window_df, "record_id") == [(2,), (3,)]
    coverage_df = compute_poll_coverage(
        Inputs(spark, inputs).read("deal_feed"), run_at=time(0, 15)
    )
    assert collect_sorted_tuples(coverage_df, "caught", "missed") == [(1, 1), (1, 1)]
