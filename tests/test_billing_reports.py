"""Tests for the billing reports against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from spotledger import billing
from spotledger.billing.duplicates import remove_duplicate_dues
from spotledger.tables import DUES
from tests.builders import make_records, collect_sorted_tuples

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)


def test_delay_quantiles_are_observed_values(spark, make_inputs):
    dues = [
        {
            "channel_id": channel_id,
            "duedate": JANUARY,
            "paymentdate": JANUARY + timedelta(days),
        }
        for channel_id, days in [*((1, days) for days in range(1, 11)), (None, -3)]
    ]
    dues += [
        {"channel_id": 1, "duedate": JANUARY},
        {"channel_id": 2, "paymentdate": JANUARY},
    ]
    quantiles_df = billing.approx_payment_delay_quantiles(
        spark, make_inputs(stored_dues=dues)
    )
    assert collect_sorted_tuples(quantiles_df) == [
        (None, 2025, 1, -3, -3, -3),
        (1, 2025, 10, 5, 9, 10),
    ]


def test_rollup_excludes_missing_placements_and_zero_total_deals(spark, make_inputs):
    items = make_records(
        "main_id channel_id displaylocation_id netvalue",
        *[(1, 1, 1, 50), (1, 1, 2, 25), (1, None, 1, 25), (1, 2, 1, None)],
        *[(2, 1, 1, 10), (3, 1, 1, 5), (3, 1, 2, -5)],
    )
    dues = make_records(
        "main_id duedate netvalue",
        *[(1, date(2025, 1, 31), 100), (2, JANUARY, 8), (3, JANUARY, 9)],
        *[(1, None, 7), (1, FEBRUARY, None)],
    )
    rollup_df = billing.basket_revenue_rollup(
        spark, make_inputs(stored_items=items, stored_dues=dues)
    )
    assert collect_sorted_tuples(rollup_df) == [
        ("channel", JANUARY, 1, None, 83, 2),
        ("channel", JANUARY, 2, None, 0, 1),
        ("location", JANUARY, 1, 1, 58, 2),
        ("location", JANUARY, 1, 2, 25, 1),
        ("location", JANUARY, 2, 1, 0, 1),
        ("month", JANUARY, None, None, 83, 2),
        ("total", None, None, None, 83, 2),
    ]


def test_deduplication_prefers_null_timestamp_then_latest_then_first_row(make_run):
    dues = make_records(
        "value main_id registerdate",
        *[(1, 7, LATE), (1, None, None), (1, None, EARLY)],
        *[(2, 7, EARLY), (2, 8, LATE), (2, 7, LATE)],
        (None, 7, EARLY),
    )
    run = make_run(DUES, stored_dues=dues)
    assert collect_sorted_tuples(remove_duplicate_dues(run)) == [
        (2, None, 2, 1),
        (5, 8, 2, 2),
        (7, 7, 0, 0),
    ]
    written_rows = collect_sorted_tuples(
        run.warehouse.read(DUES), "dues_id", "value", "registerdate"
    )
    assert written_rows == [(2, 1, None), (5, 2, LATE), (7, None, EARLY)]


def test_impact_report_follows_repair_step_order(spark, make_inputs):
    inputs = make_inputs(
        stored_deals=[{"iswon": True, "netvalue": 10}],
        lookups=[{"kind": "displaylocation", "displaylocation_id": 4, "channel_id": 5}],
        stored_dues=make_records(
            "main_id netvalue duedate channel_id displaylocation_id registerdate",
            (1, 10, JANUARY, 5, None, LATE),
            (1, 10, JANUARY, None, 4, EARLY),
            (2, 10, JANUARY, 5, None, EARLY),
            (1, 3, FEBRUARY, None, 4, EARLY),
            (None, None, None, None, None, None),
        ),
    )
    assert collect_sorted_tuples(billing.dues_repair_impact(spark, inputs)) == [
        (None, "kept", 1, 0, 0),
        (JANUARY, "duplicate", 1, 10, 1),
        (JANUARY, "duplicate_other_deal", 1, 10, 0),
        (JANUARY, "kept", 1, 10, 0),
        (FEBRUARY, "pruned", 1, 3, 1),
    ]


def test_won_deal_is_overpaid_when_excess_is_at_least_one_unit(spark, make_inputs):
    deals = make_records(
        "iswon islost netvalue",
        *[
            (True, True, 10),
            (True, None, 10),
            (None, None, 10),
            (True, None, 0),
            (True, None, -5),
        ],
    )
    dues = make_records(
        "main_id netvalue",
        *[
            (1, 5),
            (1, 6),
            (1, None),
            (2, Decimal("10.99")),
            (3, 99),
            (4, 99),
            (5, None),
        ],
    )
    overpaid_df = billing.overpaid_deals(
        spark, make_inputs(stored_deals=deals, stored_dues=dues)
    )
    assert collect_sorted_tuples(overpaid_df) == [(1, 10, 11, 1, 3)]


def test_stale_dues_are_based_on_latest_non_empty_payment_plan(spark, make_inputs):
    feed = make_records(
        "id lastupdatedate dues",
        (1, "2025-04-01", [{"id": 1}, {"id": 2}]),
        (1, "2025-04-02", [{"id": 1}]),
        (1, "2025-04-02", [{"id": 2}]),
        (2, "2025-04-02", [None, {}]),
        (4, "2025-04-02", [{"id": 2}]),
    )
    dues = make_records("main_id netvalue", (1, 1), (1, 2), (2, 3), (3, 4), (None, 5))
    stale_df = billing.stale_dues(spark, make_inputs(deal_feed=feed, stored_dues=dues))
    assert collect_sorted_tuples(stale_df) == [(2, 1, 2, None, 2)]
