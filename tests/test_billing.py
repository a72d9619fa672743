"""Tests for dues repair and basket allocation on small datasets."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf

import pytest

from spotledger import billing
from spotledger.billing.overpayment import find_outdated_dues, prune_outdated_dues
from spotledger.billing.repair import repair_dues
from spotledger.billing.retired_ids import migrate
from spotledger.operators import skew
from spotledger.sources.inputs import Inputs
from spotledger.tables import DEALS, DUES, ITEMS
from tests.builders import get_physical_plan, collect_sorted_tuples


def make_due(deal_id, amount, day=None, **overrides):
    registered_at = day and datetime(2025, 1, day)
    return {
        "main_id": deal_id,
        "netvalue": amount,
        "registerdate": registered_at,
        **overrides,
    }


def make_item(deal_id, amount, channel=None, location=None, **overrides):
    placement = {"channel_id": channel, "displaylocation_id": location}
    return {
        "main_id": deal_id,
        "netvalue": amount,
        "isgroupingproduct": False,
        **placement,
        **overrides,
    }


def test_channel_backfill_uses_highest_priority_source(spark, make_inputs):
    inputs = make_inputs(
        lookups=[
            {"kind": "displaylocation", "displaylocation_id": 1, "channel_id": 11},
            {"kind": "product", "product_id": 1, "channel_id": 22},
            {"kind": "product", "product_id": 1, "channel_id": 21},
        ],
        stored_deals=[{"main_id": 1, "product_id": 1, "responsible_id": 7}],
        stored_items=[
            *(
                make_item(2, 30, channel=32),
                make_item(2, 10, channel=31),
                make_item(2, 20, channel=31),
            ),
            make_item(2, 5, channel=31, isgroupingproduct=None),
            make_item(2, None, product_id=1),
        ],
        stored_dues=[
            *(
                make_due(1, 0, channel_id=5, displaylocation_id=1),
                make_due(1, 0, displaylocation_id=1),
            ),
            *(
                make_due(1, 0, user_id=8),
                make_due(2, 30),
                make_due(2, None),
                make_due(None, 30),
            ),
        ],
    )
    assert collect_sorted_tuples(billing.dues_backfill(spark, inputs)) == [
        (1, 7, 5, "stored"),
        (2, 7, 11, "location"),
        (3, 8, 21, "deal_product"),
        (4, None, 31, "exact_match"),
        (5, None, 21, "item_product"),
        (6, None, None, None),
    ]


def test_pruning_keeps_only_unambiguously_latest_due(make_run):
    sources = {
        "stored_deals": [{"iswon": True, "netvalue": 100}] * 4,
        "stored_dues": [
            *(make_due(1, 1, day=1), make_due(1, 100, day=2)),
            *(make_due(2, 100, day=2), make_due(2, 100, day=2)),
            *(make_due(3, 100, day=2), make_due(3, 100)),
            *(make_due(4, Decimal("0.99"), day=1), make_due(4, 100, day=2)),
        ],
    }
    pruned = make_run(DEALS, DUES, **sources).apply(prune_outdated_dues)
    assert collect_sorted_tuples(pruned.rows(), "dues_id") == [(2,), (6,), (7,), (8,)]
    assert pruned.counts == {"deleted": 4}
    assert make_run().apply(prune_outdated_dues).counts == {"deleted": 0}


def test_large_items_table_is_semi_joined_to_deals_missing_channel(
    as_if_large, make_inputs
):
    inputs = make_inputs(
        stored_deals=[{"main_id": 1, "responsible_id": 7}],
        stored_items=[make_item(1, 30, channel=31), make_item(2, 30, channel=32)],
        stored_dues=[make_due(1, 30, channel_id=5), make_due(2, 30)],
    )
    backfilled_df = billing.dues_backfill(as_if_large, inputs)
    assert "LeftSemi" in get_physical_plan(backfilled_df)
    assert collect_sorted_tuples(backfilled_df) == [
        (1, 7, 5, "stored"),
        (2, None, 32, "exact_match"),
    ]


@pytest.mark.parametrize(("most_keys", "is_shuffled"), [(1, False), (0, True)])
def test_dues_are_shuffled_only_if_overpaid_deals_exceed_broadcast_limit(
    as_if_large, make_inputs, monkeypatch, most_keys, is_shuffled
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", most_keys)
    input_dir = make_inputs(
        stored_deals=[{"iswon": True, "netvalue": 100}] * 2,
        stored_dues=[
            make_due(1, 1, day=1),
            make_due(1, 100, day=2),
            make_due(2, 100, day=1),
        ],
    )
    inputs = Inputs(as_if_large, input_dir)
    outdated_df = find_outdated_dues(
        inputs.read("stored_dues"), inputs.read("stored_deals")
    )
    assert ("hashpartitioning" in get_physical_plan(outdated_df)) == is_shuffled
    assert collect_sorted_tuples(outdated_df, "dues_id") == [(1,)]


def test_each_repair_step_uses_previous_step_output(make_run):
    run = make_run(
        *(DEALS, DUES, ITEMS),
        lookups=[
            {"kind": "displaylocation", "displaylocation_id": 1, "channel_id": 11}
        ],
        stored_deals=[{"iswon": True, "netvalue": 100, "responsible_id": 7}] * 2,
        stored_dues=[
            make_due(1, 60, day=1, channel_id=11),
            make_due(1, 60, day=2, displaylocation_id=1),
            make_due(1, 40, day=1, user_id=8),
            *(make_due(2, 99, day=1), make_due(2, 100, day=2)),
        ],
    )
    repaired = run.apply(repair_dues)
    assert collect_sorted_tuples(repaired.rows(), "dues_id") == [(2,), (3,), (5,)]
    assert repaired.counts == {
        "users_filled": 4,
        "channels_filled": 1,
        "duplicates_deleted": 1,
        "outdated_deleted": 1,
    }


def test_basket_allocation_handles_missing_placements_and_zero_totals(
    spark, make_inputs
):
    inputs = make_inputs(
        stored_items=[
            *(make_item(1, 25, 1, 1), make_item(1, 75, channel=1)),
            *(make_item(2, 5, 1, 1), make_item(2, -5, 1, 2), make_item(2, None, 1, 3)),
        ],
        stored_dues=[
            make_due(1, 80, duedate=date(2025, 1, 2)),
            make_due(2, 10),
            make_due(2, 0),
            make_due(3, 10),
        ],
    )
    basket_df = billing.basket_rebuild(spark, inputs)
    assert collect_sorted_tuples(
        basket_df, "dues_id", "displaylocation_id", "basket_value"
    ) == [
        (1, 1, 20),
        *((2, 1, inf), (2, 2, -inf), (2, 3, 10)),
        *((3, 1, None), (3, 2, None), (3, 3, 0)),
    ]
    assert collect_sorted_tuples(basket_df.filter("dues_id = 1"), "basket_id") == [
        ("1nan112025-01-02",)
    ]


def test_basket_totals_match_reconciliation_allocations(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    basket_df = billing.basket_rebuild(spark, sample_dir)
    basket_totals = dict(
        collect_sorted_tuples(basket_df.groupBy("main_id").sum("basket_value"))
    )
    reconciliation_df = billing.basket_reconciliation(spark, sample_dir).filter(
        "coverage != 'zero_total'"
    )
    for deal_id, allocated in collect_sorted_tuples(
        reconciliation_df, "main_id", "allocated"
    ):
        assert (basket_totals.get(deal_id) or 0) == pytest.approx(allocated, abs=1e-6)


def test_aging_bucket_bounds_are_inclusive(spark, make_inputs):
    today = date(2030, 1, 1)
    overdue = [
        make_due(1, 1, duedate=today - timedelta(days))
        for days in (0, 1, 30, 31, 90, 91)
    ]
    paid = [
        make_due(1, 1, paymentdate=today),
        make_due(1, 1, paymentdate=today + timedelta(1)),
    ]
    inputs = make_inputs(stored_deals=[{"iswon": True}], stored_dues=overdue + paid)
    bucket_counts = collect_sorted_tuples(
        billing.receivables_aging(spark, inputs, as_of=today), "age_band", "dues_count"
    )
    single_due_buckets = dict.fromkeys(
        ["not_due", "31_60", "61_90", "over_90", "undated"], 1
    )
    assert dict(bucket_counts) == {"1_30": 2, **single_due_buckets}


def test_migration_replaces_retired_ids_once_and_preserves_other_values(make_run):
    run = make_run(
        *(DUES, ITEMS),
        stored_dues=[
            make_due(1, 5, channel_id=484, displaylocation_id=15661),
            make_due(1, 6, channel_id=1),
        ],
        stored_items=[make_item(1, 7, 955, 15661), make_item(1, 8, None, 15661)],
    )
    assert migrate(run).count() == 2
    columns = ("netvalue", "channel_id", "displaylocation_id")
    assert collect_sorted_tuples(run.warehouse.read(DUES), *columns) == [
        (5, 941, 14265),
        (6, 1, None),
    ]
    assert collect_sorted_tuples(run.warehouse.read(ITEMS), *columns) == [
        (7, 934, 15661),
        (8, None, 15661),
    ]
    assert migrate(make_run()).isEmpty()
