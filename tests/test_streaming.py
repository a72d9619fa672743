"""Tests for streaming queries under restarts, replays and out-of-order data."""

from __future__ import annotations

from datetime import datetime
from itertools import count

import pytest

from spotledger import tables
from spotledger.session import CLUSTER_SQL_DEFAULTS
from spotledger.statements import statement
from spotledger.streaming.basket import follow_basket
from spotledger.streaming.deals import follow_deals
from spotledger.streaming.monitor import (
    CHANGE_WINDOWS,
    follow_change_windows,
    stream_change_windows,
)
from spotledger.streaming.organizations import (
    COUNTED_DEALS,
    STATUSES,
    follow_organization_status,
)
from spotledger.streaming.runner import read_source_stream
from spotledger.streaming.sales import LAST_COPY, SALES_CHANGES, follow_sales_sheet
from spotledger.streaming.step_log import follow_step_logs
from tests.builders import make_raw_lines, collect_sorted_tuples, write_source
from tests.comparison import assert_same_rows, run_reference_sql
from tests.faults import stop_at_commit


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new landing file and returns a stream of all files."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    record_ids = count(1)
    landing_dir.mkdir()

    def land_rows(source, *rows):
        rows_with_ids = [
            {
                **dict.fromkeys(("record_id", "line_id", "row_id"), next(record_ids)),
                **row,
            }
            for row in rows
        ]
        write_source(landing_dir / f"{next(file_ids)}.parquet", source, rows_with_ids)
        return read_source_stream(spark, source, landing_dir)

    return land_rows


def make_deal_update(deal_id, day, **values):
    return {"id": deal_id, "lastupdatedate": f"2025-04-{day:02d}", **values}


@pytest.mark.parametrize(
    "just_after", [False, True], ids=["before the commit", "after it"]
)
def test_late_update_only_fills_nulls_across_restart(make_run, deliver, just_after):
    run = make_run(
        stored_deals=[{"description": "stored", "netvalue": 1, "iswon": False}]
    )
    feed_stream = deliver("deal_feed", make_deal_update(1, 20, description="newest"))
    follow_deals(run, feed_stream)
    deliver(
        "deal_feed",
        make_deal_update(1, 10, description="late", netvalue=2),
        make_deal_update(2, 1),
    )
    with stop_at_commit(tables.DEALS, just_after):
        follow_deals(run, feed_stream)
    deliver("deal_feed", make_deal_update(1, 5, description="oldest", netvalue=3))
    follow_deals(run, feed_stream)

    deals = run.warehouse.open(tables.DEALS)
    assert collect_sorted_tuples(
        deals.rows(), "main_id", "description", "netvalue", "iswon"
    ) == [
        (1, "newest", 2, False),
        (2, None, None, None),
    ]
    assert deals.version == 4


def test_step_history_entry_is_written_exactly_once(make_run, deliver):
    run = make_run(tables.DEALS, stored_deals=[{"main_id": 1}])
    # The truncated line is synthetic.
    lines_stream = deliver(
        "api_lines", *make_raw_lines("step_logs", {"id": 1, "dealId": 1}, '{"id": 2')
    )
    with stop_at_commit(tables.STEP_HISTORY, just_after=True):
        follow_step_logs(run, lines_stream)
    duplicate_entry = {"id": 1, "dealId": 1, "value": 9}
    new_entry = {"id": 2, "dealId": 1, "value": 5}
    deliver("api_lines", *make_raw_lines("step_logs", duplicate_entry, new_entry))
    follow_step_logs(run, lines_stream)

    assert collect_sorted_tuples(
        run.warehouse.read(tables.STEP_HISTORY), "id", "value"
    ) == [(1, None), (2, 5)]
    quarantined_df = run.spark.read.parquet(
        str(run.quarantine_folder / "rejected_step_logs")
    )
    assert collect_sorted_tuples(quarantined_df, "line") == [('{"id": 2',)]


def test_failure_between_table_commits_does_not_duplicate_changes(make_run, deliver):
    def make_snapshot(day, **targets):
        pulled_at = datetime(2025, 6, day)
        return [
            {"pulled_at": pulled_at, "sale_id": sale_id, "meta": target}
            for sale_id, target in targets.items()
        ]

    run = make_run()
    sheet_stream = deliver(
        "sales_sheet", *make_snapshot(1, a="1", b=""), *make_snapshot(2, a="2", b=None)
    )
    with stop_at_commit(LAST_COPY):
        follow_sales_sheet(run, sheet_stream)
    deliver("sales_sheet", *make_snapshot(3, **{"#REF!": "0"}))
    follow_sales_sheet(run, sheet_stream)
    deliver("sales_sheet", *make_snapshot(4, b=None))
    follow_sales_sheet(run, sheet_stream)

    changes_df = run.warehouse.read(SALES_CHANGES)
    assert collect_sorted_tuples(
        changes_df, "day(pulled_at)", "sale_id", "change_type", "old_meta", "new_meta"
    ) == [
        (1, "a", "insert", None, "1"),
        (1, "b", "insert", None, None),
        (2, "a", "update", "1", "2"),
        (4, "a", "delete", "2", None),
    ]


def test_reassigned_due_leaves_no_stale_basket_rows(make_run, deliver):
    item_defaults = {"channel_id": 1, "netvalue": 10}
    run = make_run(
        stored_dues=[{"main_id": 1, "netvalue": 100, "user_id": 7}],
        stored_items=[
            {"main_id": 1, "displaylocation_id": location_id, **item_defaults}
            for location_id in (1, 2)
        ],
    )
    feed_stream = deliver(
        "deal_feed",
        make_deal_update(2, 10, dues=[{"id": 1, "netvalue": 60, "userid": 8}]),
    )
    follow_basket(run, feed_stream)
    assert run.warehouse.read(tables.BASKET).isEmpty()

    deliver("deal_feed", make_deal_update(1, 11, dues=[{"id": 1, "netvalue": 80}]))
    with stop_at_commit(tables.BASKET, just_after=True):
        follow_basket(run, feed_stream)
    follow_basket(run, feed_stream)
    basket_df = run.warehouse.read(tables.BASKET)
    assert collect_sorted_tuples(basket_df, "main_id", "user_id", "basket_value") == [
        (1, 7, 40),
        (1, 7, 40),
    ]


def test_reassigned_deal_is_counted_once_across_restart(make_run, deliver):
    run = make_run(
        stored_organizations=[{}, {}, {}],
        stored_deals=[{"organization_id": 1, "iswon": False}],
    )

    def read_statuses():
        return collect_sorted_tuples(
            run.warehouse.read(STATUSES).drop("won_deals", "unknown_deals")
        )

    feed_stream = deliver(
        "deal_feed", make_deal_update(1, 10, organization={"id": 2}, iswon=True)
    )
    follow_organization_status(run, feed_stream)
    assert read_statuses()[:2] == [(1, 0, "Cliente Ausente"), (2, 1, "Cliente Ativo")]

    deliver("deal_feed", make_deal_update(1, 11, organization={"id": 3}))
    with stop_at_commit(COUNTED_DEALS):
        follow_organization_status(run, feed_stream)
    follow_organization_status(run, feed_stream)
    assert read_statuses() == [
        (1, 0, "Cliente Ausente"),
        (2, 0, "Cliente Ausente"),
        (3, 1, "Prospect"),
    ]


@pytest.mark.parametrize(
    "just_after", [False, True], ids=["before the commit", "after it"]
)
def test_windows_count_replayed_batch_once(make_run, deliver, just_after):
    run = make_run()
    feed_stream = deliver(
        "deal_feed",
        make_deal_update(1, 1),
        make_deal_update(1, 1),
        make_deal_update(2, 30),
    )
    with stop_at_commit(CHANGE_WINDOWS, just_after):
        follow_change_windows(run, feed_stream)
    deliver(
        "deal_feed",
        make_deal_update(1, 1),
        {"id": 1, "lastupdatedate": "2025-04-01T00:44:59.999999"},
    )
    follow_change_windows(run, feed_stream)
    windows_df = run.warehouse.read(CHANGE_WINDOWS).drop(
        "last_fetched_at", "max_delay_seconds"
    )
    assert collect_sorted_tuples(windows_df) == [
        (datetime(2025, 4, 1), 4, 2, 1),
        (datetime(2025, 4, 30), 1, 1, 1),
    ]


def test_windows_report_max_delay_and_handle_year_10000_in_large_table(
    as_if_large, make_inputs
):
    update_timestamps = [
        "2025-04-01T07:59:58.5",
        "9999-12-31T23:59:59-03:00",
        "2025-04-01T08:00:01",
    ] * 2
    feed = [{"id": 1, "lastupdatedate": timestamp} for timestamp in update_timestamps]
    windows_df = stream_change_windows(as_if_large, make_inputs(deal_feed=feed))
    future_delay_seconds = (
        datetime(2025, 4, 1, 5) - datetime(9999, 12, 31, 23, 59, 59)
    ).total_seconds()
    assert collect_sorted_tuples(
        windows_df, "year(window_start)", "deliveries", "max_delay_seconds"
    ) == [
        (2025, 4, 1.5),
        (10_000, 2, future_delay_seconds),
    ]


def test_replay_keeps_records_with_ids_beyond_double_precision(spark, make_inputs):
    feed = [
        make_deal_update(deal_id, 1, record_id=2**60 + 1 + deal_id)
        for deal_id in range(4)
    ]
    windows_df = stream_change_windows(spark, make_inputs(deal_feed=feed))
    assert collect_sorted_tuples(windows_df, "deliveries") == [(4,)]


def test_cluster_state_store_result_matches_reference_sql(spark, data_root):
    session = spark.newSession()
    sample_dir = str(data_root / "sf0.001")
    for key, value in CLUSTER_SQL_DEFAULTS.items():
        session.conf.set(key, value)
    windows = stream_change_windows(session, sample_dir).toArrow()
    assert_same_rows(
        windows, run_reference_sql(statement("stream_change_windows"), sample_dir)
    )
