"""Tests for consecutive full syncs, their row counts and dashboards on a small synthetic dataset."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from spotledger import analytics, dashboards, sales, tables
from spotledger.dashboards.revenue import publish_revenue
from spotledger.plans.accounting import get_outcome_counts
from spotledger.plans.run import Run
from spotledger.plans.successive import sync_twice
from spotledger.sources.inputs import Inputs, LiveInputs
from spotledger.storage.warehouse import Warehouse
from tests.builders import (
    figures,
    make_raw_lines,
    make_records,
    collect_sorted_tuples,
    write_inputs,
)

CUTOFF = datetime(2025, 6, 10)
MAY = date(2025, 5, 1)


def set_timestamps_to_cutoff(*rows: dict) -> list[dict]:
    return [{**row, "fetched_at": CUTOFF, "pulled_at": CUTOFF} for row in rows]


def step_logs(*rows: tuple) -> list[dict]:
    return make_raw_lines(
        "step_logs", *make_records("id dealId pipelineStepId enterDate", *rows)
    )


def make_sale(sale_id: str, **overrides: str) -> dict:
    return {
        "sale_id": sale_id,
        "executivo": "ANA REIS",
        "mes_ano": "05/2025",
        "meta": "3",
        **overrides,
    }


# Dues 2 and 3 duplicate due 1, so the first run deletes them. Both are redelivered, 3 with a new net value.
DUE = {
    "value": 10,
    "netvalue": 10,
    "duedate": "2025-05-20",
    "channel": {"id": 4},
    "userid": 7,
}
STORED_DUE = {
    **DUE,
    "main_id": 1,
    "duedate": date(2025, 5, 20),
    "channel_id": 4,
    "company_id": 6,
}
SOURCES = {
    "stored_deals": [{"responsible_id": 7, "organization_id": 1, "criacao_data": MAY}],
    "stored_organizations": [{"name": ""}],
    "stored_dues": [STORED_DUE] * 3,
    "stored_items": [
        {"main_id": 1, "channel_id": 4, "displaylocation_id": 99, "netvalue": 1}
    ],
    "lookups": [
        {
            "kind": "user",
            "user_id": 7,
            "name": "Ana",
            "lastname": "Reis",
            "equipe_id": 2,
        },
        {"kind": "team", "equipe_id": 2, "name": " North"},
        {"kind": "channel", "channel_id": 4, "name": "Radio"},
    ],
    "user_sheet": [{"user_id": text} for text in ("7", "7", "8", "8.5", "x")],
    "deal_feed": [
        {"id": 1, "organization": {}, "agencies": [None, {"id": 5}, {"id": 5}]},
        {"dues": [None]},
        *set_timestamps_to_cutoff(
            {
                "id": 1,
                "iswon": True,
                "windate": "2025-05-02",
                "dues": [{"id": 2, **DUE}],
            },
            {"id": 1, "dues": [{"id": 3, **DUE, "netvalue": 5}]},
            {"id": 2},
        ),
    ],
    "proposal_feed": [{"id": 1, "netvalue": 2, "itemsdigital": [None]}],
    "api_lines": [
        *step_logs(
            (1, 1, 10, "2025-05-01"), (1, 1, 99, None), (2, 2, 10, "2025-05-01")
        ),
        *make_raw_lines("step_logs", "", "{", {"id": 8}, {"id": 9, "value": 1e30}),
        *make_raw_lines(
            "activities", {"id": 1, "userOwnerId": 7, "startDate": "2025-05-03"}, {}
        ),
        *set_timestamps_to_cutoff(
            *step_logs(
                (1, 1, 99, None), (3, 1, 20, "2025-05-02"), (4, 2, 20, "2025-05-02")
            )
        ),
        *set_timestamps_to_cutoff(
            *make_raw_lines("activities", {"id": 1, "isDone": True, "dealId": 1})
        ),
    ],
    "sales_sheet": [
        *(
            make_sale("a"),
            make_sale("a"),
            make_sale("b"),
            make_sale("#REF!"),
            make_sale("", regiao="ESP. CEDIDO"),
        ),
        *set_timestamps_to_cutoff(make_sale("a", realizado="2")),
    ],
}


@pytest.fixture(scope="module")
def synced(spark, tmp_path_factory):
    """Run two consecutive syncs and return both runs and their table statistics."""
    inputs = Inputs(spark, write_inputs(tmp_path_factory.mktemp("inputs"), SOURCES))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    runs = Run(inputs.during(until=CUTOFF), warehouse), Run(
        inputs.during(since=CUTOFF), warehouse
    )
    return *runs, collect_sorted_tuples(sync_twice(*runs))


@pytest.fixture
def live(synced, tmp_path):
    """Return inputs backed by the synced warehouse, with no source files to fall back on."""
    return LiveInputs(str(tmp_path), synced[0].warehouse)


def test_redelivered_deleted_due_is_rebuilt_from_feed_only_and_repaired_again(synced):
    _, second_run, table_stats = synced
    assert len(table_stats) == 48
    assert [row for row in table_stats if row[1] in ("dues", "proposals", "sales")] == [
        (1, "dues", 3, 1, 10, 0, 0),
        (1, "proposals", 0, 1, 2, 0, 0),
        (1, "sales", 0, 2, None, 0, 0),
        (2, "dues", 1, 2, 15, 2, 1),
        (2, "proposals", 1, 1, 2, 0, 0),
        (2, "sales", 2, 1, None, 0, 0),
    ]
    assert (2, "deals", 1, 2, 0, 0, 0) in table_stats
    dues_df = second_run.warehouse.read(tables.DUES)
    assert collect_sorted_tuples(dues_df, "dues_id", "company_id") == [
        (1, 6),
        (3, None),
    ]


def test_step_log_arriving_one_run_before_its_deal_is_counted_and_dropped(synced):
    first_run, second_run, _ = synced
    assert collect_sorted_tuples(
        second_run.warehouse.read(tables.STEP_HISTORY), "id"
    ) == [(1,), (3,), (4,)]
    assert figures(first_run.report, "rows_of_step_logs")[0]["unknown_deal"] == 2
    assert get_outcome_counts(second_run)["step_logs"] == {
        "accepted": 2,
        "already_stored": 1,
    }


def test_report_counts_every_row_by_outcome(synced):
    outcome_counts = {
        entry.subject.removeprefix("rows_of_"): entry.figures
        for entry in synced[0].report.entries
        if entry.subject.startswith("rows_of_")
    }
    assert outcome_counts == {
        "deals": {"accepted": 1, "no_id": 1},
        "dues": {"no_id": 1},
        "agencies": {"accepted": 1, "no_id": 1, "repeated_id": 1},
        "clients": {"no_id": 1},
        "proposals": {"accepted": 1},
        "items": {"no_id": 1},
        "step_logs": {
            "accepted": 1,
            "blank": 1,
            "invalid": 1,
            "malformed": 1,
            "repeated_id": 1,
            "unknown_deal": 2,
        },
        "activities": {"accepted": 1, "no_id": 1},
        "sales": {"accepted": 2, "excluded": 1, "no_id": 1, "repeated_id": 1},
        "users": {"accepted": 1, "already_stored": 2, "no_id": 1, "repeated_id": 1},
    }


def test_seller_report_reads_only_from_warehouse(spark, live):
    assert collect_sorted_tuples(dashboards.warehouse_seller_report(spark, live)) == [
        (None, MAY, None, 1, 1, 0, 0, 0, 0, 0, 0),
        (7, MAY, 2, 2, 1, 1, 1, 1, 3, 2, 15),
    ]


def test_reports_read_synced_history_activities_and_sales(spark, live):
    transitions_df = analytics.funnel_step_durations(spark, live)
    assert collect_sorted_tuples(transitions_df, "from_step", "to_step", "moves") == [
        (10, 20, 1),
        (20, None, 2),
    ]
    assert collect_sorted_tuples(analytics.funnel_win_probability(spark, live)) == [
        (10, 1, 1),
        (20, 1, 1),
    ]
    assert collect_sorted_tuples(analytics.activity_summary(spark, live)) == [
        (7, MAY, 1, 1, 0, 0, 1, 1)
    ]
    assert collect_sorted_tuples(sales.sales_target_attainment(spark, live)) == [
        (MAY, 7, 3, 2, 3, 2, 2 / 3)
    ]


def test_revenue_mart_has_current_labels_and_nulls_for_unknown_values(live):
    mart_df = publish_revenue(Run(live, live.warehouse))
    assert collect_sorted_tuples(mart_df, "dues_id", "due_month", "basket_value") == [
        (1, MAY, 10),
        (3, MAY, 5),
    ]
    assert set(collect_sorted_tuples(mart_df, *mart_df.columns[8:])) == {
        (
            True,
            1,
            "Cliente Novo",
            None,
            "Cliente Ativo",
            None,
            None,
            " North",
            "Radio",
            None,
        )
    }
