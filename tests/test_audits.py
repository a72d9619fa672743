"""Tests for the data quality audits against hand-computed results. Malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from spotledger import crm, quality
from spotledger.quality.raw_lines import audit_lines
from tests.builders import (
    get_physical_plan,
    make_raw_lines,
    make_records,
    collect_sorted_tuples,
)


def test_accepted_lines_match_loaded_rows(spark, make_inputs):
    logs = make_records(
        "id dealId", (1, 99), (1, 1), (1, 2), (1, 2), (2, 1), (3, None), (None, 1)
    )
    activities = make_records(
        "id dealId startDate", (1, 1, ""), (1, None, None), (2, 99, ""), (3, 1, "x")
    )
    lines = [
        *make_raw_lines(
            "step_logs", *logs, {"id": 4, "dealId": 1, "value": 1e30}, "", "[]"
        ),
        *make_raw_lines("activities", *activities),
    ]
    inputs = make_inputs(
        api_lines=[*lines, {"line_id": 2, **lines[1]}], stored_deals=[{}, {}]
    )
    assert collect_sorted_tuples(quality.api_line_outcomes(spark, inputs)) == [
        ("activities", "accepted", 1, 1),
        ("activities", "repeated_id", 1, 0),
        ("activities", "unknown_deal", 1, 1),
        ("activities", "unreadable_time", 1, 1),
        ("step_logs", "accepted", 2, 1),
        ("step_logs", "malformed", 1, 0),
        ("step_logs", "no_deal", 1, 0),
        ("step_logs", "no_id", 1, 1),
        ("step_logs", "out_of_range", 1, 1),
        ("step_logs", "repeated_id", 2, 1),
        ("step_logs", "unknown_deal", 1, 1),
    ]
    assert collect_sorted_tuples(
        crm.step_log_append(spark, inputs), "id", "main_id"
    ) == [(1, 1), (2, 1)]


def test_overrides_include_only_values_changed_by_rules(spark, make_inputs):
    won_step_fields = {"pipeline": {"id": 1233}, "pipelinestep": {"id": 6865}}
    feed = [
        {"id": 1, **won_step_fields},
        {"id": 2, "iswon": True, **won_step_fields},
        {"id": 3, "islost": True, "pipelinestep": {"id": 5}, "sequenceorder": 7},
        {"id": 4, "islost": True},
        {"id": 4, "islost": False, "lastupdatedate": "2025-04-01"},
    ]
    assert collect_sorted_tuples(
        quality.deal_overrides(spark, make_inputs(deal_feed=feed))
    ) == [
        (1, "iswon", None, "true", 1),
        (3, "pipelinestep_id", "5", "61124", 3),
    ]


def test_changed_cells_are_cast_to_strings_and_nulls_are_not_applied(
    spark, make_inputs
):
    stored_due = dict(
        main_id=1, value=5, netvalue=4, channel_id=934, duedate=date(2025, 1, 2)
    )
    incoming_due = dict(
        id=1,
        netvalue=4,
        channel={"id": 944},
        registerdate="2025-01-01T00:00:00.5-03:00",
    )
    inputs = make_inputs(
        stored_dues=[stored_due] * 2,
        deal_feed=[{"id": 1, "dues": [incoming_due, {"id": 9}]}],
    )
    assert collect_sorted_tuples(quality.dues_changed_cells(spark, inputs)) == [
        (1, "duedate", "2025-01-02", None, False),
        (1, "registerdate", None, "2025-01-01 03:00:00.500000", True),
        (1, "value", "5.00", "0.00", True),
    ]


def test_null_keys_are_equal_only_in_uniqueness_check(spark, make_inputs):
    inputs = make_inputs(
        deal_feed=[{"id": 1, "dues": [None, {}]}, {"dues": []}],
        proposal_feed=[
            {"id": 1, "items": [{"id": 1}, {"id": 2}], "itemsdigital": [{"id": 1}]}
        ]
        * 2,
    )
    assert collect_sorted_tuples(quality.feed_quality_report(spark, inputs)) == [
        ("deals", 2, 1, 1, 0, 1, True),
        ("dues", 2, 2, 0, 0, 0, False),
        ("organizations", 0, 0, 0, 0, 0, True),
        ("proposal_items", 6, 0, 2, 2, 4, False),
        ("proposals", 2, 0, 1, 1, 2, False),
    ]


def test_schema_drift_distinguishes_populated_null_and_missing_fields(
    spark, make_inputs
):
    lines = make_raw_lines(
        "step_logs", {"id": "", "ID": {"x": 1}}, {"id": None}, {}, '{"cut": 1'
    )
    inputs = make_inputs(api_lines=[*lines, {"line_id": 1, **lines[0]}])
    drift_df = quality.ndjson_schema_drift(spark, inputs)
    assert drift_df.count() == 8 + 15 + 1
    assert collect_sorted_tuples(
        drift_df.filter("lower(field_name) IN ('id', 'value')")
    ) == [
        ("activities", "id", True, 0, 0, 0),
        ("step_logs", "ID", False, 1, 0, 2),
        ("step_logs", "id", True, 1, 1, 1),
        ("step_logs", "value", True, 0, 0, 3),
    ]


def test_null_foreign_keys_are_not_counted_as_orphans(spark, make_inputs):
    inputs = make_inputs(
        stored_organizations=[{}],
        stored_deals=[{"organization_id": 1, "agencies_id": 2}],
        stored_dues=make_records(
            "main_id channel_id", (1, 5), (9, 6), (9, 7), (None, 5)
        ),
        lookups=make_records(
            "kind channel_id",
            ("channel", 5),
            ("channel", 5),
            ("channel", None),
            ("product", 6),
        ),
    )
    assert collect_sorted_tuples(quality.orphan_references(spark, inputs)) == [
        ("stored_deals", "agencies_id", 1, 0, 1, 1),
        ("stored_deals", "organization_id", 1, 0, 0, 0),
        ("stored_dues", "channel_id", 4, 0, 2, 2),
        ("stored_dues", "displaylocation_id", 4, 4, 0, 0),
        ("stored_dues", "main_id", 4, 1, 2, 1),
        ("stored_dues", "user_id", 4, 4, 0, 0),
        ("stored_items", "channel_id", 0, 0, 0, 0),
        ("stored_items", "main_id", 0, 0, 0, 0),
        ("stored_items", "product_id", 0, 0, 0, 0),
    ]


def test_empty_string_is_not_counted_as_update(spark, make_inputs):
    inputs = make_inputs(
        stored_deals=[{"description": "known"}] * 3,
        deal_feed=make_records(
            "id description", (1, "new"), (1, "new"), (2, ""), (9, ""), (None, "x")
        ),
        stored_dues=[{}],
    )
    assert collect_sorted_tuples(quality.sync_run_metrics(spark, inputs)) == [
        ("deals", 3, 1, 1, 1, 1, 4),
        ("dues", 0, 0, 0, 0, 1, 1),
        ("organization", 0, 0, 0, 0, 0, 0),
        ("proposal_items", 0, 0, 0, 0, 0, 0),
    ]


def test_malformed_lines_are_quarantined_once_and_unchanged(spark, make_run):
    lines = make_raw_lines("activities", ' {"id": 1} x ', {}, " ", "null")
    run = make_run(api_lines=[*lines, {"line_id": 1, **lines[0]}])
    assert collect_sorted_tuples(audit_lines(run)) == [
        ("activities", date(2025, 4, 1), 4, 1, 1, 2)
    ]
    quarantined_df = spark.read.parquet(str(run.quarantine_folder / "malformed_lines"))
    assert collect_sorted_tuples(quarantined_df, "line_id", "line") == [
        (1, ' {"id": 1} x '),
        (4, "null"),
    ]


def test_poll_window_pushes_down_filter_and_handles_extreme_utc_offsets(
    spark, make_inputs
):
    in_window = [
        "2025-03-31T23:25:00",
        "2025-03-30T23:50:00-23:59",
        "2025-04-02T00:08:00+23:59",
    ]
    out_of_window = [
        "2025-03-31T23:24:59.999999",
        "2025-04-01T00:10:00",
        "2025-04-01T00:00:00-03:00",
    ]
    feed = [
        {"lastupdatedate": updated_at} for updated_at in [*in_window, *out_of_window]
    ]
    end = datetime(2025, 4, 1, 0, 10)
    window_df = quality.incremental_window(spark, make_inputs(deal_feed=feed), end)
    assert collect_sorted_tuples(window_df, "record_id") == [(1,), (2,), (3,)]
    assert "GreaterThanOrEqual(lastupdatedate,2025-03-30)" in get_physical_plan(
        window_df
    )
