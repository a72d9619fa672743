"""Tests for the CRM sync rules on small datasets. All names, logins and malformed lines are synthetic."""

from __future__ import annotations

from datetime import date, datetime

from spotledger import crm, tables
from spotledger.analytics.status import label_deals
from spotledger.crm.activities import sync_activities
from spotledger.crm.deals import extract_deals, sync_deals
from spotledger.crm.dimensions import sync_products
from spotledger.crm.proposals import sync_items
from spotledger.crm.step_log import append_step_logs
from spotledger.crm.users import sync_teams
from spotledger.plans.opening import create_trial_run
from spotledger.sources.inputs import Inputs
from spotledger.statements import statement
from tests.builders import (
    figures,
    get_physical_plan,
    make_raw_lines,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_reference_sql


def read_quarantined_rows(run, name, *columns):
    return collect_sorted_tuples(
        run.spark.read.parquet(str(run.quarantine_folder / name)), *columns
    )


def test_deal_sync_upserts_latest_records_and_applies_overrides(make_run):
    won_step_fields = {
        "pipeline": {"id": 1233},
        "pipelinestep": {"id": 6865},
        "iswon": False,
    }
    sources = {
        "stored_deals": [{"description": "kept", "netvalue": 1}],
        "deal_feed": [
            {"id": 1, "lastupdatedate": "soon", "netvalue": 2},
            {
                "id": 1,
                "lastupdatedate": "2025-04-02T01:00:00Z",
                "description": "an hour older",
            },
            {"id": 1, "lastupdatedate": "2025-04-01T23:00:00-03:00", "netvalue": 4},
            {"id": 2, **won_step_fields, "islost": True, "products": [None, {"id": 5}]},
            {"id": None, "description": "keyless"},
        ],
    }
    run = make_run(tables.DEALS, **sources)
    deals_df = run.apply(sync_deals).rows()

    columns = (
        "main_id",
        "description",
        "netvalue",
        "iswon",
        "pipelinestep_id",
        "product_id",
    )
    assert collect_sorted_tuples(deals_df, *columns) == [
        (1, "kept", 4, None, None, None),
        (2, None, None, True, 61124, None),
    ]
    assert figures(run.report, "sync_deals") == [{"inserted": 1, "updated": 1}]
    assert read_quarantined_rows(run, "deals_without_id", "description") == [
        ("keyless",)
    ]
    assert make_run(**sources).apply(sync_deals).counts == {"inserted": 0, "updated": 0}


def test_sync_preserves_columns_absent_from_feeds(make_run):
    run = make_run(
        tables.DEALS,
        tables.PRODUCTS,
        stored_deals=[{"criacao_data": date(2025, 1, 1)}],
        lookups=[
            {"kind": "product", "product_id": 5, "name": "Old", "channel_id": 934}
        ],
        deal_feed=[{"id": 1, "netvalue": 9, "products": [{"id": 5, "name": "New"}]}],
    )
    run.apply(label_deals)
    assert collect_sorted_tuples(
        run.apply(sync_deals).rows(), "netvalue", "deal_status"
    ) == [(9, "Cliente Novo")]
    assert collect_sorted_tuples(run.apply(sync_products).rows()) == [(5, "New", 934)]


def test_scan_prunes_unused_nested_fields(spark, data_root):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = get_physical_plan(
        extract_deals(Inputs(session, data_root / "sf0.001").read("deal_feed"))
    )
    read_schema = plan.partition("ReadSchema")[2]
    assert "agencies:array<struct<id:bigint>>" in read_schema
    assert "organization:struct<id:bigint>" in read_schema
    assert "dues" not in read_schema


def test_agency_takes_precedence_over_newer_records_without_setting_segment(
    spark, make_inputs
):
    base_organization = {"id": 1, "segments": [{"id": 8}]}
    inputs = make_inputs(
        deal_feed=[
            {
                "lastupdatedate": "2020-01-01",
                "agencies": [{**base_organization, "name": "Agency"}],
            },
            {
                "lastupdatedate": "2025-01-01",
                "organization": {**base_organization, "name": "Client"},
            },
        ],
        organization_feed=[
            {**base_organization, "name": "Listed"},
            {**base_organization, "id": 2},
        ],
    )
    organizations_df = crm.organization_sync(spark, inputs)
    assert collect_sorted_tuples(
        organizations_df, "organization_id", "name", "isagency", "segment_id"
    ) == [
        (1, "Agency", False, None),
        (2, None, False, 8),
    ]


def test_proposal_sync_orders_by_fetch_time_not_update_time(spark, make_inputs):
    later_poll = {
        "id": 1,
        "fetched_at": datetime(2025, 5, 1),
        "lastupdatedate": "2020-01-01",
    }
    feed = [
        {"id": 1, "lastupdatedate": "2025-01-01", "title": "new edit", "notes": "kept"},
        {**later_poll, "title": "old edit", "notes": ""},
        {**later_poll, "title": "second in its poll", "notes": "ignored"},
    ]
    proposals_df = crm.proposal_sync(spark, make_inputs(proposal_feed=feed))
    assert collect_sorted_tuples(proposals_df, "title", "notes") == [
        ("old edit", "kept")
    ]


def test_duplicate_geotarget_initials_skip_location_lookup_and_warn(make_run):
    banner = {"id": 1, "geotarget": {"initials": "N"}, "channel": {"id": 955}}
    feed = [{"itemsdigital": [banner, None]}]
    north = {"kind": "geotarget", "initials": "N", "displaylocation_id": 4}
    south = {**north, "initials": "S"}
    placement_columns = ("channel_id", "displaylocation_id")

    ambiguous_run = make_run(proposal_feed=feed, lookups=[north, south, south])
    assert collect_sorted_tuples(
        ambiguous_run.apply(sync_items).rows(), *placement_columns
    ) == [(934, None)]
    warning_subjects = {
        entry.subject
        for entry in ambiguous_run.report.entries
        if entry.level == "warning"
    }
    assert warning_subjects == {"geotargets", "items_without_id"}

    valid_run = make_run(proposal_feed=feed, lookups=[north, south])
    assert collect_sorted_tuples(
        valid_run.apply(sync_items).rows(), *placement_columns
    ) == [(934, 4)]


def test_keeps_first_valid_step_log_unchanged(make_run):
    lines = make_raw_lines(
        "step_logs",
        {"id": 1, "dealId": 99, "value": 1},
        {"id": 1, "dealId": 1, "value": 2**63},
        {"id": "1.9", "dealId": 1.0},
        {"id": 1, "dealId": 1, "value": 4},
        '{"id": 7, "id": 2, "dealId": 2, "value": 9.223372036854775807e18}',
        {"id": 1e30, "dealId": 1},
        "<html>",
        " ",
    )
    run = make_run(
        tables.DEALS, stored_deals=[{}], deal_feed=[{"id": 2}], api_lines=lines
    )
    history_df = run.apply(append_step_logs).rows()
    assert collect_sorted_tuples(history_df, "id", "main_id", "value") == [
        (1, 1, None),
        (2, 2, 2.0**63),
    ]
    rejections = read_quarantined_rows(
        run, "rejected_step_logs", "line_id", "rejection"
    )
    assert rejections == [(2, "out_of_range"), (6, "no_id"), (7, "malformed")]


def test_activity_sync_quarantines_invalid_timestamps_and_skips_unknown_deals(make_run):
    lines = make_raw_lines(
        "activities",
        {
            "id": 1,
            "title": "first",
            "checkin": {"date": "2025-01-01", "latitude": "-25.5"},
        },
        {"id": 1, "title": "", "isDone": True, "checkin": {"date": "", "latitude": 9}},
        {"id": 1, "title": "bad time", "endDate": "tomorrow"},
        {"id": 2, "dealId": 99},
        {"id": 3, "title": 7, "startDate": 20250101},
    )
    run = make_run(tables.DEALS, api_lines=lines)
    activities_df = run.apply(sync_activities).rows()
    assert collect_sorted_tuples(
        activities_df, "activity_id", "title", "isdone", "checkin_latitude"
    ) == [
        (1, "first", True, -25.5),
        (3, None, None, None),
    ]
    assert read_quarantined_rows(run, "rejected_activities", "rejection") == [
        ("unreadable_time",)
    ]


def test_user_sheet_is_insert_only_and_deal_feed_syncs_only_executives(
    spark, make_inputs
):
    inputs = make_inputs(
        lookups=[
            {"kind": "user", "user_id": 1, "name": "Stored"},
            {"kind": "executive", "login": "bo", "equipe_id": 4},
        ],
        user_sheet=[
            {"user_id": "1.0", "name": "Corrected"},
            {"user_id": "2.7", "name": "Added", "equipe_id": "3"},
            {"user_id": "1e30", "name": "Too large"},
        ],
        deal_feed=[
            {"registeredbyuser": {"id": 2, "login": "bo"}},
            {"responsibleuser": {"id": 3, "login": "BO"}},
        ],
    )
    users_df = crm.user_sync(spark, inputs)
    assert collect_sorted_tuples(users_df, "user_id", "name", "equipe_id") == [
        (1, "Stored", None),
        (2, "Added", 4),
    ]


def test_team_sync_keeps_first_record_per_team(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    teams_df = create_trial_run(spark, sample_dir).apply(sync_teams).rows()
    assert_same_rows(
        teams_df.toArrow(), run_reference_sql(statement("teams"), sample_dir)
    )
