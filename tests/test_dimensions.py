"""Tests for the tables extracted from nested feed fields, against hand-computed results.

Names, addresses and tax IDs are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime

from spotledger import crm
from tests.builders import make_raw_lines, collect_sorted_tuples

# Two equivalent timestamps, an earlier one that sorts later as a string, and an invalid one.
NEW = {"lastupdatedate": "2025-04-02T00:00:00Z"}
NEW_WITH_OFFSET = {"lastupdatedate": "2025-04-01T21:00:00-03:00"}
OLD = {"lastupdatedate": "2025-04-02T01:00:00+03:00"}
INVALID_DATE = {"lastupdatedate": "2025-13-01"}


def make_item(dimension, dimension_id, name=None, initials=None, item_id=1):
    return {
        "id": item_id,
        dimension: {"id": dimension_id, "name": name, "initials": initials},
    }


def test_activity_types_keep_last_non_empty_description(spark, make_inputs):
    lines = make_raw_lines(
        "activities",
        {"id": 1, "type": {"id": 1, "description": "Call"}},
        {"startDate": "never", "type": {"id": "1.9", "description": " call "}},
        {"id": 2, "type": {"id": 1, "description": ""}},
        {"id": 3, "type": {"id": 2, "description": 5}},
        {"id": 4, "type": {"id": 1e30, "description": "Too large"}},
        '{"type": {"id": 3}',
    ) + make_raw_lines("step_logs", {"type": {"id": 4}})
    assert collect_sorted_tuples(
        crm.activity_type_dim(spark, make_inputs(api_lines=lines))
    ) == [
        (1, " call "),
        (2, None),
    ]


def test_channels_prefer_classic_items_and_remap_retired_ids(spark, make_inputs):
    feed = [
        {
            **NEW,
            "itemsdigital": [
                make_item("channel", 1, "digital"),
                make_item("channel", 955, "x", "y"),
            ],
        },
        {
            **INVALID_DATE,
            "items": [
                make_item("channel", 1, " TV\xa0", " T "),
                make_item("channel", 1, "second"),
            ],
        },
        {
            **OLD,
            "items": [
                make_item("channel", 941, "own", "OLD"),
                make_item("channel", 2, " ", ""),
            ],
        },
        {
            **NEW,
            "items": [
                make_item("channel", 484, "x", "NEW"),
                make_item("channel", 3, item_id=None),
                None,
            ],
        },
        {
            **NEW_WITH_OFFSET,
            "items": [
                make_item("channel", 1154, "x", "TIE"),
                make_item("channel", None, "x"),
            ],
        },
    ]
    assert collect_sorted_tuples(
        crm.channel_dim(spark, make_inputs(proposal_feed=feed))
    ) == [
        (1, "TV", " T "),
        (2, None, None),
        (934, "DIGITAL", "RCD"),
        (941, "REVISTA", "NEW"),
    ]


def test_deal_dimensions_take_all_columns_from_single_source_record(spark, make_inputs):
    feed = [
        {**OLD, "pipeline": {"id": 1, "title": "old", "isdeleted": True}},
        {
            **NEW,
            "pipeline": {"id": 1, "title": "New ", "isactive": True},
            "company": {"name": "x"},
        },
        {
            **NEW_WITH_OFFSET,
            "pipeline": {"id": 1},
            "company": {"id": 1, "name": "", "cnpjcpf": "11"},
        },
        {**INVALID_DATE, "person": {"id": 1, "name": "undated"}, "products": []},
        {
            **OLD,
            "person": {"id": 1, "name": "Ana", "cpf": "22"},
            "dealtype": {"id": 1, "description": "Swap", "isactive": False},
            "products": [None, {"id": 1, "name": "first"}, {"id": 1, "name": "second"}],
        },
    ]
    assert collect_sorted_tuples(
        crm.deal_dimensions(spark, make_inputs(deal_feed=feed))
    ) == [
        ("company", 1, None, "11", None, None),
        ("dealtype", 1, "Swap", None, False, None),
        ("person", 1, "Ana", "22", None, None),
        ("pipeline", 1, "New ", None, True, None),
        ("products", 1, "first", None, None, None),
    ]


def test_funnel_steps_ignore_deal_level_fields_and_overrides(spark, make_inputs):
    feed = [
        {**OLD, "pipelinestep": {"id": 1, "title": "old", "goaldeal": 3}},
        {
            **NEW,
            "islost": True,
            "sequenceorder": 9,
            "pipelinestep": {"id": 1, "title": "", "sequenceorder": 2, "goalvalue": 5},
        },
        {**NEW_WITH_OFFSET, "pipelinestep": {"id": 1, "title": "tie"}},
    ]
    steps_df = crm.funnel_step_dim(spark, make_inputs(deal_feed=feed))
    assert collect_sorted_tuples(steps_df) == [(1, None, 2, None, 5, None, None, None)]


def test_product_lines_keep_null_elements_and_deals_without_products(
    spark, make_inputs
):
    product = {
        "id": 7,
        "name": "",
        "dealproductquantity": 2,
        "dealproducttotalvalue": 10,
    }
    feed = [
        {"id": 1, **OLD, "products": [{"id": 9}]},
        {"id": 1, **NEW, "products": [product, None, product]},
        {"id": 1, **NEW_WITH_OFFSET, "products": []},
        {"id": 2, "products": []},
        {"id": 3},
        {"products": [product]},
    ]
    assert collect_sorted_tuples(
        crm.deal_product_lines(spark, make_inputs(deal_feed=feed))
    ) == [
        (1, 1, 7, None, 2, 10),
        (1, 2, None, None, None, None),
        (1, 3, 7, None, 2, 10),
        (2, 0, None, None, None, None),
        (3, 0, None, None, None, None),
    ]


def test_media_dimensions_follow_source_priority(spark, make_inputs):
    feed = [
        {
            **NEW,
            "itemsdigital": [
                make_item("format", 1, "digital"),
                make_item("format", 2, "Banner", "B"),
            ],
        },
        {
            **INVALID_DATE,
            "items": [
                make_item("format", 1, "classic"),
                make_item("displaylocation", 15661, ""),
            ],
        },
        {
            "items": [
                make_item("program", 1, "News ", "N"),
                make_item("program", 2, item_id=None),
            ]
        },
    ]
    lookups = [
        {"kind": "geotarget", "displaylocation_id": location_id, "name": name}
        for location_id, name in [
            (15661, "sheet"),
            (5, "first"),
            (5, "second"),
            (None, "keyless"),
        ]
    ]
    inputs = make_inputs(proposal_feed=feed, lookups=lookups)
    assert collect_sorted_tuples(crm.media_dimensions(spark, inputs)) == [
        ("displaylocations", 5, "first", None),
        ("displaylocations", 15661, None, None),
        ("formats", 1, "classic", None),
        ("formats", 2, "Banner", "B"),
        ("programs", 1, "News ", "N"),
    ]


def test_contact_maps_to_one_client_but_multiple_agencies(spark, make_inputs):
    shared_email = "a@example.com"
    clients = [
        {"id": 1, **OLD, "emails": [shared_email, "A@example.com", "", None]},
        {"id": 3, **NEW, "emails": [shared_email]},
        {"id": 2, **NEW_WITH_OFFSET, "emails": [shared_email], "phonenumbers": ["1"]},
        {"phonenumbers": ["2"]},
    ]
    agencies = [
        {"id": 5, "emails": [shared_email, shared_email]},
        {"id": 6, "emails": [shared_email]},
        None,
    ]
    deals = [
        {"agencies": agencies, "organization": {"id": 7, "emails": [shared_email]}}
    ]
    inputs = make_inputs(organization_feed=clients, deal_feed=deals)
    contacts_df = crm.organization_contacts(spark, inputs)
    assert collect_sorted_tuples(contacts_df) == [
        ("agency", "email", shared_email, 5),
        ("agency", "email", shared_email, 6),
        ("organization", "email", "A@example.com", 1),
        ("organization", "email", shared_email, 3),
        ("organization", "phone", "1", 2),
    ]


def test_portfolios_are_deduplicated_by_parent_record_timestamp(spark, make_inputs):
    latest_portfolio = {
        "id": 1,
        "companyid": 12,
        "description": "",
        "startdate": "2024-01-01",
        "enddate": "2024-02-30",
        "lastupdatedate": "2024-12-31T23:00:00-03:00",
    }
    feed = [
        {
            **OLD,
            "customerportfolios": [
                {"id": 1, "user_id": 5, "lastupdatedate": "2030-01-01"}
            ],
        },
        {
            **NEW,
            "customerportfolios": [
                {"user_id": 6},
                latest_portfolio,
                {"id": 1, "user_id": 7},
            ],
        },
    ]
    updated_at = datetime(2025, 1, 1, 2)
    assert collect_sorted_tuples(
        crm.portfolio_dim(spark, make_inputs(organization_feed=feed))
    ) == [
        (
            1,
            None,
            782,
            None,
            None,
            datetime(2024, 1, 1),
            None,
            updated_at,
            date(2025, 1, 1),
        )
    ]


def test_segments_are_extracted_from_all_array_elements(spark, make_inputs):
    feed = [
        {
            **INVALID_DATE,
            "segments": [{"id": 1, "description": "undated", "isactive": True}],
        },
        {
            **OLD,
            "segments": [
                {"id": 1, "description": ""},
                None,
                {"id": 2, "description": "Food "},
            ],
        },
        {**OLD, "segments": [{"id": 2, "description": "tie", "isdeleted": True}]},
        {**NEW, "segments": []},
    ]
    assert collect_sorted_tuples(
        crm.segment_dim(spark, make_inputs(organization_feed=feed))
    ) == [
        (1, None, None, None),
        (2, "Food ", None, None),
    ]
