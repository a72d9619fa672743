"""Tests for landing API responses and files. The malformed responses are synthetic."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from spotledger.functions.numbers import to_bigint, to_money
from spotledger.plans.landing import decode_responses, land_lines, land_poll, land_pull
from spotledger.plans.responses import (
    ENDPOINT_FEEDS,
    LANDED_RESPONSES,
    land_responses,
    read_landed_records,
    raw_poll_landing,
    responses_to_basket_run,
)
from spotledger.plans.run import Run
from spotledger.sources.inputs import SOURCES, Inputs
from spotledger.sources.sheets import read_sheet
from spotledger.statements import statement
from spotledger.storage.warehouse import Warehouse
from tests.builders import (
    FETCHED_AT,
    figures,
    create_df,
    make_records,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows, run_reference_sql
from tests.faults import stop_at_commit

NUMBER_PATTERN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
FIELD_ALIASES = {"issendtoadmanager": "issendtogoogleadmanager", "user_id": "userid"}


@pytest.fixture
def run(spark, tmp_path):
    return Run(
        Inputs(spark, tmp_path / "inputs"),
        Warehouse(spark, str(tmp_path / "warehouse")),
    )


def cast_reference_value(value: object, data_type: DataType) -> object:
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return {
            field.name: cast_reference_value(
                value.get(FIELD_ALIASES.get(field.name, field.name)), field.dataType
            )
            for field in data_type
        }
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [
            cast_reference_value(element, data_type.elementType) for element in value
        ]
    if isinstance(data_type, NumericType) and NUMBER_PATTERN.fullmatch(str(value)):
        number = Decimal(value)
        if isinstance(data_type, LongType):
            return math.floor(number) if -(2**63) <= number < 2**63 else None
        return (
            number.quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(number) < 10**16
            else None
        )
    type_matches = (type(data_type), type(value)) in (
        (StringType, str),
        (BooleanType, bool),
    )
    return value if type_matches else None


def plainly_parsed(line: str) -> object:
    try:
        return json.loads(
            line,
            parse_float=Decimal,
            object_pairs_hook=lambda pairs: {
                key.lower(): value for key, value in pairs
            },
        )
    except ValueError:
        return None


def test_landed_sample_responses_match_reference_parser(spark, data_root, run):
    sample_dir = data_root / "sf0.01"
    land_responses(run, Inputs(spark, sample_dir).read("api_responses"))
    rows = pq.read_table(sample_dir / "api_responses.parquet").to_pylist()
    responses = {(row["fetched_at"], row["response_id"]): row for row in rows}
    for endpoint, feed in ENDPOINT_FEEDS.items():
        parsed = [
            cast_reference_value(record, SOURCES[feed])
            | {"fetched_at": fetched_at, "response_id": response_id}
            for (fetched_at, response_id), response in sorted(responses.items())
            if response["endpoint"] == endpoint
            for record in map(plainly_parsed, (response["body"] or "").split("\n"))
            if isinstance(record, dict)
        ]
        expected = [
            record | {"record_id": record_id}
            for record_id, record in enumerate(parsed, 1)
        ]
        assert expected
        assert (
            read_landed_records(run.inputs, feed)
            .sort("record_id")
            .toArrow()
            .to_pylist()
            == expected
        )


def test_json_keys_are_mapped_and_only_invalid_values_become_null(spark, make_inputs):
    deals_body = (
        '{"id": 1, "\\u0049D" : 9.223372036854775807e18, "netValue": "-1.005", "description": "",'
        ' "dues": [{"netValue": 1e30}, 7, null, {"NetValue": 2.5, "new": []}]}\r\n'
        '\n{"id": 1} x\n'
        '{"id": -1E-400, "description": 0, "lastUpdateDate": "\\"A\\": 1", "dues": {}}'
    )
    digital_items = [
        {"isSendToGoogleAdManager": flag, "netValue": 1} for flag in (True, "true", 1)
    ]
    organization = {
        "name": "A\u2028B",
        "customerPortfolios": [{"userId": "7.5"}, {"userId": 8}],
    }
    responses = make_records(
        "endpoint body",
        ("deals", deals_body),
        ("proposals", json.dumps({"itemsDigital": digital_items})),
        ("organizations", json.dumps(organization, ensure_ascii=False)),
        ("organizations", None),
        ("people", "{}"),
    )
    landed_df = raw_poll_landing(spark, make_inputs(api_responses=responses)).drop(
        "fetched_at"
    )
    assert collect_sorted_tuples(landed_df) == [
        (
            "deals",
            1,
            1,
            2**63 - 1,
            None,
            None,
            "",
            Decimal("-1.01"),
            4,
            0,
            Decimal("2.5"),
            None,
        ),
        ("deals", 2, 1, -1, '"A": 1', None, None, None, 0, 0, 0, None),
        ("organizations", 1, 3, None, None, "A\u2028B", None, None, 2, 0, 0, 7),
        ("proposals", 1, 2, None, None, None, None, None, 3, 1, 3, None),
    ]


def test_lines_are_decoded_without_regex_tokenization(spark, run, written_plans):
    line = '{"id": 1, "ID": 2, "id": 3, "Name": "a\\ud800", "isAgency": 1, "emails": ["", 5]}'
    decoded_df = decode_responses(
        run, "organization_feed", create_df(spark, "line STRING", [(line,)])
    )
    assert collect_sorted_tuples(decoded_df, "id", "name", "isagency", "emails") == [
        (3, "a?", None, ["", None])
    ]
    assert not [plan for plan in written_plans if "regexp_extract_all" in plan]


def test_response_number_parsing_matches_to_bigint_and_to_money(spark, run):
    texts = [
        *(
            "",
            " 1",
            "1\n",
            "1_0",
            "\u0663",
            "NaN",
            ".5",
            "+7",
            "-0",
            "007",
            "0.005",
            "-0.005",
        ),
        *(
            "0e99",
            "1e-9999999999",
            f"-1e-{'9' * 30}",
            f"1e{'9' * 30}",
            f"-1e{'9' * 30}",
        ),
        *(
            "9999999999999999.994",
            "9999999999999999.995",
            f"0.004{'9' * 50}",
            f"-1.{'0' * 50}1",
        ),
        *(f"{2**63 - 1}.9", str(2**63), str(-(2**63)), f"{-(2**63)}.1"),
    ]
    rows = [(text, json.dumps({"id": text, "netValue": text})) for text in texts]
    lines_df = create_df(spark, "text STRING, line STRING", rows)
    expected = collect_sorted_tuples(
        lines_df, "text", to_bigint("text"), to_money("text")
    )
    assert (
        collect_sorted_tuples(
            decode_responses(run, "deal_feed", lines_df), "text", "id", "netvalue"
        )
        == expected
    )


def test_landing_is_idempotent_and_continues_record_ids_after_failed_commit(
    spark, make_inputs, run
):
    def land_batch(*responses: tuple) -> None:
        rows = make_records("response_id fetched_at body", *responses)
        input_dir = make_inputs(
            api_responses=[{"endpoint": "organizations", **row} for row in rows]
        )
        land_responses(run, Inputs(spark, input_dir).read("api_responses"))

    first = (1, FETCHED_AT, '{"id": 3}\n{"id": 3}')
    earlier = (2, datetime(2025, 3, 1), '{"id": 2}')
    later = [(3, FETCHED_AT, "<html>"), (4, FETCHED_AT, '{"id": 4}')]
    with stop_at_commit(LANDED_RESPONSES):
        land_batch(first, first, earlier)
    for _ in range(2):
        land_batch(first, earlier, *later)
    feed_df = run.inputs.read("organization_feed")
    assert collect_sorted_tuples(feed_df, "record_id", "id") == [
        (1, 2),
        (2, 3),
        (3, 3),
        (4, 4),
    ]
    assert figures(run.report, "malformed_organization_feed_lines") == [{"rows": 1}]


def test_basket_from_responses_matches_reference_sql_applied_twice(
    spark, data_root, make_inputs, run
):
    sample_dir = data_root / "sf0.01"
    second_run_dir = make_inputs()
    land_responses(run, Inputs(spark, sample_dir).read("api_responses"))
    sources = {
        feed: run.inputs.read(feed).toArrow() for feed in ENDPOINT_FEEDS.values()
    } | {
        "stored_deals": run_reference_sql(statement("deal_sync"), sample_dir),
        "stored_dues": run_reference_sql(
            statement("synced_and_repaired_dues"), sample_dir
        ),
        "stored_items": run_reference_sql(statement("proposal_item_sync"), sample_dir),
        "lookups": pq.read_table(sample_dir / "lookups.parquet"),
    }
    for source, arrow_table in sources.items():
        pq.write_table(arrow_table, f"{second_run_dir}/{source}.parquet")

    basket = responses_to_basket_run(spark, str(sample_dir)).toArrow()
    assert_same_rows(
        basket, run_reference_sql(statement("feed_to_basket_run"), second_run_dir)
    )
    assert len(basket) != len(
        run_reference_sql(statement("feed_to_basket_run"), sample_dir)
    )


def test_second_run_uses_empty_feeds_when_there_are_no_responses(spark, make_inputs):
    assert responses_to_basket_run(spark, make_inputs()).isEmpty()


def test_ids_follow_filename_order_and_retries_are_idempotent(run, tmp_path):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "page1.json").write_text('{"id": 1}\n')
    (pages_dir / "page2.json").write_text(
        "".join(f'{{"id": {i}}}\n' for i in range(2, 900))
    )
    for _ in range(2):
        land_poll(run, "organization_feed", str(pages_dir), FETCHED_AT)
        land_lines(run, "step_logs", str(pages_dir), FETCHED_AT)
    expected = [(i, i) for i in range(1, 900)]
    assert (
        collect_sorted_tuples(run.inputs.read("organization_feed"), "record_id", "id")
        == expected
    )
    lines_df = run.inputs.read("api_lines")
    assert (
        collect_sorted_tuples(lines_df, "line_id", "int(get_json_object(line, '$.id'))")
        == expected
    )


def test_multi_file_sheet_is_read_into_multiple_partitions(spark, run, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text("ID POWER BI\n1\n")
    (export_dir / "b.csv").write_text(
        "ID POWER BI\n" + "".join(f"{i}\n" for i in range(2, 50))
    )
    assert (
        read_sheet(spark, str(export_dir), order="id power bi").rdd.getNumPartitions()
        == 2
    )
    land_pull(run, "sales_sheet", str(export_dir), FETCHED_AT)
    sheet_df = run.inputs.read("sales_sheet")
    assert collect_sorted_tuples(sheet_df, "row_id", "int(sale_id)") == [
        (i, i) for i in range(1, 50)
    ]
