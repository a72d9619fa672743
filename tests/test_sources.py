"""Tests for reading NDJSON, sheet and Parquet sources. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from spotledger.crm.ingest import summarize_deal_feed, ingest_feed
from spotledger.plans.landing import land_lines, land_poll, land_pull
from spotledger.plans.run import Run
from spotledger.sources.inputs import SOURCES, Inputs
from spotledger.sources.ndjson import classify_lines, with_fields
from spotledger.storage.warehouse import Warehouse
from tests.builders import figures, create_df, collect_sorted_tuples


def classify_test_lines(spark, lines):
    return classify_lines(create_df(spark, "line STRING", zip(lines)))


def test_record_must_be_single_strict_json_object(spark):
    lines_by_status = {
        "record": [
            "{}",
            ' \t{"a": [1, {"b": "}"}]}\r',
            '{"a": 1, "a": 2}',
            '{"": 1e999}',
        ],
        "blank": ["", "  ", "\t", "\xa0"],
        "malformed": [
            *("null", "[]", "[{}]", "7", '"{}"', "<html>", '{"a": 1', '{"a": "x\ty"}'),
            *(
                '{"a": 1} x',
                '{"a": 1}{"a": 2}',
                '{"a": 1},{"a": 2}',
                '{"a": 1}]',
                '{"a": 1},0]',
            ),
            *(
                "{'a': 1}",
                "{a: 1}",
                '{"a": NaN}',
                '{"a": 01}',
                '{"a": 1,}',
                '{"a": 1} // note',
            ),
        ],
    }
    expected = {
        line: status for status, lines in lines_by_status.items() for line in lines
    }
    assert (
        dict(
            collect_sorted_tuples(
                classify_test_lines(spark, expected), "line", "line_status"
            )
        )
        == expected
    )


def test_extracted_fields_preserve_type_and_numeric_precision(spark):
    expected = {
        '{"n": 7, "t": "x", "f": true}': ("7", "x", True),
        '{"n": "7.5", "t": 7, "f": "true"}': ("7.5", None, None),
        '{"n": 1, "n": 2, "T": "x", "f": 1}': ("2", None, None),
        '{"n": 9.223372036854775807e18, "t": 1e5}': (
            "9.223372036854775807e18",
            None,
            None,
        ),
        '{"t": "a \\" 1e5", "f": false, "n": -1E-400}': ("-1E-400", 'a " 1e5', False),
        '{"n": null, "t": {"a": 1}, "f": null}': (None, None, None),
    }
    parsed_df = with_fields(
        classify_test_lines(spark, expected),
        numbers={"n": "n"},
        texts={"t": "t"},
        flags={"f": "f"},
    )
    assert dict(collect_sorted_tuples(parsed_df, "line", "struct(n, t, f)")) == expected


def test_feed_round_trips_through_json_files(spark, data_root, make_run, tmp_path):
    feed_df = Inputs(spark, data_root / "sf0.01").read("deal_feed")
    feed_df.write.json(str(tmp_path / "lines"))
    (tmp_path / "lines" / "noise.json").write_text('\n  \n[]\n{"record_id": 1, "id"\n')
    run = make_run()

    ingested_df = ingest_feed(run, "deal_feed", str(tmp_path / "lines"))

    assert (
        ingested_df.sort("record_id").collect() == feed_df.sort("record_id").collect()
    )
    assert figures(run.report, "malformed_deal_feed_lines") == [{"rows": 2}]
    quarantined_df = spark.read.parquet(
        str(run.quarantine_folder / "malformed_deal_feed_lines")
    )
    assert collect_sorted_tuples(quarantined_df, "line") == [
        ("[]",),
        ('{"record_id": 1, "id"',),
    ]


def test_polls_with_crm_field_casing_are_landed_in_order(spark, tmp_path):
    responses_path = tmp_path / "deals.ndjson"
    responses_path.write_text(
        '{"id": 9007199254740993, "netValue": 0.1, "description": "Say \\"HI\\": Ç\\n",'
        ' "organization": {"Id": 5}, "dues": [{"netValue": 1.25}, null, {"netValue": 2}]}\n'
        '{"id": 2, "description": "", "agencies": [{}], "dues": [{}]}\n'
        '{"id": 3, "Cut": "OFF\n'
    )
    run = Run(
        Inputs(spark, tmp_path / "inputs"),
        Warehouse(spark, str(tmp_path / "warehouse")),
    )
    for hour in (8, 9):
        land_poll(run, "deal_feed", str(responses_path), datetime(2025, 4, 1, hour))

    feed_df = run.inputs.read("deal_feed")
    assert collect_sorted_tuples(feed_df, "record_id", "hour(fetched_at)") == [
        (1, 8),
        (2, 8),
        (3, 9),
        (4, 9),
    ]
    assert collect_sorted_tuples(summarize_deal_feed(feed_df))[:2] == [
        (
            1,
            9007199254740993,
            'Say "HI": Ç\n',
            Decimal("0.10"),
            None,
            5,
            0,
            3,
            Decimal("3.25"),
        ),
        (2, 2, "", None, None, None, 1, 1, None),
    ]
    quarantined_df = spark.read.parquet(
        str(run.quarantine_folder / "malformed_deal_feed_lines")
    )
    assert set(collect_sorted_tuples(quarantined_df, "line")) == {
        ('{"id": 3, "Cut": "OFF',)
    }


def test_raw_lines_and_sheet_snapshots_are_landed_in_order(spark, tmp_path):
    (tmp_path / "logs.ndjson").write_text('{"id": 1}\n\nbroken\n')
    sheet_csv = "ID POWER BI,REGIÃO,META,FORECAST 1.5\na,Sul,#REF!,9\n"
    (tmp_path / "sheet.csv").write_text(sheet_csv, encoding="utf-8")
    run = Run(
        Inputs(spark, tmp_path / "inputs"),
        Warehouse(spark, str(tmp_path / "warehouse")),
    )

    land_lines(run, "step_logs", str(tmp_path / "logs.ndjson"), datetime(2025, 4, 1))
    for day in (1, 8):
        land_pull(
            run, "sales_sheet", str(tmp_path / "sheet.csv"), datetime(2025, 4, day)
        )

    lines_df = run.inputs.read("api_lines").filter("endpoint = 'step_logs'")
    assert collect_sorted_tuples(lines_df, "line_id", "line") == [
        (1, '{"id": 1}'),
        (2, ""),
        (3, "broken"),
    ]
    select_exprs = ("row_id", "day(pulled_at)", "sale_id", "regiao", "meta")
    assert collect_sorted_tuples(run.inputs.read("sales_sheet"), *select_exprs) == [
        (1, 1, "a", "Sul", "#REF!"),
        (2, 8, "a", "Sul", "#REF!"),
    ]


def test_source_conforms_to_declared_schema(spark, tmp_path):
    pq.write_table(
        pa.table({"record_id": [1], "surplus": ["x"]}), tmp_path / "deal_feed.parquet"
    )
    feed_df = Inputs(spark, tmp_path).read("deal_feed")
    assert feed_df.schema == SOURCES["deal_feed"]
    assert collect_sorted_tuples(
        feed_df, "record_id", "organization.company.id", "dues"
    ) == [(1, None, None)]


def test_reads_sheets_from_csv_files(spark, tmp_path):
    (tmp_path / "user_sheet.csv").write_text(
        'Name,USER_ID,note\n"Ana ""B""\nC", 7 ,x\nDi,8,y\n'
    )
    (tmp_path / "teams.csv").write_text("Whatever,They typed\n3,North\n")
    inputs = Inputs(spark, tmp_path, team_sheet=str(tmp_path / "teams.csv"))
    assert collect_sorted_tuples(
        inputs.read("user_sheet"), "row_id", "user_id", "name", "login"
    ) == [
        (0, " 7 ", 'Ana "B"\nC', None),
        (1, "8", "Di", None),
    ]
    assert collect_sorted_tuples(inputs.teams(), "equipe_id", "name") == [
        ("3", "North")
    ]


def test_time_range_filters_only_polled_sources(spark, make_inputs):
    polls = [{"fetched_at": datetime(2025, 4, 1, hour)} for hour in (7, 8, 9, 10)]
    input_dir = make_inputs(deal_feed=polls, stored_deals=[{}])
    inputs = Inputs(
        spark, input_dir, since=datetime(2025, 4, 1, 8), until=datetime(2025, 4, 1, 10)
    )
    assert collect_sorted_tuples(inputs.read("deal_feed"), "hour(fetched_at)") == [
        (8,),
        (9,),
    ]
    assert inputs.read("stored_deals").count() == 1


def test_parsing_does_not_modify_caller_session(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert collect_sorted_tuples(
        classify_test_lines(session, ['{"a": 1, "a": 2}']), "line_status"
    ) == [("record",)]
    assert session.conf.getAll == original_conf
    assert SparkSession.builder.getOrCreate() is spark
