"""Tests for the command-line interface. The invalid timestamp string is synthetic."""

from __future__ import annotations

import pytest

from spotledger.catalog import QUERIES
from spotledger.cli import main
from spotledger.crm.deals import sync_deals
from spotledger.tables import DEALS, ORGANIZATIONS
from tests.builders import make_raw_lines, collect_sorted_tuples


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_ingests_responses_and_exports_table_end_to_end(spark, tmp_path):
    (tmp_path / "poll.ndjson").write_text('{"id": 7, "netValue": 12.5}\n')
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    path_args = ["--inputs", str(tmp_path / "inputs"), *warehouse_args]
    output_args = [
        "--output",
        str(tmp_path / "out"),
        "--format",
        "csv",
        "--option",
        "header=true",
    ]
    commands = [
        ["start-empty", *warehouse_args],
        [
            "land",
            "deal_feed",
            str(tmp_path / "poll.ndjson"),
            "--fetched-at",
            "2025-04-01",
            *path_args,
        ],
        ["stream", "deals", *path_args],
        ["compact", "deals", *warehouse_args],
        ["export", "deals", *warehouse_args, *output_args],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    exported_df = spark.read.csv(str(tmp_path / "out"), header=True)
    assert collect_sorted_tuples(exported_df, "main_id", "netvalue") == [("7", "12.50")]
    with pytest.raises(Exception, match="already exists"):
        main(commands[-1])


@pytest.mark.parametrize(("text", "status"), [("2025-01-01", 0), ("next week", 1)])
def test_failed_validation_saves_report(spark, make_inputs, tmp_path, text, status):
    inputs = make_inputs(api_lines=make_raw_lines("activities", {"startDate": text}))
    path_args = ["--inputs", inputs, "--warehouse", str(tmp_path)]
    assert main(["run", "validate-times", *path_args, "--run-id", "night"]) == status
    assert len(list(tmp_path.glob("_reports/night/report-*.json"))) == status


def test_query_prints_results(spark, make_inputs, capsys):
    inputs = make_inputs(stored_organizations=[{}])
    assert main(["query", "organization_status", "--inputs", inputs]) == 0
    assert "Cliente Ausente" in capsys.readouterr().out


def test_queries_read_warehouse_without_modifying_it(make_run, capsys):
    won_deal = {"id": 1, "organization": {"id": 1}, "iswon": True}
    run = make_run(
        DEALS, ORGANIZATIONS, stored_organizations=[{}], deal_feed=[won_deal]
    )
    run.apply(sync_deals)
    path_args = [
        "--inputs",
        str(run.inputs.folder),
        "--warehouse",
        str(run.warehouse.root),
    ]
    for query_name in ("organization_status", "client_status_refresh"):
        assert main(["query", query_name, *path_args]) == 0
        assert "Cliente Ativo" in capsys.readouterr().out
    assert run.warehouse.open(ORGANIZATIONS).version == 1
