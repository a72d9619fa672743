"""End-to-end tests for pipeline step ordering, failure handling and restarts."""

from __future__ import annotations

import json
import operator
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from spotledger import tables
from spotledger.plans.full_sync import refresh_basket, sync_everything
from spotledger.plans.opening import (
    initialize_table,
    initialize_empty_warehouse,
    create_trial_run,
)
from spotledger.plans.recovery import (
    FEED_POSITION_KEY,
    REGISTER,
    initialize_register,
    sync_register,
    ingest_feed,
)
from spotledger.plans.report import RunReport
from spotledger.plans.successive import DEFAULT_CUTOFF, second_full_sync
from spotledger.sources.inputs import EXPORTS, SOURCES, Inputs
from spotledger.statements import statement
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_same_rows, run_reference_sql
from tests.faults import stop_at_commit


def get_committed_steps(run):
    return [
        entry.subject
        for entry in run.report.entries
        if entry.message.startswith("committed")
    ]


def restart_run(run):
    return replace(
        run, inputs=Inputs(run.spark, str(run.inputs.folder)), report=RunReport()
    )


@pytest.mark.parametrize(
    "table", [tables.DEALS, tables.DUES, tables.ITEMS], ids=lambda table: table.name
)
def test_no_dues_are_lost_when_commit_fails_before_repair(spark, data_root, table):
    sample_dir = str(data_root / "sf0.01")
    run = create_trial_run(spark, sample_dir, tables.DEALS, tables.DUES, tables.ITEMS)
    with stop_at_commit(table):
        sync_everything(run)
        run.report.raise_if_failed()
    skipped_steps = [
        entry.subject for entry in run.report.entries if "held back" in entry.message
    ]
    assert skipped_steps == ["repair_dues", "rebuild_basket"]

    restarted_run = restart_run(run)
    sync_everything(restarted_run)
    assert get_committed_steps(restarted_run)[1:] == skipped_steps
    reference_queries = {
        tables.DUES: "synced_and_repaired_dues",
        tables.BASKET: "feed_to_basket_run",
    }
    for output_table, query_name in reference_queries.items():
        expected = run_reference_sql(statement(query_name), sample_dir)
        assert_same_rows(run.warehouse.read(output_table).toArrow(), expected)


def test_consecutive_runs_match_reference_sql_applied_twice(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.01"
    actual = {
        row[:2]: row for row in second_full_sync(spark, str(sample_dir)).collect()
    }
    source_tables = {
        source: pq.read_table(sample_dir / f"{source}.parquet") for source in SOURCES
    }
    reference_queries = {
        tables.DEALS: "deal_sync",
        tables.DUES: "synced_and_repaired_dues",
        tables.ITEMS: "proposal_item_sync",
    }
    deleted_ids = set()
    for run_no, is_in_interval in ((1, operator.lt), (2, operator.ge)):
        for source, rows in source_tables.items():
            if "fetched_at" in rows.column_names:
                rows = rows.filter(
                    is_in_interval(pc.field("fetched_at"), DEFAULT_CUTOFF)
                )
            pq.write_table(rows, tmp_path / f"{source}.parquet")
        for table, query_name in reference_queries.items():
            rows = source_tables[EXPORTS[table]] = run_reference_sql(
                statement(query_name), tmp_path
            )
            assert actual[run_no, table.name][3:5] == (
                len(rows),
                pc.sum(rows["netvalue"]).as_py(),
            )
        synced_ids = set(
            run_reference_sql(statement("dues_sync"), tmp_path)["dues_id"].to_pylist()
        )
        retained_ids = set(source_tables["stored_dues"]["dues_id"].to_pylist())
        assert actual[run_no, "dues"][5:] == (
            len(deleted_ids & synced_ids),
            len(deleted_ids & retained_ids),
        )
        deleted_ids = synced_ids - retained_ids
    assert actual[2, "dues"].reinserted > 0


def test_downstream_steps_are_skipped_when_table_initialization_fails(make_run):
    run = make_run()
    Path(str(run.inputs.path("stored_deals"))).unlink()
    sync_everything(run)
    assert {
        entry.subject for entry in run.report.entries if "held back" in entry.message
    } == {
        "sync_deals",
        "append_step_logs",
        "sync_activities",
        "repair_dues",
        "rebuild_basket",
    }


def test_interrupted_run_resumes_after_last_commit(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    run = create_trial_run(spark, sample_dir, tables.DEALS, tables.DUES, tables.ITEMS)
    with stop_at_commit(tables.BASKET):
        refresh_basket(run)
    assert get_committed_steps(run) == [
        "sync_deals",
        "sync_dues",
        "sync_items",
        "repair_dues",
    ]
    assert run.warehouse.read(tables.BASKET).isEmpty()

    restarted_run = restart_run(run)
    basket = refresh_basket(restarted_run).toArrow()
    assert get_committed_steps(restarted_run) == ["rebuild_basket"]
    assert_same_rows(
        basket, run_reference_sql(statement("feed_to_basket_run"), sample_dir)
    )


def test_missing_export_raises_unless_warehouse_is_initialized_empty(spark, tmp_path):
    run = create_trial_run(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="deals"):
        initialize_table(run, tables.DEALS)
    initialize_empty_warehouse(run.warehouse)
    assert initialize_table(run, tables.DEALS).rows().isEmpty()


def test_register_counts_each_record_exactly_once_after_interruption(make_run):
    run = make_run(
        stored_organizations=[{"name": "Stored", "cnpj": ""}, {"name": "Quiet"}],
        organization_feed=[
            {"id": 1, "name": "First"},
            {"id": None, "name": "Keyless"},
            {"id": 1, "name": ""},
            {"id": 3, "name": "New"},
        ],
    )
    first_snapshot = sync_register(run, through=1)
    ingest_feed(
        initialize_register(run), run.inputs.read("organization_feed"), through=3
    )
    assert collect_sorted_tuples(run.warehouse.read(REGISTER)) == collect_sorted_tuples(
        first_snapshot.rows()
    )
    assert run.warehouse.open(REGISTER).marks == {FEED_POSITION_KEY: 1}

    latest_snapshot = sync_register(run)
    assert collect_sorted_tuples(
        latest_snapshot.rows().drop("corporatename", "cpf")
    ) == [
        (1, "First", "", 2, 3),
        (2, "Quiet", None, 0, None),
        (3, "New", None, 1, 4),
    ]
    assert sync_register(run).version == latest_snapshot.version
