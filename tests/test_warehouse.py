"""Tests for warehouse commits, patches and scratch space."""

from __future__ import annotations

import random
from types import SimpleNamespace

import pytest

from spotledger.datatypes import BIGINT, STRING, fields, struct
from spotledger.storage import warehouse as warehouse_module
from spotledger.storage.paths import SharedPath
from spotledger.storage.scratch import (
    CHECKPOINT_SETTING,
    iterate_until,
    shared_folder,
    staged,
    stage_result,
)
from spotledger.storage.warehouse import Table, Warehouse
from spotledger.storage.writes import append_new, delete, upsert
from tests.builders import create_df, collect_sorted_tuples

NOTES = Table("notes", struct(fields(BIGINT, "id"), fields(STRING, "text")))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, "id BIGINT, text STRING", rows)


def test_rows_and_metadata_are_committed_atomically(warehouse, notes):
    pending_state = (
        warehouse.open(NOTES).replaced(notes((1, "a"))).marked("position", 7)
    )
    assert (
        collect_sorted_tuples(warehouse.read(NOTES)),
        warehouse.open(NOTES).marks,
    ) == ([], {})
    pending_state.commit()
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [(1, "a")]
    assert warehouse.open(NOTES).marks == {"position": 7}


def test_failed_write_leaves_table_unchanged(spark, warehouse, notes):
    initial_state = warehouse.open(NOTES).replaced(notes((1, "a"))).commit()
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id = 7, raise_error('lost'), 'x') AS text"
    )
    with pytest.raises(Exception, match="lost"):
        initial_state.replaced(failing_df).commit()
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [(1, "a")]


def test_second_commit_from_same_version_is_rejected(warehouse, notes):
    initial_state = warehouse.open(NOTES)
    first_write = initial_state.appended(notes((1, "a")))
    second_write = initial_state.appended(notes((2, "b")))
    first_write.commit()
    with pytest.raises(FileExistsError):
        second_write.commit()
    assert collect_sorted_tuples(warehouse.read(NOTES)) == [(1, "a")]


def test_open_finds_latest_version_and_supports_time_travel(warehouse):
    for version in range(1, 20):
        warehouse.open(NOTES).marked("number", version).commit()
        assert warehouse.open(NOTES).version == version
    assert warehouse.open(NOTES, version=5).marks == {"number": 5}
    with pytest.raises(ValueError, match="its last is 19"):
        warehouse.open(NOTES, version=20)


def test_upsert_writes_only_changed_rows(warehouse, notes):
    initial_state = (
        warehouse.open(NOTES).replaced(notes((1, "a"), (2, "b"), (3, "c"))).commit()
    )
    incoming_df = notes((1, "a"), (2, "B"), (3, None), (4, None))

    merged_state = upsert(initial_state, incoming_df).commit()

    assert merged_state.counts == {"inserted": 1, "updated": 1}
    assert collect_sorted_tuples(merged_state.written_since(initial_state)) == [
        (2, "B"),
        (4, None),
    ]
    assert collect_sorted_tuples(merged_state.rows()) == [
        (1, "a"),
        (2, "B"),
        (3, "c"),
        (4, None),
    ]
    rerun_state = upsert(merged_state, incoming_df)
    assert (rerun_state.counts, rerun_state.patches) == (
        {"inserted": 0, "updated": 0},
        merged_state.patches,
    )
    with pytest.raises(ValueError, match="rewritten"):
        merged_state.compacted().written_since(initial_state)


@pytest.mark.parametrize("share", [0, 1e9], ids=["into the table", "into one patch"])
def test_patch_compaction_preserves_rows(warehouse, notes, monkeypatch, share):
    monkeypatch.setattr(warehouse_module, "MAX_PATCHES", 3)
    monkeypatch.setattr(warehouse_module, "MAX_PATCH_SHARE", share)
    rng, expected = random.Random(4), dict.fromkeys(range(10), "first")
    initial_state = state = (
        warehouse.open(NOTES).replaced(notes(*expected.items())).commit()
    )
    for step, write_fn in enumerate(
        [upsert, delete, append_new, delete, upsert, delete, append_new]
    ):
        rows = dict.fromkeys(rng.sample(range(12), 4), f"turn {step}")
        state = write_fn(state, notes(*rows.items())).commit()
        if write_fn is delete:
            expected = {key: text for key, text in expected.items() if key not in rows}
        else:
            expected = expected | rows if write_fn is upsert else rows | expected
        assert collect_sorted_tuples(warehouse.read(NOTES)) == sorted(expected.items())
        assert len(state.patches) <= 3
    assert (state.parts == initial_state.parts) == bool(share)


def test_patch_replaces_all_rows_for_key(warehouse, notes):
    initial_state = warehouse.open(NOTES).replaced(
        notes((1, "a"), (1, "b"), (2, "c"), (3, "d"))
    )
    patched_state = initial_state.patched(
        notes((1, "x"), (1, "y")), cleared=notes((1, None), (2, None))
    )
    assert collect_sorted_tuples(patched_state.patched(notes((3, "z"))).rows()) == [
        (1, "x"),
        (1, "y"),
        (3, "z"),
    ]


def test_staged_rows_are_written_to_shared_folder(spark):
    staged_df = staged(spark.range(3))
    assert collect_sorted_tuples(staged_df) == [(0,), (1,), (2,)]
    shared_dir = str(shared_folder(spark)).removeprefix("file:")
    assert all(shared_dir in path for path in staged_df.inputFiles())


def make_stub_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_completed_iterations_delete_scratch_files(spark):
    staged_paths = []

    def is_done(df):
        staged_paths.append(SharedPath(spark, df.inputFiles()[0]))
        assert [path.exists() for path in staged_paths[1:-1]] == [False] * len(
            staged_paths[1:-1]
        )
        return df.first()[0] == 4

    def increment_until_done():
        return iterate_until(
            spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), is_done
        )

    assert collect_sorted_tuples(stage_result(spark, increment_until_done)) == [(4,)]
    assert [path.exists() for path in staged_paths] == [False] * 5


def test_non_local_session_requires_checkpoint_dir():
    configured_session = make_stub_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared"}
    )
    assert str(shared_folder(configured_session)) == "hdfs:///shared"
    assert "spotledger-" in str(shared_folder(make_stub_session("local[2]", {})))
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(make_stub_session("yarn", {}))
