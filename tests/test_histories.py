"""Test the timeline and mirror operators against row-by-row Python reference implementations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest

from spotledger.operators.mirror import build_change_log, build_mirror_states
from spotledger.operators.timeline import (
    with_range_slice,
    build_validity_periods,
    with_next,
)
from spotledger.sales.mirror import count_changes_per_pull
from tests.builders import create_df, sort_nulls_first, collect_sorted_tuples

START = datetime(1969, 12, 20)
COLUMNS = "id INT, key INT, at TIMESTAMP_NTZ, value INT"


def generate_observations(seed):
    """Generate skewed (id, key, at, value) rows: key 0 has many per day, other keys have few."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice([0, 0, 1, rng.randrange(40)]),
            START + timedelta(hours=rng.randrange(0, 720, 2)),
            rng.choice([1, 1, 1, 2, None]),
        )
        for row_id in range(600)
    ]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[1], row[2], row[0]))
    return [
        list(history) for _, history in groupby(sorted_rows, key=lambda row: row[1])
    ]


@pytest.fixture(scope="module")
def many_ranges(spark):
    """Return a session that splits even a few hundred rows into 64 range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


@pytest.fixture(params=["spark", "many_ranges"], ids=["by day", "by range"])
def session(request):
    return request.getfixturevalue(request.param)


def test_rows_with_same_key_and_timestamp_are_split_across_slices(many_ranges):
    skewed_df = create_df(
        many_ranges, COLUMNS, [(row_id, 0, START, 1) for row_id in range(6_400)]
    )
    slice_sizes_df = (
        with_range_slice(skewed_df, "key", "at", "id").groupBy("_slice").count()
    )
    assert max(size for _, size in slice_sizes_df.collect()) <= 200


@pytest.mark.parametrize("seed", [1, 2])
def test_next_rows_are_found_across_slices_and_ties(session, seed):
    rows = generate_observations(seed)
    expected = [
        pair
        for history in group_by_key(rows)
        for pair in pairwise([*(row[0] for row in history), None])
    ]
    df = create_df(session, COLUMNS, rows)
    assert collect_sorted_tuples(
        with_next(df, "key", "at", "id", ["id"]), "id", "next.id"
    ) == sorted(expected)


@pytest.mark.parametrize("seed", [1, 2])
def test_validity_periods_are_numbered_and_closed_across_slices(session, seed):
    rows = list({row[1:3]: row for row in generate_observations(seed)}.values())
    expected = []
    for history in group_by_key(rows):
        start_rows = [
            next(group) for _, group in groupby(history, key=lambda row: row[3])
        ]
        end_times = [*(row[2] for row in start_rows[1:]), None]
        for period_no, ((_, key, start, value), end) in enumerate(
            zip(start_rows, end_times), 1
        ):
            expected.append((key, period_no, start, end, value))
    df = create_df(session, COLUMNS, rows)
    assert (
        collect_sorted_tuples(build_validity_periods(df, "key", "at", ["value"]))
        == expected
    )


@pytest.fixture(scope="module")
def copies():
    """Return six full key-value snapshots in which keys are inserted, deleted and reinserted."""
    rng = random.Random(3)
    return {
        START
        + timedelta(days=day): {
            key: rng.choice([1, 2, None]) for key in range(60) if rng.random() < 0.7
        }
        for day in range(6)
    }


def create_snapshots_df(spark, snapshots):
    rows = [
        (key, pulled_at, value)
        for pulled_at, snapshot in snapshots.items()
        for key, value in snapshot.items()
    ]
    return create_df(spark, "key INT, pulled_at TIMESTAMP_NTZ, value INT", rows)


def test_single_pass_mirror_matches_sequential_snapshot_merges(spark, copies):
    mirror, expected_counts = {}, []
    for pulled_at, snapshot in copies.items():
        merged = {
            key: mirror.get(key) if value is None else value
            for key, value in snapshot.items()
        }
        update_count = sum(
            mirror[key] != merged[key] for key in mirror.keys() & merged.keys()
        )
        expected_counts.append(
            (
                pulled_at,
                len(merged.keys() - mirror),
                update_count,
                len(mirror.keys() - merged),
            )
        )
        mirror = merged

    states_df = build_mirror_states(
        create_snapshots_df(spark, copies), "key", "pulled_at"
    )
    assert (
        dict(collect_sorted_tuples(states_df.filter("is_current"), "key", "value"))
        == mirror
    )
    assert collect_sorted_tuples(count_changes_per_pull(states_df)) == expected_counts


def test_change_log_matches_consecutive_snapshot_diffs(spark, copies):
    expected, previous = [], {}
    for pulled_at, snapshot in copies.items():
        for key in previous.keys() | snapshot.keys():
            change_type = (
                "insert"
                if key not in previous
                else "delete" if key not in snapshot else "update"
            )
            if change_type != "update" or previous[key] != snapshot[key]:
                expected.append(
                    (key, pulled_at, change_type, previous.get(key), snapshot.get(key))
                )
        previous = snapshot

    change_log_df = build_change_log(
        create_snapshots_df(spark, copies), "key", "pulled_at", ["value"]
    )
    actual = collect_sorted_tuples(
        change_log_df, "key", "pulled_at", "change_type", "old.value", "new.value"
    )
    assert actual == sort_nulls_first(expected)
