"""Tests for connected components and absorbing Markov chains."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from spotledger.operators import absorption
from spotledger.operators.absorption import compute_success_probabilities
from spotledger.operators.components import connected_components
from tests.builders import create_df, collect_sorted_tuples

TRANSITIONS_SCHEMA = "state BIGINT, next_state BIGINT, moves BIGINT, successes BIGINT"


def compute_reference_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(members)
        for node, members in components.items()
        if node != min(members)
    }


def test_connected_components_handles_chains_stars_cycles_and_self_loops(spark):
    rng = random.Random(5)
    edges = list(pairwise(range(200)))
    edges += pairwise(rng.sample(range(1_000, 1_200), 200))
    edges += [(2_500, leaf) for leaf in range(2_000, 2_300)]
    edges += [
        (rng.randrange(3_000, 3_300), rng.randrange(3_000, 3_300)) for _ in range(200)
    ]
    edges += [(-1, -2), (-2, -1), (-2, -3), (-3, -1), (-9, -9)]
    components_df = connected_components(
        create_df(spark, "a BIGINT, b BIGINT", edges), "a", "b"
    )
    assert collect_sorted_tuples(components_df) == sorted(
        compute_reference_components(edges).items()
    )


def test_salting_high_degree_node_preserves_components(as_if_large):
    edges = [(500, leaf) for leaf in range(400, 600)] + [(1, 2), (2, 3)]
    components_df = connected_components(
        create_df(as_if_large, "a BIGINT, b BIGINT", edges), "a", "b"
    )
    assert collect_sorted_tuples(components_df) == sorted(
        compute_reference_components(edges).items()
    )


def test_symmetric_random_walk_success_probability_is_proportional_to_position(spark):
    steps = [(state, state + delta, 1, 0) for state in (1, 2, 3) for delta in (-1, 1)]
    transitions = [row for row in steps if 1 <= row[1] <= 3] + [
        (1, None, 1, 0),
        (3, None, 1, 1),
    ]
    actual = dict(
        collect_sorted_tuples(
            compute_success_probabilities(
                create_df(spark, TRANSITIONS_SCHEMA, transitions)
            )
        )
    )
    assert actual == pytest.approx({1: 0.25, 2: 0.5, 3: 0.75})


def test_success_probabilities_handle_self_loops_and_unreachable_success(spark):
    transitions = [
        (1, 1, 1, 0),
        (1, 2, 50, 0),
        (1, None, 49, 33),
        (2, 2, 1, 0),
        (2, None, 99, 0),
    ]
    actual = dict(
        collect_sorted_tuples(
            compute_success_probabilities(
                create_df(spark, TRANSITIONS_SCHEMA, transitions)
            )
        )
    )
    assert actual == {1: pytest.approx(1 / 3, abs=1e-9), 2: 0}


def test_cycle_with_low_exit_probability_converges_in_few_iterations(
    spark, monkeypatch
):
    calls, original_squared = [], absorption._squared
    monkeypatch.setattr(
        absorption, "_squared", lambda chain: calls.append(1) or original_squared(chain)
    )
    transitions = [(1, 2, 99, 0), (1, None, 1, 1), (2, 1, 99, 0), (2, None, 1, 0)]
    transitions += [(3, 3, 99, 0), (3, 1, 1, 0)]
    actual = dict(
        collect_sorted_tuples(
            compute_success_probabilities(
                create_df(spark, TRANSITIONS_SCHEMA, transitions)
            )
        )
    )
    assert actual == pytest.approx({1: 100 / 199, 2: 99 / 199, 3: 100 / 199}, abs=1e-12)
    assert len(calls) < 20


def test_success_probabilities_handle_empty_chain_and_zero_successes(spark):
    assert compute_success_probabilities(
        create_df(spark, TRANSITIONS_SCHEMA, [])
    ).isEmpty()
    assert collect_sorted_tuples(
        compute_success_probabilities(
            create_df(spark, TRANSITIONS_SCHEMA, [(1, None, 3, 0)])
        )
    ) == [(1, 0)]
