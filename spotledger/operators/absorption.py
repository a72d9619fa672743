"""Compute success probabilities for an absorbing Markov chain."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spotledger.functions.expressions import exprs
from spotledger.operators.skew import salted_join
from spotledger.storage.scratch import iterate_until

# Iteration stops once no state's unabsorbed probability mass exceeds this threshold.
TOLERANCE = 1e-13


def compute_success_probabilities(
    transitions: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Solve an absorbing Markov chain for the ``probability`` of success from each ``state``.

    ``transitions`` has one row per ``state`` and ``next_state``, with the transition count in
    ``moves``. A null next state means absorption, and ``successes`` counts the successful ones.
    Absorption must be reachable from every state; a state that cannot reach success gets exactly 0.

    Each iteration squares the transition matrix, so n iterations cover 2 ** n steps.
    """

    def has_converged(chain: DataFrame) -> bool:
        return chain.filter(f"undecided > {tolerance}").isEmpty()

    absorbed = iterate_until(
        _normalize_transitions(transitions), _squared, has_converged
    ).filter("next_state IS NULL")
    return absorbed.selectExpr("state", "least(successes / moves, 1) AS probability")


def _squared(chain: DataFrame) -> DataFrame:
    next_steps = chain.selectExpr(
        "state AS next_state", "(next_state, moves, successes) AS second"
    )
    return _normalize_transitions(
        salted_join(
            chain, next_steps, ["next_state"], "left", spread_by="state"
        ).selectExpr(
            "state",
            "second.next_state",
            "moves * coalesce(second.moves, 1) AS moves",
            "successes + moves * coalesce(second.successes, 0) AS successes",
        )
    )


def _normalize_transitions(transitions: DataFrame) -> DataFrame:
    """Normalize to probabilities per state, dropping self-loops, which do not affect outcomes."""
    aggregated = (
        transitions.filter("state IS DISTINCT FROM next_state")
        .groupBy("state", "next_state")
        .agg(*exprs("sum(moves) AS weight", "sum(successes) AS won"))
    )
    total_weight = "sum(weight) OVER (PARTITION BY state)"
    transient_weight = (
        "sum(IF(next_state IS NULL, 0, weight)) OVER (PARTITION BY state)"
    )
    return aggregated.selectExpr(
        "state",
        "next_state",
        f"weight / {total_weight} AS moves",
        f"won / {total_weight} AS successes",
        f"{transient_weight} / {total_weight} AS undecided",
    )
