"""Resample a corpus to target domain weights when documents have soft domain memberships.

Document i has t_i tokens and a posterior p_i over the domains. Sampled r_i times on average, it
adds r_i t_i p_i to the per-domain token totals. The sampling rates minimise the squared error
between those totals and their targets, weighting each domain by the inverse of its token count,
subject to ``0 <= r_i <= max_rate``.

The solver is projected gradient descent, with document i's gradient divided by t_i. This scaling
bounds the curvature by 1, so a full step is always safe, and hard memberships converge in one step.
Each step is a single aggregation that returns one value per domain. The rates remain a column
expression, and no rows are shuffled, regardless of domain skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from spotledger.llm.frames import (
    broadcast_if_small,
    array_literal,
    deterministic_uniform,
)
from spotledger.storage.scratch import staged


@dataclass(frozen=True)
class Mixture:
    """Target domain ``weights``, in the same order as the posteriors, and sampling limits.

    If ``total_tokens`` is unset, it defaults to the largest size at which no domain's average
    sampling rate exceeds ``max_rate``, capped at the size of the corpus.
    """

    weights: Mapping[str, float]
    total_tokens: int | None = None
    max_rate: float = 4.0
    # Gradient descent stops when a step changes the totals by at most this fraction of the target sum.
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.weights.values(), default=0) < 0
            or not sum(self.weights.values()) > 0
        ):
            raise ValueError("Weights must not be negative, and one must be positive")


def fit_rates(memberships: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each document's sampling ``rate`` and its stochastically rounded number of ``copies``.

    ``memberships`` has ``doc_id``, ``n_tokens`` and ``posterior``. It is staged, so avoid including
    text. Null counts and probabilities are treated as 0. The weight of a domain with no tokens is
    redistributed to the others, and infeasible targets are approximated as closely as possible.
    Rounding uses a hash of the id, so retries and duplicate rows get the same result.
    """
    staged_memberships = staged(memberships)
    available_tokens = _sum_domain_tokens(
        staged_memberships, lit(1.0), len(mixture.weights)
    )
    targets = _compute_token_targets(available_tokens, mixture)
    initial_rate = min(targets.sum() / max(available_tokens.sum(), 1), mixture.max_rate)
    totals = initial_rate * available_tokens
    steps = []
    for _ in range(mixture.max_steps):
        steps.append(((targets - totals) / np.maximum(available_tokens, 1)).tolist())
        prev_totals = totals
        totals = _sum_domain_tokens(
            staged_memberships,
            _build_rate_column(initial_rate, steps, mixture),
            len(targets),
        )
        if np.abs(totals - prev_totals).sum() <= mixture.tolerance * targets.sum():
            break
    rounds_up = (
        deterministic_uniform(col("doc_id"), lit(mixture.seed)) < col("rate") % 1
    )
    rates = staged_memberships.withColumn(
        "rate", _build_rate_column(initial_rate, steps, mixture)
    )
    return rates.withColumn("copies", floor("rate") + rounds_up.cast("long"))


def resample_documents(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows whose ``doc_id`` is not in ``rates``."""
    sampled = rates.filter("copies > 0")
    copy_counts = staged(sampled.groupBy("doc_id").agg(F.max("copies").alias("copies")))
    lookup = broadcast_if_small(copy_counts, copy_counts.count())
    joined = documents.join(lookup, documents["doc_id"].eqNullSafe(lookup["doc_id"]))
    repeated_rows = array_repeat(struct(documents["*"]), lookup["copies"].cast("int"))
    return joined.select(inline(repeated_rows))


def _compute_token_targets(
    available_tokens: np.ndarray, mixture: Mixture
) -> np.ndarray:
    weights = np.array(list(mixture.weights.values()), float) * (available_tokens >= 1)
    if not weights.any():
        return weights
    fractions = weights / weights.sum()
    if mixture.total_tokens is not None:
        return fractions * mixture.total_tokens
    max_tokens = (
        mixture.max_rate
        * (available_tokens[fractions > 0] / fractions[fractions > 0]).min()
    )
    return fractions * min(max_tokens, available_tokens.sum())


def _build_rate_column(
    initial_rate: float, steps: list[list[float]], mixture: Mixture
) -> Column:
    """Build the rate expression by applying each gradient step and clipping to ``[0, max_rate]``."""

    def apply_step(rate: Column, step: Column) -> Column:
        updated_rate = sum(
            (
                _domain_posterior(domain) * step[domain]
                for domain in range(len(mixture.weights))
            ),
            rate,
        )
        return least(greatest(updated_rate, lit(0.0)), lit(float(mixture.max_rate)))

    return aggregate(
        array_literal(steps, "array<double>"), lit(float(initial_rate)), apply_step
    )


def _sum_domain_tokens(
    memberships: DataFrame, rate: Column, n_domains: int
) -> np.ndarray:
    expected_tokens = memberships.select(
        (rate * col("n_tokens")).alias("tokens"), "posterior"
    )
    totals = expected_tokens.select(
        *(
            F.sum(col("tokens") * _domain_posterior(domain))
            for domain in range(n_domains)
        )
    )
    return np.array([total or 0.0 for total in totals.first()])


def _domain_posterior(domain: int) -> Column:
    return coalesce(get("posterior", domain), lit(0.0))
