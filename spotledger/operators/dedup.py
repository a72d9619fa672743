"""Deduplicate rows by key.

Both operators use aggregations rather than window functions. Partial aggregation runs before the
shuffle, so even a heavily skewed key shuffles one row per task. Both support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.functions.expressions import exprs


def prefer_smallest(int_expr: str) -> str:
    """Build a rank that prefers the smallest integer, using bitwise NOT as negation can overflow."""
    return f"~{int_expr}"


def deduplicate_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    rank: Sequence[str],
    columns: Sequence[str] | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Keep the row with the highest ``rank`` for each key.

    ``rank`` lists expressions in priority order, with nulls ranked lowest. It should end in a
    unique tiebreaker, because row order is nondeterministic. Null keys form their own group. The
    result contains the keys, ``columns`` (all by default) and the group aggregates in ``totals``.
    """
    if not rank:
        raise ValueError("Choosing a row needs a rank")
    payload = ", ".join(name for name in columns or df.columns if name not in keys)
    top_row_expr = f"max_by(struct({payload}), struct({', '.join(rank)})) AS _best"
    grouped = df.groupBy(*keys).agg(*exprs(top_row_expr, *totals))
    return grouped.selectExpr(
        *("_best.*" if name == "_best" else name for name in grouped.columns)
    )


def coalesce_by_rank(
    df: DataFrame, keys: Sequence[str], rank: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge rows by key, taking each column's non-null value with the highest ``rank``.

    This is equivalent to upserting the rows in rank order without overwriting values with nulls.
    """
    ranked = df.selectExpr("*", f"({', '.join(rank)}) AS _rank")
    agg_exprs = [
        f"max_by({name}, _rank) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in columns
        if name not in keys
    ]
    return ranked.groupBy(*keys).agg(*exprs(*agg_exprs))
