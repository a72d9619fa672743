"""Skew-tolerant window operations over each key's time-ordered history.

A window partitioned only by the key would sort a hot key's entire history in one task. Instead,
each history is split into consecutive slices that are processed independently. Only the boundary
rows or a summary of each slice are combined across the slices of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.functions.expressions import exprs
from spotledger.operators.sizing import is_large
from spotledger.storage.scratch import staged


def with_next(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of ``columns`` from the key's next row, or null for its last row.

    Rows are ordered by ``time_col``, which must not be null, and then by ``tiebreaker``.
    """
    lead_expr = f"lead(struct({', '.join(columns)}))"
    order_by = f"ORDER BY {time_col}, {tiebreaker}"
    slice_window = f"OVER (PARTITION BY {key}, _slice {order_by})"
    sliced = with_range_slice(df, key, time_col, tiebreaker).selectExpr(
        "*",
        f"{lead_expr} {slice_window} AS _next",
        f"row_number() {slice_window} = 1 AS _is_first",
    )
    # The first and last rows of a key's slices share a partition; other rows stay in their slice.
    boundary_window = f"OVER (PARTITION BY {key}, IF(_is_first OR _next IS NULL, NULL, _slice) {order_by})"
    return sliced.selectExpr(
        *df.columns, f"coalesce(_next, {lead_expr} {boundary_window}) AS next"
    )


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 validity periods, starting a new version whenever ``columns`` change.

    The input must have one row per key and ``time_col``. The result has the key, ``version_no``,
    ``valid_from``, ``valid_to`` (null for the current version) and the tracked columns.
    """
    slice_window = f"OVER (PARTITION BY {key}, _slice ORDER BY {time_col})"
    changes = (
        with_range_slice(
            df.selectExpr(key, time_col, f"struct({', '.join(columns)}) AS _state"),
            key,
            time_col,
        )
        .selectExpr("*", f"lag(_state) {slice_window} AS _before")
        .filter("_state IS DISTINCT FROM _before")
        .selectExpr(
            "*",
            f"row_number() {slice_window} AS _number",
            f"lead({time_col}) {slice_window} AS _until",
        )
    )

    # A slice's first row is not a new version if it matches the previous slice's final state.
    key_window = f"OVER (PARTITION BY {key} ORDER BY _slice)"
    lookahead_window = (
        f"OVER (PARTITION BY {key} ORDER BY _slice DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    slice_summaries = (
        changes.groupBy(key, "_slice")
        .agg(
            *exprs(
                "count(*) AS _changes",
                f"min_by(struct({time_col}, _until, _state), _number) AS _first",
                "max_by(_state, _number) AS _last_state",
            )
        )
        .selectExpr(
            "*",
            f"CAST(_first._state <=> lag(_last_state) {key_window} AS INT) AS _repeats",
        )
        .selectExpr(
            key,
            "_slice",
            "_repeats",
            f"sum(_changes - _repeats) {key_window} - _changes AS _offset",
            f"min(IF(_repeats = 1, _first._until, _first.{time_col})) {lookahead_window} AS _next_start",
        )
    )
    return (
        changes.join(slice_summaries, [key, "_slice"])
        .filter("_number > _repeats")
        .selectExpr(
            key,
            "_offset + _number AS version_no",
            f"{time_col} AS valid_from",
            "coalesce(_until, _next_start) AS valid_to",
            "_state.*",
        )
    )


def with_range_slice(
    df: DataFrame, key: str, time_col: str, *tiebreakers: str
) -> DataFrame:
    """Add ``_slice``, a slice id that is non-decreasing over each key's history.

    A large input is range-partitioned evenly, which can split even rows that share the same key and
    timestamp. It is staged so that every reader sees the same slice boundaries. For a small input,
    slicing by calendar day is sufficient.
    """
    if not is_large(df):
        return df.selectExpr("*", f"unix_date(CAST({time_col} AS DATE)) AS _slice")
    partitioned = df.repartitionByRange(key, time_col, *tiebreakers)
    return staged(partitioned.selectExpr("*", "spark_partition_id() AS _slice"))
