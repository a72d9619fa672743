"""Lookup joins that are validated to prevent fan-out.

Lookup tables are maintained manually. A duplicate join key would duplicate every matching row and
double-count its revenue. Each lookup is therefore validated first. If it is rejected, the input
rows pass through with nulls in the requested columns and the job continues.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from spotledger.functions.expressions import exprs
from spotledger.operators.shape import union_all
from spotledger.operators.skew import join_on, salted_join

JOIN_MODES = ("inner", "left", "right", "outer")

# Broadcast a lookup if its row count, measured during validation, is within this limit.
MAX_BROADCAST_ROWS = 10_000


@dataclass(frozen=True)
class Lookup:
    """Specification for fetching ``columns`` from ``rows`` with a null-safe join on ``key``."""

    name: str
    rows: DataFrame
    key: str
    columns: Sequence[str]

    @property
    def missing_columns(self) -> list[str]:
        """The required columns, including the join key, that are missing from the lookup table."""
        return [
            name for name in (self.key, *self.columns) if name not in self.rows.columns
        ]


@dataclass(frozen=True)
class ValidatedLookup:
    """A lookup with its validation result: ``accepted`` or rejected."""

    lookup: Lookup
    accepted: bool
    row_count: int
    warn: Callable[[str, str], None]

    def join(self, left: DataFrame, how: str = "left", *, spread_by: str) -> DataFrame:
        """Add the requested columns to ``left``; a rejected lookup returns each left row once.

        ``spread_by`` names a column that distinguishes the left rows. It is used to salt hot keys
        when the lookup is too large to broadcast.
        """
        if how not in JOIN_MODES:
            raise ValueError(f"Unknown join mode {how!r}; expected one of {JOIN_MODES}")
        key = self.lookup.key
        columns = self.lookup.columns
        if overlap := sorted(set(columns) & set(left.columns)):
            raise ValueError(
                f"Lookup {self.lookup.name} would overwrite {', '.join(overlap)}"
            )
        if key not in left.columns:
            self.warn(
                self.lookup.name, f"lookup refused: the rows have no column {key}"
            )
            return self._unmatched(left)
        if not self.accepted:
            return self._unmatched(left)

        right = self.lookup.rows.select(key, *columns)
        join_type = "left" if how in ("left", "outer") else "inner"
        if self.row_count <= MAX_BROADCAST_ROWS:
            joined = join_on(left, broadcast(right), [key], join_type, null_safe=True)
        else:
            joined = salted_join(
                left, right, [key], join_type, spread_by=spread_by, null_safe=True
            )
        if how in ("inner", "left"):
            return joined
        # A native right or outer join cannot broadcast the lookup and would cause a skewed shuffle.
        right_only = join_on(
            right, left.select(key).distinct(), [key], "left_anti", null_safe=True
        )
        return union_all([joined, right_only])

    def _unmatched(self, left: DataFrame) -> DataFrame:
        dtypes = dict(self.lookup.rows.dtypes)
        null_exprs = [
            f"CAST(NULL AS {dtypes.get(name, 'string')}) AS {name}"
            for name in self.lookup.columns
        ]
        return left.selectExpr("*", *null_exprs)


def validate_lookups(
    *lookups: Lookup, warn: Callable[[str, str], None]
) -> list[ValidatedLookup]:
    """Validate all lookups in one Spark job and call ``warn(name, reason)`` for each rejection.

    A lookup is rejected if it is missing a column or has duplicate keys, including duplicate nulls.
    """
    profiles = _profile_keys(lookups)
    validated = []
    for idx, lookup in enumerate(lookups):
        row_count, num_duplicate_keys = profiles.get(idx, (0, 0))
        if lookup.missing_columns:
            warn(
                lookup.name,
                f"lookup refused: it lacks {', '.join(lookup.missing_columns)}",
            )
        elif num_duplicate_keys:
            warn(
                lookup.name,
                f"lookup refused: {num_duplicate_keys} values of {lookup.key} repeat",
            )
        accepted = not lookup.missing_columns and not num_duplicate_keys
        validated.append(ValidatedLookup(lookup, accepted, row_count, warn))
    return validated


def _profile_keys(lookups: Sequence[Lookup]) -> dict[int, tuple[int, int]]:
    """Return each lookup's row count and duplicate key count, keyed by its index."""
    key_dfs = [
        lookup.rows.selectExpr(
            f"{idx} AS position", f"CAST({lookup.key} AS STRING) AS key"
        )
        for idx, lookup in enumerate(lookups)
        if not lookup.missing_columns
    ]
    if not key_dfs:
        return {}
    key_counts = union_all(key_dfs).groupBy("position", "key").count()
    profiles = key_counts.groupBy("position").agg(
        *exprs("sum(count)", "count_if(count > 1)")
    )
    return {
        idx: (row_count, num_duplicate_keys)
        for idx, row_count, num_duplicate_keys in profiles.collect()
    }
