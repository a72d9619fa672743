"""Join a fact table with skewed keys to a lookup table.

Spark's adaptive skew join optimization only applies when both sides come directly from a shuffle.
Aggregating a side on the join key, the usual case here, disables it, so hot keys are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from spotledger.functions.expressions import exprs
from spotledger.operators.merge import MAX_BROADCAST_KEYS
from spotledger.operators.sizing import is_large, known_input_bytes, shuffle_partitions
from spotledger.storage.scratch import staged

# Salt buckets are sized so that this many fill an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 16
# Input bytes to sample per salt bucket, enough for at least a few dozen rows.
SAMPLE_BYTES_PER_BUCKET = 8 << 10


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys that would skew a shuffle, with their salt bucket counts in ``_pieces``.

    A key is hot if it holds more than 1/n of the rows, where n is a small multiple of the partition
    count. Fewer than n keys can qualify regardless of table size, so the result is safe to collect
    and broadcast. Salting never changes a join's result, so key frequencies are estimated in one
    pass that shuffles only a bounded sample. Returns None if there are no hot keys.
    """
    num_buckets = SALT_BUCKETS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    fraction = min(
        1.0, num_buckets * SAMPLE_BYTES_PER_BUCKET / max(known_input_bytes(facts), 1)
    )
    # The empty grouping set produces the total sample count, which sorts first.
    counts = (
        facts.select(*keys)
        .sample(fraction, seed=0)
        .groupingSets([keys, []], *keys)
        .agg(*exprs("count(*) AS _rows", "grouping_id() AS _set"))
        .filter("_rows > 1")
    )
    top_counts = (
        counts.orderBy("_rows", "_set", ascending=False).limit(num_buckets).toArrow()
    )
    total, *key_counts = top_counts["_rows"].to_pylist() or [0]
    hot_keys = top_counts.slice(
        1, sum(count * num_buckets > total for count in key_counts)
    )
    if not hot_keys.num_rows:
        return None
    return facts.sparkSession.createDataFrame(hot_keys, counts.schema).selectExpr(
        *keys, f"least(ceil(_rows / {total} * {num_buckets}), _rows) AS _pieces"
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join facts to a lookup table with few rows per key, salting hot keys across tasks.

    Fact rows with a hot key are assigned to salt buckets by hashing ``spread_by``, a column that
    distinguishes them, so the assignment is deterministic across task retries. Only lookup rows
    with hot keys are replicated, once per bucket. The result is the same as a regular join.

    Hot key detection scans the fact keys. If the facts are expensive to compute, pass a cheaper
    DataFrame with the same keys as ``skewed_like``. Salting is skipped if a side can be broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows"
        )
    profile_df = facts if skewed_like is None else skewed_like
    hot_keys = (
        find_hot_keys(profile_df, keys)
        if is_large(lookup) and is_large(profile_df)
        else None
    )
    if hot_keys is None:
        return join_on(facts, lookup, keys, how, null_safe)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = join_on(df, broadcast(hot_keys), keys, "left", null_safe=True)
        return joined.selectExpr("* EXCEPT (_pieces)", f"{salt_expr} AS _salt")

    salted_facts = add_salt(facts, f"pmod(xxhash64({spread_by}), coalesce(_pieces, 1))")
    salted_lookup = add_salt(lookup, "explode(sequence(0, coalesce(_pieces, 1) - 1))")
    return join_on(salted_facts, salted_lookup, [*keys, "_salt"], how, null_safe).drop(
        "_salt"
    )


def sparse_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Run ``salted_join`` with a narrow lookup that derives from large tables but is usually small.

    Spark would shuffle the facts before discovering the lookup's size. The lookup is therefore
    staged and counted first, then broadcast if it is small enough, to avoid shuffling the facts.
    """
    if is_large(facts):
        lookup = staged(lookup)
        if lookup.count() <= MAX_BROADCAST_KEYS:
            return join_on(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how, spread_by=spread_by)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on ``keys``, keeping the left key columns. With ``null_safe``, null matches null."""
    right_keys = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{key} {operator} {alias}" for key, alias in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), expr(condition), how)
    return joined.drop(*right_keys.values())
