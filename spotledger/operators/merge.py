"""Compare and merge incoming rows with stored rows.

Both sides must have unique, non-null keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from spotledger.functions.expressions import literal
from spotledger.functions.text import as_text, empty_to_null
from spotledger.operators.sizing import is_large
from spotledger.storage.scratch import staged

# Maximum number of incoming keys to broadcast (about 50 MB as a hash table).
MAX_BROADCAST_KEYS = 1_000_000


def filter_by_keys(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key appears in ``incoming``, which may contain duplicate keys.

    A large table is first filtered to the incoming key range. Ids increase over time and updates
    target recent ids, so Parquet statistics let the scan skip most files. The remaining rows are
    filtered with a broadcast semi-join, or a shuffled one if there are too many keys to broadcast.
    """
    keys = incoming.select(key).distinct()
    if is_large(stored):
        keys = staged(keys)
        # Collect the bounds as strings: Python types cannot hold some values, such as year 10000.
        bound_exprs = (f"string({agg_func}({key}))" for agg_func in ("min", "max"))
        key_count, *bounds = keys.selectExpr(f"count({key})", *bound_exprs).first()
        lower, upper = (
            f"CAST({literal(bound)} AS {dict(keys.dtypes)[key]})" for bound in bounds
        )
        range_filter = f"{key} >= {lower} AND {key} <= {upper}"
        stored = stored.filter(range_filter if key_count else "false")
        if key_count <= MAX_BROADCAST_KEYS:
            keys = broadcast(keys)
    return stored.join(keys, key, "left_semi")


def prune_to_incoming_keys(
    stored: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Filter a large table to the incoming keys. A small table is not worth pruning."""
    return filter_by_keys(stored, incoming, key) if is_large(stored) else stored


def get_new_rows(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not stored yet."""
    return incoming.join(
        prune_to_incoming_keys(stored.select(key), incoming, key), key, "left_anti"
    )


def merge_rows(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the upsert result for each incoming row, with its ``change_type``.

    Non-null incoming values overwrite stored values. Nulls and columns missing from ``incoming``
    keep the stored value, because the sources omit unknown values. The change type is ``insert``,
    ``update`` or ``unchanged``.
    """
    shared_columns = [name for name in stored.columns if name in incoming.columns]
    change_conditions = ", ".join(
        f"new.{name} IS NOT NULL AND new.{name} IS DISTINCT FROM old.{name}"
        for name in shared_columns
    )
    merged_columns = [
        (
            f"coalesce(new.{name}, old.{name}) AS {name}"
            if name in shared_columns
            else f"old.{name}"
        )
        for name in stored.columns
    ]
    return _join_old_and_new(stored, incoming, key, "left").selectExpr(
        *merged_columns,
        f"CASE WHEN old.{key} IS NULL THEN 'insert'"
        f" WHEN array_contains(array({change_conditions}), true) THEN 'update'"
        " ELSE 'unchanged' END AS change_type",
    )


def compare_rows(
    stored: DataFrame, incoming: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Classify every key on either side, listing the sorted ``changed_columns`` of each update.

    ``change_type`` is ``insert``, ``stored_only``, ``update`` or ``unchanged``. Null is treated as
    equal to the empty string, but differs from any other value.
    """
    dtypes = dict(stored.dtypes)

    def name_if_changed(name: str) -> str:
        old, new = f"old.{name}", f"new.{name}"
        if dtypes[name] == "string":
            old, new = empty_to_null(old), empty_to_null(new)
        return f"IF({old} <=> {new}, NULL, {literal(name)})"

    changed_columns = (
        f"array_compact(array({', '.join(map(name_if_changed, sorted(columns)))}))"
    )
    incoming_changes = (
        _join_old_and_new(stored, incoming, key, "left")
        .selectExpr(
            f"new.{key}",
            f"old.{key} IS NULL AS is_new",
            f"IF(old.{key} IS NULL, array(), {changed_columns}) AS changed_columns",
        )
        .selectExpr(
            key,
            "CASE WHEN is_new THEN 'insert' WHEN size(changed_columns) > 0 THEN 'update'"
            " ELSE 'unchanged' END AS change_type",
            "changed_columns",
        )
    )
    # Most stored rows have no incoming match. Unlike a full outer join, this shuffles only keys.
    stored_only = stored.select(key).join(incoming, key, "left_anti")
    return incoming_changes.union(
        stored_only.selectExpr(key, "'stored_only'", "array()")
    )


def get_changed_cells(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return one row per changed cell for matching keys, with the old and new values as strings."""
    cell_diffs = ", ".join(
        f"IF(old.{field.name} <=> new.{field.name}, NULL, struct("
        f"{literal(field.name)} AS column_name,"
        f" {as_text(f'old.{field.name}', field.dataType)} AS old_value,"
        f" {as_text(f'new.{field.name}', field.dataType)} AS new_value))"
        for field in stored.schema
        if field.name != key and field.name in incoming.columns
    )
    joined = _join_old_and_new(stored, incoming, key, "inner")
    compared = joined.selectExpr(f"new.{key}", f"inline(array({cell_diffs}))")
    return compared.filter("column_name IS NOT NULL")


def _join_old_and_new(
    stored: DataFrame, incoming: DataFrame, key: str, how: str
) -> DataFrame:
    old = prune_to_incoming_keys(stored, incoming, key).alias("old")
    return incoming.alias("new").join(old, expr(f"new.{key} = old.{key}"), how)
