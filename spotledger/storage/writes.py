"""Table write operations. Each returns a new, uncommitted snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from spotledger.functions.expressions import exprs
from spotledger.operators.merge import merge_rows, get_new_rows
from spotledger.operators.sizing import is_large
from spotledger.storage.scratch import staged
from spotledger.storage.warehouse import Snapshot


def upsert(stored: Snapshot, incoming_df: DataFrame) -> Snapshot:
    """Insert new keys and update existing ones with non-null values, writing only changed rows.

    ``incoming_df`` must have one row per key and may omit columns.
    """
    if not stored.has_files:
        snapshot = append_new(stored, incoming_df)
        return snapshot.counted({**snapshot.counts, "updated": 0})
    stored_df = stored.rows()
    merged_df, metrics = observe_metrics(
        merge_rows(
            stored_df, _stage_for_reuse(incoming_df, stored_df), stored.table.key
        ),
        inserted="count_if(change_type = 'insert')",
        updated="count_if(change_type = 'update')",
    )
    return _skip_empty_write(
        stored, stored.patched(merged_df.filter("change_type != 'unchanged'")), metrics
    )


def append_new(stored: Snapshot, incoming_df: DataFrame) -> Snapshot:
    """Insert new keys and skip existing ones. ``incoming_df`` must have one row per key."""
    if stored.has_files:
        stored_df = stored.rows()
        incoming_df = get_new_rows(
            stored_df, _stage_for_reuse(incoming_df, stored_df), stored.table.key
        )
    new_df, metrics = observe_metrics(incoming_df, inserted="count(*)")
    return _skip_empty_write(stored, stored.appended(new_df), metrics)


def update(stored: Snapshot, rows: DataFrame) -> Snapshot:
    """Replace stored rows by key with complete, updated versions of those rows."""
    rows, metrics = observe_metrics(rows, updated="count(*)")
    return _skip_empty_write(stored, stored.patched(rows), metrics)


def delete(stored: Snapshot, rows: DataFrame) -> Snapshot:
    """Delete rows by key, writing only tombstones."""
    keys_df, metrics = observe_metrics(
        rows.select(stored.table.key), deleted="count(*)"
    )
    return _skip_empty_write(stored, stored.patched(cleared=keys_df), metrics)


def overwrite(stored: Snapshot, rows: DataFrame) -> Snapshot:
    """Overwrite the entire table."""
    rows, metrics = observe_metrics(rows, written="count(*)")
    return stored.replaced(rows).counted(metrics.get)


def observe_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the write, avoiding a second pass."""
    observation = Observation()
    metric_exprs = exprs(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in aggregates.items())
    )
    return rows.observe(observation, *metric_exprs), observation


def _stage_for_reuse(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Stage incoming rows if the table is large, as pruning it to their keys reads them again."""
    return staged(incoming_df) if is_large(stored) else incoming_df


def _skip_empty_write(
    stored: Snapshot, written: Snapshot, metrics: Observation
) -> Snapshot:
    """Discard an empty write so that polls with no changes do not slow down reads."""
    counts = metrics.get
    return (written if any(counts.values()) else stored).counted(counts)
