"""Change data capture for a source that is delivered as successive full snapshots.

The input holds any number of snapshots, identified by timestamp, with one row per snapshot and key.
All snapshots are processed in one shuffle on the key, with at most one row per snapshot for each
key. An empty snapshot is not represented in the input, so an empty delivery never causes deletes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spotledger.operators.skew import salted_join
from spotledger.storage.scratch import staged


def with_presence(snapshots: DataFrame, key: str, time_col: str) -> DataFrame:
    """Add columns that track each key's presence across snapshots.

    Adds ``stay``, a group id shared by a key's rows in consecutive snapshots; ``is_current``, true
    in the latest snapshot; ``removed_at``, the time of the next snapshot if it lacks the key; and
    ``seen_again_at``, the time of the next snapshot that contains the key.
    """
    # This unpartitioned window processes only one row per snapshot.
    time_window = f"OVER (ORDER BY {time_col})"
    snapshot_times = snapshots.select(time_col).distinct()
    snapshot_index = snapshot_times.selectExpr(
        "*",
        f"row_number() {time_window} AS _number",
        f"lead({time_col}) {time_window} AS _next_copy",
    )
    numbered = salted_join(
        snapshots, staged(snapshot_index), [time_col], "inner", spread_by=key
    )
    key_window = f"OVER (PARTITION BY {key} ORDER BY {time_col})"
    return numbered.selectExpr(
        *snapshots.columns,
        f"_number - row_number() {key_window} AS stay",
        "_next_copy IS NULL AS is_current",
        f"IF(lead({time_col}) {key_window} = _next_copy, NULL, _next_copy) AS removed_at",
        f"lead({time_col}) {key_window} AS seen_again_at",
    )


def build_mirror_states(snapshots: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the mirrored state of each key after each snapshot, with its ``change_type``.

    Nulls are forward-filled from the previous snapshot, but the fill resets when a removed key
    reappears. See ``with_presence`` for ``is_current`` and ``removed_at``.
    """
    columns = [name for name in snapshots.columns if name not in (key, time_col)]
    fill_window = f"PARTITION BY {key}, stay ORDER BY {time_col}"
    filled = with_presence(snapshots, key, time_col).selectExpr(
        f"* EXCEPT ({', '.join(columns)})",
        *(
            f"last({name}, true) OVER ({fill_window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name in columns
        ),
    )
    return _with_change_type(filled, key, time_col, columns).drop("old", "new")


def build_change_log(
    snapshots: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots.

    ``old`` and ``new`` are structs of the compared ``columns``, or null if the row does not exist.
    """
    compared = _with_change_type(
        with_presence(snapshots, key, time_col), key, time_col, columns
    )
    upsert_event = f"struct({time_col}, change_type, old, new)"
    delete_event = f"struct(removed_at AS {time_col}, 'delete' AS change_type, new AS old, NULL AS new)"
    events = compared.selectExpr(key, f"inline(array({upsert_event}, {delete_event}))")
    return events.filter(f"{time_col} IS NOT NULL AND change_type != 'unchanged'")


def _with_change_type(
    df: DataFrame, key: str, time_col: str, columns: Sequence[str]
) -> DataFrame:
    values = f"struct({', '.join(columns)})"
    return df.selectExpr(
        "*",
        f"lag({values}) OVER (PARTITION BY {key}, stay ORDER BY {time_col}) AS old",
        f"{values} AS new",
    ).selectExpr(
        "*",
        "CASE WHEN old IS NULL THEN 'insert' WHEN old <=> new THEN 'unchanged'"
        " ELSE 'update' END AS change_type",
    )
