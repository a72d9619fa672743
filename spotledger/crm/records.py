"""Ordering rules and helpers for deduplicating feed records.

Polls overlap and updates arrive out of order, so the latest record is determined by update time
rather than arrival time. Records with an unparseable update time rank last. Ties are broken by
earliest arrival, then by lowest array position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spotledger.functions.times import utc_time
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.shape import with_pushdown_barrier

EDITED_AT = f"{utc_time('lastupdatedate')} AS edited_at"

LATEST_RECORD_ORDER = ("edited_at", prefer_smallest("record_id"))
LATEST_ELEMENT_ORDER = (*LATEST_RECORD_ORDER, prefer_smallest("position"))
SOURCE_PRIORITY_ORDER = (prefer_smallest("source_rank"), *LATEST_ELEMENT_ORDER)

# Columns required by the orderings above.
LINEAGE_COLUMNS = ("source_rank", "edited_at", "record_id", "position")


def get_latest_records(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``id``, ``record_id`` and the given expressions from each entity's latest record."""
    records = feed.filter("id IS NOT NULL").selectExpr(
        "id", "record_id", EDITED_AT, *columns
    )
    return deduplicate_by_rank(records, ["id"], LATEST_RECORD_ORDER).drop("edited_at")


def get_timestamped_records(feed: DataFrame, *columns: str) -> DataFrame:
    """Select ``id``, ``edited_at`` and the given expressions, dropping null ids and timestamps."""
    records = feed.filter("id IS NOT NULL").selectExpr("id", *columns, EDITED_AT)
    return with_pushdown_barrier(records, "edited_at").filter("edited_at IS NOT NULL")


def explode_structs(
    feed: DataFrame, array_expr: str, *parent_columns: str, source_rank: int = 0
) -> DataFrame:
    """Explode the array of structs ``array_expr`` into one row per element.

    Each row has the element's fields, its record's ``parent_columns`` and the ``LINEAGE_COLUMNS``.
    """
    exploded = feed.selectExpr(
        *parent_columns, EDITED_AT, "record_id", f"{array_expr} AS _values"
    ).selectExpr("* EXCEPT (_values)", "posexplode(_values) AS (position, _element)")
    return exploded.selectExpr(
        "_element.*", "* EXCEPT (_element)", f"{source_rank} AS source_rank"
    )


def flatten_struct(
    feed: DataFrame, struct_column: str, source_rank: int = 0
) -> DataFrame:
    """Select the fields of ``struct_column`` and the ``LINEAGE_COLUMNS`` for each record."""
    return feed.selectExpr(
        f"{struct_column}.*",
        EDITED_AT,
        "record_id",
        "0 AS position",
        f"{source_rank} AS source_rank",
    )
