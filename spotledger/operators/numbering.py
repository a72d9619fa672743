"""Assign consecutive row numbers without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from spotledger.functions.expressions import exprs
from spotledger.storage.scratch import staged


def with_row_number(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 0
) -> DataFrame:
    """Add a row number column ``name``, counting from ``start`` in ``order_by`` order.

    The ``order_by`` columns must uniquely identify a row. Rows are range-partitioned, then sorted
    and numbered within each partition. Only one summary row per partition goes through the window
    and broadcast that supply the offsets.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = staged(
        partitioned.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    sizes = indexed.groupBy("_range").agg(
        *exprs("count(*) AS size", "min(_place) AS lowest")
    )
    preceding_count = "sum(size) OVER (ORDER BY _range) - size"
    offsets = sizes.selectExpr("_range", f"{preceding_count} - lowest AS _shift")
    return indexed.join(broadcast(offsets), "_range").selectExpr(
        "* EXCEPT (_range, _place, _shift)", f"{start} + _place + _shift AS {name}"
    )
