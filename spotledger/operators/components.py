"""Connected components for graphs of any size and diameter.

Implements the alternating large-star and small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with
the length of the longest path, and the edge count never exceeds that of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spotledger.functions.expressions import exprs
from spotledger.operators.skew import salted_join
from spotledger.storage.scratch import iterate_until, stage_if_large


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots have no row."""
    canonical_edges = (
        edges.filter(f"{src_col} != {dst_col}")
        .selectExpr(
            f"greatest({src_col}, {dst_col}) AS node",
            f"least({src_col}, {dst_col}) AS peer",
        )
        .distinct()
    )
    return iterate_until(
        canonical_edges, _contract_edges, _has_converged
    ).withColumnRenamed("peer", "root")


def _contract_edges(edges: DataFrame) -> DataFrame:
    return _small_star(stage_if_large(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.selectExpr("peer AS node", "node AS peer")
    return salted_join(
        reversed_edges, _get_min_neighbours(edges), ["node"], "left", spread_by="peer"
    ).selectExpr("peer AS node", "coalesce(lowest, node) AS peer")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return (
        salted_join(
            edges, _get_min_neighbours(edges), ["node"], "inner", spread_by="peer"
        )
        .selectExpr("IF(peer = lowest, node, peer) AS node", "lowest AS peer")
        .distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(peer) AS lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: each node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, peer, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        *exprs("any(points) AS points", "count(*) AS degree")
    )
    return degrees.filter("points AND degree > 1").isEmpty()
