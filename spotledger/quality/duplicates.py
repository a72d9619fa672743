"""Detect duplicate organizations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.expressions import exprs
from spotledger.functions.text import strip_whitespace
from spotledger.operators.components import connected_components
from spotledger.operators.skew import salted_join
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import stage_if_large

# Values shared by more organizations than this are placeholders, such as a switchboard number.
MAX_HOLDERS = 20


def link_shared_identifiers(
    feed: DataFrame, max_holders: int = MAX_HOLDERS
) -> DataFrame:
    """Build edges from each organization to the lowest ID sharing each of its tax IDs or contacts.

    These ``(id, first_holder)`` edges yield the same connected components as linking every pair.
    """
    unpivot_expr = "stack(4, 'cnpj', array(cnpj), 'cpf', array(cpf), 'email', emails, 'phone', phonenumbers)"
    identifiers = stage_if_large(
        feed.filter("id IS NOT NULL")
        .selectExpr("id", f"{unpivot_expr} AS (kind, entries)")
        .selectExpr("id", "kind", "explode(entries) AS entry")
        .selectExpr("id", "kind", f"lower({strip_whitespace('entry')}) AS value")
        .filter("value != ''")
        .distinct()
    )
    shared_identifiers = (
        identifiers.groupBy("value", "kind")
        .agg(*exprs("min(id) AS first_holder", "count(*) AS holders"))
        .filter(f"holders BETWEEN 2 AND {max_holders}")
    )
    edges = salted_join(
        identifiers, shared_identifiers, ["value", "kind"], "inner", spread_by="id"
    )
    return edges.select("id", "first_holder")


def find_duplicate_groups(feed: DataFrame, max_holders: int = MAX_HOLDERS) -> DataFrame:
    """Return each organization with the lowest ID and the size of its duplicate group."""
    members = connected_components(
        link_shared_identifiers(feed, max_holders), "id", "first_holder"
    )
    group_sizes = members.groupBy("root").agg(*exprs("count(*) + 1 AS size"))
    groups = salted_join(
        members, group_sizes, ["root"], "inner", spread_by="node"
    ).unionByName(group_sizes.selectExpr("root AS node", "*"))
    organizations = feed.filter("id IS NOT NULL").selectExpr("id AS node").distinct()
    return organizations.join(groups, "node", "left").selectExpr(
        "node AS organization_id",
        "coalesce(root, node) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def organization_duplicate_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group organizations linked directly or transitively by a tax ID, email or phone number."""
    return find_duplicate_groups(Inputs.of(spark, data_dir).read("organization_feed"))
