"""Referential integrity checks. Parquet does not enforce foreign keys, so orphans are counted here."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spotledger.datatypes import STRING, fields, struct
from spotledger.functions.expressions import exprs, literal
from spotledger.operators.shape import create_local_df, union_all
from spotledger.sources.inputs import DataDir, Inputs


def count_orphans(
    children: Mapping[str, DataFrame], parents: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Count null and orphaned values for each foreign key.

    ``parents`` maps a (child table, column) pair to a single-column DataFrame of valid keys. Each
    child table is scanned once for all its foreign keys. Values are matched to parent keys with an
    aggregation instead of a join, so skewed keys add no extra cost.
    """

    def select_child_keys(table: str) -> DataFrame:
        pairs = [
            f"{literal(column)}, {column}"
            for child, column in parents
            if child == table
        ]
        return children[table].selectExpr(
            f"{literal(table)} AS child_table",
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (child_column, value)",
            "true AS is_use",
        )

    def select_parent_keys(table: str, column: str) -> DataFrame:
        fk_exprs = (
            f"{literal(table)} AS child_table",
            f"{literal(column)} AS child_column",
        )
        return (
            parents[table, column]
            .toDF("value")
            .selectExpr(*fk_exprs, "value", "false AS is_use")
        )

    child_keys_df = union_all(map(select_child_keys, children))
    fk_schema = struct(fields(STRING, "child_table child_column"))
    declared_fks_df = create_local_df(child_keys_df.sparkSession, parents, fk_schema)
    key_counts_df = (
        union_all(
            [
                child_keys_df,
                declared_fks_df,
                *(select_parent_keys(*fk) for fk in parents),
            ]
        )
        .groupBy("child_table", "child_column", "value")
        .agg(
            *exprs(
                "count_if(is_use) AS uses",
                "value IS NOT NULL AND every(is_use) AS is_orphan",
            )
        )
    )
    return key_counts_df.groupBy("child_table", "child_column").agg(
        *exprs(
            "sum(uses) AS child_rows",
            "sum(IF(value IS NULL, uses, 0)) AS null_refs",
            "sum(IF(is_orphan, uses, 0)) AS orphan_rows",
            "count_if(is_orphan) AS orphan_keys",
        )
    )


def orphan_references(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the orphaned rows for each foreign key of the stored tables."""
    inputs = Inputs.of(spark, data_dir)
    deals_df = inputs.read("stored_deals").select("main_id")
    organizations_df = inputs.read("stored_organizations").select("organization_id")

    def get_lookup_ids(kind: str) -> DataFrame:
        return inputs.lookup(kind).select(f"{kind}_id")

    parents = {
        ("stored_deals", "organization_id"): organizations_df,
        ("stored_deals", "agencies_id"): organizations_df,
        ("stored_dues", "main_id"): deals_df,
        ("stored_dues", "channel_id"): get_lookup_ids("channel"),
        ("stored_dues", "displaylocation_id"): get_lookup_ids("displaylocation"),
        ("stored_dues", "user_id"): get_lookup_ids("user"),
        ("stored_items", "main_id"): deals_df,
        ("stored_items", "product_id"): get_lookup_ids("product"),
        ("stored_items", "channel_id"): get_lookup_ids("channel"),
    }
    return count_orphans({table: inputs.read(table) for table, _ in parents}, parents)
