"""Normalize the free-text labels of the sales sheet using an ordered rules table."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.expressions import literal
from spotledger.functions.text import strip_whitespace
from spotledger.operators.shape import with_pushdown_barrier
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.sources.schemas import RELABEL_RULES
from spotledger.storage.scratch import staged

# Rules are embedded in the query plan in chunks of this size. Each extra chunk adds one pass.
RULES_PER_PASS = 5_000


@dataclass(frozen=True)
class RelabelRules:
    """An ordered set of relabeling rules.

    Each rule is applied once, to the output of the previous rules. A rule fires if that value
    contains its ``pattern`` and the row's original platform and region contain its optional patterns
    for them. The whole value is then set to ``replacement``, falling back to the row's ``fonte_dados``.
    """

    rules: DataFrame
    first_chunk: list[dict]

    @classmethod
    def load(cls, rules_df: DataFrame) -> RelabelRules:
        """Load a rules table of any size, collecting only the first chunk up front."""
        return cls(rules_df, _collect_first_chunk(rules_df))

    def apply(self, sheet_df: DataFrame, target_col: str) -> DataFrame:
        """Relabel ``target_col`` and add ``last_rule`` and the ``rules_fired`` count.

        Each chunk of rules is applied in a single ``aggregate`` expression. The intermediate result
        is kept in a separate column because later chunks still need the original values.
        """
        initial_expr = f"struct({target_col} AS text, bigint(NULL) AS last_rule, 0L AS rules_fired)"
        chunk = self.first_chunk
        df = _folded(
            sheet_df.selectExpr("*", f"{initial_expr} AS _cell"), chunk, target_col
        )
        while len(chunk) == RULES_PER_PASS:
            chunk = _collect_first_chunk(
                self.rules.filter(f"rule_id > {chunk[-1]['rule_id']}")
            )
            df = _folded(staged(df), chunk, target_col)
        return with_pushdown_barrier(df, "_cell").selectExpr(
            f"* EXCEPT ({target_col}, _cell)",
            f"_cell.text AS {target_col}",
            "_cell.last_rule",
            "_cell.rules_fired",
        )

    def relabeled(self, sheet_df: DataFrame, target_col: str) -> DataFrame:
        """Return the sheet with ``target_col`` relabeled, without the rule audit columns."""
        return self.apply(sheet_df, target_col).drop("last_rule", "rules_fired")


def sales_executive_relabel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each sheet row's seller after replacing placeholders, and the last rule that fired."""
    inputs = Inputs.of(spark, data_dir)
    rules = RelabelRules.load(inputs.read("relabel_rules"))
    return rules.apply(inputs.read("sales_sheet"), "executivo").selectExpr(
        "row_id",
        f"{strip_whitespace('executivo')} AS executivo",
        "last_rule AS rule_id",
    )


def sales_platform_relabel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Map each sheet row's platform label to a channel name and count the rules that fired."""
    inputs = Inputs.of(spark, data_dir)
    rules = RelabelRules.load(inputs.read("relabel_rules"))
    return rules.apply(inputs.read("sales_sheet"), "plataforma").selectExpr(
        "row_id", f"{strip_whitespace('plataforma')} AS channel_name", "rules_fired"
    )


def _collect_first_chunk(rules_df: DataFrame) -> list[dict]:
    return [row.asDict() for row in rules_df.orderBy("rule_id").take(RULES_PER_PASS)]


def _folded(df: DataFrame, rules: list[dict], target_col: str) -> DataFrame:
    rules_json = json.dumps([rule for rule in rules if rule["target"] == target_col])
    relabel_expr = f"""
        aggregate(
            from_json({literal(rules_json)}, 'array<{RELABEL_RULES.simpleString()}>'),
            _cell,
            (cell, rule) -> IF(
                contains(cell.text, rule.pattern)
                AND (rule.plataforma_pattern IS NULL
                     OR contains(plataforma, rule.plataforma_pattern))
                AND (rule.regiao_pattern IS NULL OR contains(regiao, rule.regiao_pattern)),
                struct(
                    coalesce(rule.replacement, fonte_dados) AS text,
                    rule.rule_id AS last_rule,
                    cell.rules_fired + 1 AS rules_fired),
                cell)
        ) AS _cell"""
    return df.selectExpr("* EXCEPT (_cell)", relabel_expr)
