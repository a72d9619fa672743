"""Transform the sales-target sheet into rows of the sales table.

A pull is a periodic full extract of the sheet. All rows of a pull share the same ``pulled_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spotledger import policy
from spotledger.functions.expressions import exprs, literal, is_in
from spotledger.functions.text import strip_whitespace
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.guarded_join import Lookup, validate_lookups
from spotledger.operators.shape import coerce_to_schema
from spotledger.operators.skew import salted_join
from spotledger.plans.opening import create_trial_run
from spotledger.plans.report import RunReport
from spotledger.plans.run import Run, step
from spotledger.sales.relabel import RelabelRules
from spotledger.sources.inputs import DataDir, Inputs
from spotledger.storage.scratch import stage_if_large
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import overwrite
from spotledger.tables import SALES

# Maps each lookup kind to the label column used as its join key.
LABELS = {
    "user": "user_label",
    "channel": "channel_label",
    "pipeline": "pipeline_label",
}


def is_unfilled(column: str) -> str:
    """Return a SQL predicate that matches null, empty and formula-error cells."""
    return f"coalesce({column}, '') IN ('', {literal(policy.BROKEN_CELL)})"


def screen_sheet(sheet_df: DataFrame, rules: RelabelRules) -> DataFrame:
    """Relabel sellers and add an exclusion ``reason``, which is null for valid sales."""
    return rules.relabeled(sheet_df, "executivo").selectExpr(
        "*",
        f"CASE WHEN {is_in('regiao', policy.EXCLUDED_REGIONS)} THEN 'region'"
        f" WHEN {is_in('executivo', policy.EXCLUDED_EXECUTIVES)} THEN 'executive'"
        f" WHEN {is_in('praca', policy.EXCLUDED_PLACES)} THEN 'place'"
        f" WHEN {is_unfilled('sale_id')} THEN 'no_id' END AS reason",
    )


def deduplicate_sales(sheet_df: DataFrame) -> DataFrame:
    """Keep the first row, by ``row_id``, for each ``sale_id`` in each pull."""
    return deduplicate_by_rank(
        sheet_df, ["sale_id", "pulled_at"], [prefer_smallest("row_id")]
    )


def get_latest_pull(sheet_df: DataFrame) -> DataFrame:
    """Return the rows of the most recent pull."""
    return sheet_df.filter(
        col("pulled_at") == sheet_df.selectExpr("max(pulled_at)").scalar()
    )


def build_sales_rows(
    sheet_df: DataFrame, inputs: Inputs, report: RunReport
) -> DataFrame:
    """Build the sales table rows for each pull, keeping ``pulled_at`` and the ``LABELS`` columns.

    Unfilled amounts default to 0, while unparseable amounts become null.
    """
    rules = RelabelRules.load(inputs.read("relabel_rules"))
    sales_df = deduplicate_sales(
        screen_sheet(sheet_df, rules).filter("reason IS NULL").drop("reason")
    )
    resolved_df = _resolve_labels(
        rules.relabeled(sales_df, "plataforma"), inputs, report
    ).selectExpr(
        "* EXCEPT (meta, realizado)",
        *(
            f"IF({is_unfilled(column)}, '0', {column}) AS {column}"
            for column in ("meta", "realizado")
        ),
    )
    return coerce_to_schema(
        resolved_df, SALES.schema, keep=["pulled_at", *LABELS.values()]
    )


@step(SALES)
def load_sales(run: Run, stored: Snapshot) -> Snapshot:
    """Overwrite the sales table with the latest pull, discarding data from earlier pulls."""
    sheet_df = get_latest_pull(run.inputs.read("sales_sheet"))
    return overwrite(stored, build_sales_rows(sheet_df, run.inputs, run.report))


def sales_sheet_load(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the sales table from the current sheet: relabel, filter, join lookups and cast types."""
    return create_trial_run(spark, data_dir).apply(load_sales).rows()


def get_excluded_rows(sheet_df: DataFrame, rules: RelabelRules) -> DataFrame:
    """Return rows that are not valid sales or that duplicate an earlier sale's id in their pull."""
    keys = ["sale_id", "pulled_at"]
    screened_df = stage_if_large(
        screen_sheet(sheet_df, rules).select("row_id", *keys, "reason")
    )
    duplicate_keys_df = (
        screened_df.filter("reason IS NULL")
        .groupBy(*keys)
        .agg(*exprs("min(row_id) AS first_row", "count(*) AS occurrences"))
        .filter("occurrences > 1")
    )
    return (
        salted_join(screened_df, duplicate_keys_df, keys, "left", spread_by="row_id")
        .filter("reason IS NOT NULL OR row_id > first_row")
        .selectExpr(
            "row_id",
            "pulled_at",
            "sale_id",
            "coalesce(reason, 'repeated_id') AS reason",
        )
    )


def sales_exclusions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report the sheet rows excluded from the sales table, with the reason for each."""
    inputs = Inputs.of(spark, data_dir)
    return get_excluded_rows(
        inputs.read("sales_sheet"), RelabelRules.load(inputs.read("relabel_rules"))
    )


def _resolve_labels(
    sales_df: DataFrame, inputs: Inputs, report: RunReport
) -> DataFrame:
    """Add the seller, channel and pipeline ids. The pipeline lookup depends on the seller."""

    def build_lookup(kind: str, label_expr: str) -> Lookup:
        lookup_df = inputs.lookup(kind).selectExpr(
            f"{label_expr} AS {LABELS[kind]}", f"{kind}_id"
        )
        return Lookup(f"{kind}_names", lookup_df, LABELS[kind], [f"{kind}_id"])

    users, channels, pipelines = validate_lookups(
        build_lookup("user", "upper(concat(name, ' ', lastname))"),
        build_lookup("channel", strip_whitespace("name")),
        build_lookup("pipeline", "name"),
        warn=report.warning,
    )
    is_institutional = (
        f"user_id = {policy.INSTITUTIONAL_SELLER}"
        f" OR praca RLIKE r'{policy.INSTITUTIONAL_PATTERN}'"
    )
    labeled_df = sales_df.selectExpr(
        "*",
        f"{strip_whitespace('executivo')} AS user_label",
        f"{strip_whitespace('plataforma')} AS channel_label",
    )
    with_seller_df = users.join(labeled_df, spread_by="row_id").selectExpr(
        "*",
        f"IF({is_institutional}, {literal(policy.INSTITUTIONAL_PLACE)}, praca) AS pipeline_label",
    )
    return pipelines.join(
        channels.join(with_seller_df, spread_by="row_id"), spread_by="row_id"
    )
