"""Denormalized revenue mart: basket rows enriched with dimension attributes for filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger import tables
from spotledger.analytics.status import label_deals, label_organizations
from spotledger.datatypes import BIGINT, DATE, DOUBLE, BOOLEAN, STRING, fields, struct
from spotledger.functions.text import empty_to_null
from spotledger.functions.times import month_start
from spotledger.operators.skew import salted_join
from spotledger.plans.full_sync import run_trial_sync
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir
from spotledger.storage.scratch import staged
from spotledger.storage.warehouse import Snapshot, Table, Warehouse
from spotledger.storage.writes import overwrite

REVENUE_MART = Table(
    "revenue_mart",
    struct(
        fields(BIGINT, "dues_id channel_id displaylocation_id main_id user_id"),
        fields(DATE, "duedate due_month"),
        fields(DOUBLE, "basket_value"),
        fields(BOOLEAN, "iswon"),
        fields(BIGINT, "organization_id"),
        fields(
            STRING,
            "deal_status client_name organization_status segment_name pipeline_name",
        ),
        fields(STRING, "team_name channel_name location_name"),
    ),
)


def build_revenue_rows(warehouse: Warehouse) -> DataFrame:
    """Build one mart row per basket row. Null keys, unmatched keys and empty names yield nulls.

    Deal-level dimensions are joined to deals first, so the basket is shuffled at most once.
    """

    def read_dimension(
        table: Table, name_column: str, alias: str, *extra_columns: str
    ) -> DataFrame:
        name_expr = f"{empty_to_null(name_column)} AS {alias}"
        return warehouse.read(table).selectExpr(table.key, name_expr, *extra_columns)

    clients = _join_lookups(
        read_dimension(
            tables.ORGANIZATIONS,
            "name",
            "client_name",
            "organization_status",
            "segment_id",
        ),
        read_dimension(tables.SEGMENTS, "description", "segment_name"),
    )
    deals = _join_lookups(
        warehouse.read(tables.DEALS).select(
            "main_id", "iswon", "organization_id", "deal_status", "pipeline_id"
        ),
        read_dimension(tables.PIPELINES, "title", "pipeline_name"),
        clients,
    )
    sellers = _join_lookups(
        warehouse.read(tables.USERS).select("user_id", "equipe_id"),
        read_dimension(tables.TEAMS, "name", "team_name"),
    )
    return _join_lookups(
        warehouse.read(tables.BASKET).selectExpr(
            "*", f"{month_start('duedate')} AS due_month"
        ),
        read_dimension(tables.CHANNELS, "channel_name", "channel_name"),
        read_dimension(tables.LOCATIONS, "name", "location_name"),
        staged(sellers),
        deals,
    )


@step(REVENUE_MART, after=[label_deals, label_organizations])
def replace_revenue_mart(run: Run, stored: Snapshot) -> Snapshot:
    """Overwrite the mart atomically, so dashboards see either the old or the new version."""
    return overwrite(stored, build_revenue_rows(run.warehouse))


def publish_revenue(run: Run) -> DataFrame:
    """Refresh deal and organization status labels, then publish and return the revenue mart."""
    run.apply_in_order([label_organizations, label_deals])
    return run.apply(replace_revenue_mart).rows()


def dashboard_revenue_mart(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Run a full sync and return basket rows with their deal, client, labels, team and placement."""
    return publish_revenue(run_trial_sync(spark, data_dir))


def _join_lookups(df: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Left-join each lookup, using its first column as the join key."""
    joined = df
    for lookup in lookups:
        joined = salted_join(
            joined,
            lookup,
            lookup.columns[:1],
            "left",
            spread_by=df.columns[0],
            skewed_like=df,
        )
    return joined
