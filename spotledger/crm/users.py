"""Sync users (mostly sellers) and their teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spotledger.crm.records import SOURCE_PRIORITY_ORDER, explode_structs
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.guarded_join import Lookup, validate_lookups
from spotledger.operators.shape import coerce_to_schema, with_pushdown_barrier
from spotledger.plans.opening import create_trial_run
from spotledger.plans.report import RunReport
from spotledger.plans.run import Run, step
from spotledger.sources.inputs import DataDir, deduplicate_lookup
from spotledger.storage.warehouse import Snapshot
from spotledger.storage.writes import append_new, upsert
from spotledger.tables import TEAMS, USERS


def extract_sheet_users(sheet: DataFrame) -> DataFrame:
    """Return the first row for each parseable user id in the manually maintained sheet."""
    typed = with_pushdown_barrier(
        coerce_to_schema(sheet, USERS.schema, keep=["row_id"])
    ).filter("user_id IS NOT NULL")
    return deduplicate_by_rank(
        typed, ["user_id"], [prefer_smallest("row_id")], USERS.columns
    )


def extract_deal_users(
    feed: DataFrame, executives: DataFrame, report: RunReport
) -> DataFrame:
    """Extract users referenced by deals and inner-join ``executives`` on login to add their team.

    If the lookup has duplicate logins, it is treated as invalid and all users are kept with no team.
    """
    roles = explode_structs(feed, "array(registeredbyuser, responsibleuser)")
    candidates = roles.selectExpr("* EXCEPT (source_rank)", "position AS source_rank")
    users = deduplicate_by_rank(
        candidates.filter("id IS NOT NULL"),
        ["id"],
        SOURCE_PRIORITY_ORDER,
        ["name", "lastname", "login", "cpf"],
    ).withColumnRenamed("id", "user_id")
    [team_lookup] = validate_lookups(
        Lookup("executives", executives, "login", ["equipe_id"]), warn=report.warning
    )
    return coerce_to_schema(
        team_lookup.join(users, "inner", spread_by="user_id"), USERS.schema
    )


@step(TEAMS)
def sync_teams(run: Run, stored: Snapshot) -> Snapshot:
    """Upsert teams from the team sheet."""
    teams = with_pushdown_barrier(
        coerce_to_schema(run.inputs.teams(), TEAMS.schema, keep=["entry_id"])
    )
    return upsert(stored, deduplicate_lookup(teams, "equipe_id", "name"))


@step(USERS)
def insert_sheet_users(run: Run, stored: Snapshot) -> Snapshot:
    """Insert new users from the manually maintained sheet without updating existing users."""
    return append_new(stored, extract_sheet_users(run.inputs.read("user_sheet")))


@step(USERS)
def sync_users(run: Run, stored: Snapshot) -> Snapshot:
    """Insert new users from the sheet, then upsert users referenced by incoming deals."""
    feed = run.inputs.read("deal_feed")
    executives = run.inputs.lookup("executive")
    with_sheet_users, deal_users = run.together(
        lambda: insert_sheet_users.change(run, stored),
        lambda: extract_deal_users(feed, executives, run.report),
    )
    merged = upsert(with_sheet_users, deal_users)
    return merged.counted(
        {**merged.counts, "inserted_from_sheet": with_sheet_users.counts["inserted"]}
    )


def sheet_user_insert(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the rows inserted into the users table from the manually maintained sheet."""
    run = create_trial_run(spark, data_dir, USERS)
    previous_snapshot = run.warehouse.open(USERS)
    return run.apply(insert_sheet_users).written_since(previous_snapshot)


def user_sync(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the users table after merging in the user sheet and users referenced by deals."""
    run = create_trial_run(spark, data_dir, USERS)
    run.apply_in_order([sync_teams, sync_users])
    return run.warehouse.read(USERS)
