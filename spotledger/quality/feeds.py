"""Audit the decoded feeds for key quality, timestamp parsing and polling coverage."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spotledger import policy
from spotledger.crm.records import get_timestamped_records
from spotledger.datatypes import STRING, fields, struct
from spotledger.functions.expressions import exprs, literal
from spotledger.functions.times import is_unparseable, utc_time
from spotledger.operators.shape import with_pushdown_barrier, create_local_df, union_all
from spotledger.sources.inputs import DataDir, Inputs

FEEDS = ("deal_feed", "proposal_feed", "organization_feed")

DAILY_RUN_TIME = time(8, 0)


def check_key_quality(entity_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of null and duplicate ``id`` counts per entity, including empty entities."""
    labeled = [
        df.selectExpr(f"{literal(name)} AS entity", "id")
        for name, df in entity_dfs.items()
    ]
    key_counts = union_all(labeled).groupBy("entity", "id").count()
    entities = create_local_df(
        key_counts.sparkSession, zip(entity_dfs), struct(fields(STRING, "entity"))
    )
    return (
        union_all([key_counts, entities.selectExpr("*", "0L AS count")])
        .groupBy("entity")
        .agg(
            *exprs(
                "sum(count) AS row_count",
                "sum(IF(id IS NULL, count, 0)) AS null_keys",
                "count(id) AS distinct_keys",
                "count_if(id IS NOT NULL AND count > 1) AS repeated_keys",
                "max(IF(id IS NULL, 0, count)) AS max_repeats",
                "max(count) <= 1 AS is_unique",
            )
        )
    )


def feed_quality_report(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report null and duplicate keys for each incoming entity before it is merged."""
    deals, proposals, organizations = map(Inputs.of(spark, data_dir).read, FEEDS)
    items = [
        proposals.selectExpr(f"explode({column}.id) AS id")
        for column in ("items", "itemsdigital")
    ]
    return check_key_quality(
        {
            "deals": deals,
            "proposals": proposals,
            "organizations": organizations,
            "dues": deals.selectExpr("explode(dues.id) AS id"),
            "proposal_items": union_all(items),
        }
    )


def parse_feed_timestamps(feed: DataFrame) -> DataFrame:
    """Parse creation and update times as UTC timestamps and dates, counting failures per record."""
    parsed = feed.selectExpr(
        "*",
        f"{utc_time('registerdate')} AS registered",
        f"{utc_time('lastupdatedate')} AS edited",
    )
    return parsed.selectExpr(
        "record_id",
        "registered AS registerdate",
        "edited AS lastupdatedate",
        "CAST(registered AS DATE) AS criacao_data",
        "CAST(edited AS DATE) AS atualizacao_data",
        f"CAST({is_unparseable('registerdate', 'registered')} AS BIGINT)"
        f" + CAST({is_unparseable('lastupdatedate', 'edited')} AS BIGINT) AS unreadable",
    )


def feed_time_parse(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse mixed-format deal times as UTC timestamps and dates; count failures without raising."""
    return parse_feed_timestamps(Inputs.of(spark, data_dir).read("deal_feed"))


def filter_to_poll_window(
    feeds: Mapping[str, DataFrame],
    end: datetime | None = None,
    minutes: int = policy.POLL_MINUTES,
) -> DataFrame:
    """Return records updated in the ``minutes`` before ``end`` (default: the latest poll time).

    UTC offsets are under one day, so a padded range filter on the raw strings is safely pushed
    down to the scans.
    """
    poll_times = union_all(df.select("fetched_at") for df in feeds.values())
    window_end = literal(
        end or poll_times.selectExpr("max(fetched_at)").first()[0] or datetime.min
    )
    window_start = f"{window_end} - INTERVAL '{minutes}' MINUTE"
    last_day = f"least(date({window_end}) + 1, {literal(date.max)})"
    # Timestamps have a 'T' after the date, so date || 'U' is an exclusive upper bound for that day.
    pushdown_filter = f"lastupdatedate >= string(date({window_start}) - 1) AND lastupdatedate < {last_day} || 'U'"
    records = union_all(
        df.filter(pushdown_filter).selectExpr(
            f"{literal(name)} AS feed",
            "record_id",
            "id AS entity_id",
            f"{utc_time('lastupdatedate')} AS lastupdatedate",
        )
        for name, df in feeds.items()
    )
    in_window = f"lastupdatedate >= {window_start} AND lastupdatedate < {window_end}"
    return with_pushdown_barrier(records, "lastupdatedate").filter(in_window)


def incremental_window(
    spark: SparkSession, data_dir: DataDir, end: datetime | None = None
) -> DataFrame:
    """Return the deal, proposal and organization records in one 45-minute poll window."""
    inputs = Inputs.of(spark, data_dir)
    return filter_to_poll_window({name: inputs.read(name) for name in FEEDS}, end)


def compute_poll_coverage(
    feed: DataFrame, run_at: time = DAILY_RUN_TIME, minutes: int = policy.POLL_MINUTES
) -> DataFrame:
    """Count edits per day that a daily poll captures or misses, plus late and redelivered edits."""
    edits = (
        get_timestamped_records(feed, "fetched_at")
        .groupBy("id", "edited_at")
        .agg(*exprs("count(*) AS deliveries", "min(fetched_at) AS first_fetched"))
    )
    start_minute = run_at.hour * 60 + run_at.minute - minutes
    in_window = f"pmod(hour(edited_at) * 60 + minute(edited_at) - ({start_minute}), 24 * 60) < {minutes}"
    return edits.groupBy(expr("CAST(edited_at AS DATE) AS edit_date")).agg(
        *exprs(
            "count(*) AS edits",
            f"count_if({in_window}) AS caught",
            f"count_if(NOT {in_window}) AS missed",
            f"count_if(first_fetched > edited_at + INTERVAL '{minutes}' MINUTE) AS late",
            "count_if(deliveries > 1) AS redelivered",
        )
    )


def daily_poll_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count deal edits that a daily 08:00 run would miss, plus late and redelivered edits."""
    return compute_poll_coverage(Inputs.of(spark, data_dir).read("deal_feed"))
