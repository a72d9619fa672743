"""Ingest feeds delivered as NDJSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline

from spotledger.functions.numbers import money_array_sum
from spotledger.plans.run import Run
from spotledger.sources.inputs import SOURCES
from spotledger.sources.ndjson import parse_case_sensitive, classify_lines, read_lines
from spotledger.storage.scratch import staged


def decode_lines(
    run: Run, feed_name: str, lines: DataFrame, decoder: Column
) -> DataFrame:
    """Classify each JSON ``line`` and replace it with the fields parsed by ``decoder``.

    Blank lines are skipped. Malformed lines are quarantined along with their other columns.
    """
    metadata_columns = [name for name in lines.columns if name != "line"]
    malformed_line = expr("IF(record IS NULL, line, NULL) AS line")
    decoded = staged(
        classify_lines(lines)
        .filter("line_status != 'blank'")
        .select(*metadata_columns, malformed_line, inline(array(decoder))),
        run.spark,
    )
    malformed = decoded.filter("line IS NOT NULL").select(*lines.columns)
    run.quarantine(f"malformed_{feed_name}_lines", malformed)
    return decoded.filter("line IS NULL").drop("line")


def ingest_feed(run: Run, feed_name: str, input_dir: str) -> DataFrame:
    """Parse a directory of NDJSON files with the feed's schema and quarantine malformed lines."""
    lines = read_lines(run.spark, input_dir).drop("position")
    return decode_lines(
        run, feed_name, lines, expr(parse_case_sensitive(SOURCES[feed_name]))
    ).drop("file")


def summarize_deal_feed(deal_feed: DataFrame) -> DataFrame:
    """Return the array sizes and totals of each deal record, for load reconciliation."""
    amounts = "array_compact(dues.netvalue)"
    return deal_feed.selectExpr(
        "record_id",
        "id AS main_id",
        "description",
        "netvalue",
        "lastupdatedate",
        "organization.id AS organization_id",
        "coalesce(array_size(agencies.id), 0L) AS agency_count",
        "coalesce(array_size(dues.netvalue), 0L) AS dues_count",
        f"IF(array_size({amounts}) > 0, {money_array_sum(amounts)}, NULL) AS dues_netvalue",
    )
