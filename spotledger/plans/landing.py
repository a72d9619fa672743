"""Land data fetched from the CRM and the spreadsheets in the input directory.

Each row gets its poll timestamp and the next sequence number for its source. Each delivery is
published atomically as a subdirectory of the source, and landing the same delivery is idempotent.
Deliveries for the same source must not be landed concurrently.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from spotledger import policy
from spotledger.crm.ingest import decode_lines
from spotledger.datatypes import struct
from spotledger.functions.expressions import literal
from spotledger.operators.numbering import with_row_number
from spotledger.operators.shape import conform_to_schema
from spotledger.plans.run import Run
from spotledger.sources.any_case import parse_case_insensitive
from spotledger.sources.inputs import DELIVERIES, SOURCES, read_deliveries
from spotledger.sources.ndjson import read_lines
from spotledger.sources.sheets import read_sheet
from spotledger.storage.paths import SharedPath
from spotledger.storage.scratch import write_parquet
from spotledger.storage.writes import observe_metrics

_LINE_ORDER = ("file", "position")


def land_poll(run: Run, feed: str, responses: str, fetched_at: datetime) -> None:
    """Parse raw NDJSON responses from the CRM and append them to one of the three feeds."""

    def read_records() -> DataFrame:
        return decode_responses(run, feed, read_lines(run.spark, responses))

    _land_files(run, feed, responses, fetched_at, read_records, _LINE_ORDER)


def land_lines(run: Run, endpoint: str, responses: str, fetched_at: datetime) -> None:
    """Append unparsed responses from the step log or activity endpoint to ``api_lines``."""

    def read_raw_lines() -> DataFrame:
        return read_lines(run.spark, responses).selectExpr(
            "*", f"{literal(endpoint)} AS endpoint"
        )

    _land_files(
        run,
        "api_lines",
        f"{responses}#{endpoint}",
        fetched_at,
        read_raw_lines,
        _LINE_ORDER,
    )


def land_pull(run: Run, sheet: str, export: str, pulled_at: datetime) -> None:
    """Append a full sales sheet snapshot, exported as delimited text with its original headers."""

    def read_export() -> DataFrame:
        column_mapping = {**policy.SHEET_HEADINGS, "row_id": "sheet_row"}
        return read_sheet(run.spark, export, order="row_id").withColumnsRenamed(
            column_mapping
        )

    _land_files(run, sheet, export, pulled_at, read_export, ["sheet_row"])


def decode_responses(run: Run, feed: str, lines: DataFrame) -> DataFrame:
    """Parse raw CRM response lines into feed records, without sequence numbers or timestamps."""
    payload_schema = struct(SOURCES[feed].fields[2:])
    return decode_lines(
        run,
        feed,
        lines,
        parse_case_insensitive(payload_schema, policy.RESPONSE_KEY_ALIASES),
    )


def append_delivery(
    run: Run,
    source: str,
    delivery_name: str,
    df: DataFrame,
    order_by: Sequence[str],
    keep: Sequence[str] = (),
) -> None:
    """Assign the source's next sequence numbers to the rows and publish them as a named delivery."""
    schema = SOURCES[source]
    target = run.inputs.path(source)
    seq_col = schema.names[0]
    # Readers ignore directories whose name starts with an underscore.
    with target.transient_child("_draft") as staging_dir:
        max_seq = (
            read_deliveries(target, schema).selectExpr(f"max({seq_col})").first()[0]
            or 0
        )
        numbered = conform_to_schema(
            with_row_number(df, order_by, seq_col, max_seq + 1), schema, keep
        )
        numbered, observation = observe_metrics(numbered, rows="count(*)")
        write_parquet(numbered, staging_dir / "rows")
        if observation.get["rows"]:
            (target / DELIVERIES).make_folder()
            (staging_dir / "rows").move_to(target / DELIVERIES / delivery_name)
    run.report.operation(
        f"land_{source}", f"landed after {seq_col} {max_seq}", observation.get
    )


def _land_files(
    run: Run,
    source: str,
    path: str,
    polled_at: datetime,
    reader: Callable[[], DataFrame],
    order_by: Sequence[str],
) -> None:
    """Land files as one delivery, using their path and poll timestamp as the idempotency key."""
    idempotency_key = f"{SharedPath(run.spark, path).absolute()} {literal(polled_at)}"
    delivery_name = f"files-{hashlib.sha256(idempotency_key.encode()).hexdigest()[:32]}"
    if run.inputs.path(source).holds(f"{DELIVERIES}/{delivery_name}"):
        run.report.operation(
            f"land_{source}", f"skipped: the delivery of {polled_at} is there"
        )
        return
    time_col = SOURCES[source].names[1]
    df = reader().drop(time_col).selectExpr("*", f"{literal(polled_at)} AS {time_col}")
    append_delivery(run, source, delivery_name, df, order_by)
