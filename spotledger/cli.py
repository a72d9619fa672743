"""Command-line interface for running jobs against a warehouse and queries on an input directory."""

from __future__ import annotations

import argparse
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from spotledger.analytics.status import refresh_statuses
from spotledger.billing.retired_ids import migrate
from spotledger.catalog import QUERIES
from spotledger.crm.lines import ACTIVITIES, STEP_LOGS
from spotledger.dashboards.revenue import REVENUE_MART, publish_revenue
from spotledger.plans import full_sync, landing, late_lines, recovery, responses
from spotledger.plans.opening import initialize_tables, initialize_empty_warehouse
from spotledger.plans.run import Run
from spotledger.quality.changes import report_pending_changes
from spotledger.quality.feeds import FEEDS
from spotledger.quality.raw_lines import audit_lines, validate_activity_times
from spotledger.session import build_session
from spotledger.sources.inputs import Inputs, LiveInputs
from spotledger.storage.warehouse import Table, Warehouse
from spotledger.streaming import basket, deals, monitor, organizations, sales, step_log
from spotledger.streaming.runner import read_source_stream
from spotledger.tables import DEALS, DUES, ITEMS, ORGANIZATIONS

logger = logging.getLogger("spotledger")

# Batch jobs by name, with the tables that must be initialized before each one starts.
JOBS: dict[str, tuple[Callable[[Run], object], Sequence[Table]]] = {
    "sync": (full_sync.sync_everything, ()),
    "basket": (full_sync.refresh_basket, (DEALS, DUES, ITEMS)),
    "late-lines": (late_lines.retry_lines, (DEALS,)),
    "statuses": (refresh_statuses, (DEALS, ORGANIZATIONS)),
    "revenue-mart": (publish_revenue, (DEALS, ORGANIZATIONS)),
    "responses": (responses.land_responses, ()),
    "register": (recovery.sync_register, ()),
    "retired-ids": (migrate, (DUES, ITEMS)),
    "pending-changes": (report_pending_changes, (DEALS, DUES, ITEMS, ORGANIZATIONS)),
    "audit-lines": (audit_lines, ()),
    "validate-times": (validate_activity_times, ()),
}

# Streaming jobs by name, with the source each one consumes.
STREAMS: dict[str, tuple[Callable[[Run, DataFrame], None], str]] = {
    "deals": (deals.follow_deals, "deal_feed"),
    "basket": (basket.follow_basket, "deal_feed"),
    "statuses": (organizations.follow_organization_status, "deal_feed"),
    "change-windows": (monitor.follow_change_windows, "deal_feed"),
    "step-logs": (step_log.follow_step_logs, "api_lines"),
    "sales-changes": (sales.follow_sales_sheet, "sales_sheet"),
}

# Handlers that land each kind of source data in the input directory.
LANDING_HANDLERS = {
    **dict.fromkeys(FEEDS, landing.land_poll),
    **dict.fromkeys((STEP_LOGS, ACTIVITIES), landing.land_lines),
    "sales_sheet": landing.land_pull,
}

_DERIVED_TABLES = (
    REVENUE_MART,
    responses.LANDED_RESPONSES,
    late_lines.PENDING_LINES,
    recovery.REGISTER,
    organizations.STATUSES,
    monitor.CHANGE_WINDOWS,
    sales.SALES_CHANGES,
)
TABLES = {table.name: table for table in (*full_sync.TABLES, *_DERIVED_TABLES)}

_TIME_ARG_OPTIONS = {"type": datetime.fromisoformat, "metavar": "TIME"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status: 1 if a step or a check failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    return args.command(args) or 0


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in sorted(QUERIES.items()):
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _run_query(args: argparse.Namespace) -> None:
    inputs = (
        LiveInputs(args.inputs, _open_warehouse(args))
        if args.warehouse
        else args.inputs
    )
    _write_or_show(QUERIES[args.name](build_session(), inputs), args)


def _export_table(args: argparse.Namespace) -> None:
    _write_or_show(
        _open_warehouse(args).open(TABLES[args.table], args.version).rows(), args
    )


def _compact_table(args: argparse.Namespace) -> None:
    _open_warehouse(args).open(TABLES[args.table]).compacted().commit()


def _init_empty_warehouse(args: argparse.Namespace) -> None:
    initialize_empty_warehouse(_open_warehouse(args))


def _run_batch_job(run: Run, args: argparse.Namespace) -> None:
    job, required_tables = JOBS[args.job]
    initialize_tables(run, required_tables)
    result = job(run)
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=False)


def _run_stream_job(run: Run, args: argparse.Namespace) -> None:
    job, source = STREAMS[args.job]
    job(run, read_source_stream(run.spark, source, run.inputs.path(source)))


def _land(run: Run, args: argparse.Namespace) -> None:
    LANDING_HANDLERS[args.kind](run, args.kind, args.path, args.fetched_at)


def _make_job_command(
    job: Callable[[Run, argparse.Namespace], None],
) -> Callable[[argparse.Namespace], int]:
    """Wrap a job in a command that saves a report and returns a nonzero exit status on failure."""

    def command(args: argparse.Namespace) -> int:
        warehouse = _open_warehouse(args)
        inputs = Inputs(
            warehouse.spark, args.inputs, args.team_sheet, args.since, args.until
        )
        run = Run(inputs, warehouse, args.run_id)
        logger.info("run %s", run.run_id)
        with run.report.catching("run"):
            job(run, args)
        if report_path := run.save_report_if_failed():
            logger.error("see %s; resume with --run-id %s", report_path, run.run_id)
        return int(run.report.failed)

    return command


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output or args.option:
        df.write.format(args.format).options(**dict(args.option)).save(args.output)
    else:
        df.show(args.show, truncate=False)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(5)]
    inputs, warehouse, run, display, output = parent_parsers
    inputs.add_argument("--inputs", required=True, help="the folder with the sources")
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder with the tables"
    )
    run.add_argument(
        "--run-id", default=uuid.uuid4().hex, help="the id of a run to resume"
    )
    run.add_argument("--team-sheet", help="a delimited file of team ids and names")
    run.add_argument(
        "--since", **_TIME_ARG_OPTIONS, help="read only the polls from this time on"
    )
    run.add_argument(
        "--until", **_TIME_ARG_OPTIONS, help="read only the polls before this time"
    )
    display.add_argument(
        "--show", type=int, default=25, metavar="ROWS", help="rows to print"
    )
    output.add_argument(
        "--output", help="write the rows to this new path instead of printing them"
    )
    output.add_argument(
        "--format", default="parquet", help="any format that Spark can write"
    )
    output.add_argument(
        "--option",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a writer's KEY=VALUE",
    )

    parser = argparse.ArgumentParser(prog="spotledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    batch = add_command(
        "run",
        _make_job_command(_run_batch_job),
        "run a batch job",
        inputs,
        warehouse,
        run,
        display,
    )
    batch.add_argument("job", choices=JOBS)

    stream = add_command(
        "stream",
        _make_job_command(_run_stream_job),
        "let a stream catch up",
        inputs,
        warehouse,
        run,
    )
    stream.add_argument("job", choices=STREAMS)

    land = add_command(
        "land",
        _make_job_command(_land),
        "add a delivery to the inputs",
        inputs,
        warehouse,
        run,
    )
    land.add_argument("kind", choices=LANDING_HANDLERS)
    land.add_argument(
        "path", help="a file or folder of JSON lines, or the sheet as CSV"
    )
    land.add_argument(
        "--fetched-at",
        **_TIME_ARG_OPTIONS,
        required=True,
        help="when the poll was made",
    )

    export = add_command(
        "export", _export_table, "print or write a table", warehouse, display, output
    )
    export.add_argument("table", choices=TABLES, metavar="TABLE")
    export.add_argument("--version", type=int, help="an earlier version of the table")

    compact = add_command(
        "compact", _compact_table, "rewrite a table as one Parquet folder", warehouse
    )
    compact.add_argument("table", choices=TABLES, metavar="TABLE")

    query = add_command(
        "query", _run_query, "print or write a query's result", inputs, display, output
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--warehouse", help="read the synced tables from here, not their sources"
    )

    add_command(
        "start-empty",
        _init_empty_warehouse,
        "begin without the export of an old database",
        warehouse,
    )
    add_command("list", _list_queries, "list the queries")
    return parser
