"""Access to the sources in a run's input directory."""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spotledger import tables
from spotledger.datatypes import to_ddl
from spotledger.functions.expressions import literal
from spotledger.operators.dedup import deduplicate_by_rank, prefer_smallest
from spotledger.operators.shape import conform_to_schema
from spotledger.sources import schemas
from spotledger.sources.sheets import read_sheet
from spotledger.storage.paths import SharedPath
from spotledger.storage.warehouse import Snapshot, Warehouse

SOURCES = {
    # Polled CRM data: three decoded feeds, plus raw lines from the other endpoints.
    "deal_feed": schemas.DEAL_FEED,
    "proposal_feed": schemas.PROPOSAL_FEED,
    "organization_feed": schemas.ORGANIZATION_FEED,
    "api_lines": schemas.API_LINES,
    # Full API responses that have not yet been decoded into the feeds.
    "api_responses": schemas.API_RESPONSES,
    # Manually maintained spreadsheets and reference tables.
    "sales_sheet": schemas.SALES_SHEET,
    "user_sheet": schemas.USER_SHEET,
    "relabel_rules": schemas.RELABEL_RULES,
    "lookups": schemas.LOOKUPS,
    # The database export used to bootstrap a new warehouse.
    "stored_deals": tables.DEAL_SCHEMA,
    "stored_dues": tables.DUES.schema,
    "stored_items": tables.ITEMS.schema,
    "stored_organizations": tables.ORGANIZATION_SCHEMA,
}

# Maps warehouse tables to the exports they are bootstrapped from.
EXPORTS = {
    tables.DEALS: "stored_deals",
    tables.DUES: "stored_dues",
    tables.ITEMS: "stored_items",
    tables.ORGANIZATIONS: "stored_organizations",
}

SHEETS = ("sales_sheet", "user_sheet", "relabel_rules", "lookups")

# The subdirectory for a source's landed files. A source that has one cannot be partitioned.
DELIVERIES = "deliveries"

_POLL_TIME_COLUMNS = {"fetched_at", "pulled_at"}


class Inputs:
    """An input directory with a ``<name>.parquet`` file or directory for each of the ``SOURCES``.

    The ``SHEETS`` may instead be ``<name>.csv`` files with a header row.
    ``team_sheet`` is the path of a delimited file that overrides the teams in ``lookups``.

    Every poll or pull appends to the feeds and the sales sheet. ``since`` (inclusive) and ``until``
    (exclusive) filter them by ingestion time, so that a scheduled run reads only its own
    interval.
    """

    # If set, reports read this warehouse's synced tables instead of the raw sources.
    warehouse: Warehouse | None = None

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        team_sheet: str | None = None,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.folder = SharedPath(spark, str(folder))
        self.team_sheet = team_sheet
        self._interval = _build_range_predicates(since, until)
        self._elsewhere: dict[str, SharedPath] = {}
        self._opened: dict[str, DataFrame] = {}

    @staticmethod
    def of(spark: SparkSession, data_dir: DataDir) -> Inputs:
        """Create ``Inputs`` from a path, or return an existing instance unchanged."""
        return data_dir if isinstance(data_dir, Inputs) else Inputs(spark, data_dir)

    def during(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> Inputs:
        """Return a copy that is further restricted to the given time range."""
        clone = copy(self)
        clone._interval, clone._opened = (
            self._interval + _build_range_predicates(since, until),
            {},
        )
        return clone

    def relocated(self, sources: Iterable[str], folder: str) -> Inputs:
        """Return a copy in which ``sources`` are read from and landed in ``folder``."""
        clone = copy(self)
        path_overrides = dict.fromkeys(sources, SharedPath(self.spark, folder))
        clone._elsewhere, clone._opened = self._elsewhere | path_overrides, {}
        return clone

    def path(self, source: str, extension: str = "parquet") -> SharedPath:
        """Return the path of a source."""
        return self._elsewhere.get(source, self.folder) / f"{source}.{extension}"

    def read(self, source: str) -> DataFrame:
        """Read a source with its declared schema.

        Files are listed only once, so all steps of a run see the same files even as new ones arrive.
        """
        if source not in self._opened:
            self._opened.setdefault(source, self._open(source))
        return self._opened[source]

    def lookup(self, kind: str) -> DataFrame:
        """Return the lookup table of the given ``kind`` from ``lookups``. Ids may be duplicated."""
        return self.read("lookups").filter(f"kind = {literal(kind)}")

    def teams(self) -> DataFrame:
        """Return the team sheet with ``equipe_id``, ``name`` and ``entry_id`` (the row order)."""
        if self.team_sheet is None:
            return self.lookup("team")
        return read_sheet(
            self.spark, self.team_sheet, "entry_id", columns=["equipe_id", "name"]
        )

    def opening_state(self, empty_snapshot: Snapshot, source: str) -> Snapshot:
        """Return a new table's initial snapshot, referencing the export's files in place."""
        export_path = self.path(source)
        if not export_path.exists():
            raise FileNotFoundError(
                f"No export of {empty_snapshot.table.name} at {export_path}"
            )
        return empty_snapshot.adopted(export_path)

    def _open(self, source: str) -> DataFrame:
        schema = SOURCES[source]
        csv_path = self.path(source, "csv")
        if source in SHEETS and csv_path.exists():
            df = conform_to_schema(
                read_sheet(self.spark, str(csv_path), order=schema.names[0]), schema
            )
        else:
            df = read_deliveries(self.path(source), schema)
        for time_col, predicate in product(
            _POLL_TIME_COLUMNS.intersection(schema.names), self._interval
        ):
            df = df.filter(f"{time_col} {predicate}")
        return df


class LiveInputs(Inputs):
    """Inputs that read the stored tables from a warehouse's current snapshots.

    Queries report on current data, and trial runs of jobs operate on a copy.
    """

    def __init__(self, folder: str, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self._current = {
            source: warehouse.open(table) for table, source in EXPORTS.items()
        }
        if not any(snapshot.version for snapshot in self._current.values()):
            raise FileNotFoundError(f"No warehouse at {warehouse.root}")

    def opening_state(self, empty_snapshot: Snapshot, source: str) -> Snapshot:
        """Return a new table's initial snapshot, copied from the current warehouse table."""
        return empty_snapshot.replaced(self.read(source))

    def _open(self, source: str) -> DataFrame:
        if source in self._current:
            return conform_to_schema(self._current[source].rows(), SOURCES[source])
        return super()._open(source)


# A query's input: either the path of an input directory or a configured Inputs instance.
DataDir = str | Inputs


def read_deliveries(path: SharedPath, schema: StructType) -> DataFrame:
    """Read a Parquet source with the given schema, including all landed deliveries."""
    reader = path.spark.read.schema(to_ddl(schema))
    return reader.parquet(str(path), recursiveFileLookup=path.holds(DELIVERIES))


def deduplicate_lookup(lookup_df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Keep the first row, by ``entry_id``, for each non-null key of a manually maintained table."""
    return deduplicate_by_rank(
        lookup_df.filter(f"{key} IS NOT NULL"),
        [key],
        [prefer_smallest("entry_id")],
        columns,
    )


def _build_range_predicates(
    since: datetime | None, until: datetime | None
) -> list[str]:
    bounds = ((">=", since), ("<", until))
    return [
        f"{comparison} {literal(bound)}"
        for comparison, bound in bounds
        if bound is not None
    ]
