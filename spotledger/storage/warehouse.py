"""A directory of versioned Parquet tables with atomic commits.

Spark writes every change to a new directory under ``<table>/data``. The change becomes visible once
a commit file, ``<table>/commits/<version>.json``, is created, listing the directories that now make
up the table. The same file stores progress markers (``marks``), such as a stream's last batch, so
that data and progress are committed together. Nothing is overwritten, and readers never see the
output of a job that stops before its commit.

A sync changes only a small fraction of a large table, so it writes just the changed rows as a
*patch*. Patches are merged on read, superseding older rows with the same key.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from spotledger.operators.shape import conform_to_schema, union_all
from spotledger.operators.sizing import input_bytes
from spotledger.storage.paths import SharedPath
from spotledger.storage.scratch import read_parquet, write_parquet

# Compaction runs at MAX_PATCHES patches. They are merged into a single patch, or into the base
# data if they have reached MAX_PATCH_SHARE of its size.
MAX_PATCHES = 16
MAX_PATCH_SHARE = 0.2

_PATCH_FIELDS = [
    StructField("_version", LongType()),
    StructField("_removed", BooleanType()),
]


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema. The first column is the merge key."""

    name: str
    schema: StructType

    @property
    def key(self) -> str:
        """The name of the key column."""
        return self.schema.names[0]

    @property
    def columns(self) -> list[str]:
        """The names of all columns."""
        return list(self.schema.names)


@dataclass(frozen=True)
class Snapshot:
    """An immutable snapshot of a table.

    ``replaced``, ``appended`` and ``patched`` write data and return a new snapshot, which is not
    visible to other readers until ``commit``. ``counts`` holds the metrics of the write behind it.
    """

    table: Table
    folder: SharedPath
    version: int = 0
    adopted_files: str | None = None
    parts: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    marks: Mapping[str, Any] = field(default_factory=dict)
    counts: Mapping[str, int] = field(default_factory=dict)

    @property
    def has_files(self) -> bool:
        """False if nothing was ever put into the table."""
        return bool(self.adopted_files or self.parts or self.patches)

    def rows(self) -> DataFrame:
        """Read the table as of this snapshot, unaffected by later commits."""
        if not self.patches:
            return self._base_rows()
        key = self.table.key
        unpatched_df = self._base_rows().join(
            self._patch_rows().select(key), key, "left_anti"
        )
        patched_df = self._newest_patch_rows().filter("_removed IS NULL")
        return unpatched_df.union(patched_df.selectExpr(*self.table.columns))

    def written_since(self, baseline: Snapshot) -> DataFrame:
        """Return rows appended or patched since ``baseline``. Deleted rows contain only the key."""
        old_parts = {*baseline.parts, *baseline.patches}
        if (
            not old_parts <= {*self.parts, *self.patches}
            or self.adopted_files != baseline.adopted_files
        ):
            raise ValueError(
                f"{self.table.name} was rewritten after version {baseline.version}"
            )
        new_parts = [
            part for part in (*self.parts, *self.patches) if part not in old_parts
        ]
        return Snapshot(self.table, self.folder, parts=new_parts).rows()

    def adopted(self, path: SharedPath) -> Snapshot:
        """Return a snapshot backed by existing Parquet files, read in place without copying."""
        return replace(self, adopted_files=path.absolute(), parts=[], patches=[])

    def replaced(self, rows: DataFrame) -> Snapshot:
        """Return a snapshot with the table's contents replaced by ``rows``."""
        part = self._write(conform_to_schema(rows, self.table.schema))
        return replace(self, adopted_files=None, parts=[part], patches=[])

    def appended(self, rows: DataFrame) -> Snapshot:
        """Return a snapshot with ``rows`` appended. Their keys must not already exist."""
        if self.patches or len(self.parts) >= MAX_PATCHES:
            return self.patched(rows)
        return replace(
            self,
            parts=[
                *self.parts,
                self._write(conform_to_schema(rows, self.table.schema)),
            ],
        )

    def patched(
        self, rows: DataFrame | None = None, cleared: DataFrame | None = None
    ) -> Snapshot:
        """Return a snapshot in which ``rows`` replace all existing rows with the same keys.

        Existing rows for the keys in ``cleared`` are deleted even if they have no replacement.
        """
        changes = [] if rows is None else [rows]
        if cleared is not None:
            changes.append(cleared.selectExpr(self.table.key, "true AS _removed"))
        snapshot = self._folded() if len(self.patches) >= MAX_PATCHES else self
        versioned_df = union_all(changes).selectExpr(
            "*", f"{len(snapshot.patches)} AS _version"
        )
        patch = self._write(conform_to_schema(versioned_df, self._patch_schema))
        return replace(snapshot, patches=[*snapshot.patches, patch])

    def compacted(self) -> Snapshot:
        """Return a snapshot with the same rows rewritten into a single Parquet directory."""
        return self.replaced(self.rows())

    def counted(self, counts: Mapping[str, int]) -> Snapshot:
        """Return a copy of this snapshot with the given write metrics."""
        return replace(self, counts=counts)

    def marked(self, name: str, value: Any) -> Snapshot:
        """Return a copy with a progress marker that is committed atomically with the data."""
        return replace(self, marks={**self.marks, name: value})

    def commit(self) -> Snapshot:
        """Commit this snapshot. Raises ``FileExistsError`` if a newer version already exists."""
        persisted_fields = ("adopted_files", "parts", "patches", "marks")
        content = json.dumps(
            {name: getattr(self, name) for name in persisted_fields}, indent=2
        )
        _commit_file(self.folder, self.version + 1).create_text(content)
        return replace(self, version=self.version + 1)

    @property
    def _patch_schema(self) -> StructType:
        return StructType([*self.table.schema, *_PATCH_FIELDS])

    def _base_rows(self) -> DataFrame:
        spark = self.folder.spark
        schema = self.table.schema
        paths = [self.adopted_files] if self.adopted_files else []
        paths += [self.folder / part for part in self.parts]
        return (
            read_parquet(spark, schema, *paths)
            if paths
            else conform_to_schema(spark.range(0), schema)
        )

    def _patch_rows(self) -> DataFrame:
        paths = [self.folder / patch for patch in self.patches]
        return read_parquet(self.folder.spark, self._patch_schema, *paths)

    def _newest_patch_rows(self) -> DataFrame:
        if len(self.patches) == 1:
            return self._patch_rows()
        max_version_expr = (
            f"max(_version) OVER (PARTITION BY {self.table.key}) AS _newest"
        )
        return (
            self._patch_rows()
            .selectExpr("*", max_version_expr)
            .filter("_version = _newest")
        )

    def _folded(self) -> Snapshot:
        if input_bytes(self._patch_rows()) >= MAX_PATCH_SHARE * input_bytes(
            self._base_rows()
        ):
            return self.compacted()
        return replace(self, patches=[]).patched(
            self._newest_patch_rows().drop("_version")
        )

    def _write(self, rows: DataFrame) -> str:
        part = f"data/{self.version + 1:08d}-{uuid.uuid4().hex}"
        write_parquet(rows, self.folder / part)
        return part


class Warehouse:
    """A collection of tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = SharedPath(spark, root)

    def open(self, table: Table, version: int | None = None) -> Snapshot:
        """Load a table's snapshot at ``version``, defaulting to the latest. Version 0 is empty."""
        table_dir = self.root / table.name
        latest_version = _find_latest_version(table_dir)
        version = latest_version if version is None else version
        if not 0 <= version <= latest_version:
            raise ValueError(
                f"{table.name} has no version {version}; its last is {latest_version}"
            )
        metadata = (
            json.loads(_commit_file(table_dir, version).read_text()) if version else {}
        )
        return Snapshot(table, table_dir, version, **metadata)

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.open(table).rows()


def _commit_file(table_dir: SharedPath, version: int) -> SharedPath:
    return table_dir / f"commits/{version:08d}.json"


def _find_latest_version(table_dir: SharedPath) -> int:
    """Find the latest version by binary search. Versions are contiguous, so no listing is needed."""
    upper = 1
    while _commit_file(table_dir, upper).exists():
        upper *= 2
    lower = upper // 2
    candidates = range(lower + 1, upper)
    return lower + bisect_left(
        candidates, True, key=lambda v: not _commit_file(table_dir, v).exists()
    )
