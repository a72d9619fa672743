"""Migrate retired ids in stored rows. The sync steps only remap ids in incoming rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spotledger import policy
from spotledger.functions.expressions import literal, map_value
from spotledger.operators.shape import union_all
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run, Step
from spotledger.sources.inputs import EXPORTS, DataDir
from spotledger.storage.warehouse import Snapshot, Table
from spotledger.storage.writes import update
from spotledger.tables import DUES, ITEMS

# Items keep retired location ids because they record where the advertisement ran.
REPLACEMENTS = {
    DUES: {
        "channel_id": policy.RETIRED_CHANNELS,
        "displaylocation_id": policy.RETIRED_LOCATIONS,
    },
    ITEMS: {"channel_id": policy.RETIRED_CHANNELS, "displaylocation_id": {}},
}


def remap_retired_ids(
    df: DataFrame, replacements: Mapping[str, Mapping[int, int]]
) -> DataFrame:
    """Return only the rows with retired ids, remapped, with the originals in ``old_<column>``."""
    has_retired_id = " OR ".join(
        f"{name} IN ({', '.join(map(literal, id_map))})"
        for name, id_map in replacements.items()
        if id_map
    )
    return df.filter(has_retired_id).selectExpr(
        *(
            f"{map_value(name, replacements.get(name, {}))} AS {name}"
            for name in df.columns
        ),
        *(f"{name} AS old_{name}" for name in replacements),
    )


def _replace_retired_ids(run: Run, stored: Snapshot) -> Snapshot:
    return update(stored, remap_retired_ids(stored.rows(), REPLACEMENTS[stored.table]))


def migrate(run: Run) -> DataFrame:
    """Replace the retired ids in the dues and items tables and return the changes."""

    def migrate_table(table: Table) -> DataFrame:
        before = run.warehouse.read(table)
        run.apply(
            Step(f"replace_retired_ids_in_{table.name}", table, _replace_retired_ids)
        )
        return remap_retired_ids(before, REPLACEMENTS[table]).selectExpr(
            f"{literal(EXPORTS[table])} AS table_name",
            f"{table.key} AS row_key",
            "old_channel_id",
            "channel_id",
            "old_displaylocation_id",
            "displaylocation_id",
        )

    return union_all(run.concurrently(migrate_table, list(REPLACEMENTS)))


def legacy_id_migration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Replace retired channel and location ids in stored dues and items and return the changes."""
    return migrate(create_trial_run(spark, data_dir, DUES, ITEMS))
