"""Change data capture for the sales sheet, based on diffs between successive full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spotledger.datatypes import STRING, TIMESTAMP_NTZ, fields, struct
from spotledger.functions.text import empty_to_null
from spotledger.operators.mirror import build_change_log
from spotledger.plans.opening import create_trial_run
from spotledger.plans.run import Run
from spotledger.sales.sheet import deduplicate_sales, is_unfilled, get_latest_pull
from spotledger.sources.inputs import DataDir
from spotledger.storage.warehouse import Table
from spotledger.streaming.replay import replay
from spotledger.streaming.runner import MicroBatch, process_available

_AMOUNTS = ("meta", "realizado")

SALES_CHANGES = Table(
    "sales_changes",
    struct(
        fields(TIMESTAMP_NTZ, "pulled_at"),
        fields(
            STRING, "sale_id change_type old_meta new_meta old_realizado new_realizado"
        ),
    ),
)

# The latest snapshot of the sheet, used as the baseline for the next diff.
LAST_COPY = Table(
    "sales_last_copy",
    struct(
        fields(STRING, "sale_id meta realizado"), fields(TIMESTAMP_NTZ, "pulled_at")
    ),
)


def follow_sales_sheet(run: Run, sheet: DataFrame) -> None:
    """Append the changes between sheet snapshots, which must arrive complete and in time order."""
    old_new_exprs = [
        f"{side}.{name} AS {side}_{name}"
        for side in ("old", "new")
        for name in _AMOUNTS
    ]

    def process_batch(batch: MicroBatch) -> None:
        previous_df = run.warehouse.read(LAST_COPY)
        pulls_df = previous_df.unionByName(deduplicate_sales(batch.rows).drop("row_id"))
        previous_pulled_at = previous_df.selectExpr("max(pulled_at)").scalar()
        changes_df = (
            build_change_log(pulls_df, "sale_id", "pulled_at", _AMOUNTS)
            .filter(~col("pulled_at").eqNullSafe(previous_pulled_at))
            .selectExpr("*", *old_new_exprs)
        )
        # Update the baseline last, so a batch replayed after a failure diffs against the same one.
        batch.apply(SALES_CHANGES, lambda snapshot: snapshot.appended(changes_df))
        batch.apply(
            LAST_COPY, lambda snapshot: snapshot.replaced(get_latest_pull(pulls_df))
        )

    cleaned_df = sheet.filter(f"NOT {is_unfilled('sale_id')}").selectExpr(
        "row_id",
        "pulled_at",
        "sale_id",
        *(f"{empty_to_null(name)} AS {name}" for name in _AMOUNTS),
    )
    process_available(run, "follow_sales_sheet", cleaned_df, process_batch)


def stream_sales_changes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the inserts, updates and deletes between successive sales sheet snapshots."""
    run = create_trial_run(spark, data_dir)
    replay(
        run,
        "sales_sheet",
        follow_sales_sheet,
        ["row_id", "pulled_at", "sale_id", *_AMOUNTS],
    )
    return run.warehouse.read(SALES_CHANGES)
