"""Replay an archived source through a streaming job in arrival order, e.g. for a backfill."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from spotledger.functions.expressions import Constant, literal
from spotledger.operators.sizing import input_bytes
from spotledger.plans.run import Run
from spotledger.storage.scratch import scratch_path
from spotledger.streaming.runner import read_source_stream

# The column that orders each source by arrival. Rows that share a value arrive together.
ARRIVAL_COLUMNS = {
    "deal_feed": "record_id",
    "api_lines": "line_id",
    "sales_sheet": "pulled_at",
}

# Each state store partition writes files in every micro-batch, so use few for small archives.
_SMALL_ARCHIVE_BYTES = 8 * 2**20
_SMALL_ARCHIVE_PARTITIONS = 4


def compute_arrival_cutoffs(
    df: DataFrame, arrival_col: str, parts: int
) -> list[Constant]:
    """Return inclusive upper bounds of up to ``parts`` similarly sized ``arrival_col`` ranges."""
    percentiles = ", ".join(f"{part / parts}D" for part in range(1, parts + 1))
    cutoffs, max_arrival = df.selectExpr(
        f"percentile_approx({arrival_col}, array({percentiles}), 100)",
        f"max({arrival_col})",
    ).first()
    return sorted({*cutoffs[:-1], max_arrival}) if cutoffs else []


def replay(
    run: Run,
    source: str,
    job: Callable[[Run, DataFrame], None],
    columns: Sequence[str] = ("*",),
    parts: int = 2,
) -> None:
    """Land a source one partition at a time, resuming the job from its checkpoint after each.

    Only ``columns`` are written, to avoid copying data that the job does not read.
    """
    df = run.inputs.read(source)
    arrival_col = ARRIVAL_COLUMNS[source]
    cutoffs = compute_arrival_cutoffs(df, arrival_col, parts)
    part_expr = " + ".join(
        ["0", *(f"CAST({arrival_col} > {literal(c)} AS INT)" for c in cutoffs)]
    )
    archive_dir = scratch_path(run.spark, "archive")
    landing_dir = scratch_path(run.spark, "landing")
    df.selectExpr(*columns, f"{part_expr} AS part").write.partitionBy("part").parquet(
        str(archive_dir)
    )

    if input_bytes(df) <= _SMALL_ARCHIVE_BYTES:
        run = replace(
            run, state_partitions=run.state_partitions or _SMALL_ARCHIVE_PARTITIONS
        )
    landing_dir.make_folder()
    stream_df = read_source_stream(run.spark, source, landing_dir)
    partition_dirs = (archive_dir / f"part={index}" for index in range(len(cutoffs)))
    existing_dirs = [
        partition_dir for partition_dir in partition_dirs if partition_dir.exists()
    ]
    if not existing_dirs:
        job(run, stream_df)
    for index, partition_dir in enumerate(existing_dirs):
        partition_dir.move_to(landing_dir / f"part-{index}")
        job(run, stream_df)
