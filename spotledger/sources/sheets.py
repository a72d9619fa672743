"""Reader for spreadsheets exported as delimited text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spotledger.functions.expressions import quoted
from spotledger.operators.numbering import with_row_number


def read_sheet(
    spark: SparkSession,
    path: str,
    order: str,
    columns: Sequence[str] = (),
    delimiter: str = ",",
) -> DataFrame:
    """Read a sheet as strings, adding the row number column named by ``order`` if it is missing.

    ``columns`` assigns names by position, for sheets with unstable headers. Cells may contain
    quoted line breaks, so files are not splittable. Export a large sheet as a directory of files:
    they are read in parallel, and their rows are numbered in file name order.
    """
    schema_ddl = ", ".join(f"{quoted(name)} STRING" for name in columns)
    df = spark.read.csv(
        path,
        schema=schema_ddl or None,
        sep=delimiter,
        header=True,
        multiLine=True,
        escape='"',
    )
    if order in map(str.lower, df.columns):
        return df
    origin_expr = (
        "struct(_metadata.file_path, monotonically_increasing_id() AS row) AS _origin"
    )
    return with_row_number(df.selectExpr("*", origin_expr), ["_origin"], order).drop(
        "_origin"
    )
