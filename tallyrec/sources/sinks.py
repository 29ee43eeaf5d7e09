"""Writers for job outputs.

Each output is a named subdirectory of the job's output directory and is overwritten on rerun. The first write
creates an ownership marker. An existing subdirectory without a marker is unmanaged and is never overwritten.

Text outputs have one record per line: line breaks inside a value are escaped as a backslash and ``n`` or ``r``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec import filesystem
from tallyrec.columns import PAIR
from tallyrec.execution import COMPRESSION
from tallyrec.operators.ordering import sort_by_key

REPORT_DIR = "report"
PREDICTIONS_DIR = "predictions"


def _validate_output_path(spark: SparkSession, output: str, name: str) -> str:
    """Return the output path after checking that it is new or from an earlier run. Create its marker if new."""
    if not name.isidentifier():
        raise ValueError(f"An output needs a plain name, not {name!r}.")
    path = filesystem.join(output, name)
    marker_path = filesystem.join(output, "_outputs", name)
    if not filesystem.exists(spark, marker_path):
        if filesystem.exists(spark, path):
            raise FileExistsError(
                f"{path} is not the output of an earlier run, so it is not overwritten."
            )
        filesystem.create_text(spark, marker_path, "")
    return path


def write_table(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the Parquet table ``output/name`` and return the written table."""
    path = _validate_output_path(df.sparkSession, output, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _write_lines(sorted_df: DataFrame, output: str, name: str, separator: str) -> str:
    path = _validate_output_path(sorted_df.sparkSession, output, name)
    fields = (
        F.coalesce(F.col(column).cast("string"), F.lit("null"))
        for column in sorted_df.columns
    )
    line = F.concat_ws(separator, *fields)
    for line_break, escape in (("\n", r"\n"), ("\r", r"\r")):
        line = F.replace(line, F.lit(line_break), F.lit(escape))
    sorted_df.select(line).write.mode("overwrite").text(path)
    return path


def write_report(
    df: DataFrame,
    output: str,
    order_by: Sequence[Column | str],
    columns: Sequence[str] | None = None,
) -> str:
    """Write headerless comma-separated lines to ``output/report`` and return that path.

    Lines are sorted by ``order_by`` across part files read in filename order. Nulls are written as ``null``.
    """
    return _write_lines(
        df.orderBy(*order_by).select(*(columns or df.columns)), output, REPORT_DIR, ","
    )


def sort_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return ``user_id``, ``item_id`` and ``prediction``, sorted by user and then item."""
    return sort_by_key(predictions_df.select(*PAIR, "prediction"), *PAIR)


def write_predictions(predictions_df: DataFrame, output: str) -> str:
    """Write sorted ``user, item, prediction`` lines to ``output/predictions`` and return that path."""
    return _write_lines(sort_predictions(predictions_df), output, PREDICTIONS_DIR, ", ")
