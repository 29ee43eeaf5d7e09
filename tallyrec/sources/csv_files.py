"""Read well-formed CSV input with Spark's built-in reader.

For files that may be malformed, see :mod:`tallyrec.sources.lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tallyrec.columns import PAIR, RATING, RATING_COLUMNS
from tallyrec.execution import materialize
from tallyrec.filesystem import path_of
from tallyrec.operators.relational import lookup, union_rows

# Maps each output column to its header name in a survey export.
SURVEY_HEADERS = {
    "respondent": "Respondent",
    "country": "Country",
    "salary": "Salary",
    "salary_type": "SalaryType",
}


def _csv_reader(spark: SparkSession, header: bool, multiline: bool) -> DataFrameReader:
    return spark.read.options(header=header, escape='"', multiLine=multiline)


def _first_row_per_file(df: DataFrame) -> DataFrame:
    """Return the first row of each source file in ``df``, with its path in the ``file`` column."""
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    indexed_df = df.select(
        F.col("_metadata.file_path").alias("file"),
        position,
        F.struct(*df.columns).alias("row"),
    )
    return (
        indexed_df.groupBy("file")
        .agg(F.min_by("row", "place").alias("row"))
        .select("file", "row.*")
    )


def read_survey_csv(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    columns: Sequence[str] = ("country", "salary", "salary_type"),
) -> DataFrame:
    """Read ``columns`` as strings, resolving them against each file's header. Empty fields are null.

    Files with identical headers are read together. The read fails if any file lacks a requested column. Set
    ``multiline`` if quoted fields contain line breaks; Spark then cannot split a file across tasks.
    """
    headers_df = _first_row_per_file(
        spark.read.text(path).filter(F.trim("value") != "")
    )
    file_groups = (
        headers_df.groupBy("value").agg(F.sort_array(F.collect_list("file"))).collect()
    )
    if not file_groups:
        raise ValueError(f"No file under {path} has a header.")
    selected_cols = [F.col(SURVEY_HEADERS[name]).alias(name) for name in columns]
    dfs = (
        _csv_reader(spark, True, multiline).csv(list(map(path_of, files)))
        for _, files in sorted(file_groups)
    )
    return union_rows(*(df.select(selected_cols) for df in dfs))


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop each source file's first row and any duplicates of it in that file, as found in concatenated files."""
    with_file_df = df.withColumn("file", F.col("_metadata.file_path"))
    return lookup(
        with_file_df,
        materialize(_first_row_per_file(df)),
        with_file_df.columns,
        "left_anti",
    ).drop("file")


def _read_by_position(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    header: bool,
    multiline: bool,
) -> DataFrame:
    # Use a null marker that never occurs in the data, so missing fields are null but quoted empty ids are preserved.
    reader = _csv_reader(spark, False, multiline).option("nullValue", "\0")
    df = reader.schema(", ".join(f"{name} string" for name in columns)).csv(path)
    return drop_header_rows(df) if header else df


def read_ratings_csv(
    spark: SparkSession, path: str, header: bool = True, multiline: bool = False
) -> DataFrame:
    """Read the first three fields as ``user_id``, ``item_id`` and ``rating``, regardless of header names.

    Extra fields and duplicate header rows are dropped. A non-numeric rating becomes null, and its raw value
    is preserved in ``bad_rating`` so that the caller can quarantine the row.
    """
    raw_df = _read_by_position(spark, path, RATING_COLUMNS, header, multiline)
    rating = F.col(RATING).try_cast("double")
    return raw_df.select(
        *PAIR,
        rating.alias(RATING),
        F.when(rating.isNull(), F.col(RATING)).alias("bad_rating"),
    )


def read_pairs_csv(
    spark: SparkSession, path: str, header: bool = True, multiline: bool = False
) -> DataFrame:
    """Read the first two fields as ``user_id`` and ``item_id``."""
    return _read_by_position(spark, path, PAIR, header, multiline)
