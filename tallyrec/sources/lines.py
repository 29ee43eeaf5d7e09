"""Read raw text files as one row per line and parse them into survey responses and ratings.

A lines table has ``line_id``, ``file_name`` and ``raw_line``; ``line_id`` increases within each file. Each
file has its own header, which is joined to its lines, so no file has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, RATING, USER
from tallyrec.execution import materialize
from tallyrec.functions.text import (
    DECIMAL,
    blank_to_null,
    csv_fields,
    is_csv_line,
    matches,
    unquote,
)
from tallyrec.operators.relational import lookup
from tallyrec.sources.csv_files import SURVEY_HEADERS

FILE_COLUMN = "file_name"

# Parse status values for a line.
BLANK = "blank"
HEADER = "header"
LOADED = "loaded"
SHORT = "short"
BAD_RATING = "bad_rating"
BROKEN_QUOTING = "broken_quoting"


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files under ``path`` without opening them, using the same ``file_name`` as ``read_lines``."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias(FILE_COLUMN))
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the text files under ``path`` as a lines table; ``line_id`` is the line number within the file.

    Large files are read in parallel splits, and line numbers are derived from the splits' cumulative row counts.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias(FILE_COLUMN),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("raw_line"),
        )
    )
    splits_df = lines_df.groupBy(FILE_COLUMN, "split").agg(
        F.max("position").alias("last"), F.count("*").alias("n")
    )
    last_line_id = F.sum("n").over(Window.partitionBy(FILE_COLUMN).orderBy("split"))
    offsets_df = materialize(
        splits_df.select(
            FILE_COLUMN, "split", (last_line_id - F.col("last")).alias("shift")
        )
    )
    line_id = F.col("position") + F.col("shift")
    return lines_df.join(offsets_df, [FILE_COLUMN, "split"]).select(
        line_id.alias("line_id"), FILE_COLUMN, "raw_line"
    )


def file_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``file_name`` and its first line as ``header``."""
    first_line_ids_df = lines_df.groupBy(FILE_COLUMN).agg(
        F.min("line_id").alias("line_id")
    )
    headers_df = lines_df.join(
        materialize(first_line_ids_df), [FILE_COLUMN, "line_id"], "left_semi"
    )
    return materialize(
        headers_df.select(FILE_COLUMN, F.col("raw_line").alias("header"))
    )


def _blank_or_header_status() -> Column:
    line = F.col("raw_line")
    return F.when(line.isNull() | (line == ""), BLANK).when(
        line == F.col("header"), HEADER
    )


def filter_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Drop blank lines and lines equal to their file's header, at any position in the file."""
    return (
        lookup(lines_df, headers_df, FILE_COLUMN)
        .filter(_blank_or_header_status().isNull())
        .select(*lines_df.columns)
    )


def parse_rating_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse each line into ``user_id``, ``item_id`` and ``rating``, which are valid when ``status`` is ``loaded``.

    Lines are split on every comma and fields after the third are ignored. Ids are kept verbatim. The trimmed
    rating must be a plain decimal, but is not range-checked. Only rejected lines keep ``raw_line``.
    """
    fields = F.split("raw_line", ",", 4)
    rating_text = F.trim(F.get(fields, 2))
    status = (
        _blank_or_header_status()
        .when(rating_text.isNull(), SHORT)
        .when(matches(rating_text, DECIMAL), LOADED)
    )
    classified_df = lookup(lines_df, headers_df, FILE_COLUMN).withColumn(
        "status", status.otherwise(BAD_RATING)
    )
    return classified_df.select(
        "line_id",
        FILE_COLUMN,
        "status",
        F.get(fields, 0).alias(USER),
        F.get(fields, 1).alias(ITEM),
        F.when(F.col("status") == LOADED, rating_text.cast("double")).alias(RATING),
        F.when(F.col("status").isin(SHORT, BAD_RATING), F.col("raw_line")).alias(
            "raw_line"
        ),
    )


def resolve_survey_layouts(headers_df: DataFrame) -> DataFrame:
    """Add ``positions``: the 1-based index of each survey column's first match in the header, or null if absent."""
    header = F.col("header")
    fields = F.when(is_csv_line(header), F.transform(csv_fields(header), unquote))
    positions = (
        F.nullifzero(F.array_position(fields, field)).alias(name)
        for name, field in SURVEY_HEADERS.items()
    )
    return headers_df.withColumn("positions", F.struct(*positions))


def missing_survey_columns(layouts_df: DataFrame) -> DataFrame:
    """Return the files whose header lacks a survey column, with the ``missing`` header names."""
    missing = (
        F.when(F.col("positions")[name].isNull(), field)
        for name, field in SURVEY_HEADERS.items()
    )
    return layouts_df.select(
        FILE_COLUMN, F.array_compact(F.array(*missing)).alias("missing")
    ).filter(F.size("missing") > 0)


def parse_survey_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse each line into string-typed survey columns, which are valid when ``status`` is ``loaded``.

    Empty fields, fields past the end of a short line and columns missing from the header are null.
    Only lines with malformed quoting keep ``raw_line``.
    """
    line = F.col("raw_line")
    status = (
        _blank_or_header_status()
        .when(is_csv_line(line), LOADED)
        .otherwise(BROKEN_QUOTING)
    )
    tokenized_df = lookup(lines_df, layouts_df, FILE_COLUMN).withColumns(
        {"status": status, "fields": csv_fields(line)}
    )

    def extract_field(name: str) -> Column:
        return blank_to_null(
            unquote(F.try_element_at("fields", F.col("positions")[name].cast("int")))
        )

    return tokenized_df.select(
        "line_id",
        FILE_COLUMN,
        "status",
        *(extract_field(name).alias(name) for name in SURVEY_HEADERS),
        F.when(F.col("status") == BROKEN_QUOTING, line).alias("raw_line"),
    )


def loaded_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, with their ``line_id`` and ``file_name``."""
    return parsed_df.filter(F.col("status") == LOADED).drop("status", "raw_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection ``reason``."""
    rejected_df = parsed_df.filter(
        F.col("status").isin(SHORT, BAD_RATING, BROKEN_QUOTING)
    )
    return rejected_df.select(
        "line_id", FILE_COLUMN, "raw_line", F.col("status").alias("reason")
    )
