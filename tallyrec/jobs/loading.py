"""Jobs that load raw survey and rating files into typed tables and quarantine malformed lines."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import RATING
from tallyrec.execution import (
    run_concurrently,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tallyrec.filesystem import path_of
from tallyrec.functions.numeric import null_to_zero, integer_divide
from tallyrec.operators.ordering import with_row_number
from tallyrec.operators.relational import lookup
from tallyrec.sources import lines as text
from tallyrec.sources.lines import FILE_COLUMN
from tallyrec.sources.sinks import write_table
from tallyrec.sources.store import Store, Table
from tallyrec.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA

logger = logging.getLogger(__name__)

FILES_PER_COMMIT = 10_000

LOADED_RATINGS = Table("ratings", f"line_id bigint, file_name string, {RATINGS_SCHEMA}")
REJECTED_LINES = Table("quarantine", f"{LINES_SCHEMA}, reason string")
FINISHED_FILES = Table(
    "files",
    "file_name string, n_lines bigint, n_blank bigint, n_header bigint, n_short bigint, n_loaded bigint, "
    "n_bad_rating bigint",
)


class BadLineError(ValueError):
    """Raised in strict mode for a line that would otherwise be quarantined."""


def load_survey(lines: DataFrame, output: str) -> DataFrame:
    """Load survey files with any column order into ``output/answers`` and return that table.

    Lines with malformed quoting are written to ``output/quarantine``. Files whose header is missing a column
    are listed in ``output/incomplete_files``.
    """
    layouts = materialize(text.resolve_survey_layouts(text.file_headers(lines)))
    incomplete_count = write_table(
        text.missing_survey_columns(layouts), output, "incomplete_files"
    ).count()
    if incomplete_count:
        logger.warning(
            "%d survey files lack a column; see incomplete_files in %s",
            incomplete_count,
            output,
        )
    parsed = materialize(text.parse_survey_lines(lines, layouts))
    write_table(text.rejected_lines(parsed), output, "quarantine")
    return write_table(text.loaded_rows(parsed), output, "answers")


def load_ratings(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Load rating files into ``output/ratings`` and return that table.

    Lines with too few fields or a non-numeric rating are written to ``output/quarantine``. If ``strict`` is set,
    they raise ``BadLineError`` instead, before any output is written.
    """
    parsed = materialize(text.parse_rating_lines(lines, text.file_headers(lines)))
    rejected = text.rejected_lines(parsed)
    if strict and (line := rejected.orderBy(FILE_COLUMN, "line_id").first()):
        raise BadLineError(
            f"Line {line['line_id']} of {line[FILE_COLUMN]} was rejected: {line['reason']}"
        )
    write_table(rejected, output, "quarantine")
    return write_table(text.loaded_rows(parsed), output, "ratings")


def _get_pending_files(files: DataFrame, store: Store) -> DataFrame:
    return files.join(store.read(FINISHED_FILES), FILE_COLUMN, "left_anti").orderBy(
        FILE_COLUMN
    )


def _commit_files(lines: DataFrame, store: Store) -> None:
    """Load complete files, writing their ratings, rejected lines and audit records in one atomic commit."""
    parsed = materialize(text.parse_rating_lines(lines, text.file_headers(lines)))
    statuses = (text.BLANK, text.HEADER, text.SHORT, text.LOADED, text.BAD_RATING)
    file_stats = parsed.groupBy(FILE_COLUMN).agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in statuses
        ),
    )
    with store.commit("files") as commit:
        run_concurrently(
            store.spark,
            lambda: commit.append(LOADED_RATINGS, text.loaded_rows(parsed)),
            lambda: commit.append(REJECTED_LINES, text.rejected_lines(parsed)),
            lambda: commit.append(FINISHED_FILES, file_stats),
        )


def load_next_files(lines: DataFrame, store: Store, max_files: int) -> int:
    """Load up to ``max_files`` pending files into ``store`` and return the number loaded."""
    with scratch_scope(store.spark):
        batch_files = materialize(
            _get_pending_files(lines.select(FILE_COLUMN).distinct(), store).limit(
                max_files
            )
        )
        file_count = batch_files.count()
        if file_count:
            _commit_files(lookup(lines, batch_files, FILE_COLUMN, "left_semi"), store)
    return file_count


def get_load_audit(store: Store) -> DataFrame:
    """Return each loaded file with its line counts and its ``rating_sum`` from the ratings table."""
    rating_sums = (
        store.read(LOADED_RATINGS)
        .groupBy(FILE_COLUMN)
        .agg(F.sum(RATING).alias("rating_sum"))
    )
    return (
        store.read(FINISHED_FILES)
        .join(rating_sums, FILE_COLUMN, "left")
        .withColumn("rating_sum", null_to_zero("rating_sum"))
    )


def load_ratings_resumably(
    lines: DataFrame, store: Store, files_per_commit: int = FILES_PER_COMMIT
) -> DataFrame:
    """Load pending rating files into ``store`` and return the result of ``get_load_audit``.

    An interrupted run keeps its completed commits, and rerunning on loaded files is a no-op. The lines are
    first staged in a table partitioned by commit, so that each commit reads only its own partition.
    """
    with scratch_scope(store.spark):
        pending_files = with_row_number(
            _get_pending_files(lines.select(FILE_COLUMN).distinct(), store),
            [FILE_COLUMN],
            "place",
        )
        file_commits = pending_files.select(
            FILE_COLUMN,
            integer_divide(F.col("place"), F.lit(files_per_commit)).alias("commit"),
        )
        staging_folder = scratch_folder(store.spark)
        lookup(lines, file_commits, FILE_COLUMN).hint(
            "rebalance", "commit"
        ).write.partitionBy("commit").parquet(staging_folder)
        for commit_index in range(math.ceil(pending_files.count() / files_per_commit)):
            with scratch_scope(store.spark):
                _commit_files(
                    store.spark.read.schema(lines.schema).parquet(
                        f"{staging_folder}/commit={commit_index}"
                    ),
                    store,
                )
    return get_load_audit(store)


def load_rating_folder(
    source: str, store: Store, files_per_commit: int = FILES_PER_COMMIT
) -> DataFrame:
    """Load the files under ``source`` like ``load_ratings_resumably``, without opening those already loaded."""
    files = text.list_files(store.spark, source)
    last_file_name = ""
    while batch_files := _get_pending_files(
        files.filter(F.col(FILE_COLUMN) > last_file_name), store
    ).take(files_per_commit):
        with scratch_scope(store.spark):
            _commit_files(
                text.read_lines(
                    store.spark, [path_of(row[FILE_COLUMN]) for row in batch_files]
                ),
                store,
            )
        last_file_name = batch_files[-1][FILE_COLUMN]
    return get_load_audit(store)
