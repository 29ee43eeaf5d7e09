"""Corpus-wide deduplication of consecutive lines, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.execution import release
from tallyrec.llm.corpus import (
    IDENTITY_COLUMNS,
    with_identity,
    materialize_with_cleanup,
    unpack_row,
    join_changes,
    with_first_occurrence,
)
from tallyrec.operators.relational import with_pushdown_barrier

_WHITESPACE = " \t\v\f\r"


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Hash each window of ``window_size`` non-blank lines, from line ``at`` to ``last``, to 96 bits in two columns."""

    def hash_line(line: Column, line_index: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITESPACE))
        return F.when(
            trimmed != "",
            F.struct(line_index.alias("at"), F.xxhash64(trimmed).alias("hash")),
        )

    hashed_lines = docs.select(
        *IDENTITY_COLUMNS,
        F.array_compact(F.transform(F.split("row.text", "\n"), hash_line)).alias(
            "lines"
        ),
    )
    n_windows = F.greatest(F.size("lines") - window_size + 1, F.lit(0))
    line_columns = [f"line_{offset}" for offset in range(window_size)]
    shifted = (
        F.slice("lines", offset + 1, n_windows).alias(name)
        for offset, name in enumerate(line_columns)
    )
    hashes = [F.col(name)["hash"] for name in line_columns]
    return hashed_lines.select(
        *IDENTITY_COLUMNS, F.inline(F.arrays_zip(*shifted))
    ).select(
        *IDENTITY_COLUMNS,
        F.col(line_columns[0])["at"].alias("at"),
        F.col(line_columns[-1])["at"].alias("last"),
        F.xxhash64(*hashes).alias("key"),
        F.hash(*hashes).alias("check"),
    )


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove the lines covered by any repeat occurrence of a sliding window of ``window_size`` lines.

    Lines are split on line feeds and trimmed before comparison. Blank lines are skipped when building windows and
    are removed only if they lie inside a removed window. A window's first occurrence is the one in the earliest
    document with the lowest line number. Windows overlap, and every line covered by a later occurrence is
    removed; ``removed_lines`` lists their zero-based indices.

    All rows and columns are preserved, and an existing ``removed_lines`` column is overwritten. Texts are never
    truncated. Null texts and texts shorter than one window are unchanged. Duplicate rows count as one document
    and get the same result, null ids sort last, and empty input gives empty output.
    """
    windows = materialize_with_cleanup(
        _hash_line_windows(with_identity(docs), window_size)
    )
    duplicate_windows = with_first_occurrence(windows, "key", "check").filter(
        F.struct(*IDENTITY_COLUMNS, "at") != F.col("first")
    )
    covered_indices = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("at", "last"))))
    )
    removals = materialize_with_cleanup(
        duplicate_windows.groupBy(*IDENTITY_COLUMNS).agg(
            covered_indices.alias("covered")
        )
    )
    release(windows)

    has_removals = F.col("covered").isNotNull()
    joined = join_changes(docs, removals)
    joined = with_pushdown_barrier(
        joined.select(
            "row",
            "covered",
            F.when(has_removals, F.split("row.text", "\n")).alias("lines"),
        )
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "covered"
    )
    text = F.when(
        has_removals,
        F.array_join(F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"),
    )
    removed_indices = F.coalesce("covered", F.array().cast("array<int>"))
    return unpack_row(
        joined,
        {"text": text.otherwise(F.col("row.text")), "removed_lines": removed_indices},
    )
