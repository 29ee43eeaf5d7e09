"""Sorting, row numbering, running totals and top-k without sorting a whole table or group in a single task."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrec.execution import materialize
from tallyrec.operators.relational import lookup

_CHUNK_COLUMN = "sorted_chunk"

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def sort_by_key(frame: DataFrame, *keys: str) -> DataFrame:
    """Sort ``frame`` by ``keys`` in ascending order, with nulls first and strings in UTF-8 byte order.

    Ties are broken by source partition id, which lets a hot key spread across several tasks.
    """
    return (
        frame.withColumn("origin", F.spark_partition_id())
        .orderBy(*keys, "origin")
        .drop("origin")
    )


def _chunk_offsets(chunks: DataFrame, weight: Column) -> tuple[Column, int]:
    """Return the sum of ``weight`` before each row's chunk, and the grand total. Collects one value per chunk."""
    totals = dict(chunks.groupBy(_CHUNK_COLUMN).agg(F.sum(weight)).collect())
    offsets = list(
        accumulate(
            (totals.get(chunk_id, 0) for chunk_id in range(max(totals, default=0) + 1)),
            initial=0,
        )
    )
    return (
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col(_CHUNK_COLUMN)],
        offsets[-1],
    )


def with_row_number(
    frame: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers as ``output_col``. ``order`` must have no ties."""
    index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    chunks = materialize(
        frame.orderBy(*order).withColumns(
            {_CHUNK_COLUMN: F.spark_partition_id(), output_col: index}
        )
    )
    offset, _ = _chunk_offsets(chunks, F.lit(1))
    return chunks.withColumn(output_col, F.col(output_col) + offset).drop(_CHUNK_COLUMN)


def with_running_total(
    frame: DataFrame, weight: str, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running sum ``through`` and the ``total`` of the integer ``weight`` per ``by`` group.

    Rows are range-partitioned into evenly sized chunks regardless of group boundaries. Each chunk computes a local
    running sum and adds the offset of the preceding chunks, so a group gets tasks in proportion to its size.
    """
    chunks = materialize(
        frame.repartitionByRange(*by, order).withColumn(
            _CHUNK_COLUMN, F.spark_partition_id()
        )
    )
    df = chunks.withColumn(
        "in_chunk",
        F.sum(weight).over(Window.partitionBy(_CHUNK_COLUMN, *by).orderBy(order)),
    )
    if by:
        window = Window.partitionBy(*by)
        offset = F.sum(weight).over(window.orderBy(_CHUNK_COLUMN)) - F.col(weight)
        totals = chunks.groupBy(_CHUNK_COLUMN, *by).agg(F.sum(weight).alias(weight))
        offsets = totals.select(
            _CHUNK_COLUMN,
            *by,
            offset.alias("before"),
            F.sum(weight).over(window).alias("total"),
        )
        df = lookup(df, offsets, [_CHUNK_COLUMN, *by])
    else:
        offset, grand_total = _chunk_offsets(chunks, F.col(weight))
        df = df.withColumns(
            {"before": offset, "total": F.lit(grand_total).cast("bigint")}
        )
    return df.select(
        *frame.columns, (F.col("before") + F.col("in_chunk")).alias("through"), "total"
    )


def top_k(
    frame: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based rank in ``place``.

    For ``k`` up to 1,000, Spark applies the group limit map-side, so a large group is not shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return frame.withColumn("place", rank).filter(F.col("place") <= k)
