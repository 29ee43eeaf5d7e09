"""Repartition large, narrow tables as compressed Parquet bundles, roughly halving the shuffle size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of rows a task buffers before flushing. Also the approximate target size of each output partition.
ROWS_PER_TASK = 1_000_000

_BUNDLE_ROWS = 2**15


def repartition_in_bundles(
    df: DataFrame, num_partitions: int, pid_col: str
) -> DataFrame:
    """Repartition like ``df.repartitionById(num_partitions, pid_col)``, shuffling rows in compressed bundles.

    Supports string, numeric and boolean columns. ``pid_col`` holds the partition id and must not contain nulls.
    Downstream windows, aggregations and joins whose keys include ``pid_col`` need no additional shuffle.
    """
    data = df.drop(pid_col)
    encodings = {
        name: "DELTA_LENGTH_BYTE_ARRAY"
        for name, dtype in data.dtypes
        if dtype == "string"
    }
    options = {
        "column_encoding": encodings,
        "use_dictionary": data.drop(*encodings).columns,
        "compression": "zstd",
    }

    def build_bundles(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        partition_ids = table[pid_col].to_numpy()
        table = table.drop_columns(pid_col)
        order = np.argsort(partition_ids, kind="stable")
        for indices in np.split(
            order, np.flatnonzero(np.diff(partition_ids[order])) + 1
        ):
            for start in range(0, len(indices), _BUNDLE_ROWS):
                chunk = table.take(indices[start : start + _BUNDLE_ROWS])
                sink = pa.BufferOutputStream()
                pq.write_table(
                    chunk, sink, write_statistics=False, store_schema=False, **options
                )
                yield pa.record_batch(
                    {
                        pid_col: partition_ids[indices[:1]],
                        "bundle": [sink.getvalue().to_pybytes()],
                    }
                )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= ROWS_PER_TASK:
                yield from build_bundles(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield from build_bundles(buffer)

    def column_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
        if pa.types.is_string(column.type):
            return column.cast(pa.binary()).to_numpy()
        if not column.null_count:
            return column.to_numpy()
        nullable_values = np.full(len(column), None)
        nullable_values[column.is_valid().to_numpy()] = column.drop_null().to_numpy()
        return nullable_values

    @F.arrow_udf(
        ", ".join(
            f"{name} array<{'binary' if name in encodings else dtype}>"
            for name, dtype in data.dtypes
        )
    )
    def unpack(bundle: pa.Array) -> dict:
        table = pq.ParquetFile(pa.BufferReader(bundle[0].as_buffer())).read(
            use_threads=False
        )
        return dict(zip(table.column_names, map(column_to_numpy, table.columns)))

    packed = df.withColumn(pid_col, F.col(pid_col).cast("int")).mapInArrow(
        pack, f"{pid_col} int, bundle binary"
    )
    # Put each bundle in its own group, because Spark preserves partitioning across an aggregate but not a scalar UDF.
    shuffled = packed.repartitionById(num_partitions, pid_col).withColumn(
        "number", F.monotonically_increasing_id()
    )
    arrays = (
        shuffled.groupBy(pid_col, "number")
        .agg(unpack("bundle").alias("columns"))
        .select(pid_col, "columns.*")
    )
    unpacked = arrays.select(pid_col, F.inline(F.arrays_zip(*data.columns)))
    return unpacked.select(
        *(
            F.col(name).cast("string") if name in encodings else name
            for name in df.columns
        )
    )
