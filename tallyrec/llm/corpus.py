"""Corpus table schemas and Spark helpers shared by the corpus operators.

Operators that compare documents key them by ``IDENTITY_COLUMNS``: ``doc`` is the ``doc_id``, with nulls sorted
last, and ``version`` is a hash of the text. Rows that match on both are duplicates of one document, while rows that
share only an id are distinct documents. "Earlier" refers to ascending ``(doc, version)`` order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrec.execution import materialize
from tallyrec.llm.arrays import ranges, run_offsets
from tallyrec.operators.ordering import top_k
from tallyrec.operators.relational import lookup
from tallyrec.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
IDENTITY_COLUMNS = ["doc", "version"]
NULL_ID_SENTINEL = 2**63 - 1

_SIEVE_BITS = 2**24
_BATCH_OCCURRENCES = 2**19
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 12 MB unless already configured, since both the JVM and Python hold copies of each."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "12m")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Also applies ``use_small_batches`` to the session."""
    use_small_batches(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and immediately remove its shuffle files, which are not needed once the table is written."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_identity(docs: DataFrame) -> DataFrame:
    """Add ``IDENTITY_COLUMNS`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return docs.select(
        doc.alias("doc"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )


def unpack_row(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing the fields in ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def _bloom_filter_rows(df: DataFrame, identities: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a fixed-size broadcast Bloom filter built from ``identities``.

    A semi join returns possible matches, and an anti join returns definite non-matches.
    """
    bit_index = F.pmod(F.xxhash64(*IDENTITY_COLUMNS), _SIEVE_BITS)
    word = F.shiftright(bit_index, 6)
    bit = F.pmod(bit_index, 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bit_set = identities.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    return df.join(
        F.broadcast(bit_set),
        (word == F.col("word")) & (F.getbit("bits", bit) == 1),
        how,
    )


def fetch_documents(docs: DataFrame, identities: DataFrame) -> DataFrame:
    """Join one ``row`` from ``docs`` to each of ``identities``, which must be unique on ``IDENTITY_COLUMNS``.

    The Bloom filter keeps most unmatched texts out of the shuffle unless it is saturated. Rows are always
    deduplicated before the shuffle.
    """
    candidates = _bloom_filter_rows(with_identity(docs), identities, "semi")
    return (
        top_k(
            candidates,
            IDENTITY_COLUMNS,
            [F.to_json(F.col("row").dropFields("text"))],
            1,
        )
        .drop("place")
        .join(identities, IDENTITY_COLUMNS)
    )


def join_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Left join ``with_identity(docs)`` to the ``changes`` table on ``IDENTITY_COLUMNS``.

    When the Bloom filter is sparse, unchanged texts bypass the shuffle at the cost of a second scan.
    ``changes`` is never broadcast because its arrays can be far larger in memory than on disk.
    """
    keyed_docs = with_identity(docs)
    hinted_changes = changes.hint("merge")
    if changes.count() > _SIEVE_BITS // 2:
        return lookup(keyed_docs, hinted_changes, IDENTITY_COLUMNS, "left")
    candidates = lookup(
        _bloom_filter_rows(keyed_docs, changes, "semi"),
        hinted_changes,
        IDENTITY_COLUMNS,
        "left",
    )
    return candidates.unionByName(
        _bloom_filter_rows(keyed_docs, changes, "anti"), allowMissingColumns=True
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine small record batches into batches of roughly ``_BATCH_OCCURRENCES`` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BATCH_OCCURRENCES:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def find_duplicate_keys(
    df: DataFrame,
    extract_occurrences: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``extract_occurrences`` to ``df`` and return the rows whose ``key`` occurs more than once overall.

    Most keys are unique and a few are very hot. Salting handles this skew in one shuffle: each key's rows within a
    batch are numbered 0, 1, 2, ... as ``turn``, so a ``(key, turn)`` group gets at most one row per batch. ``df``
    must yield its rows in the same order on a retry, as a table or a sorted partition does.
    """

    def salt_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _coalesce_batches(
            chunk for batch in batches for chunk in extract_occurrences(batch)
        ):
            rows = rows.take(np.argsort(rows["key"].to_numpy(), kind="stable"))
            counts = np.diff(run_offsets(rows["key"].to_numpy()))
            rows = rows.append_column("turn", pa.array(ranges(0, counts), pa.int32()))
            yield rows.append_column("repeats", pa.array(np.repeat(counts > 1, counts)))

    salted = df.mapInArrow(salt_keys, f"{schema}, turn int, repeats boolean")
    repeats_across_batches = F.count("*").over(Window.partitionBy("key", "turn")) > 1
    return (
        salted.withColumn("repeats", F.col("repeats") | repeats_across_batches)
        .filter("repeats")
        .drop("turn", "repeats")
    )


def with_first_occurrence(occurrences: DataFrame, *keys: str) -> DataFrame:
    """Return rows with duplicate ``keys``, adding the earliest one's identity and position ``at`` as ``first``."""
    first_occurrences = occurrences.groupBy(*keys).agg(
        F.min(F.struct(*IDENTITY_COLUMNS, "at")).alias("first"), F.count("*").alias("n")
    )
    return lookup(occurrences, first_occurrences.filter(F.col("n") > 1).drop("n"), keys)
