"""Packing documents into sequences of equal length and similar training cost.

With attention masked at document boundaries, a chunk of ``n`` tokens costs about ``n + n * n / balance_length``:
the linear term models the dense layers and the quadratic term models attention. Chunks are assigned, longest first,
to the lowest-cost sequence with enough capacity, so that no sequence becomes a straggler in its batch.

Chunks are hash-partitioned into pools of bounded size, which mixes the sources, and each pool is packed independently.
Texts are tokenised once, and only their token ids are shuffled.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.llm.arrays import binary_array, lengths_to_offsets, ranges, text_bytes
from tallyrec.llm.tokens import Vocabulary

_CHUNK_SCHEMA = "doc_id bigint, version bigint, turn bigint, start bigint, doc_tokens bigint, ids binary"
_PACKED_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class Packer:
    """Packs documents into sequences of ``capacity`` tokens.

    ``balance_length`` is the length at which attention costs as much as the other layers. A pool holds the tokens
    of about ``pool_bytes`` of text, and its total padding is less than one sequence.
    """

    capacity: int = 4096
    balance_length: float = 8192
    pool_bytes: int = 2**22

    def cost(self, length: int | Column) -> float | Column:
        """Estimate the training cost of a chunk of ``length`` tokens."""
        return length + length * length / self.balance_length

    def assign(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Assign chunks to the fewest sequences possible, yielding ``chunk, chunk_offset, length, sequence, offset``.

        A chunk that fits nowhere is split to fill the emptiest sequence, and its remainder is requeued by length.
        """
        pending = sorted((-length, chunk, 0) for chunk, length in enumerate(lengths))
        # Two min-heaps: sequences with room for the current chunk, by cost, and those without, by tokens used.
        available = [
            (0.0, sequence, 0)
            for sequence in range(math.ceil(sum(lengths) / self.capacity))
        ]
        deferred: list[tuple[int, float, int]] = []
        while pending:
            neg_length, chunk, chunk_offset = heapq.heappop(pending)
            length = -neg_length
            while deferred and deferred[0][0] + length <= self.capacity:
                used, cost, sequence = heapq.heappop(deferred)
                heapq.heappush(available, (cost, sequence, used))
            if available:
                cost, sequence, used = heapq.heappop(available)
            else:
                used, cost, sequence = heapq.heappop(deferred)
            n_assigned = min(length, self.capacity - used)
            yield chunk, chunk_offset, n_assigned, sequence, used
            heapq.heappush(
                deferred, (used + n_assigned, cost + self.cost(n_assigned), sequence)
            )
            if n_assigned < length:
                heapq.heappush(
                    pending, (n_assigned - length, chunk, chunk_offset + n_assigned)
                )

    def _cut(
        self,
        batches: Iterator[pa.RecordBatch],
        vocabulary: Vocabulary,
        end_id: int,
        id_dtype: np.dtype,
    ) -> Iterator[pa.RecordBatch]:
        """Tokenise documents into chunks of up to ``capacity`` tokens, numbering duplicates to spread them over pools."""
        occurrence_counts: Counter[int] = Counter()
        for batch in batches:
            occurrences = np.empty(len(batch), np.int64)
            for row, version in enumerate(batch["version"].to_pylist()):
                occurrences[row] = occurrence_counts[version] = (
                    occurrence_counts[version] + 1
                )
            for row_slice, ids, offsets in vocabulary.encode(batch["text"]):
                ids = np.insert(ids, offsets[1:], end_id).astype(id_dtype)
                doc_lengths = np.diff(offsets) + 1
                chunk_counts = -(-doc_lengths // self.capacity)
                rows = np.arange(row_slice.start, row_slice.stop).repeat(chunk_counts)
                starts = ranges(0, chunk_counts) * self.capacity
                doc_tokens = doc_lengths.repeat(chunk_counts)
                chunks = binary_array(
                    ids,
                    lengths_to_offsets(np.minimum(doc_tokens - starts, self.capacity)),
                )
                chunk_columns = {
                    "turn": occurrences[rows],
                    "start": starts,
                    "doc_tokens": doc_tokens,
                    "ids": chunks,
                }
                yield pa.record_batch(
                    {name: batch[name].take(rows) for name in ("doc_id", "version")}
                    | chunk_columns
                )

    def pack(self, docs: DataFrame, vocabulary: Vocabulary, end_id: int) -> DataFrame:
        """Return one row per chunk, with its document and sequence positions and its ``ids`` as little-endian uint32.

        Each document is tokenised in full and terminated with ``end_id``. ``start`` is the chunk's token offset in
        the document, ``doc_tokens`` is the document's token count, and ``offset`` is the chunk's token offset in
        sequence ``sequence_id``. Sequence ids are unique but not consecutive.

        Every token of every row belongs to exactly one chunk, so duplicate rows are each packed. A null text counts
        as empty, and a null ``doc_id`` stays null. Chunks of equal length are ordered by content for determinism.
        Other columns are ignored, and empty input gives empty output.
        """
        total_bytes = (
            docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 4)).first()[0]
            or 1
        )
        n_pools = math.ceil(total_bytes / self.pool_bytes)
        # Use the narrowest dtype that fits the token ids to reduce shuffle size.
        id_dtype = np.min_scalar_type(max(vocabulary.size - 1, end_id))

        def pack_pool(pool: pa.Table) -> pa.Table:
            pool = pool.sort_by([("version", "ascending"), ("start", "ascending")])
            data, offsets = text_bytes(pool["ids"].combine_chunks())
            ids = data.view(id_dtype)
            offsets = offsets // id_dtype.itemsize
            chunk, chunk_offset, length, sequence, offset = np.array(
                list(self.assign(np.diff(offsets).tolist()))
            ).T
            return pa.table(
                {
                    "doc_id": pool["doc_id"].take(chunk),
                    "start": pool["start"].to_numpy()[chunk] + chunk_offset,
                    "length": length,
                    "doc_tokens": pool["doc_tokens"].take(chunk),
                    "sequence_id": sequence * n_pools + pool["pool"][0].as_py(),
                    "offset": offset,
                    "ids": binary_array(
                        ids[ranges(offsets[chunk] + chunk_offset, length)].astype(
                            "<u4"
                        ),
                        lengths_to_offsets(length),
                    ),
                }
            )

        texts = docs.select(
            F.col("doc_id").cast("bigint"),
            F.xxhash64("doc_id", "text").alias("version"),
            "text",
        )
        chunks = texts.mapInArrow(
            lambda batches: self._cut(batches, vocabulary, end_id, id_dtype),
            _CHUNK_SCHEMA,
        )
        pooled = chunks.withColumn(
            "pool", F.pmod(F.xxhash64("version", "turn", "start"), n_pools)
        ).drop("turn")
        return pooled.groupBy("pool").applyInArrow(pack_pool, _PACKED_SCHEMA)

    def sequences(self, chunks: DataFrame, pad_id: int = 0) -> DataFrame:
        """Assemble chunks into training rows of ``sequence_id``, padded ``ids``, chunk ``lengths`` and total ``cost``."""
        sorted_chunks = F.sort_array(
            F.collect_list(F.struct("offset", "length", "ids"))
        ).alias("pieces")
        grouped = chunks.groupBy("sequence_id").agg(
            sorted_chunks, F.sum(self.cost(F.col("length"))).alias("cost")
        )
        ids = F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
        )
        padding = F.lit(np.full(self.capacity, pad_id, "<u4").tobytes())
        padded = F.substring(F.concat(ids, padding), 1, 4 * self.capacity)
        return grouped.select(
            "sequence_id",
            padded.alias("ids"),
            F.col("pieces.length").alias("lengths"),
            "cost",
        )
