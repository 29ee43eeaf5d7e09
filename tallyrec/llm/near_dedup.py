"""Near-duplicate removal by a multi-index Hamming join on b-bit MinHash signatures.

Each signature is split into chunks. If two signatures differ in fewer than ``chunks * (errors + 1)`` symbols, then
by the pigeonhole principle some chunk contains at most ``errors`` mismatches. Each chunk therefore emits one join
key for every way to omit that many symbols, so such a pair is guaranteed to share a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.llm.arrays import mix64
from tallyrec.llm.corpus import IDENTITY_COLUMNS, fetch_documents
from tallyrec.llm.jaccard import Jaccard
from tallyrec.llm.signature_join import similar_groups
from tallyrec.llm.words import Hashes, min_hashes


@dataclass(frozen=True)
class HammingIndex:
    """Signature scheme with ``chunks * chunk_symbols`` MinHash values, each reduced to a symbol of ``bits`` bits.

    The defaults join all pairs that differ in at most 63 of 160 symbols. Sets with a similarity of exactly 0.75
    differ in 40 on average. Their false negative rate is about 1 in 50,000, and far lower for more similar sets.
    """

    bits: int = 16
    chunks: int = 32
    chunk_symbols: int = 5
    errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.bits <= 32 and 0 <= self.errors < self.chunk_symbols):
            raise ValueError(
                "Symbols have 1 to 32 bits, and a chunk must keep a symbol besides its errors."
            )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    def sign(self, sets: Hashes) -> np.ndarray:
        minhash_values = min_hashes(sets, self.chunks * self.chunk_symbols, self.seed)
        return (
            mix64(minhash_values.astype(np.uint64)) >> np.uint64(64 - self.bits)
        ).astype(self.dtype)

    def key_symbols(self) -> np.ndarray:
        symbol_offsets = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.errors
                )
            )
        )
        return np.concatenate(
            [
                chunk * self.chunk_symbols + symbol_offsets
                for chunk in range(self.chunks)
            ]
        )


def near_duplicates(
    docs: DataFrame, rule: Jaccard = Jaccard(), index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Every match is verified on the full shingle sets, regardless of size. Texts that are null or have no words never
    match. Duplicate rows each get an output row. ``component_id`` is null only if the component has no non-null id.
    Columns other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return similar_groups(docs, index, rule).select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, rule: Jaccard = Jaccard(), index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Keep a single copy of the earliest row in each ``near_duplicates`` group, with all its columns."""
    representatives = (
        similar_groups(docs, index, rule)
        .filter("is_first")
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    return fetch_documents(docs, representatives).select("row.*")
