"""Document-level MinHash fingerprints (Broder, 1997), similarity estimation and matching by LSH banding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.llm.arrays import binary_array, slices
from tallyrec.llm.corpus import IDENTITY_COLUMNS
from tallyrec.llm.jaccard import Jaccard
from tallyrec.llm.signature_join import similar_groups
from tallyrec.llm.words import Hashes, min_hashes, shingle_sets

# Verify an LSH candidate pair unless its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class Fingerprinter:
    """Compute fingerprints of ``bands * band_values`` MinHash values over the shingles defined by ``rule``."""

    bands: int = 32
    band_values: int = 4
    rule: Jaccard = Jaccard()
    seed: int = 1

    dtype = np.dtype("<u4")

    @property
    def permutations(self) -> int:
        return self.bands * self.band_values

    @property
    def radius(self) -> int:
        expected_mismatches = self.permutations * (1 - self.rule.percent / 100)
        return int(
            expected_mismatches
            + _STANDARD_ERRORS * np.sqrt(expected_mismatches * self.rule.percent / 100)
        )

    def sign(self, shingles: Hashes) -> np.ndarray:
        return min_hashes(shingles, self.permutations, self.seed).astype(self.dtype)

    def key_symbols(self) -> np.ndarray:
        return np.arange(self.permutations).reshape(self.bands, self.band_values)

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the binary fingerprint of a text of any length. Nulls and texts with no words share one value."""

        @F.arrow_udf("binary")
        def min_hash_fingerprint(texts: pa.Array) -> pa.Array:
            shingle_batches = (
                shingle_sets(texts[chunk], self.rule.shingle_words)
                for chunk in slices(texts)
            )
            return binary_array(
                np.concatenate([self.sign(shingles) for shingles in shingle_batches])
            )

        return min_hash_fingerprint(text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of two texts as the fraction of matching values in their fingerprints."""
        width = F.lit(self.dtype.itemsize)
        starts = F.sequence(F.lit(1), self.permutations * width, width)
        matches = F.filter(
            starts,
            lambda start: F.substring(left, start, width)
            == F.substring(right, start, width),
        )
        return F.size(matches) / self.permutations


def find_matching_documents(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Return each row's ``doc_id``, identity and ``match_id``, the smallest id in its connected component of matches.

    Two documents match if their fingerprints share an LSH band and their full shingle sets satisfy
    ``fingerprinter.rule``. Texts with no words never match, and duplicate rows each produce an output row.
    ``match_id`` is null only if the component has no non-null id. Columns other than ``doc_id`` and ``text`` are
    ignored, and empty input produces empty output.
    """
    groups = similar_groups(docs, fingerprinter, fingerprinter.rule)
    return groups.select(
        "doc_id", *IDENTITY_COLUMNS, F.col("component_id").alias("match_id")
    )
