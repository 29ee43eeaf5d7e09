"""Maximum inner product search by multi-index hashing (Norouzi et al., 2012) on learned binary codes.

A code stores the signs of a vector under rotations learned by iterative quantisation (Gong and Lazebnik, 2011).
It is split into 16-bit substrings, each with its own hash table. A code within Hamming distance ``r`` of the query
code differs in at most ``r // tables`` bits of some substring, so probing all those variants retrieves every such
code. The candidate vectors are then reranked by exact inner product.

The index is sorted by descending norm and split into shards of bounded size, and each task searches one shard for
one block of queries. Shards are searched in waves of increasing size. A query's k-th best score so far is its score
threshold in the next wave, which narrows the search radius. It terminates once the norms are too small to reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.execution import release
from tallyrec.functions.numeric import hash_fraction
from tallyrec.functions.vectors import dot
from tallyrec.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
    text_bytes,
)
from tallyrec.llm.corpus import materialize_with_cleanup
from tallyrec.operators.ordering import with_row_number, top_k
from tallyrec.operators.relational import count_by

_SUBSTRING_BITS = 16
_ROTATION_STEPS = 20
_WAVE_GROWTH = 4
_HITS = "query_id bigint, vec_id bigint, score double"

# Floating-point rounding can push an inner product slightly above the product of the two norms.
_ROUNDING = 1 + 1e-9


def _get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Filter to finite, non-zero embeddings and deduplicate by ``vec_id``, keeping the smallest ``embedding``."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def learn_projection(sample: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Learn ``bits`` directions for sign quantisation, stacking rotations of the sample's principal axes as needed."""
    rng = np.random.default_rng(seed)
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    axes = np.linalg.eigh(unit_vectors.T @ unit_vectors).eigenvectors[:, -bits:]
    reduced = unit_vectors @ axes
    n_components = axes.shape[1]
    rotated_axes = []
    for _ in range(math.ceil(bits / n_components)):
        rotation = np.linalg.qr(rng.normal(size=(n_components, n_components))).Q
        for _ in range(_ROTATION_STEPS):
            # Regularise towards the previous rotation so it stays random in directions the sample does not constrain.
            u, _, vt = np.linalg.svd(
                reduced.T @ np.sign(reduced @ rotation) + 1e-6 * rotation
            )
            rotation = u @ vt
        rotated_axes.append(axes @ rotation)
    return np.hstack(rotated_axes)[:, :bits]


class SubstringTables:
    """Inverted indexes from substring value to row indices, one for each 16-bit substring of ``codes``."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, self.tables = codes, codes.shape[1]
        self._prefixes = np.arange(self.tables) << _SUBSTRING_BITS
        keys = (codes + self._prefixes).ravel()
        self._rows = np.argsort(keys) // self.tables
        self._counts = np.bincount(
            keys, minlength=self.tables << _SUBSTRING_BITS
        ).astype(np.int32)
        self._starts = lengths_to_offsets(self._counts).astype(np.int32)
        masks = np.arange(2**_SUBSTRING_BITS)
        self._flips = [
            masks[np.bitwise_count(masks) == distance]
            for distance in range(_SUBSTRING_BITS + 1)
        ]

    def probe(self, code: np.ndarray, steps: range) -> np.ndarray:
        """Return the rows found by ``steps``, possibly with duplicates. Steps 0 to ``r`` cover Hamming radius ``r``.

        Tables are probed round-robin, and each round allows one more differing bit than the previous one.
        """
        keys = code + self._prefixes
        probes = np.concatenate(
            [
                keys[step % self.tables] ^ self._flips[step // self.tables]
                for step in steps
            ]
        )
        probes = probes.take(np.flatnonzero(self._counts.take(probes) > 0))
        return self._rows.take(
            ranges(self._starts.take(probes), self._counts.take(probes))
        )


class HammingBall:
    """Incremental search for the codes within an increasing Hamming ``radius`` of a query code."""

    def __init__(self, index: SubstringTables, code: np.ndarray) -> None:
        self.radius = -1
        self._index, self._code = index, code
        self._retrieved = np.zeros(len(index.codes), bool)
        self._distances = np.full(len(index.codes), -1, np.int16)

    def widen(self, radius: int) -> np.ndarray:
        """Expand the search to ``radius`` and return all rows within it that were outside the previous radius."""
        self._retrieved[
            self._index.probe(self._code, range(self.radius + 1, radius + 1))
        ] = True
        new_rows = np.flatnonzero(self._retrieved & (self._distances < 0))
        word_pairs = zip(
            self._index.codes.take(new_rows, axis=0).view(np.uint64).T,
            self._code.view(np.uint64),
        )
        self._distances[new_rows] = sum(
            np.bitwise_count(row_words ^ query_word).astype(np.int16)
            for row_words, query_word in word_pairs
        )
        previous_radius, self.radius = self.radius, radius
        return np.flatnonzero(
            (self._distances > previous_radius) & (self._distances <= radius)
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index of ``size`` vectors, with the ``projection`` used to compute their binary codes.

    Each row has ``vec_id``, ``embedding``, ``norm``, ``code`` and its ``position`` by descending norm. Identical
    vectors are adjacent and ordered by id.
    """

    rows: DataFrame
    size: int
    projection: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        bits: int = 128,
        max_sample_values: int = 2**20,
        seed: int = 0,
    ) -> VectorIndex:
        """Build an index with codes of ``bits`` bits, trained on a sample of at most ``max_sample_values`` scalars.

        A row is skipped if its id or vector is null, if the vector is zero or has a null or non-finite component,
        or if its dimension is not the most common one. Rows are deduplicated by id, other columns are ignored, and
        an empty index returns no results.
        """
        if bits <= 0 or bits % 64:
            raise ValueError("The number of bits must be a multiple of 64.")
        valid_embeddings = materialize_with_cleanup(_get_valid_embeddings(embeddings))
        dim_counts = count_by(
            valid_embeddings.select(F.size("embedding").alias("length")), "length"
        )
        dim, size = dim_counts.orderBy(F.desc("n"), "length").first() or (1, 0)
        vectors = valid_embeddings.filter(F.size("embedding") == dim)
        sample_key = hash_fraction(F.lit(seed), "vec_id")
        sample_size = max_sample_values // dim
        sampled_rows = (
            vectors.filter(sample_key * size < 2 * sample_size)
            .orderBy(sample_key)
            .limit(sample_size)
            .toArrow()
        )
        sample = (
            _to_matrix(sampled_rows["embedding"].combine_chunks())
            if len(sampled_rows)
            else np.ones((1, dim))
        )
        projection = learn_projection(sample, bits, seed)
        sort_keys = [F.desc("norm"), F.xxhash64("embedding"), "vec_id"]
        index = cls(
            with_row_number(
                _with_binary_codes(vectors, projection), sort_keys, "position"
            ),
            size,
            projection,
        )
        release(valid_embeddings)
        return index

    def search(
        self,
        queries: DataFrame,
        k: int,
        margin: float = 1.5,
        shard_values: int = 2**22,
        block_queries: int = 512,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` rows by inner product as ``query_id, rank, vec_id, score``.

        Queries use the same schema and validation as ``build`` and never match their own id. Scores are exact in
        double precision, and ties go to the smaller id. The radius grows until it covers the expected distance at
        the widest angle that could still enter the top ``k``, plus ``margin`` standard deviations. Each task holds
        about ``shard_values`` scalars and ``block_queries`` queries.
        """
        dim, bits = self.projection.shape
        # Bits beyond the number of dimensions may be redundant, so they do not reduce the variance of a distance.
        scaled_margin = margin / math.sqrt(min(bits, dim))
        rows_per_shard = max(1, shard_values // dim)

        def search_tile(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            empty_result = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            results = [
                empty_result,
                *(
                    _search_shard(shard, query_block, k, scaled_margin)
                    if len(shard) and len(query_block)
                    else ()
                ),
            ]
            return pa.table(
                list(map(np.concatenate, zip(*results))),
                ["query_id", "vec_id", "score"],
            )

        def search_wave(shards: range, active_queries: DataFrame) -> DataFrame:
            blocks = range(max(1, math.ceil(active_queries.count() / block_queries)))
            index_rows = self.rows.filter(
                F.col("position").between(
                    shards.start * rows_per_shard, shards.stop * rows_per_shard - 1
                )
            )
            index_rows = index_rows.withColumn(
                "shard", F.floor(F.col("position") / rows_per_shard)
            )
            query_rows = active_queries.withColumn(
                "block", F.pmod(F.xxhash64("vec_id"), len(blocks))
            )
            index_rows = index_rows.withColumn("block", _explode_range(blocks))
            query_rows = query_rows.withColumn("shard", _explode_range(shards))
            tiles = index_rows.groupBy("shard", "block").cogroup(
                query_rows.groupBy("shard", "block")
            )
            return tiles.applyInArrow(search_tile, _HITS)

        encoded_queries = _with_binary_codes(
            _get_valid_embeddings(queries).filter(F.size("embedding") == dim),
            self.projection,
        )
        active_queries = materialize_with_cleanup(
            encoded_queries.withColumn("floor", F.lit(-math.inf))
        )
        top_hits = queries.sparkSession.createDataFrame(
            [], f"{_HITS}, place int"
        ).limit(0)
        for shards in _shard_waves(math.ceil(self.size / rows_per_shard)):
            if shards.start:
                max_norm = self.rows.filter(
                    F.col("position") == shards.start * rows_per_shard
                ).first()["norm"]
                previous, active_queries = active_queries, materialize_with_cleanup(
                    _filter_active_queries(
                        active_queries, top_hits.filter(F.col("place") == k), max_norm
                    )
                )
                release(previous)
            if active_queries.isEmpty():
                break
            hits = search_wave(shards, active_queries).union(top_hits.drop("place"))
            previous = top_hits
            top_hits = materialize_with_cleanup(
                top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
            )
            release(previous)
        release(active_queries)
        return top_hits.select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )


def _shard_waves(n_shards: int) -> Iterator[range]:
    """Yield consecutive shard ranges, each multiplying the total number searched by ``_WAVE_GROWTH``."""
    wave = range(min(1, n_shards))
    while wave:
        yield wave
        wave = range(wave.stop, min(_WAVE_GROWTH * wave.stop, n_shards))


def _explode_range(values: range) -> Column:
    return F.explode(
        F.sequence(F.lit(values.start).cast("bigint"), F.lit(values.stop - 1))
    )


def _filter_active_queries(
    queries: DataFrame, kth_hits: DataFrame, max_norm: float
) -> DataFrame:
    """Raise ``floor`` to each query's k-th best score and keep queries where a vector of ``max_norm`` could reach it."""
    thresholds = kth_hits.select(F.col("query_id").alias("vec_id"), "score")
    updated = (
        queries.join(thresholds, "vec_id", "left")
        .withColumn("floor", F.coalesce("score", "floor"))
        .drop("score")
    )
    return updated.filter(F.col("floor") <= F.col("norm") * max_norm * _ROUNDING)


def _with_binary_codes(vectors: DataFrame, projection: np.ndarray) -> DataFrame:
    """Add the ``norm`` of ``embedding`` and its ``code``, the packed sign bits under ``projection``."""

    @F.arrow_udf("binary")
    def binary_code(embeddings: pa.Array) -> pa.Array:
        return binary_array(
            np.packbits(_to_matrix(embeddings) @ projection > 0, axis=1)
        )

    as_double = F.col("embedding").cast("array<double>")
    return vectors.withColumns(
        {"norm": F.sqrt(dot(as_double, as_double)), "code": binary_code("embedding")}
    )


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, vectors and code substrings as NumPy arrays."""
    codes = (
        text_bytes(rows["code"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(rows), -1)
    )
    return (
        rows["vec_id"].to_numpy(),
        _to_matrix(rows["embedding"].combine_chunks()),
        codes,
    )


def _hamming_radius(min_cosine: float, bits: int, scaled_margin: float) -> int:
    """Return the Hamming search radius for vectors whose cosine similarity to the query is at least ``min_cosine``."""
    if min_cosine <= 0:
        return bits
    # The probability that a sign bit differs is the angle between the vectors divided by pi.
    p_mismatch = math.acos(min(min_cosine, 1)) / math.pi
    return min(
        bits,
        int(
            bits
            * (p_mismatch + scaled_margin * math.sqrt(p_mismatch * (1 - p_mismatch)))
        ),
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, scaled_margin: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each query, yield the query id, vector id and score arrays of the top hits that meet its threshold."""
    ids, vectors, codes = _unpack(shard.sort_by("position"))
    # Ties go to the smaller id, so among identical vectors only the first k, excluding the query, can be in the top k.
    is_eligible = ranges(0, np.diff(run_offsets(*vectors.T))) <= k
    ids = ids[is_eligible]
    vectors = vectors[is_eligible]
    codes = codes[is_eligible]
    index = SubstringTables(codes)
    max_norm = shard["norm"].to_numpy().max()
    bits = index.tables * _SUBSTRING_BITS
    thresholds = query_block["floor"].to_numpy()
    upper_bounds = query_block["norm"].to_numpy() * max_norm
    for query_id, query, code, threshold, upper_bound in zip(
        *_unpack(query_block), thresholds, upper_bounds
    ):
        ball = HammingBall(index, code)
        top_ids = ids[:0]
        top_scores = np.empty(0)
        while ball.radius < (
            target_radius := _hamming_radius(
                threshold / upper_bound, bits, scaled_margin
            )
        ):
            rows = ball.widen(min(ball.radius + index.tables, target_radius))
            scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
            is_hit = (scores >= threshold) & (ids[rows] != query_id)
            top_ids, top_scores = _top_k(
                np.append(top_ids, ids[rows[is_hit]]),
                np.append(top_scores, scores[is_hit]),
                k,
            )
            if len(top_ids) == k:
                threshold = top_scores[-1]
        yield np.full(len(top_ids), query_id), top_ids, top_scores


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores by descending score, breaking ties by ascending id."""
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
