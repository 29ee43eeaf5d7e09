"""Tests for multi-index hashing against a linear scan, and for nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from tallyrec.llm import neighbours
from tallyrec.llm.corpus import SCHEMAS
from tallyrec.llm.neighbours import (
    HammingBall,
    SubstringTables,
    VectorIndex,
    learn_projection,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import with_clashing_columns
from tests.samples import make_df


def embeddings(spark, rows):
    return make_df(spark, rows, SCHEMAS["embeddings"])


def test_probing_retrieves_exactly_the_codes_within_each_radius():
    rng = np.random.default_rng(0)
    flip_mask = rng.random((3000, 128)) < rng.random((3000, 1))
    codes = np.packbits(flip_mask ^ (rng.random(128) < 0.5), axis=1).view(np.uint16)
    distances = (flip_mask != flip_mask[0]).sum(axis=1)
    retrieved = []
    ball = HammingBall(SubstringTables(codes), codes[0])
    for radius in (*range(70), 95, 128):
        retrieved += ball.widen(radius).tolist()
        assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()
    assert len(retrieved) == len(codes)


def test_learned_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(1)
    sample = rng.normal(size=(12, 16)).repeat(50, axis=0) + 0.05 * rng.normal(
        size=(600, 16)
    )
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    rotation = learn_projection(sample, 16, seed=0)
    assert rotation.T @ rotation == pytest.approx(np.eye(16))
    assert np.abs(sample @ rotation).mean() > 1.1 * np.abs(sample).mean()


@pytest.mark.parametrize("shape", ["scattered", "clustered", "uneven"])
def test_recall_against_brute_force_across_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(2)
    vectors = {
        "scattered": rng.normal(size=(3000, 64)),
        "clustered": rng.normal(size=(30, 200)).repeat(100, axis=0)
        + 0.4 * rng.normal(size=(3000, 200)),
        "uneven": (rng.normal(size=(3000, 6)) + 1) * rng.lognormal(size=(3000, 1)),
    }[shape].astype(np.float32)
    vectors_df = embeddings(spark, enumerate(vectors))
    queries_df = vectors_df.where("vec_id % 20 = 0")
    results_df = VectorIndex.build(vectors_df).search(
        queries_df, 20, shard_values=vectors.size // 2, block_queries=90
    )
    dot_products = vectors.astype(float) @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    hits = 0
    for query_id, group in (
        results_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        assert (
            group["rank"].tolist() == list(range(1, 21))
            and group.score.is_monotonic_decreasing
        )
        assert group.score.tolist() == pytest.approx(
            dot_products[query_id, group.vec_id], rel=1e-12
        )
        hits += len(set(group.vec_id) & set(np.argsort(-dot_products[query_id])[:20]))
    assert hits >= 0.95 * 150 * 20


def test_handles_edge_case_rows_and_ties(spark):
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1, 1, 1]]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (1, [-1, 0]),
        (None, [9, 9]),
        *enumerate(invalid, 10),
    ]
    vectors_df = with_clashing_columns(
        embeddings(spark, rows), "code", "shard", "score"
    )
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_rows_equal(results_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])
    assert VectorIndex.build(embeddings(spark, [])).search(vectors_df, 20).isEmpty()


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors_df = embeddings(spark, [(n, [0.1, 0.7, 0.3]) for n in range(900)])
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 1"), 3, shard_values=600
    )
    assert_rows_equal(results_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


@pytest.mark.parametrize(
    ("unevenness", "waves"), [(0, 4), (2, 2)], ids=["unit", "uneven"]
)
def test_score_thresholds_prune_later_rounds_and_stop_at_low_norm_vectors(
    spark, monkeypatch, unevenness, waves
):
    rng = np.random.default_rng(3)
    k = 5
    num_shards = 40
    vectors = rng.normal(size=(4000, 16))
    vectors *= rng.lognormal(sigma=unevenness, size=(4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    candidate_counts, top_k = [], neighbours.top_k
    monkeypatch.setattr(
        neighbours,
        "top_k",
        lambda df, *args: candidate_counts.append(df.count()) or top_k(df, *args),
    )
    vectors_df = embeddings(spark, enumerate(vectors.astype(np.float32)))
    results_df = VectorIndex.build(vectors_df).search(
        vectors_df.where("vec_id < 50"), k, shard_values=vectors.size // num_shards
    )

    dot_products = vectors[:50] @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id, row in enumerate(dot_products)
        for vec_id in np.argsort(-row)[:k]
    }
    assert len(
        expected & set(results_df.select("query_id", "vec_id").collect())
    ) >= 0.95 * len(expected)
    assert (
        len(candidate_counts) <= waves
        and sum(candidate_counts) < len(expected) * num_shards / 3
    )
