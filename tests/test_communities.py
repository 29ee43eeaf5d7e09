"""Test that co-locating communities in factor model blocks reduces shuffles without changing results."""

import pytest

from tallyrec.execution import materialize
from tallyrec.operators.factorization import AlsSettings, FactorPredictor
from tallyrec.operators.ratings import RatingMeans, prune_by_support, with_salt_columns
from tests.comparison import assert_rows_equal
from tests.samples import random_ratings, ratings
from tests.test_placement import NO_BROADCAST_CONF, get_shuffle_row_counts


def make_community_ratings(spark, num_communities):
    """Generate ratings for 1,200 users, each rating about half of their community's 20 items and a shared hot item."""
    item_expr = f"if(id % 21 = 20, 'hot', string(id div 21 % {num_communities} * 20 + id % 21)) item_id"
    df = spark.range(1200 * 21).filter("xxhash64(id) > 0 OR id % 21 = 20")
    return materialize(
        df.selectExpr(
            "string(id div 21) user_id", item_expr, "1d + pmod(hash(id), 5) rating"
        )
    )


def test_salted_pruning_matches_unsalted_with_one_shuffle_per_side(spark, configure):
    rows = random_ratings(3, users=40, items=25, rows=130) + [
        (f"u{user}", "hot", 4.0) for user in range(40)
    ]
    train_df = materialize(
        ratings(spark, rows + [("busy", "own", 2.0)] * 30).repartition(16)
    )
    configure(NO_BROADCAST_CONF)
    pruned_df = prune_by_support(with_salt_columns(train_df, 20), 3).select(
        *train_df.columns
    )
    assert sorted(pruned_df.collect()) == sorted(
        prune_by_support(train_df, 3).collect()
    )
    assert get_shuffle_row_counts(pruned_df) == [200, 200]


def test_fallback_means_are_computed_from_pruned_ratings(spark):
    train_df = ratings(
        spark, random_ratings(4, users=40, items=25, rows=160) + [("u1", "i1", 5.0)] * 3
    )
    actual = FactorPredictor.fit(train_df, settings=AlsSettings(iterations=1)).known
    expected = RatingMeans.of(prune_by_support(train_df, 3))
    for name in ("users", "items", "overall"):
        assert_rows_equal(getattr(actual, name), getattr(expected, name).collect())
