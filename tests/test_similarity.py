"""Check co-rating sums against a brute-force reference, with slices small enough to cover every hot-key code path."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyrec.jobs.similarity_table import build_similarity, refresh_similarity
from tallyrec.operators import co_rating, similarity
from tallyrec.operators.neighbourhood import item_based_cf
from tallyrec.operators.ratings import rating_cells
from tallyrec.operators.sampling import sample_per_user
from tests.comparison import assert_rows_equal
from tests.samples import (
    make_event,
    events,
    make_df,
    pairings,
    pearson,
    random_ratings,
    ratings,
)

HOT_USER_RATINGS = [
    (user, f"i{item}", float(1 + item * len(user) % 5))
    for user in ("hot", "hotter")
    for item in range(24)
]
ROWS = (
    random_ratings(1, users=25, items=20, rows=130)
    + HOT_USER_RATINGS
    + [("hot", "i3", 2.0)] * 3
)


@pytest.mark.parametrize(
    ("min_shared", "diagonal"), [(1, True), (1, False), (2, True), (4, False)]
)
def test_co_rating_sums_are_exact_with_tiling_and_hot_keys(spark, min_shared, diagonal):
    cells = rating_cells(ratings(spark, ROWS)).checkpoint()
    sums = co_rating.co_rating_sums(
        cells,
        "user_id",
        "item_id",
        similarity.pearson_terms,
        min_shared=min_shared,
        diagonal=diagonal,
        slice_size=4,
    )
    expected = [
        (
            i,
            j,
            n_shared,
            len(paired),
            sum(x for _, x, _ in paired),
            sum(y * y for *_, y in paired),
            pearson(paired),
        )
        for (i, j), paired in pairings(ROWS).items()
        if (i < j or diagonal and i == j)
        and (n_shared := len({user for user, *_ in paired})) >= min_shared
    ]
    extra_cols = "n_shared", "pairings", "sum_x", "sum_yy"
    assert_rows_equal(
        similarity.with_weights(sums, cells, "user_id", "item_id", *extra_cols),
        expected,
    )


def test_dominant_users_do_not_cause_pair_explosion(spark):
    # A naive self-join would generate five billion item pairs for each of the two bots.
    bots = spark.range(200_000).selectExpr(
        "concat('bot', id % 2)", "concat('i', id)", "cast(id % 5 + 1 as double)"
    )
    extra_rows = [
        ("u", "i0", 5.0),
        ("u", "i2", 1.0),
        ("bot0", "i1", 1.0),
        ("bot0", "i3", 1.0),
    ]
    weights = similarity.item_weights(
        rating_cells(ratings(spark, extra_rows).union(bots)).checkpoint()
    )
    expected = [
        ("i0", "i2", -1.0, 2),
        ("i1", "i3", 1.0, 2),
        *((f"i{item}", f"i{item}", 1.0, 2) for item in range(4)),
    ]
    assert_rows_equal(weights.filter("item_id <= neighbour_id"), expected)


def test_zero_weights_are_exact_despite_floating_point_rounding(spark):
    rows = random_ratings(2, users=9, items=8, rows=45, stars=(0.1, 3.3, 4.7))
    rows += [(f"u{user}", "flat", 3.3) for user in range(9)]
    matrix = similarity.item_similarity(rating_cells(ratings(spark, rows)))
    expected = [
        (*ids, len(paired), pearson(paired), pearson(paired) == 0)
        for ids, paired in pairings(rows).items()
    ]
    assert_rows_equal(
        matrix.select("item_i", "item_j", "n_common", "weight", F.col("weight") == 0),
        expected,
    )


def replicate_rows(spark, copies, *rows):
    """Return a ratings DataFrame with each row repeated ``copies`` times."""
    row_structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return (
        spark.range(copies)
        .select(F.inline(row_structs))
        .toDF("user_id", "item_id", "rating")
    )


@pytest.mark.parametrize("copies", [100_000, 10_000_000])
def test_variance_is_numerically_stable_with_many_duplicates(spark, copies):
    train = replicate_rows(spark, copies, ("bot", "a", 5.0), ("bot", "b", 5.0))
    train = train.union(
        ratings(spark, [("v", "a", 4.0), ("v", "b", 4.0)] + [("v", "c", 3.0)] * 71)
    )
    assert_rows_equal(
        item_based_cf(train, ratings(spark, [("v", "a", 1.0)])),
        [("v", "a", 1.0, "warm", 4.0)],
    )


def test_ill_conditioned_weights_are_accurate_for_items_users_and_refresh(spark, store):
    extra_rows = [
        ("v", "a", 1.1),
        ("v", "b", 2.2),
        ("w", "a", 4.4),
        ("w", "b", 1.1),
        ("x", "a", 2.2),
    ]
    train = replicate_rows(
        spark,
        1_000_000,
        ("bot", "a", 3.3),
        ("bot", "b", 3.3),
        ("rival", "a", 1.0),
        ("rival", "c", 1.0),
    )
    build_similarity(train.union(ratings(spark, extra_rows)), store, threshold=0)
    refreshed = refresh_similarity(events(spark, [make_event(1, "x", "b", 2.2)]), store)
    cells = rating_cells(
        train.union(ratings(spark, [*extra_rows, ("x", "b", 2.2)]))
    ).checkpoint()
    peers = similarity.user_peers(
        cells.toDF("item_id", "user_id", *cells.columns[2:]), min_items=4
    )
    for pairs in (similarity.item_similarity(cells), refreshed, peers):
        weights = {row[:2]: row["weight"] for row in pairs.collect()}
        assert weights["a", "b"] == pytest.approx(1 / 6, abs=1e-7)


def test_pearson_steps_match_hand_computed_values(spark):
    rows = [
        ("u", "a", 5.0),
        ("u", "a", 3.0),
        ("u", "b", 4.0),
        ("v", "a", 1.0),
        ("v", "b", 1.0),
        ("w", "a", 2.0),
    ]
    train = ratings(spark, [*rows, ("u", "c", 1.0)])
    pairs = make_df(
        spark, [("b", "a"), ("a", "b"), ("a", "unknown")], "one string, other string"
    )
    shared_df = co_rating.shared_cells(
        pairs, rating_cells(train), "user_id", "item_id"
    ).checkpoint()
    sums = co_rating.sum_terms(shared_df, similarity.pearson_terms)
    assert_rows_equal(
        sums, [("a", "b", 2, 3.0, 9.0, 9.0, 35.0, 33.0, 33.0, 1.0, 5.0, 1.0, 4.0)]
    )
    assert_rows_equal(
        similarity.pair_means(sums).select("mean_i", "mean_j"), [(3.0, 3.0)]
    )
    assert_rows_equal(similarity.pair_moments(shared_df), [("a", "b", 6.0, 8.0, 6.0)])
    expected_centered = [
        ("a", "b", 2.0, 1.0, 1),
        ("a", "b", 0.0, 1.0, 1),
        ("a", "b", -2.0, -2.0, 1),
    ]
    assert_rows_equal(similarity.center_pairs(pairs, train), expected_centered)


def test_adjusted_cosine_is_invariant_to_user_bias(spark):
    rows = random_ratings(3, users=8, items=6, rows=40) + [
        ("even", item, 3.0) for item in ("x", "y", "z")
    ]
    shifted = [(user, item, rating + 0.1 * len(user)) for user, item, rating in rows]
    baseline = similarity.adjusted_cosine(rating_cells(ratings(spark, rows))).collect()
    assert ("x", "y", 1, 0.0) in baseline
    assert_rows_equal(
        similarity.adjusted_cosine(rating_cells(ratings(spark, shifted))), baseline
    )


@pytest.mark.parametrize("long_list", [3, 1000])
def test_neighbour_ratings_are_independent_of_join_strategy(spark, long_list):
    by_user = sorted({(user, item) for user, item, _ in ROWS})
    by_item = [
        (f"i{item}", f"i{neighbour}")
        for item in range(19)
        for neighbour in range(item, 24, 1 + item % 7)
    ]
    targets = [
        (user, item)
        for user, item, _ in random_ratings(4, 25, 20, 60) + HOT_USER_RATINGS
    ]
    result = co_rating.neighbour_ratings(
        make_df(spark, targets, "user_id string, item_id string"),
        make_df(spark, by_user, "user_id string, neighbour_id string"),
        make_df(spark, by_item, "item_id string, neighbour_id string"),
        long_list,
    )
    expected = {
        (u, i, n)
        for u, i in targets
        for rater, n in by_user
        if rater == u and (i, n) in by_item
    }
    assert_rows_equal(result.select("user_id", "item_id", "neighbour_id"), expected)


def test_sample_is_uniform_over_rows_and_independent_of_partitioning(spark):
    user_rows = [("copied", 5.0)] * 6 + [(f"single{i}", 3.0) for i in range(6)]
    df = ratings(
        spark,
        [(f"u{user}", *row) for user in range(600) for row in user_rows]
        + [("light", "x", 1.0)] * 2,
    )
    sample = sample_per_user(df, 4).collect()
    assert Counter(row.user_id for row in sample) == {
        "light": 2,
        **{f"u{user}": 4 for user in range(600)},
    }
    counts = Counter(row.item_id for row in sample)
    assert counts["copied"] == pytest.approx(1200, abs=80) and counts[
        "single0"
    ] == pytest.approx(200, abs=45)
    assert_rows_equal(sample_per_user(df.repartition(5), 4), sample)
