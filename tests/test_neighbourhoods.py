"""Test neighbour lists and predictions against a pure Python reference, using data that triggers every cutoff.

Users come in groups of two and items in groups of three with identical ratings, forcing ties at the cutoffs.
"""

import random
from collections import defaultdict
from itertools import permutations
from statistics import fmean

import pytest

from tallyrec.operators import baselines, similarity
from tallyrec.operators.neighbourhood import (
    ItemModel,
    build_pruned_cells,
    user_based_cf,
)
from tests.comparison import assert_rows_equal
from tests.samples import pairings, pearson, random_ratings, ratings


def make_cloned_ratings():
    rng = random.Random(3)
    cells = [
        (user, item) for user in range(9) for item in range(17) if rng.random() < 0.7
    ]
    base_rows = [
        (u, i, 1.0 + (u % 3 + i % 3 + (rng.random() < 0.3)) % 5)
        for u, i in cells + cells[::9]
    ]
    return [
        (f"u{user}{a}", f"i{item}{b}", rating)
        for user, item, rating in base_rows
        for a in "ab"
        for b in "xyz"
    ]


TRAIN = make_cloned_ratings()
TEST = [
    (f"u{user}a", f"i{item}y", 3.0) for user in range(9) for item in range(0, 17, 2)
]

BOT_RATINGS = {
    "alike": [
        (f"bot{bot}", f"i{item}", 1.0 + item * (bot + 2) % 5)
        for bot in range(2)
        for item in range(40)
    ],
    "apart": [(f"bot{item % 9}", f"i{item}", 1.0 + item % 5) for item in range(9 * 20)],
    "tangled": [
        (f"bot{user}", item, rating)
        for user, item, rating in random_ratings(7, users=6, items=45, rows=170)
    ],
}


def group_by_key(rows, width=1):
    """Group rows by their first ``width`` columns, keeping the remaining columns as values."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[0] if width == 1 else row[:width]].append(row[width:])
    return groups


def compute_pair_weights(rows):
    """Return (first ID, second ID, Pearson weight, co-rating count, shared group count) for each pair."""
    return [
        (
            *pair,
            pearson(co_ratings),
            len(co_ratings),
            len({group for group, *_ in co_ratings}),
        )
        for pair, co_ratings in pairings(rows).items()
    ]


def first(rows, k, sort_key, width=1):
    """Yield the top ``k`` rows per group, with the rank after the group key. Break ties by ascending ID."""
    for key, group_rows in group_by_key(rows, width).items():
        ranked = sorted(group_rows, key=lambda row: (*sort_key(*row[1:]), row[0]))
        yield from (
            (*([key] if width == 1 else key), rank, *row)
            for rank, row in enumerate(ranked[:k], 1)
        )


def average(weighted_values, default=None):
    total_weight = sum(abs(weight) for _, weight in weighted_values)
    return (
        sum(value * weight for value, weight in weighted_values) / total_weight
        if total_weight
        else default
    )


def on_scale(value):
    return None if value is None else min(max(value, 1.0), 5.0)


def filter_similar_pairs(weights):
    return [
        (i, j, round(w, 9), n)
        for i, j, w, n, _ in weights
        if i != j and n >= 5 and round(w, 9) > 0
    ]


def get_users_by_item(rows):
    return {
        item: set(users)
        for item, users in group_by_key((item, user) for user, item, _ in rows).items()
    }


def expected_also_rated(rows):
    users_by_item = get_users_by_item(rows)
    pair_counts = (
        (i, j, len(users_by_item[i] & users_by_item[j]))
        for i, j in permutations(users_by_item, 2)
    )
    co_rated_pairs = [
        (i, j, n, n / len(users_by_item[i])) for i, j, n in pair_counts if n >= 2
    ]
    return first(co_rated_pairs, 5, lambda n, _: [-n])


@pytest.fixture(scope="module")
def weights():
    return compute_pair_weights(TRAIN)


def test_item_predictions_and_explanations_match_reference(spark, weights):
    model = ItemModel.fit(ratings(spark, TRAIN), threshold=0)
    test_df = ratings(spark, TEST)
    w = defaultdict(float, {row[:2]: row[2] for row in weights})
    ratings_by_user = group_by_key(TRAIN)
    cells = group_by_key(
        (*pair, fmean(r for (r,) in values))
        for pair, values in group_by_key(TRAIN, 2).items()
    )
    item_means = {
        item: fmean(r for _, i, r in TRAIN if i == item)
        for item in get_users_by_item(TRAIN)
    }
    neighbours = [
        (u, i, j, round(w[i, j], 9), r)
        for u, i, _ in TEST
        for j, r in cells[u]
        if round(w[i, j], 9)
    ]
    assert_rows_equal(
        model.explain(test_df),
        first(neighbours, 3, lambda weight, _: [-abs(weight)], width=2),
    )

    positive_neighbours = [row for row in neighbours if row[3] > 0 and row[1] != row[2]]
    top_neighbours = group_by_key(
        first(positive_neighbours, 20, lambda weight, _: [-weight], width=2), 2
    )
    assert max(map(len, group_by_key(positive_neighbours, 2).values())) > 25
    weighted_ratings = {
        (u, i): [(r, weight) for *_, weight, r in top_neighbours[u, i]]
        for u, i, _ in TEST
    }
    expected = [
        (
            u,
            i,
            r,
            len(weighted_ratings[u, i]),
            on_scale(average(weighted_ratings[u, i])),
        )
        for u, i, r in TEST
    ]
    assert_rows_equal(model.predict_nearest(test_df), expected)

    offsets = {
        (u, i): average(
            [(r - item_means[j], w[i, j]) for j, r in ratings_by_user[u] if j != i], 0
        )
        for u, i, _ in TEST
    }
    assert_rows_equal(
        model.predict_centred(test_df),
        [(u, i, r, on_scale(item_means[i] + offsets[u, i])) for u, i, r in TEST],
    )


def test_user_neighbours_and_predictions_match_reference(spark):
    user_weights = compute_pair_weights(
        [(item, user, rating) for user, item, rating in TRAIN]
    )
    neighbours = [
        (u, v, round(w, 9), n_shared)
        for u, v, w, _, n_shared in user_weights
        if u != v and n_shared >= 5 and w > 1e-9
    ]
    train_df = ratings(spark, TRAIN)
    assert max(map(len, group_by_key(neighbours).values())) > 12
    actual_df = similarity.top_user_neighbours(
        similarity.user_peers(build_pruned_cells(train_df, 0))
    )
    assert_rows_equal(
        actual_df, first(neighbours, 10, lambda weight, n_shared: [-weight, -n_shared])
    )

    cells = group_by_key(TRAIN, 2)
    neighbours_by_user = group_by_key(neighbours)
    weighted_ratings = {
        (u, i): [(r, w) for v, w, _ in neighbours_by_user[u] for (r,) in cells[v, i]]
        for u, i, _ in TEST
    }
    expected = [
        (
            u,
            i,
            r,
            len(weighted_ratings[u, i]),
            on_scale(average(weighted_ratings[u, i])),
        )
        for u, i, r in TEST
    ]
    assert_rows_equal(
        user_based_cf(train_df, ratings(spark, TEST), threshold=0), expected
    )


def test_bias_baseline_matches_ten_regularized_iterations(spark):
    train_rows = random_ratings(8, users=12, items=9, rows=150)
    global_mean = fmean(row[2] for row in train_rows)
    biases = defaultdict(float)
    for keyed_rows in [
        [(item, user, rating) for user, item, rating in train_rows],
        train_rows,
    ] * 10:
        for key, group_rows in group_by_key(keyed_rows).items():
            biases[key] = sum(
                r - global_mean - biases[other_id] for other_id, r in group_rows
            ) / (len(group_rows) + 5)
    test_rows = random_ratings(9, users=14, items=11, rows=30)
    expected = [
        (u, i, r, on_scale(global_mean + biases[u] + biases[i]))
        for u, i, r in test_rows
    ]
    assert_rows_equal(
        baselines.bias_baseline(ratings(spark, train_rows), ratings(spark, test_rows)),
        expected,
    )
