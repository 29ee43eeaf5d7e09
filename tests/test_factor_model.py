"""Tests for the ALS factor model: least-squares optimality, held-out predictions and exact top-k search."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrec.jobs import models
from tallyrec.operators.factorization import (
    AlsSettings,
    fit_factor_models,
    model_based_cf,
)
from tallyrec.plans import inputs, ratings_sql
from tests.comparison import assert_rows_equal, run_sql
from tests.samples import random_ratings, ratings


@pytest.fixture(scope="module")
def saved(spark, data_dir):
    store = inputs.create_scratch_store(spark)
    models.train_factor_model(inputs.train(spark, data_dir), store)
    return store


@pytest.fixture(scope="module")
def model(saved):
    return models.load_factor_model(saved)


def collect_vectors(factors_df):
    return {row[0]: np.array(row["features"]) for row in factors_df.collect()}


def solve_factors(rows, fixed_factors, reg=0.3):
    observations = defaultdict(list)
    for entity_id, fixed_id, rating in rows:
        observations[entity_id].append((*fixed_factors[fixed_id], rating))
    factors = {}
    for entity_id, values in observations.items():
        x = np.array(values)[:, :-1]
        y = np.array(values)[:, -1]
        factors[entity_id] = np.linalg.solve(
            x.T @ x + reg * len(y) * np.eye(x.shape[1]), x.T @ y
        )
    return factors


def regularized_loss(rows, users, items):
    return sum(
        (r - users[u] @ items[i]) ** 2
        + 0.3 * (users[u] @ users[u] + items[i] @ items[i])
        for u, i, r in rows
    )


def assert_matches_brute_force(result_df, queries, candidates, excluded, k):
    """Assert that scores match brute-force search at every rank and belong to distinct, non-excluded candidates."""
    rankings = defaultdict(dict)
    for query, rank, candidate, score in result_df.collect():
        assert (query, candidate) not in excluded
        assert score == pytest.approx(queries[query] @ candidates[candidate], abs=1e-9)
        rankings[query][candidate] = (rank, score)
    for query, vector in queries.items():
        scores = sorted(
            (
                vector @ v
                for candidate_id, v in candidates.items()
                if (query, candidate_id) not in excluded
            ),
            reverse=True,
        )
        expected = np.array(list(enumerate(scores[:k], 1)))
        assert np.array(sorted(rankings[query].values())) == pytest.approx(
            expected, abs=1e-9
        )


def test_saved_factors_are_near_optimal_for_pruned_ratings(model, data_dir):
    pruned_rows = [
        row[:3] for row in run_sql(ratings_sql.PRUNE_BY_SUPPORT, data_dir).fetchall()
    ]
    users = collect_vectors(model.users)
    items = collect_vectors(model.items)
    assert (users.keys(), items.keys()) == (
        {row[0] for row in pruned_rows},
        {row[1] for row in pruned_rows},
    )
    assert model.users.agg(F.sum("n")).first()[0] == len(pruned_rows)
    fitted_loss = regularized_loss(pruned_rows, users, items)
    assert (
        regularized_loss(pruned_rows, solve_factors(pruned_rows, items), items)
        > 0.99 * fitted_loss
    )
    assert (
        regularized_loss(
            pruned_rows,
            users,
            solve_factors([(i, u, r) for u, i, r in pruned_rows], users),
        )
        > 0.99 * fitted_loss
    )


def test_factors_are_invariant_to_partitioning_and_hot_key_salting(spark, configure):
    rows = (
        random_ratings(5, users=30, items=8, rows=120)
        + [(f"u{user}", "hot", 4.0) for user in range(30)] * 2
    )
    [baseline_model] = fit_factor_models(
        ratings(spark, rows), AlsSettings(iterations=4)
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    [salted_model] = fit_factor_models(
        ratings(spark, rows[::-1]).repartition(5),
        AlsSettings(iterations=4),
        slice_rows=4,
    )
    assert_rows_equal(salted_model.users, baseline_model.users.collect())
    assert_rows_equal(salted_model.items, baseline_model.items.collect())
    optimal_factors = solve_factors(rows, collect_vectors(salted_model.items))
    assert_rows_equal(
        salted_model.users.drop("n"),
        [(user, vector.tolist()) for user, vector in optimal_factors.items()],
    )


def test_each_additional_iteration_updates_item_factors_once(spark):
    rows = random_ratings(7, users=30, items=12, rows=150) + [
        (f"u{user}", "hot", 3.3) for user in range(30)
    ]
    rows += [("busy", item, 2.0) for item in {row[1] for row in rows}] * 2
    fitted_models = fit_factor_models(
        ratings(spark, rows),
        *(AlsSettings(iterations=n) for n in (1, 2, 3, 4)),
        slice_rows=20,
    )
    for prev_model, next_model in zip(fitted_models, fitted_models[1:]):
        optimal_factors = solve_factors(
            [(item, user, rating) for user, item, rating in rows],
            collect_vectors(prev_model.users),
        )
        assert_rows_equal(
            next_model.items.drop("n"),
            [(item, vector.tolist()) for item, vector in optimal_factors.items()],
        )


def test_recommendations_match_brute_force_top_ten(spark, model, data_dir):
    train_df = inputs.train(spark, data_dir)
    rated_pairs = {row[:2] for row in train_df.collect()}
    assert_matches_brute_force(
        model.recommend(train_df),
        collect_vectors(model.users),
        collect_vectors(model.items),
        rated_pairs,
        10,
    )


def test_similar_items_match_brute_force_top_five(model):
    unit_vectors = {
        item: vector / np.linalg.norm(vector)
        for item, vector in collect_vectors(model.items).items()
    }
    assert_matches_brute_force(
        model.similar_items(),
        unit_vectors,
        unit_vectors,
        {(item, item) for item in unit_vectors},
        5,
    )


def test_scores_pairs_using_only_saved_model(spark, saved, model, tmp_path):
    (user, user_vector), (item, item_vector) = min(
        collect_vectors(model.users).items()
    ), min(collect_vectors(model.items).items())
    (tmp_path / "pairs.csv").write_text(
        f"who,what\n{user},{item}\n{user},{item}\n{user},new\n,{item}\n"
    )
    assert_rows_equal(
        models.score_pairs(
            spark, saved.path, str(tmp_path / "pairs.csv"), str(tmp_path)
        ),
        [
            (
                user,
                item,
                True,
                user_vector.tolist(),
                item_vector.tolist(),
                float(user_vector @ item_vector),
            ),
            (user, "new", False, user_vector.tolist(), None, None),
        ],
    )


def test_add_new_users_fits_optimal_factors_and_is_idempotent(spark, model, store):
    models.save_factor_model(model, store)
    users = collect_vectors(model.users)
    items = collect_vectors(model.items)
    item_a, item_b = sorted(items)[:2]
    eligible_rows = [
        ("new", item_a, 5.0),
        ("new", item_a, 4.0),
        ("new", item_b, 1.0),
        ("newer", item_b, 3.0),
    ]
    new_ratings_df = ratings(
        spark,
        [
            *eligible_rows,
            ("new", "unknown", 1.0),
            ("lost", "unknown", 1.0),
            (min(users), item_a, 1.0),
        ],
    )
    optimal_factors = solve_factors(eligible_rows, items)
    expected = [
        ("new", 3, optimal_factors["new"].tolist()),
        ("newer", 1, optimal_factors["newer"].tolist()),
    ]
    assert_rows_equal(models.add_new_users(new_ratings_df, store), expected)
    assert_rows_equal(models.add_new_users(new_ratings_df, store), [])
    assert models.load_factor_model(store).users.count() == len(users) + 2


def test_loading_missing_model_raises(store):
    with pytest.raises(FileNotFoundError, match="No model"):
        models.load_factor_model(store)


def test_cold_start_falls_back_to_means_of_pruned_ratings(spark):
    train_df = ratings(
        spark,
        [
            ("u", "a", 5.0),
            ("u", "b", 4.0),
            ("v", "a", 2.0),
            ("v", "b", 1.0),
            ("rare", "a", 1.0),
        ],
    )
    test_df = ratings(spark, [("rare", "a", 1.0), ("u", "z", 1.0), ("rare", "z", 1.0)])
    predictions_df = model_based_cf(
        train_df, test_df, threshold=1, settings=AlsSettings(iterations=1)
    )
    assert_rows_equal(
        predictions_df.select("segment", "prediction"),
        [("new_user", 3.5), ("new_item", 4.5), ("new_both", 3.0)],
    )
    assert_rows_equal(
        model_based_cf(train_df, test_df, threshold=9).select("segment", "prediction"),
        [("new_both", 2.6)] * 3,
    )
