"""Fold-in computes factor vectors for new users with one shuffle per step."""

from pyspark.sql import functions as F

from tallyrec.operators.ratings import RatingMeans
from tests.comparison import assert_rows_equal
from tests.samples import ratings
from tests.test_factor_model import solve_factors, collect_vectors
from tests.test_list_shuffles import make_ratings_df
from tests.test_pair_homes import make_factor_model
from tests.test_placement import NO_BROADCAST_CONF, get_shuffle_row_counts


def test_fold_in_does_not_reshuffle_known_users_or_new_ratings(spark, configure):
    model = make_factor_model(RatingMeans.of(make_ratings_df(spark)))
    new_ratings = [(f"new{i % 7}", str(i % 20), 1.0 + i % 3) for i in range(200)]
    configure(NO_BROADCAST_CONF)
    factors_df = model.fold_in(ratings(spark, [*new_ratings, ("7", "1", 5.0)]))
    assert len(factors_df.collect()) == 7 and get_shuffle_row_counts(factors_df)[
        :-1
    ] == [300, 201, 200, 40]
    expected = solve_factors(new_ratings, collect_vectors(model.items))
    assert_rows_equal(
        factors_df.drop("n"),
        [(user, vector.tolist()) for user, vector in expected.items()],
    )
    assert factors_df.agg(F.sum("n")).first()[0] == 200
