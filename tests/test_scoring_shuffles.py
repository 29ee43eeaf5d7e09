"""Scoring shuffles the input rows once by user and once by item."""

from tallyrec.operators.cold_start import cold_start_fallback
from tallyrec.operators.factorization import FactorPredictor
from tallyrec.operators.ratings import RatingMeans
from tests.comparison import assert_rows_equal
from tests.test_list_shuffles import make_ratings_df
from tests.test_pair_homes import make_factor_model
from tests.test_placement import NO_BROADCAST_CONF, get_shuffle_row_counts


def test_mean_and_factor_lookups_share_shuffles(spark, configure):
    means = RatingMeans.of(make_ratings_df(spark))
    model = make_factor_model(means)
    pairs_df = spark.range(1000).selectExpr(
        "string(nullif(id % 333, 5)) user_id", "string(nullif(id % 47, 5)) item_id"
    )
    reference_df = model.predict(cold_start_fallback(pairs_df, means))
    expected_df = reference_df.selectExpr(
        *reference_df.columns[:-1], "coalesce(prediction, fallback) prediction"
    )
    configure(NO_BROADCAST_CONF)
    scored_df = FactorPredictor(model, means).score(pairs_df)
    assert (
        scored_df.dtypes == expected_df.dtypes
        and len({row["segment"] for row in scored_df.collect()}) == 4
    )
    assert get_shuffle_row_counts(scored_df).count(1000) == 2
    assert_rows_equal(scored_df, expected_df.collect())
