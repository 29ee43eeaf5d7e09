"""Each pair is fully aggregated within one task, so no partial sums are shuffled."""

import pytest

from tallyrec.execution import materialize
from tallyrec.operators import co_rating
from tallyrec.operators.factorization import AlsSettings, FactorModel
from tallyrec.operators.ratings import RatingMeans, rating_cells
from tallyrec.operators.similarity import pearson_terms
from tests.test_list_shuffles import make_ratings_df
from tests.test_placement import (
    NO_BROADCAST_CONF,
    make_clustered_ratings,
    get_shuffle_row_counts,
)


def compute_pearson_sums(cells_df, **options):
    return co_rating.co_rating_sums(
        cells_df, "user_id", "item_id", pearson_terms, **options
    )


def make_factor_model(means):
    factor_dfs = (
        df.selectExpr(df.columns[0], "n", "array(total) features")
        for df in (means.users, means.items)
    )
    return FactorModel(*factor_dfs, AlsSettings(rank=1))


def test_no_partial_sums_are_shuffled(spark, monkeypatch, configure):
    cells_df = materialize(
        rating_cells(make_clustered_ratings(spark).toDF("item_id", "user_id", "rating"))
    )
    expected = sorted(compute_pearson_sums(cells_df).collect())
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(co_rating, "PRODUCTS_PER_TASK", 6000)
    actual_df = compute_pearson_sums(
        co_rating.with_locality_keys(cells_df, "user_id", "item_id")
    )
    assert sorted(actual_df.collect()) == expected
    assert (
        get_shuffle_row_counts(actual_df)[0] <= cells_df.count() < 0.6 * len(expected)
    )


@pytest.mark.parametrize("diagonal", [False, True])
def test_sums_are_complete_with_hot_item_sliced_user_and_capped_partition_assignments(
    spark, monkeypatch, diagonal
):
    hot_item_df = spark.range(240).selectExpr("string(id)", "'55 hot'", "1d + id % 4")
    hot_user_df = spark.range(100, 160).selectExpr(
        "'busy'", "string(id)", "1d + id % 5"
    )
    cells_df = materialize(
        rating_cells(
            make_clustered_ratings(spark).union(hot_item_df).union(hot_user_df)
        )
    )
    expected = sorted(compute_pearson_sums(cells_df, diagonal=diagonal).collect())
    for name, value in {
        "PRODUCTS_PER_TASK": 2000,
        "SLICE_SIZE": 14,
        "_MOST_HOMES": 90,
    }.items():
        monkeypatch.setattr(co_rating, name, value)
    assert (
        sorted(
            compute_pearson_sums(
                co_rating.with_locality_keys(cells_df, "user_id", "item_id"),
                diagonal=diagonal,
            ).collect()
        )
        == expected
    )


def test_small_batch_prediction_does_not_shuffle_unused_factors(spark, configure):
    train_df = make_ratings_df(spark)
    model = make_factor_model(RatingMeans.of(train_df))
    batch_df = train_df.filter("user_id = '7'")
    configure(NO_BROADCAST_CONF)
    predictions_df = model.sieved_for(batch_df).predict(batch_df)
    assert sorted(predictions_df.collect()) == sorted(model.predict(batch_df).collect())
    assert get_shuffle_row_counts(predictions_df)[0] == 10
