"""Check that co-locating rating cells by user locality key reduces shuffling without changing results."""

from tallyrec.execution import materialize
from tallyrec.operators import co_rating
from tallyrec.operators.cold_start import warm_rows
from tallyrec.operators.neighbourhood import ItemModel
from tallyrec.operators.ratings import RatingMeans
from tests.comparison import assert_rows_equal
from tests.test_placement import (
    NO_BROADCAST_CONF,
    make_clustered_ratings,
    get_shuffle_row_counts,
)


def test_shared_cells_with_locality_keys_avoids_shuffling_expanded_rows(
    spark, monkeypatch, configure
):
    cells = make_clustered_ratings(spark)
    pairs = spark.range(2400).selectExpr(
        "string(id div 20) a", "string(id div 400 * 20 + id % 20) b"
    )
    expected = sorted(
        co_rating.shared_cells(pairs, cells, "user_id", "item_id").collect()
    )
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(co_rating, "PRODUCTS_PER_TASK", 100)
    shared_df = co_rating.shared_cells(
        pairs,
        co_rating.with_locality_keys(cells, "user_id", "item_id"),
        "user_id",
        "item_id",
    )
    assert sorted(shared_df.collect()) == expected
    assert get_shuffle_row_counts(shared_df)[0] <= cells.count() < len(expected) / 4

    monkeypatch.setattr(co_rating, "SLICE_SIZE", 12)
    keyed_cells = co_rating.with_locality_keys(cells, "user_id", "item_id")
    assert 0 < keyed_cells.dropna().count() < cells.count()
    assert (
        sorted(
            co_rating.shared_cells(pairs, keyed_cells, "user_id", "item_id").collect()
        )
        == expected
    )


def test_locality_keys_preserve_weights_with_dominant_user(spark, monkeypatch):
    train = make_clustered_ratings(spark).union(
        spark.range(400).selectExpr("'busy'", "string(id)", "1d + id % 5")
    )
    expected = ItemModel.fit(train, 0).weights.collect()
    monkeypatch.setattr(co_rating, "PRODUCTS_PER_TASK", 5000)
    monkeypatch.setattr(co_rating, "SLICE_SIZE", 13)
    model = ItemModel.fit(train, 0)
    assert co_rating.SPOT in model.cells.columns
    assert_rows_equal(model.weights, expected)


def test_rating_list_is_shuffled_once_for_colocated_items(
    spark, monkeypatch, configure
):
    cells = make_clustered_ratings(spark)
    user_ratings = cells.withColumnRenamed("item_id", "neighbour_id")
    columns = (
        "string(id div 20) item_id",
        "string(id div 400 * 20 + id % 20) neighbour_id",
    )
    neighbours = spark.range(2400).selectExpr(*columns)
    expected = sorted(
        co_rating.neighbour_ratings(cells, user_ratings, neighbours).collect()
    )
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(co_rating, "PRODUCTS_PER_TASK", 100)
    keyed_ratings = co_rating.with_locality_keys(
        user_ratings, "user_id", "neighbour_id"
    )
    result = co_rating.neighbour_ratings(cells, keyed_ratings, neighbours)
    assert sorted(result.collect()) == expected
    assert get_shuffle_row_counts(result)[0] < len(expected) / 4

    # Some items now have too many targets for one task, and only ten of the rest are assigned a locality key.
    monkeypatch.setattr(co_rating, "_MOST_HOMES", 10)
    assert (
        sorted(
            co_rating.neighbour_ratings(
                cells, keyed_ratings, neighbours, long_list=20
            ).collect()
        )
        == expected
    )


def test_cold_start_rows_are_not_shuffled(spark, configure):
    df = materialize(
        spark.range(2000).selectExpr(
            "string(id) user_id", "string(id % 5) item_id", "3d rating"
        )
    )
    train_means = RatingMeans.of(df.filter("length(user_id) = 1"))
    configure(NO_BROADCAST_CONF)
    warm_df = warm_rows(df, train_means)
    assert len(warm_df.collect()) == 10 and get_shuffle_row_counts(warm_df)[0] == 10


def test_weight_is_shuffled_once_for_colocated_item_pair(spark, monkeypatch, configure):
    train = materialize(
        make_clustered_ratings(spark).toDF("item_id", "user_id", "rating")
    )
    expected = sorted(ItemModel.fit(train, 0).explain(train, 1).collect())
    monkeypatch.setattr(co_rating, "PRODUCTS_PER_TASK", 9000)
    model = ItemModel.fit(train, 0)
    configure(NO_BROADCAST_CONF)
    explanations = model.explain(train, 1)
    assert sorted(explanations.collect()) == expected
    assert get_shuffle_row_counts(explanations)[0] < 0.7 * model.weights.count()
