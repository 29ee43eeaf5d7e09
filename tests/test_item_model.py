"""Test item-based collaborative filtering on a dataset small enough to verify by hand."""

import pytest
from tallyrec.operators import evaluation
from tallyrec.operators.cold_start import cold_start_keys
from tallyrec.operators.neighbourhood import ItemModel, item_based_cf
from tallyrec.operators.relational import subtract_rows
from tests.comparison import assert_rows_equal
from tests.samples import make_df, ratings

RATINGS_BY_USER = {
    "u1": {"a": 5, "b": 4, "c": 1, "d": 3, "e": 2},
    "u2": {"a": 3, "b": 2, "c": 3, "d": 3},
    "u3": {"a": 1, "b": 3, "c": 5},
    "u4": {"a": 4},
    "u5": {"f": 2, "g": 5},
    "u6": {"b": 4, "d": 3},
}
TRAIN = [
    (user, item, float(rating))
    for user, user_ratings in RATINGS_BY_USER.items()
    for item, rating in user_ratings.items()
]

# Each test row, followed by its segment at threshold 1 and its predictions using training and test history.
EXPECTED = [
    ("u1", "z", 3.0, "new_item", 3.0, 3.0),
    ("u3", "d", 5.0, "warm", 1.0, 1.0),
    ("u4", "b", 3.0, "new_user", 3.25, 3.25),
    ("u5", "c", 1.0, "new_user", 3.0, 3.0),
    ("u6", "a", 5.0, "warm", 4.0, 1.5),
    ("u6", "c", 2.0, "warm", 1.0, 1.0),
    ("u9", "a", 5.0, "new_user", 3.25, 3.25),
    ("u9", "z", 1.0, "new_both", 53 / 17, 53 / 17),
]
TEST = [row[:3] for row in EXPECTED]
PREDICTIONS_SCHEMA = "user_id string, item_id string, rating double, prediction double"


def write_csv(path, rows, *extra_lines):
    path.write_text(
        "\n".join(
            [
                "user,item,stars",
                *(",".join(map(str, row)) for row in rows),
                *extra_lines,
            ]
        )
    )
    return str(path)


@pytest.fixture(scope="module")
def model(spark):
    return ItemModel.fit(ratings(spark, TRAIN), threshold=1)


def test_scoring_with_test_history_leaks_target_rating(spark, model):
    assert_rows_equal(
        model.score(ratings(spark, TEST), "test"),
        [(*row[:4], row[5]) for row in EXPECTED],
    )


def test_scoring_preserves_duplicates_and_ignores_test_ratings(spark, model):
    expected = [
        (user, item, 0.0, segment, predicted)
        for user, item, _, segment, predicted, _ in EXPECTED
    ] * 2
    assert_rows_equal(
        model.score(ratings(spark, [row[:3] for row in expected])), expected
    )


def test_scoring_rejects_unknown_history_option(spark, model):
    with pytest.raises(ValueError, match="history"):
        model.score(ratings(spark, TEST), "both")


@pytest.mark.parametrize(("train", "predicted"), [(TRAIN, 53 / 17), ([], None)])
def test_falls_back_to_global_mean_when_all_ratings_are_pruned(spark, train, predicted):
    scored_df = item_based_cf(ratings(spark, train), ratings(spark, TEST))
    assert_rows_equal(scored_df, [(*row, "new_both", predicted) for row in TEST])


def test_cold_start_keys_include_reason(spark):
    assert_rows_equal(
        cold_start_keys(ratings(spark, TRAIN), ratings(spark, TEST), threshold=1),
        [
            ("user", "u4", 1, 1, "low_support"),
            ("user", "u5", 1, 2, "orphaned"),
            ("user", "u9", 2, 0, "unseen"),
            ("item", "z", 2, 0, "unseen"),
        ],
    )


def test_subtract_rows_removes_all_matches_and_keeps_unmatched_duplicates(spark):
    df = make_df(spark, [(1,), (1,), (2,), (2,), (None,)], "x int")
    assert_rows_equal(
        subtract_rows(df, make_df(spark, [(2,), (None,)], "x int")), [(1,), (1,)]
    )


def test_error_histogram_ignores_float_noise_and_null_predictions(spark):
    predictions = [4.0 + 1e-12, 4.0 + 1e-8, 1.0, 99.0, float("nan"), None]
    scored_df = make_df(
        spark,
        [("u", "i", 5.0, predicted) for predicted in predictions],
        PREDICTIONS_SCHEMA,
    )
    assert_rows_equal(
        evaluation.error_histogram(scored_df).drop("label"), enumerate([1, 1, 0, 0, 3])
    )


def test_coverage_check_detects_missing_row_masked_by_duplicate(spark):
    test_df = ratings(spark, [("u", "a", 1.0), ("u", "b", 1.0)])
    with pytest.raises(ValueError, match="2 user-item pairs"):
        evaluation.require_coverage(
            test_df, make_df(spark, [("u", "a", 1.0, 1.0)] * 2, PREDICTIONS_SCHEMA)
        )


def test_list_quality_counts_only_users_with_recommendations_and_relevant_items(spark):
    recommendations = [
        ("hit", "a"),
        ("hit", "b"),
        ("miss", "a"),
        ("likes nothing", "c"),
    ]
    test_rows = [
        ("hit", "a", 5.0),
        ("hit", "a", 4.0),
        ("hit", "b", 3.5),
        ("miss", "z", 4.0),
        ("no list", "a", 5.0),
    ]
    metrics_df = evaluation.list_quality(
        make_df(spark, recommendations, "user_id string, item_id string"),
        ratings(spark, test_rows),
    )
    assert_rows_equal(metrics_df, [(2, 0.25, 0.5, 0.5, 3)])
