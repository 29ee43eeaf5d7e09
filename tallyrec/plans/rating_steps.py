"""Individual steps of the prediction jobs, exposed as standalone queries so their output can be inspected.

Steps that take predictions as input use the mean fallback. The Pearson correlation steps run on the
*influential pairs*: each warm test item paired with the user's top three rated items by absolute weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, NEIGHBOUR, PAIR, RATING, USER
from tallyrec.execution import materialize, scratch_folder
from tallyrec.functions import numeric
from tallyrec.operators import (
    cold_start,
    dictionary,
    evaluation,
    factorization,
    neighbourhood,
    ratings,
    relational,
    similarity,
)
from tallyrec.operators.baselines import predict_means
from tallyrec.operators.co_rating import MEMBERS, shared_cells, sum_terms
from tallyrec.operators.ratings import (
    FACTOR_SUPPORT_THRESHOLD,
    NEIGHBOUR_SUPPORT_THRESHOLD,
    RatingMeans,
)
from tallyrec.plans import inputs
from tallyrec.sources import lines, sinks
from tallyrec.sources.tables import read_table


def _compute_train_means(spark: SparkSession, data_dir: str) -> RatingMeans:
    return RatingMeans.of(inputs.train(spark, data_dir))


def _load_pruned_ratings(
    spark: SparkSession, data_dir: str, threshold: int = FACTOR_SUPPORT_THRESHOLD
) -> DataFrame:
    return ratings.prune_by_support(inputs.train(spark, data_dir), threshold)


def _score_with_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_means(
        inputs.test(spark, data_dir), _compute_train_means(spark, data_dir)
    )


def _get_influential_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the influential item pairs and the rating matrix cells used to compute their weights."""
    model = inputs.build_item_model(spark, data_dir)
    return (
        model.explain(inputs.test(spark, data_dir)).select(ITEM, NEIGHBOUR),
        model.cells,
    )


def _get_influential_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_cells(*_get_influential_pairs(spark, data_dir), USER, ITEM)


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rating file lines that are blank or match their file's header."""
    raw_lines = read_table(spark, data_dir, "rating_lines")
    return lines.filter_data_lines(raw_lines, lines.file_headers(raw_lines))


def union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test ratings."""
    return relational.union_rows(
        inputs.train(spark, data_dir), inputs.test(spark, data_dir)
    )


def intersect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ratings present in both the test and training sets."""
    return relational.intersect_rows(
        inputs.test(spark, data_dir), inputs.train(spark, data_dir)
    )


def subtract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training ratings that are not in the test set."""
    return relational.subtract_rows(
        inputs.train(spark, data_dir), inputs.test(spark, data_dir)
    )


def mean_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of the training ratings per item."""
    return ratings.mean_by(inputs.train(spark, data_dir), ITEM)


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean of all training ratings."""
    return ratings.global_mean(mean_by(spark, data_dir))


def low_support_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and items with too few ratings for the factor model."""
    return ratings.low_support_keys(
        _compute_train_means(spark, data_dir), FACTOR_SUPPORT_THRESHOLD
    )


def unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows whose user is absent from the factor model's pruned training set."""
    return relational.anti_join(
        inputs.test(spark, data_dir), _load_pruned_ratings(spark, data_dir), USER
    )


def cold_start_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each test row with its cold-start segment for the factor model."""
    return cold_start.cold_start_segments(
        inputs.test(spark, data_dir),
        RatingMeans.of(_load_pruned_ratings(spark, data_dir)),
    )


def attach_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the user, item and global training means to each test row."""
    return ratings.attach_means(
        inputs.test(spark, data_dir), _compute_train_means(spark, data_dir)
    )


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense integer index to each training item."""
    return dictionary.id_dictionary(inputs.train(spark, data_dir), ITEM)


def encode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set's item ids as integer indices, dropping items not seen in training."""
    return dictionary.encode_ids(
        inputs.test(spark, data_dir), id_dictionary(spark, data_dir), ITEM, "item_idx"
    )


def decode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the string item ids in the output of ``encode_ids``."""
    item_dictionary = id_dictionary(spark, data_dir)
    encoded = materialize(
        dictionary.encode_ids(
            inputs.test(spark, data_dir), item_dictionary, ITEM, "item_idx"
        )
    )
    return dictionary.decode_ids(encoded, item_dictionary, ITEM, "item_idx")


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an ALS model and return its user and item factors."""
    model = factorization.als_fit(inputs.train(spark, data_dir))
    return ratings.union_users_and_items(model.users, model.items)


def co_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-rating sums for each influential item pair."""
    return similarity.rename_to_item_pairs(
        sum_terms(_get_influential_cells(spark, data_dir), similarity.pairing_terms)
    )


def pair_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both items' mean ratings over the co-ratings of each influential pair."""
    means = similarity.pair_means(
        sum_terms(_get_influential_cells(spark, data_dir), similarity.pearson_terms)
    )
    return similarity.rename_to_item_pairs(means.select(*MEMBERS, "mean_i", "mean_j"))


def center_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of mean-centred co-ratings for each influential item pair."""
    pairs, _ = _get_influential_pairs(spark, data_dir)
    return similarity.center_pairs(
        pairs, _load_pruned_ratings(spark, data_dir, NEIGHBOUR_SUPPORT_THRESHOLD)
    )


def pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centred sums of products and squares for each influential item pair."""
    return similarity.rename_to_item_pairs(
        similarity.pair_moments(materialize(_get_influential_cells(spark, data_dir)))
    )


def neighbour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each warm test pair, return the user's rated items with non-zero similarity to the target item."""
    neighbours = inputs.build_item_model(spark, data_dir).neighbours(
        inputs.test(spark, data_dir)
    )
    return neighbours.select(*PAIR, NEIGHBOUR, "n", "total", "weight")


def weighted_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numerator and denominator of each item-based prediction that has neighbours."""
    return neighbourhood.weighted_sums(neighbour_ratings(spark, data_dir))


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unclamped weighted average for each warm test pair, defaulting to 1 if it has no neighbours."""
    model = inputs.build_item_model(spark, data_dir)
    test = inputs.test(spark, data_dir)
    targets = cold_start.warm_rows(test, model.known).select(*PAIR).distinct()
    sums = targets.join(
        neighbourhood.weighted_sums(model.neighbours(test)), PAIR, "left"
    )
    average = numeric.safe_ratio(
        F.col("numerator"), F.col("denominator"), numeric.MIN_STARS
    )
    return sums.select(*PAIR, average.alias("average"))


def item_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item-based prediction for each warm test row."""
    return inputs.build_item_model(spark, data_dir).predict(
        inputs.test(spark, data_dir)
    )


def clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``on_scale`` column with each training rating clamped to the rating scale."""
    return inputs.train(spark, data_dir).withColumn(
        "on_scale", numeric.clamp(F.col(RATING))
    )


def attach_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the distinct test pairs and join the predictions to the actual ratings."""
    test = inputs.test(spark, data_dir)
    predictions = materialize(
        predict_means(
            test.select(*PAIR).distinct(), _compute_train_means(spark, data_dir)
        )
    )
    return evaluation.join_predictions(test, predictions)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of each prediction."""
    return evaluation.residuals(_score_with_means(spark, data_dir))


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE and RMSE of the predictions."""
    return _score_with_means(spark, data_dir).agg(
        evaluation.mse().alias("mse"), evaluation.rmse().alias("rmse")
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the predictions in each of the five absolute error buckets."""
    return evaluation.error_histogram(_score_with_means(spark, data_dir))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prediction count with the test row count."""
    return evaluation.prediction_coverage(
        inputs.test(spark, data_dir), _score_with_means(spark, data_dir)
    )


def sort_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the predictions into output order."""
    return sinks.sort_predictions(_score_with_means(spark, data_dir))


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predictions as text, then read them back as a string ``pair`` and a numeric ``prediction``."""
    output_lines = spark.read.text(
        sinks.write_predictions(
            _score_with_means(spark, data_dir), scratch_folder(spark)
        )
    )
    return output_lines.select(
        F.regexp_extract("value", "^(.*), ", 1).alias("pair"),
        F.substring_index("value", ", ", -1).try_cast("double").alias("prediction"),
    )
