"""Queries that profile, validate and preprocess the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.execution import scratch_folder
from tallyrec.jobs import training_data
from tallyrec.operators import cold_start, graph, profiling, sketches
from tallyrec.operators.events import dated_ratings
from tallyrec.operators.ratings import (
    FACTOR_SUPPORT_THRESHOLD,
    NEIGHBOUR_SUPPORT_THRESHOLD,
)
from tallyrec.operators.relational import subtract_rows
from tallyrec.plans import inputs
from tallyrec.sources.tables import read_table


def rating_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality metrics for the training and test ratings, separately and combined."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("ratings_train", "ratings_test")
    )
    return profiling.rating_table_audit(train, test)


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-item pairs in both the training and test sets; this leakage understates model error."""
    return profiling.train_test_overlap(
        inputs.train(spark, data_dir), inputs.test(spark, data_dir)
    )


def subtract_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows that are not in the training set, preserving duplicates."""
    return subtract_rows(inputs.test(spark, data_dir), inputs.train(spark, data_dir))


def rating_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distribution of rating counts per user and item, from the long tail to the hot keys."""
    return profiling.degree_profile(inputs.train(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the users and items with more than 0.1% of the ratings."""
    return sketches.find_hot_keys(inputs.train(spark, data_dir))


def approx_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active users and rated items for each day over a trailing 30-day window."""
    return sketches.approx_active_counts(dated_ratings(inputs.events(spark, data_dir)))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the user-item rating graph."""
    return graph.rating_components(inputs.train(spark, data_dir))


def support_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retained data, self-join size and cold-start counts across support thresholds."""
    return profiling.threshold_sweep(
        inputs.train(spark, data_dir), inputs.test(spark, data_dir)
    )


def prune_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune ratings by the factor model's support threshold; ``kept_at_70`` flags those the item model also keeps."""
    pruned = training_data.prune_ratings(
        inputs.train(spark, data_dir), scratch_folder(spark)
    )
    return pruned.withColumn(
        "kept_at_70", F.least("user_rows", "item_rows") > NEIGHBOUR_SUPPORT_THRESHOLD
    )


def prune_to_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the ratings by pruning repeatedly until no more rows are dropped."""
    return graph.prune_to_core(inputs.train(spark, data_dir), FACTOR_SUPPORT_THRESHOLD)


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the pruned ratings with dense integer indices, then restore the string ids from the dictionaries."""
    return training_data.encode_ratings(
        inputs.train(spark, data_dir), scratch_folder(spark)
    )


def rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user, item and global mean ratings before and after pruning."""
    return profiling.compare_pruning_means(
        inputs.train(spark, data_dir), FACTOR_SUPPORT_THRESHOLD
    )


def cold_start_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the test users and items that the factor model cannot score, with the reason for each."""
    return cold_start.cold_start_keys(
        inputs.train(spark, data_dir),
        inputs.test(spark, data_dir),
        FACTOR_SUPPORT_THRESHOLD,
    )


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fallbacks from pruned and unpruned ratings for the test rows that the item model cannot score."""
    train = inputs.train(spark, data_dir)
    test = inputs.test(spark, data_dir)
    return cold_start.compare_fallbacks(train, test, NEIGHBOUR_SUPPORT_THRESHOLD)
