"""Helpers that load and prepare query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrec.execution import scratch_folder
from tallyrec.operators.neighbourhood import ItemModel
from tallyrec.operators.ratings import filter_valid_ratings
from tallyrec.sources.store import Store
from tallyrec.sources.tables import read_table


def answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey responses as strings."""
    return read_table(spark, data_dir, "survey_responses")


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid training ratings."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings_train"))


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid test ratings."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings_test"))


def build_item_model(spark: SparkSession, data_dir: str) -> ItemModel:
    """Fit the item model on the training ratings, computing the weights needed to score the test set."""
    return ItemModel.fit(train(spark, data_dir), targets=test(spark, data_dir))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rating events, including duplicate deliveries."""
    return read_table(spark, data_dir, "rating_events")


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in a scratch directory."""
    return Store(spark, scratch_folder(spark))
