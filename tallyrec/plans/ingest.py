"""Queries that ingest raw files or update a stored table, and return the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.execution import scratch_folder
from tallyrec.jobs import loading, rating_table, similarity_table, training_data
from tallyrec.operators.events import is_new_rating
from tallyrec.plans import inputs
from tallyrec.sources.tables import read_table


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load responses from the raw survey files, mapping fields to columns by each file's header."""
    return loading.load_survey(
        read_table(spark, data_dir, "survey_lines"), scratch_folder(spark)
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw rating files, skipping headers and malformed lines."""
    return loading.load_ratings(
        read_table(spark, data_dir, "rating_lines"), scratch_folder(spark)
    )


def rating_files_resumable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two rating files, resume with the rest, and return the per-file load statistics."""
    lines = read_table(spark, data_dir, "rating_lines")
    store = inputs.create_scratch_store(spark)
    loading.load_next_files(lines, store, max_files=2)
    return loading.load_ratings_resumably(lines, store)


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all rating events into the training ratings and return one row per user-item pair."""
    store = inputs.create_scratch_store(spark)
    rating_table.initialize_table(inputs.train(spark, data_dir), store)
    return rating_table.merge_backlog(inputs.events(spark, data_dir), store)


def item_similarity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored Pearson weights with new ratings from the event feed and return the affected item pairs."""
    store = inputs.create_scratch_store(spark)
    similarity_table.build_similarity(inputs.train(spark, data_dir), store)
    return similarity_table.refresh_similarity(inputs.events(spark, data_dir), store)


def id_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign integer indices to the training users and items, then append new ones from the event feed."""
    store = inputs.create_scratch_store(spark)
    training_data.extend_dictionaries(inputs.train(spark, data_dir), store)
    entries = training_data.extend_dictionaries(
        inputs.events(spark, data_dir).filter(is_new_rating()), store
    )
    return entries.select(
        "kind", "id", "idx", (F.col("generation") > 0).alias("is_new")
    )
