"""Model persistence, and jobs that use saved models without retraining.

A model is a set of tables keyed by string ids. Each save is one atomic commit, so readers never mix two models.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.columns import PAIR, RATING
from tallyrec.execution import run_concurrently
from tallyrec.operators.factorization import (
    AlsSettings,
    FactorModel,
    FactorPredictor,
    als_fit,
)
from tallyrec.operators.neighbourhood import ItemModel
from tallyrec.operators.ratings import (
    FACTOR_SUPPORT_THRESHOLD,
    RatingMeans,
    has_ids,
    is_valid_rating,
)
from tallyrec.sources.csv_files import read_pairs_csv
from tallyrec.sources.sinks import write_table
from tallyrec.sources.store import Store, Table

USER_VECTORS = Table("user_vectors", "user_id string, n bigint, features array<double>")
ITEM_VECTORS = Table("item_vectors", "item_id string, n bigint, features array<double>")
ALS_SETTINGS = Table(
    "als_settings", "rank int, iterations int, reg double, seed bigint"
)

ITEM_WEIGHTS = Table(
    "item_weights",
    "item_id string, neighbour_id string, weight double, pairings double",
)
PRUNED_CELLS = Table(
    "kept_cells",
    "user_id string, item_id string, n bigint, total double, squares double",
)

USER_MEANS = Table(
    "user_means", "user_id string, n bigint, total double, mean_rating double"
)
ITEM_MEANS = Table(
    "item_means", "item_id string, n bigint, total double, mean_rating double"
)
OVERALL_MEAN = Table("overall_mean", "n bigint, mean_rating double")


def _save_tables(
    store: Store, tables: Mapping[Table, DataFrame], label: str = "model"
) -> None:
    with store.commit(label) as commit:
        run_concurrently(
            store.spark,
            *(partial(commit.replace, table, df) for table, df in tables.items()),
        )


def _factor_tables(model: FactorModel) -> dict[Table, DataFrame]:
    settings_cols = (
        F.lit(value).alias(name) for name, value in asdict(model.settings).items()
    )
    single_row = model.users.sparkSession.range(1, numPartitions=1)
    return {
        USER_VECTORS: model.users,
        ITEM_VECTORS: model.items,
        ALS_SETTINGS: single_row.select(*settings_cols),
    }


def _mean_tables(means: RatingMeans) -> dict[Table, DataFrame]:
    return {
        USER_MEANS: means.users,
        ITEM_MEANS: means.items,
        OVERALL_MEAN: means.overall,
    }


def _load_means(store: Store) -> RatingMeans:
    return RatingMeans(
        store.read(USER_MEANS), store.read(ITEM_MEANS), store.read(OVERALL_MEAN)
    )


def _get_latest_snapshot(store: Store) -> Store:
    snapshot = store.snapshot()
    if not snapshot.labels():
        raise FileNotFoundError(f"No model has been saved in {store.path}.")
    return snapshot


def save_factor_model(model: FactorModel, store: Store) -> None:
    """Save the factor vectors, overwriting any previous model."""
    _save_tables(store, _factor_tables(model))


def load_factor_model(store: Store) -> FactorModel:
    """Load the latest factor model, including vectors for users added since it was saved."""
    store = _get_latest_snapshot(store)
    settings = AlsSettings(**store.read(ALS_SETTINGS).first().asDict())
    return FactorModel(store.read(USER_VECTORS), store.read(ITEM_VECTORS), settings)


def save_factor_predictor(
    predictor: FactorPredictor, store: Store, label: str = "model"
) -> None:
    """Save the factor vectors together with their fallback means."""
    _save_tables(
        store, _factor_tables(predictor.model) | _mean_tables(predictor.known), label
    )


def load_factor_predictor(store: Store) -> FactorPredictor:
    """Load the latest predictor saved by ``save_factor_predictor``."""
    store = _get_latest_snapshot(store)
    return FactorPredictor(load_factor_model(store), _load_means(store))


def save_item_model(model: ItemModel, store: Store) -> None:
    """Save the item weights, pruned ratings and fallback means, overwriting any previous model."""
    _save_tables(
        store,
        {PRUNED_CELLS: model.cells, ITEM_WEIGHTS: model.weights}
        | _mean_tables(model.known),
    )


def load_item_model(store: Store) -> ItemModel:
    """Load the latest model saved by ``save_item_model``."""
    store = _get_latest_snapshot(store)
    return ItemModel(
        store.read(PRUNED_CELLS), store.read(ITEM_WEIGHTS), _load_means(store)
    )


def train_factor_model(
    ratings: DataFrame,
    store: Store,
    threshold: int = FACTOR_SUPPORT_THRESHOLD,
    settings: AlsSettings = AlsSettings(),
) -> FactorModel:
    """Prune ``ratings``, fit and save an ALS model, and return it reloaded from ``store``."""
    save_factor_model(als_fit(ratings, threshold, settings), store)
    return load_factor_model(store)


def score_pairs(
    spark: SparkSession, model: str, pairs: str, output: str, pairs_format: str = "csv"
) -> DataFrame:
    """Score a list of user-item pairs with a saved factor model.

    ``model`` and ``pairs`` are paths. If ``pairs`` points to a ratings table, only its valid rows are scored.
    Writes and returns ``output/scores``: one row per distinct pair, with a prediction where ``is_warm`` is true.
    """
    input_pairs = (
        read_pairs_csv(spark, pairs)
        if pairs_format == "csv"
        else spark.read.load(pairs, format=pairs_format)
    )
    valid_pairs = (
        input_pairs.filter(
            is_valid_rating() if RATING in input_pairs.columns else has_ids()
        )
        .select(*PAIR)
        .distinct()
    )
    scores = load_factor_model(Store(spark, model)).with_vectors(valid_pairs)
    is_warm = F.col("prediction").isNotNull().alias("is_warm")
    return write_table(
        scores.select(*PAIR, is_warm, "user_vector", "item_vector", "prediction"),
        output,
        "scores",
    )


def add_new_users(ratings: DataFrame, store: Store) -> DataFrame:
    """Fold new users from ``ratings`` into the saved factor model and return their vectors."""
    with store.commit("new users") as commit:
        commit.append(USER_VECTORS, load_factor_model(store).fold_in(ratings))
    return commit.written(USER_VECTORS)
