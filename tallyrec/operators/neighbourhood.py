"""Neighbourhood models: item-based (Sarwar et al., 2001) and user-based collaborative filtering."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, NEIGHBOUR, PAIR, USER
from tallyrec.execution import run_concurrently, materialize
from tallyrec.functions.numeric import MIN_STARS, clamp, null_to_zero, safe_ratio
from tallyrec.operators.co_rating import (
    SPOT,
    neighbour_ratings,
    pairs_within_groups,
    with_locality_keys,
)
from tallyrec.operators.cold_start import WARM, cold_start_fallback, warm_rows
from tallyrec.operators.ordering import top_k
from tallyrec.operators.ratings import (
    NEIGHBOUR_SUPPORT_THRESHOLD,
    RatingMeans,
    prune_by_support,
    rating_cells,
)
from tallyrec.operators.relational import lookup, semi_join, sieved_for, sieved_rows
from tallyrec.operators.similarity import (
    item_weights,
    positive_neighbours,
    rounded_weight,
    user_peers,
)

History = Literal["train", "test"]


def build_pruned_cells(
    ratings: DataFrame,
    threshold: int = NEIGHBOUR_SUPPORT_THRESHOLD,
    means: RatingMeans | None = None,
) -> DataFrame:
    """Prune the ratings by support and materialize their ``rating_cells``."""
    return materialize(rating_cells(prune_by_support(ratings, threshold, means)))


def rated_items(cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each user's rated items as ``user_id``, ``neighbour_id``, ``n`` and ``total``, plus ``extra_cols``."""
    return cells.select(USER, F.col(ITEM).alias(NEIGHBOUR), "n", "total", *extra_cols)


def _rated_items_with_spot(cells: DataFrame) -> DataFrame:
    """Return ``rated_items``, including the user's ``spot`` locality key if present."""
    return rated_items(cells, SPOT) if SPOT in cells.columns else rated_items(cells)


def weighted_sums(neighbours: DataFrame) -> DataFrame:
    """Sum rating * weight and the absolute weight over each target's ``neighbour_ratings``."""
    weight = F.col("weight")
    return neighbours.groupBy(*PAIR).agg(
        F.sum(F.col("total") * weight).alias("numerator"),
        F.sum(F.col("n") * F.abs(weight)).alias("denominator"),
        F.sum("n").alias("n_neighbours"),
    )


def _with_weighted_average(df: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Add ``n_neighbours`` and their weighted average as ``prediction``, which is null without neighbours."""
    return lookup(df, weighted_sums(neighbours), PAIR, "left").select(
        *df.columns,
        null_to_zero("n_neighbours").alias("n_neighbours"),
        clamp(F.try_divide("numerator", "denominator")).alias("prediction"),
    )


@dataclass(frozen=True)
class ItemModel:
    """Item-item Pearson ``weights``, the pruned rating ``cells``, and the mean ratings of the ``known`` ids.

    The means are computed over all training ratings, before pruning. ``mutual`` indicates that the weights are
    guaranteed to be symmetric, with each item pair stored in both directions.
    """

    cells: DataFrame
    weights: DataFrame
    known: RatingMeans
    mutual: bool = False

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        threshold: int = NEIGHBOUR_SUPPORT_THRESHOLD,
        means: RatingMeans | None = None,
        targets: DataFrame | None = None,
    ) -> ItemModel:
        """Fit on the ratings whose user and item each have more than ``threshold`` rows.

        If ``targets`` is given, the model is only valid for those rows. Among items rated by heavy users, it skips
        the weights that the targets do not need, since the number of pairs can be quadratic in a user's ratings.
        """
        means = means or RatingMeans.of(ratings)
        cells = with_locality_keys(
            build_pruned_cells(ratings, threshold, means), USER, ITEM
        )

        def get_required_pairs(heavy_user_items: DataFrame) -> DataFrame:
            target_pairs = semi_join(
                targets.select(*PAIR).distinct(), heavy_user_items, ITEM
            )
            rated_pairs = semi_join(cells.select(*PAIR), heavy_user_items, ITEM).union(
                target_pairs
            )
            return pairs_within_groups(target_pairs, rated_pairs, USER, ITEM)

        weights, known_means = run_concurrently(
            ratings.sparkSession,
            lambda: item_weights(
                cells, None if targets is None else get_required_pairs
            ),
            lambda: means.restricted_to(cells),
        )
        return cls(cells, weights, known_means, mutual=True)

    def restricted_to(self, df: DataFrame) -> ItemModel:
        """Prefilter the model to roughly the rows needed to score ``df``, reducing the shuffle for small batches."""
        cells = sieved_rows(self.cells, df, USER)
        weights = sieved_rows(self.weights, df, ITEM)
        return ItemModel(cells, weights, self.known.restricted_to(df))

    def neighbours(
        self, targets: DataFrame, history: DataFrame | None = None
    ) -> DataFrame:
        """Return the weighted neighbours of each warm target. ``history`` overrides the model's rating cells."""
        rated = _rated_items_with_spot(self.cells if history is None else history)
        weights = self.weights.drop("pairings")
        return neighbour_ratings(
            warm_rows(targets, self.known), rated, weights, mutual=self.mutual
        )

    def score(self, df: DataFrame, history: History = "train") -> DataFrame:
        """Add ``segment`` and ``prediction`` to ``df``, using ``cold_start_fallback`` for cold rows.

        A warm row's prediction is sum(rating * weight) / sum(|weight|) over its user's ratings, clamped to the
        rating scale, or the minimum rating if no weight applies. With ``history="test"``, those ratings come from
        the warm rows of ``df``. Each label then leaks into its own prediction, so the error is not a holdout error.
        """
        if history not in ("train", "test"):
            raise ValueError(f"history must be 'train' or 'test', not {history!r}.")
        test_cells = (
            materialize(rating_cells(warm_rows(df, self.known)))
            if history == "test"
            else None
        )
        sums = weighted_sums(self.neighbours(df, test_cells))
        estimate = clamp(
            safe_ratio(F.col("numerator"), F.col("denominator"), MIN_STARS)
        )
        prediction = F.when(F.col("segment") == WARM, estimate).otherwise(
            F.col("fallback")
        )
        scored = lookup(cold_start_fallback(df, self.known), sums, PAIR, "left")
        return scored.select(*df.columns, "segment", prediction.alias("prediction"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Return the warm rows of ``df`` with their ``prediction``."""
        candidates = sieved_for(
            sieved_for(df, self.known.users, USER), self.known.items, ITEM
        )
        return self.score(candidates).filter(F.col("segment") == WARM).drop("segment")

    def predict_nearest(self, df: DataFrame, k: int = 20) -> DataFrame:
        """Predict warm rows from the user's top ``k`` rated items by positive weight, excluding the target item."""
        warm_df = warm_rows(df, self.known)
        mean_ratings = rated_items(self.cells).withColumns(
            {"total": F.col("total") / F.col("n"), "n": F.lit(1)}
        )
        candidates = neighbour_ratings(
            warm_df, mean_ratings, positive_neighbours(self.weights)
        )
        predictions = _with_weighted_average(
            warm_df, top_k(candidates, PAIR, [F.desc("weight"), NEIGHBOUR], k)
        )
        return predictions.withColumn("n_neighbours", F.col("n_neighbours").cast("int"))

    def predict_centred(self, df: DataFrame) -> DataFrame:
        """Predict warm rows as the item mean plus the weighted average of the user's other mean-centred ratings.

        With centring, a negative weight negates a deviation instead of biasing the prediction to the minimum rating.
        """
        means = materialize(
            self.cells.groupBy(ITEM).agg(
                (F.sum("total") / F.sum("n")).alias("kept_mean")
            )
        )
        warm_df = lookup(lookup(df, self.known.users, USER, "left_semi"), means, ITEM)
        deviation = F.col("total") - F.col("n") * F.col("kept_mean")
        centred_cells = lookup(self.cells, means, ITEM).withColumn("total", deviation)
        neighbours = self.neighbours(df, materialize(centred_cells)).filter(
            F.col(ITEM) != F.col(NEIGHBOUR)
        )
        offset = safe_ratio(F.col("numerator"), F.col("denominator"), 0.0)
        joined = lookup(warm_df, weighted_sums(neighbours), PAIR, "left")
        return joined.select(
            *df.columns, clamp(F.col("kept_mean") + offset).alias("prediction")
        )

    def explain(self, targets: DataFrame, k: int = 3) -> DataFrame:
        """Return the top ``k`` rated items by absolute weight in each distinct warm target's prediction."""
        weights = self.weights.withColumn("weight", rounded_weight()).filter(
            F.col("weight") != 0
        )
        warm_df = warm_rows(targets, self.known)
        neighbours = neighbour_ratings(
            warm_df, _rated_items_with_spot(self.cells), weights, mutual=self.mutual
        )
        top_neighbours = top_k(neighbours, PAIR, [F.abs("weight").desc(), NEIGHBOUR], k)
        rating = (F.col("total") / F.col("n")).alias("neighbour_rating")
        return top_neighbours.select(*PAIR, "place", NEIGHBOUR, "weight", rating)


def item_based_cf(
    train: DataFrame,
    test: DataFrame,
    threshold: int = NEIGHBOUR_SUPPORT_THRESHOLD,
    history: History = "train",
) -> DataFrame:
    """Fit an ``ItemModel`` and score every test row with it."""
    return ItemModel.fit(train, threshold, targets=test).score(test, history)


def user_based_cf(
    train: DataFrame, test: DataFrame, threshold: int = NEIGHBOUR_SUPPORT_THRESHOLD
) -> DataFrame:
    """Predict warm test rows as the weighted average of similar users' ratings of the same item."""
    means = RatingMeans.of(train)
    cells = build_pruned_cells(train, threshold, means)
    similar_users, known_means = run_concurrently(
        train.sparkSession,
        lambda: materialize(user_peers(cells)),
        lambda: means.restricted_to(cells),
    )
    warm_df = warm_rows(test, known_means)
    item_ratings = cells.select(ITEM, F.col(USER).alias(NEIGHBOUR), "n", "total")
    return _with_weighted_average(
        warm_df, neighbour_ratings(warm_df, similar_users, item_ratings)
    )
