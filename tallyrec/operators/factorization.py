"""Matrix factorisation using alternating least squares (ALS) with weighted regularisation (Zhou et al., 2008)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, NEIGHBOUR, PAIR, RATING, RATING_COLUMNS, USER
from tallyrec.execution import run_concurrently, materialize
from tallyrec.functions.numeric import clamp, hash_fraction
from tallyrec.functions.vectors import dot, unit_vector
from tallyrec.operators.cold_start import cold_start_fallback, warm_rows
from tallyrec.operators.communities import (
    COMMUNITY_COLUMNS,
    slice_tasks,
    with_communities,
)
from tallyrec.operators.evaluation import rmse
from tallyrec.operators.least_squares import CellLayout, ridge_by, ridge_refit
from tallyrec.operators.ratings import (
    FACTOR_SUPPORT_THRESHOLD,
    ROWS_PER_SLICE,
    RatingMeans,
    split_holdout,
    prune_by_support,
    rating_cells,
)
from tallyrec.operators.relational import (
    lookup,
    semi_join,
    sieved_for,
    sieved_rows,
    union_rows,
)
from tallyrec.operators.vector_search import top_inner_products


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: number of latent factors, iterations, per-rating regularisation and random seed."""

    rank: int = 3
    iterations: int = 25
    reg: float = 0.3
    seed: int = 42


@dataclass(frozen=True)
class FactorModel:
    """Latent factors for ``users`` and ``items``. Each row holds a ``features`` vector and its rating count ``n``."""

    users: DataFrame
    items: DataFrame
    settings: AlsSettings

    def sieved_for(self, df: DataFrame) -> FactorModel:
        """Prefilter the model to roughly the ids in ``df``, reducing the shuffle for small batches."""
        return replace(
            self,
            users=sieved_for(self.users, df, USER),
            items=sieved_for(self.items, df, ITEM),
        )

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add ``user_vector``, ``item_vector`` and their dot product ``prediction``, with nulls for unknown ids."""
        for factors, key, vector_col in (
            (self.users, USER, "user_vector"),
            (self.items, ITEM, "item_vector"),
        ):
            df = lookup(
                df,
                factors.select(key, F.col("features").alias(vector_col)),
                key,
                "left",
            )
        return df.withColumn(
            "prediction", dot(F.col("user_vector"), F.col("item_vector"))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, which is not clamped to the rating scale and is null if either id is unknown."""
        return self.with_vectors(df).drop("user_vector", "item_vector")

    def fold_in(self, ratings: DataFrame) -> DataFrame:
        """Compute factors for users missing from the model, using their ratings of known items."""
        new_user_ratings = lookup(ratings, self.users.select(USER), USER, "left_anti")
        # Duplicate user-item pairs are summed into the user's normal equations, so they need no separate shuffle.
        cells = new_user_ratings.select(
            *PAIR, F.lit(1).alias("n"), F.col(RATING).alias("total")
        )
        return _solve_factors(
            lookup(cells, self.items.select(ITEM, "features"), ITEM),
            USER,
            self.settings,
        )

    def recommend(self, rated_pairs: DataFrame, n: int = 10) -> DataFrame:
        """Return each user's top ``n`` items by ``score``, excluding ``rated_pairs``."""
        top_items = top_inner_products(
            self.users.select(USER, "features"),
            self.items.select(ITEM, "features"),
            rated_pairs.select(*PAIR),
            n,
        )
        return top_items.toDF(USER, "place", ITEM, "score")

    def similar_items(self, n: int = 5) -> DataFrame:
        """Return each item's ``n`` nearest neighbours by ``cosine`` similarity, excluding the item itself."""
        unit_vectors = materialize(
            self.items.select(ITEM, unit_vector(F.col("features")).alias("direction"))
        )
        nearest = top_inner_products(unit_vectors, unit_vectors, None, n)
        return nearest.withColumn("score", clamp(F.col("score"), -1.0, 1.0)).toDF(
            ITEM, "place", NEIGHBOUR, "cosine"
        )


def _solve_factors(cells: DataFrame, key: str, settings: AlsSettings) -> DataFrame:
    """Run one ALS half-step: solve for each ``key``'s factors, holding the ``features`` in ``cells`` fixed."""
    return ridge_by(cells, [key], settings.rank, settings.reg, per_observation=True)


def _build_cell_layout(
    ratings: DataFrame, slice_rows: int = ROWS_PER_SLICE
) -> CellLayout:
    if not set(COMMUNITY_COLUMNS) <= set(ratings.columns):
        ratings = with_communities(ratings.select(*RATING_COLUMNS), slice_rows)
    return CellLayout(rating_cells(ratings, *COMMUNITY_COLUMNS), slice_rows)


def _fit_model(layout: CellLayout, settings: AlsSettings) -> FactorModel:
    init_factors = F.array(
        *(
            hash_fraction(F.lit(settings.seed), F.lit(dim), USER)
            for dim in range(settings.rank)
        )
    )
    solver = ridge_refit(settings.rank, settings.reg)
    return FactorModel(
        *layout.alternate(init_factors, solver, settings.iterations), settings
    )


def _prune_ratings(ratings: DataFrame, threshold: int) -> DataFrame:
    """Prune ratings by support. Communities are assigned first so that both steps share their shuffles."""
    return prune_by_support(
        with_communities(ratings.select(*RATING_COLUMNS)),
        threshold,
        tasks=slice_tasks(ratings),
    )


def fit_factor_models(
    ratings: DataFrame, *trials: AlsSettings, slice_rows: int = ROWS_PER_SLICE
) -> list[FactorModel]:
    """Fit one model per trial on all ``ratings``. Empty input produces empty models.

    Factors are initialised by hashing the seed and id, so results do not depend on partitioning or the cluster.
    """
    with _build_cell_layout(ratings, slice_rows) as layout:
        return run_concurrently(
            ratings.sparkSession,
            *(partial(_fit_model, layout, settings) for settings in trials),
        )


def als_fit(
    ratings: DataFrame,
    threshold: int = FACTOR_SUPPORT_THRESHOLD,
    settings: AlsSettings = AlsSettings(),
) -> FactorModel:
    """Fit an ALS model on the ratings whose user and item each have more than ``threshold`` rows."""
    return fit_factor_models(_prune_ratings(ratings, threshold), settings)[0]


@dataclass(frozen=True)
class FactorPredictor:
    """A ``FactorModel`` with the means of its training ratings, used as the cold-start fallback."""

    model: FactorModel
    known: RatingMeans

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        threshold: int = FACTOR_SUPPORT_THRESHOLD,
        settings: AlsSettings = AlsSettings(),
    ) -> FactorPredictor:
        """Prune the ratings and fit the model. If pruning removes every row, use the unpruned overall mean."""
        with _build_cell_layout(_prune_ratings(ratings, threshold)) as layout:
            model, means = run_concurrently(
                ratings.sparkSession,
                partial(_fit_model, layout, settings),
                partial(RatingMeans.of_cells, layout.cells),
            )
        if means.items.isEmpty():
            means = replace(means, overall=RatingMeans.of(ratings).overall)
        return cls(model, means)

    def restricted_to(self, df: DataFrame) -> FactorPredictor:
        """Filter the model to the ids needed to score ``df``, reducing the shuffle for small batches."""

        def prefilter(users: DataFrame, items: DataFrame) -> list[DataFrame]:
            return [
                sieved_rows(
                    table,
                    df.select(
                        F.col(key).try_cast(table.schema[key].dataType).alias(key)
                    ),
                    key,
                )
                for table, key in zip((users, items), PAIR)
            ]

        factors = (
            semi_join(table, df, key)
            for table, key in zip(prefilter(self.model.users, self.model.items), PAIR)
        )
        means = RatingMeans(
            *prefilter(self.known.users, self.known.items), self.known.overall
        )
        return FactorPredictor(
            FactorModel(*factors, self.model.settings), means.restricted_to(df)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``segment``, the cold-start ``fallback`` and the final ``prediction`` to ``df``."""
        known_means = self.known
        vector_cols = ("user_vector", "item_vector")
        # Join the factors to the means first, so the input is shuffled only once by user and once by item.
        users, items = (
            means.join(
                factors.select(key, F.col("features").alias(vector_col)), key, "full"
            )
            for means, factors, key, vector_col in zip(
                (known_means.users, known_means.items),
                (self.model.users, self.model.items),
                PAIR,
                vector_cols,
            )
        )
        scored = cold_start_fallback(
            df, replace(known_means, users=users, items=items), carried=vector_cols
        )
        return scored.withColumn(
            "prediction", F.coalesce(dot(*map(F.col, vector_cols)), "fallback")
        ).drop(*vector_cols)


def model_based_cf(
    train: DataFrame,
    test: DataFrame,
    threshold: int = FACTOR_SUPPORT_THRESHOLD,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Fit a ``FactorPredictor`` and score every test row with it."""
    return FactorPredictor.fit(train, threshold, settings).score(test)


def tune_hyperparameters(
    ratings: DataFrame,
    ranks: Sequence[int] = (3, 6),
    regs: Sequence[float] = (0.1, 0.3),
    threshold: int = FACTOR_SUPPORT_THRESHOLD,
    holdout_fraction: float = 0.2,
) -> DataFrame:
    """Grid search rank and regularisation, reporting holdout RMSE alongside a global-mean baseline."""
    pruned = materialize(prune_by_support(ratings, threshold))
    train, holdout = split_holdout(pruned, holdout_fraction)
    means = RatingMeans.of(train)
    warm_holdout = materialize(
        warm_rows(holdout, means).withColumn("mean", means.overall_mean())
    )
    retained_count = pruned.count()

    def evaluate_model(model: FactorModel) -> DataFrame:
        return model.predict(warm_holdout).agg(
            F.lit(model.settings.rank).alias("factor_rank"),
            F.lit(model.settings.reg).alias("reg"),
            F.lit(retained_count).cast("bigint").alias("n_kept"),
            F.count("*").alias("n_scored"),
            rmse().alias("rmse"),
            rmse("mean").alias("mean_rmse"),
        )

    models = fit_factor_models(
        train, *(AlsSettings(rank=rank, reg=reg) for rank in ranks for reg in regs)
    )
    metrics = materialize(union_rows(*map(evaluate_model, models)))
    sort_key = F.struct("rmse", "factor_rank", "reg")
    return metrics.withColumn(
        "is_best", sort_key.eqNullSafe(metrics.agg(F.min(sort_key)).scalar())
    )
