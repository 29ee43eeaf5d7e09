"""Streaming predictions for incoming ratings, and error monitoring for the fallback predictor."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrec import filesystem
from tallyrec.columns import RATING, RATING_COLUMNS
from tallyrec.execution import materialize, scratch_scope
from tallyrec.jobs.models import (
    load_factor_predictor,
    load_item_model,
    save_factor_predictor,
)
from tallyrec.operators import events as feed
from tallyrec.operators.baselines import predict_means
from tallyrec.operators.factorization import AlsSettings, FactorPredictor
from tallyrec.operators.ratings import FACTOR_SUPPORT_THRESHOLD, RatingMeans
from tallyrec.sources.store import Commit, Store, Table
from tallyrec.sources.tables import RATINGS_SCHEMA
from tallyrec.streaming.runner import commit_batches

_SCORED_SCHEMA = f"event_id bigint, {RATINGS_SCHEMA}, segment string, prediction double"

ITEM_PREDICTIONS = Table("predictions", _SCORED_SCHEMA)
FACTOR_PREDICTIONS = Table("predictions", f"{_SCORED_SCHEMA}, model_version int")
SCORED_COUNT = Table("scored_count", "n bigint")
DAILY_ERROR_SUMS = Table(
    "daily_error",
    "rated_on date, n_on_time bigint, n_late bigint, squared_error double, absolute_error double",
    key=("rated_on",),
)


def keep_item_predictions(
    events: DataFrame, model: Store, store: Store, every: str | None = None
) -> StreamingQuery:
    """Score each new rating once with the item model saved in ``model`` and append it to ``ITEM_PREDICTIONS``."""
    item_model = load_item_model(model)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(
            ITEM_PREDICTIONS, item_model.restricted_to(batch_df).score(batch_df)
        )

    return commit_batches(feed.new_ratings(events), store, process_batch, every)


def keep_daily_error(
    events: DataFrame, means: RatingMeans, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``daily_error``, the error of the training ``means`` on each day's on-time ratings."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        error = F.when(~feed.is_late(), F.col(RATING) - F.col("prediction"))
        delta_df = materialize(
            predict_means(batch_df, means.restricted_to(batch_df))
            .groupBy(feed.rated_on())
            .agg(
                F.count_if(~feed.is_late()).alias("n_on_time"),
                F.count_if(feed.is_late()).alias("n_late"),
                F.sum(error * error).alias("squared_error"),
                F.sum(F.abs(error)).alias("absolute_error"),
            )
        )
        by_day = delta_df.unionByName(
            store.read_keys(DAILY_ERROR_SUMS, delta_df.select("rated_on"))
        ).groupBy("rated_on")
        commit.upsert(
            DAILY_ERROR_SUMS,
            by_day.agg(*(F.sum(name).alias(name) for name in delta_df.columns[1:])),
        )

    return commit_batches(feed.dated_ratings(events), store, process_batch, every)


def daily_error(store: Store) -> DataFrame:
    """Return daily counts of on-time and late ratings, with the ``rmse`` and ``mae`` of the on-time ratings."""
    return store.read(DAILY_ERROR_SUMS).select(
        "rated_on",
        "n_on_time",
        "n_late",
        F.sqrt(F.try_divide("squared_error", "n_on_time")).alias("rmse"),
        F.try_divide("absolute_error", "n_on_time").alias("mae"),
    )


class RefreshingFactorScorer:
    """Scores new ratings with the current factor model and retrains it in the background as ratings accumulate.

    Each micro-batch is scored with the latest saved model and appended to ``FACTOR_PREDICTIONS``, so no rating is
    scored by a model trained on it. When the rating count exceeds that model's training set size by more than the
    ``growth`` fraction, a background thread fits the next model while scoring continues. The model is saved in a
    single commit and loaded by the next micro-batch. Each model is labeled with its training set size, so the
    retraining schedule survives a restart.
    """

    def __init__(
        self,
        train: DataFrame,
        store: Store,
        growth: float = 0.05,
        threshold: int = FACTOR_SUPPORT_THRESHOLD,
        settings: AlsSettings = AlsSettings(),
    ) -> None:
        self.train = train
        self.store = store
        self.models = Store(store.spark, filesystem.join(store.path, "model"))
        self.growth = growth
        self.threshold = threshold
        self.settings = settings
        self._train_rows = train.count()
        self._trainer = ThreadPoolExecutor(max_workers=1)
        self._training: Future | None = None

    def start(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Fit an initial model if none is saved, then start scoring ``events``."""
        if not self.models.labels():
            self._retrain_if_due()
        return commit_batches(
            feed.new_ratings(events),
            self.store,
            self._score,
            every,
            afterwards=self._nudge_trainer,
        )

    def await_training(self) -> None:
        """Block until any retraining in progress finishes, and re-raise its exception if it failed."""
        if self._training:
            self._training.result()

    def _score(self, batch_df: DataFrame, commit: Commit) -> None:
        snapshot = self.models.snapshot()
        scored_df = (
            load_factor_predictor(snapshot).restricted_to(batch_df).score(batch_df)
        )
        commit.append(
            FACTOR_PREDICTIONS,
            scored_df.withColumn("model_version", F.lit(len(snapshot.labels()))),
        )
        counts_df = self.store.read(SCORED_COUNT).union(batch_df.agg(F.count("*")))
        commit.replace(SCORED_COUNT, counts_df.agg(F.sum("n").alias("n")))

    def _nudge_trainer(self) -> None:
        if self._training is None or self._training.done():
            self.await_training()
            self._training = self._trainer.submit(self._retrain_if_due)

    def _retrain_if_due(self) -> None:
        snapshot = self.store.snapshot()
        model_labels = self.models.labels()
        rating_count = (
            self._train_rows + (snapshot.read(SCORED_COUNT).first() or [0])[0]
        )
        if model_labels and rating_count <= int(model_labels[-1]) * (1 + self.growth):
            return
        streamed_df = snapshot.read(FACTOR_PREDICTIONS).select(*RATING_COLUMNS)
        with scratch_scope(self.store.spark):
            predictor = FactorPredictor.fit(
                self.train.unionByName(streamed_df), self.threshold, self.settings
            )
            save_factor_predictor(predictor, self.models, label=str(rating_count))
