"""Mean and bias baseline predictors for benchmarking rating models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, RATING, RATING_COLUMNS, USER
from tallyrec.execution import materialize, materialize_all
from tallyrec.functions.numeric import clamp, null_to_zero
from tallyrec.operators.cell_blocks import Refit
from tallyrec.operators.evaluation import error_report, rmse
from tallyrec.operators.least_squares import CellLayout
from tallyrec.operators.ratings import (
    RatingMeans,
    attach_means,
    by_kind,
    global_mean,
    mean_by,
    rating_cells,
)
from tallyrec.operators.relational import lookup, union_rows


def predict_means(df: DataFrame, means: RatingMeans) -> DataFrame:
    """Add ``prediction``: the item's mean rating, falling back to the user's mean and then the overall mean."""
    prediction = F.coalesce("item_mean", "user_mean", "overall_mean")
    return attach_means(df, means).select(*df.columns, prediction.alias("prediction"))


def mean_baseline_errors(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the ``error_report`` for the overall, user and item mean baselines. Unseen ids use the overall mean."""
    with_means = materialize(attach_means(test, RatingMeans.of(train)).drop(USER, ITEM))

    def evaluate_predictor(predictor: str) -> DataFrame:
        scored = with_means.withColumn(
            "prediction", F.coalesce(f"{predictor}_mean", "overall_mean")
        )
        return error_report(scored).select(F.lit(predictor).alias("predictor"), "*")

    return union_rows(*map(evaluate_predictor, ("overall", "user", "item")))


def bias_baseline(
    train: DataFrame, test: DataFrame, num_iterations: int = 10, damping: float = 5.0
) -> DataFrame:
    """Predict each test rating as the overall mean plus a user bias and an item bias.

    Each iteration fits the item biases and then the user biases to the residuals, holding the other side fixed.
    ``damping`` acts as that many extra zero-residual ratings, shrinking the biases of rare ids toward 0.
    """
    with CellLayout(rating_cells(train)) as layout:
        mean = global_mean(layout.cells).first()["mean_rating"]

        def compute_residuals(
            biases: np.ndarray, n: np.ndarray, total: np.ndarray
        ) -> np.ndarray:
            return total - n * (mean + biases)

        refit = Refit(1, compute_residuals, lambda sums, n: sums / (n + damping))
        users, items = layout.alternate(F.array(F.lit(0.0)), refit, num_iterations)
    bias = F.col("features")[0]
    with_biases = lookup(
        test, users.select(USER, bias.alias("user_offset")), USER, "left"
    )
    with_biases = lookup(
        with_biases, items.select(ITEM, bias.alias("item_offset")), ITEM, "left"
    )
    prediction = clamp(
        F.lit(mean).cast("double")
        + null_to_zero("user_offset")
        + null_to_zero("item_offset")
    )
    return with_biases.select(*test.columns, prediction.alias("prediction"))


def monthly_backtest(train: DataFrame, test: DataFrame) -> DataFrame:
    """Backtest ``predict_means`` on each calendar month of ``test``, using only ``train`` and earlier months.

    Cumulative sums per id and month are computed in one pass, so the cost does not grow with the number of months.
    """
    month = "month_start"
    events = materialize(
        test.select(*RATING_COLUMNS, F.trunc("rated_at", "month").alias(month))
    )
    history = by_kind(
        events.unionByName(train, allowMissingColumns=True), month, RATING
    )
    by_id = materialize(mean_by(history, "kind", "id", month).drop("mean_rating"))
    overall = (
        by_id.filter(F.col("kind") == "item")
        .groupBy(F.lit("overall"), F.lit(None), month)
        .sum("n", "total")
    )

    # Training rows have a null month, so they sort first.
    prior_months = (
        Window.partitionBy("kind", "id")
        .orderBy(month)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    means = by_id.union(overall).withColumn(
        "mean", F.sum("total").over(prior_months) / F.sum("n").over(prior_months)
    )
    means = means.filter(F.col(month).isNotNull())
    item_means, user_means, overall_means = materialize_all(
        means.filter(F.col("kind") == "item").select(
            F.col("id").alias(ITEM), month, F.col("mean").alias("by_item")
        ),
        means.filter(F.col("kind") == "user").select(
            F.col("id").alias(USER), month, F.col("mean").alias("by_user")
        ),
        means.filter(F.col("kind") == "overall").select(
            month, F.col("mean").alias("overall")
        ),
    )
    for table, join_keys in (
        (item_means, [ITEM, month]),
        (user_means, [USER, month]),
        (overall_means, [month]),
    ):
        events = lookup(events, table, join_keys)
    is_cold_item = F.col("by_item").isNull()
    is_cold_user = F.col("by_user").isNull()
    return events.groupBy(month).agg(
        F.count_if(~is_cold_item).alias("n_by_item"),
        F.count_if(is_cold_item & ~is_cold_user).alias("n_by_user"),
        F.count_if(is_cold_item & is_cold_user).alias("n_overall"),
        rmse(F.coalesce("by_item", "by_user", "overall")).alias("rmse"),
    )
