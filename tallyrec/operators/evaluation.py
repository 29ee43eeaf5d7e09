"""Prediction error and ranking metrics. Scored rows have a ``rating`` and a nullable ``prediction``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, PAIR, RATING, USER
from tallyrec.functions.numeric import round_to
from tallyrec.operators.cold_start import WARM
from tallyrec.operators.ordering import top_k
from tallyrec.operators.relational import lookup

ERROR_EDGES = (1, 2, 3, 4)


def join_predictions(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Inner join the test rows to ``predictions``, which must have one row per user-item pair."""
    return lookup(test, predictions, PAIR)


def _error(prediction: Column | str) -> Column:
    return F.col(RATING) - (
        F.col(prediction) if isinstance(prediction, str) else prediction
    )


def residuals(scored: DataFrame) -> DataFrame:
    """Add ``error`` (rating minus prediction), ``squared_error`` and ``absolute_error``."""
    error = _error("prediction")
    return scored.withColumns(
        {"error": error, "squared_error": error * error, "absolute_error": F.abs(error)}
    )


def mse(prediction: Column | str = "prediction") -> Column:
    """Return the mean squared error aggregate over non-null predictions; null if there are none."""
    return F.avg(_error(prediction) * _error(prediction))


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return the root mean squared error aggregate."""
    return F.sqrt(mse(prediction))


def mae(prediction: Column | str = "prediction") -> Column:
    """Return the mean absolute error aggregate over non-null predictions; null if there are none."""
    return F.avg(F.abs(_error(prediction)))


def bucket_labels(edges: Sequence[float] = ERROR_EDGES) -> list[str]:
    """Return the report label for each bucket's absolute error range."""
    return [f">= {low} and < {high}" for low, high in zip((0, *edges), edges)] + [
        f">= {edges[-1]}"
    ]


def error_buckets(edges: Sequence[float] = ERROR_EDGES) -> list[Column]:
    """Return aggregates ``err_0``, ``err_1``, ... counting the absolute errors in each bucket defined by ``edges``.

    An error equal to an edge to nine decimal places goes in the upper bucket, to tolerate floating-point noise.
    """
    bucket_index = sum(
        (F.abs(_error("prediction")) >= edge - 5e-10).cast("int") for edge in edges
    )
    return [
        F.count_if(bucket_index == index).alias(f"err_{index}")
        for index in range(len(edges) + 1)
    ]


def error_histogram(
    scored: DataFrame, edges: Sequence[float] = ERROR_EDGES
) -> DataFrame:
    """Return one row per error ``bucket``, including empty buckets, with its ``label`` and count ``n``."""
    counts = scored.agg(*error_buckets(edges))
    buckets = counts.select(F.posexplode(F.array(*counts.columns)).alias("bucket", "n"))
    return buckets.select(
        "bucket", F.lit(bucket_labels(edges))[F.col("bucket")].alias("label"), "n"
    )


def error_report(scored: DataFrame) -> DataFrame:
    """Return one row with the prediction count ``n_scored``, ``rmse``, ``mae`` and the ``error_buckets`` counts."""
    return scored.agg(
        F.count("prediction").alias("n_scored"),
        rmse().alias("rmse"),
        mae().alias("mae"),
        *error_buckets(),
    )


def warm_and_cold_report(scored: DataFrame) -> DataFrame:
    """Return a report like ``error_report``, with separate RMSEs for the warm and cold segments."""
    is_warm = F.col("segment") == WARM
    prediction = F.col("prediction")
    return scored.agg(
        F.count(prediction).alias("n_scored"),
        F.count_if(is_warm).alias("n_warm"),
        rmse(F.when(~is_warm, prediction)).alias("cold_rmse"),
        rmse(F.when(is_warm, prediction)).alias("warm_rmse"),
        rmse().alias("rmse"),
        *error_buckets(),
    )


def format_report(report: Mapping) -> str:
    """Format a report as one line per bucket, followed by the RMSE."""
    bucket_lines = (
        f"{label}: {report[f'err_{index}']}"
        for index, label in enumerate(bucket_labels())
    )
    return "\n".join([*bucket_lines, f"RMSE: {report['rmse']}"])


def prediction_coverage(test: DataFrame, scored: DataFrame) -> DataFrame:
    """Count test rows (``n_test``), predictions (``n_scored``) and pairs with unequal row counts (``n_mismatched``)."""
    expected = test.select(
        *PAIR,
        F.lit(1).alias("asked"),
        F.lit(0).alias("answered"),
        F.lit(0).alias("scored"),
    )
    actual = scored.select(
        *PAIR, F.lit(0), F.lit(1), F.col("prediction").isNotNull().cast("int")
    )
    pair_counts = (
        expected.union(actual)
        .groupBy(*PAIR)
        .agg(*(F.sum(c).alias(c) for c in ("asked", "answered", "scored")))
    )
    return pair_counts.agg(
        F.sum("scored").alias("n_scored"),
        F.sum("asked").alias("n_test"),
        F.count_if(F.col("asked") != F.col("answered")).alias("n_mismatched"),
    ).fillna(0)


def require_coverage(test: DataFrame, scored: DataFrame) -> None:
    """Raise ``ValueError`` unless ``scored`` has exactly one row for each test row."""
    n_mismatched = prediction_coverage(test, scored).first()["n_mismatched"]
    if n_mismatched:
        raise ValueError(
            f"{n_mismatched} user-item pairs were not scored once per test row."
        )


def error_by_segment(scored: DataFrame) -> DataFrame:
    """Compute the row count, mean prediction, RMSE and MAE per cold-start segment and actual rating."""
    return scored.groupBy("segment", RATING).agg(
        F.count("*").alias("n"),
        F.avg("prediction").alias("mean_prediction"),
        rmse().alias("rmse"),
        mae().alias("mae"),
    )


def compare_predictions(
    scored: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Return one row with each prediction column's RMSE and the number of rows where the second is strictly closer."""
    return scored.agg(
        F.count("*").alias("n"),
        rmse(first_col).alias(f"{first_col}_rmse"),
        rmse(second_col).alias(f"{second_col}_rmse"),
        F.count_if(F.abs(_error(second_col)) < F.abs(_error(first_col))).alias(
            f"n_{second_col}_closer"
        ),
    )


def ranking_quality(scored: DataFrame, k: int = 5) -> DataFrame:
    """Compute NDCG@k for users with at least two targets. ``scored`` has one row per pair; the gain is ``rating``."""

    def compute_dcg(score: Column, name: str) -> DataFrame:
        top_items = top_k(scored, [USER], [score.desc(), ITEM], k)
        return top_items.groupBy(USER).agg(
            F.sum(F.col(RATING) / F.log2(F.col("place") + 1)).alias(name)
        )

    return (
        scored.groupBy(USER)
        .agg(F.count("*").alias("n_targets"))
        .filter(F.col("n_targets") >= 2)
        .join(compute_dcg(round_to(F.col("prediction"), 9), "achieved"), USER)
        .join(compute_dcg(F.col(RATING), "ideal"), USER)
        .select(USER, "n_targets", F.try_divide("achieved", "ideal").alias("ndcg"))
    )


def list_quality(
    recommendations: DataFrame, test: DataFrame, relevance_threshold: float = 4.0
) -> DataFrame:
    """Evaluate ``recommendations`` against the relevant test items, those rated at least ``relevance_threshold``.

    Returns one row with mean ``precision``, mean ``recall`` and ``hit_rate`` over the ``n_users`` who have both
    recommendations and relevant items. ``n_items`` counts distinct recommended items to expose low catalogue coverage.
    """
    relevant = (
        test.filter(F.col(RATING) >= relevance_threshold)
        .select(*PAIR, F.lit(True).alias("liked"))
        .distinct()
    )
    pairs = recommendations.select(*PAIR, F.lit(True).alias("offered")).join(
        relevant, PAIR, "full"
    )
    user_counts = pairs.groupBy(USER).agg(
        F.count("offered").alias("offered"),
        F.count("liked").alias("liked"),
        F.count_if(F.col("offered") & F.col("liked")).alias("hits"),
    )
    hits = F.col("hits")
    metrics = user_counts.filter((F.col("offered") > 0) & (F.col("liked") > 0)).agg(
        F.count("*").alias("n_users"),
        F.avg(hits / F.col("offered")).alias("precision"),
        F.avg(hits / F.col("liked")).alias("recall"),
        F.avg((hits > 0).cast("int")).alias("hit_rate"),
    )
    return metrics.withColumn(
        "n_items", recommendations.agg(F.count_distinct(ITEM)).scalar()
    )
