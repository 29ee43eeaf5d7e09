"""Estimate yearly pay from country, employment, years worked and job roles.

Pay is in local currency, so the model fits log pay: each country has a baseline (``level``), and every other answer
is a categorical feature (``tag``) with an additive effect shared across countries. Baselines are medians and effects
come from a robust regression, because mistyped amounts and pay periods would otherwise dominate the fit. Effects
are stored in a DataFrame, so there is no limit on the number of features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import COUNTRY, PAY
from tallyrec.execution import materialize, release
from tallyrec.functions.numeric import clamp, null_to_zero
from tallyrec.functions.text import blank_to_null
from tallyrec.operators.relational import lookup
from tallyrec.operators.survey import with_yearly_pay

_MAX_LOG_PAY = 44.0

# Polyak heavy-ball parameters for curvatures between 0.05 and 1. Updates are scaled so curvature never exceeds 1.
_LEARNING_RATE = 4 / (1 + 0.05**0.5) ** 2
_MOMENTUM = ((1 - 0.05**0.5) / (1 + 0.05**0.5)) ** 2


def _approx_median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5)


def _extract_features(survey: DataFrame) -> DataFrame:
    """Extract ``log_pay`` (null unless pay is positive) and feature ``tags`` per response, bucketing years worked."""

    def fill_missing(col_name: str) -> Column:
        return F.coalesce(blank_to_null(F.col(col_name)), F.lit("NA"))

    years = F.col("years_worked").try_cast("bigint")
    bucket = F.coalesce(
        F.when(years >= 0, F.round(3 * F.sqrt(years))).cast("string"), F.lit("NA")
    )
    role_tags = F.transform(
        F.split(fill_missing("job_roles"), ";"),
        lambda role: F.concat(F.lit("role="), role),
    )
    other_tags = F.array(
        F.concat(F.lit("employment="), fill_missing("employment")),
        F.concat(F.lit("years="), bucket),
    )
    tags = F.sort_array(F.array_union(other_tags, role_tags)).alias("tags")
    return with_yearly_pay(survey).select(
        "respondent", COUNTRY, PAY, F.log(PAY).alias("log_pay"), tags
    )


def _with_country_baseline(df: DataFrame, value: Column) -> DataFrame:
    """Add ``level``: the country's median ``value``, falling back to the median of country medians, then to 0."""
    baselines = materialize(
        df.groupBy(COUNTRY).agg(_approx_median(value).alias("level"))
    )
    global_baseline = baselines.agg(_approx_median(F.col("level"))).scalar()
    return lookup(df, baselines, COUNTRY).withColumn(
        "level", F.coalesce("level", global_baseline, F.lit(0.0))
    )


def _feature_set_key() -> Column:
    """Hash ``tags`` into a compact join key named ``profile``."""
    return F.unhex(F.md5(F.to_json("tags"))).alias("profile")


def _sum_feature_effects(features: DataFrame, effects: DataFrame) -> DataFrame:
    """Sum ``effect`` per ``profile``, given one row per profile and tag in ``features``."""
    return (
        lookup(features, effects.select("tag", "effect"), "tag")
        .groupBy("profile")
        .agg(F.sum("effect").alias("effect"))
    )


def _fit_feature_effects(
    train: DataFrame, huber_delta: float, reg: float, iterations: int
) -> DataFrame:
    """Fit each ``tag``'s ``effect`` by Huber regression on ``excess``, using gradient descent with momentum."""
    feature_sets = train.groupBy("tags").agg(
        F.count("*").alias("n"), _approx_median(F.col("excess")).alias("excess")
    )
    tag_count = F.size("tags").alias("width")
    tag = F.explode("tags").alias("tag")
    features = materialize(
        feature_sets.select(_feature_set_key(), "n", "excess", tag_count, tag)
    )
    scale = (F.sum(F.col("n") * F.col("width")) + reg).alias("scale")
    effects = materialize(
        features.groupBy("tag").agg(
            scale, F.lit(0.0).alias("effect"), F.lit(0.0).alias("change")
        )
    )
    neg_gradient = F.sum(
        F.col("n") * clamp(F.col("excess") - F.col("effect"), -huber_delta, huber_delta)
    ).alias("pull")
    step = _LEARNING_RATE * (F.col("pull") - reg * F.col("effect")) / F.col(
        "scale"
    ) + _MOMENTUM * F.col("change")
    for _ in range(iterations):
        neg_gradients = (
            lookup(features, _sum_feature_effects(features, effects), "profile")
            .groupBy("tag")
            .agg(neg_gradient)
        )
        updated = effects.join(neg_gradients, "tag").withColumns(
            {"effect": F.col("effect") + step, "change": step}
        )
        previous = effects
        effects = materialize(updated.drop("pull"))
        release(previous)
    release(features)
    return effects


def estimate_pay(
    survey: DataFrame,
    huber_multiplier: float = 2.0,
    reg: float = 0.1,
    iterations: int = 16,
) -> DataFrame:
    """Return every response with its ``yearly_pay``, if present, and a positive pay ``estimate``.

    The fit runs for ``iterations`` steps and does not drop outliers. Instead, residuals are clipped at
    ``huber_multiplier`` times the median absolute deviation (MAD) of log pay from the country baseline, ignoring
    zero deviations. ``reg`` is the L2 penalty, equivalent to that many extra rows on which a feature has no effect.
    """
    df = materialize(_extract_features(survey))
    residual = F.col("log_pay") - F.col("level")
    train = materialize(
        _with_country_baseline(df, F.col("log_pay"))
        .select("tags", residual.alias("excess"))
        .dropna()
    )
    mad = (
        train.filter(F.col("excess") != 0)
        .agg(_approx_median(F.abs("excess")))
        .first()[0]
        or 0.0
    )
    effects = _fit_feature_effects(
        train, huber_multiplier * mad, reg, iterations if mad else 0
    )

    features = (
        df.select("tags")
        .distinct()
        .select(_feature_set_key(), F.explode("tags").alias("tag"))
    )
    df = lookup(
        df.select("*", _feature_set_key()),
        _sum_feature_effects(features, effects),
        "profile",
        "left",
    )
    df = materialize(
        df.drop("tags", "profile").withColumn("effect", null_to_zero("effect"))
    )
    estimate = F.exp(clamp(F.col("level") + F.col("effect"), 0.0, _MAX_LOG_PAY)).alias(
        "estimate"
    )
    return _with_country_baseline(df, F.col("log_pay") - F.col("effect")).select(
        "respondent", COUNTRY, PAY, estimate
    )
