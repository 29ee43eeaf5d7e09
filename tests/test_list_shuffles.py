"""Generating recommendations for a subset of users shuffles only those users' ratings."""

from tallyrec.execution import materialize
from tallyrec.operators.factorization import AlsSettings, FactorModel, FactorPredictor
from tallyrec.operators.ratings import RatingMeans
from tests.test_placement import NO_BROADCAST_CONF, get_shuffle_row_counts


def capture_shuffle_counts(monkeypatch, module):
    """Patch ``module.materialize`` and return a list that accumulates each call's shuffle row counts."""
    shuffle_counts = []

    def materialize_spy(df):
        df.collect()
        if df._jdf.queryExecution().executedPlan().nodeName() == "AdaptiveSparkPlan":
            shuffle_counts.extend(get_shuffle_row_counts(df))
        return materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return shuffle_counts


def make_ratings_df(spark):
    columns = (
        "string(id div 10) user_id",
        "string(id % 40) item_id",
        "1d + id % 5 rating",
    )
    return materialize(spark.range(3000, numPartitions=1).selectExpr(*columns))


def test_small_batch_does_not_shuffle_factors_of_other_users(spark, configure):
    train_df = make_ratings_df(spark)
    means = RatingMeans.of(train_df)
    batch_df = train_df.filter("user_id = '7'")
    factor_dfs = (
        df.selectExpr(df.columns[0], "n", "array(total) features")
        for df in (means.users, means.items)
    )
    predictor = FactorPredictor(FactorModel(*factor_dfs, AlsSettings()), means)
    configure(NO_BROADCAST_CONF)
    batch_predictor = predictor.restricted_to(batch_df)
    assert (
        len(batch_predictor.model.users.collect()) == 1
        and get_shuffle_row_counts(batch_predictor.model.users)[0] == 1
    )
    assert sorted(batch_predictor.score(batch_df).collect()) == sorted(
        predictor.score(batch_df).collect()
    )
