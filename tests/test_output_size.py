"""Saved models and result tables compress well, even with high-cardinality IDs."""

from tallyrec.jobs import models
from tallyrec.operators.factorization import AlsSettings, FactorModel


def test_saved_model_and_scores_are_smaller_than_uncompressed_ids(
    spark, store, tmp_path
):
    users_df = spark.range(5000, numPartitions=1).selectExpr(
        "md5(string(id)) user_id", "1L n", "array(2d) features"
    )
    items_df = spark.range(1).selectExpr(
        "'a' item_id", "5000L n", "array(1.5d) features"
    )
    models.save_factor_model(
        FactorModel(users_df, items_df, AlsSettings(rank=1)), store
    )
    users_df.selectExpr("user_id", "'a' item_id").write.parquet(
        pairs_path := str(tmp_path / "pairs")
    )
    scores_df = models.score_pairs(
        spark, store.path, pairs_path, str(tmp_path / "out"), "parquet"
    )
    assert scores_df.filter("prediction = 3").count() == 5000
    for folder in ("store", "out"):
        assert (
            sum(path.stat().st_size for path in (tmp_path / folder).rglob("*.parquet"))
            < 0.7 * 5000 * 32
        )
