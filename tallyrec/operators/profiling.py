"""Pre-training profiling of rating tables: data quality, train/test leakage, skew and support threshold impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, PAIR, RATING, RATING_COLUMNS, USER
from tallyrec.execution import materialize, materialize_all
from tallyrec.functions.numeric import MAX_STARS, MIN_STARS, null_to_zero
from tallyrec.operators.ratings import (
    RatingMeans,
    attach_support,
    is_valid_rating,
    mean_by,
    prune_by_support,
    union_users_and_items,
)
from tallyrec.operators.relational import lookup, semi_join

_AUDIT_COLUMNS = (
    "dataset",
    "n_rows",
    "n_unusable",
    "n_off_scale",
    "n_users",
    "n_items",
    "n_pairs",
    "n_repeated_pairs",
    "n_conflicting_pairs",
)


def _union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    return train.withColumn("is_train", F.lit(True)).unionByName(
        test.withColumn("is_train", F.lit(False))
    )


def rating_table_audit(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count invalid rows, out-of-range ratings, distinct ids, and duplicate and conflicting pairs in raw ratings.

    Returns one row per table and one for their union, all derived from a single aggregation by user-item pair.
    """
    datasets = {
        "train": F.col("is_train"),
        "test": ~F.col("is_train"),
        "both": F.lit(True),
    }

    def aggregate_pair_stats(in_dataset: Column) -> Column:
        rating = F.when(in_dataset & is_valid_rating(), F.col(RATING))
        return F.struct(
            F.count_if(in_dataset).alias("rows"),
            F.count(rating).alias("usable"),
            F.count_if(~rating.between(MIN_STARS, MAX_STARS)).alias("off_scale"),
            (F.min(rating) < F.max(rating)).alias("conflicts"),
        )

    by_pair = _union_train_test(train, test).groupBy(*PAIR)
    pairs = materialize(
        by_pair.agg(
            *(aggregate_pair_stats(cond).alias(name) for name, cond in datasets.items())
        )
    )

    def count_distinct_ids(key: str) -> Column:
        ids = pairs.groupBy(key).agg(
            *(F.max(f"{name}.usable").alias(name) for name in datasets)
        )
        return ids.agg(
            F.struct(*(F.count_if(F.col(name) > 0).alias(name) for name in datasets))
        ).scalar()

    def aggregate_totals(name: str) -> Column:
        stats = F.col(name)
        return F.struct(
            null_to_zero(F.sum(stats["rows"])).alias("n_rows"),
            null_to_zero(F.sum(stats["rows"] - stats["usable"])).alias("n_unusable"),
            null_to_zero(F.sum(stats["off_scale"])).alias("n_off_scale"),
            F.count_if(stats["usable"] > 0).alias("n_pairs"),
            F.count_if(stats["usable"] > 1).alias("n_repeated_pairs"),
            F.count_if(stats["conflicts"]).alias("n_conflicting_pairs"),
        ).alias(name)

    def build_audit_row(name: str) -> Column:
        id_counts = F.col("users")[name].alias("n_users"), F.col("items")[name].alias(
            "n_items"
        )
        return F.struct(F.lit(name).alias("dataset"), *id_counts, F.col(f"{name}.*"))

    summary = pairs.agg(*map(aggregate_totals, datasets)).withColumns(
        {"users": count_distinct_ids(USER), "items": count_distinct_ids(ITEM)}
    )
    return summary.select(F.inline(F.array(*map(build_audit_row, datasets)))).select(
        *_AUDIT_COLUMNS
    )


def train_test_overlap(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the pairs in both tables, with row counts, the number of leaked test rows and the shared ratings."""
    in_both = (F.col("n_train") > 0) & (F.col("n_test") > 0)
    return (
        _union_train_test(semi_join(train, test, *PAIR), test)
        .groupBy(*RATING_COLUMNS)
        .agg(
            F.count_if("is_train").alias("n_train"),
            F.count_if(~F.col("is_train")).alias("n_test"),
        )
        .groupBy(*PAIR)
        .agg(
            F.sum("n_train").alias("n_train"),
            F.sum("n_test").alias("n_test"),
            null_to_zero(F.sum(F.when(in_both, F.col("n_test")))).alias("n_identical"),
            F.sort_array(F.collect_list(F.when(in_both, F.col(RATING)))).alias(
                "shared_ratings"
            ),
        )
        .filter(F.col("n_train") > 0)
    )


def compare_pruning_means(ratings: DataFrame, threshold: int) -> DataFrame:
    """Compare rating counts and means before and after pruning, per user, per item and overall (``all``)."""

    def union_means(means: RatingMeans) -> DataFrame:
        overall = means.overall.select(F.lit("all"), F.lit(None), "n", "mean_rating")
        return (
            union_users_and_items(means.users, means.items)
            .select("kind", "id", "n", "mean_rating")
            .union(overall)
        )

    before = RatingMeans.of(ratings)
    after = union_means(RatingMeans.of(prune_by_support(ratings, threshold, before)))
    joined = lookup(
        union_means(before),
        after.toDF("kind", "id", "n_kept", "mean_kept"),
        ["kind", "id"],
        "left",
    )
    return joined.withColumn("n_kept", null_to_zero("n_kept"))


def degree_profile(ratings: DataFrame) -> DataFrame:
    """Bucket users and items by row count in powers of two, with the share of rows in each bucket or higher."""
    degrees = union_users_and_items(mean_by(ratings, USER), mean_by(ratings, ITEM))
    degree_from = F.pow(2, F.length(F.bin("n")) - 1).cast("bigint").alias("degree_from")
    buckets = degrees.groupBy("kind", degree_from).agg(
        F.count("*").alias("n_ids"),
        F.sum("n").alias("n_rows"),
        F.max("n").alias("max_degree"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )
    kind_window = Window.partitionBy("kind")
    cumulative_rows = F.sum("n_rows").over(kind_window.orderBy(F.desc("degree_from")))
    return buckets.withColumn(
        "share_from", cumulative_rows / F.sum("n_rows").over(kind_window)
    )


def threshold_sweep(
    train: DataFrame,
    test: DataFrame,
    thresholds: Sequence[int] = (0, 1, 3, 10, 20, 40, 70, 100),
) -> DataFrame:
    """Count the retained rows and ids, resulting pairings and test rows per segment for each support threshold.

    A row is retained at every threshold below its support *level*, the minimum of its user's and its item's row
    counts, so the number of table scans does not depend on the number of thresholds.
    """
    level = F.least("user_rows", "item_rows")
    train_with_support = attach_support(train, RatingMeans.of(train))
    users, items = materialize_all(
        train_with_support.groupBy(USER).agg(
            F.max(level).alias("user_level"),
            *(F.count_if(level > t).alias(f"kept_{t}") for t in thresholds),
        ),
        train_with_support.groupBy(ITEM).agg(F.max(level).alias("item_level")),
    )
    test_levels = lookup(
        lookup(test, users.select(USER, "user_level"), USER, "left"),
        items,
        ITEM,
        "left",
    )
    combined = users.drop(USER).withColumn("is_test", F.lit(False))
    for df, is_test in (
        (items.drop(ITEM), False),
        (test_levels.select("user_level", "item_level"), True),
    ):
        combined = combined.unionByName(
            df.withColumn("is_test", F.lit(is_test)), allowMissingColumns=True
        )

    def aggregate_metrics(threshold: int) -> Column:
        n_retained = F.col(f"kept_{threshold}")
        is_test = F.col("is_test")
        warm_user = null_to_zero("user_level") > threshold
        warm_item = null_to_zero("item_level") > threshold
        return F.struct(
            F.lit(threshold).alias("threshold"),
            null_to_zero(F.sum(n_retained)).alias("kept_rows"),
            F.count_if(~is_test & warm_user).alias("n_users"),
            F.count_if(~is_test & warm_item).alias("n_items"),
            null_to_zero(F.sum(n_retained * n_retained)).alias("n_pairings"),
            F.count_if(is_test & warm_user & warm_item).alias("n_warm"),
            F.count_if(is_test & ~warm_user & warm_item).alias("n_new_user"),
            F.count_if(is_test & warm_user & ~warm_item).alias("n_new_item"),
            F.count_if(is_test & ~warm_user & ~warm_item).alias("n_new_both"),
        )

    return combined.agg(
        F.array(*map(aggregate_metrics, thresholds)).alias("rows")
    ).select(F.inline("rows"))
