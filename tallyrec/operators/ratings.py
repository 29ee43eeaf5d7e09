"""Rating validation, mean ratings and pruning by support.

A ratings DataFrame has ``user_id``, ``item_id`` and ``rating``. Ids are matched exactly and rows are not
deduplicated. All other rating operators expect input that has passed through ``filter_valid_ratings``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, PAIR, RATING, RATING_COLUMNS, USER
from tallyrec.execution import materialize, materialize_all
from tallyrec.functions.numeric import hash_fraction, is_finite, null_to_zero
from tallyrec.operators.bundles import repartition_in_bundles
from tallyrec.operators.relational import (
    count_by,
    lookup,
    semi_join,
    sieved_for,
    sieved_rows,
)

# A user or item needs more training rows than this to be included in a model.
FACTOR_SUPPORT_THRESHOLD = 3
NEIGHBOUR_SUPPORT_THRESHOLD = 70

# Maps each entity kind to its id column.
ID_COLUMN_BY_KIND = {"user": USER, "item": ITEM}

# An id with more rows than this is a hot key and is salted across tasks. Other ids have a single salt value.
ROWS_PER_SLICE = 100_000
UNSALTED_SLICE = -1
SALT_COLUMNS = tuple(f"{prefix}_{key}" for key in PAIR for prefix in ("hot", "slice"))

# Expected number of sampled rows for an id at the hot key threshold. Sets the sampling rate for finding candidates.
_SAMPLES_PER_SLICE = 200


def has_ids() -> Column:
    """Return whether both the user id and the item id are non-null."""
    return F.col(USER).isNotNull() & F.col(ITEM).isNotNull()


def is_valid_rating() -> Column:
    """Return whether a row has both ids and a finite rating. The result is never null."""
    return has_ids() & F.col(RATING).isNotNull() & is_finite(F.col(RATING))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with both ids and a finite rating. Out-of-range ratings are kept."""
    return ratings.filter(is_valid_rating()).select(*RATING_COLUMNS)


def by_kind(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Unpivot the user and item ids into two rows of ``kind`` and ``id``, keeping ``extra_cols``."""
    ids = (
        F.struct(F.lit(kind).alias("kind"), F.col(key).alias("id"))
        for kind, key in ID_COLUMN_BY_KIND.items()
    )
    return df.select(F.inline(F.array(*ids)), *extra_cols)


def union_users_and_items(users: DataFrame, items: DataFrame) -> DataFrame:
    """Union a per-user and a per-item table into one keyed by ``kind`` and ``id``."""
    labelled = [
        table.select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), *table.drop(key).columns
        )
        for table, (kind, key) in zip((users, items), ID_COLUMN_BY_KIND.items())
    ]
    return labelled[0].unionByName(labelled[1])


def rating_cells(ratings: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate ratings per user and item into ``n``, ``total``, ``squares``, ``low`` and ``high``.

    These are the count, sum, sum of squares, minimum and maximum. Models operate on these cells, so duplicates of
    a pair collapse into one row, or one row per combination of ``extra_keys`` values.
    """
    rating = F.col(RATING)
    return ratings.groupBy(*PAIR, *extra_keys).agg(
        F.count("*").alias("n"),
        F.sum(rating).alias("total"),
        F.sum(rating * rating).alias("squares"),
        F.min(rating).alias("low"),
        F.max(rating).alias("high"),
    )


def mean_by(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the rating count ``n``, sum ``total`` and ``mean_rating`` per key."""
    sums = ratings.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum(RATING).alias("total")
    )
    return sums.withColumn("mean_rating", F.col("total") / F.col("n"))


def global_mean(sums: DataFrame) -> DataFrame:
    """Aggregate ``mean_by`` or ``rating_cells`` output into one row with the overall ``n`` and ``mean_rating``."""
    return sums.agg(
        null_to_zero(F.sum("n")).alias("n"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


@dataclass(frozen=True)
class RatingMeans:
    """Support and mean rating per user, per item and overall (a single row)."""

    users: DataFrame
    items: DataFrame
    overall: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingMeans:
        """Compute the means of ``ratings``."""
        users, items = materialize_all(mean_by(ratings, USER), mean_by(ratings, ITEM))
        return cls(users, items, global_mean(items))

    @classmethod
    def of_cells(cls, cells: DataFrame) -> RatingMeans:
        """Compute the rating means from pre-aggregated ``rating_cells`` output."""
        sums = (
            cells.groupBy(key).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            for key in PAIR
        )
        users, items = materialize_all(
            *(df.withColumn("mean_rating", F.col("total") / F.col("n")) for df in sums)
        )
        return cls(users, items, global_mean(items))

    def overall_mean(self) -> Column:
        """Return the global mean as a scalar subquery usable in any DataFrame; null if there are no ratings."""
        return self.overall.select("mean_rating").scalar()

    def restricted_to(self, df: DataFrame) -> RatingMeans:
        """Filter the user and item means to the ids in ``df``, leaving the overall mean unchanged."""
        keyed_tables = zip((self.users, self.items), PAIR)
        users, items = materialize_all(
            *(
                semi_join(sieved_for(table, df, key), df, key)
                for table, key in keyed_tables
            )
        )
        return RatingMeans(users, items, self.overall)


def attach_means(df: DataFrame, means: RatingMeans, *extra_cols: str) -> DataFrame:
    """Add ``user_mean``, ``item_mean`` and ``overall_mean``, each null if missing from ``means``.

    Each of ``extra_cols`` is also joined in from whichever ``means`` table, users or items, contains it.
    """
    for table, key, name in (
        (means.users, USER, "user_mean"),
        (means.items, ITEM, "item_mean"),
    ):
        available_cols = (column for column in extra_cols if column in table.columns)
        df = lookup(
            df,
            table.select(key, F.col("mean_rating").alias(name), *available_cols),
            key,
            "left",
        )
    return df.withColumn("overall_mean", means.overall_mean())


def attach_support(
    df: DataFrame, means: RatingMeans, above: int | None = None
) -> DataFrame:
    """Add ``user_rows`` and ``item_rows`` (0 for unknown ids). If ``above`` is set, keep rows where both exceed it."""
    for table, key, name in (
        (means.users, USER, "user_rows"),
        (means.items, ITEM, "item_rows"),
    ):
        support = table.select(key, F.col("n").alias(name))
        if above is None:
            df = lookup(df, support, key, "left").withColumn(name, null_to_zero(name))
        else:
            df = lookup(df, support.filter(F.col(name) > above), key)
    return df


def with_salt_columns(df: DataFrame, hot_threshold: int = ROWS_PER_SLICE) -> DataFrame:
    """Add ``SALT_COLUMNS`` so steps can share one shuffle per id column while spreading hot keys across tasks.

    ``hot_<column>`` is the row count for a hot key and null otherwise. For a hot key, the salt ``slice_<column>`` is
    the row's source partition id. Sampling is only used to find candidate keys; their counts are exact.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE / hot_threshold)
    keys = ["kind", "id"]
    candidates = count_by(by_kind(df.sample(fraction, seed=0)), *keys).filter(
        F.col("n") > fraction * hot_threshold / 2
    )
    counts = count_by(
        lookup(by_kind(df), F.broadcast(candidates), keys, "left_semi"), *keys
    )
    hot_keys = materialize(counts.filter(F.col("n") > hot_threshold))
    for kind, key in ID_COLUMN_BY_KIND.items():
        # Safe to broadcast: there is at most one hot key per ``hot_threshold`` rows.
        hot_counts = (
            hot_keys.filter(F.col("kind") == kind)
            .select("id", "n")
            .toDF(key, f"hot_{key}")
        )
        df = lookup(df, F.broadcast(hot_counts), key, "left")
    salts = {
        f"slice_{key}": F.when(is_hot_key(key), F.spark_partition_id()).otherwise(
            UNSALTED_SLICE
        )
        for key in PAIR
    }
    return df.withColumns(salts)


def is_hot_key(key: str) -> Column:
    """Return whether column ``key`` holds a hot key. Requires the columns added by ``with_salt_columns``."""
    return F.col(f"hot_{key}").isNotNull()


def salted_key_columns(key: str) -> list[str]:
    """Return the names of the ``key`` column and its salt column."""
    return [key, f"slice_{key}"]


def repartition_by_salted_key(df: DataFrame, key: str, tasks: int) -> DataFrame:
    """Repartition by salted ``key`` across ``tasks`` tasks, overwriting the salt with the assigned task index."""
    _, salt_col = salted_key_columns(key)
    task_index = F.pmod(F.pmod(F.xxhash64(key), tasks) + F.col(salt_col), tasks)
    return repartition_in_bundles(df.withColumn(salt_col, task_index), tasks, salt_col)


def prune_by_support(
    ratings: DataFrame,
    threshold: int,
    means: RatingMeans | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the ratings whose user and item each have more than ``threshold`` rows.

    Support is counted once, before filtering, so an id can end up with too few rows; ``prune_to_core``
    iterates until none does. Pass ``means`` to reuse precomputed means of ``ratings``.

    Without ``means``, input from ``with_salt_columns`` is counted with windows over the salted keys, by item and then
    by user. An upstream step by item and a downstream step by user then need no additional shuffles. If ``tasks`` is
    set, the shuffle from item to user partitioning uses ``repartition_by_salted_key``.
    """
    if means is None and set(SALT_COLUMNS) <= set(ratings.columns):
        flagged = ratings
        for key in (ITEM, USER):
            if tasks and key == USER:
                flagged = repartition_by_salted_key(flagged, key, tasks)
            support = F.coalesce(
                f"hot_{key}",
                F.count("*").over(Window.partitionBy(*salted_key_columns(key))),
            )
            flagged = flagged.withColumn(f"keeps_{key}", support > threshold)
        return flagged.filter(F.col(f"keeps_{ITEM}") & F.col(f"keeps_{USER}")).select(
            *ratings.columns
        )
    means = means or RatingMeans.of(ratings)
    for table, key in ((means.users, USER), (means.items, ITEM)):
        ratings = sieved_rows(ratings, table.filter(F.col("n") > threshold), key)
    return attach_support(ratings, means, above=threshold).select(*ratings.columns)


def low_support_keys(means: RatingMeans, threshold: int) -> DataFrame:
    """Return ``kind``, ``id`` and ``n`` for the users and items with at most ``threshold`` rows."""
    return (
        union_users_and_items(means.users, means.items)
        .filter(F.col("n") <= threshold)
        .select("kind", "id", "n")
    )


def split_holdout(
    ratings: DataFrame, share: float, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Split deterministically into training and holdout sets, holding out all rows of a random ``share`` of pairs."""
    is_holdout = hash_fraction(F.lit(seed), *PAIR) < share
    return ratings.filter(~is_holdout), ratings.filter(is_holdout)
