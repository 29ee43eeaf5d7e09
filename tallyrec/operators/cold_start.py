"""Cold-start detection and mean-rating fallbacks for rows that a model cannot score.

A user or item is new to a model if none of its rows remain after pruning, even if it was in the training data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, USER
from tallyrec.execution import materialize
from tallyrec.functions.numeric import null_to_zero
from tallyrec.operators.ratings import (
    RatingMeans,
    attach_means,
    prune_by_support,
    union_users_and_items,
)
from tallyrec.operators.relational import lookup, sieved_rows, anti_join

WARM = "warm"
NEW_USER = "new_user"
NEW_ITEM = "new_item"
NEW_BOTH = "new_both"


def warm_rows(df: DataFrame, means: RatingMeans) -> DataFrame:
    """Return rows whose user and item are both in ``means``. Most cold rows are filtered out before the shuffle."""
    df = sieved_rows(sieved_rows(df, means.users, USER), means.items, ITEM)
    return lookup(
        lookup(df, means.users, USER, "left_semi"), means.items, ITEM, "left_semi"
    )


def cold_start_fallback(
    df: DataFrame,
    means: RatingMeans,
    name: str = "fallback",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``segment`` and a fallback prediction in column ``name``, which is null for warm rows.

    ``means`` holds the ids known to the model. A new user gets the item's mean, a new item gets the user's
    mean, and a row where both are new gets the overall mean. See ``attach_means`` for ``carried``.
    """
    has_user = F.col("user_mean").isNotNull()
    has_item = F.col("item_mean").isNotNull()
    segment = (
        F.when(has_user & has_item, WARM)
        .when(has_item, NEW_USER)
        .when(has_user, NEW_ITEM)
    )
    fallback = F.when(
        ~(has_user & has_item), F.coalesce("item_mean", "user_mean", "overall_mean")
    )
    return attach_means(df, means, *carried).select(
        *df.columns,
        *carried,
        segment.otherwise(NEW_BOTH).alias("segment"),
        fallback.alias(name),
    )


def cold_start_segments(df: DataFrame, means: RatingMeans) -> DataFrame:
    """Add a ``segment`` column: ``warm``, ``new_user``, ``new_item`` or ``new_both``."""
    return cold_start_fallback(df, means).drop("fallback")


def compare_fallbacks(train: DataFrame, test: DataFrame, threshold: int) -> DataFrame:
    """Return the cold test rows with fallback predictions from both the pruned and the full training data."""
    means = RatingMeans.of(train)
    pruned = materialize(prune_by_support(train, threshold, means))
    cold_rows = cold_start_fallback(test, RatingMeans.of(pruned), "pruned_mean").filter(
        F.col("segment") != WARM
    )
    comparison = cold_start_fallback(
        cold_rows.drop("segment"), means.restricted_to(pruned), "unpruned_mean"
    )
    return comparison.select(*test.columns, "segment", "pruned_mean", "unpruned_mean")


def cold_start_keys(train: DataFrame, test: DataFrame, threshold: int) -> DataFrame:
    """Return the cold-start users and items in ``test``, with their row counts and a ``reason``.

    An id is ``unseen`` in training, has ``low_support``, or is ``orphaned``: it has enough rows, but all of
    them were pruned because the corresponding user or item had low support.
    """
    means = RatingMeans.of(train)
    known_means = means.restricted_to(prune_by_support(train, threshold, means))
    train_rows = null_to_zero("n")
    reason = (
        F.when(train_rows == 0, "unseen")
        .when(train_rows <= threshold, "low_support")
        .otherwise("orphaned")
    )

    def find_cold_ids(key: str, support: DataFrame, known_ids: DataFrame) -> DataFrame:
        cold_ids = anti_join(
            test.groupBy(key).agg(F.count("*").alias("test_rows")), known_ids, key
        )
        return cold_ids.join(support, key, "left").select(
            key, "test_rows", train_rows.alias("train_rows"), reason.alias("reason")
        )

    return union_users_and_items(
        find_cold_ids(USER, means.users, known_means.users),
        find_cold_ids(ITEM, means.items, known_means.items),
    )
