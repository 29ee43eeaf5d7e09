"""Training data jobs that prune ratings, encode ids as integers and maintain the id dictionaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, USER
from tallyrec.execution import run_concurrently, materialize
from tallyrec.operators.dictionary import (
    decode_ids,
    encode_ids,
    id_dictionary,
    new_entries,
)
from tallyrec.operators.ratings import (
    FACTOR_SUPPORT_THRESHOLD,
    RatingMeans,
    attach_support,
    low_support_keys,
    prune_by_support,
    union_users_and_items,
)
from tallyrec.sources.sinks import write_table
from tallyrec.sources.store import Store, Table

USER_IDS = Table("user_ids", "user_id string, idx int, generation int")
ITEM_IDS = Table("item_ids", "item_id string, idx int, generation int")


def prune_ratings(
    ratings: DataFrame, output_dir: str, threshold: int = FACTOR_SUPPORT_THRESHOLD
) -> DataFrame:
    """Return the retained ratings with their support counts and write the pruned ids to ``output_dir/low_support``."""
    means = RatingMeans.of(ratings)
    write_table(low_support_keys(means, threshold), output_dir, "low_support")
    return attach_support(ratings, means, above=threshold)


def encode_ratings(
    ratings: DataFrame, output_dir: str, threshold: int = FACTOR_SUPPORT_THRESHOLD
) -> DataFrame:
    """Prune the ratings, encode their ids as integers and write ``encoded``, ``user_ids`` and ``item_ids``.

    Returns the ratings decoded from those three tables, with both the original and the integer ids.
    """
    retained_ratings = materialize(prune_by_support(ratings, threshold))
    users, items = run_concurrently(
        ratings.sparkSession,
        lambda: write_table(
            id_dictionary(retained_ratings, USER), output_dir, "user_ids"
        ),
        lambda: write_table(
            id_dictionary(retained_ratings, ITEM), output_dir, "item_ids"
        ),
    )
    encoded = encode_ids(
        encode_ids(retained_ratings, users, USER, "user_idx"), items, ITEM, "item_idx"
    )
    stored = write_table(encoded, output_dir, "encoded")
    return decode_ids(
        decode_ids(stored, items, ITEM, "item_idx"), users, USER, "user_idx"
    )


def extend_dictionaries(ratings: DataFrame, store: Store) -> DataFrame:
    """Assign indices to the users and items missing from the stored dictionaries. Existing indices never change.

    Returns both dictionaries. An entry's ``generation`` is the number of preceding commits, starting at 0.
    """
    generation = F.lit(len(store.labels()))
    with store.commit("ids") as commit:

        def append_new_ids(table: Table, key: str) -> None:
            commit.append(
                table,
                new_entries(store.read(table), ratings, key).withColumn(
                    "generation", generation
                ),
            )

        run_concurrently(
            store.spark,
            partial(append_new_ids, USER_IDS, USER),
            partial(append_new_ids, ITEM_IDS, ITEM),
        )
    return union_users_and_items(store.read(USER_IDS), store.read(ITEM_IDS))
