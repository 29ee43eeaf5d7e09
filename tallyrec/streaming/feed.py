"""Streaming jobs on the rating feed that maintain the cleaned event log, item means and support threshold crossings.

Late events are never dropped, and results do not depend on batch boundaries or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyrec.columns import ITEM, RATING
from tallyrec.functions.numeric import null_to_zero
from tallyrec.jobs.rating_table import INVALID_EVENTS, PAIRS
from tallyrec.operators import events as feed
from tallyrec.operators.ratings import (
    FACTOR_SUPPORT_THRESHOLD,
    NEIGHBOUR_SUPPORT_THRESHOLD,
    RatingMeans,
    by_kind,
    union_users_and_items,
)
from tallyrec.operators.relational import lookup, semi_join
from tallyrec.sources.store import Commit, Store, Table
from tallyrec.sources.tables import RATINGS_SCHEMA
from tallyrec.streaming.runner import commit_batches
from tallyrec.streaming.state import ID_BUCKETS, smallest_event_ids, superseding_events

EVENT_LOG = Table(
    "events",
    f"event_id bigint, {RATINGS_SCHEMA}, event_kind string, rated_on date, is_late boolean",
    partition_by=("rated_on",),
)
ITEM_MEANS = Table(
    "item_means",
    "item_id string, n bigint, mean_rating double, total double",
    key=(ITEM,),
)
THRESHOLD_CROSSINGS = Table(
    "crossings",
    "threshold int, kind string, id string, train_rows bigint, event_id bigint",
    key=("threshold", "kind", "id"),
)

# Subtracting a rating above this magnitude from a running total would leave floating-point error.
_MAX_INCREMENTAL_MAGNITUDE = 1e4


def keep_event_log(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events, append valid ones to the date-partitioned ``EVENT_LOG``, and quarantine the rest."""

    def apply_batch(batch_df: DataFrame, commit: Commit) -> None:
        valid_df = feed.usable_events(batch_df)
        commit.append(
            EVENT_LOG,
            valid_df.select("*", feed.rated_on(), feed.is_late().alias("is_late")),
        )
        commit.upsert(INVALID_EVENTS, feed.get_invalid_events(batch_df))

    return commit_batches(feed.deduplicate_events(events), store, apply_batch, every)


def keep_item_means(
    events: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain ``ITEM_MEANS`` as ratings are inserted, updated and deleted.

    Streaming state provides the previous rating of each changed user-item pair; the pairs are also persisted in
    the store. Each batch applies deltas to an item's count and total, which avoids re-aggregating a hot item
    in every batch that affects it.
    """

    def apply_batch(batch_df: DataFrame, commit: Commit) -> None:
        rating = F.when(F.col("event_kind") == feed.SET, F.col(RATING))
        changes_df = feed.usable_events(batch_df).withColumns(
            {RATING: rating, "last_event_id": F.col("event_id")}
        )
        sums_df = _compute_updated_item_sums(changes_df, store)
        commit.upsert(PAIRS, changes_df)
        commit.upsert(INVALID_EVENTS, feed.get_invalid_events(batch_df))
        commit.upsert(
            ITEM_MEANS,
            sums_df.withColumn("mean_rating", F.try_divide("total", "n")),
            F.col("n") == 0,
        )

    return commit_batches(superseding_events(events), store, apply_batch, every)


def _compute_updated_item_sums(changes_df: DataFrame, store: Store) -> DataFrame:
    """Compute the updated rating count ``n`` and sum ``total`` for each item in ``changes_df``."""

    def to_deltas(df: DataFrame, column: str, sign: int = 1) -> DataFrame:
        return df.select(
            ITEM,
            sign * F.col(column).isNotNull().cast("bigint"),
            sign * null_to_zero(column),
        )

    recompute_items_df = (
        changes_df.filter(F.abs("old_rating") > _MAX_INCREMENTAL_MAGNITUDE)
        .select(ITEM)
        .distinct()
    )
    previous_sums_df = store.read_keys(
        ITEM_MEANS, changes_df.select(ITEM).distinct()
    ).select(ITEM, "n", "total")
    unchanged_df = previous_sums_df.union(to_deltas(changes_df, "old_rating", -1))
    if not recompute_items_df.isEmpty():
        other_pairs_df = store.read_keys(PAIRS, recompute_items_df).join(
            changes_df, list(PAIRS.key), "left_anti"
        )
        unchanged_df = lookup(
            unchanged_df, recompute_items_df, ITEM, "left_anti"
        ).union(to_deltas(other_pairs_df, RATING))
    combined_df = unchanged_df.union(to_deltas(changes_df, RATING))
    return combined_df.groupBy(ITEM).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def keep_support_crossings(
    events: DataFrame,
    trained: RatingMeans,
    store: Store,
    thresholds: Sequence[int] = (FACTOR_SUPPORT_THRESHOLD, NEIGHBOUR_SUPPORT_THRESHOLD),
    every: str | None = None,
    buckets: int = ID_BUCKETS,
) -> StreamingQuery:
    """Record in ``THRESHOLD_CROSSINGS`` the new rating event at which each id exceeds a support threshold.

    Each user or item id starts from its row count in ``trained``. Events are counted in event id order, so a
    late event can change a crossing. The state for each id is therefore the set of its smallest event ids, capped
    at the number needed to exceed the highest threshold; the set also deduplicates events. State is partitioned
    into ``buckets``, each of which a task loads in full: allow roughly one bucket per 10,000 ids, and do not
    change the bucket count across restarts.
    """
    join_keys = ["kind", "id"]
    required_count = max(thresholds) + 1
    support_df = union_users_and_items(trained.users, trained.items).select(
        *join_keys, F.col("n").alias("train_rows")
    )

    def apply_batch(batch_df: DataFrame, commit: Commit) -> None:
        candidates_df = batch_df.join(
            semi_join(support_df, batch_df, *join_keys), join_keys, "left"
        ).fillna({"train_rows": 0})
        candidates_df = candidates_df.filter(F.col("train_rows") < required_count)
        crossing_index = (F.col("threshold") - F.col("train_rows")).cast("int")
        crossings_df = candidates_df.withColumn(
            "threshold", F.explode(F.lit(list(thresholds)))
        )
        crossings_df = crossings_df.withColumn(
            "event_id", F.get("event_ids", crossing_index)
        )
        commit.upsert(
            THRESHOLD_CROSSINGS, crossings_df.filter(F.col("event_id").isNotNull())
        )

    new_ratings_df = by_kind(events.filter(feed.is_new_rating()), "event_id")
    return commit_batches(
        smallest_event_ids(new_ratings_df, required_count, buckets),
        store,
        apply_batch,
        every,
    )
