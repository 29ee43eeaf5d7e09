"""A stored table of the current rating for each user-item pair, maintained by merging in rating events.

A deleted pair is kept as a tombstone row with a null rating. The tombstone records the deletion time, so an older,
late-arriving event cannot restore the pair, and the final state does not depend on how events are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import PAIR, RATING
from tallyrec.execution import materialize
from tallyrec.operators.events import (
    split_by_arrival_time,
    deciding_events,
    get_invalid_events,
)
from tallyrec.sources.store import Commit, Store, Table
from tallyrec.sources.tables import EVENTS_SCHEMA, RATINGS_SCHEMA

PAIRS = Table(
    "pairs",
    f"{RATINGS_SCHEMA}, rated_at timestamp_ntz, last_event_id bigint",
    key=tuple(PAIR),
)
INVALID_EVENTS = Table(
    "quarantine", f"{EVENTS_SCHEMA}, reason string", key=("event_id",)
)


def initialize_table(ratings: DataFrame, store: Store) -> None:
    """Initialize the table with the mean rating of each pair. Does nothing if the store already has commits."""
    if store.labels():
        return
    means = ratings.groupBy(*PAIR).agg(F.avg(RATING).alias(RATING))
    with store.commit("start") as commit:
        commit.replace(
            PAIRS,
            means.withColumns({"rated_at": F.lit(None), "last_event_id": F.lit(None)}),
        )


def apply_events(events: DataFrame, commit: Commit) -> DataFrame:
    """Upsert the pairs changed by ``events`` and quarantine invalid events, as part of ``commit``.

    Returns the changed pairs with their ``rating`` and ``old_rating``, either of which is null if absent.
    """
    latest_events = materialize(deciding_events(events))
    version = F.struct("rated_at", "last_event_id")
    existing = commit.store.read_keys(PAIRS, latest_events.select(*PAIR))
    previous_state = existing.select(
        *PAIR, F.col(RATING).alias("old_rating"), version.alias("old")
    )
    joined = latest_events.join(previous_state, PAIR, "left")
    changes = materialize(
        joined.filter(F.col("old").isNull() | (version > F.col("old"))).drop("old")
    )
    commit.upsert(PAIRS, changes)
    commit.upsert(INVALID_EVENTS, get_invalid_events(events))
    return changes


def merge_events(events: DataFrame, store: Store) -> None:
    """Merge one batch of events into the table. The merge is idempotent."""
    with store.commit("events") as commit:
        apply_events(events, commit)


def current_ratings(store: Store) -> DataFrame:
    """Return the current ratings, excluding tombstones. ``last_event_id`` is null if no event has updated the pair."""
    return store.read(PAIRS).filter(F.col(RATING).isNotNull()).drop("rated_at")


def merge_backlog(events: DataFrame, store: Store, n_batches: int = 2) -> DataFrame:
    """Merge a backlog of events in ``n_batches`` commits and return the result of ``current_ratings``."""
    for batch in split_by_arrival_time(events, n_batches):
        merge_events(batch, store)
    return current_ratings(store)
