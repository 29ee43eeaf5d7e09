"""Validation and deduplication for the rating change feed.

An event sets or removes one user's rating of one item. Records with the same ``event_id`` are duplicates, and
any of them may arrive late or out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import PAIR, RATING, RATING_COLUMNS
from tallyrec.functions.numeric import null_to_zero
from tallyrec.operators.ratings import has_ids, is_valid_rating

SET = "set"
REMOVE = "remove"
LATE_AFTER_HOURS = 24


def event_rejection_reason() -> Column:
    """Return the reason an event cannot be applied to a ratings table, or null if it is valid."""
    kind = F.col("event_kind")
    return (
        F.when(~has_ids(), "missing_id")
        .when(F.col("rated_at").isNull(), "missing_time")
        .when(kind.isNull() | ~kind.isin(SET, REMOVE), "unknown_kind")
        .when((kind == SET) & ~is_valid_rating(), "bad_rating")
    )


def is_late() -> Column:
    """Return whether an event arrived more than ``LATE_AFTER_HOURS`` after its event time."""
    return F.col("arrived_at") > F.col("rated_at") + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )


def rated_on() -> Column:
    """Return the event date in UTC."""
    return F.col("rated_at").cast("date").alias("rated_on")


def usable_events(events: DataFrame) -> DataFrame:
    """Return the events with no ``event_rejection_reason``, including duplicates."""
    return events.filter(event_rejection_reason().isNull())


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the distinct invalid events to quarantine, with their rejection ``reason``."""
    return (
        events.withColumn("reason", event_rejection_reason())
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def is_new_rating() -> Column:
    """Return whether an event sets a valid rating."""
    return (F.col("event_kind") == SET) & is_valid_rating()


def new_ratings(events: DataFrame) -> DataFrame:
    """Return the deduplicated ratings set by the feed, with their ``event_id``. Supports batch and streaming input."""
    return deduplicate_events(
        events.filter(is_new_rating()).select("event_id", *RATING_COLUMNS)
    )


def dated_ratings(events: DataFrame) -> DataFrame:
    """Return ``new_ratings`` for events with a non-null ``rated_at``, including event and arrival times."""
    dated_events = events.filter(is_new_rating() & F.col("rated_at").isNotNull())
    return deduplicate_events(
        dated_events.select("event_id", *RATING_COLUMNS, "rated_at", "arrived_at")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop duplicate deliveries from ``events``.

    Streaming state holds only the event ids. There is no watermark because duplicates can arrive arbitrarily late.
    """
    return (
        events.dropDuplicates(["event_id"]) if events.isStreaming else events.distinct()
    )


def deciding_events(events: DataFrame) -> DataFrame:
    """Return the latest valid event per user and item by ``rated_at``, breaking ties by highest ``event_id``.

    The result has ``rated_at``, ``last_event_id`` and ``rating``, which is null for a removal.
    """
    rating = F.when(F.col("event_kind") == SET, F.col(RATING)).alias(RATING)
    latest_event = F.max(
        F.struct("rated_at", F.col("event_id").alias("last_event_id"), rating)
    )
    return (
        usable_events(events)
        .groupBy(*PAIR)
        .agg(latest_event.alias("newest"))
        .select(*PAIR, "newest.*")
    )


def split_by_arrival_time(events: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split ``events`` into ``n_batches`` consecutive arrival time intervals of equal length."""
    arrival_time = F.col("arrived_at").cast("timestamp").cast("double")
    min_time, max_time = events.agg(
        null_to_zero(F.min(arrival_time)), null_to_zero(F.max(arrival_time))
    ).first()
    batch_index = F.floor(
        (arrival_time - min_time) * n_batches / (max_time - min_time + 1)
    )
    return [events.filter(batch_index == index) for index in range(n_batches)]
