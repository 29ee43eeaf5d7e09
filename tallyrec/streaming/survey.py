"""Streaming survey reports, updated as responses arrive. The aggregation state is one row per country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyrec.columns import COUNTRY
from tallyrec.jobs.survey import write_counts_report
from tallyrec.operators.survey import (
    country_counts,
    group_stats,
    filter_responses_with_pay,
    with_total,
)
from tallyrec.sources.store import Commit, Store, Table
from tallyrec.streaming.runner import commit_batches

COUNTRY_COUNTS = Table("counts", "country string, n bigint", key=(COUNTRY,))
SALARY_STATS = Table(
    "salary_stats",
    "country string, n bigint, min_salary bigint, max_salary bigint, mean_salary double",
    key=(COUNTRY,),
)


def current_counts(store: Store) -> DataFrame:
    """Return the current respondent counts per country, with their total."""
    return with_total(store.read(COUNTRY_COUNTS))


def keep_respondent_counts(
    answers: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``current_counts`` and publish them as the store's ``report`` after each micro-batch."""

    def process_batch(updates_df: DataFrame, commit: Commit) -> None:
        commit.upsert(COUNTRY_COUNTS, updates_df)

    def publish_report() -> None:
        write_counts_report(current_counts(store), store.path)

    return commit_batches(
        country_counts(answers), store, process_batch, every, "update", publish_report
    )


def keep_salary_stats(
    answers: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``SALARY_STATS``; each micro-batch upserts only the countries that changed."""

    def process_batch(updates_df: DataFrame, commit: Commit) -> None:
        commit.upsert(SALARY_STATS, updates_df)

    return commit_batches(
        group_stats(filter_responses_with_pay(answers), COUNTRY),
        store,
        process_batch,
        every,
        "update",
    )
