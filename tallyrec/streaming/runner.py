"""Shared streaming helpers: Parquet file sources and an idempotent sink that commits to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyrec import filesystem
from tallyrec.execution import materialize, scratch_scope
from tallyrec.sources.store import Commit, Store
from tallyrec.sources.tables import EVENTS_SCHEMA, SURVEY_SCHEMA

FILES_PER_BATCH = 1000


def _read_parquet_stream(
    spark: SparkSession, inbox: str, schema: str, files_per_batch: int
) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )


def arriving_answers(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream survey responses from the Parquet files that arrive in ``inbox``."""
    return _read_parquet_stream(spark, inbox, SURVEY_SCHEMA, files_per_batch)


def arriving_events(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rating events from the Parquet files that arrive in ``inbox``."""
    return _read_parquet_stream(spark, inbox, EVENTS_SCHEMA, files_per_batch)


def commit_batches(
    stream_df: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Commit], object],
    trigger_interval: str | None = None,
    output_mode: str = "append",
    afterwards: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start a query that commits the writes made by ``apply_batch`` to ``store`` once per micro-batch.

    The query runs every ``trigger_interval``, such as ``"1 minute"``; by default it processes the available data
    and stops. Its checkpoint is kept in the store, so a restart resumes from there. Replayed batches are
    identified by their commit label and are not applied twice. ``afterwards`` is a post-commit callback.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch {batch_id}"
        with scratch_scope(store.spark):
            # Fully consume every batch, even a replayed one, because that is what commits the streaming state.
            # Reading it back in the store's session enables adaptive joins, which stateful streams disable.
            materialized_df = materialize(batch_df, store.spark)
            if label not in store.labels():
                with store.commit(label) as commit:
                    apply_batch(materialized_df, commit)
        if afterwards:
            afterwards()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", filesystem.join(store.path, "checkpoint")
    ).start()
