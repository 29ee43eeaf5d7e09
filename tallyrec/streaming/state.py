"""Stateful streaming operators backed by Spark's state store, so a micro-batch only accesses its own keys.

Each operator pre-aggregates map-side, so a hot key shuffles only a few rows per Arrow batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyrec.columns import PAIR, RATING
from tallyrec.operators.events import SET, event_rejection_reason

# Number of hash buckets (state store keys) per id kind. Must not change once a stream has started.
ID_BUCKETS = 1024


def _apply_with_state(
    stream_df: DataFrame,
    keys: Sequence[str],
    pre_aggregate: Callable[[pd.DataFrame], pd.DataFrame],
    update_state: Callable[
        [tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]
    ],
    output_schema: str,
    state_schema: str,
) -> DataFrame:
    reduced_df = stream_df.mapInPandas(
        lambda pdfs: map(pre_aggregate, pdfs), stream_df.schema
    )
    return reduced_df.groupBy(*keys).applyInPandasWithState(
        update_state, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def smallest_event_ids(
    stream_df: DataFrame, k: int, num_buckets: int = ID_BUCKETS
) -> DataFrame:
    """Emit the ``k`` smallest distinct ``event_ids`` seen for each ``kind`` and ``id``, whenever they change.

    The overhead of a Python call far exceeds the cost of processing one id's few events, so ids are hashed into
    ``num_buckets`` buckets and all ids in a bucket are updated together.
    """
    arrow_schema = pa.schema({"id": pa.string(), "event_id": pa.int64()})

    def to_record_batch(pdf: pd.DataFrame) -> pa.RecordBatch:
        return pa.record_batch(
            [pdf[name].to_numpy() for name in arrow_schema.names], schema=arrow_schema
        )

    def select_k_smallest(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices to keep, sorted by id and event id, and their dictionary-encoded ids.

        Only the first occurrence of a duplicate is kept.
        """
        id_codes = batch["id"].dictionary_encode().indices.to_numpy()
        event_ids = batch["event_id"].to_numpy()
        order = np.lexsort((event_ids, id_codes))
        order = order[
            (np.diff(id_codes[order], prepend=-1) != 0)
            | (np.diff(event_ids[order], prepend=0) != 0)
        ]
        order = order[
            np.arange(len(order)) - np.searchsorted(id_codes[order], id_codes[order])
            < k
        ]
        return order, id_codes[order]

    def pre_aggregate(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.iloc[select_k_smallest(to_record_batch(pdf))[0]]

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_batches = (
            [pa.ipc.read_record_batch(pa.py_buffer(state.get[0]), arrow_schema)]
            if state.exists
            else []
        )
        is_new = np.zeros(sum(map(len, state_batches)), bool)
        for pdf in pdfs:
            batch = pa.concat_batches([*state_batches, to_record_batch(pdf)])
            indices, id_codes = select_k_smallest(batch)
            state_batches = [batch.take(indices)]
            is_new = np.append(is_new, np.ones(len(pdf), bool))[indices]
        if is_new.any():
            state.update((state_batches[0].serialize().to_pybytes(),))
            changed = np.flatnonzero(np.isin(id_codes, id_codes[is_new]))
            batch, offsets = state_batches[0].take(changed), np.flatnonzero(
                np.diff(id_codes[changed], prepend=-1)
            )
            event_ids = pa.ListArray.from_arrays(
                np.append(offsets, len(batch)), batch["event_id"]
            )
            ids, event_ids = (
                column.to_numpy(zero_copy_only=False)
                for column in (batch["id"].take(offsets), event_ids)
            )
            yield pd.DataFrame({"kind": key[0], "id": ids, "event_ids": event_ids})

    bucketed_df = stream_df.withColumn("bucket", F.pmod(F.xxhash64("id"), num_buckets))
    output_schema = "kind string, id string, event_ids array<bigint>"
    return _apply_with_state(
        bucketed_df,
        ["kind", "bucket"],
        pre_aggregate,
        update_state,
        output_schema,
        "held binary",
    )


def superseding_events(events: DataFrame) -> DataFrame:
    """Emit each event that becomes the latest for its pair, with the ``old_rating`` that it replaces.

    An invalid event gets its own state key, so it is emitted once. Events are passed through pandas as strings,
    which distinguishes null from NaN and supports dates outside the pandas timestamp range.
    """
    keys = [*PAIR, "faulty_id"]

    def pre_aggregate(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(["micros", "event_id"]).drop_duplicates(
            keys, keep="last"
        )

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        columns = (
            [pdf[name].tolist() for name in ("micros", "event_id", "stars", "fields")]
            for pdf in pdfs
        )
        *latest, fields = max(
            (row for values in columns for row in zip(*values)), key=lambda row: row[:2]
        )
        *old_sort_key, old_stars = state.getOption or (None,)
        if latest[:2] > old_sort_key:
            state.update(tuple(latest))
            yield pd.DataFrame([(fields, old_stars)], columns=["fields", "old_stars"])

    epoch_micros = F.expr(
        "coalesce(timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', rated_at), 0)"
    )
    serialized_df = events.select(
        *PAIR,
        F.when(event_rejection_reason().isNotNull(), F.col("event_id"))
        .cast("string")
        .alias("faulty_id"),
        epoch_micros.alias("micros"),
        "event_id",
        F.when(F.col("event_kind") == SET, F.col(RATING)).cast("string").alias("stars"),
        F.array(*(F.col(name).cast("string") for name in events.columns)).alias(
            "fields"
        ),
    )
    output_schema = "fields array<string>, old_stars string"
    state_schema = "micros bigint, event_id bigint, stars string"
    fields = (
        F.col("fields")[i].cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(events.dtypes)
    )
    old_rating = F.col("old_stars").cast("double").alias("old_rating")
    return _apply_with_state(
        serialized_df, keys, pre_aggregate, update_state, output_schema, state_schema
    ).select(*fields, old_rating)
