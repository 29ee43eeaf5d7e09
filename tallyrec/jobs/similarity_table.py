"""Build and incrementally update a stored Pearson similarity matrix.

The table stores each pair's running sums alongside its weight. New ratings can only add to the rows that survive
pruning, so a refresh adds the changed cells' deltas to those sums. Only users with a changed cell contribute deltas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, PAIR, USER
from tallyrec.execution import run_concurrently, materialize, materialize_all
from tallyrec.functions.numeric import null_to_zero
from tallyrec.operators.co_rating import MEMBERS, co_rating_sums
from tallyrec.operators.events import new_ratings
from tallyrec.operators.ratings import NEIGHBOUR_SUPPORT_THRESHOLD, rating_cells
from tallyrec.operators.relational import lookup, semi_join, sieved_rows
from tallyrec.operators.similarity import (
    PAIRING_RANGES,
    PAIRING_SUMS,
    rename_to_item_pairs,
    co_rating_pairs,
    pairing_count,
    pairing_ranges,
    pairing_terms,
    with_weights,
)
from tallyrec.sources.store import Store, Table

_ITEM_PAIR = ["item_i", "item_j"]
_CELL_SUMS = ("n", "total", "squares")
_ADDED_UP = ("n_shared", *PAIRING_SUMS)
_PAIR_STATE = (*_ADDED_UP, *PAIRING_RANGES)

SIMILARITY = Table(
    "similarity",
    "item_i string, item_j string, weight double, "
    + ", ".join(f"{name} double" for name in _PAIR_STATE),
    key=tuple(_ITEM_PAIR),
)
CELLS = Table(
    "cells",
    "user_id string, item_id string, n bigint, total double, squares double, low double, high double",
)
USER_SUPPORT = Table("user_support", "user_id string, n bigint", key=(USER,))
ITEM_SUPPORT = Table("item_support", "item_id string, n bigint", key=(ITEM,))
APPLIED_EVENTS = Table("applied_events", "event_id bigint")
SETTINGS = Table("settings", "threshold int")


def build_similarity(
    ratings: DataFrame, store: Store, threshold: int = NEIGHBOUR_SUPPORT_THRESHOLD
) -> None:
    """Compute similarities for the pairs ``item_i <= item_j`` in ``ratings`` and overwrite ``SIMILARITY``."""
    with store.commit("build") as commit:
        commit.replace(CELLS, rating_cells(ratings))
        cells = commit.written(CELLS)
        single_row = store.spark.range(1, numPartitions=1)
        run_concurrently(
            store.spark,
            lambda: commit.replace(USER_SUPPORT, _count_support(cells, USER)),
            lambda: commit.replace(ITEM_SUPPORT, _count_support(cells, ITEM)),
            lambda: commit.replace(
                APPLIED_EVENTS, single_row.limit(0).toDF("event_id")
            ),
            lambda: commit.replace(
                SETTINGS, single_row.select(F.lit(threshold).alias("threshold"))
            ),
        )
        retained_ids = {
            key: commit.written(table).filter(F.col("n") > threshold).select(key)
            for table, key in ((USER_SUPPORT, USER), (ITEM_SUPPORT, ITEM))
        }
        retained_cells = materialize(_join_cells_to_ids(cells, retained_ids))
        commit.replace(
            SIMILARITY,
            rename_to_item_pairs(
                with_weights(
                    co_rating_pairs(retained_cells),
                    retained_cells,
                    USER,
                    ITEM,
                    *_PAIR_STATE,
                )
            ),
        )


def refresh_similarity(events: DataFrame, store: Store) -> DataFrame:
    """Apply each rating event exactly once and return the item pairs whose pairing count increased.

    The updated table matches a full rebuild, including previously pruned ratings that now pass the threshold.
    """
    new_events = materialize(
        new_ratings(events).join(store.read(APPLIED_EVENTS), "event_id", "left_anti")
    )
    new_cells = materialize(rating_cells(new_events))
    users, items = materialize_all(
        _support_change(store.read(USER_SUPPORT), new_cells, USER),
        _support_change(store.read(ITEM_SUPPORT), new_cells, ITEM),
    )
    cells = _get_retained_cells(
        store.read(CELLS),
        new_cells,
        users,
        items,
        store.read(SETTINGS).first()["threshold"],
    )
    affected_cells = materialize(semi_join(cells, cells.filter("changed"), USER))
    deltas = co_rating_sums(
        affected_cells, USER, ITEM, _delta_terms, diagonal=True, keep=_either_changed
    )
    deltas = materialize(deltas.withColumn("n_shared", F.col("new_users")))

    stored_pairs = store.read(SIMILARITY)
    for key in _ITEM_PAIR:
        stored_pairs = sieved_rows(stored_pairs, rename_to_item_pairs(deltas), key)
    sums = deltas.join(
        stored_pairs.select(*_ITEM_PAIR, F.struct(*_PAIR_STATE)).toDF(*MEMBERS, "old"),
        MEMBERS,
        "left",
    )
    range_merge_fns = {
        name: F.least if name.startswith("low") else F.greatest
        for name in PAIRING_RANGES
    }
    sums = sums.withColumns(
        {name: F.col(name) + null_to_zero(f"old.{name}") for name in _ADDED_UP}
        | {
            name: merge_fn(name, f"old.{name}")
            for name, merge_fn in range_merge_fns.items()
        }
    )
    n_before = null_to_zero("old.pairings").cast("bigint").alias("n_before")
    updated_pairs = rename_to_item_pairs(
        with_weights(
            sums, cells.select(*PAIR, "after.*"), USER, ITEM, n_before, *_PAIR_STATE
        )
    )

    support_increased = F.col("n") > F.col("n_before")
    with store.commit("refresh") as commit:
        run_concurrently(
            store.spark,
            lambda: commit.upsert(SIMILARITY, updated_pairs),
            lambda: commit.upsert(USER_SUPPORT, users.filter(support_increased)),
            lambda: commit.upsert(ITEM_SUPPORT, items.filter(support_increased)),
            lambda: commit.append(CELLS, new_cells),
            lambda: commit.append(APPLIED_EVENTS, new_events),
        )
    return updated_pairs.select(*_ITEM_PAIR, "n_before", pairing_count(), "weight")


def _count_support(cells: DataFrame, key: str) -> DataFrame:
    return cells.groupBy(key).agg(F.sum("n").alias("n"))


def _support_change(
    stored_support: DataFrame, new_cells: DataFrame, key: str
) -> DataFrame:
    """Return each id's rating count before (``n_before``) and after (``n``) adding ``new_cells``."""
    joined = stored_support.toDF(key, "old").join(
        _count_support(new_cells, key).toDF(key, "new"), key, "full"
    )
    return joined.select(
        key,
        null_to_zero("old").alias("n_before"),
        (null_to_zero("old") + null_to_zero("new")).alias("n"),
    )


def _join_cells_to_ids(cells: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """Inner join ``cells`` to each table in ``ids``, prefiltering to keep most unmatched rows out of the shuffle."""
    for step in (sieved_rows, lookup):
        for key, table in ids.items():
            cells = step(cells, table, key)
    return cells


def _get_retained_cells(
    stored_cells: DataFrame,
    new_cells: DataFrame,
    users: DataFrame,
    items: DataFrame,
    threshold: int,
) -> DataFrame:
    """Return the cells that now survive pruning, with ``before`` and ``after`` aggregates and a ``changed`` flag."""
    cells = stored_cells.withColumn("was_kept", F.lit(True)).unionByName(
        new_cells.withColumn("was_kept", F.lit(False))
    )
    retained_ids = {
        key: support.filter(F.col("n") > threshold).select(
            key, (F.col("n_before") > threshold).alias(f"had_{key}")
        )
        for support, key in ((items, ITEM), (users, USER))
    }
    was_kept = F.col("was_kept") & F.col(f"had_{USER}") & F.col(f"had_{ITEM}")
    cells = _join_cells_to_ids(cells, retained_ids).withColumn("was_kept", was_kept)
    before = (
        null_to_zero(F.sum(F.when(F.col("was_kept"), F.col(name)))).alias(name)
        for name in _CELL_SUMS
    )
    after = (
        *(F.sum(name).alias(name) for name in _CELL_SUMS),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    changed = (~F.bool_and("was_kept")).alias("changed")
    aggregates = F.struct(*before).alias("before"), F.struct(*after).alias("after")
    return materialize(cells.groupBy(*PAIR).agg(*aggregates, changed))


def _either_changed(left: Column, right: Column) -> Column:
    return left["changed"] | right["changed"]


def _delta_terms(left: Column, right: Column) -> dict[str, Column]:
    before = pairing_terms(left["before"], right["before"])
    deltas = {
        name: term - before[name]
        for name, term in pairing_terms(left["after"], right["after"]).items()
    }
    deltas["new_users"] = (before["pairings"] == 0).cast("int")
    return deltas | pairing_ranges(left["after"], right["after"])
