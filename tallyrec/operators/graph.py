"""Graph algorithms on ratings and similarities: k-core pruning and connected components."""

from __future__ import annotations

import sys
from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, NEIGHBOUR, PAIR, USER
from tallyrec.execution import materialize, materialize_all, release
from tallyrec.functions.numeric import null_to_zero
from tallyrec.operators.ratings import union_users_and_items
from tallyrec.operators.relational import count_by, lookup
from tallyrec.operators.similarity import similar_items

MAX_UNION_FIND_EDGES = 50_000

# Pickle this module by value so executors can run _union_find without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def prune_to_core(ratings: DataFrame, threshold: int) -> DataFrame:
    """Return the k-core: the largest subset of ratings in which every id has more than ``threshold`` rows.

    Adds ``user_rows`` and ``item_rows``, counted within that subset. Each iteration drops low-support ids and
    subtracts their rows from their neighbours' counts. Iterations read materialized user-item counts rather than
    the ratings. These are compacted to the remaining ids whenever a quarter of the rows they cover have been pruned.
    """
    is_low_support = F.col("n") <= threshold

    def sum_rows(cells: DataFrame, key: str, output_col: str = "n") -> DataFrame:
        return cells.groupBy(key).agg(F.sum("rows").alias(output_col))

    def prune_counts(
        counts: DataFrame, key: str, neighbour_counts: DataFrame, neighbour_key: str
    ) -> DataFrame:
        removed = sum_rows(
            lookup(
                cells,
                neighbour_counts.filter(is_low_support),
                neighbour_key,
                "left_semi",
            ),
            key,
            "lost",
        )
        return (
            counts.filter(~is_low_support)
            .join(removed, key, "left")
            .select(key, (F.col("n") - null_to_zero("lost")).alias("n"))
        )

    def collect_stats() -> Row:
        """Count low-support ids and remaining rows. Each row counts once for its user and once for its item."""
        return (
            users.union(items)
            .agg(F.count_if(is_low_support), null_to_zero(F.sum("n")))
            .first()
        )

    cells = materialize(count_by(ratings, *PAIR).withColumnRenamed("n", "rows"))
    users, items = materialize_all(sum_rows(cells, USER), sum_rows(cells, ITEM))
    low_support_count, materialized_rows = collect_stats()
    while low_support_count:
        previous_counts = users, items
        users, items = materialize_all(
            prune_counts(users, USER, items, ITEM),
            prune_counts(items, ITEM, users, USER),
        )
        release(*previous_counts)
        low_support_count, remaining_rows = collect_stats()
        if low_support_count and remaining_rows <= 0.75 * materialized_rows:
            previous_cells = cells
            materialized_rows = remaining_rows
            cells = materialize(
                lookup(
                    lookup(cells, users, USER, "left_semi"), items, ITEM, "left_semi"
                )
            )
            release(previous_cells)
    release(cells)
    return lookup(
        lookup(ratings, users.toDF(USER, "user_rows"), USER),
        items.toDF(ITEM, "item_rows"),
        ITEM,
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops from two-column ``edges``, order the endpoints as ``a < b`` and deduplicate."""
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's ``leader`` from itself and its neighbours by lowest hash, seeded with ``iteration``."""

    def sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(iteration), node_col).alias("rank"),
            F.col(node_col).alias("node"),
        )

    symmetric_edges = edges.toDF("node", "other").unionByName(
        edges.toDF("other", "node")
    )
    representative = F.least(F.min(sort_key("other")), sort_key("node"))["node"]
    return materialize(
        symmetric_edges.groupBy("node").agg(representative.alias("leader"))
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on the edges in ``batches`` and yield each node with its component's ``leader``."""
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        columns = {
            "node": list(parents),
            "leader": [find_root(node) for node in parents],
        }
        yield pa.record_batch(
            {
                name: pa.array(values, batch["a"].type)
                for name, values in columns.items()
            }
        )


def _propagate_representatives(
    nodes: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Replace each ``leader`` in ``nodes`` with its own representative, if it has one."""
    joined = lookup(nodes, representatives.toDF("leader", "next"), "leader", "left")
    return joined.select("node", F.coalesce("next", "leader").alias("leader"))


def find_component_representatives(
    edges: DataFrame, max_local_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Map each non-isolated ``node`` in two-column ``edges`` to its component's representative, ``leader``.

    Uses randomised contraction (Boegeholz et al., 2020). Each iteration merges every node into its representative,
    removing a constant fraction of the nodes in expectation, so even a long chain takes a logarithmic number of
    iterations. Once at most ``max_local_edges`` edges remain, a single task finishes with union-find to avoid
    further iterations.
    """
    edges = _normalize_edges(edges)
    contractions: list[DataFrame] = []
    while not contractions or edges.count() > max_local_edges:
        mapping = _select_representatives(edges, len(contractions))
        contractions.append(mapping)
        relabelled = lookup(
            lookup(edges, mapping.toDF("a", "new_a"), "a"),
            mapping.toDF("b", "new_b"),
            "b",
        )
        previous = edges
        edges = _normalize_edges(relabelled.select("new_a", "new_b"))
        release(previous)

    labels = materialize(
        edges.coalesce(1).mapInArrow(_union_find, edges.toDF("node", "leader").schema)
    )
    for mapping in reversed(contractions):
        previous = labels
        labels = materialize(_propagate_representatives(mapping, labels))
        release(previous, mapping)
    release(edges)
    return labels


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_local_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by its smallest node, and the component's ``size``.

    ``nodes`` must have one column of distinct ids, and ``edges`` must have two id columns.
    """
    singletons = nodes.toDF("node").withColumn("leader", F.col("node"))
    labels = materialize(
        _propagate_representatives(
            singletons, find_component_representatives(edges, max_local_edges)
        )
    )
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, components, "leader").drop("leader")


def rating_components(ratings: DataFrame) -> DataFrame:
    """Label each user and item with its connected component's smallest item id, user count and item count.

    Each user is first contracted into one of their items, which leaves a much smaller item-only graph.
    """
    edges = ratings.select(*PAIR)
    anchor_items = materialize(edges.groupBy(USER).agg(F.min(ITEM).alias("node")))
    items = materialize(
        connected_components(
            edges.select(ITEM).distinct(),
            lookup(edges, anchor_items, USER).select(ITEM, "node"),
        )
    )
    users = lookup(anchor_items, items, "node").drop("node")
    nodes = lookup(
        union_users_and_items(users, items.withColumnRenamed("node", ITEM)),
        count_by(users, "component"),
        "component",
    )
    return nodes.select(
        "kind",
        "id",
        "component",
        F.col("n").alias("n_users"),
        F.col("size").alias("n_items"),
    )


def similar_item_groups(
    cells: DataFrame, min_weight: float = 0.8, min_support: int = 10
) -> DataFrame:
    """Group items into connected components over Pearson weights that meet ``min_weight`` and ``min_support``."""
    edges = similar_items(cells, min_support).filter(F.col("weight") >= min_weight)
    groups = connected_components(
        cells.select(ITEM).distinct(), edges.select(ITEM, NEIGHBOUR)
    )
    return groups.toDF(ITEM, "group_id", "group_size")
