"""Exact Jaccard verification within clusters of candidate documents of any size.

Each task compares a bounded tile of full shingle sets and emits connected components rather than matching pairs.
Two lossless optimisations avoid comparing every tile of a large cluster. Prefix filtering on rare shingles
separates documents that only share a common passage, and a few pivots connect near duplicates of the same text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrec.execution import release
from tallyrec.llm.arrays import (
    GOLDEN_RATIO_64,
    component_roots,
    flatten_with_offsets,
    mix64,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    slices,
)
from tallyrec.llm.corpus import find_duplicate_keys, materialize_with_cleanup
from tallyrec.llm.words import SHINGLE_WORDS, Hashes, shingle_sets
from tallyrec.operators.graph import find_component_representatives
from tallyrec.operators.ordering import top_k
from tallyrec.operators.relational import count_by, lookup

_PIVOTS = 8
_SLAB_COLUMNS = 2048

# Per-set overhead added to the shingle count when sizing blocks. It bounds the number of tiny sets in a block.
_SET_WEIGHT = 256


def intersection_sizes(sets: Hashes) -> np.ndarray:
    """Compute pairwise intersection sizes of shingle sets as a product of incidence matrices.

    Shingles that occur in exactly the same sets, such as those of a copied passage, share one weighted column.
    """
    order = np.argsort(sets.values)
    set_ids = offsets_to_segment_ids(sets.offsets)[order]
    offsets = run_offsets(sets.values[order])
    starts, counts = offsets[:-1], np.diff(offsets)
    membership_hashes = np.add.reduceat(
        mix64(set_ids.view(np.uint64) + GOLDEN_RATIO_64), starts
    )
    _, columns, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )
    intersections = np.zeros((len(sets.sizes),) * 2)
    for chunk in (
        slice(start, start + _SLAB_COLUMNS)
        for start in range(0, len(columns), _SLAB_COLUMNS)
    ):
        selected = columns[chunk]
        incidence = np.zeros((len(intersections), len(selected)))
        incidence[
            set_ids[ranges(starts[selected], counts[selected])],
            np.arange(len(selected)).repeat(counts[selected]),
        ] = 1
        intersections += (incidence * weights[chunk]) @ incidence.T
    return intersections


@dataclass(frozen=True)
class Jaccard:
    """Matching rule that links two texts if their shingle sets have a Jaccard similarity of at least ``percent``.

    ``block_shingles`` is about half the shingles a task compares at a time, and ``crowd`` is the maximum size of
    a bucket or cluster that is compared pairwise. Neither limit affects recall.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    block_shingles: int = 2**17
    crowd: int = 2048

    def linked(self, texts: pa.Array) -> np.ndarray:
        """Return the adjacency matrix of matches for a bounded batch of texts, each with at least one word."""
        sets = shingle_sets(texts, self.shingle_words)
        intersections = intersection_sizes(sets)
        return 100 * intersections >= self.percent * (
            sets.sizes[:, None] + sets.sizes - intersections
        )


def _block_count(rule: Jaccard, condition: Column) -> Column:
    """Return the number of blocks needed for the sets in a group that satisfy ``condition``."""
    return F.ceil(
        F.sum(F.when(condition, F.col("size") + _SET_WEIGHT).otherwise(0))
        / rule.block_shingles
    )


def _compare(members: DataFrame, rule: Jaccard, *tile: str) -> DataFrame:
    """Label each member of each ``tile`` with the smallest node of its connected component within that tile."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, offsets = flatten_with_offsets(batch["members"])
            nodes = rows.field("node").to_numpy()
            texts = rows.field("text")
            leaders = nodes.copy()
            for start, end in pairwise(offsets.tolist()):
                leaders[start:end] = nodes[
                    start + component_roots(rule.linked(texts[start:end]))
                ]
            yield pa.record_batch({"node": nodes, "leader": leaders})

    tiles = members.groupBy(*tile).agg(
        F.sort_array(F.collect_list(F.struct("node", "text"))).alias("members")
    )
    return tiles.select("members").mapInArrow(
        label_components, "node bigint, leader bigint"
    )


def _apply_prefix_filter(crowded: DataFrame, rule: Jaccard) -> DataFrame:
    """Split oversized clusters by prefix filtering, keeping only the members that may have a match.

    Each set is ordered by descending shingle frequency. Two matching sets share at least ``percent`` of each, so
    their rarest shared shingle lies at least that far into both (Chaudhuri et al., 2006).
    """

    def explode_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_slice in slices(batch["text"]):
            sets = shingle_sets(batch["text"][row_slice], rule.shingle_words)
            parent_rows = batch.select(["node", "size"])[row_slice].take(
                offsets_to_segment_ids(sets.offsets)
            )
            yield pa.record_batch(
                [sets.values.view(np.int64), *parent_rows.columns],
                ["key", "node", "size"],
            )

    shared_shingles = materialize_with_cleanup(
        find_duplicate_keys(
            crowded, explode_shingles, "key bigint, node bigint, size bigint"
        )
    )
    frequency_rank = (
        F.row_number()
        .over(Window.partitionBy("node").orderBy(F.desc("n"), "key"))
        .cast("bigint")
    )
    ranked = lookup(
        shared_shingles, count_by(shared_shingles, "key"), "key"
    ).withColumn("depth", frequency_rank)
    rare_shingles = materialize_with_cleanup(
        ranked.filter(100 * F.col("depth") >= rule.percent * F.col("size")).select(
            "key", "node"
        )
    )
    star_edges = lookup(
        rare_shingles,
        rare_shingles.groupBy("key").agg(F.min("node").alias("centre")),
        "key",
    ).select("node", "centre")
    clusters = find_component_representatives(star_edges).withColumnRenamed(
        "leader", "cluster"
    )
    release(shared_shingles, rare_shingles)
    return crowded.drop("cluster").join(clusters, "node")


def _find_leaders_across_blocks(members: DataFrame, rule: Jaccard) -> DataFrame:
    """Find the component leaders in clusters that span multiple ``blocks``.

    The first pass compares each block together with the cluster's pivots. The largest component across all blocks
    is already connected, so the second pass only compares the unresolved members outside it with every other member.
    """
    node_hash = F.xxhash64("node")
    pivots = top_k(members, ["cluster"], ["node"], _PIVOTS).drop("place")
    blocks = members.withColumn("block", F.pmod(node_hash, "blocks"))
    replicated_pivots = lookup(
        blocks.select("cluster", "block").distinct(), pivots, "cluster"
    )
    components = find_component_representatives(
        _compare(blocks.unionByName(replicated_pivots), rule, "cluster", "block")
    )

    labelled = members.join(components, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    largest_components = (
        count_by(labelled, "cluster", "leader")
        .groupBy("cluster")
        .agg(F.max(F.struct("n", "leader")).alias("top"))
    )
    outside_largest = (F.col("leader") != F.col("top.leader")).alias("loose")
    flagged = materialize_with_cleanup(
        lookup(labelled, largest_components, "cluster").select(
            "cluster", "node", "size", "text", outside_largest
        )
    )

    is_unresolved = F.col("loose")
    n_unresolved_blocks = F.col("n_loose")
    n_resolved_blocks = F.col("n_settled")
    block_counts = flagged.groupBy("cluster").agg(
        _block_count(rule, is_unresolved), _block_count(rule, ~is_unresolved)
    )
    tiles = lookup(
        flagged,
        block_counts.toDF("cluster", "n_loose", "n_settled").filter(
            n_unresolved_blocks > 0
        ),
        "cluster",
    )
    block_id = F.when(is_unresolved, F.pmod(node_hash, n_unresolved_blocks)).otherwise(
        n_unresolved_blocks + F.pmod(node_hash, n_resolved_blocks)
    )
    other_block_ids = F.sequence(
        F.lit(0),
        F.when(is_unresolved, n_unresolved_blocks + n_resolved_blocks).otherwise(
            n_unresolved_blocks
        )
        - 1,
    )
    tiles = tiles.withColumn("other", F.explode(other_block_ids))
    tiles = tiles.withColumns(
        {"low": F.least(block_id, "other"), "high": F.greatest(block_id, "other")}
    )
    leaders = find_component_representatives(
        components.unionByName(_compare(tiles, rule, "cluster", "low", "high"))
    )
    release(components, flagged)
    return leaders


def find_verified_leaders(candidates: DataFrame, rule: Jaccard) -> DataFrame:
    """Map nodes to one ``leader`` per connected component of verified matches. Unmatched nodes may be omitted.

    ``candidates`` is a table of ``node``, ``cluster``, ``text`` and the shingle set ``size``, which must not be 0.
    """
    intermediates = [
        oversized_clusters := materialize_with_cleanup(
            count_by(candidates, "cluster").filter(F.col("n") > rule.crowd)
        )
    ]
    if not oversized_clusters.isEmpty():
        oversized_members = materialize_with_cleanup(
            lookup(candidates, oversized_clusters, "cluster", "left_semi")
        )
        candidates = materialize_with_cleanup(
            lookup(candidates, oversized_clusters, "cluster", "left_anti").unionByName(
                _apply_prefix_filter(oversized_members, rule)
            )
        )
        intermediates += [oversized_members, candidates]

    block_counts = candidates.groupBy("cluster").agg(
        _block_count(rule, F.lit(True)).alias("blocks")
    )
    intermediates.append(
        multi_block_clusters := materialize_with_cleanup(
            block_counts.filter(F.col("blocks") > 1)
        )
    )
    leaders = _compare(
        lookup(candidates, multi_block_clusters, "cluster", "left_anti"),
        rule,
        "cluster",
    )
    if not multi_block_clusters.isEmpty():
        intermediates.append(
            members := materialize_with_cleanup(
                lookup(candidates, multi_block_clusters, "cluster")
            )
        )
        leaders = leaders.unionByName(_find_leaders_across_blocks(members, rule))
    leaders = materialize_with_cleanup(leaders)
    release(*intermediates)
    return leaders
