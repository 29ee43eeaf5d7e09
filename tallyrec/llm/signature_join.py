"""Near-duplicate grouping: a similarity join on signatures, verified against the full shingle sets.

Identical sets are first deduplicated into one node, so exact copies add no further cost. Nodes that share a join key
form a bucket, and nodes with similar signatures in a bucket are linked into clusters. Only then are the texts
fetched, once each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.execution import release
from tallyrec.llm.arrays import (
    binary_array,
    component_roots,
    flatten_with_offsets,
    mix64,
    segment_sums,
    slices,
    text_bytes,
)
from tallyrec.llm.corpus import (
    IDENTITY_COLUMNS,
    NULL_ID_SENTINEL,
    fetch_documents,
    with_identity,
    find_duplicate_keys,
    materialize_with_cleanup,
)
from tallyrec.llm.jaccard import Jaccard, find_verified_leaders
from tallyrec.llm.words import Hashes, shingle_sets
from tallyrec.operators.graph import find_component_representatives
from tallyrec.operators.relational import lookup

_COMPARISONS_PER_BATCH = 2**20


class SignatureIndex(Protocol):
    """Defines how signatures are computed from shingle sets and which pairs are candidates for verification."""

    @property
    def dtype(self) -> np.dtype:
        """The data type of a signature's symbols."""

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, between the signatures of a candidate pair."""

    def sign(self, sets: Hashes) -> np.ndarray:
        """Return a signature matrix with one row of symbols per set."""

    def key_symbols(self) -> np.ndarray:
        """Return one row per join key, listing the positions of the symbols it is built from."""


def _to_matrix(signatures: pa.Array, index: SignatureIndex) -> np.ndarray:
    return text_bytes(signatures)[0].view(index.dtype).reshape(len(signatures), -1)


def signature_keys(signatures: np.ndarray, index: SignatureIndex) -> np.ndarray:
    """Return one row of join keys per signature."""
    positions = index.key_symbols()
    keys = mix64(np.arange(1, len(positions) + 1, dtype=np.uint64))
    for column in positions.T:
        keys = mix64(keys + signatures[:, column])
    return keys.view(np.int64)


def _within_radius(signatures: np.ndarray, radius: int) -> np.ndarray:
    """Return the adjacency matrix of signatures that differ in at most ``radius`` symbols."""
    symbols = np.ascontiguousarray(signatures.T)
    step = max(1, _COMPARISONS_PER_BATCH // symbols.size)
    mismatches = (
        symbols[:, row : row + step, None] != symbols[:, None]
        for row in range(0, len(signatures), step)
    )
    return np.concatenate(
        [block.sum(axis=0, dtype=np.uint16) <= radius for block in mismatches]
    )


def _cluster_signatures(
    signatures: np.ndarray, buckets: Iterable[np.ndarray], radius: int
) -> np.ndarray:
    """Return the smallest index in each signature's connected component.

    Two signatures are adjacent if they share one of the ``buckets`` and are within ``radius`` of each other.
    """
    roots = np.arange(len(signatures))
    for indices in buckets:
        if (roots[indices] == roots[indices[0]]).all():
            continue
        local_roots = indices[
            component_roots(_within_radius(signatures[indices], radius))
        ]
        while (
            (left_roots := roots[indices]) != (right_roots := roots[local_roots])
        ).any():
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots


def _compute_signatures(
    docs: DataFrame, index: SignatureIndex, shingle_words: int
) -> DataFrame:
    """Return each row's identity with the ``size``, 128-bit ``digest`` and ``signature`` of its shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slices(batch["text"])
        ):
            sets = shingle_sets(rows["text"], shingle_words)
            digests = np.column_stack(
                [
                    segment_sums(hashes, sets.offsets)
                    for hashes in (sets.values, mix64(sets.values))
                ]
            )
            columns = {
                "size": sets.sizes,
                "digest": binary_array(digests),
                "signature": binary_array(index.sign(sets)),
            }
            yield pa.record_batch(
                {name: rows[name] for name in ("doc_id", *IDENTITY_COLUMNS)} | columns
            )

    schema = "doc_id bigint, doc bigint, version bigint, size bigint, digest binary, signature binary"
    doc_id = F.col("row.doc_id").cast("bigint").alias("doc_id")
    return (
        with_identity(docs)
        .select(doc_id, *IDENTITY_COLUMNS, "row.text")
        .mapInArrow(hash_batches, schema)
    )


def candidate_clusters(
    nodes: DataFrame, index: SignatureIndex, crowd: int
) -> DataFrame:
    """Return the ``cluster`` of each ``node`` that has a candidate match. ``nodes`` must have a ``signature`` column.

    Two nodes that share a join key and are within the index's radius always end up in the same cluster. A bucket
    with more than ``crowd`` nodes is merged into one cluster without comparisons and left to exact verification.
    """

    def explode_keys(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in (batch[chunk] for chunk in slices(batch["signature"])):
            keys = signature_keys(_to_matrix(rows["signature"], index), index)
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "node": rows["node"].to_numpy().repeat(keys.shape[1]),
                }
            )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows, offsets = flatten_with_offsets(batch["members"])
            ids, signatures = rows.field("node").to_numpy(), _to_matrix(
                rows.field("signature"), index
            )
            buckets, bucket_offsets = flatten_with_offsets(batch["buckets"])
            bucket_nodes, node_offsets = flatten_with_offsets(buckets)
            buckets, leaders = (
                np.split(bucket_nodes.to_numpy(), node_offsets[1:-1]),
                ids.copy(),
            )
            for (start, end), (bucket_start, bucket_end) in zip(
                pairwise(offsets.tolist()), pairwise(bucket_offsets.tolist())
            ):
                member_indices = (
                    np.searchsorted(ids[start:end], bucket)
                    for bucket in buckets[bucket_start:bucket_end]
                )
                leaders[start:end] = ids[
                    start
                    + _cluster_signatures(
                        signatures[start:end], member_indices, index.radius
                    )
                ]
            yield pa.record_batch({"node": ids, "leader": leaders}).filter(
                ids != leaders
            )

    nodes = nodes.select("node", "signature")
    members = materialize_with_cleanup(
        find_duplicate_keys(nodes, explode_keys, "key bigint, node bigint")
    )
    bucket_sizes = members.groupBy("key").agg(
        F.count("*").alias("n"), F.min("node").alias("leader")
    )
    hot_keys = materialize_with_cleanup(bucket_sizes.filter(F.col("n") > crowd))

    # Similar nodes share many buckets. Send buckets with the same smallest node (at most one per key of that node)
    # to the same task, so each node's signature is shuffled there once and produces a single edge.
    bucket = F.sort_array(F.collect_list("node")).alias("bucket")
    buckets = lookup(members, hot_keys, "key", "left_anti").groupBy("key").agg(bucket)
    bucket_groups = materialize_with_cleanup(
        buckets.groupBy(F.col("bucket")[0].alias("head")).agg(
            F.collect_set("bucket").alias("buckets")
        )
    )
    group_nodes = bucket_groups.select(
        "head", F.explode(F.array_distinct(F.flatten("buckets"))).alias("node")
    )
    member_signatures = F.sort_array(
        F.collect_list(F.struct("node", "signature"))
    ).alias("members")
    grouped_signatures = (
        lookup(group_nodes, nodes, "node")
        .groupBy("head")
        .agg(member_signatures)
        .join(bucket_groups, "head")
    )
    edges = grouped_signatures.mapInArrow(build_edges, "node bigint, leader bigint")
    clusters = find_component_representatives(
        edges.unionByName(lookup(members, hot_keys, "key").select("node", "leader"))
    )
    release(members, hot_keys, bucket_groups)
    return clusters.withColumnRenamed("leader", "cluster")


def similar_groups(docs: DataFrame, index: SignatureIndex, rule: Jaccard) -> DataFrame:
    """Return ``doc_id``, the identity columns, ``n_shingles``, ``component_id`` and ``is_first`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``is_first`` flags the
    component's earliest document.
    """
    signatures = materialize_with_cleanup(
        _compute_signatures(docs, index, rule.shingle_words)
    )
    representative = F.min(F.struct(*IDENTITY_COLUMNS, "size", "signature")).alias(
        "holder"
    )
    distinct_sets = (
        signatures.filter(F.col("size") > 0).groupBy("digest").agg(representative)
    )
    nodes = materialize_with_cleanup(
        distinct_sets.select(
            "digest", "holder.*", F.monotonically_increasing_id().alias("node")
        )
    )

    clusters = candidate_clusters(nodes, index, rule.crowd)
    clustered = materialize_with_cleanup(
        clusters.join(nodes.select("node", *IDENTITY_COLUMNS, "size"), "node")
    )
    candidates = materialize_with_cleanup(
        fetch_documents(docs.select("doc_id", "text"), clustered).select(
            "node", "cluster", "size", "row.text"
        )
    )
    node_leaders = nodes.join(find_verified_leaders(candidates, rule), "node", "left")
    node_leaders = node_leaders.withColumn("leader", F.coalesce("leader", "node"))
    first_docs = node_leaders.groupBy("leader").agg(
        F.min(F.struct(*IDENTITY_COLUMNS)).alias("first")
    )
    first_doc = F.coalesce("first", F.struct(*IDENTITY_COLUMNS))
    groups = lookup(
        signatures,
        lookup(node_leaders, first_docs, "leader").select("digest", "first"),
        "digest",
        "left",
    ).select(
        "doc_id",
        *IDENTITY_COLUMNS,
        F.col("size").alias("n_shingles"),
        F.when(first_doc["doc"] == NULL_ID_SENTINEL, F.col("doc_id"))
        .otherwise(first_doc["doc"])
        .alias("component_id"),
        (first_doc == F.struct(*IDENTITY_COLUMNS)).alias("is_first"),
    )
    groups = materialize_with_cleanup(groups)
    release(signatures, nodes, clusters, clustered, candidates)
    return groups
