"""Seed selection from the word k-mers of a corpus.

A run of words shared by two texts starts and ends with a k-mer whose neighbouring words differ between them.
These boundary k-mers are selected as seeds, so every shared run has at least one. K-mers that only occur inside
the same longer run just need to be sampled.

There is one k-mer per word and one seed every few words, so both are shuffled in bundles: rows that pack each field
of many occurrences into a single binary value. K-mers are partitioned by key, and seeds by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.llm.arrays import (
    binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_offsets,
    text_bytes,
)
from tallyrec.llm.corpus import IDENTITY_COLUMNS
from tallyrec.operators.relational import lookup

# A k-mer's ``context`` is a hash of its neighbouring words, or this sentinel to make it a seed whenever it repeats.
SAMPLED = -1

# A key with more occurrences than this in a batch is a hot key there; only its first occurrence goes to its bucket.
_HOT_KEY_THRESHOLD = 16

_POSITION_FIELDS = {"doc": "<i8", "version": "<i8", "at": "<i4"}
_SOURCE_FIELDS = {f"source_{name}": dtype for name, dtype in _POSITION_FIELDS.items()}
_KMER_FIELDS = {"key": "<i8", **_POSITION_FIELDS, "context": "<i4", "crowded": "?"}
_SEED_FIELDS = _POSITION_FIELDS | _SOURCE_FIELDS

# One entry in a document's seed list: the seed's position and its first occurrence.
_SEED_LIST_DTYPE = np.dtype(
    [("at", "<i4"), ("doc", "<i8"), ("version", "<i8"), ("source_at", "<i4")]
)

Fields = dict[str, np.ndarray]


def _bundle_schema(fields: Iterable[str]) -> str:
    """Return the DDL schema for bundles of ``fields``. Rows for a single hot key store that key in ``crowd``."""
    return ", ".join(
        ["bucket int", "crowd bigint", *(f"{name} binary" for name in fields)]
    )


def _rows(fields: Iterable[str], **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a batch matching ``_bundle_schema(fields)``, filling anything missing from ``columns`` with nulls."""
    schema = pa.schema(
        {"bucket": pa.int32(), "crowd": pa.int64()} | dict.fromkeys(fields, pa.binary())
    )
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )


def _pack_fields(
    values: Fields, names: Iterable[str], indices: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {name: binary_array(values[name][indices], offsets) for name in names}


def _unpack_fields(bundles: pa.Table, fields: dict[str, str]) -> Fields:
    return {
        name: text_bytes(bundles[name].combine_chunks())[0].view(dtype)
        for name, dtype in fields.items()
    }


def _bundle_by_bucket(
    values: Fields, indices: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Partition the occurrences at ``indices`` by their ``hashes`` and pack them into one row per bucket."""
    bucket_ids = ((hashes[indices] >> 32).astype(np.uint32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    packed = _pack_fields(values, values, indices[order], offsets)
    return _rows(
        values, bucket=bucket_ids[order[offsets[:-1]]].astype(np.int32), **packed
    )


def _group_by_key(kmers: Fields) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by key, the group offsets, and a mask of groups that are sampled or vary in context."""
    order = np.argsort(kmers["key"])
    offsets = run_offsets(kmers["key"][order])
    context = kmers["context"][order]
    change_counts = lengths_to_offsets(context[1:] != context[:-1])
    return (
        order,
        offsets,
        (context[offsets[:-1]] == SAMPLED)
        | (change_counts[offsets[:-1]] != change_counts[offsets[1:] - 1]),
    )


def _kmer_bundles(batch: pa.RecordBatch, num_buckets: int) -> Iterator[pa.RecordBatch]:
    """Yield one k-mer bundle per bucket and one row per hot key. Hot-key rows are salted to avoid bucket skew."""
    kmers = {name: batch[name].to_numpy() for name in batch.schema.names}
    order, key_offsets, is_eligible = _group_by_key(kmers)
    hot_groups = np.flatnonzero(np.diff(key_offsets) > _HOT_KEY_THRESHOLD)
    sizes = key_offsets[hot_groups + 1] - key_offsets[hot_groups]
    offsets = lengths_to_offsets(sizes)
    hot_indices = (
        np.sort(
            offsets_to_segment_ids(offsets) << 32
            | order[ranges(key_offsets[hot_groups], sizes)]
        )
        % 2**32
    )
    first_indices = hot_indices[offsets[:-1]]
    emit_mask = np.ones(len(order), bool)
    kmers |= {"context": kmers["context"].copy(), "crowded": ~emit_mask}
    emit_mask[hot_indices] = False
    emit_mask[first_indices] = kmers["crowded"][first_indices] = True
    kmers["context"][first_indices[is_eligible[hot_groups]]] = SAMPLED
    yield _bundle_by_bucket(kmers, np.flatnonzero(emit_mask), kmers["key"], num_buckets)
    salted_buckets = (
        (kmers["key"][first_indices] + kmers["doc"][first_indices]) % num_buckets
    ).astype(np.int32)
    yield _rows(
        _KMER_FIELDS,
        bucket=salted_buckets,
        crowd=kmers["key"][first_indices],
        **_pack_fields(kmers, _POSITION_FIELDS, hot_indices, offsets),
    )


def _seed_bundles(
    seeds: Fields, indices: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    return _bundle_by_bucket(
        seeds,
        indices,
        mix64((seeds["doc"] + seeds["version"]).view(np.uint64)),
        num_buckets,
    )


def _first_occurrences(positions: Fields, offsets: np.ndarray) -> Fields:
    """Return the earliest occurrence in each segment of ``positions``."""
    segment_ids = offsets_to_segment_ids(offsets)
    earliest = {}
    is_earliest = np.ones(len(segment_ids), bool)
    for name, values in positions.items():
        minima = np.minimum.reduceat(
            np.where(is_earliest, values, np.iinfo(values.dtype).max), offsets[:-1]
        )
        earliest[f"source_{name}"], is_earliest = minima, is_earliest & (
            values == minima[segment_ids]
        )
    return earliest


def _bucket_seeds(bundles: pa.Table, num_buckets: int) -> pa.Table:
    """Return one bucket's seeds and the first occurrence of each hot-key seed, passing hot-key rows through."""
    hot_key_rows = bundles.filter(bundles["crowd"].is_valid())
    batches = [
        _rows(
            _SEED_FIELDS,
            **{
                name: hot_key_rows[name].combine_chunks()
                for name in ("crowd", *_POSITION_FIELDS)
            },
        )
    ]
    kmers = _unpack_fields(bundles.filter(bundles["crowd"].is_null()), _KMER_FIELDS)
    order, key_offsets, is_eligible = _group_by_key(kmers)
    sizes = np.diff(key_offsets)
    is_hot = np.zeros(len(is_eligible), bool)
    is_hot[
        np.searchsorted(
            key_offsets, np.flatnonzero(kmers["crowded"][order]), side="right"
        )
        - 1
    ] = True
    seed_groups = np.flatnonzero(is_eligible & (is_hot | (sizes > 1)))
    seed_indices = order[ranges(key_offsets[seed_groups], sizes[seed_groups])]
    offsets = lengths_to_offsets(sizes[seed_groups])
    seeds = {name: kmers[name][seed_indices] for name in _POSITION_FIELDS}
    sources = _first_occurrences(seeds, offsets)
    hot_groups = np.flatnonzero(is_hot[seed_groups])
    hot_key_sources = _pack_fields(
        sources, _SOURCE_FIELDS, hot_groups, np.arange(len(hot_groups) + 1)
    )
    batches.append(
        _rows(
            _SEED_FIELDS,
            crowd=kmers["key"][seed_indices[offsets[hot_groups]]],
            **hot_key_sources,
        )
    )
    seeds |= {
        name: values.repeat(sizes[seed_groups]) for name, values in sources.items()
    }
    return pa.Table.from_batches(
        [*batches, _seed_bundles(seeds, np.argsort(seed_indices), num_buckets)]
    )


def _sort_distinct_seeds(seeds: Fields) -> np.ndarray:
    """Return seed indices sorted by document and position, dropping the duplicates from repeated documents."""
    doc_rank, version_rank = (
        np.unique(seeds[name], return_inverse=True)[1] for name in IDENTITY_COLUMNS
    )
    sort_keys = (
        np.unique(doc_rank << 32 | version_rank, return_inverse=True)[1] << 32
        | seeds["at"]
    )
    order = np.argsort(sort_keys)
    return order[run_offsets(sort_keys[order])[:-1]]


def _document_seeds(bundles: pa.Table) -> pa.Table:
    seeds = _unpack_fields(bundles, _SEED_FIELDS)
    order = _sort_distinct_seeds(seeds)
    offsets = run_offsets(*(seeds[name][order] for name in IDENTITY_COLUMNS))
    seed_records = np.rec.fromarrays(
        [seeds[name][order] for name in ("at", *_SOURCE_FIELDS)], _SEED_LIST_DTYPE
    )
    identity = {name: seeds[name][order[offsets[:-1]]] for name in IDENTITY_COLUMNS}
    return pa.table({**identity, "seeds": binary_array(seed_records, offsets)})


def seed_candidates(
    texts: DataFrame,
    extract_kmers: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    num_buckets: int,
) -> DataFrame:
    """Apply ``extract_kmers`` to ``texts`` and return bundles of seeds and of hot keys that may be seeds.

    Each partition of ``texts`` must be sorted by the identity columns.
    """

    def bundle_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if kmer_batches := list(filter(len, extract_kmers(batch))):
                yield from _kmer_bundles(pa.concat_batches(kmer_batches), num_buckets)

    by_key = texts.mapInArrow(bundle_kmers, _bundle_schema(_KMER_FIELDS)).groupBy(
        "bucket"
    )
    return by_key.applyInArrow(
        lambda bundles: _bucket_seeds(bundles, num_buckets),
        _bundle_schema(_SEED_FIELDS),
    )


def collect_document_seeds(candidates: DataFrame, num_buckets: int) -> DataFrame:
    """Collect each document's ``seeds`` from ``candidates`` into one binary value, read by ``decode_seed_lists``."""

    def bundle_hot_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            seeds, byte_lengths = _unpack_fields(
                pa.table(batch), _SEED_FIELDS
            ), np.diff(text_bytes(batch["at"])[1])
            seeds |= {
                name: seeds[name].repeat(byte_lengths // seeds["at"].itemsize)
                for name in _SOURCE_FIELDS
            }
            yield _seed_bundles(seeds, _sort_distinct_seeds(seeds), num_buckets)

    hot_key_rows, sources = (
        candidates.select("crowd", *fields).dropna()
        for fields in (_POSITION_FIELDS, _SOURCE_FIELDS)
    )
    hot_seeds = lookup(hot_key_rows, sources, "crowd").mapInArrow(
        bundle_hot_seeds, _bundle_schema(_SEED_FIELDS)
    )
    by_document = (
        candidates.filter(F.col("crowd").isNull()).union(hot_seeds).groupBy("bucket")
    )
    return by_document.applyInArrow(
        _document_seeds, "doc bigint, version bigint, seeds binary"
    )


def decode_seed_lists(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Decode ``seeds`` into lists of structs: ``at``, plus the identity and ``source_at`` of the first occurrence."""
    data, offsets = text_bytes(batch["seeds"])
    fields = [
        np.ascontiguousarray(data.view(_SEED_LIST_DTYPE)[name])
        for name in _SEED_LIST_DTYPE.names
    ]
    seeds = pa.StructArray.from_arrays(fields, _SEED_LIST_DTYPE.names)
    seed_lists = pa.LargeListArray.from_arrays(
        offsets // _SEED_LIST_DTYPE.itemsize, seeds
    )
    return batch.drop_columns("seeds").append_column("seeds", seed_lists)
