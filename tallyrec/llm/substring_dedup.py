"""Substring deduplication: remove exact and near-duplicate passages of earlier documents using seed-chain-align.

Seeds are the word k-mers at both ends of every shared run, plus the minimizers between them (Roberts et al., 2004).
Each seed is joined only to its first occurrence, so a passage in a million documents produces a million matches
instead of one per document pair. A document's matches with the same source are chained, and every chain, however
short, is aligned against the corresponding source span. Most chains are a single phrase shared by chance. Comparing
a few flanking words rules these out before any source span is fetched.

This pass can miss a passage if each of its seeds first occurred in some other, earlier fragment. All seeds of an
exact duplicate are shared, so spans with that property that no alignment removed are also compared exactly, window
by window. For near duplicates, distant pairs of the remaining seeds form links too long to fit in a short fragment,
and each link is joined to its first occurrence. Links that span a whole passage are then joined to their other
earlier occurrences, in progressively larger rounds, until they are removed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrec.execution import release, estimate_task_count
from tallyrec.llm.arrays import binary_array, slices, text_bytes, true_spans
from tallyrec.llm.chaining import FLANK_WORDS
from tallyrec.llm.corpus import (
    IDENTITY_COLUMNS,
    NULL_ID_SENTINEL,
    fetch_documents,
    with_identity,
    find_duplicate_keys,
    materialize_with_cleanup,
    unpack_row,
    join_changes,
    with_first_occurrence,
)
from tallyrec.llm.passages import (
    FINDS,
    LEADS,
    LINKS,
    OCCURRENCES,
    STANDING,
    WORD,
    PassageFinder,
)
from tallyrec.llm.seeding import (
    seed_candidates,
    collect_document_seeds,
    decode_seed_lists,
)
from tallyrec.llm.words import word_bounds, word_hashes
from tallyrec.operators.ordering import top_k
from tallyrec.operators.relational import lookup, semi_join

_SOURCE = ["source_doc", "source_version"]
_PASSAGES = "array<struct<start:int, end:int, source_id:bigint, source_start:int, source_end:int, edits:int>>"

# The k-mers and the source spans used for alignment can be larger than the input text. To limit disk usage, each is
# shuffled sequentially in up to this many shards.
_KMER_SHARES, _LEAD_SHARES = 2, 4

# Bytes of input text per k-mer bucket.
_BUCKET_BYTES = 2**21

# Factor by which the cumulative number of occurrences a link is compared against grows each round.
_WAVE_GROWTH = 30


def _map_rows(
    df: DataFrame,
    batch_to_rows: Callable[[pa.RecordBatch], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_to_rows`` to each Arrow batch of ``df`` and return the resulting tuples as a DataFrame."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if columns := list(zip(*batch_to_rows(batch))):
                yield pa.record_batch(
                    [
                        pa.array(values, field.type)
                        for values, field in zip(columns, arrow_schema)
                    ],
                    arrow_schema,
                )

    return df.mapInArrow(convert_batches, schema)


def _map_batches(
    df: DataFrame, change: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return df.mapInArrow(lambda batches: map(change, filter(len, batches)), schema)


def _packed_words(text: str) -> Column:
    """Pack a text's word hashes (``words``) and one byte of each (``marks``) into binary values Spark can slice."""

    @F.arrow_udf("words binary, marks binary")
    def packed_words(texts: pa.Array) -> pa.Array:
        packed_chunks = []
        for hashes, offsets in (word_hashes(texts[chunk]) for chunk in slices(texts)):
            packed = [
                binary_array(hashes.astype(dtype), offsets)
                for dtype in (WORD, np.uint8)
            ]
            packed_chunks.append(pa.StructArray.from_arrays(packed, ["words", "marks"]))
        return pa.concat_arrays(packed_chunks)

    return packed_words(text)


def _strip_passages(text: Column, passages: Column) -> Column:
    """Return ``text`` without the words in ``passages`` or their trailing whitespace, and the removed word count."""

    @F.arrow_udf("text string, removed_words bigint")
    def cut_passages(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        stripped = [None] * len(texts)
        removed_counts = np.zeros(len(texts), np.int64)
        data, offsets = text_bytes(texts)
        for row, spans in enumerate(zip(starts.to_pylist(), ends.to_pylist())):
            if spans[0]:
                doc_bytes = data[offsets[row] : offsets[row + 1]]
                bounds = np.concatenate(
                    [
                        [0],
                        word_bounds(doc_bytes, np.array([0]))[0][1:],
                        [len(doc_bytes)],
                    ]
                )
                keep_mask = np.ones(len(bounds) - 1, bool)
                for start, end in zip(*spans):
                    keep_mask[start:end] = False
                stripped[row] = b"".join(
                    doc_bytes[bounds[start] : bounds[end]].tobytes()
                    for start, end in true_spans(keep_mask)
                )
                removed_counts[row] = len(keep_mask) - keep_mask.sum()
        return pa.StructArray.from_arrays(
            [pa.array(stripped, pa.string()), pa.array(removed_counts)],
            ["text", "removed_words"],
        )

    return cut_passages(text, passages["start"], passages["end"])


def _find_seeds(docs: DataFrame, size: int, finder: PassageFinder) -> DataFrame:
    """Materialize each document's sorted ``seeds`` and their first occurrences. ``size`` is the total text bytes."""
    texts = (
        with_identity(docs)
        .select(*IDENTITY_COLUMNS, "row.text")
        .sortWithinPartitions(*IDENTITY_COLUMNS)
    )
    num_buckets = estimate_task_count(
        docs.sparkSession, size / _KMER_SHARES, _BUCKET_BYTES
    )
    shards = [
        materialize_with_cleanup(
            seed_candidates(
                texts,
                partial(finder.kmers, share=shard, shares=_KMER_SHARES),
                num_buckets,
            )
        )
        for shard in range(_KMER_SHARES)
    ]
    seeds = materialize_with_cleanup(
        collect_document_seeds(reduce(DataFrame.union, shards), num_buckets)
    )
    release(*shards)
    return seeds


def _followed(
    leads: DataFrame, words: DataFrame, sources: DataFrame, finder: PassageFinder
) -> DataFrame:
    """Evaluate the candidates in ``leads``, joining each document's ``words`` to only the ``sources`` spans it needs."""
    has_source = F.col("source_doc").isNotNull()
    start = F.col("source_start") * WORD.itemsize
    end = F.col("source_end") * WORD.itemsize
    with_source = lookup(
        leads.where(has_source), sources.toDF(*_SOURCE, "words"), _SOURCE
    )
    with_source = with_source.withColumn(
        "words", F.substring("words", start + 1, end - start)
    )

    candidate = F.struct("source_doc", "source_start", "matches", "words")
    by_document = with_source.unionByName(
        leads.where(~has_source), allowMissingColumns=True
    ).groupBy(*IDENTITY_COLUMNS)
    return _map_rows(
        by_document.agg(F.collect_list(candidate).alias("leads")).join(
            words, IDENTITY_COLUMNS
        ),
        finder.finds,
        FINDS,
    )


def _fetch_candidate_words(docs: DataFrame, leads: DataFrame) -> DataFrame:
    """Materialize the ``words`` of every document and source referenced by ``leads``."""
    doc_keys = (
        leads.select(*IDENTITY_COLUMNS)
        .union(leads.select(*_SOURCE).dropna())
        .distinct()
    )
    return materialize_with_cleanup(
        fetch_documents(docs, doc_keys).select(
            *IDENTITY_COLUMNS, _packed_words("row.text")["words"].alias("words")
        )
    )


def _prefilter_candidates(
    seeds: DataFrame, fingerprints: DataFrame, finder: PassageFinder
) -> DataFrame:
    """Build candidates from ``seeds``, dropping those ruled out by the flanking document and source fingerprints."""
    padding = F.lit(bytes(FLANK_WORDS))
    fingerprints = fingerprints.withColumn("marks", F.concat(padding, "marks", padding))
    with_fingerprints = seeds.join(fingerprints.hint("merge"), IDENTITY_COLUMNS)
    leads = _map_batches(
        with_fingerprints,
        lambda batch: finder.flanked_leads(decode_seed_lists(batch)),
        f"{LEADS}, flanks binary",
    )
    # Join candidates without a source to their own document to avoid skew from null join keys.
    join_keys = {
        f"met_{id_col}": F.coalesce(source_col, id_col)
        for source_col, id_col in zip(_SOURCE, IDENTITY_COLUMNS)
    }
    with_source = lookup(
        leads.withColumns(join_keys),
        fingerprints.toDF(*join_keys, "marks"),
        list(join_keys),
    )
    position = F.col("matches")[0][1]
    length = F.col("matches")[0][2]
    flanks = F.concat(
        *(
            F.substring("marks", start + 1, F.lit(FLANK_WORDS))
            for start in (position, position + length + FLANK_WORDS)
        )
    )
    return _map_batches(
        with_source.select(*leads.columns, flanks.alias("source_flanks")),
        finder.screened,
        LEADS,
    )


def _find_seeded_passages(
    docs: DataFrame, size: int, seeds: DataFrame, finder: PassageFinder
) -> list[DataFrame]:
    """Evaluate the seed chains and shared spans of all documents, returning one materialized DataFrame per shard."""
    packed = with_identity(docs).select(
        *IDENTITY_COLUMNS, _packed_words("row.text").alias("packed")
    )
    packed = materialize_with_cleanup(
        top_k(packed, IDENTITY_COLUMNS, IDENTITY_COLUMNS, 1).select(
            *IDENTITY_COLUMNS, "packed.*"
        )
    )
    leads = materialize_with_cleanup(
        _prefilter_candidates(seeds, packed.drop("words"), finder)
    )
    words = packed.drop("marks")
    source_bytes = (
        leads.agg(F.sum(F.col("source_end") - F.col("source_start"))).first()[0] or 0
    ) * WORD.itemsize
    num_shards = (
        min(_LEAD_SHARES, math.ceil(source_bytes / size)) if source_bytes else 1
    )
    shard_filters = (
        F.pmod(F.xxhash64(*IDENTITY_COLUMNS), num_shards) == shard
        for shard in range(num_shards)
    )
    doc_words = words.withColumn("removed", F.array().cast(_PASSAGES))
    results = [
        materialize_with_cleanup(
            _followed(leads.where(in_shard), doc_words.where(in_shard), words, finder)
        )
        for in_shard in shard_filters
    ]
    release(leads, packed)
    return results


def _find_exact_repeats(windows: DataFrame) -> DataFrame:
    """Merge later occurrences of duplicate ``windows`` into passages. ``last`` is the start of the final window."""
    duplicates = with_first_occurrence(windows, "key").withColumns(
        {
            "source_doc": F.col("first.doc"),
            "source_version": F.col("first.version"),
            "diagonal": F.col("first.at") - F.col("at"),
        }
    )
    duplicates = duplicates.where(
        (F.col("doc") != F.col("source_doc"))
        | (F.col("version") != F.col("source_version"))
    )
    diagonals = duplicates.groupBy(*IDENTITY_COLUMNS, *_SOURCE, "diagonal").agg(
        F.sort_array(F.collect_set("at")).alias("starts")
    )
    run_starts = F.array_except(
        "starts", F.transform("starts", lambda position: position + 1)
    ).alias("start")
    run_ends = F.array_except(
        "starts", F.transform("starts", lambda position: position - 1)
    ).alias("last")
    return diagonals.select(
        *IDENTITY_COLUMNS,
        "source_doc",
        "diagonal",
        F.inline(F.arrays_zip(run_starts, run_ends)),
    )


def _with_removed_spans(rows: DataFrame, passage_dfs: list[DataFrame]) -> DataFrame:
    """Add a ``removed`` column to ``rows`` with each document's sorted passage spans from ``passage_dfs``."""
    spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed")
    removed = (
        reduce(DataFrame.unionByName, passage_dfs).groupBy(*IDENTITY_COLUMNS).agg(spans)
    )
    return lookup(rows, removed.hint("merge"), IDENTITY_COLUMNS, "left")


def _find_remaining_links(
    seeds: DataFrame, known_passages: DataFrame, finder: PassageFinder
) -> DataFrame:
    """Materialize the duplicate links between seeds that remain after removing ``known_passages``."""
    with_spans = _with_removed_spans(seeds, [known_passages]).sortWithinPartitions(
        *IDENTITY_COLUMNS
    )
    sorted_seeds = F.sort_array(
        F.collect_list(F.struct("at", "key", "standing"))
    ).alias("seeds")
    remaining_seeds = materialize_with_cleanup(
        find_duplicate_keys(
            with_spans,
            lambda batch: finder.standing_seeds(decode_seed_lists(batch)),
            STANDING,
        )
    )
    doc_hash = F.xxhash64(*IDENTITY_COLUMNS)
    shared_keys = (
        remaining_seeds.groupBy("key")
        .agg((F.min(doc_hash) != F.max(doc_hash)).alias("in_several"))
        .where("in_several")
    )
    shared_seeds = (
        lookup(remaining_seeds, shared_keys, "key")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sorted_seeds)
    )
    links = materialize_with_cleanup(
        find_duplicate_keys(
            shared_seeds.sortWithinPartitions(*IDENTITY_COLUMNS), finder.links, LINKS
        )
    )
    release(remaining_seeds)
    return links


def _find_linked_passages(
    docs: DataFrame, links: DataFrame, known_passages: DataFrame, finder: PassageFinder
) -> list[DataFrame]:
    """Find additional passages through ``links``, returning one materialized DataFrame per round.

    Duplicates drop out of the search as soon as they are found, which avoids comparing all pairs.
    """
    identity = F.struct(*IDENTITY_COLUMNS)
    occurrence = F.struct(*IDENTITY_COLUMNS, "at", "last").alias("holder")
    endpoints = [
        F.struct(
            F.col(endpoint).alias("at"),
            "holder.doc",
            "holder.version",
            F.col(f"holder.{endpoint}").alias("source_at"),
        )
        for endpoint in ("at", "last")
    ]
    is_covered = F.exists(
        "removed",
        lambda span: (span["start"] <= F.col("at")) & (F.col("last") < span["end"]),
    )
    pending = links.where(F.col("whole") | ~F.col("tried"))
    occurrences = links
    prev_rank = 0
    max_rank = 1
    results = []
    temp_dfs = []
    while True:
        ranked_sources = top_k(
            occurrences, ["key"], [*IDENTITY_COLUMNS, "at", "last"], max_rank
        ).where(F.col("place") > prev_rank)
        pairs = lookup(
            pending, ranked_sources.select("key", "place", occurrence), "key"
        )
        pairs = materialize_with_cleanup(
            pairs.where(F.struct("holder.doc", "holder.version") < identity)
        )
        release(*temp_dfs)
        if pairs.isEmpty():
            release(pairs)
            return results
        seeds = pairs.select(
            *IDENTITY_COLUMNS, F.explode(F.array(*endpoints)).alias("seed")
        ).groupBy(*IDENTITY_COLUMNS)
        leads = _map_batches(
            seeds.agg(F.sort_array(F.collect_set("seed")).alias("seeds")),
            finder.leads,
            LEADS,
        )
        leads = materialize_with_cleanup(leads.dropna(subset="source_doc"))
        words = _fetch_candidate_words(docs, leads)
        matches = _followed(
            leads, _with_removed_spans(words, [known_passages, *results]), words, finder
        )
        results.append(materialize_with_cleanup(matches.drop("words")))
        release(leads, words)
        unfinished = pairs.where(F.col("whole") & (F.col("place") == max_rank))
        pending = _with_removed_spans(unfinished, [known_passages, *results]).where(
            ~is_covered.eqNullSafe(True)
        )
        pending = materialize_with_cleanup(pending.select(*links.columns))
        occurrences = semi_join(links, pending, "key")
        prev_rank = max_rank
        max_rank = max_rank * _WAVE_GROWTH
        temp_dfs = [pairs, pending]


def find_passages(
    docs: DataFrame, finder: PassageFinder = PassageFinder()
) -> DataFrame:
    """Materialize the identity and sorted ``passages`` of each document that repeats text from an earlier one."""
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    seeds = _find_seeds(docs, size, finder)
    shards = _find_seeded_passages(docs, size, seeds, finder)
    matches = reduce(DataFrame.union, shards)
    is_aligned = F.col("source_doc").isNotNull()
    windows = materialize_with_cleanup(
        find_duplicate_keys(matches.where(~is_aligned), finder.windows, OCCURRENCES)
    )
    end = F.col("last") + finder.min_words
    diagonal = F.col("diagonal")
    exact_matches = _find_exact_repeats(windows).withColumns(
        {
            "end": end,
            "source_start": F.col("start") + diagonal,
            "source_end": end + diagonal,
            "edits": F.lit(0),
        }
    )
    known_passages = materialize_with_cleanup(
        matches.where(is_aligned)
        .drop("words")
        .unionByName(exact_matches.drop("last", "diagonal"))
    )
    release(*shards, windows)
    links = _find_remaining_links(seeds, known_passages, finder)
    passage_dfs = [
        known_passages,
        *_find_linked_passages(docs, links, known_passages, finder),
    ]
    source_id = F.nullif("source_doc", F.lit(NULL_ID_SENTINEL)).alias("source_id")
    passage = F.struct("start", "end", source_id, "source_start", "source_end", "edits")
    sorted_passages = F.sort_array(F.collect_list(passage)).alias("passages")
    passages = materialize_with_cleanup(
        reduce(DataFrame.unionByName, passage_dfs)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(sorted_passages)
    )
    release(seeds, links, *passage_dfs)
    return passages


def remove_repeated_passages(
    docs: DataFrame, finder: PassageFinder = PassageFinder()
) -> DataFrame:
    """Remove passages that occur in an earlier document, so no exact run of ``min_words`` remains in two documents.

    Adds ``removed_words`` and ``passages``, which lists each passage's word span in the document and in its source,
    and the number of edits between them. Passages from different sources may overlap. Repeats within a single
    document are not removed.

    All rows and columns are preserved, except that existing columns with those two names are replaced. Texts are
    never truncated, and null texts stay null. Duplicate rows count as one document and get the same result, null
    ids sort last, and empty input produces empty output.
    """
    passages = F.col("passages")
    rows = join_changes(docs, find_passages(docs, finder))
    rows = rows.withColumn(
        "left",
        _strip_passages(F.when(passages.isNotNull(), F.col("row.text")), passages),
    )
    updated_columns = {
        "text": F.coalesce("left.text", "row.text"),
        "removed_words": F.col("left.removed_words"),
        "passages": F.coalesce(passages, F.array().cast(_PASSAGES)),
    }
    return unpack_row(rows, updated_columns)
