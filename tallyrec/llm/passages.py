"""Per-task operations for each stage of repeated-passage detection. Positions are zero-based word offsets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyrec.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    flatten_with_offsets,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
    slices,
    text_bytes,
    true_spans,
)
from tallyrec.llm.chaining import (
    FLANK_WORDS,
    MAX_EXTENSION_WORDS,
    Match,
    Passage,
    align,
    chain_matches,
    extension_bounds,
    flank_bounds,
)
from tallyrec.llm.corpus import IDENTITY_COLUMNS
from tallyrec.llm.seeding import SAMPLED
from tallyrec.llm.words import Hashes, ngram_hashes, word_hashes

# Between stages, a text's words are serialized as hashes of this dtype in a single binary value.
WORD = np.dtype("<u4")

# Maximum number of matches with one source for which a pairwise check decides whether chaining is needed.
_FEW_MATCHES = 32

OCCURRENCES = "key bigint, doc bigint, version bigint, at int"

# ``standing`` is true if at least one of the seed's words has not been removed.
STANDING = f"{OCCURRENCES}, standing boolean"

# A link is a pair of seeds at positions ``at`` and ``last``. ``whole`` means it spans a passage within one shared span.
# ``tried`` means the seeds first occurred as this same pair, so the document has already been aligned against it.
LINKS = f"{OCCURRENCES}, last int, whole boolean, tried boolean"

# A lead is an alignment candidate: a match chain with the source range it needs, or a shared span if the source is null.
# Matches at the same source position are singletons, grouped into one row because they need the same source range.
LEADS = (
    "doc bigint, version bigint, source_doc bigint, source_version bigint, "
    "source_start int, source_end int, matches array<array<int>>"
)

# Each result is an aligned passage or, if the source is null, a remaining shared span with its word hashes.
FINDS = (
    "doc bigint, version bigint, source_doc bigint, "
    "start int, end int, source_start int, source_end int, edits int, words binary"
)


def _build_occurrence_batch(
    rows: pa.RecordBatch, ngrams: Hashes, indices: np.ndarray, starts: np.ndarray
) -> pa.RecordBatch:
    """Build occurrence records for the n-grams at ``indices``. ``starts`` holds each row's offset in its document."""
    row = np.searchsorted(ngrams.offsets, indices, side="right") - 1
    at = (indices - ngrams.offsets[row] + starts[row]).astype(np.int32)
    identity = {name: rows[name].take(row) for name in IDENTITY_COLUMNS}
    return pa.record_batch(
        {"key": ngrams.values[indices].view(np.int64), **identity, "at": at}
    )


def _global_positions(offsets: np.ndarray, at: pa.Array) -> np.ndarray:
    """Encode per-document positions as globally increasing integers, with large gaps between documents."""
    return (offsets_to_segment_ids(offsets) << 32) + at.to_numpy()


def _minimizers(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width``, using window doubling."""
    shifts = np.zeros(len(values), np.min_scalar_type(width))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        shifts = shifts[:-step] + (values[step:] < values[:-step]) * (
            shifts[step:] + step - shifts[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return np.arange(len(shifts)) + shifts


def _match_lists(matches: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build the nested ``matches`` column from an array with one row per ``Match``, split at ``offsets``."""
    rows = pa.ListArray.from_arrays(
        3 * np.arange(len(matches) + 1, dtype=np.int32),
        matches.astype(np.int32).ravel(),
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), rows)


def _first_matches(leads: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's first ``Match`` as a matrix column, and a mask of single-match candidates."""
    matches, offsets = flatten_with_offsets(leads["matches"])
    return (
        matches.flatten().to_numpy().reshape(-1, 3)[offsets[:-1]].T,
        np.diff(offsets) == 1,
    )


def _unpack_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode binary values into a flat array of word hashes and per-value offsets."""
    data, offsets = text_bytes(texts)
    return data.view(WORD), offsets // WORD.itemsize


def _slice_with_context(words: np.ndarray, start: int, end: int) -> np.ndarray:
    return words[max(start - MAX_EXTENSION_WORDS, 0) : end + MAX_EXTENSION_WORDS]


def _candidate_sort_key(candidate: dict) -> tuple:
    """Return the matched word count, with other fields as tie-breakers so sorting never depends on shuffle order."""
    tie_breakers = (
        ()
        if candidate["source_doc"] is None
        else map(candidate.get, ("source_doc", "source_start", "matches", "words"))
    )
    return sum(length for *_, length in candidate["matches"]), *tie_breakers


@dataclass(frozen=True)
class PassageFinder:
    """Finds repeated passages of at least ``min_words`` words with at most one edit per ``words_per_edit`` words.

    Word comparison is case-insensitive for ASCII letters. A seed has ``seed_words`` words. A shared run has a seed
    at each end and one in every ``seed_window`` positions. With the defaults, every passage contains such a run: ten
    edits split the remaining 40 of 50 words into at most eleven runs, so one has at least four words. ``gap_cost``
    is the chaining penalty per skipped word, measured in matched words.
    """

    min_words: int = 50
    words_per_edit: int = 5
    seed_words: int = 4
    seed_window: int = 12
    gap_cost: float = 0.05

    def __post_init__(self) -> None:
        if self.seed_words + self.seed_window - 1 > self.min_words:
            raise ValueError(
                "The shortest passage must be long enough to hold a window of seeds."
            )

    def kmers(
        self, batch: pa.RecordBatch, share: int, shares: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the k-mers of each ``text`` that hash to shard ``share`` of ``shares``, with their ``context``.

        Window minimizers and the first and last k-mer of each text are marked ``SAMPLED``.
        """
        for rows in (batch[chunk] for chunk in slices(batch["text"])):
            ngrams = ngram_hashes(word_hashes(rows["text"]), self.seed_words)
            padded = np.append(ngrams.values, np.zeros(self.seed_window, np.uint64))
            starts = np.arange(len(ngrams.values))
            minimizers = _minimizers(padded, self.seed_window)[:-1]
            minimizers = minimizers[
                starts + self.seed_window <= ngrams.offsets[1:].repeat(ngrams.sizes)
            ]
            context = (
                (
                    np.roll(ngrams.values, 1)
                    + np.roll(ngrams.values, -1) * GOLDEN_RATIO_64
                )
                >> 33
            ).astype(np.int32)
            doc_starts = ngrams.offsets[:-1][ngrams.sizes > 0]
            context[minimizers] = context[doc_starts] = context[doc_starts - 1] = (
                SAMPLED
            )
            shard_indices = np.flatnonzero(ngrams.values % shares == share)
            occurrences = _build_occurrence_batch(
                rows, ngrams, shard_indices, np.zeros(len(rows), int)
            )
            yield occurrences.append_column("context", pa.array(context[shard_indices]))

    def leads(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Build candidates from each document's shared ``seeds``, which are sorted and include their first occurrence."""
        return self._leads(batch)[0]

    def flanked_leads(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Build candidates and append the ``flanks`` of each candidate's first match.

        Flanks are sliced from the document's ``marks``: one hash byte per word, padded by one flank on each side.
        """
        (leads, row), (marks, offsets) = self._leads(batch), text_bytes(batch["marks"])
        (at, _, length), _ = _first_matches(leads)
        starts = np.column_stack(
            [offsets[row] + at, offsets[row] + at + length + FLANK_WORDS]
        )
        flanks = sliding_window_view(marks, FLANK_WORDS)[starts].reshape(
            -1, 2 * FLANK_WORDS
        )
        return leads.append_column("flanks", binary_array(flanks))

    def screened(self, leads: pa.RecordBatch) -> pa.RecordBatch:
        """Filter out single-match candidates whose ``flanks`` and ``source_flanks`` rule out a passage."""
        (_, _, length), is_singleton = _first_matches(leads)
        short_indices = np.flatnonzero(is_singleton & (length < self.min_words))
        flank_columns = ["flanks", "source_flanks"]
        sides = [
            text_bytes(leads[name])[0]
            .reshape(-1, 2, FLANK_WORDS)
            .take(short_indices, axis=0)
            for name in flank_columns
        ]
        before = flank_bounds(*(side[:, 0, ::-1].copy() for side in sides))
        after = flank_bounds(*(side[:, 1].copy() for side in sides))
        keep_mask = np.ones(len(leads), bool)
        keep_mask[short_indices] = (
            before + length[short_indices] + after >= self.min_words
        )
        return leads.drop_columns(flank_columns).filter(pa.array(keep_mask))

    def _leads(self, batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the candidates and, for each, the index of its input row in ``batch``."""
        seeds, offsets = flatten_with_offsets(batch["seeds"])
        row, (at, doc, version, source_at) = offsets_to_segment_ids(offsets), (
            field.to_numpy() for field in seeds.flatten()
        )
        target_doc, target_version = (
            batch[name].to_numpy()[row] for name in IDENTITY_COLUMNS
        )
        span_seeds, shared_spans = self._shared_stretches(row, at)

        order = np.flatnonzero((doc != target_doc) | (version != target_version))
        order = order[
            np.lexsort([key[order] for key in (source_at - at, version, doc, row)])
        ]
        pair_ids = offsets_to_segment_ids(
            run_offsets(row[order], doc[order], version[order])
        )
        seed_indices, matches, starts = self._chains(
            pair_ids, at[order], source_at[order]
        )
        chain_seeds = order[seed_indices]
        first_matches = matches[starts[:-1]]
        last_matches = matches[starts[1:] - 1]
        source_columns = {
            "source_doc": pa.array(doc[chain_seeds]),
            "source_version": pa.array(version[chain_seeds]),
            "source_start": pa.array(
                np.maximum(first_matches[:, 1] - MAX_EXTENSION_WORDS, 0), pa.int32()
            ),
            "source_end": pa.array(
                last_matches[:, 1] + last_matches[:, 2] + MAX_EXTENSION_WORDS,
                pa.int32(),
            ),
        }
        rows = row[np.concatenate([chain_seeds, span_seeds])]
        starts = np.concatenate([starts, starts[-1] + 1 + np.arange(len(shared_spans))])
        leads = pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in IDENTITY_COLUMNS},
                **{
                    name: pa.concat_arrays(
                        [column, pa.nulls(len(shared_spans), column.type)]
                    )
                    for name, column in source_columns.items()
                },
                "matches": _match_lists(
                    np.concatenate([matches, shared_spans]), starts
                ),
            }
        )
        return leads, rows

    def _runs(
        self, at: np.ndarray, *groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last seed index of each run, splitting on group changes and gaps over ``seed_window``."""
        runs = run_offsets(
            np.cumsum(np.diff(at, prepend=0) > self.seed_window), *groups
        )
        return runs[:-1], runs[1:] - 1

    def _shared_stretches(
        self, row: np.ndarray, at: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find spans seeded densely enough to be exact repeats. Return their first seeds and the spans as matches."""
        first, last = self._runs(at, row)
        lengths = at[last] + self.seed_words - at[first]
        first = first[lengths >= self.min_words]
        lengths = lengths[lengths >= self.min_words]
        return first, np.column_stack([at[first], np.zeros_like(lengths), lengths])

    def _may_chain(self, matches: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the segments of ``matches`` in which chaining could improve a match's score."""
        segment = offsets_to_segment_ids(offsets)
        may_chain = np.diff(offsets) > _FEW_MATCHES
        indices = np.flatnonzero(~may_chain[segment])
        for step in range(1, _FEW_MATCHES):
            indices = indices[indices + step < offsets[segment[indices] + 1]]
            left = matches[indices].T
            right = matches[indices + step].T
            for earlier, later in ((left, right), (right, left)):
                gaps = later[:2] - earlier[:2] - earlier[2]
                is_near = (gaps >= 0).all(axis=0) & (
                    self.gap_cost * gaps.sum(axis=0) < earlier[2] + 1
                )
                may_chain[segment[indices[is_near]]] = True
        return may_chain

    def _chains(
        self, pair_ids: np.ndarray, at: np.ndarray, source_at: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build all chains. Return a seed index from each chain's document pair, the matches and the chain offsets.

        Adjacent seeds on a diagonal are merged into one match first to reduce the chaining work. Single-seed chains
        are included. Singleton matches with the same source range are grouped; a run of one repeated word produces
        such a match at every position.
        """
        first, last = self._runs(at, pair_ids, source_at - at)
        matches = np.column_stack(
            [at[first], source_at[first], at[last] - at[first] + self.seed_words]
        )
        offsets = run_offsets(pair_ids[first])
        may_chain = self._may_chain(matches, offsets)
        segment = offsets_to_segment_ids(offsets)
        sizes = []
        chained = []
        for start, end in zip(
            offsets[:-1][may_chain].tolist(), offsets[1:][may_chain].tolist()
        ):
            for chain in chain_matches(matches[start:end].tolist(), self.gap_cost):
                sizes.append(len(chain))
                chained += chain
        sizes = np.array(sizes, int)
        chain_ids = np.full(len(matches), -1)
        matches[may_chain[segment]] = np.array(chained, int).reshape(-1, 3)
        chain_ids[may_chain[segment]] = np.where(
            sizes > 1, np.arange(len(sizes)), -1
        ).repeat(sizes)
        keys = *(matches[:, 1:].T * (chain_ids < 0)), chain_ids, segment
        order = np.lexsort(keys)
        starts = run_offsets(*(key[order] for key in keys))
        return first[order[starts[:-1]]], matches[order], starts

    @property
    def _fewest_pairs(self) -> int:
        """Minimum number of bigrams that a passage shares with its source. Each edit breaks two bigrams."""
        return self.min_words - 1 - 2 * self.min_words // self.words_per_edit

    def _may_share_passage(self, words: np.ndarray, source: np.ndarray) -> bool:
        """Check whether ``source`` contains enough of the bigrams in ``words`` to share a passage."""
        target_bigrams, source_bigrams = (
            ((side[:-1].astype(np.uint64) << 32) | side[1:]).tolist()
            for side in (words, source)
        )
        return (
            sum(map(set(source_bigrams).__contains__, target_bigrams))
            >= self._fewest_pairs
        )

    def _reaches(
        self, batch: pa.RecordBatch, leads: np.ndarray, matches: np.ndarray
    ) -> np.ndarray:
        """Return the maximum left and right extension, in words, for each singleton match of the given ``leads``."""
        all_leads, offsets = flatten_with_offsets(batch["leads"])
        (text, text_offsets), (source, source_offsets) = map(
            text_bytes, (batch["words"], all_leads.field("words"))
        )
        (at, source_at, length), itemsize = matches.T, WORD.itemsize
        row = offsets_to_segment_ids(offsets)[leads]
        source_start = all_leads.field("source_start").take(leads).to_numpy()
        low, high = (
            np.stack([text_offsets[row + end], source_offsets[leads + end]]) // itemsize
            for end in (0, 1)
        )
        match_starts = low + np.stack([at, source_at - source_start])
        words = (text.view(WORD), source.view(WORD))
        before = extension_bounds(
            *words,
            match_starts - 1,
            np.minimum(match_starts - low, MAX_EXTENSION_WORDS),
            -1,
        )
        after = extension_bounds(
            *words,
            match_starts + length,
            np.minimum(high - match_starts - length, MAX_EXTENSION_WORDS),
            1,
        )
        return np.column_stack([before, after])

    def _promising(
        self, words: np.ndarray, sources: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Flag the segments of ``sources`` that are empty or share enough bigrams with the full text for a passage."""
        bits = min(len(words).bit_length() + 6, 24)
        sides = (words, sources[offsets[0] : offsets[-1]])
        target_buckets, source_buckets = (
            (side[:-1] * np.uint32(3) + side[1:]) >> 32 - bits for side in sides
        )
        in_target = np.zeros(2**bits, bool)
        in_target[target_buckets] = True
        counts = np.diff(
            np.searchsorted(
                np.flatnonzero(in_target.take(source_buckets)), offsets - offsets[0]
            )
        )
        return (offsets[1:] == offsets[:-1]) | (counts >= self._fewest_pairs)

    def _worthwhile(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, list[tuple[dict, list[int]]]]]:
        """Prefilter candidates. Yield each row's index, words and viable chains with their extension bounds."""
        leads, offsets = flatten_with_offsets(batch["leads"])
        matches, match_offsets = flatten_with_offsets(leads.field("matches"))
        matches, lead_indices = matches.flatten().to_numpy().reshape(
            -1, 3
        ), offsets_to_segment_ids(match_offsets)
        (text, text_offsets), (source, source_offsets) = map(
            _unpack_words, (batch["words"], leads.field("words"))
        )
        starts = np.union1d(
            match_offsets, np.flatnonzero(np.diff(matches[:, 1]) == 0) + 1
        )
        lead_indices = lead_indices[starts[:-1]]
        first_matches = matches[starts[:-1]]
        is_singleton = (np.diff(starts) == 1) & (np.diff(source_offsets) > 0)[
            lead_indices
        ]
        max_extensions = np.zeros_like(first_matches[:, :2])
        max_extensions[is_singleton] = self._reaches(
            batch, lead_indices[is_singleton], first_matches[is_singleton]
        )
        viable_chains = np.flatnonzero(
            ~is_singleton
            | (max_extensions.sum(axis=1) + first_matches[:, 2] >= self.min_words)
        )
        rows = offsets_to_segment_ids(offsets)[lead_indices[viable_chains]]
        source_docs, source_starts = (
            leads.field(name).to_pylist() for name in ("source_doc", "source_start")
        )

        def build_candidate(
            chain_index: int, lead_index: int
        ) -> tuple[dict, list[int]]:
            return {
                "source_doc": source_docs[lead_index],
                "source_start": source_starts[lead_index],
                "matches": matches[
                    starts[chain_index] : starts[chain_index + 1]
                ].tolist(),
                "words": source[
                    source_offsets[lead_index] : source_offsets[lead_index + 1]
                ].tobytes(),
            }, max_extensions[chain_index].tolist()

        for start, end in pairwise(run_offsets(rows).tolist()):
            row = rows[start]
            row_chains = viable_chains[start:end]
            words = text[text_offsets[row] : text_offsets[row + 1]]
            passes_filter = self._promising(
                words, source, source_offsets[offsets[row] : offsets[row + 1] + 1]
            )
            if len(
                row_chains := row_chains[
                    passes_filter[lead_indices[row_chains] - offsets[row]]
                ]
            ):
                yield row, words, list(
                    map(
                        build_candidate,
                        row_chains.tolist(),
                        lead_indices[row_chains].tolist(),
                    )
                )

    def _aligned(
        self, words: np.ndarray, candidate: dict, max_extension: list[int]
    ) -> Iterator[Passage]:
        """Align a candidate's chain and yield the passages that meet the minimum length.

        A singleton match that is still exact when extended by ``max_extension`` is yielded without alignment.
        """
        source_start = candidate["source_start"]
        source = np.frombuffer(candidate["words"], WORD)
        chain = [
            Match(at, source_at - source_start, length)
            for at, source_at, length in candidate["matches"]
        ]
        start = chain[0].at
        end = chain[-1].at + chain[-1].length
        low = start - max_extension[0]
        high = end + max_extension[1]
        diagonal = chain[0].source_at - start
        source_span = source[max(low + diagonal, 0) : high + diagonal]
        if len(chain) == 1 and words[low:high].tobytes() == source_span.tobytes():
            yield Passage(
                low,
                high,
                low + diagonal + source_start,
                high + diagonal + source_start,
                0,
            )
        elif end - start >= self.min_words or self._may_share_passage(
            _slice_with_context(words, start, end), source
        ):
            for passage in align(
                words, source, chain, self.words_per_edit, self.min_words
            ):
                yield passage._replace(
                    source_start=passage.source_start + source_start,
                    source_end=passage.source_end + source_start,
                )

    def finds(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield ``FINDS`` rows from each document's ``words`` and ``leads``, skipping spans already found or ``removed``."""
        identities = list(zip(*(batch[name].to_pylist() for name in IDENTITY_COLUMNS)))
        for row, words, candidates in self._worthwhile(batch):
            identity = identities[row]
            removed_flags = bytearray(len(words))
            removed = np.frombuffer(removed_flags, bool)
            shared = np.zeros(len(words), bool)
            for span in batch["removed"][row].as_py() or []:
                removed[span["start"] : span["end"]] = True
            for candidate, max_extension in sorted(
                candidates, key=lambda pair: _candidate_sort_key(pair[0]), reverse=True
            ):
                (first_at, _, first_length), (last_at, _, last_length) = (
                    candidate["matches"][0],
                    candidate["matches"][-1],
                )
                if candidate["source_doc"] is None:
                    shared[first_at : first_at + first_length] = True
                elif 0 in removed_flags[first_at : last_at + last_length]:
                    for passage in self._aligned(words, candidate, max_extension):
                        if 0 in removed_flags[passage.start : passage.end]:
                            removed[passage.start : passage.end] = True
                            yield *identity, candidate["source_doc"], *passage, None
            for start, end in self._standing(shared, removed):
                yield *identity, None, start, end, None, None, None, words[
                    start:end
                ].tobytes()

    def _standing(
        self, shared: np.ndarray, removed: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return spans covering exactly the ``min_words``-word windows that are fully shared but not fully removed."""
        starts = np.zeros(len(shared), bool)
        for mask, include in ((shared, True), (removed, False)):
            for first, last in true_spans(mask):
                starts[first : max(first, last - self.min_words + 1)] = include
        return (
            (first, last + self.min_words - 1) for first, last in true_spans(starts)
        )

    def windows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield occurrence records for every ``min_words``-word window in the remaining shared spans."""
        for rows in (batch[chunk] for chunk in slices(batch["words"])):
            data, offsets = text_bytes(rows["words"])
            ngrams = ngram_hashes(
                Hashes(data.view(WORD).astype(np.uint64), offsets // WORD.itemsize),
                self.min_words,
            )
            yield _build_occurrence_batch(
                rows, ngrams, np.arange(len(ngrams.values)), rows["start"].to_numpy()
            )

    def standing_seeds(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the ``seeds`` that are not ``removed``, plus nearby seeds, each keyed by its first occurrence."""
        (seeds, offsets), (spans, span_offsets) = flatten_with_offsets(
            batch["seeds"]
        ), flatten_with_offsets(batch["removed"])
        positions = _global_positions(offsets, seeds.field("at"))
        starts = _global_positions(span_offsets, spans.field("start"))
        ends = np.maximum.accumulate(
            np.append(0, _global_positions(span_offsets, spans.field("end")))
        )
        endpoints = np.stack([positions, positions + self.seed_words - 1])
        is_retained = (
            endpoints >= ends[np.searchsorted(starts, endpoints, side="right")]
        ).any(axis=0)
        low, high = np.searchsorted(
            positions[is_retained],
            [positions - 2 * self.min_words, positions + 2 * self.min_words],
        )
        doc, version = (
            seeds.field(name).to_numpy().view(np.uint64) for name in IDENTITY_COLUMNS
        )
        key = (
            mix64(mix64(doc) + version).view(np.int64)
            + seeds.field("source_at").to_numpy()
        )
        identity = {
            name: batch[name].take(offsets_to_segment_ids(offsets))
            for name in IDENTITY_COLUMNS
        }
        rows = pa.record_batch(
            {"key": key, **identity, "at": seeds.field("at"), "standing": is_retained}
        )
        yield rows.filter(pa.array(low < high))

    def _anchors(self, at: np.ndarray, *groups: np.ndarray) -> np.ndarray:
        """Select the seeds to link, downsampling runs of a repeated seed such as "no no no no no".

        The repeats all start equivalent text, so the run is anchored like any shared run: at both ends and once in
        every ``seed_window`` positions.
        """
        order = np.lexsort((at, *groups))
        at = at[order]
        first, last = self._runs(at, *(group[order] for group in groups))
        window = (at - at[first].repeat(last - first + 1)) // self.seed_window
        is_anchor = np.diff(window, prepend=0) != 0
        is_anchor[first] = is_anchor[last] = True
        return np.sort(order[is_anchor])

    def links(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield pairs of ``seeds`` that span half to twice ``min_words``, with no seed gap over half of ``min_words``.

        At least one seed in each pair must be ``standing``. A ``tried`` pair is kept only if it is long enough to be
        the source of a ``whole`` pair.
        """
        seeds, offsets = flatten_with_offsets(batch["seeds"])
        at, key, is_retained = (
            field.to_numpy(zero_copy_only=False) for field in seeds.flatten()
        )
        positions, row, half_min_words = (
            _global_positions(offsets, seeds.field("at")),
            offsets_to_segment_ids(offsets),
            self.min_words // 2,
        )
        span_ids, cluster_ids = (
            np.cumsum(np.diff(positions, prepend=0) > gap)
            for gap in (self.seed_window, half_min_words)
        )
        anchors = self._anchors(at, key, is_retained, row)
        at, key, is_retained, row, span_ids = (
            values[anchors] for values in (at, key, is_retained, row, span_ids)
        )
        positions = (cluster_ids[anchors] << 32) + at
        low = np.searchsorted(positions, positions + half_min_words - self.seed_words)
        counts = np.searchsorted(positions, positions + 2 * self.min_words) - low
        for step in range(counts.max(initial=0)):
            left = np.flatnonzero(counts > step)
            left = left[is_retained[left] | is_retained[low[left] + step]]
            right = low[left] + step
            distance = at[right] - at[left]
            already_aligned = key[right] - key[left] == distance
            span_length = distance + self.seed_words
            links = pa.record_batch(
                {
                    "key": mix64(key[left].view(np.uint64)).view(np.int64) + key[right],
                    **{name: batch[name].take(row[left]) for name in IDENTITY_COLUMNS},
                    "at": at[left],
                    "last": at[right],
                    "whole": (span_ids[left] == span_ids[right])
                    & (span_length >= self.min_words),
                    "tried": already_aligned,
                }
            )
            yield links.filter(
                pa.array(
                    ~already_aligned
                    | (
                        span_length
                        >= self.min_words - self.min_words // self.words_per_edit
                    )
                )
            )
