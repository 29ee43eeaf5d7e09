"""Collinear chaining and alignment of the matches between a text and a source. Positions are word offsets."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, count, islice
from typing import NamedTuple

import numpy as np

from tallyrec.llm.arrays import true_spans

# Maximum number of words an alignment may extend beyond its outermost matches.
MAX_EXTENSION_WORDS = 100

# Split a passage at any gap that needs more edits than this, so a document's original text is not removed with it.
_MAX_GAP_EDITS = 12

# Stop extending after this many consecutive edits that leave the score below its best value.
_MAX_EDITS_WITHOUT_GAIN = 4

# Number of words on each side of a match used to prefilter it, one per bit of a 16-bit mask.
FLANK_WORDS = 16


class Match(NamedTuple):
    """A run of words starting at ``at`` in the text and at ``source_at`` in the source."""

    at: int
    source_at: int
    length: int


class Passage(NamedTuple):
    """The text span ``[start, end)``, its aligned source span and the number of edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class _AlignmentPoint(NamedTuple):
    """A pair of text and source positions on an alignment path, with the cumulative edit count."""

    at: int
    source_at: int
    edits: int


class _MaxFenwickTree:
    """A 1-indexed Fenwick tree for prefix maximum queries over scored entries in logarithmic time."""

    def __init__(self, size: int) -> None:
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        while index < len(self._tree) and entry > self._tree[index]:
            self._tree[index] = entry
            index += index & -index

    def best(self, index: int) -> tuple[float, int]:
        prefix_max = self._tree[0]
        while index:
            prefix_max = max(prefix_max, self._tree[index])
            index &= index - 1
        return prefix_max


def chain_matches(matches: Sequence[Match], gap_cost: float) -> Iterator[list[Match]]:
    """Split ``matches`` into chains of collinear, non-overlapping matches, yielding the best chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text. The gap penalty
    separates into one term for each of the two matches, so a sweep over the text finds each match's best
    predecessor with a prefix maximum query over the source end positions of the matches that have already ended.
    """
    matches = sorted(matches)
    ends = sorted(
        (pos + length, source_pos + length, index)
        for index, (pos, source_pos, length) in enumerate(matches)
    )
    source_ends = sorted(source_end for _, source_end, _ in ends)
    tree = _MaxFenwickTree(len(source_ends))
    n_finished = 0
    scores = []
    predecessors = []
    for pos, source_pos, length in matches:
        while ends[n_finished][0] <= pos:
            end, source_end, index = ends[n_finished]
            tree.offer(
                bisect_right(source_ends, source_end),
                (scores[index] + gap_cost * (end + source_end), index),
            )
            n_finished += 1
        best_score, index = tree.best(bisect_right(source_ends, source_pos))
        gain = best_score - gap_cost * (pos + source_pos)
        scores.append(length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)

    visited = {None}
    for index in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def _wavefronts(text: list[int], source: list[int]) -> Iterator[dict[int, int]]:
    """Yield the furthest ``text`` position reached on each diagonal with 0, 1, 2, ... edits (Ukkonen, 1985)."""
    front = {0: -1}
    text_end = len(text)
    source_end = len(source)
    for edits in count():
        get_previous = front.get
        front = {}
        min_diagonal = max(-edits, -text_end)
        same = get_previous(min_diagonal - 1, -1)
        above = get_previous(min_diagonal, -1)
        for diagonal in range(min_diagonal, min(edits, source_end) + 1):
            below = same
            same = above
            above = get_previous(diagonal + 1, -1)
            end = (
                text_end if text_end + diagonal < source_end else source_end - diagonal
            )
            pos = (same if same > above else above) + 1
            if below > pos:
                pos = below
            while pos < end and text[pos] == source[pos + diagonal]:
                pos += 1
            front[diagonal] = pos if pos < end else end
        yield front


def edit_distance(text: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance between ``text`` and ``source``, or None if it exceeds ``max_edits``."""
    for edits, front in enumerate(
        islice(_wavefronts(text, source), max(max_edits + 1, 0))
    ):
        if front.get(len(source) - len(text)) == len(text):
            return edits
    return None


def _extend_alignment(
    text: list[int], source: list[int]
) -> list[tuple[int, int, int, bool]]:
    """Return the candidate endpoints of a prefix alignment as ``(text_words, source_words, edits, improved)``.

    Edits improve the score when more matching words follow them than there are edits. An endpoint that ties the
    best score is returned with ``improved=False``, and one that scores lower is omitted.
    """
    ends, best_score, best_edits = [], -1, 0
    for edits, front in enumerate(_wavefronts(text, source)):
        pos = max(front.values())
        score = pos - 2 * edits
        if score >= best_score:
            diagonal = min(
                (diagonal for diagonal in front if front[diagonal] == pos), key=abs
            )
            ends.append((pos, pos + diagonal, edits, score > best_score))
            best_score, best_edits = score, edits
        if (
            edits >= best_edits + _MAX_EDITS_WITHOUT_GAIN
            or len(text) - 2 * (edits + 1) < best_score
        ):
            return ends


def extension_bounds(
    text: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    max_lengths: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Compute upper bounds on the text words that ``_extend_alignment`` consumes, for a batch of extensions.

    Each column of ``starts`` and ``max_lengths`` holds one extension's start position and available word count, in
    the text and in the source. ``direction`` is 1 or -1. The bound is exact if every edited alignment scores lower
    than the exact match, and otherwise falls back to the full available length.
    """

    def advance_diagonal(pos: np.ndarray, diagonal: int) -> np.ndarray:
        end = np.minimum(max_lengths[0], max_lengths[1] - diagonal)
        pos = np.minimum(pos, end)
        active = np.flatnonzero((pos < end) & (pos + diagonal >= 0))
        while len(active):
            offset = direction * pos[active]
            active = active[
                text[starts[0][active] + offset]
                == source[starts[1][active] + offset + direction * diagonal]
            ]
            pos[active] += 1
            active = active[pos[active] < end[active]]
        return pos

    front = {0: (exact_lengths := advance_diagonal(np.zeros_like(max_lengths[0]), 0))}
    can_extend = np.zeros(len(exact_lengths), bool)
    for edits in range(1, _MAX_EDITS_WITHOUT_GAIN + 1):
        prev_front, front = front, {}
        for diagonal in range(-edits, edits + 1):
            consumed = (
                np.maximum(
                    prev_front.get(diagonal, -1), prev_front.get(diagonal + 1, -1)
                )
                + 1
            )
            front[diagonal] = advance_diagonal(
                np.maximum(consumed, prev_front.get(diagonal - 1, -1)), diagonal
            )
            can_extend |= front[diagonal] - 2 * edits >= exact_lengths
    return np.where(can_extend, max_lengths[0], exact_lengths)


def flank_bounds(text: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Compute upper bounds like ``extension_bounds``, using only the first ``FLANK_WORDS`` words of each extension.

    Each row holds one extension's word hashes, from any hash function. Hash collisions and words beyond the flank
    count as matches, which can only advance a wavefront. Endpoints never score below 0, so an extension stops once
    even this optimistic wavefront has scored below 0 for ``_MAX_EDITS_WITHOUT_GAIN`` consecutive edits.
    """
    bounds, active = np.zeros(len(text), np.int32), np.arange(len(text))
    front, last_end_edits = {0: np.full(len(text), -1, np.int8)}, np.zeros(
        len(text), np.int8
    )
    for edits in count():
        if not len(active):
            return bounds
        prev_front, front = front, {}
        for diagonal in range(-edits, edits + 1):
            consumed = (
                np.maximum(
                    prev_front.get(diagonal, np.int8(-1)),
                    prev_front.get(diagonal + 1, -1),
                )
                + 1
            )
            pos = np.maximum(consumed, prev_front.get(diagonal - 1, -1)).view(np.uint8)
            mismatch_bits = np.packbits(
                text.ravel() != np.roll(source.ravel(), -diagonal), bitorder="little"
            ).view("<u2")
            remaining_bits = (
                mismatch_bits & (2**FLANK_WORDS - 1 >> max(diagonal, 0))
            ) >> pos
            front[diagonal] = (
                pos + np.bitwise_count(~remaining_bits & (remaining_bits - 1))
            ).view(np.int8)
        furthest = np.maximum.reduce(list(front.values()))
        flank_exhausted = furthest >= FLANK_WORDS
        may_end = furthest >= 2 * edits
        bounds[active[may_end]], last_end_edits[may_end] = furthest[may_end], edits
        bounds[active[flank_exhausted]] = MAX_EXTENSION_WORDS
        pending = np.flatnonzero(
            ~flank_exhausted & (edits < last_end_edits + _MAX_EDITS_WITHOUT_GAIN)
        )
        active, last_end_edits, text, source = (
            values.take(pending, axis=0)
            for values in (active, last_end_edits, text, source)
        )
        front = {diagonal: pos.take(pending) for diagonal, pos in front.items()}


def _alignment_paths(
    text: np.ndarray, source: np.ndarray, chain: Sequence[Match]
) -> Iterator[tuple[list[_AlignmentPoint], list[_AlignmentPoint]]]:
    """Split ``chain`` at gaps over ``_MAX_GAP_EDITS`` and yield the starts and ends of each part's exact matches."""
    starts, ends = [], []
    for pos, source_pos, length in chain:
        for run_start, run_end in true_spans(
            text[pos : pos + length] == source[source_pos : source_pos + length]
        ):
            edits = 0
            if ends:
                gap = (
                    text[ends[-1].at : pos + run_start].tolist(),
                    source[ends[-1].source_at : source_pos + run_start].tolist(),
                )
                if (gap_edits := edit_distance(*gap, _MAX_GAP_EDITS)) is None:
                    yield starts, ends
                    starts, ends = [], []
                else:
                    edits = ends[-1].edits + gap_edits
            starts.append(
                _AlignmentPoint(pos + run_start, source_pos + run_start, edits)
            )
            ends.append(_AlignmentPoint(pos + run_end, source_pos + run_end, edits))
    if ends:
        yield starts, ends


def _find_maximal_passages(
    starts: list[_AlignmentPoint],
    ends: list[_AlignmentPoint],
    words_per_edit: int,
    min_words: int,
) -> Iterator[Passage]:
    """Yield the passages that satisfy the length and edit rate limits and are not contained in another."""
    ends, covered_end = sorted(ends), 0
    suffix_min_costs = list(
        accumulate((words_per_edit * end.edits - end.at for end in reversed(ends)), min)
    )[::-1]
    for start in sorted(starts):
        if cutoff := bisect_right(
            suffix_min_costs, words_per_edit * start.edits - start.at
        ):
            end = ends[cutoff - 1]
            if end.at > covered_end and end.at - start.at >= min_words:
                covered_end = end.at
                yield Passage(
                    start.at,
                    end.at,
                    start.source_at,
                    end.source_at,
                    end.edits - start.edits,
                )


def align(
    text: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    words_per_edit: int,
    min_words: int = 1,
) -> Iterator[Passage]:
    """Yield the passages along ``chain`` with at least ``min_words`` words and ``words_per_edit`` words per edit.

    Matches are verified word by word and the gaps between them are aligned by edit distance. Both ends are
    extended while the score improves, allowing ties only if no passage is found otherwise. The edit limit applies
    to the passage as a whole, regardless of how the edits are distributed within it.
    """

    def get_left_context(words: np.ndarray, pos: int) -> list[int]:
        return words[max(pos - MAX_EXTENSION_WORDS, 0) : pos][::-1].tolist()

    def get_right_context(words: np.ndarray, pos: int) -> list[int]:
        return words[pos : pos + MAX_EXTENSION_WORDS].tolist()

    def extend_point(
        point: _AlignmentPoint,
        extensions: list[tuple[int, int, int, bool]],
        sign: int,
        require_gain: bool,
    ) -> list[_AlignmentPoint]:
        return [
            _AlignmentPoint(
                point.at + sign * words,
                point.source_at + sign * source_words,
                point.edits + sign * edits,
            )
            for words, source_words, edits, improved in extensions
            if improved or not require_gain
        ]

    covered_end = 0
    for starts, ends in _alignment_paths(text, source, chain):
        head, tail = starts[0], ends[-1]
        if tail.at > covered_end:
            left = _extend_alignment(
                get_left_context(text, head.at),
                get_left_context(source, head.source_at),
            )
            right = _extend_alignment(
                get_right_context(text, tail.at),
                get_right_context(source, tail.source_at),
            )
            for require_gain in (True, False):
                points = starts + extend_point(
                    head, left, -1, require_gain
                ), ends + extend_point(tail, right, 1, require_gain)
                if passages := list(
                    _find_maximal_passages(*points, words_per_edit, min_words)
                ):
                    covered_end = passages[-1].end
                    yield from passages
                    break
