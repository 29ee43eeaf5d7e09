"""Test chaining and alignment against quadratic reference algorithms, and deduplication on synthetic documents."""

import random
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrec.llm import passages as passage_steps
from tallyrec.llm import seeding, substring_dedup
from tallyrec.llm.chaining import (
    FLANK_WORDS,
    Match,
    _extend_alignment,
    align,
    chain_matches,
    edit_distance,
    extension_bounds,
    flank_bounds,
)
from tallyrec.llm.passages import WORD, PassageFinder
from tallyrec.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import (
    documents,
    replace_words,
    keeps_clashing_columns,
    generate_words,
    text,
    with_clashing_columns,
    tokenize,
)

WORDS = st.lists(st.integers(0, 2), max_size=12)
MATCHES = st.lists(
    st.builds(Match, st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
    min_size=1,
    unique=True,
)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def skipped(earlier, later):
    """Return the word gap between two matches, summed over both texts, or infinity if they cannot be chained."""
    gaps = (
        later.at - earlier.at - earlier.length,
        later.source_at - earlier.source_at - earlier.length,
    )
    return sum(gaps) if min(gaps) >= 0 else float("inf")


def run_substring_dedup(spark, texts):
    rows = remove_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts))).repartition(3)
    ).collect()
    return sorted(rows, key=lambda row: row["doc_id"])


def get_50_grams(content):
    words = tokenize(content)
    return {tuple(words[start : start + 50]) for start in range(len(words) - 49)}


@given(WORDS, WORDS, st.integers(-1, 12))
def test_edit_distance_matches_reference_levenshtein(left, right, max_edits):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, max_edits) == (
        distance if distance <= max_edits else None
    )


@given(MATCHES)
@settings(deadline=None)
def test_first_chain_is_optimal_and_chains_partition_matches(matches):
    best_scores = {}
    for match in sorted(matches):
        best_scores[match] = match.length + max(
            [
                0,
                *(
                    score - 0.25 * skipped(prev_match, match)
                    for prev_match, score in best_scores.items()
                ),
            ]
        )
    chains = list(chain_matches(matches, 0.25))
    score = sum(match.length for match in chains[0]) - 0.25 * sum(
        skipped(*pair) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(match for chain in chains for match in chain) == sorted(matches)


def test_alignment_spans_small_edits_and_stops_at_unrelated_text():
    source = np.arange(200)
    words = np.concatenate(
        [
            [-1] * 9,
            source[20:40],
            [-2],
            source[41:70],
            source[73:100],
            [-3] * 30,
            source[100:160],
        ]
    )
    chain = [Match(32, 43, 5), Match(66, 80, 5), Match(126, 110, 5)]
    assert list(align(words, source, chain, words_per_edit=5)) == [
        (9, 86, 20, 100, 4),
        (116, 176, 100, 160, 0),
    ]


def test_single_match_after_edit_is_included_only_to_reach_min_words():
    source = np.arange(100)
    words = np.where(source % 5 == 3, -1, source)
    assert list(align(words, source, [Match(4, 4, 4)], 5, min_words=50)) == [
        (0, 98, 0, 98, 19)
    ]
    assert list(align(words[:50], source, [Match(4, 4, 4)], 5, min_words=50)) == [
        (0, 50, 0, 50, 10)
    ]


def test_removes_exact_and_fuzzy_duplicates_from_later_documents_only(spark):
    passage = generate_words("passage", 120)
    fuzzy = replace_words(passage, [20, 45, 100])
    fuzzy[60:62], fuzzy[80:80] = [], ["inserted"]
    bodies = [
        passage,
        [word.upper() for word in generate_words("own", 9)],
        passage,
        fuzzy,
        passage[:49],
        passage[30:80],
    ]
    texts = [
        generate_words(n, 30) + body + generate_words(-n - 1, 30)
        for n, body in enumerate([*bodies, generate_words("self", 70) * 3])
    ]
    rows = run_substring_dedup(spark, texts)
    assert [list(map(tuple, row["passages"])) for row in rows] == [
        [],
        [],
        [(30, 150, 0, 30, 150, 0)],
        [(30, 149, 0, 30, 150, 6)],
        [],
        [(30, 80, 0, 60, 110, 0)],
        [],
    ]
    for row, words in zip(rows, texts):
        remaining = words[:30] + words[-30:] if row["passages"] else words
        assert (row["text"], row["removed_words"]) == (
            " ".join(remaining),
            len(words) - len(remaining),
        )


def test_short_passages_are_fully_removed_up_to_20_percent_edit_rate(spark):
    rng = random.Random(2)
    cases = [
        (50, range(2, 50, 5)),
        (60, range(2, 60, 5)),
        (100, range(2, 100, 5)),
        (60, range(4, 28, 2)),
    ]
    cases += [
        (length, rng.sample(range(4, length - 4), length // 5))
        for length in (50, 60, 80, 100) * 8
    ]
    cases.append((60, range(2, 60, 4)))
    sources = [
        generate_words(f"source {n}", length) for n, (length, _) in enumerate(cases)
    ]
    copies = [
        replace_words(source, positions)
        for source, (_, positions) in zip(sources, cases)
    ]
    rows = run_substring_dedup(
        spark,
        [
            generate_words(f"a{n}", 20) + body + generate_words(f"z{n}", 20)
            for n, body in enumerate(sources + copies)
        ],
    )
    assert [row["removed_words"] for row in rows] == [0] * len(cases) + [
        length for length, _ in cases[:-1]
    ] + [0]


def test_passage_with_one_short_chain_is_extended(spark):
    passage = generate_words("passage", 50)
    rows = run_substring_dedup(
        spark, [passage, replace_words(passage, [3, 7, 11, 15, 19, 30, 34, 38, 42, 46])]
    )
    assert [list(map(tuple, row["passages"])) for row in rows] == [
        [],
        [(0, 50, 0, 0, 50, 10)],
    ]


def test_detects_duplicate_when_all_seeds_first_occur_in_fragments(spark):
    passage = generate_words("passage", 60)
    fragments = [passage[:45], passage[15:]]
    rows = run_substring_dedup(
        spark,
        [
            generate_words(n, 20) + body + generate_words(-n - 1, 20)
            for n, body in enumerate(fragments + [passage] * 2)
        ],
    )
    assert [list(map(tuple, row["passages"])) for row in rows] == [
        [],
        [],
        [],
        [(20, 80, 2, 20, 80, 0)],
    ]


def test_detects_fuzzy_duplicate_despite_earlier_partial_matches(spark):
    passage = generate_words("passage", 60)
    other_passage = generate_words("other", 60)
    bodies = [passage[:45], passage[15:], passage, replace_words(passage, [30])]
    # Two texts contain every seed of the last text at the same offsets, but differ too much to match it or each other.
    bodies += [
        replace_words(
            other_passage, [*range(10, 15), *range(25, 30), *range(40, 45)], marker
        )
        for marker in "ab"
    ]
    bodies += [other_passage, replace_words(other_passage, [10, 14, 25, 29, 40, 44])]
    rows = run_substring_dedup(
        spark,
        [
            generate_words(f"a{n}", 20) + body + generate_words(f"z{n}", 20)
            for n, body in enumerate(bodies)
        ],
    )
    actual = {
        row["doc_id"]: list(map(tuple, row["passages"]))
        for row in rows
        if row["passages"]
    }
    assert actual == {3: [(20, 80, 2, 20, 80, 1)], 7: [(20, 80, 6, 20, 80, 6)]}


def test_repeated_word_run_is_fully_covered_by_fewer_links_than_words():
    seeds = [{"at": position, "key": 7, "standing": True} for position in range(1000)]
    batch = pa.record_batch({"doc": [1], "version": [1], "seeds": [seeds]})
    links = pa.concat_batches(PassageFinder().links(batch)).to_pylist()
    assert len(links) < len(seeds)
    assert {
        position
        for link in links
        if link["whole"]
        for position in range(link["at"], link["last"] + 1)
    } == set(range(1000))


def test_detects_edited_repeated_word_runs_despite_earlier_shorter_runs(spark):
    # Synthetic repeated-word runs: the first text contains every seed, but no full-length passage.
    passage = ["la"] * 31 + ["di"] * 33
    bodies = [passage[21:41], passage, replace_words(passage, [17, 45])]
    rows = run_substring_dedup(
        spark,
        [
            generate_words(f"a{n}", 20) + body + generate_words(f"z{n}", 20)
            for n, body in enumerate(bodies)
        ],
    )
    assert [row["removed_words"] for row in rows] == [0, 0, 64]


def test_spurious_matches_are_filtered_before_alignment(monkeypatch):
    words, *unrelated_docs = (
        np.random.default_rng(0).integers(2**32, size=(21, 200)).astype(WORD)
    )
    for doc in unrelated_docs:
        doc[100:104] = words[100:104]
    candidates = [
        {
            "source_doc": doc_id,
            "source_start": 0,
            "matches": [[100, 100, 4]],
            "words": source.tobytes(),
        }
        for doc_id, source in enumerate([*unrelated_docs, words])
    ]
    attempted = []
    original_aligned = PassageFinder._aligned
    monkeypatch.setattr(
        PassageFinder,
        "_aligned",
        lambda *args: attempted.append(args[2]) or original_aligned(*args),
    )
    row = {
        "doc": 99,
        "version": 1,
        "words": words.tobytes(),
        "removed": None,
        "leads": candidates,
    }
    assert list(PassageFinder().finds(pa.RecordBatch.from_pylist([row]))) == [
        (99, 1, 20, 0, 200, 0, 200, 0, None)
    ]
    assert attempted == candidates[-1:]


def test_most_spurious_matches_are_filtered_with_small_vocabulary(monkeypatch):
    # With a vocabulary this small, any two texts share enough bigrams to look like a duplicate passage.
    words, *unrelated_docs = (
        np.random.default_rng(0).integers(16, size=(101, 200)).astype(WORD)
    )
    for doc in unrelated_docs:
        doc[100:104] = words[100:104]
    candidates = [
        {
            "source_doc": doc_id,
            "source_start": 0,
            "matches": [[100, 100, 4]],
            "words": source.tobytes(),
        }
        for doc_id, source in enumerate(unrelated_docs)
    ]
    attempted = []
    original_aligned = PassageFinder._aligned
    monkeypatch.setattr(
        PassageFinder,
        "_aligned",
        lambda *args: attempted.append(args[2]) or original_aligned(*args),
    )
    row = {
        "doc": 999,
        "version": 1,
        "words": words.tobytes(),
        "removed": None,
        "leads": candidates,
    }
    assert not list(PassageFinder().finds(pa.RecordBatch.from_pylist([row])))
    assert len(attempted) < len(candidates) / 2


@settings(max_examples=500, deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2, st.sampled_from([1, -1]))
def test_extension_never_exceeds_upper_bound(target, source, step):
    lengths = np.array([[len(target)], [len(source)]])
    starts = 0 * lengths if step == 1 else lengths - 1
    [bound] = extension_bounds(
        np.array(target[::step]), np.array(source[::step]), starts, lengths, step
    )
    assert (
        max(num_words for num_words, *_ in _extend_alignment(target, source)) <= bound
    )


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 11), max_size=30)] * 2, st.integers(0, 99))
def test_extension_never_exceeds_flank_bound(target, source, seed):
    padding = np.random.default_rng(seed).integers(8, size=(2, FLANK_WORDS)).tolist()
    flanks = (
        np.array([(words + pad)[:FLANK_WORDS]], np.uint8) % 8
        for words, pad in zip((target, source), padding)
    )
    assert (
        max(num_words for num_words, *_ in _extend_alignment(target, source))
        <= flank_bounds(*flanks)[0]
    )


def test_source_spans_are_not_fetched_for_spurious_matches_or_per_repeated_word(
    spark, monkeypatch
):
    texts = [
        f"{text(doc, 60)} {text('phrase', 6)} {text(-doc, 60)}".split()
        for doc in range(1, 31)
    ]
    texts += [["la"] * 60, ["la"] * 200]
    fetch_counts = []
    original_followed = substring_dedup._followed

    def count_fetches(candidates, *args):
        fetch_counts.append(candidates.dropna().count())
        return original_followed(candidates, *args)

    monkeypatch.setattr(substring_dedup, "_followed", count_fetches)
    assert [row["removed_words"] for row in run_substring_dedup(spark, texts)] == [
        0
    ] * 31 + [200]
    assert fetch_counts[0] == 1


def test_detects_exact_duplicate_without_alignment(monkeypatch):
    words, source = np.random.default_rng(0).integers(2**32, size=(2, 200)).astype(WORD)
    source[30:100] = words[80:150]
    candidate = {
        "source_doc": 7,
        "source_start": 0,
        "matches": [[100, 50, 4]],
        "words": source.tobytes(),
    }
    monkeypatch.setattr(
        passage_steps, "align", lambda *_: pytest.fail("The passage was aligned.")
    )
    row = {
        "doc": 9,
        "version": 1,
        "words": words.tobytes(),
        "removed": None,
        "leads": [candidate],
    }
    assert list(PassageFinder().finds(pa.RecordBatch.from_pylist([row]))) == [
        (9, 1, 7, 80, 150, 30, 100, 0, None)
    ]


def test_seeds_are_shuffled_in_bundles_and_reference_first_occurrence(spark):
    rows = [
        (doc // 2, -doc, f"{text(doc, 9)} {text('all', 30)} {text(doc % 20, 30)}")
        for doc in range(60)
    ]
    rows += [(99, 0, text("alone", 40))] * 40
    extract_kmers = partial(PassageFinder().kmers, share=0, shares=1)
    kmers_by_key = {}
    for kmer in pa.concat_batches(
        extract_kmers(pa.record_batch([*zip(*rows)], ["doc", "version", "text"]))
    ).to_pylist():
        kmers_by_key.setdefault(kmer.pop("key"), []).append(tuple(kmer.values()))
    expected = {
        (*location, *min(group)[:3])
        for group in kmers_by_key.values()
        if len(group) > 1
        and (group[0][3] == seeding.SAMPLED or len({kmer[3] for kmer in group}) > 1)
        for *location, _ in group
    }
    texts_df = spark.createDataFrame(
        rows, "doc bigint, version bigint, text string"
    ).repartition(2)
    candidates = seeding.seed_candidates(
        texts_df.sortWithinPartitions("doc", "version"), extract_kmers, 3
    )
    actual = [
        (row["doc"], row["version"], *seed.values())
        for batch in seeding.collect_document_seeds(candidates, 3)
        .toArrow()
        .to_batches()
        for row in seeding.decode_seed_lists(batch).to_pylist()
        for seed in row["seeds"]
    ]
    assert sorted(actual) == sorted(expected) and candidates.count() < len(expected) / 3


def test_no_duplicate_50_grams_remain_and_each_removal_has_similar_source(spark):
    rng = random.Random(1)
    pool = generate_words("pool", 900)

    def sample_excerpt():
        start = rng.randrange(len(pool))
        return pool[start : start + rng.randint(10, 130)] + generate_words(
            rng.random(), rng.choice([1, 2, 40])
        )

    texts = [[word for _ in range(3) for word in sample_excerpt()] for _ in range(60)]
    rows = run_substring_dedup(spark, texts)
    remaining_ngrams = [ngram for row in rows for ngram in get_50_grams(row["text"])]
    assert (
        len(remaining_ngrams) == len(set(remaining_ngrams))
        and sum(len(row["passages"]) for row in rows) > 50
    )
    for row, words in zip(rows, texts):
        for start, end, source_id, source_start, source_end, edits in row["passages"]:
            assert source_id < row["doc_id"] and end - start >= 50
            assert (
                levenshtein(words[start:end], texts[source_id][source_start:source_end])
                <= edits
                <= (end - start) / 5
            )


def test_dedup_handles_edge_case_rows(spark):
    shared_text = text("shared", 60)
    long_text = text("long", 80_000)
    rows = [
        (1, None),
        (2, ""),
        (3, shared_text),
        (3, shared_text),
        (None, shared_text),
        (5, long_text),
        (6, f" É\n{long_text}\n\nend "),
    ]
    rows += [(4, shared_text.replace("k", "K").replace(" ", "\r\n"))] * 2 + [
        (7, "la " * 500),
        (8, "la " * 700),
    ]
    actual = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows), "passages")
    ).collect()
    assert keeps_clashing_columns(actual)
    assert sorted(
        (row["doc_id"] or 0, row["text"], row["removed_words"]) for row in actual
    ) == [
        (0, "", 60),
        (1, None, 0),
        (2, "", 0),
        *[(3, shared_text, 0)] * 2,
        *[(4, "", 60)] * 2,
        (5, long_text, 0),
        (6, " É\nend ", 80_000),
        (7, "la " * 500, 0),
        (8, "", 700),
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
