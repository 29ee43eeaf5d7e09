"""Tests for near-duplicate detection and fingerprinting, checked against brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from tallyrec.llm import jaccard
from tallyrec.llm.fingerprints import Fingerprinter, find_matching_documents
from tallyrec.llm.jaccard import Jaccard
from tallyrec.llm.near_dedup import HammingIndex, drop_near_duplicates, near_duplicates
from tallyrec.llm.signature_join import candidate_clusters, signature_keys
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    documents,
    replace_words,
    keeps_clashing_columns,
    generate_words,
    shingles,
    brute_force_similar_groups,
    text,
    with_clashing_columns,
)
from tests.samples import make_df

LONG_DOC_WORDS = generate_words("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two Words"),
    (5, "two\twords\n"),
    (5, "two\twords\n"),
    (None, "TWO WORDS"),
    (None, "alone"),
    (6, "É"),
    (6, "é"),
    (7, " ".join(LONG_DOC_WORDS)),
    (8, " ".join(replace_words(LONG_DOC_WORDS, range(0, 5_000, 3)))),
    (9, " ".join(LONG_DOC_WORDS[:30_000] + generate_words("other", 30_000))),
]


def make_adversarial_corpus():
    """Build a corpus of hard cases for near-duplicate detection.

    It contains a cluster of edited copies, a chain of overlapping texts, many texts sharing one passage, and
    two pairs on either side of the similarity threshold.
    """
    rng = random.Random(0)
    base_words = generate_words("base", 90)
    chain_words = generate_words("road", 400)
    pair_words = generate_words("pair", 105)
    edited_copies = [
        replace_words(
            base_words, rng.sample(range(90), rng.randrange(5)), rng.randrange(3)
        )
        for _ in range(120)
    ]
    chain = [chain_words[start : start + 84] for start in range(0, 300, 10)]
    shared_passage_docs = [
        generate_words("passage", 70)
        + generate_words(seed // 2, 3 + seed // 2 % 30)
        + [f"end{seed}"]
        for seed in range(120)
    ]
    texts = [
        *edited_copies,
        *chain,
        *shared_passage_docs,
        pair_words[:104],
        pair_words[:79],
        pair_words[::-1],
        pair_words[::-1][:79],
    ]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "rule",
    [Jaccard(), Jaccard(block_shingles=4000, crowd=12)],
    ids=["plain", "crowded"],
)
def test_groups_match_brute_force(spark, rule):
    rows = make_adversarial_corpus()
    expected = brute_force_similar_groups(rows)
    assert [is_kept for *_, is_kept in expected[-4:]].count(False) == 1
    assert_rows_equal(
        near_duplicates(documents(spark, rows).repartition(3), rule), expected
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of texts passed to each exact Jaccard comparison."""
    counts, compare = [], jaccard._compare
    monkeypatch.setattr(
        jaccard,
        "_compare",
        lambda df, *args: counts.append(df.count()) or compare(df, *args),
    )
    return counts


def test_comparisons_are_linear_for_two_large_clusters_linked_by_one_document(
    spark, compared
):
    words = generate_words("road", 100)
    variants = [
        (doc_id, " ".join([*words[16 * (doc_id % 2) :][:84], f"end{doc_id}"]))
        for doc_id in range(2000)
    ]
    docs_df = documents(spark, [*variants, (2000, " ".join(words[8:92]))])
    groups_df = near_duplicates(docs_df, Jaccard(block_shingles=30_000))
    assert_rows_equal(groups_df.groupBy("component_id").count(), [(0, 2001)])
    assert sum(compared) < 1.2 * len(variants)


def test_comparisons_are_linear_for_near_duplicates_and_shared_passage(spark, compared):
    duplicate_docs = [
        (doc_id, f"{text('copy', 60)} end{doc_id}") for doc_id in range(3000)
    ]
    shared_passage_docs = [
        (3000 + i, f"{text('passage', 60)} {text(i, 25)}") for i in range(3000)
    ]
    groups_df = near_duplicates(
        documents(spark, duplicate_docs + shared_passage_docs),
        Jaccard(block_shingles=30_000, crowd=200),
    )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"),
        [(n, 0 if n < 3000 else n) for n in range(6000)],
    )
    assert sum(compared) < 1.2 * len(duplicate_docs)


@pytest.mark.parametrize(
    "index",
    [HammingIndex(), HammingIndex(bits=1, chunks=4, chunk_symbols=12, errors=2)],
)
def test_pairs_within_radius_share_a_join_key_for_any_mismatch_positions(index):
    rng = np.random.default_rng(0)
    num_symbols = index.chunks * index.chunk_symbols
    for _ in range(50):
        chunk_offsets = (
            rng.choice(index.chunk_symbols, index.errors + 1, replace=False)
            for _ in range(index.chunks)
        )
        flip_positions = rng.permutation(
            np.concatenate(
                [
                    n * index.chunk_symbols + offsets
                    for n, offsets in enumerate(chunk_offsets)
                ]
            )
        )
        signatures = np.tile(
            rng.integers(2**index.bits, size=num_symbols, dtype=index.dtype), (3, 1)
        )
        signatures[1, flip_positions[: index.radius]] ^= 1
        signatures[2, flip_positions] ^= 1
        original_keys, in_radius_keys, out_of_radius_keys = map(
            set, signature_keys(signatures, index)
        )
        assert original_keys & in_radius_keys and not original_keys & out_of_radius_keys


def test_candidates_exclude_signatures_beyond_radius(spark):
    index = HammingIndex()
    signatures = np.ones((3, 160), index.dtype)
    signatures[1, : index.radius], signatures[2, : index.radius + 1] = 2, 3
    nodes_df = make_df(
        spark,
        enumerate(row.tobytes() for row in signatures),
        "node bigint, signature binary",
    )
    assert_rows_equal(
        candidate_clusters(nodes_df, index, crowd=9).select("node"), [(0,), (1,)]
    )


def test_handles_edge_case_rows(spark):
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (5, 1, 4),
        (None, 1, 4),
        (None, 1, None),
    ]
    expected += [(6, 1, 6), (6, 1, 6), (7, 59_996, 7), (8, 59_996, 7), (9, 59_996, 9)]
    groups_df = near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS), "kept", "component_id")
    )
    assert_rows_equal(groups_df, [(*row, row[0] == row[2]) for row in expected])


def test_keeps_one_row_per_group_with_all_columns(spark):
    deduped_rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS * 2))
    ).collect()
    assert sorted(row["doc_id"] or 0 for row in deduped_rows) == [
        0,
        1,
        2,
        3,
        4,
        6,
        6,
        7,
        9,
    ] and keeps_clashing_columns(deduped_rows)


def test_handles_empty_input(spark):
    assert (
        drop_near_duplicates(documents(spark, [])).isEmpty()
        and find_matching_documents(documents(spark, [])).isEmpty()
    )


def test_fingerprints_estimate_full_text_jaccard_similarity(spark):
    words = generate_words(0, 1000)
    fingerprinter = Fingerprinter()
    pairs = [
        (" ".join(words[:500]), " ".join(words[shift : shift + 500]))
        for shift in range(0, 501, 50)
    ]
    pairs += [
        (EDGE_CASE_ROWS[-3][1], EDGE_CASE_ROWS[-1][1]),
        ("a b", "A\nB"),
        ("a", None),
        (None, ""),
        (" ", ""),
    ]
    pairs_df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    pairs_df = pairs_df.withColumns(
        {name: fingerprinter.fingerprint(name) for name in "ab"}
    )
    estimates = dict(pairs_df.select("n", fingerprinter.likeness("a", "b")).collect())
    for n, (a, b) in enumerate(map(shingles, pair) for pair in pairs):
        exact = len(a & b) / len(a | b) if a | b else 1
        assert estimates[n] == pytest.approx(
            exact, abs=3.5 * (exact * (1 - exact) / fingerprinter.permutations) ** 0.5
        )


def test_band_matches_are_verified_against_full_shingle_sets(spark):
    rows = make_adversarial_corpus()
    edge_cases = [
        (2000, None),
        (2001, ""),
        (2002, "twice"),
        (2002, "twice"),
        (None, "twice"),
        (None, "alone"),
    ]
    matches_df = find_matching_documents(
        with_clashing_columns(documents(spark, rows + edge_cases), "match_id")
    )
    expected = [
        (doc_id, min_id) for doc_id, _, min_id, _ in brute_force_similar_groups(rows)
    ]
    expected += [
        (2000, 2000),
        (2001, 2001),
        (2002, 2002),
        (2002, 2002),
        (None, 2002),
        (None, None),
    ]
    assert_rows_equal(matches_df.select("doc_id", "match_id"), expected)
