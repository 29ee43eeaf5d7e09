"""Test word hashes, shingle sets and MinHash signatures against pure-Python references."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyrec.llm.jaccard import intersection_sizes
from tallyrec.llm.words import min_hashes, shingle_sets, word_hashes
from tests.llm.samples import generate_words, shingles, tokenize

TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0\x1f\xa0😀 \t\n\v\f\r", max_size=60),
    min_size=1,
    max_size=8,
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for text in texts for word in tokenize(text)]
    assert hashes.sizes.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)] + [
        "a" * length for length in range(1, 42)
    ]
    assert len(set(word_hashes(pa.array(words)).values)) == len(words)


@given(TEXTS)
@settings(deadline=None)
def test_intersection_sizes_match_python_sets(texts):
    sets = shingle_sets(pa.array(texts, pa.string()))
    assert intersection_sizes(sets).tolist() == [
        [len(shingles(a) & shingles(b)) for b in texts] for a in texts
    ]


def test_intersection_sizes_when_patterns_span_multiple_chunks():
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(list("abcdef"), 3000)) for _ in range(24)]
    sets = list(map(shingles, texts))
    assert intersection_sizes(shingle_sets(pa.array(texts))).tolist() == [
        [len(a & b) for b in sets] for a in sets
    ]


def test_minhash_collision_rate_matches_independent_permutations():
    texts = [
        " ".join(generate_words(seed, 404)[start : start + 354])
        for seed in range(400)
        for start in (0, 50)
    ]
    signatures = min_hashes(shingle_sets(pa.array(texts)), 160, seed=0)
    mismatches = [(a != b).sum() for a, b in list(pairwise(signatures))[::2]]
    assert np.mean(mismatches) == pytest.approx(40, abs=1) and np.std(
        mismatches
    ) == pytest.approx(30**0.5, rel=0.12)
