"""Test token counting and sequence packing, using the tokenizers library as the reference."""

import json
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyrec.llm.packing import Packer
from tallyrec.llm.tokens import Vocabulary, count_tokens, tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    documents,
    keeps_clashing_columns,
    text,
    with_clashing_columns,
)

# Pre-tokenization edge cases: contractions, special tokens, combining marks, unusual casing and assorted whitespace.
TEXT_FRAGMENTS = [
    *"aZéÉßяЯΣςİK中7.,'<|>= \t\n\r\0\x1c\x85\xa0̸́ ​　😀",
    "'s",
    "'LL",
    "the",
    "  ",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary(path)


@pytest.fixture(scope="module")
def library_ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda content: tokenizer.encode(content or "", add_special_tokens=False).ids


@given(texts=TEXTS)
@settings(deadline=None, max_examples=400)
def test_token_ids_and_counts_match_reference_tokenizer(vocabulary, library_ids, texts):
    expected = list(map(library_ids, texts))
    batch = pa.array(texts, pa.string())
    actual = [
        token_ids.tolist()
        for _, ids, offsets in vocabulary.encode(batch)
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == expected and vocabulary.count(batch).tolist() == list(
        map(len, expected)
    )


def test_preserves_order_when_texts_span_multiple_tables(
    vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr("tallyrec.llm.tokens._TABLE_BYTES", 500)
    texts = [text(n, n) for n in range(40)]
    assert vocabulary.count(pa.array(texts)).tolist() == [
        len(library_ids(content)) for content in texts
    ]


def test_whole_tokens_excludes_entries_unreachable_by_bpe_merges(path, tmp_path):
    config = json.loads(Tokenizer.from_file(path).to_str())
    vocab = config["model"]["vocab"]
    vocab["qzqzq" + (config["model"]["end_of_word_suffix"] or "")] = len(vocab)
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    extended_vocab = Vocabulary(str(tmp_path / "tokenizer.json"))
    assert (
        "the" in extended_vocab.whole_tokens
        and "qzqzq" not in extended_vocab.whole_tokens
    )
    assert extended_vocab.count(pa.array(["qzqzq"]))[0] > 1


def test_rejects_unsupported_pre_tokenizer(path, tmp_path):
    config = json.loads(Tokenizer.from_file(path).to_str()) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(str(tmp_path / "tokenizer.json"))


def test_count_tokens_handles_edge_case_rows(spark, vocabulary, library_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, text(3, 90_000)),
        (4, "ab" * 50_000),
        (5, "twice"),
        (5, "twice"),
    ]
    counts_df = count_tokens(
        with_clashing_columns(documents(spark, rows), "n_tokens"), vocabulary
    )
    assert keeps_clashing_columns(counts_df.collect())
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(library_ids(content))) for doc_id, content in rows],
    )
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


@given(st.lists(st.integers(1, 16), max_size=40))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    packer = Packer(capacity=16, balance_length=8)
    used_tokens, costs = ([0] * math.ceil(sum(lengths) / 16) for _ in range(2))
    remaining = list(lengths)
    for piece, start, length, sequence, offset in packer.assign(lengths):
        assert (
            remaining[piece] == max(remaining) == lengths[piece] - start
            and offset == used_tokens[sequence]
        )
        feasible_costs = [
            cost
            for cost, tokens in zip(costs, used_tokens)
            if tokens + remaining[piece] <= 16
        ]
        if feasible_costs:
            assert (length, costs[sequence]) == (remaining[piece], min(feasible_costs))
        else:
            assert length == 16 - min(used_tokens)
        remaining[piece] -= length
        used_tokens[sequence] += length
        costs[sequence] += length + length**2 / 8
    assert not any(remaining) and max(used_tokens, default=0) <= 16


def test_documents_round_trip_through_packed_sequences(spark, vocabulary, library_ids):
    rng = random.Random(0)
    packer = Packer(capacity=128, pool_bytes=20_000)
    rows = [(n, text(n, rng.choice([1, 5, 20, 70]))) for n in range(300)]
    rows += [(-1, None), (-2, ""), (None, text(0, 9000))]
    docs = with_clashing_columns(documents(spark, rows), "ids", "start", "turn")
    pieces = packer.pack(docs, vocabulary, end_id=2).cache()
    sequences = {
        row["sequence_id"]: row for row in packer.sequences(pieces, pad_id=7).collect()
    }

    reconstructed = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        sequence = sequences[piece["sequence_id"]]
        assert piece["start"] == len(
            reconstructed[piece["doc_id"], piece["doc_tokens"]]
        )
        assert piece["offset"] in np.cumsum([0, *sequence["lengths"]])
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) == 128 and (ids[sum(sequence["lengths"]) :] == 7).all()
        reconstructed[piece["doc_id"], piece["doc_tokens"]] += ids[piece["offset"] :][
            : piece["length"]
        ].tolist()
    assert reconstructed == {
        (doc_id, len(ids)): ids
        for doc_id, content in rows
        if (ids := [*library_ids(content), 2])
    }
    assert sum(map(len, reconstructed.values())) > 0.98 * 128 * len(sequences)
    assert_rows_equal(
        packer.pack(docs.repartition(5), vocabulary, end_id=2), pieces.collect()
    )
    pieces.unpersist()


def test_duplicate_rows_are_all_packed_and_distributed_across_pools(
    spark, vocabulary, library_ids
):
    packer = Packer(capacity=64, pool_bytes=1000)
    pieces = packer.pack(
        documents(spark, [(1, "a copy")] * 1000), vocabulary, end_id=2
    ).collect()
    assert sum(piece["length"] for piece in pieces) == 1000 * (
        len(library_ids("a copy")) + 1
    )
    assert np.bincount([piece["sequence_id"] % 10 for piece in pieces]).max() < 200
    assert packer.pack(documents(spark, []), vocabulary, end_id=2).isEmpty()
