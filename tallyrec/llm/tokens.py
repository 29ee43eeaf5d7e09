"""Exact token counts and ids for a byte-level BPE vocabulary, minimizing the number of BPE merges.

Each vocabulary entry is tokenized up front, and entries that encode to a single token are cached. Pre-tokens found
in this cache are resolved by lookup; only the rest go through BPE merging. Text is processed in batches of several
megabytes, split into chunks at known pre-token boundaries and deduplicated, so each distinct chunk is encoded once.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyrec.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    ranges,
    segment_sums,
    slices,
    text_bytes,
)

# Split pattern for vocabularies with an end-of-word suffix. The byte-level pre-tokenizer has its own built-in pattern.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

# Approximate bytes of text per chunk lookup table. Larger values reduce BPE merging but use more memory.
_TABLE_BYTES = 12 * 2**20

# Latin and Cyrillic letters whose normalization does not depend on adjacent characters.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿА-я"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def tokenizer_path(name: str) -> str:
    """Return the path to the named tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _check_supported(config: dict) -> None:
    """Raise ``ValueError`` if chunk boundaries might not be pre-token boundaries for this tokenizer."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    *split_steps, last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    unsupported_flags = "lstrip", "rstrip", "single_word", "normalized"
    if not (
        config["model"]["type"] == "BPE"
        and not config["model"]["dropout"]
        and all(
            step in _NORMALIZERS for step in normalizer.get("normalizers", [normalizer])
        )
        and (last_step.get("type"), last_step.get("add_prefix_space"))
        == ("ByteLevel", False)
        and split_steps == ([] if last_step["use_regex"] else [word_split])
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only byte-level BPE tokenizers that split at words in the usual way are supported."
        )


class _TokenIdTable(NamedTuple):
    """Token ids for a batch of strings, stored as a flat array with per-string offsets."""

    ids: np.ndarray
    offsets: np.ndarray

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> _TokenIdTable:
        """Gather the entries at ``indices`` and concatenate their token ids within each segment of ``offsets``."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return _TokenIdTable(
            self.ids[ranges(starts, lengths)], lengths_to_offsets(lengths)[offsets]
        )


class Vocabulary:
    """Batch encoder matching the ``tokenizers`` file at ``path``, without inserted tokens, truncation or padding.

    Special token strings in the input are encoded as special tokens, matching the library's default.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        config = json.loads(self._tokenizer.to_str())
        _check_supported(config)
        self.size = max(self._tokenizer.get_vocab().values()) + 1

        model = self._tokenizer.model
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        entries = (
            token.removesuffix(word_suffix) for token in config["model"]["vocab"]
        )
        self.whole_tokens = {
            text: tokens[0].id
            for text in entries
            if len(tokens := model.tokenize(text)) == 1
        }

        # Byte-level pre-tokens never contain a space, so a leading space safely marks a special token.
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        self.whole_tokens |= {
            f" {text}": token_id for text, token_id in special.items()
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special, key=len, reverse=True))) or '(?!)'})"
        )

        letters = re.findall(f"[{_PLAIN_LETTERS}]", "".join(map(chr, range(0x500))))
        self._plain = {ord(letter): self._pre_tokens(letter)[0] for letter in letters}
        self._plain |= {
            ord(" "): self._pre_tokens(" a")[0].removesuffix("a"),
            ord("\n"): "\n",
        }

        self._cut_between, self._cut_before = np.zeros((2, 256, 256), bool)
        self._cut_between[np.ix_(range(0x21, 0x7F), list(b" \t\r\n"))] = True
        self._cut_between[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        if not any(" " in text for text in special):
            self._cut_before[
                0x20, np.setdiff1d(range(0x21, 0x100), _WHITESPACE_LEAD_BYTES)
            ] = True
        for token_bytes in (list(text.encode()) for text in special):
            self._cut_between[token_bytes[:-1], token_bytes[1:]] = False

    def _pre_tokens(self, chunk: str) -> list[str]:
        """Pre-tokenize arbitrary text using the library's normalizer and pre-tokenizer."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pre_tokens = []
        for i, part in enumerate(self._special.split(chunk)):
            if i % 2:
                pre_tokens.append(f" {part}")
            else:
                normalized = normalizer.normalize_str(part) if normalizer else part
                pre_tokens.extend(
                    text for text, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
        return pre_tokens

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at pre-token boundaries, returning the chunks and each text's offset into them."""
        data, offsets = text_bytes(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cut_between.take(byte_pairs)
        is_boundary[:-2] |= self._cut_before.take(byte_pairs)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> _TokenIdTable:
        """Encode pre-tokens using the single-token cache, falling back to BPE merging."""
        cache = self.whole_tokens
        tokenize = self._tokenizer.model.tokenize
        ids, offsets = [], [0]
        for text in pre_tokens:
            ids += (
                [cache[text]]
                if text in cache
                else [token.id for token in tokenize(text)]
            )
            offsets.append(len(ids))
        return _TokenIdTable(np.array(ids, np.uint32), np.array(offsets))

    def _encode_chunks(self, chunks: pa.Array) -> _TokenIdTable:
        """Encode distinct chunks. Most are a single plain word and can be pre-tokenized by character translation."""
        is_plain = pc.match_substring_regex(
            chunks, f"^ ?[{_PLAIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        plain_pre_tokens = (
            "\n".join(chunks.filter(is_plain).to_pylist())
            .translate(self._plain)
            .split()
        )
        other_pre_tokens = [
            self._pre_tokens(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        pre_tokens = pa.array(
            chain(plain_pre_tokens, *other_pre_tokens), pa.large_string()
        ).dictionary_encode()
        counts = np.ones(len(chunks), np.int64)
        counts[~is_plain] = [
            len(chunk_pre_tokens) for chunk_pre_tokens in other_pre_tokens
        ]
        indices = np.empty(len(pre_tokens), np.int64)
        indices[np.argsort(~is_plain.repeat(counts), kind="stable")] = (
            pre_tokens.indices.to_numpy()
        )
        return self._encode_pre_tokens(pre_tokens.dictionary.to_pylist()).joined(
            indices, lengths_to_offsets(counts)
        )

    def _look_up(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, _TokenIdTable, np.ndarray, np.ndarray]]:
        """Yield each batch's slice, table of distinct chunks, chunk indices into that table and per-text offsets."""
        for group in slices(texts, _TABLE_BYTES):
            for batch_slice, *result in self._look_up_together(texts[group]):
                yield slice(
                    group.start + batch_slice.start, group.start + batch_slice.stop
                ), *result
            # Python workers are reused across tasks, so release freed memory that Arrow's pool would otherwise retain.
            pa.default_memory_pool().release_unused()

    def _look_up_together(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, _TokenIdTable, np.ndarray, np.ndarray]]:
        batch_slices = list(slices(texts))
        splits = [self._cut(texts[batch_slice]) for batch_slice in batch_slices]
        chunks = (
            pa.chunked_array([chunks for chunks, _ in splits], pa.binary())
            .dictionary_encode()
            .combine_chunks()
        )
        table = self._encode_chunks(chunks.dictionary.cast(pa.string()))
        indices = chunks.indices.to_numpy()
        for batch_slice, (_, offsets) in zip(batch_slices, splits):
            yield batch_slice, table, indices[: offsets[-1]], offsets
            indices = indices[offsets[-1] :]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Nulls are treated as empty strings."""
        counts = np.zeros(len(texts), np.int64)
        for batch_slice, table, indices, offsets in self._look_up(texts):
            counts[batch_slice] = segment_sums(
                table.offsets[indices + 1] - table.offsets[indices], offsets
            )
        return counts

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each batch's slice, token ids and per-text offsets. Nulls are treated as empty strings."""
        for batch_slice, table, indices, offsets in self._look_up(texts):
            yield batch_slice, *table.joined(indices, offsets)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens``, the untruncated token count of ``text`` (0 if null), without a shuffle.

    All rows are preserved, including duplicates. An existing ``n_tokens`` column is overwritten.
    """

    @F.arrow_udf("bigint")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(vocabulary.count(texts))

    return docs.withColumn("n_tokens", token_count("text"))
