"""Synthetic text generators and pure Python reference implementations for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.llm.corpus import SCHEMAS
from tests.samples import make_df

_SYLLABLES = "ka lo mi ren tu sha vel or in da po est ulm é ña gri".split()

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = "doc version row key at word bits place size node covered lines left copies pool a.b `c".split()


def generate_words(seed: int | str, num_words: int) -> list[str]:
    """Generate a deterministic word sequence that is unlikely to overlap with that of another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def text(seed: int | str, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def replace_words(
    words: Sequence[str], positions: Iterable[int], tag: int | str = ""
) -> list[str]:
    """Return a copy of ``words`` with new words substituted at ``positions``."""
    positions = set(positions)
    return [f"new{tag}x{i}" if i in positions else word for i, word in enumerate(words)]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source, n_chars) rows."""
    return make_df(spark, rows, SCHEMAS["documents"])


def with_clashing_columns(docs_df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that may collide with internal ones, each containing its own name as a literal."""
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def keeps_clashing_columns(rows: Sequence) -> bool:
    return bool(rows) and all(
        row[name] == name for row in rows for name in CLASHING_NAMES
    )


def tokenize(content: str | None) -> list[bytes]:
    return (content or "").encode().lower().split()


def shingles(content: str | None) -> set[tuple]:
    tokens = tokenize(content)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_similar_groups(rows: Sequence[tuple]) -> list[tuple]:
    """Return (doc_id, shingle count, smallest id in component, kept) using all-pairs Jaccard similarity.

    The ids in ``rows`` must be distinct.
    """
    shingle_sets = {row[0]: shingles(row[1]) for row in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, left in shingle_sets.items():
        for right_id, right in shingle_sets.items():
            if (
                left
                and right_id not in groups[left_id]
                and 100 * len(left & right) >= 75 * len(left | right)
            ):
                groups.update(
                    dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
                )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]
