"""A scan for credentials: generous patterns propose candidates, and a random forest removes the false ones.

The forest judges a candidate by its length, by how its characters follow each other, by how much of it a
dictionary covers, and by the words in its path and around it. It learns from findings that someone has labelled.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.execution import scratch_folder
from tallyrec.llm.arrays import slices
from tallyrec.llm.corpus import materialize_with_cleanup, unpack_row

# What may be a credential; the named group is the candidate. Each pattern is valid in both RE2 and Python.
_CANDIDATE = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s{0,4}(?P<private_key>[A-Za-z0-9+/=\s]{16,})",
        r"(?i:password|passwd|pwd|secret|token|key|credential)s?[\"']? {0,4}[:=] {0,4}[\"']?(?P<assigned>[^\s\"',;]{6,})",
        r"://[^\s:/@]{1,64}:(?P<url_password>[^\s/@]{3,})@",
        r"(?P<long_run>[A-Za-z0-9_+/-]{20,}={0,2})",
    ]
)
_CANDIDATES_SCHEMA = "doc_id bigint, path string, start int, rule string, value string, before string, after string"

_COUNTED_BYTES = 2**22
_CONTEXT_CHARACTERS = 60
_CONTEXT_WORDS = 3
_MIN_CUE_FINDINGS = 5
_DICTIONARY_WORD_LENGTHS = range(3, 13)
_CHARACTER_CLASSES = str.islower, str.isupper, str.isdigit


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Everything in ``text`` that may be a credential, with the text ``before`` and ``after`` its ``value``.

    ``start`` counts the code points before it, ``rule`` names the pattern, and ``path`` says where the document is
    from. Texts of any length are read whole, and null ones hold nothing. Each of repeated rows gives its own
    candidates, a null id or path stays null, and other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(_CANDIDATE, re.ASCII)
        for batch in batches:
            suspects = batch.filter(pc.match_substring_regex(batch["text"], _CANDIDATE))
            found = []
            for row, text in enumerate(suspects["text"].to_pylist()):
                for match in pattern.finditer(text):
                    start, end = match.span(match.lastgroup)
                    context = (
                        text[max(start - _CONTEXT_CHARACTERS, 0) : start],
                        text[end : end + _CONTEXT_CHARACTERS],
                    )
                    found.append(
                        (row, start, match.lastgroup, text[start:end], *context)
                    )
            if found:
                rows, starts, *strings = map(list, zip(*found))
                origin = suspects.select(["doc_id", "path"]).take(rows).columns
                columns = [
                    *origin,
                    pa.array(starts, pa.int32()),
                    *map(pa.array, strings),
                ]
                yield pa.record_batch(
                    columns,
                    ["doc_id", "path", "start", "rule", "value", "before", "after"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), path, "text").toDF(
        "doc_id", "path", "text"
    )
    return texts.mapInArrow(scan, _CANDIDATES_SCHEMA)


def common_words(docs: DataFrame, size: int = 20_000) -> frozenset[str]:
    """A dictionary: the ``size`` commonest words of 3 to 12 plain letters in all texts, in lower case."""
    plain = f"^[a-z]{{{_DICTIONARY_WORD_LENGTHS[0]},{_DICTIONARY_WORD_LENGTHS[-1]}}}$"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][part]
            for batch in batches
            for part in slices(batch["text"], _COUNTED_BYTES)
        ):
            words = pc.ascii_split_whitespace(pc.ascii_lower(texts)).flatten()
            counts = pa.record_batch(words.value_counts().flatten(), ["word", "n"])
            yield counts.filter(pc.match_substring_regex(counts["word"], plain))

    counts = (
        docs.select("text")
        .mapInArrow(count, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return frozenset(
        counts.orderBy(F.desc("n"), "word").limit(size).toArrow()["word"].to_pylist()
    )


def dictionary_coverage(value: str, dictionary: Collection[str]) -> float:
    """The largest share of ``value`` that dictionary words cover without overlap."""
    value = value.lower()
    covered = [0] * (len(value) + 1)
    for end in range(1, len(value) + 1):
        fits = (
            covered[end - n] + n
            for n in _DICTIONARY_WORD_LENGTHS
            if n <= end and value[end - n : end] in dictionary
        )
        covered[end] = max(covered[end - 1], max(fits, default=0))
    return covered[-1] / max(len(value), 1)


def _character_class(character: str) -> int:
    """The number of the first of ``_CLASSES`` that holds, or one beyond them for any other character."""
    return next(
        (number for number, holds in enumerate(_CHARACTER_CLASSES) if holds(character)),
        len(_CHARACTER_CLASSES),
    )


def _shape_features(value: str) -> list[float]:
    """The length, the entropy, and the shares of steps between classes, to the same character and to the next."""
    classes = Counter(pairwise(map(_character_class, value)))
    jumps = Counter(ord(after) - ord(before) for before, after in pairwise(value))
    steps = [
        *(
            classes[kind]
            for kind in product(range(len(_CHARACTER_CLASSES) + 1), repeat=2)
        ),
        jumps[0],
        jumps[1],
    ]
    entropy = -sum(
        n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()
    )
    return [len(value), entropy, *(n / max(len(value) - 1, 1) for n in steps)]


def _extract_context_cues(
    path: str | None, before: str | None, after: str | None
) -> list[set[str]]:
    """The words of the path, the very last word before a candidate, and the few before and after it."""
    path, before, after = (
        re.findall("[a-z]+", (text or "").lower()) for text in (path, before, after)
    )
    places = {
        "path": path,
        "last": before[-1:],
        "before": before[-_CONTEXT_WORDS:],
        "after": after[:_CONTEXT_WORDS],
    }
    return [{f"{place}:{word}" for word in words} for place, words in places.items()]


@dataclass(frozen=True)
class Features:
    """What the forest sees. ``cue_odds`` says, as log odds, how far each known word speaks for a secret."""

    dictionary: frozenset[str]
    cue_odds: dict[str, float]

    def of(
        self, value: str | None, path: str | None, before: str | None, after: str | None
    ) -> list[float]:
        """The features of one candidate; each place's words count by the most and the least suspicious of them."""
        odds = (
            [0.0, *(self.cue_odds.get(cue, 0.0) for cue in cues)]
            for cues in _extract_context_cues(path, before, after)
        )
        extremes = [extreme(place) for place in odds for extreme in (min, max)]
        return [
            *_shape_features(value or ""),
            dictionary_coverage(value or "", self.dictionary),
            *extremes,
        ]

    def vector(self) -> Column:
        """The features of each row of candidates."""

        @F.arrow_udf("array<double>")
        def secret_features(
            values: pa.Array, paths: pa.Array, befores: pa.Array, afters: pa.Array
        ) -> pa.Array:
            columns = (
                column.to_pylist() for column in (values, paths, befores, afters)
            )
            return pa.array(
                [self.of(*row) for row in zip(*columns)], pa.list_(pa.float64())
            )

        return array_to_vector(secret_features("value", "path", "before", "after"))


@dataclass(frozen=True)
class SecretFilter:
    """Tells secrets from harmless candidates. Without a ``forest``, it takes every candidate for a secret."""

    features: Features
    forest: RandomForestClassificationModel | None

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Collection[str],
        max_findings: int = 20_000,
        trees: int = 40,
        seed: int = 0,
    ) -> SecretFilter:
        """Learn from candidates with a boolean ``is_secret``, by a fixed random sample of at most ``max_findings``.

        Findings without a label are left out and repeated ones count once. If that leaves no example of either
        kind, there is no forest, so that nothing is dismissed on no evidence.
        """
        columns = "path", "before", "after", "value", "is_secret"
        labelled = (
            findings.select(*columns).filter(F.col("is_secret").isNotNull()).distinct()
        )
        sample = materialize_with_cleanup(
            labelled.orderBy(F.xxhash64(F.lit(seed), *columns)).limit(max_findings)
        )
        totals = Counter()
        counts = {True: Counter(), False: Counter()}
        for *context, is_secret in sample.drop("value").collect():
            totals[is_secret] += 1
            counts[is_secret].update(set().union(*_extract_context_cues(*context)))
        if len(totals) < 2:
            return cls(Features(frozenset(dictionary), {}), None)

        # Each word starts from a few imagined findings at the overall rate, which keeps rare words near even odds.
        prior = _MIN_CUE_FINDINGS / totals.total()
        odds = {
            cue: math.log(
                (counts[True][cue] / totals[True] + prior)
                / (counts[False][cue] / totals[False] + prior)
            )
            for cue, n in (counts[True] + counts[False]).items()
            if n >= _MIN_CUE_FINDINGS
        }
        features = Features(frozenset(dictionary), odds)
        label = F.col("is_secret").cast("double").alias("label")
        examples = materialize_with_cleanup(
            sample.select(features.vector().alias("features"), label)
        )
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=10, featureSubsetStrategy="0.4", seed=seed
        )
        # A fresh model's training summary holds the session, which cannot go to a task once it has observed a
        # metric. A saved model has no summary.
        folder = scratch_folder(examples.sparkSession)
        forest.fit(examples).save(folder)
        return cls(features, RandomForestClassificationModel.load(folder))

    def judge(self, candidates: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Adds or replaces each candidate's ``probability``, and ``is_secret``, true from ``threshold`` up."""
        if self.forest is None:
            judged = candidates.withColumn("probability", F.lit(1.0))
        else:
            described = candidates.select(
                F.struct("*").alias("row"), self.features.vector().alias("features")
            )
            votes = self.forest.transform(described)
            judged = unpack_row(
                votes, {"probability": vector_to_array(F.col("probability"))[1]}
            )
        return judged.withColumn("is_secret", F.col("probability") >= threshold)
