"""Text quality classifier based on averaged subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed words, word bigrams and character n-grams, with all
feature types weighted equally. A softmax layer maps that mean to probabilities of low and high quality. The
embeddings and the output layer are trained on labelled texts with stochastic gradient descent (SGD).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrec.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    ranges,
    segment_sums,
    slices,
)
from tallyrec.llm.words import Hashes, ngram_hashes, word_hashes

_BUCKET_BITS = 18
_CHARACTER_NGRAMS = range(3, 6)
_NUM_FEATURE_TYPES = 2 + len(_CHARACTER_NGRAMS)

# Standard multiplicative hashing constant: the odd integer closest to 2^32 divided by the golden ratio.
_MULTIPLIER = np.uint32(2654435769)


def _word_features(texts: pa.Array) -> Iterator[Hashes]:
    """Yield hash buckets for word unigrams and bigrams. All bigrams of two identical words share one bucket."""
    words = word_hashes(texts, fold_case=False)
    bigrams = ngram_hashes(words, 2)
    left = ranges(words.offsets[:-1], bigrams.sizes)
    bigrams.values[words.values[left] == words.values[left + 1]] = GOLDEN_RATIO_64
    for values, offsets in (words, bigrams):
        yield Hashes(
            (values >> np.uint64(64 - _BUCKET_BITS)).astype(np.uint32), offsets
        )


def _character_features(texts: pa.Array) -> Iterator[Hashes]:
    """Yield hash buckets for code point n-grams, one n-gram length at a time."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    ends = np.cumsum(lengths)
    hashes = code_points * _MULTIPLIER
    in_bounds = np.ones(len(code_points), bool)
    for n in range(2, _CHARACTER_NGRAMS.stop):
        hashes ^= hashes >> np.uint32(15)
        hashes[: 1 - n] += code_points[n - 1 :]
        hashes *= _MULTIPLIER
        in_bounds[ends[lengths >= n - 1] - n + 1] = False
        if n in _CHARACTER_NGRAMS:
            yield Hashes(
                hashes[in_bounds] >> np.uint32(32 - _BUCKET_BITS),
                lengths_to_offsets(np.maximum(lengths - n + 1, 0)),
            )


def features(texts: pa.Array) -> Iterator[Hashes]:
    """Yield hash buckets for all features of each text, one feature type at a time."""
    yield from _word_features(texts)
    yield from _character_features(texts)


class _FeatureBag:
    """Sparse feature vector of a text: its distinct buckets and their weights in the mean, about three bytes each."""

    def __init__(self, buckets_by_type: Sequence[np.ndarray]) -> None:
        sizes = np.array(list(map(len, buckets_by_type)))
        buckets, bucket_indices = np.unique(
            np.concatenate(buckets_by_type), return_inverse=True
        )
        weights = np.bincount(
            bucket_indices, 1 / (_NUM_FEATURE_TYPES * sizes.repeat(sizes))
        ).astype(np.float32)
        self.squared_length = float(weights @ weights)
        self._shares, weight_indices = np.unique(weights, return_inverse=True)
        deltas = np.diff(buckets, prepend=0)
        self._gaps, self._choices = (
            values.astype(np.min_scalar_type(values.max()))
            for values in (deltas, weight_indices)
        )

    def unpack(self) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum(self._gaps, dtype=np.int64), self._shares.take(self._choices)


def _build_feature_bags(texts: pa.Array) -> Iterator[_FeatureBag]:
    for chunk in slices(texts):
        yield from map(
            _FeatureBag,
            zip(
                *(
                    np.split(buckets, offsets[1:-1])
                    for buckets, offsets in features(texts[chunk])
                )
            ),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Training runs in a single task, so its input is limited to a deterministic random sample of at most
    ``max_examples`` untruncated labelled texts and ``max_bytes`` in total. SGD runs for ``steps`` single-example
    updates, reshuffling every epoch, while ``learning_rate`` decays linearly to 0.
    """

    max_examples: int = 5_000
    max_bytes: int = 2**24
    dimensions: int = 8
    steps: int = 15_000
    learning_rate: float = 0.02
    seed: int = 0

    def sample(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Sample examples (``text`` and ``label``) into one partition, ordered deterministically by their content."""
        sample_key = F.xxhash64(F.lit(self.seed), "doc_id")
        valid_labels = labels.select("doc_id", "label").filter(
            F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
        )
        matched_labels = valid_labels.distinct().join(
            docs.select("doc_id").distinct(), "doc_id", "semi"
        )
        sampled_labels = matched_labels.orderBy(sample_key, "label").limit(
            self.max_examples
        )
        n_bytes = F.octet_length("text")
        texts = (
            docs.select("doc_id", "text")
            .filter(n_bytes.between(1, self.max_bytes))
            .join(F.broadcast(sampled_labels), "doc_id")
        )
        sort_keys = sample_key, F.col("label"), F.xxhash64("text")
        examples = texts.distinct().orderBy(*sort_keys).limit(self.max_examples)
        examples = examples.withColumn(
            "through", F.sum(n_bytes).over(Window.orderBy(*sort_keys))
        )
        return (
            examples.filter(F.col("through") <= self.max_bytes)
            .coalesce(1)
            .sortWithinPartitions("through")
        )

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Run SGD and yield one row of serialized ``embeddings`` and ``output`` weights, or nothing for empty input."""
        examples = [
            pair
            for batch in batches
            for pair in zip(
                _build_feature_bags(batch["text"]), batch["label"].to_pylist()
            )
        ]
        if not examples:
            return
        rng = np.random.default_rng(self.seed)
        embeddings = np.zeros((2**_BUCKET_BITS, self.dimensions), np.float32)
        output = rng.normal(0, self.dimensions**-0.5, (self.dimensions, 2)).astype(
            np.float32
        )
        # Averaging many embeddings dampens their updates, so scale up their learning rate to compensate.
        lr_scale = 1 / float(np.median([bag.squared_length for bag, _ in examples]))
        for step in range(self.steps):
            if step % len(examples) == 0:
                rng.shuffle(examples)
            bag, label = examples[step % len(examples)]
            (buckets, weights), lr = bag.unpack(), self.learning_rate * (
                1 - step / self.steps
            )
            vectors = embeddings.take(buckets, axis=0)
            hidden = weights @ vectors
            logits = hidden @ output
            error = np.exp(logits - np.logaddexp(*logits))
            error[int(label)] -= 1
            embeddings[buckets] = vectors - np.outer(
                weights, lr * lr_scale * (output @ error)
            )
            output -= lr * np.outer(hidden, error)
        yield pa.record_batch(
            {"embeddings": [embeddings.tobytes()], "output": [output.tobytes()]}
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Trained model with one embedding per feature bucket and one output layer column per label."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> QualityClassifier:
        """Train on the texts in ``docs`` that have a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

        Other labels, null ids and empty texts are ignored, and examples are deduplicated. A text with both labels
        is used once for each. If there are no examples, the model scores every text 0.5.
        """
        examples = config.sample(docs, labels).select("text", "label")
        for row in examples.mapInArrow(
            config.descend, "embeddings binary, output binary"
        ).collect():
            embeddings, output = (np.frombuffer(weights, np.float32) for weights in row)
            return cls(embeddings.reshape(-1, config.dimensions), output.reshape(-1, 2))
        return cls(np.zeros((2**_BUCKET_BITS, 1)), np.zeros((1, 2)))

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``predicted``, which is 1 when ``score >= threshold``.

        The score depends only on the full ``text``, so identical texts get the same score. Null or empty texts
        score 0.5. All rows are kept, including duplicates, and existing columns with either name are overwritten.
        """
        # Averaging and the output layer are both linear, so precompute each bucket's contribution to the log odds.
        log_odds = (self.embeddings @ (self.output[:, 1] - self.output[:, 0])).astype(
            np.float64
        )
        broadcast_log_odds = docs.sparkSession.sparkContext.broadcast(log_odds)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            means = np.zeros(len(texts))
            for chunk in slices(texts):
                for buckets in features(texts[chunk]):
                    means[chunk] += segment_sums(
                        broadcast_log_odds.value.take(buckets.values), buckets.offsets
                    ) / np.maximum(buckets.sizes, 1)
            return pa.array((1 + np.tanh(means / _NUM_FEATURE_TYPES / 2)) / 2)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it in a filter on its result.
        scored = docs.withColumn("score", quality_score.asNondeterministic()("text"))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
