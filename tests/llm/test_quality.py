"""Tests for the quality classifier on held-out documents and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyrec.llm.quality import QualityClassifier, TrainingConfig, features
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    documents,
    keeps_clashing_columns,
    generate_words,
    text,
    with_clashing_columns,
)
from tests.samples import make_df

FAST_TRAINING = TrainingConfig(steps=1500)


def junk(seed, num_words=40):
    """Generate deliberately corrupted text, using one of three corruption types chosen by ``seed``."""
    words = generate_words(seed, num_words)
    return [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * num_words),
    ][seed % 3]


def make_examples(seeds):
    return [(seed, text(seed, 40) if seed % 2 else junk(seed)) for seed in seeds]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def model(spark):
    return QualityClassifier.fit(
        documents(spark, make_examples(range(150))),
        labels(spark, enumerate([0, 1] * 75)),
        FAST_TRAINING,
    )


def test_classifies_held_out_documents(spark, model):
    seeds = range(1000, 1090)
    scored_df = model.score(documents(spark, make_examples(seeds)))
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"), [(seed, seed % 2) for seed in seeds]
    )


def test_score_is_softmax_of_mean_embedding_and_independent_of_batch(spark, model):
    texts = ["a", "ab c", "é😀 É", f"{text(1, 9)} {junk(1, 9)}", None, text(2, 5)]
    expected = []
    for content in texts:
        group_embeddings = [
            model.embeddings[group.values]
            for group in features(pa.array([content], pa.string()))
        ]
        exp_logits = np.exp(
            np.mean(
                [
                    vectors.sum(axis=0) / max(len(vectors), 1)
                    for vectors in group_embeddings
                ],
                axis=0,
            )
            @ model.output
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    scored_df = model.score(documents(spark, enumerate(texts)).coalesce(1)).orderBy(
        "doc_id"
    )
    assert [row["score"] for row in scored_df.collect()] == pytest.approx(
        expected, abs=1e-5
    )


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, text(1, 50)),
        (3, f"{text(2, 5_000)} {junk(3, 100_000)}"),
    ] * 2
    scored_df = model.score(
        with_clashing_columns(documents(spark, rows), "score", "predicted")
    )
    assert keeps_clashing_columns(scored_df.collect())
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"), [(1, 0), (2, 0), (None, 1), (3, 0)] * 2
    )
    assert_rows_equal(scored_df.filter("doc_id < 3").select("score"), [(0.5,)] * 4)


def test_sample_is_bounded_and_independent_of_partitioning_and_duplicates(spark):
    docs_df = documents(
        spark, [*make_examples(range(200)), (200, None), (201, ""), (None, "no id")]
    )
    labels_df = labels(
        spark, [*enumerate([0, 1] * 101), (None, 1), (1, None), (2, 7), (999, 1)]
    )
    assert TrainingConfig().sample(docs_df, labels_df).count() == 200
    assert (
        TrainingConfig(max_examples=30)
        .sample(docs_df.filter("doc_id < 200"), labels_df)
        .count()
        == 30
    )
    sample = TrainingConfig(max_bytes=5000).sample(docs_df, labels_df).collect()
    assert 4000 < sum(len(row["text"].encode()) for row in sample) <= 5000
    shuffled_df = with_clashing_columns(
        docs_df.union(docs_df).repartition(5), "label", "through"
    )
    assert (
        TrainingConfig(max_bytes=5000)
        .sample(shuffled_df, labels_df.union(labels_df))
        .collect()
        == sample
    )


def test_rejects_all_documents_when_training_set_is_empty(spark):
    model = QualityClassifier.fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, make_examples(range(2)))).agg(
        F.max("score"), F.max("predicted")
    ).first() == (0.5, 0)
    assert model.score(documents(spark, [])).isEmpty()
