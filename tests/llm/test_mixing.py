"""Tests for source mixing: targets are checked against exact fractions, and sampling against a reference ranking."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyrec.functions.numeric import hash_fraction
from tallyrec.llm import mixing
from tallyrec.llm.queries import standard_mixture
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, keeps_clashing_columns, with_clashing_columns
from tests.samples import make_df

SOURCES = {"B": 900, "a": 12, "b": 60, "c": 200, "～": 90, "😀": 150, None: 30}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    return [
        (n, "w\n" * rng.choice([0, 5, 40, 300, 900]), "en", source)
        for n, source in enumerate(sources)
    ]


def expected_source_targets(sizes):
    weights, targets = dict(zip(SOURCES, [5, 2, 1] * 3)), {}
    while True:
        budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped
        }


def test_mixture_approximates_source_targets_and_is_deterministic(spark, rows):
    sizes = Counter()
    for _, content, _, source in rows:
        sizes[source] += len(content.split())
    targets = expected_source_targets(sizes)
    mixed_df = mixing.mixture_rows(standard_mixture(documents(spark, rows)))
    expected = [
        (n, len(content.split()), sizes[source], float(targets[source]))
        for n, content, _, source in rows
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "size", "source_size", "target"), expected
    )
    source_stats_df = mixed_df.groupBy("source").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    for source, sampled_size, min_copies, max_copies in source_stats_df.collect():
        assert abs(sampled_size - targets[source]) <= 450 + 0.001 * targets[
            source
        ] and max_copies <= min(min_copies + 1, 2)
    assert_rows_equal(
        mixing.mixture_rows(
            standard_mixture(documents(spark, rows[::-1]).repartition(5))
        ),
        mixed_df.collect(),
    )


def test_sample_has_fixed_size_and_selects_lowest_odds_ratios(spark, rows):
    units_df = mixing.build_sampling_units(
        documents(spark, rows), preference=F.col("doc_id") % 3 / 2
    )
    targets_df = units_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), (1.3 * F.sum("size")).alias("target")
    )
    mixture_df = mixing.sample_copy_counts(
        units_df, targets_df, tolerance=float("inf"), seed=5
    )
    pdf = mixture_df.withColumn(
        "draw", hash_fraction(F.lit(5), "doc", "version")
    ).toPandas()
    pdf["ratio"] = pdf.draw / (1 - pdf.draw) / (pdf.inclusion / (1 - pdf.inclusion))
    for _, group in pdf.groupby("source", dropna=False):
        sample_size = round(group.inclusion.sum())
        assert group.sort_values("ratio").copies.tolist() == [2] * sample_size + [1] * (
            len(group) - sample_size
        )
        assert (group.inclusion * group["size"]).sum() == pytest.approx(
            0.3 * group["size"].sum()
        )
    by_preference = pdf.groupby(pdf.doc_id % 3)[["copies", "inclusion"]].mean()
    assert by_preference.inclusion.tolist() == pytest.approx(
        [0.15, 0.3, 0.45], abs=0.02
    )
    assert (by_preference.copies - 1).tolist() == pytest.approx(
        by_preference.inclusion.tolist(), abs=0.06
    )


def test_targets_handle_missing_weights_and_infeasible_budget(spark):
    units_df = mixing.build_sampling_units(
        documents(
            spark, [(n, "one two", "en", source) for n, source in enumerate("abcd")]
        )
    )
    weights_df = make_df(
        spark,
        [("a", 1.0), ("b", 100.0), ("c", -1.0), ("z", 5.0)],
        "source string, weight double",
    )
    expected = [("a", 2, 4.0), ("b", 2, 4.0), ("c", 2, 0.0), ("d", 2, 0.0)]
    assert_rows_equal(
        mixing.source_targets(units_df, weights_df, scale=3, max_copies=2), expected
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "empty"),
        (2, "", None, "empty"),
        (None, "no id"),
        (3, "w " * 200_000, "en", "x"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows + [(4, "a b c", "en", "a")] * 3), "target", "rows"
    )
    mixture_df = standard_mixture(docs_df)
    actual_df = mixing.mixture_rows(mixture_df).select(
        "doc_id", "size", "source_size", "target", "taken"
    )
    expected = [
        (1, 0, 0, 0, 0),
        (2, 0, 0, 0, 0),
        (None, 2, 2, 4, 4),
        (3, 200_000, 200_000, 299_994.5, 200_000),
    ]
    assert_rows_equal(
        actual_df,
        [
            (*row[:3], float(row[3]), row[4])
            for row in expected + [(4, 3, 9, 18, 6)] * 3
        ],
    )
    replicated_rows = mixing.replicate_documents(docs_df, mixture_df).collect()
    assert Counter(row["doc_id"] for row in replicated_rows) == {
        None: 2,
        3: 1,
        4: 6,
    } and keeps_clashing_columns(replicated_rows)
    assert mixing.mixture_rows(standard_mixture(documents(spark, []))).isEmpty()
