"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target is 1.4 times its size contributes one guaranteed copy of each document, plus a sample for the
remaining 0.4. Each document gets an inclusion probability and a uniform random value. The sample takes the documents
with the lowest odds ratio of random value to inclusion probability, and its size is the sum of the probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrec.execution import release
from tallyrec.functions.numeric import clamp, hash_fraction, null_to_zero, safe_ratio
from tallyrec.llm.corpus import (
    IDENTITY_COLUMNS,
    with_identity,
    materialize_with_cleanup,
)
from tallyrec.llm.words import WORD_PATTERN
from tallyrec.operators.ordering import with_row_number
from tallyrec.operators.relational import lookup

_UNIT_COLUMNS = [*IDENTITY_COLUMNS, "source"]

# Word count at which the default preference is 0.5.
_TYPICAL_WORDS = 500


def build_sampling_units(
    docs: DataFrame, preference: Column | None = None
) -> DataFrame:
    """Build one sampling unit per distinct document and ``source``, with its ``size`` in words and count of ``rows``.

    A higher ``preference`` (0 to 1, such as a quality score) makes a document more likely to be sampled; null counts
    as 0.5. The default prefers longer documents. A null text has zero words, and a null source forms its own group.
    """
    word_count = null_to_zero(F.regexp_count("text", F.lit(WORD_PATTERN))).cast(
        "bigint"
    )
    explicit_preference = (
        F.lit(None)
        if preference is None
        else F.coalesce(clamp(preference, 0.0, 1.0), F.lit(0.5))
    )
    keyed_docs = with_identity(
        docs.select(
            "doc_id",
            "text",
            "source",
            word_count.alias("size"),
            explicit_preference.cast("double").alias("given"),
        )
    )
    units = keyed_docs.groupBy(
        *IDENTITY_COLUMNS, "row.doc_id", "row.source", "row.size"
    )
    effective_preference = F.coalesce(
        F.max("row.given"), F.col("row.size") / (F.col("row.size") + _TYPICAL_WORDS)
    )
    return materialize_with_cleanup(
        units.agg(F.count("*").alias("rows"), effective_preference.alias("preference"))
    )


def cyclic_weights(units: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weights``, in code point order with nulls last."""
    sources = with_row_number(
        units.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    return sources.select(
        "source",
        F.lit(list(map(float, weights)))[F.col("place") % len(weights)].alias("weight"),
    )


def source_targets(
    units: DataFrame, weights: DataFrame, scale: float, max_copies: float
) -> DataFrame:
    """Compute the ``source_size`` and ``target`` of each ``source``, both in words.

    A budget of ``scale`` times the total word count is allocated by ``weight``. Targets are capped at ``max_copies``
    times the source size, and the excess is redistributed iteratively. Sources without a positive weight get 0.
    """
    sizes = units.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    sources = materialize_with_cleanup(
        lookup(
            sizes,
            weights.groupBy("source").agg(F.max("weight").alias("weight")),
            "source",
            "left",
        )
    )
    weight = F.greatest("weight", F.lit(0.0))
    cap = float(max_copies) * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = scale * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.select(
                "source",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _per_word(column_name: str) -> Column:
    return safe_ratio(F.col(column_name), F.col("source_size"), 0.0)


def _with_inclusion_probability(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Add guaranteed copies (``certain``), words left to sample per source (``wanted``) and ``inclusion`` probability.

    Probabilities favour preferred documents, stay between 0 and 1, and yield exactly ``wanted`` words in expectation.
    """
    # Decimal sums are order-independent, which keeps the ranking deterministic across reruns.
    weighted_words = F.sum(
        (F.col("preference") * F.col("size") * F.col("rows")).cast("decimal(28, 6)")
    ).cast("double")
    totals = units.groupBy("source").agg(
        weighted_words.alias("liked_words"), F.count("*").alias("units")
    )
    rate = _per_word("target")
    fraction = rate - F.floor(rate)
    centred_preference = F.col("preference") - _per_word("liked_words")
    return lookup(
        units, materialize_with_cleanup(lookup(targets, totals, "source")), "source"
    ).withColumns(
        {
            "certain": F.floor(rate),
            "wanted": fraction * F.col("source_size"),
            "inclusion": fraction
            + F.least(fraction, 1 - fraction) * centred_preference,
        }
    )


def sample_copy_counts(
    units: DataFrame, targets: DataFrame, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Return ``units`` with their ``inclusion`` probability and the number of ``copies`` of each row in the mixture.

    A fixed-size sample meets its word target only in expectation. If the relative error exceeds ``tolerance``, as it
    can for a small source, the rank cutoff moves until the error is within tolerance, plus or minus half a document.
    Random values are hashes of ``seed`` and the document identity, which also breaks ties, so results are
    deterministic. Duplicate rows are sampled together, and each counts towards the target.
    """
    uniform = hash_fraction(F.lit(seed), *IDENTITY_COLUMNS)
    probability = F.col("inclusion")
    # Map the odds ratio q to q / (1 + q), which preserves the order and lies between 0 and 1.
    rank = (
        uniform
        * (1 - probability)
        / (uniform * (1 - probability) + (1 - uniform) * probability)
    )
    # Inverting the rank at the source's mean odds gives a nearly uniform value, which splits n documents into about √n
    # balanced, ordered buckets. Each bucket, and each source's list of buckets, is small enough for one task.
    mean_probability = _per_word("wanted")
    quantile = F.when(
        mean_probability > 0,
        F.col("rank")
        * mean_probability
        / (
            F.col("rank") * mean_probability
            + (1 - F.col("rank")) * (1 - mean_probability)
        ),
    )
    bucket = F.floor(F.coalesce(quantile, uniform) * F.sqrt("units"))
    ranked = _with_inclusion_probability(units, targets).withColumns(
        {"rank": rank, "words": F.col("size") * F.col("rows")}
    )
    ranked = materialize_with_cleanup(ranked.withColumn("stretch", bucket))

    source_window = Window.partitionBy("source")
    bucket_totals = ranked.groupBy("source", "stretch").agg(
        F.count("*").alias("n"),
        F.sum("words").alias("words"),
        F.sum(probability.cast("decimal(20, 12)")).alias("expected"),
    )
    bucket_offsets = bucket_totals.select(
        "source",
        "stretch",
        (F.sum("n").over(source_window.orderBy("stretch")) - F.col("n")).alias(
            "units_before"
        ),
        (F.sum("words").over(source_window.orderBy("stretch")) - F.col("words")).alias(
            "words_before"
        ),
        F.round(F.sum("expected").over(source_window))
        .cast("bigint")
        .alias("sample_size"),
    )

    bucket_window = Window.partitionBy("source", "stretch").orderBy(
        "rank", *IDENTITY_COLUMNS
    )
    in_sample = F.col("units_before") + F.row_number().over(bucket_window) <= F.col(
        "sample_size"
    )
    word_midpoint = (
        F.col("words_before") + F.sum("words").over(bucket_window) - F.col("words") / 2
    )
    is_selected = word_midpoint < F.col("wanted") * F.when(
        in_sample, 1 + tolerance
    ).otherwise(1 - tolerance)
    copies = (F.col("certain") + is_selected.cast("int")).alias("copies")
    output_columns = (
        "doc_id",
        *_UNIT_COLUMNS,
        "size",
        "rows",
        "source_size",
        "target",
        "inclusion",
    )
    mixture = materialize_with_cleanup(
        lookup(ranked, bucket_offsets, ["source", "stretch"]).select(
            *output_columns, copies
        )
    )
    release(ranked)
    return mixture


def mixture_rows(mixture: DataFrame) -> DataFrame:
    """Return one row per original row, with the word count it contributes as ``taken``. Empty input gives empty output."""
    # Explode in two stages to avoid building a huge array for a heavily duplicated row.
    block_size = 2**16
    blocks = mixture.withColumn(
        "left", F.explode(F.sequence("rows", F.lit(1), F.lit(-block_size)))
    )
    exploded = blocks.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.least("left", F.lit(block_size))))
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return exploded.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def replicate_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its sampled copy count, preserving all columns regardless of their names."""
    keyed_docs = with_identity(docs).withColumn("source", F.col("row.source"))
    sampled_docs = lookup(
        keyed_docs,
        mixture.filter(F.col("copies") > 0).select(*_UNIT_COLUMNS, "copies"),
        _UNIT_COLUMNS,
    )
    return sampled_docs.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
