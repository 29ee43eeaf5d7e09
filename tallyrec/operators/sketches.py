"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import COUNTRY, ITEM, PAY, USER
from tallyrec.execution import materialize
from tallyrec.operators.events import rated_on
from tallyrec.operators.ratings import by_kind

# KLL sketches of this size have a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2000

# HyperLogLog sketches with 2 ** 15 registers have a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15

# Sketches are merged in two stages, first in groups of this size, so no single task merges them all on a large input.
MERGE_FAN_IN = 256


def _merge_group_id() -> Column:
    return F.floor(F.spark_partition_id() / MERGE_FAN_IN).alias("merge_group")


def approx_percentiles(
    salaries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate yearly pay percentiles per country and overall (``is_total``). Each is a value observed in its group.

    The KLL sketch preserves 64-bit integers, which ``percentile_approx`` would convert to doubles.
    """
    sketch = F.kll_sketch_agg_bigint(PAY, QUANTILE_SKETCH_SIZE).alias("sketch")
    merge_aggs = F.sum("n").alias("n"), F.kll_merge_agg_bigint(
        "sketch", QUANTILE_SKETCH_SIZE
    ).alias("sketch")
    partial_sketches = salaries.groupBy(COUNTRY, _merge_group_id()).agg(
        F.count("*").alias("n"), sketch
    )
    country_sketches = materialize(partial_sketches.groupBy(COUNTRY).agg(*merge_aggs))
    overall = country_sketches.agg(F.lit(True), F.lit(None), *merge_aggs)
    all_sketches = country_sketches.select(F.lit(False).alias("is_total"), "*").union(
        overall.filter(F.col("n") > 0)
    )
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(p / 100)).alias(f"p{p}")
        for p in percentiles
    )
    return all_sketches.select("is_total", COUNTRY, "n", *quantiles)


def approx_active_counts(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute exact ``n_events`` and approximate ``n_users`` and ``n_items`` over a trailing window per active day."""
    # The ids are hashed first because the sketch would skip an empty string.
    daily_sketches = events.groupBy(rated_on(), _merge_group_id()).agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg(F.xxhash64(USER), DISTINCT_SKETCH_BITS).alias("users"),
        F.hll_sketch_agg(F.xxhash64(ITEM), DISTINCT_SKETCH_BITS).alias("items"),
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("rated_on", "age").alias("rated_on"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("n").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("n_users"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def find_hot_keys(ratings: DataFrame, inverse_share: int = 1000) -> DataFrame:
    """Find users and items with more than ``1 / inverse_share`` of all rows, in one pass without shuffling by id.

    ``est_rows`` never underestimates, and overestimates by less than ``total_rows / (4 * inverse_share)``. There
    are no false negatives, but keys just below the threshold may be included.
    """
    max_items_tracked = F.lit(12 * inverse_share)
    sketch = F.call_function("approx_top_k_accumulate", F.col("id"), max_items_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    frequent_keys = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_share)
    )
    return (
        by_kind(ratings)
        .groupBy("kind", _merge_group_id())
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
        .groupBy("kind")
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("total_rows"))
        .select("kind", F.inline(frequent_keys).alias("id", "est_rows"), "total_rows")
        .filter(F.col("est_rows") * inverse_share > F.col("total_rows"))
    )
