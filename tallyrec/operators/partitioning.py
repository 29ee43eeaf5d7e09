"""Range partitioning, and profiling of partition sizes and key skew."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.execution import materialize, materialize_all, release
from tallyrec.functions.numeric import null_to_zero, integer_divide
from tallyrec.operators.ordering import with_running_total, sort_by_key
from tallyrec.operators.relational import count_by, lookup, union_rows

STANDARD_LAYOUT = "standard"
RANGE_LAYOUT = "partition"


def assign_balanced_ranges(counts: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Assign each key in ``counts`` the ``range_id`` of the equal-frequency bucket containing its middle row.

    Boundaries come from exact counts rather than sampling, so they are deterministic.
    """
    doubled_midpoint = F.col("through") * 2 - F.col("n")
    range_id = integer_divide(doubled_midpoint * num_ranges, F.col("total") * 2).cast(
        "int"
    )
    return materialize(
        with_running_total(counts, "n", key).select(key, range_id.alias("range_id"))
    )


def range_partition(df: DataFrame, key: str, num_ranges: int = 2) -> DataFrame:
    """Sort ``df`` by ``key`` and add a ``range_id``, keeping all rows of a key in the same range.

    Ranges are logical labels: a large range, or a hot key within it, can span many physical partitions.
    """
    key_ranges = assign_balanced_ranges(materialize(count_by(df, key)), key, num_ranges)
    return sort_by_key(lookup(df, key_ranges, key), "range_id", key)


def skew_profile(df: DataFrame, key: str) -> DataFrame:
    """Return each key's count ``n``, ``share``, cumulative ``rows_through`` and ``side`` of the most even split."""
    key_counts = materialize(
        with_running_total(materialize(count_by(df, key)), "n", key)
    )
    running_total = F.col("through")
    imbalance = F.abs(running_total * 2 - F.col("total"))
    split_point = key_counts.agg(
        F.min_by(running_total, F.struct(imbalance, running_total))
    ).scalar()
    share = F.col("n") / F.col("total")
    side = (running_total > split_point).cast("int")
    return key_counts.select(
        key,
        "n",
        share.alias("share"),
        running_total.alias("rows_through"),
        side.alias("side"),
    )


def _fill_empty_partitions(counts: DataFrame, num_partitions: int) -> DataFrame:
    sizes = counts.groupBy("partition_id").agg(F.sum("n").alias("n_rows"))
    partition_ids = counts.sparkSession.range(num_partitions).select(
        F.col("id").cast("int").alias("partition_id")
    )
    return partition_ids.join(sizes, "partition_id", "left").withColumn(
        "n_rows", null_to_zero("n_rows")
    )


def partition_profile(df: DataFrame) -> DataFrame:
    """Count the rows in each partition of ``df``, including empty partitions."""
    counts = count_by(
        df.withColumn("partition_id", F.spark_partition_id()), "partition_id"
    )
    return _fill_empty_partitions(counts, df.rdd.getNumPartitions())


def _summarize_layout(
    layout: str, counts: DataFrame, sizes: DataFrame, elapsed_seconds: float
) -> DataFrame:
    ordered_sizes = F.sort_array(F.collect_list(F.struct("partition_id", "n_rows")))[
        "n_rows"
    ]
    totals = counts.agg(
        F.count("*").alias("n_keys"),
        null_to_zero(F.sum("n")).alias("n_rows"),
        null_to_zero(F.max("n")).alias("largest_count"),
    )
    return totals.select(
        F.lit(layout).alias("layout"),
        "*",
        sizes.agg(ordered_sizes).scalar().alias("partition_sizes"),
        F.lit(elapsed_seconds * 1000).alias("millis"),
    )


def _time_count(df: DataFrame, key: str) -> float:
    """Return the seconds taken to count rows per key and write the result to a no-op sink."""
    start_time = time.perf_counter()
    count_by(df, key).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time


def compare_partitioning(df: DataFrame, key: str, num_ranges: int = 2) -> DataFrame:
    """Benchmark a count by key under the existing and range layouts, returning one row of sizes and timing each.

    The keys are materialized once per layout, and the same query is timed on both. The statistics are computed
    first and serve as a warm-up, so neither timing includes cold-start or profiling overhead.
    """
    keys = df.select(key)
    baseline_df = materialize(keys.withColumn("partition_id", F.spark_partition_id()))
    range_df = materialize(
        range_partition(baseline_df.select(key), key, num_ranges).toDF(
            key, "partition_id"
        )
    )
    layouts = (STANDARD_LAYOUT, baseline_df, keys.rdd.getNumPartitions()), (
        RANGE_LAYOUT,
        range_df,
        num_ranges,
    )
    layout_counts = materialize_all(
        *(count_by(layout_df, "partition_id", key) for _, layout_df, _ in layouts)
    )

    summaries = []
    for (layout, layout_df, num_partitions), counts in zip(layouts, layout_counts):
        key_counts = counts.groupBy(key).agg(F.sum("n").alias("n"))
        sizes = _fill_empty_partitions(counts, num_partitions)
        summaries.append(
            _summarize_layout(layout, key_counts, sizes, _time_count(layout_df, key))
        )
    release(baseline_df, range_df)
    return union_rows(*summaries)
