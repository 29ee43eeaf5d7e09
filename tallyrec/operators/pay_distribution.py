"""Yearly pay distribution per country: percentiles, outliers, trimmed means and bands.

Every function expects rows with a ``country`` and a non-null ``yearly_pay``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import COUNTRY, PAY
from tallyrec.execution import materialize
from tallyrec.functions.numeric import WIDE_INTEGER, round_mean, integer_divide
from tallyrec.operators.ordering import with_running_total
from tallyrec.operators.relational import lookup

BAND_EDGES = (1_000, 10_000, 100_000, 1_000_000, 10_000_000)


def _rank_pay_values(pay_df: DataFrame) -> DataFrame:
    """Return each country's distinct pay values with their rank range, ``first`` to ``last``, out of ``n`` rows."""
    counts = materialize(pay_df.groupBy(COUNTRY, PAY).agg(F.count("*").alias("copies")))
    ranked = with_running_total(counts, "copies", PAY, by=[COUNTRY]).withColumnsRenamed(
        {"through": "last", "total": "n"}
    )
    return ranked.withColumn("first", F.col("last") - F.col("copies") + 1)


def compute_percentiles(
    pay_df: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact nearest-rank percentiles per country: ``p50`` is the pay at rank ``ceil(n * 50 / 100)``."""

    def percentile_expr(percentile: int) -> Column:
        return F.min(
            F.when(F.col("last") * 100 >= F.col("n") * percentile, F.col(PAY))
        ).alias(f"p{percentile}")

    return (
        _rank_pay_values(pay_df)
        .groupBy(COUNTRY, "n")
        .agg(*map(percentile_expr, percentiles))
    )


def find_outliers(pay_df: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return rows with pay more than ``iqr_multiplier`` IQRs below ``q1`` or above ``q3``, labelled by ``side``."""
    quartiles = compute_percentiles(pay_df, (25, 75)).select(
        COUNTRY, F.col("p25").alias("q1"), F.col("p75").alias("q3")
    )
    pay, q1, q3 = (F.col(name).cast(WIDE_INTEGER) for name in (PAY, "q1", "q3"))
    margin = (q3 - q1) * iqr_multiplier
    side = F.when(pay < q1 - margin, "low").when(pay > q3 + margin, "high")
    with_quartiles = lookup(pay_df, materialize(quartiles), COUNTRY)
    return with_quartiles.withColumn("side", side).filter(F.col("side").isNotNull())


def trimmed_stats(pay_df: DataFrame, trim_percent: int = 5) -> DataFrame:
    """Compute pay statistics per country, trimming ``trim_percent`` from each tail (rounded down to whole rows)."""
    trim_count = integer_divide(F.col("n") * trim_percent, F.lit(100))
    retained_count = (
        F.least("last", F.col("n") - trim_count)
        - F.greatest("first", trim_count + 1)
        + 1
    )
    return (
        _rank_pay_values(pay_df)
        .withColumn("kept", retained_count)
        .filter(F.col("kept") > 0)
        .groupBy(COUNTRY, "n")
        .agg(
            F.sum("kept").alias("n_kept"),
            F.min(PAY).alias("min_salary"),
            F.max(PAY).alias("max_salary"),
            round_mean(
                F.sum(F.col(PAY).cast(WIDE_INTEGER) * F.col("kept")), F.sum("kept")
            ).alias("mean_salary"),
        )
    )


def bands(pay_df: DataFrame, edges: Sequence[int] = BAND_EDGES) -> DataFrame:
    """Return each country's row count and share per pay band, including empty bands. Band 0 is below the first edge."""
    band = sum((F.col(PAY) >= edge).cast("int") for edge in edges)
    counts = F.array(
        *(F.count_if(F.col("band") == index) for index in range(len(edges) + 1))
    )
    return (
        pay_df.withColumn("band", band)
        .groupBy(COUNTRY)
        .agg(counts.alias("counts"), F.count("*").alias("total"))
        .select(COUNTRY, "total", F.posexplode("counts").alias("band", "n"))
        .select(COUNTRY, "band", "n", (F.col("n") / F.col("total")).alias("share"))
    )
