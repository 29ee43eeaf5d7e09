"""Deterministic sampling of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, RATING, RATING_COLUMNS, USER
from tallyrec.functions.numeric import hash_fraction
from tallyrec.operators.ordering import top_k
from tallyrec.operators.relational import count_by


def sample_per_user(ratings: DataFrame, sample_size: int, seed: int = 42) -> DataFrame:
    """Sample ``sample_size`` rows per user uniformly without replacement. Users with fewer rows keep them all.

    Each row gets an exponentially distributed arrival time and the earliest are selected. Duplicate rows have the
    same hash, so their times are generated as order statistics: with m duplicates remaining, the next interval is
    an exponential draw divided by m. This needs at most ``sample_size`` draws per distinct row.
    """
    draws = count_by(ratings, *RATING_COLUMNS).withColumn(
        "finished",
        F.explode(F.sequence(F.lit(0), F.least("n", F.lit(sample_size)) - 1)),
    )
    interval = -F.log(hash_fraction(F.lit(seed), *RATING_COLUMNS, "finished")) / (
        F.col("n") - F.col("finished")
    )
    arrivals = draws.withColumn(
        "time",
        F.sum(interval).over(Window.partitionBy(*RATING_COLUMNS).orderBy("finished")),
    )
    return top_k(arrivals, [USER], ["time", ITEM, RATING], sample_size).select(
        *RATING_COLUMNS
    )
