"""Builders for small synthetic test datasets, and pure-Python reference implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyrec.sources.tables import EVENTS_SCHEMA, RATINGS_SCHEMA, SURVEY_SCHEMA

START = datetime(2024, 3, 1)


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing trailing values with null."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def ratings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ratings DataFrame from (user, item, rating) tuples."""
    return make_df(spark, rows, RATINGS_SCHEMA)


def answers(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a survey DataFrame with sequential IDs from (country, salary, salary_type, ...) tuples."""
    return make_df(
        spark,
        [(respondent_id, *row) for respondent_id, row in enumerate(rows)],
        SURVEY_SCHEMA,
    )


def make_event(
    event_id: int,
    user,
    item,
    rating,
    hour: float = 0,
    kind="set",
    delay_hours: float = 0,
) -> tuple:
    """Build a rating event that occurs ``hour`` hours after ``START`` and arrives ``delay_hours`` later."""
    rated_at = START + timedelta(hours=hour)
    return (
        event_id,
        user,
        item,
        rating,
        kind,
        rated_at,
        rated_at + timedelta(hours=delay_hours),
    )


def events(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create an events DataFrame from ``make_event`` tuples."""
    return make_df(spark, rows, EVENTS_SCHEMA)


def random_ratings(
    seed: int,
    users: int,
    items: int,
    rows: int,
    stars: Sequence[float] = (1, 2, 3.5, 4, 5),
) -> list:
    """Generate random ratings, which may include duplicate rows and repeated (user, item) pairs."""
    rng = random.Random(seed)
    return [
        (
            f"u{rng.randrange(users)}",
            f"i{rng.randrange(items)}",
            float(rng.choice(stars)),
        )
        for _ in range(rows)
    ]


def pairings(rows: Sequence[tuple]) -> dict[tuple[str, str], list[tuple]]:
    """Self-join (group, member, rating) rows on group, mapping each ordered member pair to (group, x, y) co-ratings."""
    co_ratings = defaultdict(list)
    for left_group, left_member, x in rows:
        for right_group, right_member, y in rows:
            if left_group == right_group:
                co_ratings[left_member, right_member].append((left_group, x, y))
    return co_ratings


def pearson(co_ratings: Sequence[tuple]) -> float:
    """Compute the Pearson correlation of one ``pairings`` entry, using exact arithmetic until the final square root."""
    xs, ys = ([Fraction(str(row[index])) for row in co_ratings] for index in (1, 2))
    dxs, dys = (
        [value - sum(values) / len(values) for value in values] for values in (xs, ys)
    )
    sum_sq_product = sum(d * d for d in dxs) * sum(d * d for d in dys)
    return (
        float(sum(a * b for a, b in zip(dxs, dys))) / math.sqrt(sum_sq_product)
        if sum_sq_product
        else 0.0
    )


def read_output_lines(output_dir: str | Path) -> list[str]:
    """Read all lines from a text output directory in part-file order."""
    return [
        line
        for part in sorted(Path(output_dir).glob("part-*"))
        for line in part.read_text().splitlines()
    ]
