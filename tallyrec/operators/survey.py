"""Survey response cleaning, and per-country counts and pay statistics.

Rows are not deduplicated. Country names are matched exactly, and null countries form their own group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import COUNTRY, PAY
from tallyrec.functions.numeric import null_to_zero, round_mean, wide_sum
from tallyrec.functions.salary import (
    INT32_MAX,
    INT32_MIN,
    PAYMENTS_PER_YEAR,
    YEARLY,
    annualize,
    annualize_int32,
    pay_period,
)
from tallyrec.functions.text import (
    SENTINELS,
    blank_to_null,
    replace_missing_label,
    is_stated,
    strip_commas,
)
from tallyrec.operators.relational import count_by, lookup

TOTAL_LABEL = "Total"


def _clean_salary() -> Column:
    return strip_commas(blank_to_null(F.col("salary")))


def drop_sentinels(
    df: DataFrame, column: str, sentinels: Sequence[str] = SENTINELS
) -> DataFrame:
    """Drop the rows where ``column`` is empty, null or an exact match for one of ``sentinels``."""
    return df.filter(is_stated(F.col(column), ("", *sentinels)))


def filter_stated_salaries(survey: DataFrame) -> DataFrame:
    """Keep the responses whose raw salary is stated. Country names keep their commas; empty ones become null."""
    return drop_sentinels(survey, "salary").withColumn(
        COUNTRY, blank_to_null(F.col(COUNTRY))
    )


def country_counts(survey: DataFrame) -> DataFrame:
    """Count responses with a stated salary per country, stripping commas from country names. Supports streaming."""
    return count_by(
        filter_stated_salaries(survey).withColumn(
            COUNTRY, strip_commas(F.col(COUNTRY))
        ),
        COUNTRY,
    )


def with_total(counts: DataFrame, key: str = COUNTRY) -> DataFrame:
    """Add a grand total row to ``counts``. ``is_total`` distinguishes it from a group named Total."""
    total = counts.agg(null_to_zero(F.sum("n")).alias("n")).withColumn(
        key, F.lit(TOTAL_LABEL)
    )
    return total.select(F.lit(True).alias("is_total"), key, "n").union(
        counts.select(F.lit(False), key, "n")
    )


def with_yearly_pay(survey: DataFrame, legacy_int32: bool = False) -> DataFrame:
    """Add ``pay_period`` and ``yearly_pay`` (null if unavailable), and strip commas from country names."""
    annualize_fn = annualize_int32 if legacy_int32 else annualize
    period = F.col("salary_type")
    return (
        survey.withColumn("amount", _clean_salary())
        .withColumns(
            {
                COUNTRY: strip_commas(blank_to_null(F.col(COUNTRY))),
                "pay_period": pay_period(period),
                PAY: F.when(
                    is_stated(F.col("amount")), annualize_fn(F.col("amount"), period)
                ),
            }
        )
        .drop("amount")
    )


def filter_responses_with_pay(survey: DataFrame) -> DataFrame:
    """Return the responses with a non-null ``yearly_pay``, including zero and negative values."""
    # The generator blocks predicate pushdown, which would otherwise parse each salary a second time.
    cleaned = with_yearly_pay(drop_sentinels(survey, "salary")).withColumn(
        PAY, F.explode(F.array(PAY))
    )
    return cleaned.filter(F.col(PAY).isNotNull())


def pay_aggregates(column: str = PAY) -> list[Column]:
    """Return count, min, max and mean (to two decimal places) aggregates over the non-null values of ``column``."""
    return [
        F.count(column).alias("n"),
        F.min(column).alias("min_salary"),
        F.max(column).alias("max_salary"),
        round_mean(wide_sum(F.col(column)), F.count(column)).alias("mean_salary"),
    ]


def group_stats(df: DataFrame, key: str, column: str = PAY) -> DataFrame:
    """Compute ``pay_aggregates`` per ``key``. Supports streaming."""
    return df.groupBy(key).agg(*pay_aggregates(column))


def salary_stats(survey: DataFrame, legacy_int32: bool = False) -> DataFrame:
    """Compute yearly pay statistics for each country with at least one stated salary.

    Sentinels are checked after commas are removed, so ``0,`` is dropped here although ``country_counts``
    counts it. ``legacy_int32`` selects the saturating arithmetic of ``annualize_int32``.
    """
    return group_stats(
        with_yearly_pay(survey.filter(is_stated(_clean_salary())), legacy_int32),
        COUNTRY,
    )


def period_subtotals(salaries: DataFrame) -> DataFrame:
    """Compute ``pay_aggregates`` over a cube of country and pay period. ``grain`` names the aggregation level."""
    grain = F.lit(["country_period", "country", "period", "total"])[
        F.grouping_id().cast("int")
    ]
    cube = salaries.cube(COUNTRY, "pay_period").agg(
        grain.alias("grain"), *pay_aggregates()
    )
    return cube.select("grain", *(name for name in cube.columns if name != "grain"))


def salary_audit(survey: DataFrame) -> DataFrame:
    """Count responses by cleaning outcome, and salaries with an unrecognized pay period, for each country."""
    pay = F.col(PAY)
    outcomes = {
        "n_unstated": ~is_stated(blank_to_null(F.col("salary"))),
        "n_hidden_unstated": ~is_stated(_clean_salary()),
        "n_no_pay": pay.isNull(),
        "n_beyond_int32": ~pay.between(INT32_MIN, INT32_MAX),
        "n_not_positive": pay <= 0,
        "n_plain": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(outcomes.values()))
    )
    is_unknown_period = ~replace_missing_label(
        blank_to_null(F.col("salary_type"))
    ).isin(YEARLY, *PAYMENTS_PER_YEAR)
    return (
        with_yearly_pay(survey)
        .withColumn("outcome", first_match)
        .groupBy(COUNTRY)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(F.col("outcome") == index).alias(name)
                for index, name in enumerate(outcomes)
            ),
            F.count_if(pay.isNotNull() & is_unknown_period).alias("n_odd_period"),
        )
    )


def find_duplicate_respondents(survey: DataFrame) -> DataFrame:
    """Find respondents with multiple rows and count their rows, distinct versions and rows with a stated salary."""
    # Compare row hashes to avoid shuffling long free-text fields.
    row_hash = F.sha2(F.to_json(F.struct(*survey.columns)), 256)
    has_salary = is_stated(blank_to_null(F.col("salary")))
    duplicates = count_by(survey, "respondent").filter(F.col("n") > 1)
    return (
        lookup(
            survey.select(
                "respondent", row_hash.alias("version"), has_salary.alias("counted")
            ),
            duplicates,
            "respondent",
        )
        .groupBy("respondent", F.col("n").alias("n_rows"))
        .agg(
            F.count_distinct("version").alias("n_versions"),
            F.count_if("counted").alias("n_counted"),
        )
    )
