"""Test pay estimation and pay distributions, including int64 limits and groups that span partitions."""

import math
import random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrec.operators import pay_distribution, pay_model
from tallyrec.operators.survey import with_yearly_pay
from tallyrec.plans import inputs
from tallyrec.plans import survey as survey_plans
from tests.comparison import assert_rows_equal
from tests.samples import answers, make_df

PAY_SCHEMA = "country string, yearly_pay bigint"


def test_percentiles_and_trimmed_stats_for_country_spanning_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    pay_by_country = {
        "hot": sorted(rng.randrange(-50, 200) for _ in range(997)),
        None: [3] * 38 + [4, 9],
        "one": [7],
    }
    df = make_df(
        spark,
        [
            (country, pay)
            for country, values in pay_by_country.items()
            for pay in values
        ],
        PAY_SCHEMA,
    )

    def get_percentiles(values):
        return [
            values[math.ceil(percentile * len(values) / 100) - 1]
            for percentile in (10, 25, 50, 75, 90)
        ]

    def get_trimmed_stats(values):
        trimmed = values[len(values) // 20 : len(values) - len(values) // 20]
        return (
            len(trimmed),
            trimmed[0],
            trimmed[-1],
            round(sum(trimmed) / len(trimmed), 2),
        )

    assert_rows_equal(
        pay_distribution.compute_percentiles(df),
        [(key, len(v), *get_percentiles(v)) for key, v in pay_by_country.items()],
    )
    assert_rows_equal(
        pay_distribution.trimmed_stats(df),
        [(key, len(v), *get_trimmed_stats(v)) for key, v in pay_by_country.items()],
    )


def test_outlier_fences_are_strict_and_do_not_overflow(spark):
    int64_limit_rows = [
        ("wide", pay) for pay in (-(2**63), -(2**63), 2**63 - 1, 2**63 - 1)
    ]
    boundary_rows = [(None, pay) for pay in (-21, -20, 10, 10, 15, 15, 20, 20, 50, 51)]
    expected = [(None, -21, 10, 20, "low"), (None, 51, 10, 20, "high")]
    assert_rows_equal(
        pay_distribution.find_outliers(
            make_df(spark, int64_limit_rows + boundary_rows, PAY_SCHEMA)
        ),
        expected,
    )


def test_estimate_outperforms_country_median_on_holdout_salaries(
    spark, larger_data_dir
):
    survey_df = (
        inputs.answers(spark, larger_data_dir)
        .dropDuplicates(["respondent"])
        .checkpoint()
    )
    is_holdout = F.xxhash64("respondent") > 2**62
    estimates_pdf = pay_model.estimate_pay(
        survey_df.withColumn("salary", F.when(~is_holdout, F.col("salary")))
    ).toPandas()
    holdout_df = (
        with_yearly_pay(survey_df.where(is_holdout))
        .where("yearly_pay > 0")
        .selectExpr("respondent", "yearly_pay pay")
    )

    medians = (
        estimates_pdf[estimates_pdf.yearly_pay > 0]
        .groupby("country")
        .yearly_pay.median()
    )
    eval_pdf = estimates_pdf.merge(holdout_df.toPandas()).assign(
        typical=lambda pdf: pdf.country.map(medians)
    )
    eval_pdf = eval_pdf.dropna(subset="typical")
    assert (
        len(estimates_pdf) == survey_df.count()
        and np.isfinite(estimates_pdf.estimate).all()
        and estimates_pdf.estimate.min() > 0
    )
    assert median(abs(np.log(eval_pdf.estimate / eval_pdf.pay))) < 0.85 * median(
        abs(np.log(eval_pdf.typical / eval_pdf.pay))
    )


def test_estimate_handles_insufficient_training_data(spark):
    assert_rows_equal(
        pay_model.estimate_pay(answers(spark, [(None, "NA")])), [(0, None, None, 1.0)]
    )
    one_valid_salary_df = answers(
        spark, [("a", "100", None, None, "junk", "-3", ";"), ("b", "-5")]
    )
    assert_rows_equal(
        pay_model.estimate_pay(one_valid_salary_df),
        [(0, "a", 100, 100.0), (1, "b", -5, 100.0)],
    )


def test_estimate_learns_high_cardinality_role_effects(spark):
    rng = random.Random(2)
    rows = [
        ("a", str(rng.randrange(10_000, 200_000)), None, None, "Full", "70", f"role{n}")
        for n in range(3000)
    ]
    estimates_df = pay_model.estimate_pay(answers(spark, rows * 4))
    assert (
        estimates_df.agg(
            F.max(F.abs(F.log(F.col("estimate") / F.col("yearly_pay"))))
        ).first()[0]
        < 0.08
    )


def test_estimate_learns_role_effects_when_most_pay_equals_country_baseline(spark):
    rows = [("a", "100", None, None, None, None, "clerk")] * 80 + [
        ("a", "300", None, None, None, None, "chief")
    ] * 20
    estimates = dict(
        pay_model.estimate_pay(answers(spark, rows))
        .select("yearly_pay", "estimate")
        .collect()
    )
    assert estimates == pytest.approx({100: 100, 300: 300}, rel=0.02)


def test_estimate_query_returns_one_row_per_response(spark, data_dir):
    estimates_df = survey_plans.salary_estimate(spark, data_dir)
    expected_schema = (
        "respondent bigint, country string, yearly_pay bigint, estimate double"
    )
    assert ", ".join(map(" ".join, estimates_df.dtypes)) == expected_schema
    assert (
        estimates_df.where("estimate > 0").count()
        == inputs.answers(spark, data_dir).count()
    )
