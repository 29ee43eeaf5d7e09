"""Salary survey queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyrec.columns import COUNTRY, PAY
from tallyrec.execution import materialize, scratch_folder
from tallyrec.jobs.survey import build_country_ranges, build_yearly_pay
from tallyrec.operators import (
    partitioning,
    pay_distribution,
    pay_model,
    sketches,
    survey,
)
from tallyrec.operators.relational import count_by
from tallyrec.plans import inputs


def _load_responses_with_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.filter_responses_with_pay(inputs.answers(spark, data_dir))


def yearly_salary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned, typed table with one row for each response that has a yearly pay value."""
    return build_yearly_pay(inputs.answers(spark, data_dir), scratch_folder(spark))


def salary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each country's respondent count with its pay statistics, broken down by exclusion reason."""
    return survey.salary_audit(inputs.answers(spark, data_dir))


def survey_repeated_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate respondents and show whether their responses differ. The reports do not deduplicate them."""
    return survey.find_duplicate_respondents(inputs.answers(spark, data_dir))


def survey_range_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write responses to eight balanced range partitions by country, and count rows per country and partition."""
    partitioned_df = build_country_ranges(
        inputs.answers(spark, data_dir), scratch_folder(spark)
    )
    return count_by(partitioned_df, COUNTRY, "range_id").select(
        COUNTRY, "n", "range_id"
    )


def country_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's share of responses and its partition in the most balanced two-way range split."""
    return partitioning.skew_profile(
        survey.filter_stated_salaries(inputs.answers(spark, data_dir)), COUNTRY
    )


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of yearly pay per country."""
    return pay_distribution.compute_percentiles(
        _load_responses_with_pay(spark, data_dir)
    )


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of yearly pay per country and overall in a single pass."""
    return sketches.approx_percentiles(_load_responses_with_pay(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose pay is more than three interquartile ranges outside their country's quartiles."""
    return pay_distribution.find_outliers(
        materialize(
            _load_responses_with_pay(spark, data_dir).select("respondent", COUNTRY, PAY)
        )
    )


def salary_trimmed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay statistics per country, trimming the lowest and highest 5%."""
    return pay_distribution.trimmed_stats(_load_responses_with_pay(spark, data_dir))


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of yearly pay per country, binned by order of magnitude."""
    return pay_distribution.bands(_load_responses_with_pay(spark, data_dir))


def salary_period_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay statistics by country and pay period, including all subtotals."""
    return survey.period_subtotals(_load_responses_with_pay(spark, data_dir))


def salary_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly pay for every response, including those without a stated salary."""
    return pay_model.estimate_pay(inputs.answers(spark, data_dir))
