"""Individual steps of the survey reports, exposed as standalone queries so their output can be inspected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.columns import COUNTRY, PAY
from tallyrec.execution import materialize, scratch_folder
from tallyrec.functions import numeric, salary, text
from tallyrec.jobs.survey import write_counts_report
from tallyrec.operators import ordering, partitioning, relational, survey
from tallyrec.plans import inputs


def _clean_salary() -> Column:
    return text.strip_commas(F.col("salary"))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the columns that the reports need."""
    return inputs.answers(spark, data_dir).select(
        "respondent", COUNTRY, "salary", "salary_type"
    )


def drop_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to responses with a stated salary."""
    return survey.drop_sentinels(project(spark, data_dir), "salary")


def strip_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove commas from the country and salary of every response."""
    return project(spark, data_dir).withColumns(
        {COUNTRY: text.strip_commas(F.col(COUNTRY)), "salary": _clean_salary()}
    )


def default_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses, defaulting an unstated pay period to ``Yearly``."""
    return project(spark, data_dir).withColumn(
        "salary_type", text.replace_missing_label(F.col("salary_type"))
    )


def annualize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``yearly_amount``: each response's salary annualized according to its pay period."""
    return project(spark, data_dir).withColumn(
        "yearly_amount", salary.annualize(_clean_salary(), F.col("salary_type"))
    )


def lenient_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``whole_amount``: each response's salary as a 32-bit integer, or null if it cannot be parsed."""
    return project(spark, data_dir).withColumn(
        "whole_amount", salary.try_parse_int(_clean_salary())
    )


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count respondents with a stated salary per country."""
    return survey.country_counts(inputs.answers(spark, data_dir))


def with_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses per stated pay period and add a total row."""
    return survey.with_total(
        materialize(relational.count_by(project(spark, data_dir), "salary_type")),
        "salary_type",
    )


def group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay statistics per currency, so that the amounts in each group are comparable."""
    return survey.group_stats(
        survey.with_yearly_pay(inputs.answers(spark, data_dir)), "currency"
    )


def round_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean yearly pay per country, with exact rounding to two decimal places."""
    mean = numeric.round_mean(numeric.wide_sum(F.col(PAY)), F.count(PAY))
    return (
        survey.with_yearly_pay(inputs.answers(spark, data_dir))
        .groupBy(COUNTRY)
        .agg(mean.alias("mean_salary"))
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses with a stated salary, sorted by country."""
    return ordering.sort_by_key(drop_sentinels(spark, data_dir), COUNTRY)


def range_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split responses with a stated salary into two balanced range partitions by country."""
    return partitioning.range_partition(
        survey.filter_stated_salaries(project(spark, data_dir)), COUNTRY
    )


def partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses with a stated salary in each input partition."""
    return partitioning.partition_profile(drop_sentinels(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the respondent report and read its lines back."""
    counts_df = survey.with_total(materialize(count_by(spark, data_dir)))
    return spark.read.text(write_counts_report(counts_df, scratch_folder(spark))).toDF(
        "line"
    )
