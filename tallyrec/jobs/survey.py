"""Survey jobs that generate three reports directly from a CSV export and build two tables for downstream use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrec.columns import COUNTRY, PAY
from tallyrec.execution import materialize
from tallyrec.operators import partitioning, survey
from tallyrec.sources.csv_files import read_survey_csv
from tallyrec.sources.sinks import write_report, write_table

_COUNTED_COLUMNS = COUNTRY, "salary"


def write_counts_report(counts: DataFrame, output: str) -> str:
    """Write counts as ``country,n`` lines, with the total first and the countries sorted in byte order."""
    return write_report(counts, output, [F.desc("is_total"), COUNTRY], [COUNTRY, "n"])


def report_respondent_counts(
    spark: SparkSession, source: str, output: str, multiline: bool = False
) -> DataFrame:
    """Count the respondents who reported a salary, per country.

    Writes ``country,n`` lines to ``output/report``, with the total first, and returns the counts.
    """
    responses = read_survey_csv(spark, source, multiline, _COUNTED_COLUMNS)
    counts = survey.with_total(materialize(survey.country_counts(responses)))
    write_counts_report(counts, output)
    return counts


def report_salary_stats(
    spark: SparkSession,
    source: str,
    output: str,
    legacy_int32: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Summarise yearly pay per country.

    Writes ``country,count,min,max,mean`` lines to ``output/report`` and returns the statistics.
    """
    stats = materialize(
        survey.salary_stats(read_survey_csv(spark, source, multiline), legacy_int32)
    )
    write_report(stats, output, [COUNTRY])
    return stats


def report_partitioning(
    spark: SparkSession,
    source: str,
    output: str,
    ranges: int = 2,
    multiline: bool = False,
) -> DataFrame:
    """Benchmark the per-country count with the input partitioning and with range partitioning by country.

    Writes one ``layout,size,...,milliseconds`` line per layout to ``output/report`` and returns the metrics.
    """
    responses = survey.filter_stated_salaries(
        read_survey_csv(spark, source, multiline, _COUNTED_COLUMNS)
    )
    layouts = materialize(partitioning.compare_partitioning(responses, COUNTRY, ranges))
    report = layouts.withColumn(
        "sizes", F.array_join(F.col("partition_sizes").cast("array<string>"), ",")
    )
    write_report(
        report,
        output,
        [F.col("layout") != partitioning.STANDARD_LAYOUT],
        ["layout", "sizes", "millis"],
    )
    return layouts.withColumnRenamed("n_keys", "n_countries")


def build_yearly_pay(responses: DataFrame, output: str) -> DataFrame:
    """Clean the responses, write them to the typed table ``output/yearly_pay`` and return it.

    Responses whose salary cannot be converted to yearly pay are written to ``output/quarantine`` with the raw text.
    """
    cleaned = survey.with_yearly_pay(survey.drop_sentinels(responses, "salary"))
    cleaned = materialize(
        cleaned.select(
            "respondent", COUNTRY, "salary", "salary_type", "pay_period", PAY
        )
    )
    write_table(
        cleaned.filter(F.col(PAY).isNull()).drop("pay_period", PAY),
        output,
        "quarantine",
    )
    return write_table(
        cleaned.filter(F.col(PAY).isNotNull()).drop("salary", "salary_type"),
        output,
        "yearly_pay",
    )


def build_country_ranges(
    responses: DataFrame, output: str, ranges: int = 8
) -> DataFrame:
    """Write the responses that report a salary to ``output/ranges`` and return the table.

    Each ``range_id`` partition holds a balanced range of countries, with its files sorted by country.
    """
    partitioned = partitioning.range_partition(
        survey.filter_stated_salaries(responses), COUNTRY, ranges
    )
    return write_table(partitioned, output, "ranges", partition_by=["range_id"])
