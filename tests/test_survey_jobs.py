"""End-to-end tests for the survey jobs, from CSV input to output reports and tables."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyrec.jobs import survey
from tallyrec.operators.partitioning import (
    compare_partitioning,
    partition_profile,
    skew_profile,
)
from tallyrec.plans import survey_steps
from tallyrec.sources.csv_files import read_survey_csv
from tallyrec.sources.sinks import write_predictions, write_table
from tests.comparison import assert_rows_equal
from tests.samples import answers, make_df, read_output_lines

SURVEY_RESPONSES = [
    ("Aland", "50,000", "Yearly"),
    ("Aland", "1,000.75", "Monthly"),
    ("Aland", "100", "Weekly"),
    ("Aland", "NA", "Yearly"),
    ("Aland", "0", "Monthly"),
    ("Aland", None, "Yearly"),
    ("Borea, North", "70000", "NA"),
    ("Borea, North", "12.7", None),
    ("Borea, North", "0,", "Yearly"),
    ("Borea, North", "00", "Yearly"),
    ("Cyra", "3,000,000,000", "Monthly"),
    ("Cyra", "3,000,000,000", "Yearly"),
    ("Côra", "abc", "Yearly"),
    ("Total", "-5", "Yearly"),
    ("", ".5", "Yearly"),
]


def write_survey_csv(path, rows, header=("Country", "Salary", "SalaryType")):
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [("Remarks", *header), *(('says "hi", twice', *row) for row in rows)]
        )
    return str(path)


@pytest.fixture
def source(tmp_path):
    return write_survey_csv(tmp_path / "survey.csv", SURVEY_RESPONSES)


def test_counts_report_lists_total_then_countries_in_byte_order(
    spark, source, tmp_path
):
    survey.report_respondent_counts(spark, source, str(tmp_path))
    expected = [
        "Total,12",
        "null,1",
        "Aland,3",
        "Borea North,4",
        "Cyra,2",
        "Côra,1",
        "Total,1",
    ]
    assert read_output_lines(tmp_path / "report") == expected


def test_rerun_overwrites_only_the_report(spark, source, tmp_path):
    survey.report_respondent_counts(spark, source, str(tmp_path))
    survey.report_respondent_counts(
        spark, write_survey_csv(tmp_path / "empty.csv", []), str(tmp_path)
    )
    assert read_output_lines(tmp_path / "report") == ["Total,0"]
    assert (tmp_path / "survey.csv").exists()


def test_directory_not_created_by_a_job_is_not_overwritten(spark, tmp_path):
    source = write_survey_csv(tmp_path / "report" / "survey.csv", SURVEY_RESPONSES)
    with pytest.raises(FileExistsError, match="not the output of an earlier run"):
        survey.report_respondent_counts(spark, source, str(tmp_path))
    assert (tmp_path / "report" / "survey.csv").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/.."])
def test_write_table_rejects_names_resolving_to_output_dir_or_parent(
    spark, tmp_path, name
):
    with pytest.raises(ValueError, match="plain name"):
        write_table(spark.range(1), str(tmp_path), name)


@pytest.mark.parametrize(
    ("legacy_int32", "cyra"),
    [
        (False, "Cyra,2,3000000000,36000000000,1.95E10"),
        (True, "Cyra,1,2147483647,2147483647,2.147483647E9"),
    ],
)
def test_salary_report(spark, source, tmp_path, legacy_int32, cyra):
    survey.report_salary_stats(spark, source, str(tmp_path), legacy_int32)
    assert read_output_lines(tmp_path / "report") == [
        "null,1,0,0,0.0",
        "Aland,3,5200,50000,22403.0",
        "Borea North,3,0,70000,23337.33",
        cyra,
        "Côra,0,null,null,null",
        "Total,1,-5,-5,-5.0",
    ]


def test_partitioning_report_includes_empty_partition_and_balances_ranges(
    spark, tmp_path
):
    write_survey_csv(tmp_path / "in" / "a.csv", SURVEY_RESPONSES)
    write_survey_csv(tmp_path / "in" / "b.csv", [("Aland", "NA", "NA")])
    layouts = survey.report_partitioning(spark, str(tmp_path / "in"), str(tmp_path))
    assert_rows_equal(
        layouts.drop("millis"),
        [("standard", 6, 12, 4, [12, 0]), ("partition", 6, 12, 4, [4, 8])],
    )
    lines = [line.rsplit(",", 1) for line in read_output_lines(tmp_path / "report")]
    assert [sizes for sizes, _ in lines] == ["standard,12,0", "partition,4,8"]
    assert all(float(millis) > 0 for _, millis in lines)


def test_csv_reader_preserves_multiline_fields_and_surrounding_whitespace(
    spark, tmp_path
):
    rows = [(' Two\nlines "quoted" ', " 1 ", "back\\slash")]
    assert_rows_equal(
        read_survey_csv(
            spark, write_survey_csv(tmp_path / "a.csv", rows), multiline=True
        ),
        rows,
    )


def test_headers_are_resolved_per_file_and_only_used_columns_are_required(
    spark, tmp_path
):
    source = str(tmp_path / "in")
    output = str(tmp_path)
    write_survey_csv(tmp_path / "in" / "a [1] 100%.csv", [("Aland", "1", "Weekly")])
    write_survey_csv(
        tmp_path / "in" / "b.csv",
        [("2", "NA", "Cyra")],
        header=("Salary", "SalaryType", "Country"),
    )
    assert_rows_equal(
        read_survey_csv(spark, source), [("Aland", "1", "Weekly"), ("Cyra", "2", "NA")]
    )
    write_survey_csv(
        tmp_path / "in" / "c.csv", [("3", "Cyra")], header=("Salary", "Country")
    )
    survey.report_respondent_counts(spark, source, output)
    assert read_output_lines(tmp_path / "report") == ["Total,3", "Aland,1", "Cyra,2"]
    with pytest.raises(AnalysisException, match="SalaryType"):
        survey.report_salary_stats(spark, source, output)


def test_line_breaks_are_escaped_in_text_output(spark, tmp_path):
    source = write_survey_csv(tmp_path / "a.csv", [("Two\nlines", "1", "NA")])
    survey.report_respondent_counts(spark, source, str(tmp_path), multiline=True)
    assert read_output_lines(tmp_path / "report") == ["Total,1", r"Two\nlines,1"]
    predictions = make_df(
        spark,
        [("a\r\nb", "i", 1.0)],
        "user_id string, item_id string, prediction double",
    )
    assert read_output_lines(write_predictions(predictions, str(tmp_path))) == [
        r"a\r\nb, i, 1.0"
    ]


def test_compare_partitioning_times_same_workload_and_splits_ranges_across_tasks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    calls = []

    def fake_time_count(df, key):
        counts = df.groupBy("_metadata.file_path").count()
        calls.append(
            (
                key,
                df.schema,
                counts.agg(F.sum("count")).first(),
                counts.agg(F.max("count")).first()[0] < 900,
            )
        )
        return len(calls)

    monkeypatch.setattr("tallyrec.operators.partitioning._time_count", fake_time_count)
    layouts = compare_partitioning(
        spark.range(0, 4000, 1, 8).selectExpr("if(id % 2 = 0, id, 0) key"), "key"
    )
    assert_rows_equal(
        layouts.select("layout", "millis"), [("standard", 1000), ("partition", 2000)]
    )
    assert calls[0] == calls[1] and calls[1][-1]


def test_yearly_pay_table_quarantines_invalid_salaries(spark, tmp_path):
    assert (
        survey.build_yearly_pay(answers(spark, SURVEY_RESPONSES), str(tmp_path)).count()
        == 10
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")).select("salary"),
        [("0,",), ("abc",)],
    )


def test_country_ranges_are_written_as_sorted_partitions(spark, tmp_path):
    rows = [(f"c{i % 30:02}" if i % 3 else "c15", "1") for i in range(300)]
    survey.build_country_ranges(answers(spark, rows), str(tmp_path), ranges=4)
    paths = sorted((tmp_path / "ranges").glob("range_id=*/part-*"))
    actual = [
        (path.parent.name, country)
        for path in paths
        for country in pq.read_table(path)["country"].to_pylist()
    ]
    assert [country for _, country in actual] == sorted(country for country, _ in rows)
    assert len(set(actual)) == len({country for _, country in actual})
    assert len({partition for partition, _ in actual}) == 4


def test_skew_profile_breaks_ties_with_earlier_range_boundary(spark):
    keys = make_df(spark, [(None,), ("a",), ("a",), ("b",)], "key string")
    assert_rows_equal(
        skew_profile(keys, "key"),
        [(None, 1, 0.25, 1, 0), ("a", 2, 0.5, 3, 1), ("b", 1, 0.25, 4, 1)],
    )


def test_partition_profile_lists_empty_partitions(spark):
    assert_rows_equal(
        partition_profile(spark.range(0, 9, 1, 3).filter("id < 3 or id = 8")),
        [(0, 3), (1, 0), (2, 1)],
    )


def test_partition_profile_sizes_sum_to_row_count(spark, data_dir):
    sizes = survey_steps.partition_profile(spark, data_dir).collect()
    assert (
        sum(row["n_rows"] for row in sizes)
        == survey_steps.drop_sentinels(spark, data_dir).count()
    )
