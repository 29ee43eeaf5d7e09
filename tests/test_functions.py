"""Test column functions against exact arithmetic and Python's CSV writer."""

import csv
import io
import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyrec.functions import numeric, salary, text, vectors
from tests.comparison import assert_rows_equal
from tests.samples import make_df

few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def assert_expression_results(spark, schema, expression, cases):
    """Check ``expression`` against cases of the form ``(*inputs, expected)``."""
    input_df = make_df(spark, [case[:-1] for case in cases], schema)
    assert_rows_equal(
        input_df.withColumn("result", expression(*map(F.col, input_df.columns))), cases
    )


def test_annualize_is_exact_and_rejects_invalid_amounts(spark):
    cases = [
        ("1000.75", "Monthly", 12009),
        ("100", "Weekly", 5200),
        ("100", "monthly", 100),
        ("12.7", None, 12),
        ("-7.9", "Yearly", -7),
        ("-.5", "Weekly", -26),
        ("+52.", "NA", 52),
        ("0" * 50 + "7", "Monthly", 84),
        ("0.08" + "3" * 60, "Monthly", 0),
        ("0.08" + "3" * 60 + "4", "Monthly", 1),
        ("9223372036854775807.9", "Yearly", 2**63 - 1),
        ("-9223372036854775808", "Yearly", -(2**63)),
        ("9223372036854775808", "Yearly", None),
        ("768614336404564650.6", "Monthly", 2**63 - 1),
        ("768614336404564650.7", "Monthly", None),
        *(
            (invalid, "Monthly", None)
            for invalid in (
                None,
                "",
                ".",
                "-",
                " 1",
                "1\n",
                "1e3",
                "1.2.3",
                "５",
                "55k",
                "1.x",
            )
        ),
    ]
    assert_expression_results(
        spark, "amount string, period string", salary.annualize, cases
    )


@few_examples
@given(
    st.lists(
        st.from_regex(r"[+-]?[0-9]{1,20}\.[0-9]{1,40}", fullmatch=True),
        min_size=15,
        max_size=30,
    )
)
def test_annualize_matches_fraction_arithmetic(spark, amounts):
    salaries = [
        (amount, "Weekly", math.trunc(Fraction(amount) * 52)) for amount in amounts
    ]
    cases = [
        (amount, period, pay if -(2**63) <= pay < 2**63 else None)
        for amount, period, pay in salaries
    ]
    assert_expression_results(
        spark, "amount string, period string", salary.annualize, cases
    )


def test_annualize_accepts_custom_periods(spark):
    def annualize_daily(amount, period):
        return salary.annualize(amount, period, {"Daily": 260})

    assert_expression_results(
        spark,
        "amount string, period string",
        annualize_daily,
        [("1.5", "Daily", 390), ("1.5", "Weekly", 1)],
    )


def test_annualize_int32_overflow_saturates_if_multiplied_and_is_null_otherwise(spark):
    cases = [
        ("3000000000", "Monthly", 2**31 - 1),
        ("-1e999", "Weekly", -(2**31)),
        ("3000000000", "Yearly", None),
        (" 2.5E4 ", "Monthly", 300000),
        ("2.5E4", "Yearly", None),
        (" 48000", None, None),
        (".5", "NA", 0),
        ("-2147483648.9", "Yearly", -(2**31)),
        *(
            (invalid, "Monthly", None)
            for invalid in (None, "NaN", "Infinity", "5d", "0x10")
        ),
    ]
    assert_expression_results(
        spark, "amount string, period string", salary.annualize_int32, cases
    )


def test_round_mean_rounds_half_away_from_zero(spark):
    def mean(total, count):
        return numeric.round_mean(total.cast(numeric.WIDE_INTEGER), count)

    cases = [
        ("201", 200, 1.01),
        ("-201", 200, -1.01),
        ("199", 200, 1.0),
        ("4999999", 10**9, 0.0),
        (str(3 * (2**63 - 1)), 3, float(2**63 - 1)),
        (None, 0, None),
    ]
    assert_expression_results(spark, "total string, n bigint", mean, cases)


def test_clamp_preserves_nulls_and_safe_ratio_falls_back_to_default(spark):
    assert_expression_results(
        spark,
        "x double",
        numeric.clamp,
        [(-4.0, 1.0), (3.5, 3.5), (9.0, 5.0), (None, None)],
    )
    ratio_cases = [(1.0, 4.0, 0.25), (1.0, 0.0, 7.0), (None, None, 7.0)]
    assert_expression_results(
        spark,
        "x double, y double",
        lambda x, y: numeric.safe_ratio(x, y, 7.0),
        ratio_cases,
    )


def test_round_to_rounds_half_away_from_zero_and_preserves_large_values(spark):
    cases = [
        (0.125, 0.13),
        (-0.125, -0.13),
        (-0.001, 0.0),
        (1e300, 1e300),
        (math.inf, math.inf),
        (None, None),
    ]
    assert_expression_results(
        spark, "x double", lambda x: numeric.round_to(x, 2), cases
    )


def test_is_finite(spark):
    cases = [
        (0.0, True),
        (math.nan, False),
        (math.inf, False),
        (-math.inf, False),
        (None, None),
    ]
    assert_expression_results(spark, "x double", numeric.is_finite, cases)


def test_is_stated_rejects_only_nulls_and_exact_sentinels(spark):
    cases = [
        ("NA", False),
        ("0", False),
        (None, False),
        ("00", True),
        ("0.0", True),
        ("na", True),
    ]
    assert_expression_results(spark, "salary string", text.is_stated, cases)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\é𝒳'), min_size=2, max_size=5), min_size=15, max_size=30
    )
)
def test_csv_fields_round_trip_through_csv_writer(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def parse_csv_line(column):
        return F.when(
            text.is_csv_line(column), F.transform(text.csv_fields(column), text.unquote)
        )

    assert_expression_results(
        spark,
        "line string",
        parse_csv_line,
        [(to_csv_line(fields), fields) for fields in records],
    )


def test_is_csv_line_detects_malformed_quoting_at_any_length(spark):
    # The malformed lines are synthetic test data.
    malformed = ['a,"b', 'a"b,c', '"a"b,c', ' "a",b', '"' + 'x""' * 50_000]
    cases = [
        *((line, False) for line in malformed),
        ('"' + 'x""' * 50_000 + '"', True),
        ("," * 100_000, True),
    ]
    assert_expression_results(spark, "line string", text.is_csv_line, cases)


def test_unit_vector_preserves_zero_vector(spark):
    assert_expression_results(
        spark,
        "v array<double>",
        vectors.unit_vector,
        [([3.0, -4.0], [0.6, -0.8]), ([0.0, 0.0], [0.0, 0.0])],
    )
