"""Check that sketches stay within their error bounds on inputs too large to store exactly."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tallyrec.operators import sketches
from tallyrec.operators.events import dated_ratings
from tallyrec.plans import ratings as rating_plans
from tallyrec.plans import survey as survey_plans
from tests.comparison import assert_rows_equal
from tests.samples import START, make_event, events, ratings


def test_percentiles_are_input_values_within_rank_error(spark):
    pay_df = spark.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 3 = 0, null, 'a') country",
        "if(id % 5 = 0, 7, xxhash64(id)) yearly_pay",
    )
    rows = pay_df.collect()
    percentiles = sketches.approx_percentiles(pay_df).collect()
    assert {group[:2] for group in percentiles} == {
        (False, None),
        (False, "a"),
        (True, None),
    }
    for group in percentiles:
        values = sorted(
            pay
            for country, pay in rows
            if group["is_total"] or country == group["country"]
        )
        assert group["n"] == len(values)
        for pct in (50, 90, 99):
            min_rank = bisect_left(values, group[f"p{pct}"]) + 1
            max_rank = bisect_right(values, group[f"p{pct}"])
            assert (
                min_rank <= max_rank
                and min_rank - len(values) / 100
                <= len(values) * pct / 100
                <= max_rank + len(values) / 100
            )


def test_finds_hot_keys_among_many_rare_keys(spark):
    user_expr = "if(id % 3 = 0, '', if(id % 900 = 1, 'warm', if(id % 2100 = 2, 'cool', string(id))))"
    df = spark.range(0, 189_000, 1, 5).selectExpr(
        f"{user_expr} user_id", "string(id) item_id"
    )
    hot_keys = {row["id"]: row for row in sketches.find_hot_keys(df).collect()}
    assert {(row["kind"], row["total_rows"]) for row in hot_keys.values()} == {
        ("user", 189_000)
    }
    assert {key: row["est_rows"] for key, row in hot_keys.items()} == pytest.approx(
        {"": 63_000, "warm": 210}, abs=94
    )


def test_empty_input_has_no_hot_keys(spark):
    assert_rows_equal(sketches.find_hot_keys(ratings(spark, [])), [])


def test_active_counts_use_thirty_day_rolling_window(spark):
    initial = [
        make_event(event_id, f"u{event_id}", "i", 3.0) for event_id in range(10, 20_010)
    ]
    later = [
        make_event(1, "", "j", 3.0, hour=29 * 24),
        make_event(2, "u10", "j", 3.0, hour=30 * 24),
    ] * 2
    days = sorted(
        sketches.approx_active_counts(
            dated_ratings(events(spark, initial + later))
        ).collect()
    )
    assert [day["rated_on"] for day in days] == [
        START.date() + timedelta(offset) for offset in (0, 29, 30)
    ]
    assert [(day["n_events"], day["n_items"]) for day in days] == [
        (20_000, 1),
        (20_001, 2),
        (2, 1),
    ]
    assert [day["n_users"] for day in days] == pytest.approx(
        [20_000, 20_001, 2], rel=0.03
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            rating_plans.approx_active_raters,
            "rated_on date, n_events bigint, n_users bigint, n_items bigint",
        ),
        (
            rating_plans.approx_hot_keys,
            "kind string, id string, est_rows bigint, total_rows bigint",
        ),
        (
            survey_plans.approx_salary_percentiles,
            "is_total boolean, country string, n bigint, p50 bigint, p90 bigint, p99 bigint",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_sketch_query_returns_rows_with_expected_schema(
    spark, data_dir, query, columns
):
    result = query(spark, data_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == columns and not result.isEmpty()
