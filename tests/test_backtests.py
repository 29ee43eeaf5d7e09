"""Test ranking quality and the monthly backtest against pure-Python references, on data that exercises every rule."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest

from tallyrec.operators.baselines import monthly_backtest
from tallyrec.operators.evaluation import ranking_quality
from tallyrec.operators.events import dated_ratings
from tests.comparison import assert_rows_equal
from tests.samples import START, make_event, events, make_df, random_ratings, ratings


def dcg_at_5(gains):
    return sum(gain / math.log2(rank + 1) for rank, gain in enumerate(gains[:5], 1))


def test_ndcg_uses_top_five_and_breaks_ties_by_item(spark):
    rng = random.Random(0)
    targets = {
        f"u{n}": [
            (f"i{item}", rng.uniform(1, 5), rng.choice([2, 4]) + rng.random() * 1e-11)
            for item in range(n)
        ]
        for n in range(1, 14)
    }
    targets["no gain"] = [("a", 0.0, 2.0), ("b", 0.0, 3.0)]
    expected = []
    for user, user_targets in targets.items():
        gains = [
            gain
            for _, gain, _ in sorted(
                user_targets, key=lambda target: (-round(target[2], 9), target[0])
            )
        ]
        ideal_dcg = dcg_at_5(sorted(gains, reverse=True))
        if len(user_targets) > 1:
            expected.append(
                (
                    user,
                    len(user_targets),
                    dcg_at_5(gains) / ideal_dcg if ideal_dcg else None,
                )
            )
    rows = [
        (user, *target)
        for user, user_targets in targets.items()
        for target in user_targets
    ]
    predictions_df = make_df(
        spark, rows, "user_id string, item_id string, rating double, prediction double"
    )
    assert_rows_equal(ranking_quality(predictions_df), expected)


def expected_backtest_metrics(train, event_rows):
    """Yield each month's item, user and global fallback counts and RMSE, using training rows and prior months."""
    rows_by_month, history = defaultdict(list), list(train)
    for _, user, item, rating, _, rated_at, _ in event_rows:
        rows_by_month[rated_at.date().replace(day=1)].append((user, item, rating))
    for month, rows in sorted(rows_by_month.items()):
        fallback_counts, squared_errors = Counter(), []
        for user, item, rating in rows:
            item_ratings = [value for _, item_id, value in history if item_id == item]
            user_ratings = [value for user_id, _, value in history if user_id == user]
            fallback_counts[
                "item" if item_ratings else "user" if user_ratings else "overall"
            ] += 1
            if history:
                squared_errors.append(
                    (
                        rating
                        - fmean(
                            item_ratings or user_ratings or [row[2] for row in history]
                        )
                    )
                    ** 2
                )
        yield month, fallback_counts["item"], fallback_counts["user"], fallback_counts[
            "overall"
        ], (math.sqrt(fmean(squared_errors)) if squared_errors else None)
        history += rows


@pytest.mark.parametrize(
    "train",
    [random_ratings(1, users=6, items=6, rows=20), []],
    ids=["trained", "untrained"],
)
def test_each_month_is_predicted_from_earlier_ratings_only(spark, train):
    event_rows = [
        make_event(n, *row, hour=30 * n)
        for n, row in enumerate(random_ratings(2, users=30, items=50, rows=90))
    ]
    april_start_hour = (datetime(2024, 4, 1) - START) / timedelta(hours=1)
    event_rows += [
        make_event(100 + n, "night owl", "new", 1.0 + n, hour=april_start_hour + offset)
        for n, offset in enumerate([-1e-6, 0, 1])
    ]
    ignored_rows = [
        *event_rows[:5],
        make_event(200, "u1", "i1", 5.0, kind="remove"),
        make_event(201, "u1", "i1", math.nan),
    ]
    result_df = monthly_backtest(
        ratings(spark, train), dated_ratings(events(spark, event_rows + ignored_rows))
    )
    assert_rows_equal(result_df, list(expected_backtest_metrics(train, event_rows)))
