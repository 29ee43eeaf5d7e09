"""Tests for streaming queries with out-of-order events, restarts between batches and batch replay."""

import math
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyrec import filesystem
from tallyrec.jobs.models import save_item_model
from tallyrec.jobs.rating_table import INVALID_EVENTS
from tallyrec.operators.factorization import AlsSettings
from tallyrec.operators.neighbourhood import ItemModel
from tallyrec.operators.ratings import RatingMeans
from tallyrec.session import RECOMMENDED_SETTINGS
from tallyrec.sources.store import Store
from tallyrec.streaming import feed, scoring, survey
from tallyrec.streaming.runner import arriving_answers, arriving_events
from tests.comparison import assert_rows_equal
from tests.samples import answers, make_event, events, ratings, read_output_lines

TRAIN = [("u", "a", 5.0), ("u", "b", 4.0), ("v", "a", 2.0), ("v", "b", 1.0)]
DAY_1, DAY_2 = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source directory, (re)starts the query and waits for it to finish."""

    def run(start_query, rows, build_df=events, read_stream=arriving_events):
        if rows:
            build_df(spark, rows).write.mode("append").parquet(str(tmp_path / "inbox"))
        start_query(read_stream(spark, str(tmp_path / "inbox"))).awaitTermination()

    return run


def test_respondent_report_is_published_after_each_batch(deliver, store):
    start_query = partial(survey.keep_respondent_counts, store=store)
    deliver(start_query, [("A", "NA")], answers, arriving_answers)
    assert read_output_lines(Path(store.path, "report")) == ["Total,0"]
    deliver(
        start_query,
        [("A,B", "1"), ("", "1"), ("Total", "x")],
        answers,
        arriving_answers,
    )
    deliver(start_query, [("AB", "2"), (None, "2")], answers, arriving_answers)
    assert read_output_lines(Path(store.path, "report")) == [
        "Total,5",
        "null,2",
        "AB,2",
        "Total,1",
    ]


def test_salary_stats_preserve_sums_beyond_64_bits_across_restart(
    deliver, store, configure
):
    configure(
        {
            name: value
            for name, value in RECOMMENDED_SETTINGS.items()
            if ".streaming." in name
        }
    )
    start_query = partial(survey.keep_salary_stats, store=store)
    max_long = 2**63 - 1
    deliver(
        start_query,
        [("big", str(max_long)), (None, "1"), ("still", "3"), ("junk", "x")],
        answers,
        arriving_answers,
    )
    deliver(
        start_query,
        [("big", str(max_long)), (None, "1"), (None, "00")],
        answers,
        arriving_answers,
    )
    expected = [
        ("big", 2, max_long, max_long, float(max_long)),
        (None, 3, 0, 1, 0.67),
        ("still", 1, 3, 3, 3.0),
    ]
    assert_rows_equal(store.read(survey.SALARY_STATS), expected)


@pytest.mark.parametrize("marker_written", [False, True])
def test_event_log_recovers_from_failure_before_or_after_commit(
    deliver, store, monkeypatch, marker_written
):
    create_text = filesystem.create_text

    def failing_create_text(*args):
        if marker_written:
            create_text(*args)
        raise OSError("stopped")

    start_query = partial(feed.keep_event_log, store=store)
    first_batch = [
        make_event(2, "u", "a", None, 30, "remove", delay_hours=24),
        make_event(3, "u", "a", 1.0, kind="SET"),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(filesystem, "create_text", failing_create_text)
        deliver(start_query, first_batch * 2)
    deliver(start_query, [*first_batch, make_event(1, "u", "a", 4.0, delay_hours=9000)])

    expected = [
        (1, "u", "a", 4.0, "set", DAY_1, True),
        (2, "u", "a", None, "remove", DAY_2, False),
    ]
    assert_rows_equal(store.read(feed.EVENT_LOG), expected)
    assert_rows_equal(
        store.read(INVALID_EVENTS).select("event_id", "reason"), [(3, "unknown_kind")]
    )
    partition_dirs = {
        path.name for path in Path(store.path).glob("events/*/rated_on=*")
    }
    assert partition_dirs == {f"rated_on={DAY_1}", f"rated_on={DAY_2}"}


def test_item_means_handle_updates_deletes_and_stale_events(deliver, store):
    start_query = partial(feed.keep_item_means, store=store)
    first_batch = [
        make_event(1, "u", "a", 1.0, 1),
        make_event(2, "v", "a", 2.0, 1),
        make_event(3, "u", "gone", 5.0, 1),
    ]
    deliver(
        start_query,
        [
            *first_batch,
            make_event(4, "u", "absurd", 1e300, 1),
            make_event(5, "v", "absurd", 3.0, 1),
        ],
    )
    delete_event = make_event(7, "u", "gone", None, 2, "remove")
    deliver(
        start_query,
        [
            make_event(6, "u", "a", 5.0, 2),
            delete_event,
            make_event(8, "u", "absurd", 4.0, 2),
        ],
    )
    deliver(start_query, [*first_batch, make_event(9, "u", "gone", 2.0, 0)])
    assert_rows_equal(
        store.read(feed.ITEM_MEANS).drop("total"), [("a", 2, 3.5), ("absurd", 2, 3.5)]
    )


def test_late_event_updates_threshold_crossing(spark, deliver, store):
    train_means = RatingMeans.of(ratings(spark, TRAIN))
    start_query = partial(
        feed.keep_support_crossings, trained=train_means, store=store, thresholds=(1, 3)
    )
    deliver(
        start_query,
        [make_event(event_id, "new", "a", 3.0) for event_id in (20, 20, 30)],
    )
    assert_rows_equal(
        store.read(feed.THRESHOLD_CROSSINGS),
        [(1, "user", "new", 0, 30), (3, "item", "a", 2, 30)],
    )
    deliver(
        start_query,
        [make_event(event_id, "new", "a", 3.0) for event_id in (10, 20, 40, 50)],
    )
    expected = [
        (1, "user", "new", 0, 20),
        (3, "user", "new", 0, 40),
        (3, "item", "a", 2, 20),
    ]
    assert_rows_equal(store.read(feed.THRESHOLD_CROSSINGS), expected)


def test_bucketed_state_tracks_threshold_crossings_per_id(spark, deliver, store):
    train_means = RatingMeans.of(ratings(spark, TRAIN))
    queries = []

    def start_query(events_df):
        queries.append(
            feed.keep_support_crossings(
                events_df, train_means, store, thresholds=(1,), buckets=3
            )
        )
        return queries[-1]

    base_id = 2**60
    deliver(
        start_query,
        [
            make_event(base_id + offset + n, f"new{n}", f"item{n}", 3.0)
            for n in range(50)
            for offset in (100, 200, 300)
        ],
    )
    deliver(
        start_query,
        [
            make_event(base_id + offset + n, f"new{n}", f"item{n}", 3.0)
            for n in range(20)
            for offset in (0, 100)
        ],
    )
    assert queries[-1].lastProgress["stateOperators"][0]["numRowsTotal"] == 6
    expected = [
        (1, kind, f"{prefix}{n}", 0, base_id + n + (100 if n < 20 else 200))
        for kind, prefix in (("user", "new"), ("item", "item"))
        for n in range(50)
    ]
    assert sorted(map(tuple, store.read(feed.THRESHOLD_CROSSINGS).collect())) == sorted(
        expected
    )


def test_batches_do_not_scan_pair_or_event_history(
    spark, deliver, store, tmp_path, monkeypatch
):
    scanned, original_scan = set(), Store._scan
    monkeypatch.setattr(
        Store,
        "_scan",
        lambda self, table, *args: scanned.add(table)
        or original_scan(self, table, *args),
    )
    crossings_store = Store(spark, str(tmp_path / "crossings"))
    train_means = RatingMeans.of(ratings(spark, TRAIN))
    invalid = make_event(9, "u", "a", math.inf, hour=5e6), make_event(
        10, None, "a", None
    )
    for i in (1, 2):
        deliver(
            partial(feed.keep_item_means, store=store),
            [make_event(i, "u", "a", i / 3), *invalid] * 2,
        )
        deliver(
            partial(
                feed.keep_support_crossings, trained=train_means, store=crossings_store
            ),
            [],
        )
    assert scanned == {feed.ITEM_MEANS}
    assert_rows_equal(store.read(feed.ITEM_MEANS).drop("total"), [("a", 1, 2 / 3)])
    assert_rows_equal(
        store.read(INVALID_EVENTS),
        [(*invalid[0], "bad_rating"), (*invalid[1], "missing_id")],
    )
    assert_rows_equal(
        crossings_store.read(feed.THRESHOLD_CROSSINGS),
        [(3, "user", "u", 2, 2), (3, "item", "a", 2, 2)],
    )


def test_daily_error_counts_late_events_separately(spark, deliver, store):
    start_query = partial(
        scoring.keep_daily_error,
        means=RatingMeans.of(ratings(spark, TRAIN)),
        store=store,
    )
    first_batch = [
        make_event(1, "x", "a", 4.5),
        make_event(2, "u", "a", 1.0, hour=24, delay_hours=25),
    ]
    deliver(start_query, first_batch)
    deliver(
        start_query,
        [*first_batch, make_event(3, "u", "z", 2.5), make_event(4, "x", "z", 3.0)],
    )
    assert_rows_equal(
        scoring.daily_error(store),
        [(DAY_1, 3, 0, math.sqrt(5 / 3), 1.0), (DAY_2, 0, 1, None, None)],
    )


def test_saved_item_model_scores_each_event_exactly_once(
    spark, deliver, store, tmp_path
):
    model_store = Store(spark, str(tmp_path / "model"))
    save_item_model(ItemModel.fit(ratings(spark, TRAIN), threshold=1), model_store)
    start_query = partial(scoring.keep_item_predictions, model=model_store, store=store)
    first_batch = [
        make_event(1, "u", "a", 1.0),
        make_event(2, "u", "a", None, kind="remove"),
    ]
    deliver(start_query, first_batch)
    deliver(start_query, [*first_batch, make_event(3, "x", "b", 1.0)])
    predictions = store.read(scoring.ITEM_PREDICTIONS).select(
        "event_id", "segment", "prediction"
    )
    assert_rows_equal(predictions, [(1, "warm", 4.5), (3, "new_user", 2.5)])


def test_retrained_model_is_swapped_into_the_running_stream(spark, store, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    scorer = scoring.RefreshingFactorScorer(
        ratings(spark, TRAIN), store, 0.4, 1, AlsSettings(iterations=2)
    )
    query = scorer.start(
        arriving_events(spark, str(input_dir)), every="100 milliseconds"
    )
    try:
        for i in range(3):
            events(spark, [make_event(i, "new", "a", 4.0)]).coalesce(1).write.mode(
                "append"
            ).parquet(str(input_dir))
            query.processAllAvailable()
            scorer.await_training()
    finally:
        query.stop()
    predictions = store.read(scoring.FACTOR_PREDICTIONS).select(
        "event_id", "model_version", "segment"
    )
    assert_rows_equal(
        predictions, [(0, 1, "new_user"), (1, 1, "new_user"), (2, 2, "warm")]
    )
    assert scorer.models.labels() == ["4", "6"]
