"""Incremental jobs produce the same tables regardless of input batching, ordering or replays."""

from collections import Counter

import pytest

from tallyrec.jobs import rating_table, similarity_table, training_data
from tallyrec.operators import similarity
from tallyrec.operators.dictionary import id_dictionary
from tests.comparison import assert_rows_equal
from tests.samples import make_event, events, pairings, pearson, random_ratings, ratings
from tests.test_list_shuffles import capture_shuffle_counts
from tests.test_placement import NO_BROADCAST_CONF

NEWER_EVENTS = [
    make_event(5, "u", "removed", None, hour=5, kind="remove"),
    make_event(7, "u", "tied", 2.0, hour=1),
    make_event(8, "u", "kept", None, hour=9),
    make_event(9, "v", "never rated", 3.0, kind="remove"),
]
OLDER_EVENTS = [
    make_event(6, "u", "removed", 5.0, hour=4),
    make_event(1, "u", "tied", 1.0, hour=1),
    make_event(2, None, "x", 1.0),
]


@pytest.mark.parametrize(
    "batches",
    [(NEWER_EVENTS, OLDER_EVENTS, NEWER_EVENTS), (OLDER_EVENTS * 2 + NEWER_EVENTS,)],
)
def test_merge_events_is_idempotent_and_order_independent(spark, store, batches):
    rating_table.initialize_table(
        ratings(spark, [("u", "removed", 1.0), ("u", "kept", 1.0), ("u", "kept", 4.0)]),
        store,
    )
    for batch in batches:
        rating_table.merge_events(events(spark, batch), store)
    rating_table.initialize_table(ratings(spark, []), store)
    assert_rows_equal(
        rating_table.current_ratings(store),
        [("u", "kept", 2.5, None), ("u", "tied", 2.0, 7)],
    )
    quarantine_df = store.read(rating_table.INVALID_EVENTS).select("event_id", "reason")
    assert_rows_equal(quarantine_df, [(8, "bad_rating"), (2, "missing_id")])


def recompute_similarities(rows, threshold):
    user_counts = Counter(row[0] for row in rows)
    item_counts = Counter(row[1] for row in rows)
    filtered_rows = [
        row for row in rows if min(user_counts[row[0]], item_counts[row[1]]) > threshold
    ]
    return {
        pair: (len(co_ratings), pearson(co_ratings))
        for pair, co_ratings in pairings(filtered_rows).items()
        if pair[0] <= pair[1]
    }


def test_similarity_refresh_matches_full_rebuild(spark, store):
    train = random_ratings(6, users=14, items=12, rows=60)
    new_ratings = random_ratings(7, users=16, items=13, rows=16)
    new_events = [
        make_event(event_id, *row) for event_id, row in enumerate(new_ratings)
    ]
    similarity_table.build_similarity(ratings(spark, train), store, threshold=4)
    before = recompute_similarities(train, 4)
    for num_events in (8, 16, 16):
        changed_df = similarity_table.refresh_similarity(
            events(spark, new_events[:num_events] * 2), store
        )
        after = recompute_similarities(train + new_ratings[:num_events], 4)
        expected = [
            (*pair, before.get(pair, [0])[0], *stats)
            for pair, stats in after.items()
            if stats != before.get(pair)
        ]
        assert_rows_equal(changed_df, expected)
        before = after
    stored_df = store.read(similarity_table.SIMILARITY).select(
        "item_i", "item_j", "pairings", "weight"
    )
    assert_rows_equal(stored_df, [(*pair, *stats) for pair, stats in before.items()])
    assert before.keys() > recompute_similarities(train, 4).keys()


def test_refresh_does_not_shuffle_pruned_cells_or_unaffected_pairs(
    spark, store, monkeypatch, configure
):
    configure(NO_BROADCAST_CONF)
    train = [
        (f"{cluster}.{user}", f"{cluster}.{item}", 3.0)
        for cluster in range(10)
        for user in range(3)
        for item in range(12)
    ]
    low_support_ratings = [(f"rare{i}", "0.0", 1.0) for i in range(1000)]
    shuffle_counts = capture_shuffle_counts(monkeypatch, similarity_table)
    similarity_table.build_similarity(
        ratings(spark, train + low_support_ratings), store, threshold=2
    )
    assert max(shuffle_counts) == len(train)
    shuffle_counts = capture_shuffle_counts(monkeypatch, similarity)
    changed_df = similarity_table.refresh_similarity(
        events(spark, [make_event(1, "0.0", "0.5", 2.0)]), store
    )
    assert (
        changed_df.count() == 12
        and max(shuffle_counts) < store.read(similarity_table.SIMILARITY).count() / 10
    )


def test_extend_dictionaries_preserves_existing_ids(spark, store):
    training_data.extend_dictionaries(
        ratings(spark, [("m", "m", 1.0), ("z", "m", 1.0)]), store
    )
    expected = [
        ("user", "m", 0, 0),
        ("user", "z", 1, 0),
        ("user", "a", 2, 1),
        ("item", "m", 0, 0),
        ("item", "", 1, 1),
    ]
    for _ in range(2):
        entries_df = training_data.extend_dictionaries(
            ratings(spark, [("a", "m", 1.0), ("z", "", 1.0)]), store
        )
        assert_rows_equal(entries_df, expected)


def test_ids_are_dense_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    keys_df = spark.range(1000).selectExpr("format_string('%03d', id % 500) key")
    assert_rows_equal(
        id_dictionary(keys_df, "key", start=7), [(f"{i:03}", i + 7) for i in range(500)]
    )
