"""What the queries of :mod:`tallyrec.plans.ratings` return, in DuckDB's SQL."""

from tallyrec.plans.common_sql import NEIGHBOURS_CTES, RATINGS_CTES

RATING_TABLE_AUDIT = """
WITH tagged AS (
    SELECT *, coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating), false) AS usable
    FROM (
        SELECT unnest(['train', 'both']) AS dataset, * FROM ratings_train
        UNION ALL SELECT unnest(['test', 'both']), * FROM ratings_test
    )
),
paired AS (
    SELECT *, count(*) OVER pair AS copies, count(DISTINCT rating) OVER pair AS ratings
    FROM tagged WINDOW pair AS (PARTITION BY dataset, usable, user_id, item_id)
)
SELECT dataset, count(usable) AS n_rows,
       count(*) FILTER (NOT usable) AS n_unusable,
       count(*) FILTER (usable AND rating NOT BETWEEN 1 AND 5) AS n_off_scale,
       count(DISTINCT user_id) FILTER (usable) AS n_users,
       count(DISTINCT item_id) FILTER (usable) AS n_items,
       count(DISTINCT (user_id, item_id)) FILTER (usable) AS n_pairs,
       count(DISTINCT (user_id, item_id)) FILTER (usable AND copies > 1) AS n_repeated_pairs,
       count(DISTINCT (user_id, item_id)) FILTER (usable AND ratings > 1) AS n_conflicting_pairs
FROM (SELECT unnest(['train', 'test', 'both']) AS dataset) LEFT JOIN paired USING (dataset) GROUP BY dataset"""

TRAIN_TEST_OVERLAP = f"""{RATINGS_CTES},
trained AS (SELECT user_id, item_id, list(rating) AS ratings FROM train GROUP BY ALL)
SELECT user_id, item_id, len(ratings) AS n_train, count(*) AS n_test,
       count(*) FILTER (list_contains(ratings, rating)) AS n_identical,
       list_sort(list_intersect(ratings, list(rating))) AS shared_ratings
FROM test JOIN trained USING (user_id, item_id) GROUP BY user_id, item_id, ratings"""

SUBTRACT_TRAINING_ROWS = f"{RATINGS_CTES} SELECT * FROM test ANTI JOIN train USING (user_id, item_id, rating)"

RATING_DEGREE_PROFILE = f"""{RATINGS_CTES},
degrees AS (SELECT *, count(*) OVER (PARTITION BY kind, id) AS degree FROM by_kind),
bands AS (
    SELECT kind, pow(2, floor(log2(degree)))::BIGINT AS degree_from, count(DISTINCT id) AS n_ids,
           count(*) AS n_rows, max(degree) AS max_degree, avg(rating) AS mean_rating
    FROM degrees GROUP BY ALL
)
SELECT *, sum(n_rows) OVER (PARTITION BY kind ORDER BY degree_from DESC) / (SELECT count(*) FROM train) AS share_from
FROM bands"""

SUPPORT_THRESHOLD_SWEEP = f"""{RATINGS_CTES},
thresholds AS (SELECT unnest([0, 1, 3, 10, 20, 40, 70, 100]) AS threshold),
survivors AS (SELECT * FROM thresholds JOIN supported ON least(user_rows, item_rows) > threshold),
kept_users AS (SELECT threshold, user_id, count(*) AS n, true AS has_user FROM survivors GROUP BY ALL),
kept_items AS (SELECT DISTINCT threshold, item_id, true AS has_item FROM survivors),
tested AS (
    SELECT threshold, coalesce(has_user, false) AS has_user, coalesce(has_item, false) AS has_item
    FROM (SELECT *, unnest((SELECT list(threshold) FROM thresholds)) AS threshold FROM test)
    LEFT JOIN kept_users USING (threshold, user_id) LEFT JOIN kept_items USING (threshold, item_id)
)
SELECT threshold,
       (SELECT count(*) FROM survivors WHERE threshold = t.threshold) AS kept_rows,
       (SELECT count(*) FROM kept_users WHERE threshold = t.threshold) AS n_users,
       (SELECT count(*) FROM kept_items WHERE threshold = t.threshold) AS n_items,
       (SELECT coalesce(sum(n * n), 0)::BIGINT FROM kept_users WHERE threshold = t.threshold) AS n_pairings,
       count(*) FILTER (has_user AND has_item) AS n_warm,
       count(*) FILTER (NOT has_user AND has_item) AS n_new_user,
       count(*) FILTER (has_user AND NOT has_item) AS n_new_item,
       count(*) FILTER (NOT has_user AND NOT has_item) AS n_new_both
FROM thresholds t LEFT JOIN tested USING (threshold) GROUP BY threshold"""

PRUNE_BY_SUPPORT = f"""{RATINGS_CTES}
SELECT user_id, item_id, rating, user_rows, item_rows, user_rows > 70 AND item_rows > 70 AS kept_at_70 FROM kept"""

ENCODE_RATINGS = f"""{RATINGS_CTES}
SELECT user_id, item_id, (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_idx,
       (dense_rank() OVER (ORDER BY item_id) - 1)::INTEGER AS item_idx, rating
FROM kept"""

RATING_MEANS = f"""{RATINGS_CTES}
SELECT kind, id, count(*) AS n, avg(rating) AS mean_rating,
       count(*) FILTER (is_kept) AS n_kept, avg(rating) FILTER (is_kept) AS mean_kept
FROM by_kind GROUP BY kind, id
UNION ALL
SELECT 'all', NULL, count(*), avg(rating), (SELECT count(*) FROM kept), (SELECT avg(rating) FROM kept) FROM train"""

COLD_START_KEYS = f"""{RATINGS_CTES},
cold AS (
    SELECT 'user' AS kind, user_id AS id, count(*) AS test_rows, coalesce(max(user_rows), 0) AS train_rows
    FROM test ANTI JOIN kept USING (user_id) LEFT JOIN users USING (user_id) GROUP BY user_id
    UNION ALL
    SELECT 'item', item_id, count(*), coalesce(max(item_rows), 0)
    FROM test ANTI JOIN kept USING (item_id) LEFT JOIN items USING (item_id) GROUP BY item_id
)
SELECT *, CASE WHEN train_rows = 0 THEN 'unseen' WHEN train_rows <= 3 THEN 'low_support' ELSE 'orphaned' END AS reason
FROM cold"""

COLD_START_FALLBACK = f"""{NEIGHBOURS_CTES}
SELECT user_id, item_id, rating, segment,
       CASE segment WHEN 'new_user' THEN (SELECT avg(rating) FROM kept WHERE item_id = s.item_id)
                    WHEN 'new_item' THEN (SELECT avg(rating) FROM kept WHERE user_id = s.user_id)
                    ELSE (SELECT avg(rating) FROM kept) END AS pruned_mean,
       fallback AS unpruned_mean
FROM segmented s WHERE segment <> 'warm'"""
