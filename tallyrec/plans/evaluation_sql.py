"""What the queries of :mod:`tallyrec.plans.evaluation` return, in DuckDB's SQL."""

from tallyrec.plans.common_sql import ERROR_BUCKETS, NEIGHBOURS_CTES, RATINGS_CTES

ITEM_BASED_CF_REPORT = f"""{NEIGHBOURS_CTES},
scored AS (SELECT 'train' AS history, * FROM item_scored UNION ALL SELECT 'test', * FROM item_scored_from_test)
SELECT history, count(prediction) AS n_scored, sqrt(avg((rating - prediction) ** 2)) AS rmse, {ERROR_BUCKETS}
FROM (SELECT unnest(['train', 'test']) AS history) LEFT JOIN scored USING (history) GROUP BY history"""

ITEM_CF_ERROR_BY_SEGMENT = f"""{NEIGHBOURS_CTES}
SELECT segment, rating, count(*) AS n, avg(prediction) AS mean_prediction,
       sqrt(avg((rating - prediction) ** 2)) AS rmse, avg(abs(rating - prediction)) AS mae
FROM item_scored GROUP BY ALL"""

ITEM_CF_RANKING_QUALITY = f"""{NEIGHBOURS_CTES},
targets AS (
    SELECT user_id, item_id, avg(rating) AS gain, round(max(prediction), 9) AS score
    FROM item_scored WHERE segment = 'warm' GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS given,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS best
    FROM targets
)
SELECT user_id, count(*) AS n_targets,
       sum(gain / log2(given + 1)) FILTER (given <= 5)
           / nullif(sum(gain / log2(best + 1)) FILTER (best <= 5), 0) AS ndcg
FROM placed GROUP BY user_id HAVING n_targets >= 2"""

MEAN_BASELINE_ERRORS = f"""{RATINGS_CTES},
scored AS (
    SELECT unnest(['overall', 'user', 'item']) AS predictor, rating,
           unnest([overall_mean, coalesce(user_mean, overall_mean), coalesce(item_mean, overall_mean)]) AS prediction
    FROM test_means
)
SELECT predictor, count(prediction) AS n_scored, sqrt(avg((rating - prediction) ** 2)) AS rmse,
       avg(abs(rating - prediction)) AS mae, {ERROR_BUCKETS}
FROM (SELECT unnest(['overall', 'user', 'item']) AS predictor) LEFT JOIN scored USING (predictor) GROUP BY predictor"""

_BIAS_ITERATION_CTES = ",".join(f"""
items_{iteration} AS MATERIALIZED (
    SELECT item_id, sum(excess - b) / (count(*) + 5) AS b FROM centred JOIN users_{iteration - 1} USING (user_id)
    GROUP BY item_id
),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(excess - b) / (count(*) + 5) AS b FROM centred JOIN items_{iteration} USING (item_id)
    GROUP BY user_id
)""" for iteration in range(1, 11))

BIAS_BASELINE = f"""{RATINGS_CTES},
centred AS (SELECT user_id, item_id, rating - avg(rating) OVER () AS excess FROM train),
users_0 AS (SELECT user_id, 0 AS b FROM users), {_BIAS_ITERATION_CTES}
SELECT user_id, item_id, rating,
       CASE WHEN overall_mean IS NOT NULL
            THEN least(5, greatest(1, overall_mean + coalesce(u.b, 0) + coalesce(i.b, 0))) END AS prediction
FROM test_means LEFT JOIN users_10 u USING (user_id) LEFT JOIN items_10 i USING (item_id)"""

FALLBACK_MONTHLY_BACKTEST = f"""{RATINGS_CTES},
dated AS (SELECT *, date_trunc('month', rated_at)::DATE AS month_start FROM new_ratings WHERE rated_at IS NOT NULL),
history AS (
    SELECT m.month_start, user_id, item_id, rating
    FROM (SELECT DISTINCT month_start FROM dated) m
    JOIN (FROM dated UNION ALL BY NAME FROM train) r ON coalesce(r.month_start < m.month_start, true)
),
by_item AS (SELECT month_start, item_id, avg(rating) AS i FROM history GROUP BY ALL),
by_user AS (SELECT month_start, user_id, avg(rating) AS u FROM history GROUP BY ALL),
overall AS (SELECT month_start, avg(rating) AS o FROM history GROUP BY ALL)
SELECT month_start, count(i) AS n_by_item, count(u) FILTER (i IS NULL) AS n_by_user,
       count(*) FILTER (i IS NULL AND u IS NULL) AS n_overall, sqrt(avg((rating - coalesce(i, u, o)) ** 2)) AS rmse
FROM dated LEFT JOIN by_item USING (month_start, item_id) LEFT JOIN by_user USING (month_start, user_id)
LEFT JOIN overall USING (month_start) GROUP BY month_start"""
