"""What the queries of :mod:`tallyrec.plans.rating_steps` return, in DuckDB's SQL."""

from tallyrec.plans.common_sql import ERROR_BUCKET, NEIGHBOURS_CTES, RATINGS_CTES

DROP_HEADER_ROWS = """
SELECT line_id, file_name, raw_line FROM rating_lines
QUALIFY raw_line <> ''
    AND raw_line IS DISTINCT FROM first_value(raw_line) OVER (PARTITION BY file_name ORDER BY line_id)"""

UNION_ROWS = f"{RATINGS_CTES} FROM train UNION ALL FROM test"

INTERSECT_ROWS = f"{RATINGS_CTES} FROM test INTERSECT FROM train"

SUBTRACT_ROWS = f"{RATINGS_CTES} SELECT * FROM train ANTI JOIN test USING (user_id, item_id, rating)"

MEAN_BY = f"""{RATINGS_CTES}
SELECT item_id, count(*) AS n, sum(rating) AS total, avg(rating) AS mean_rating FROM train GROUP BY item_id"""

GLOBAL_MEAN = (
    f"{RATINGS_CTES} SELECT count(*) AS n, avg(rating) AS mean_rating FROM train"
)

LOW_SUPPORT_KEYS = f"{RATINGS_CTES} SELECT kind, id, count(*) AS n FROM by_kind GROUP BY kind, id HAVING n <= 3"

UNSEEN_ROWS = f"{RATINGS_CTES} SELECT * FROM test ANTI JOIN kept USING (user_id)"

COLD_START_SEGMENTS = (
    f"{RATINGS_CTES} SELECT user_id, item_id, rating, segment FROM segmented"
)

ATTACH_MEAN = f"{RATINGS_CTES} SELECT * FROM test_means"

_ITEM_INDEX_CTES = f"""{RATINGS_CTES},
numbers AS (SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::INTEGER AS idx FROM items)"""

ID_DICTIONARY = f"{_ITEM_INDEX_CTES} SELECT * FROM numbers"

ENCODE_IDS = f"{_ITEM_INDEX_CTES} SELECT user_id, idx AS item_idx, rating FROM test JOIN numbers USING (item_id)"

DECODE_IDS = f"{_ITEM_INDEX_CTES} SELECT item_id, user_id, idx AS item_idx, rating FROM test JOIN numbers USING (item_id)"

_INFLUENTIAL_PAIRS_CTES = f"""{NEIGHBOURS_CTES},
telling AS (
    SELECT DISTINCT least(item_id, neighbour_id) AS item_i, greatest(item_id, neighbour_id) AS item_j
    FROM neighbours WHERE round(weight, 9) <> 0
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY abs(round(weight, 9)) DESC, neighbour_id) <= 3
),
centred AS (
    SELECT *, x - mean_i AS d_i, y - mean_j AS d_j
    FROM telling JOIN pairings USING (item_i, item_j) JOIN weights USING (item_i, item_j)
)"""

CO_RATING_PAIRS = f"""{_INFLUENTIAL_PAIRS_CTES}
SELECT item_i, item_j, count(DISTINCT user_id) AS n_shared, count(*)::DOUBLE AS pairings, sum(x) AS sum_x,
       sum(y) AS sum_y, sum(x * x) AS sum_xx, sum(y * y) AS sum_yy, sum(x * y) AS sum_xy
FROM centred GROUP BY ALL"""

PAIR_MEANS = f"{_INFLUENTIAL_PAIRS_CTES} SELECT DISTINCT item_i, item_j, mean_i, mean_j FROM centred"

CENTER_PAIRS = f"{_INFLUENTIAL_PAIRS_CTES} SELECT item_i, item_j, d_i, d_j, count(*) AS n_pairings FROM centred GROUP BY ALL"

PAIR_MOMENTS = f"""{_INFLUENTIAL_PAIRS_CTES}
SELECT item_i, item_j, sum(d_i * d_j) AS s_ij, sum(d_i * d_i) AS s_ii, sum(d_j * d_j) AS s_jj
FROM centred GROUP BY ALL"""

SAFE_RATIO = f"""{NEIGHBOURS_CTES}
SELECT user_id, item_id, coalesce(sum(total * weight) / sum(n * abs(weight)), 1) AS average
FROM (SELECT DISTINCT user_id, item_id FROM warm) LEFT JOIN neighbours USING (user_id, item_id) GROUP BY ALL"""

NEIGHBOUR_RATINGS = f"{NEIGHBOURS_CTES} SELECT * FROM neighbours"

WEIGHTED_SUMS = f"""{NEIGHBOURS_CTES}
SELECT user_id, item_id, sum(total * weight) AS numerator, sum(n * abs(weight)) AS denominator,
       sum(n)::BIGINT AS n_neighbours
FROM neighbours GROUP BY ALL"""

ITEM_PREDICT = f"{NEIGHBOURS_CTES} SELECT * EXCLUDE (segment) FROM item_scored WHERE segment = 'warm'"

CLAMP = f"{RATINGS_CTES} SELECT *, least(5, greatest(1, rating)) AS on_scale FROM train"

ATTACH_ACTUALS = f"{RATINGS_CTES} SELECT * FROM mean_scored"

RESIDUALS = f"""{RATINGS_CTES}
SELECT *, rating - prediction AS error, (rating - prediction) ** 2 AS squared_error,
       abs(rating - prediction) AS absolute_error
FROM mean_scored"""

RMSE = f"{RATINGS_CTES} SELECT avg((rating - prediction) ** 2) AS mse, sqrt(mse) AS rmse FROM mean_scored"

ERROR_HISTOGRAM = f"""{RATINGS_CTES}
SELECT bucket, '>= ' || bucket || if(bucket < 4, ' and < ' || bucket + 1, '') AS label, count(prediction) AS n
FROM (SELECT unnest([0, 1, 2, 3, 4]) AS bucket) LEFT JOIN mean_scored ON {ERROR_BUCKET} = bucket GROUP BY bucket"""

COVERAGE = f"""{RATINGS_CTES}
SELECT count(prediction) AS n_scored, (SELECT count(*) FROM test) AS n_test, 0::BIGINT AS n_mismatched
FROM mean_scored"""

SORT_PREDICTIONS = f"{RATINGS_CTES} SELECT user_id, item_id, prediction FROM mean_scored ORDER BY user_id, item_id"

WRITE_PREDICTIONS = f"{RATINGS_CTES} SELECT user_id || ', ' || item_id AS pair, prediction FROM mean_scored"
