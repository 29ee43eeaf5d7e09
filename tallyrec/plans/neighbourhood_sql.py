"""What the queries of :mod:`tallyrec.plans.neighbourhood` return, in DuckDB's SQL."""

from tallyrec.plans.common_sql import NEIGHBOURS_CTES, RATINGS_CTES

ITEM_SIMILARITY = f"{NEIGHBOURS_CTES} SELECT * FROM weights"

ITEM_ADJUSTED_COSINE = f"""{NEIGHBOURS_CTES},
deviations AS (SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM kept)
SELECT a.item_id AS item_i, b.item_id AS item_j, count(*) AS n_common,
       coalesce(round(sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 0), 9), 0) AS weight
FROM deviations a JOIN deviations b USING (user_id) WHERE a.item_id < b.item_id GROUP BY ALL"""

ITEM_TOP_NEIGHBOURS = f"""{NEIGHBOURS_CTES}
SELECT item_i AS item_id,
       row_number() OVER (PARTITION BY item_i ORDER BY weight DESC, n_common DESC, item_j)::INTEGER AS place,
       item_j AS neighbour_id, weight, n_common
FROM rounded_weights WHERE item_i <> item_j AND n_common >= 5 AND weight > 0 QUALIFY place <= 10"""

SIMILAR_ITEM_GROUPS = f"""{NEIGHBOURS_CTES},
links AS MATERIALIZED (SELECT item_i, item_j FROM rounded_weights WHERE n_common >= 10 AND weight >= 0.8),
reachable(item_id, other_id) AS (
    SELECT item_id, item_id FROM kept
    UNION SELECT item_id, item_j FROM reachable JOIN links ON other_id = item_i
)
SELECT item_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY item_id"""

_SHARED_RATERS_CTES = f"""{RATINGS_CTES},
links AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS raters FROM (SELECT DISTINCT user_id, item_id FROM train)),
shared AS (
    SELECT a.item_id AS item_i, b.item_id AS item_j, a.raters AS raters_i, b.raters AS raters_j, count(*) AS n_shared
    FROM links a JOIN links b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL
)"""

ITEMS_ALSO_RATED = f"""{_SHARED_RATERS_CTES}
SELECT item_i AS item_id, row_number() OVER (PARTITION BY item_i ORDER BY n_shared DESC, item_j)::INTEGER AS place,
       item_j AS other_id, n_shared, n_shared / raters_i AS share
FROM shared WHERE n_shared >= 2 QUALIFY place <= 5"""

ITEM_OVERLAP = f"""{_SHARED_RATERS_CTES}
SELECT item_i, item_j, n_shared, n_shared / (raters_i + raters_j - n_shared) AS overlap
FROM shared WHERE item_i < item_j AND raters_i > 3 AND raters_j > 3 AND overlap >= 0.3"""

USER_TOP_NEIGHBOURS = f"""{NEIGHBOURS_CTES}
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, n_shared DESC, neighbour_id)::INTEGER AS place,
       neighbour_id, weight, n_shared
FROM peers QUALIFY place <= 10"""

USER_BASED_CF = f"""{NEIGHBOURS_CTES},
votes AS (
    SELECT t.user_id, t.item_id, count(*) AS n, least(5, greatest(1, sum(rating * weight) / sum(weight))) AS prediction
    FROM (SELECT DISTINCT user_id, item_id FROM warm) t
    JOIN peers USING (user_id) JOIN kept ON kept.user_id = neighbour_id AND kept.item_id = t.item_id
    GROUP BY ALL
)
SELECT warm.*, coalesce(n, 0) AS n_neighbours, prediction FROM warm LEFT JOIN votes USING (user_id, item_id)"""

ITEM_CF_NEAREST_K = f"""{NEIGHBOURS_CTES},
nearest AS (
    SELECT user_id, item_id, total / n AS stars, round(weight, 9) AS w
    FROM neighbours WHERE item_id <> neighbour_id AND w > 0
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY w DESC, neighbour_id) <= 20
),
votes AS (
    SELECT user_id, item_id, count(*) AS n, least(5, greatest(1, sum(stars * w) / sum(w))) AS prediction
    FROM nearest GROUP BY ALL
)
SELECT warm.*, coalesce(n, 0)::INTEGER AS n_neighbours, prediction FROM warm LEFT JOIN votes USING (user_id, item_id)"""

ITEM_CF_MEAN_CENTRED = f"""{NEIGHBOURS_CTES},
kept_means AS (SELECT item_id, avg(rating) AS m FROM kept GROUP BY ALL),
shifts AS (
    SELECT user_id, neighbours.item_id, sum((total - n * m) * weight) / sum(n * abs(weight)) AS shift
    FROM neighbours JOIN kept_means ON kept_means.item_id = neighbour_id
    WHERE neighbours.item_id <> neighbour_id GROUP BY ALL
)
SELECT warm.*, least(5, greatest(1, m + coalesce(shift, 0))) AS prediction
FROM warm JOIN kept_means USING (item_id) LEFT JOIN shifts USING (user_id, item_id)"""

PREDICTION_NEIGHBOURS = f"""{NEIGHBOURS_CTES}
SELECT user_id, item_id,
       row_number() OVER (PARTITION BY user_id, item_id ORDER BY abs(w) DESC, neighbour_id)::INTEGER AS place,
       neighbour_id, w AS weight, total / n AS neighbour_rating
FROM (SELECT *, round(weight, 9) AS w FROM neighbours) WHERE w <> 0 QUALIFY place <= 3"""

ITEM_CF_TOP_N = f"""{NEIGHBOURS_CTES},
lists AS (
    SELECT * FROM rounded_weights WHERE item_i <> item_j AND n_common >= 5 AND weight > 0
    QUALIFY row_number() OVER (PARTITION BY item_i ORDER BY weight DESC, item_j) <= 20
),
scores AS (
    SELECT user_id, item_j AS item_id, round(sum(rating * weight), 10) AS score
    FROM kept JOIN lists ON kept.item_id = item_i GROUP BY user_id, item_j
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS place, item_id, score
FROM scores ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 10"""

BEST_UNSEEN_ITEMS = f"""{RATINGS_CTES},
offers AS (SELECT * FROM (SELECT DISTINCT user_id FROM test) JOIN items ON item_rows > 70)
SELECT user_id,
       row_number() OVER (
           PARTITION BY user_id ORDER BY round(item_mean, 9) DESC, item_rows DESC, item_id
       )::INTEGER AS place,
       item_id, item_mean AS mean_rating, item_rows AS n_ratings
FROM offers ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 5"""
