"""Shared DuckDB common table expressions (CTEs) for the reference SQL queries.

They favour the most direct form of each definition over performance, so that they verify the Spark plans
independently rather than mirror them. DuckDB evaluates only the CTEs that a statement references.
"""

SURVEY_CTES = r"""
WITH answers AS (
    SELECT respondent, currency, nullif(country, '') AS raw_country, replace(raw_country, ',', '') AS country,
           nullif(salary, '') AS salary, replace(nullif(salary, ''), ',', '') AS amount,
           nullif(salary_type, '') AS salary_type,
           CASE salary_type WHEN 'Monthly' THEN 12 WHEN 'Weekly' THEN 52 ELSE 1 END AS payments,
           CASE WHEN payments > 1 THEN salary_type ELSE 'Yearly' END AS pay_period,
           struct_pack(respondent, country, salary, salary_type) AS as_given
    FROM survey_responses
),
digits AS (
    SELECT *, regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS is_decimal,
           try_cast(replace(amount, '.', '') AS HUGEINT) AS unscaled,
           try_cast('1' || repeat('0', length(split_part(amount, '.', 2))) AS HUGEINT) AS scale
    FROM answers
),
cleaned AS (
    SELECT *, CASE WHEN is_decimal THEN try_cast(unscaled * payments // scale AS BIGINT) END AS yearly_amount,
           CASE WHEN is_decimal THEN try_cast(unscaled // scale AS INTEGER) END AS whole_amount,
           CASE WHEN amount <> '0' THEN yearly_amount END AS pay
    FROM digits
),
stated AS (SELECT * FROM cleaned WHERE salary NOT IN ('NA', '0')),
pays AS (SELECT * FROM cleaned WHERE pay IS NOT NULL),
ranked_pays AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY pay) AS place,
           count(*) OVER (PARTITION BY country) AS n
    FROM pays
),
country_rows AS (
    SELECT raw_country AS country, count(*) AS n, sum(n) OVER ()::BIGINT AS total,
           sum(n) OVER (ORDER BY raw_country NULLS FIRST)::BIGINT AS rows_through
    FROM stated GROUP BY raw_country
),
counts_with_total AS (
    SELECT false AS is_total, country, count(*) AS n FROM stated GROUP BY country
    UNION ALL SELECT true, 'Total', count(*) FROM stated
)"""

PAY_RANGE_AND_MEAN = """min(pay) AS min_salary, max(pay) AS max_salary,
    sign(sum(pay)) * ((abs(sum(pay)) * 200 + count(pay)) // (count(pay) * 2)) / 100 AS mean_salary"""

PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) AND abs(corr(x, y)) > 1e-12 THEN corr(x, y) ELSE 0 END"


def _build_ratings_ctes(threshold: int) -> str:
    return f"""
WITH RECURSIVE train AS (
    SELECT * FROM ratings_train WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
),
test AS (
    SELECT * FROM ratings_test WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)
),
events AS (SELECT DISTINCT * FROM rating_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
new_ratings AS (SELECT * FROM events WHERE event_kind = 'set' AND isfinite(rating)),
usable_events AS (
    SELECT *, rated_at::DATE AS rated_on, arrived_at > rated_at + INTERVAL 24 HOUR AS is_late FROM events
    WHERE rated_at IS NOT NULL AND (event_kind = 'remove' OR (event_kind = 'set' AND isfinite(rating)))
),
deciding_events AS (
    SELECT * FROM usable_events
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) = 1
),
users AS (SELECT user_id, count(*) AS user_rows, avg(rating) AS user_mean FROM train GROUP BY ALL),
items AS (SELECT item_id, count(*) AS item_rows, avg(rating) AS item_mean FROM train GROUP BY ALL),
supported AS (SELECT * FROM train JOIN users USING (user_id) JOIN items USING (item_id)),
kept AS (SELECT * FROM supported WHERE user_rows > {threshold} AND item_rows > {threshold}),
by_kind AS (
    SELECT 'user' AS kind, user_id AS id, rating, least(user_rows, item_rows) > {threshold} AS is_kept FROM supported
    UNION ALL SELECT 'item', item_id, rating, least(user_rows, item_rows) > {threshold} FROM supported
),
test_means AS (
    SELECT test.*, user_mean, item_mean, (SELECT avg(rating) FROM train) AS overall_mean
    FROM test LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)
),
mean_scored AS (
    SELECT user_id, item_id, rating, coalesce(item_mean, user_mean, overall_mean) AS prediction FROM test_means
),
segmented AS ({build_segments_sql("test")}),
warm AS (SELECT user_id, item_id, rating FROM segmented WHERE segment = 'warm')"""


def build_segments_sql(table: str) -> str:
    """Build SQL that adds the cold-start segment and its unpruned mean fallback to each row of ``table``."""
    return f"""
    SELECT r.*, CASE segment WHEN 'new_user' THEN item_mean WHEN 'new_item' THEN user_mean
                     WHEN 'new_both' THEN (SELECT avg(rating) FROM train) END AS fallback
    FROM (
        SELECT *, CASE WHEN user_id IN (SELECT user_id FROM kept)
                  THEN CASE WHEN item_id IN (SELECT item_id FROM kept) THEN 'warm' ELSE 'new_item' END
                  ELSE CASE WHEN item_id IN (SELECT item_id FROM kept) THEN 'new_user' ELSE 'new_both' END
                  END AS segment
        FROM {table}
    ) r LEFT JOIN users USING (user_id) LEFT JOIN items USING (item_id)"""


def build_item_scores_sql(segmented_table: str, history_table: str) -> str:
    """Build SQL that adds item-based predictions to ``segmented_table`` using the ratings in ``history_table``."""
    return f"""
    SELECT s.* EXCLUDE (fallback),
           CASE WHEN segment = 'warm' THEN least(5, greatest(1, coalesce(average, 1))) ELSE fallback END AS prediction
    FROM {segmented_table} s LEFT JOIN (
        SELECT t.user_id, t.item_id, sum(h.rating * weight) / nullif(sum(abs(weight)), 0) AS average
        FROM (SELECT DISTINCT user_id, item_id FROM {segmented_table} WHERE segment = 'warm') t
        JOIN {history_table} h USING (user_id) JOIN weights ON item_i = t.item_id AND item_j = h.item_id
        GROUP BY ALL
    ) USING (user_id, item_id)"""


RATINGS_CTES = _build_ratings_ctes(3)

NEIGHBOURS_CTES = f"""{_build_ratings_ctes(70)},
pairings AS (
    SELECT user_id, a.item_id AS item_i, b.item_id AS item_j, a.rating AS x, b.rating AS y
    FROM kept a JOIN kept b USING (user_id)
),
weights AS (
    SELECT item_i, item_j, count(*) AS n_common, avg(x) AS mean_i, avg(y) AS mean_j, {PEARSON} AS weight
    FROM pairings GROUP BY ALL
),
rounded_weights AS (SELECT item_i, item_j, n_common, round(weight, 9) AS weight FROM weights),
neighbours AS (
    SELECT t.user_id, t.item_id, h.item_id AS neighbour_id, count(*) AS n, sum(h.rating) AS total, weight
    FROM (SELECT DISTINCT user_id, item_id FROM warm) t
    JOIN kept h USING (user_id) JOIN weights ON item_i = t.item_id AND item_j = h.item_id
    WHERE weight <> 0 GROUP BY ALL
),
item_scored AS ({build_item_scores_sql("segmented", "kept")}),
item_scored_from_test AS ({build_item_scores_sql("segmented", "warm")}),
peers AS (
    SELECT user_id, neighbour_id, round({PEARSON}, 9) AS weight, count(DISTINCT item_id) AS n_shared
    FROM (
        SELECT item_id, a.user_id, b.user_id AS neighbour_id, a.rating AS x, b.rating AS y
        FROM kept a JOIN kept b USING (item_id) WHERE a.user_id <> b.user_id
    )
    GROUP BY ALL HAVING weight > 0 AND n_shared >= 5
)"""

ERROR_BUCKET = "least(4, floor(round(abs(rating - prediction), 9)))"

ERROR_BUCKETS = ", ".join(
    f"count(prediction) FILTER ({ERROR_BUCKET} = {bucket}) AS err_{bucket}"
    for bucket in range(5)
)
