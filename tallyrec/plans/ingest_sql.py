"""What the queries of :mod:`tallyrec.plans.ingest` return, in DuckDB's SQL."""

from tallyrec.plans.common_sql import NEIGHBOURS_CTES, PEARSON, RATINGS_CTES

READ_SURVEY = """
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*))+') THEN [
        nullif(if(field LIKE '"%', replace(substr(field, 2, length(field) - 2), '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || raw_line, ',("([^"]|"")*"|[^",]*)', 1)
    ] END AS fields
    FROM survey_lines
),
headed AS (
    SELECT *, first_value(raw_line) OVER file AS header, first_value(fields) OVER file AS names
    FROM split WINDOW file AS (PARTITION BY file_name ORDER BY line_id)
)
SELECT line_id, file_name,
       fields[list_position(names, 'Respondent')] AS respondent,
       fields[list_position(names, 'Country')] AS country,
       fields[list_position(names, 'Salary')] AS salary,
       fields[list_position(names, 'SalaryType')] AS salary_type
FROM headed WHERE raw_line <> '' AND raw_line IS DISTINCT FROM header AND fields IS NOT NULL"""

_RATING_LINES_CTES = r"""
WITH split AS (
    SELECT *, string_split(raw_line, ',') AS fields, trim(fields[3], ' ') AS stars,
           first_value(raw_line) OVER (PARTITION BY file_name ORDER BY line_id) AS header
    FROM rating_lines
),
classified AS (
    SELECT *, CASE WHEN coalesce(raw_line, '') = '' THEN 'blank'
                   WHEN raw_line = header THEN 'header'
                   WHEN len(fields) < 3 THEN 'short'
                   WHEN regexp_full_match(stars, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN 'loaded'
                   ELSE 'bad_rating' END AS status
    FROM split
)"""

READ_RATINGS = f"""{_RATING_LINES_CTES}
SELECT line_id, file_name, fields[1] AS user_id, fields[2] AS item_id, try_cast(stars AS DOUBLE) AS rating
FROM classified WHERE status = 'loaded'"""

RATING_FILES_RESUMABLE_LOAD = f"""{_RATING_LINES_CTES}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'header') AS n_header,
       count(*) FILTER (status = 'short') AS n_short,
       count(*) FILTER (status = 'loaded') AS n_loaded,
       count(*) FILTER (status = 'bad_rating') AS n_bad_rating,
       coalesce(sum(try_cast(stars AS DOUBLE)) FILTER (status = 'loaded'), 0) AS rating_sum
FROM classified GROUP BY file_name"""

RATINGS_UPSERT = f"""{RATINGS_CTES}
SELECT user_id, item_id, rating, event_id AS last_event_id FROM deciding_events WHERE event_kind = 'set'
UNION ALL
SELECT user_id, item_id, avg(rating), NULL FROM train ANTI JOIN deciding_events USING (user_id, item_id)
GROUP BY user_id, item_id"""

ITEM_SIMILARITY_REFRESH = f"""{NEIGHBOURS_CTES},
kept_after AS (
    SELECT * FROM (FROM train UNION ALL SELECT user_id, item_id, rating FROM new_ratings)
    QUALIFY count(*) OVER (PARTITION BY user_id) > 70 AND count(*) OVER (PARTITION BY item_id) > 70
),
rebuilt AS (
    SELECT item_i, item_j, count(*) AS n_common, {PEARSON} AS weight
    FROM (
        SELECT a.item_id AS item_i, b.item_id AS item_j, a.rating AS x, b.rating AS y
        FROM kept_after a JOIN kept_after b USING (user_id) WHERE a.item_id <= b.item_id
    )
    GROUP BY ALL
)
SELECT item_i, item_j, coalesce(weights.n_common, 0) AS n_before, rebuilt.n_common, rebuilt.weight
FROM rebuilt LEFT JOIN weights USING (item_i, item_j) WHERE rebuilt.n_common > n_before"""

ID_DICTIONARY_EXTEND = f"""{RATINGS_CTES},
ids AS (
    SELECT kind, id, bool_and(is_new) AS is_new
    FROM (
        SELECT kind, id, false AS is_new FROM by_kind
        UNION ALL SELECT 'user', user_id, true FROM new_ratings
        UNION ALL SELECT 'item', item_id, true FROM new_ratings
    )
    GROUP BY ALL
)
SELECT kind, id, (row_number() OVER (PARTITION BY kind ORDER BY is_new, id) - 1)::INTEGER AS idx, is_new FROM ids"""
