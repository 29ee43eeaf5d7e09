"""What the queries of :mod:`tallyrec.plans.survey` return, in DuckDB's SQL."""

from tallyrec.plans.common_sql import PAY_RANGE_AND_MEAN, SURVEY_CTES

YEARLY_SALARY_TABLE = (
    f"{SURVEY_CTES} SELECT respondent, country, pay_period, pay AS yearly_pay FROM pays"
)

SALARY_AUDIT = f"""{SURVEY_CTES},
outcomes AS (
    SELECT *, CASE WHEN salary IS NULL OR salary IN ('NA', '0') THEN 'unstated'
                   WHEN amount IN ('NA', '0') THEN 'hidden'
                   WHEN pay IS NULL THEN 'no_pay'
                   WHEN try_cast(pay AS INTEGER) IS NULL THEN 'beyond'
                   WHEN pay <= 0 THEN 'not_positive' ELSE 'plain' END AS outcome
    FROM cleaned
)
SELECT country, count(*) AS n_rows,
       count(*) FILTER (outcome = 'unstated') AS n_unstated,
       count(*) FILTER (outcome = 'hidden') AS n_hidden_unstated,
       count(*) FILTER (outcome = 'no_pay') AS n_no_pay,
       count(*) FILTER (outcome = 'beyond') AS n_beyond_int32,
       count(*) FILTER (outcome = 'not_positive') AS n_not_positive,
       count(*) FILTER (outcome = 'plain') AS n_plain,
       count(pay) FILTER (salary_type NOT IN ('Yearly', 'Monthly', 'Weekly', 'NA')) AS n_odd_period
FROM outcomes GROUP BY country"""

SURVEY_REPEATED_FORMS = """
SELECT respondent, count(*) AS n_rows, count(DISTINCT form) AS n_versions,
       count(*) FILTER (salary NOT IN ('', 'NA', '0')) AS n_counted
FROM survey_responses form GROUP BY respondent HAVING n_rows > 1"""

SURVEY_RANGE_LAYOUT = f"""{SURVEY_CTES}
SELECT country, n, ((rows_through * 2 - n) * 8 // (total * 2))::INTEGER AS range_id FROM country_rows"""

COUNTRY_SKEW_PROFILE = f"""{SURVEY_CTES},
cut AS (SELECT rows_through FROM country_rows ORDER BY abs(rows_through - total / 2), rows_through LIMIT 1)
SELECT country, n, n / total AS share, rows_through, (rows_through > (FROM cut))::INTEGER AS side
FROM country_rows"""

SALARY_PERCENTILES = f"""{SURVEY_CTES}
SELECT country, n,
       max(pay) FILTER (place = ceil(n * 10 / 100)) AS p10,
       max(pay) FILTER (place = ceil(n * 25 / 100)) AS p25,
       max(pay) FILTER (place = ceil(n * 50 / 100)) AS p50,
       max(pay) FILTER (place = ceil(n * 75 / 100)) AS p75,
       max(pay) FILTER (place = ceil(n * 90 / 100)) AS p90
FROM ranked_pays GROUP BY country, n"""

SALARY_OUTLIERS = f"""{SURVEY_CTES},
fenced AS (
    SELECT respondent, country, pay AS yearly_pay,
           max(pay) FILTER (place = ceil(n * 25 / 100)) OVER (PARTITION BY country) AS q1,
           max(pay) FILTER (place = ceil(n * 75 / 100)) OVER (PARTITION BY country) AS q3
    FROM ranked_pays
)
SELECT *, CASE WHEN yearly_pay < q1 - 3 * (q3::HUGEINT - q1) THEN 'low'
               WHEN yearly_pay > q3 + 3 * (q3::HUGEINT - q1) THEN 'high' END AS side
FROM fenced WHERE side IS NOT NULL"""

SALARY_TRIMMED_STATS = f"""{SURVEY_CTES}
SELECT country, n, count(*) AS n_kept, {PAY_RANGE_AND_MEAN}
FROM ranked_pays WHERE place > n // 20 AND place <= n - n // 20 GROUP BY country, n"""

SALARY_BANDS = f"""{SURVEY_CTES},
banded AS (SELECT country, CASE WHEN pay < 1000 THEN 0 ELSE least(5, length(pay::VARCHAR) - 3) END AS own FROM pays)
SELECT country, band::INTEGER AS band, count(*) FILTER (own = band) AS n, n / count(*) AS share
FROM (SELECT *, unnest(range(6)) AS band FROM banded) GROUP BY country, band"""

SALARY_PERIOD_SUBTOTALS = f"""{SURVEY_CTES}
SELECT ['country_period', 'country', 'period', 'total'][grouping(country, pay_period) + 1] AS grain,
       country, pay_period, count(*) AS n, {PAY_RANGE_AND_MEAN}
FROM pays GROUP BY CUBE (country, pay_period) HAVING n > 0"""
