"""What the queries of :mod:`tallyrec.plans.survey_steps` return, in DuckDB's SQL."""

from tallyrec.plans.common_sql import PAY_RANGE_AND_MEAN, SURVEY_CTES

PROJECT = "SELECT respondent, country, salary, salary_type FROM survey_responses"

DROP_SENTINELS = f"{PROJECT} WHERE salary NOT IN ('', 'NA', '0')"

STRIP_COMMAS = f"""
SELECT * REPLACE (replace(country, ',', '') AS country, replace(salary, ',', '') AS salary) FROM ({PROJECT})"""

DEFAULT_LABEL = f"SELECT * REPLACE (if(salary_type = 'NA', 'Yearly', salary_type) AS salary_type) FROM ({PROJECT})"

ANNUALIZE = f"{SURVEY_CTES} SELECT unnest(as_given), yearly_amount FROM cleaned"

LENIENT_INT = f"{SURVEY_CTES} SELECT unnest(as_given), whole_amount FROM cleaned"

COUNT_BY = f"{SURVEY_CTES} SELECT country, count(*) AS n FROM stated GROUP BY country"

WITH_TOTAL = """
SELECT false AS is_total, salary_type, count(*) AS n FROM survey_responses GROUP BY salary_type
UNION ALL SELECT true, 'Total', count(*) FROM survey_responses"""

GROUP_STATS = f"{SURVEY_CTES} SELECT currency, count(pay) AS n, {PAY_RANGE_AND_MEAN} FROM cleaned GROUP BY currency"

ROUND_MEAN = f"""{SURVEY_CTES}
SELECT country, mean_salary FROM (SELECT country, {PAY_RANGE_AND_MEAN} FROM cleaned GROUP BY country)"""

SORT_BY_KEY = f"{DROP_SENTINELS} ORDER BY country NULLS FIRST"

RANGE_PARTITION = f"""{SURVEY_CTES}
SELECT respondent, raw_country AS country, salary, as_given.salary_type AS salary_type,
       (rows_through - n / 2 >= total / 2)::INTEGER AS range_id
FROM stated JOIN country_rows ON raw_country IS NOT DISTINCT FROM country_rows.country"""

WRITE_REPORT = f"{SURVEY_CTES} SELECT coalesce(country, 'null') || ',' || n AS line FROM counts_with_total"
