"""Expected-result SQL (DuckDB dialect) for the life-expectancy queries.

Each constant is a standalone query over a view named ``life_records`` and
states what the Spark query of the same name returns.  They are written
independently of the DataFrame code: self-joins and ``IN`` subqueries where
the Spark plans use windows, so the two can check each other.  Rounded values
are computed on integers, ``round_half_away(p / q)`` being
``sign(p) * sign(q) * ((2|p| + |q|) // (2|q|))``, so both engines agree exactly.
"""

# Parsing, deduplication, status fill and interpolation shared by the queries below.
_NORMALIZED = r"""
norm AS (
  SELECT row_id, country, year,
         NULLIF(trim(status), '') AS status,
         CASE WHEN regexp_full_match(trim(life_expectancy), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(round(TRY_CAST(regexp_extract(trim(life_expectancy),
                       '^[+-]?[0-9]+(\.[0-9]{1,2})?', 0) AS DECIMAL(38,2)), 1) AS DECIMAL(4,1))
         END AS life_expectancy,
         adult_mortality, bmi, gdp
  FROM life_records
  WHERE row_id IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL
),
dedup AS (
  SELECT n.* FROM norm n
  WHERE n.row_id IN (SELECT min(row_id) FROM norm GROUP BY country, year)
),
donors AS (
  SELECT country,
         max(CASE WHEN status = 'Developing' THEN 1 END) AS has_developing,
         max(CASE WHEN status = 'Developed' THEN 1 END) AS has_developed
  FROM dedup GROUP BY country
),
filled AS (
  SELECT d.row_id, d.country, d.year,
         COALESCE(d.status, CASE WHEN o.has_developing = 1 THEN 'Developing'
                                 WHEN o.has_developed = 1 THEN 'Developed' END) AS status,
         d.life_expectancy, d.adult_mortality, d.bmi, d.gdp
  FROM dedup d JOIN donors o ON o.country = d.country
)"""

_CLEAN = _NORMALIZED + r""",
clean AS (
  SELECT f.row_id, f.country, f.year, f.status,
         COALESCE(f.life_expectancy,
                  CAST(round((p.life_expectancy + n.life_expectancy) * 0.5, 1) AS DECIMAL(4,1)))
           AS life_expectancy,
         f.adult_mortality, f.bmi, f.gdp
  FROM filled f
  LEFT JOIN filled p ON p.country = f.country AND p.year = f.year - 1
  LEFT JOIN filled n ON n.country = f.country AND n.year = f.year + 1
)"""

_RAW_DEDUP = r"""
dedup_raw AS (
  SELECT * FROM life_records
  WHERE row_id IN (SELECT min(row_id) FROM life_records GROUP BY country, year)
)"""


def _mean(expr: str, scale: int, value_scale: int) -> str:
    """Mean of ``expr`` rounded half away from zero, on integers."""
    p = f"(CAST(sum({expr}) * {10 ** value_scale} AS HUGEINT) * {10 ** scale})"
    q = f"(count({expr}) * {10 ** value_scale})"
    return (f"CASE WHEN count({expr}) > 0 THEN CAST(sign({p}) * sign({q}) * "
            f"((2 * abs({p}) + abs({q})) // (2 * abs({q}))) AS DOUBLE) / {10 ** scale} END")


LIFE_RECORDS_INGEST = "WITH" + _NORMALIZED + "\nSELECT * FROM norm"

LIFE_CORRECTIONS_APPLIED = "WITH" + _NORMALIZED + """
SELECT n.* REPLACE ((SELECT c.life_expectancy FROM norm c
                     WHERE c.country = n.country AND c.year = n.year AND c.life_expectancy IS NOT NULL
                     ORDER BY c.row_id DESC LIMIT 1) AS life_expectancy)
FROM norm n
WHERE NOT EXISTS (SELECT 1 FROM norm c WHERE c.country = n.country AND c.year = n.year AND c.row_id < n.row_id)"""

LIFE_CLEAN_PANEL = "WITH" + _CLEAN + "\nSELECT * FROM clean"

LIFE_INTERPOLATED = LIFE_CLEAN_PANEL

LIFE_CLEANING_AUDIT = "WITH" + _CLEAN + r""",
raw_rows AS (
  SELECT count(*) AS n FROM life_records
  WHERE row_id IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL
),
flags AS (
  SELECT c.status IS NOT NULL AND d.status IS NULL AS status_filled,
         c.status IS NULL AS status_missing,
         c.life_expectancy IS NOT NULL AND d.life_expectancy IS NULL AS life_interpolated,
         c.life_expectancy IS NULL AS life_missing
  FROM clean c JOIN dedup d ON d.row_id = c.row_id
)
SELECT (SELECT n FROM raw_rows) AS rows_read,
       (SELECT n FROM raw_rows) - count(*) AS duplicates_removed,
       count(*) FILTER (WHERE status_filled) AS status_filled,
       count(*) FILTER (WHERE status_missing) AS status_missing,
       count(*) FILTER (WHERE life_interpolated) AS life_interpolated,
       count(*) FILTER (WHERE life_missing) AS life_missing
FROM flags"""

LIFE_DUPLICATE_KEYS = r"""
SELECT country, year, count(*) AS num_of_copies
FROM life_records
GROUP BY country, year
HAVING count(*) > 1"""

_NUMBERED = r"""
SELECT a.row_id, a.country || CAST(a.year AS VARCHAR) AS country_year,
       CAST(count(*) AS INTEGER) AS row_num
FROM life_records a
JOIN life_records b ON b.country = a.country AND b.year = a.year AND b.row_id <= a.row_id
GROUP BY a.row_id, a.country, a.year"""

LIFE_NUMBERED_ROWS = _NUMBERED

LIFE_SURPLUS_ROWS = _NUMBERED + "\nHAVING count(*) > 1"

LIFE_DEDUPLICATED = "WITH" + _RAW_DEDUP + "\nSELECT * FROM dedup_raw"

LIFE_MISSING_STATUS = "WITH" + _RAW_DEDUP + r"""
SELECT * FROM dedup_raw WHERE status IS NULL OR trim(status) = ''"""

LIFE_MISSING_LIFE = "WITH" + _RAW_DEDUP + r"""
SELECT * FROM dedup_raw WHERE life_expectancy IS NULL OR trim(life_expectancy) = ''"""

LIFE_DISTINCT_STATUSES = "WITH" + _RAW_DEDUP + r"""
SELECT DISTINCT trim(status) AS status FROM dedup_raw
WHERE status IS NOT NULL AND trim(status) <> ''"""

LIFE_DEVELOPING_COUNTRIES = "WITH" + _RAW_DEDUP + r"""
SELECT DISTINCT country FROM dedup_raw WHERE trim(status) = 'Developing'"""

LIFE_STATUS_FILLED = "WITH" + _RAW_DEDUP + r""",
trimmed AS (SELECT *, NULLIF(trim(status), '') AS clean_status FROM dedup_raw),
donors AS (
  SELECT DISTINCT country, clean_status FROM trimmed
  WHERE clean_status IN ('Developing', 'Developed')
)
SELECT t.row_id, t.country, t.year,
       COALESCE(t.clean_status,
                CASE WHEN EXISTS (SELECT 1 FROM donors o WHERE o.country = t.country
                                  AND o.clean_status = 'Developing') THEN 'Developing'
                     WHEN EXISTS (SELECT 1 FROM donors o WHERE o.country = t.country
                                  AND o.clean_status = 'Developed') THEN 'Developed' END)
         AS status,
       t.life_expectancy, t.adult_mortality, t.bmi, t.gdp
FROM trimmed t"""

LIFE_STATUS_OVERWRITTEN = "WITH" + _RAW_DEDUP + r"""
SELECT row_id, country, year,
       CASE WHEN country IN (SELECT country FROM dedup_raw WHERE trim(status) = 'Developing')
            THEN 'Developing' ELSE status END AS status,
       life_expectancy, adult_mortality, bmi, gdp
FROM dedup_raw"""

LIFE_GAP_PREVIEW = "WITH" + _NORMALIZED + r"""
SELECT f.country, f.year AS curr_year, f.life_expectancy,
       p.year AS prev_year, p.life_expectancy AS prev_life_expectancy,
       n.year AS next_year, n.life_expectancy AS next_life_expectancy,
       CAST(round((p.life_expectancy + n.life_expectancy) * 0.5, 1) AS DECIMAL(4,1))
         AS avg_life_expectancy
FROM filled f
JOIN filled p ON p.country = f.country AND p.year = f.year - 1
JOIN filled n ON n.country = f.country AND n.year = f.year + 1
WHERE f.life_expectancy IS NULL"""

LIFE_INSPECT_COUNTRIES = "WITH" + _CLEAN + r"""
SELECT * FROM clean WHERE country = 'Afghanistan' OR country = 'Albania'"""

LIFE_MIN_MAX = "WITH" + _CLEAN + r"""
SELECT country, min(life_expectancy) AS min_life_expectancy,
       max(life_expectancy) AS max_life_expectancy
FROM clean GROUP BY country"""

LIFE_MIN_MAX_NONZERO = LIFE_MIN_MAX + r"""
HAVING min(life_expectancy) <> 0 AND max(life_expectancy) <> 0"""

LIFE_INCREASE = LIFE_MIN_MAX.replace(
    "max(life_expectancy) AS max_life_expectancy",
    "max(life_expectancy) AS max_life_expectancy,\n"
    "       CAST(max(life_expectancy) - min(life_expectancy) AS DECIMAL(4,1)) AS life_increase",
) + r"""
HAVING min(life_expectancy) <> 0 AND max(life_expectancy) <> 0
ORDER BY life_increase DESC, country"""

LIFE_INCREASE_EXTREMES = "WITH" + _CLEAN + r""",
inc AS (
  SELECT country, CAST(max(life_expectancy) - min(life_expectancy) AS DECIMAL(4,1)) AS v
  FROM clean GROUP BY country
  HAVING min(life_expectancy) <> 0 AND max(life_expectancy) <> 0
),
hi AS (SELECT a.country, a.v, count(*) AS r FROM inc a JOIN inc b
         ON b.v > a.v OR (b.v = a.v AND b.country <= a.country) GROUP BY a.country, a.v),
lo AS (SELECT a.country, a.v, count(*) AS r FROM inc a JOIN inc b
         ON b.v < a.v OR (b.v = a.v AND b.country <= a.country) GROUP BY a.country, a.v)
SELECT CAST(hi.r AS INTEGER) AS rank, hi.country AS highest_country,
       hi.v AS highest_life_increase, lo.country AS lowest_country, lo.v AS lowest_life_increase
FROM hi JOIN lo ON hi.r = lo.r"""

LIFE_BY_YEAR = "WITH" + _CLEAN + f"""
SELECT year, {_mean('life_expectancy', 2, 1)} AS avg_life_expectancy
FROM clean WHERE life_expectancy <> 0
GROUP BY year ORDER BY year"""

_LIFE_BMI = "WITH" + _CLEAN + f""",
means AS (
  SELECT country, {_mean('life_expectancy', 1, 1)} AS avg_life_expectancy,
         {_mean('bmi', 1, 1)} AS avg_bmi
  FROM clean WHERE life_expectancy <> 0
  GROUP BY country
)"""

LIFE_VS_BMI = _LIFE_BMI + "\nSELECT * FROM means ORDER BY avg_bmi ASC NULLS FIRST, country"

LIFE_VS_BMI_NONZERO = _LIFE_BMI + "\nSELECT * FROM means WHERE avg_bmi <> 0 ORDER BY avg_bmi, country"

LIFE_BMI_EXTREMES = "WITH" + _CLEAN + f""",
means AS (
  SELECT country, {_mean('life_expectancy', 1, 1)} AS avg_life_expectancy,
         {_mean('bmi', 1, 1)} AS avg_bmi
  FROM clean WHERE life_expectancy > 0
  GROUP BY country
),
kept AS (SELECT * FROM means WHERE avg_bmi > 0),
hi AS (SELECT a.*, (SELECT count(*) FROM kept b WHERE b.avg_bmi > a.avg_bmi
                     OR (b.avg_bmi = a.avg_bmi AND b.country <= a.country)) AS r FROM kept a),
lo AS (SELECT a.*, (SELECT count(*) FROM kept b WHERE b.avg_bmi < a.avg_bmi
                     OR (b.avg_bmi = a.avg_bmi AND b.country <= a.country)) AS r FROM kept a)
SELECT CAST(hi.r AS INTEGER) AS rank, hi.country AS highest_country,
       hi.avg_life_expectancy AS highest_avg_life_expectancy, hi.avg_bmi AS highest_avg_bmi,
       lo.country AS lowest_country, lo.avg_life_expectancy AS lowest_avg_life_expectancy,
       lo.avg_bmi AS lowest_avg_bmi
FROM hi JOIN lo ON hi.r = lo.r
WHERE hi.r <= 10"""

LIFE_VS_GDP = "WITH" + _CLEAN + f"""
SELECT country, {_mean('life_expectancy', 1, 1)} AS avg_life_expectancy,
       {_mean('gdp', 1, 0)} AS avg_gdp
FROM clean GROUP BY country"""

LIFE_GDP_SNAPSHOT = "WITH" + _CLEAN + r"""
SELECT country, life_expectancy, gdp FROM clean
WHERE year = 2022 AND life_expectancy <> 0 AND gdp <> 0
ORDER BY gdp, country"""

_COHORT_COLUMNS = f"""
count(CASE WHEN gdp >= 1800 THEN 1 END) AS high_gdp_count,
{_mean('CASE WHEN gdp >= 1800 THEN life_expectancy END', 2, 1)} AS high_gdp_life_expectancy,
count(CASE WHEN gdp <= 1800 THEN 1 END) AS low_gdp_count,
{_mean('CASE WHEN gdp <= 1800 THEN life_expectancy END', 2, 1)} AS low_gdp_life_expectancy"""

LIFE_GDP_COHORTS = "WITH" + _CLEAN + f"""
SELECT {_COHORT_COLUMNS}
FROM clean WHERE year = 2022"""

LIFE_GDP_COHORTS_BY_YEAR = "WITH" + _CLEAN + f"""
SELECT year, {_COHORT_COLUMNS}
FROM clean GROUP BY year"""

LIFE_BY_STATUS = "WITH" + _CLEAN + f"""
SELECT status, {_mean('life_expectancy', 1, 1)} AS avg_life_expectancy
FROM clean GROUP BY status"""

LIFE_BY_STATUS_COUNTRIES = "WITH" + _CLEAN + f"""
SELECT status, count(DISTINCT country) AS num_of_countries,
       {_mean('life_expectancy', 1, 1)} AS avg_life_expectancy
FROM clean GROUP BY status"""

_MORTALITY = r"""
SELECT a.country, a.year, a.adult_mortality,
       CAST((SELECT sum(b.adult_mortality) FROM clean b
             WHERE b.country = a.country AND b.year <= a.year) AS BIGINT) AS rolling_total
FROM clean a"""

LIFE_RUNNING_MORTALITY = "WITH" + _CLEAN + _MORTALITY + r"""
WHERE a.country ILIKE 'United States of America'
ORDER BY a.country, a.year"""

LIFE_RUNNING_MORTALITY_ALL = "WITH" + _CLEAN + _MORTALITY

LIFE_YEAR_OVER_YEAR_CHANGE = "WITH" + _CLEAN + r"""
SELECT c.country, c.year, c.life_expectancy, p.life_expectancy AS prev_life_expectancy,
       CAST(c.life_expectancy - p.life_expectancy AS DECIMAL(4,1)) AS change
FROM clean c JOIN clean p ON p.country = c.country AND p.year = c.year - 1
WHERE c.life_expectancy IS NOT NULL AND p.life_expectancy IS NOT NULL"""

LIFE_PANEL_GAPS = r"""
SELECT country, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS years_present,
       CAST(max(year) - min(year) + 1 - count(DISTINCT year) AS BIGINT) AS missing_years
FROM life_records GROUP BY country"""

_CORRELATION = r"""
SELECT year, count(*) AS n_rows,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
FROM pairs GROUP BY year"""

LIFE_GDP_CORRELATION = "WITH" + _CLEAN + r""",
pairs AS (
  SELECT year, CAST(life_expectancy AS DOUBLE) AS x, CAST(gdp AS DOUBLE) AS y FROM clean
  WHERE life_expectancy <> 0 AND gdp <> 0
)""" + _CORRELATION

LIFE_BMI_CORRELATION = "WITH" + _CLEAN + r""",
pairs AS (
  SELECT year, CAST(life_expectancy AS DOUBLE) AS x, CAST(bmi AS DOUBLE) AS y FROM clean
  WHERE life_expectancy > 0 AND bmi > 0
)""" + _CORRELATION

LIFE_TREND_SLOPE = "WITH" + _CLEAN + r"""
SELECT country, count(*) AS n_years,
       CASE WHEN var_pop(CAST(year AS DOUBLE)) > 0
            THEN covar_pop(CAST(year AS DOUBLE), CAST(life_expectancy AS DOUBLE))
                 / var_pop(CAST(year AS DOUBLE)) END AS slope
FROM clean WHERE life_expectancy <> 0
GROUP BY country"""

LIFE_STATUS_CHANGES = "WITH" + _CLEAN + r""",
present AS (SELECT country, year, status FROM clean WHERE status IS NOT NULL),
paired AS (
  SELECT a.country, a.year, a.status,
         (SELECT max(b.year) FROM present b WHERE b.country = a.country AND b.year < a.year)
           AS prev_year
  FROM present a
)
SELECT p.country, p.year, p.prev_year, b.status AS prev_status, p.status
FROM paired p JOIN present b ON b.country = p.country AND b.year = p.prev_year
WHERE p.status <> b.status"""

LIFE_BMI_UNIT_SLIPS = "WITH" + _CLEAN + r"""
SELECT c.country, c.year, c.bmi, p.bmi AS prev_bmi, n.bmi AS next_bmi
FROM clean c
JOIN clean p ON p.country = c.country AND p.year = c.year - 1
JOIN clean n ON n.country = c.country AND n.year = c.year + 1
WHERE c.bmi > 0 AND c.bmi < p.bmi * 0.2 AND c.bmi < n.bmi * 0.2"""

LIFE_MORTALITY_OUTLIERS = "WITH" + _CLEAN + r""",
medians AS (
  SELECT country, quantile_cont(adult_mortality, 0.5) AS median_adult_mortality
  FROM clean GROUP BY country
)
SELECT c.country, c.year, c.adult_mortality, m.median_adult_mortality
FROM clean c JOIN medians m ON m.country = c.country
WHERE c.adult_mortality < m.median_adult_mortality * 0.1"""

LIFE_CLEANING_CHANGES = "WITH" + _CLEAN + r"""
SELECT r.row_id, 'removed' AS change, r.country, r.year, NULL AS old_value, NULL AS new_value
FROM life_records r
WHERE EXISTS (SELECT 1 FROM life_records o
              WHERE o.country = r.country AND o.year = r.year AND o.row_id < r.row_id)
UNION ALL
SELECT c.row_id, 'status', c.country, c.year, r.status, c.status
FROM clean c JOIN dedup d ON d.row_id = c.row_id JOIN life_records r ON r.row_id = c.row_id
WHERE d.status IS NULL AND c.status IS NOT NULL
UNION ALL
SELECT c.row_id, 'life_expectancy', c.country, c.year, r.life_expectancy, CAST(c.life_expectancy AS VARCHAR)
FROM clean c JOIN dedup d ON d.row_id = c.row_id JOIN life_records r ON r.row_id = c.row_id
WHERE d.life_expectancy IS NULL AND c.life_expectancy IS NOT NULL"""

# Every threshold of a year against every row of the year.
LIFE_GDP_BEST_SPLIT = "WITH" + _CLEAN + f""",
used AS (SELECT year, gdp, life_expectancy FROM clean WHERE life_expectancy <> 0 AND gdp <> 0),
sides AS (
  SELECT t.year, t.gdp AS gdp_threshold, u.gdp >= t.gdp AS high, count(*) AS n,
         {_mean('life_expectancy', 2, 1)} AS mean, var_pop(life_expectancy) * count(*) AS apart
  FROM (SELECT DISTINCT year, gdp FROM used) t JOIN used u ON u.year = t.year
  GROUP BY t.year, t.gdp, high
),
splits AS (
  SELECT l.year, l.gdp_threshold, l.n AS low_count, h.n AS high_count, l.mean AS low_life_expectancy,
         h.mean AS high_life_expectancy, l.apart + h.apart AS apart
  FROM sides l JOIN sides h ON h.year = l.year AND h.gdp_threshold = l.gdp_threshold
  WHERE NOT l.high AND h.high
),
spread AS (SELECT year, var_pop(life_expectancy) * count(*) AS total FROM used GROUP BY year)
SELECT s.year, gdp_threshold, low_count, high_count, low_life_expectancy, high_life_expectancy,
       CASE WHEN total > 0 THEN 1 - apart / total END AS explained_share
FROM splits s JOIN spread USING (year)
QUALIFY row_number() OVER (PARTITION BY s.year ORDER BY round(apart, 6), gdp_threshold) = 1"""

LIFE_MORTALITY_VS_COVID = "WITH" + _CLEAN + r""",
named AS (
  SELECT *, CASE country WHEN 'United States of America' THEN 'United States' ELSE country END AS location
  FROM clean WHERE year BETWEEN 2020 AND 2022
),
figures AS (
  SELECT n.country, n.year, n.adult_mortality,
         (SELECT p.adult_mortality FROM clean p WHERE p.country = n.country AND p.year = 2019)
           AS adult_mortality_2019,
         COALESCE((SELECT max(total_deaths) FROM covid_deaths d
                   WHERE d.location = n.location AND year(d.date) <= n.year), 0)
         - COALESCE((SELECT max(total_deaths) FROM covid_deaths d
                     WHERE d.location = n.location AND year(d.date) < n.year), 0) AS covid_deaths,
         (SELECT max(population) FROM covid_deaths d
          WHERE d.location = n.location AND year(d.date) = n.year) AS population
  FROM named n WHERE n.location IN (SELECT location FROM covid_deaths)
)
SELECT country, year, adult_mortality, adult_mortality_2019, covid_deaths,
       covid_deaths / CAST(NULLIF(population, 0) AS DOUBLE) * 1000 AS covid_deaths_per_1000
FROM figures"""

# Query name -> expected-result SQL.
LIFE_SQL = {
    "life_records_ingest": LIFE_RECORDS_INGEST,
    "life_corrections_applied": LIFE_CORRECTIONS_APPLIED,
    "life_clean_panel": LIFE_CLEAN_PANEL,
    "life_cleaning_audit": LIFE_CLEANING_AUDIT,
    "life_duplicate_keys": LIFE_DUPLICATE_KEYS,
    "life_numbered_rows": LIFE_NUMBERED_ROWS,
    "life_surplus_rows": LIFE_SURPLUS_ROWS,
    "life_deduplicated": LIFE_DEDUPLICATED,
    "life_missing_status": LIFE_MISSING_STATUS,
    "life_missing_life": LIFE_MISSING_LIFE,
    "life_distinct_statuses": LIFE_DISTINCT_STATUSES,
    "life_developing_countries": LIFE_DEVELOPING_COUNTRIES,
    "life_status_filled": LIFE_STATUS_FILLED,
    "life_status_overwritten": LIFE_STATUS_OVERWRITTEN,
    "life_gap_preview": LIFE_GAP_PREVIEW,
    "life_interpolated": LIFE_INTERPOLATED,
    "life_inspect_countries": LIFE_INSPECT_COUNTRIES,
    "life_min_max": LIFE_MIN_MAX,
    "life_min_max_nonzero": LIFE_MIN_MAX_NONZERO,
    "life_increase": LIFE_INCREASE,
    "life_increase_extremes": LIFE_INCREASE_EXTREMES,
    "life_by_year": LIFE_BY_YEAR,
    "life_vs_bmi": LIFE_VS_BMI,
    "life_vs_bmi_nonzero": LIFE_VS_BMI_NONZERO,
    "life_bmi_extremes": LIFE_BMI_EXTREMES,
    "life_vs_gdp": LIFE_VS_GDP,
    "life_gdp_snapshot": LIFE_GDP_SNAPSHOT,
    "life_gdp_cohorts": LIFE_GDP_COHORTS,
    "life_gdp_cohorts_by_year": LIFE_GDP_COHORTS_BY_YEAR,
    "life_by_status": LIFE_BY_STATUS,
    "life_by_status_countries": LIFE_BY_STATUS_COUNTRIES,
    "life_running_mortality": LIFE_RUNNING_MORTALITY,
    "life_running_mortality_all": LIFE_RUNNING_MORTALITY_ALL,
    "life_year_over_year_change": LIFE_YEAR_OVER_YEAR_CHANGE,
    "life_panel_gaps": LIFE_PANEL_GAPS,
    "life_gdp_correlation": LIFE_GDP_CORRELATION,
    "life_bmi_correlation": LIFE_BMI_CORRELATION,
    "life_trend_slope": LIFE_TREND_SLOPE,
    "life_status_changes": LIFE_STATUS_CHANGES,
    "life_bmi_unit_slips": LIFE_BMI_UNIT_SLIPS,
    "life_mortality_outliers": LIFE_MORTALITY_OUTLIERS,
    "life_cleaning_changes": LIFE_CLEANING_CHANGES,
    "life_gdp_best_split": LIFE_GDP_BEST_SPLIT,
    "life_mortality_vs_covid": LIFE_MORTALITY_VS_COVID,
}
