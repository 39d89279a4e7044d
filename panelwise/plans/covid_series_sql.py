"""DuckDB statements for the expected results of the gap-free series."""

from panelwise.plans.covid_sql import COVID_LATEST_REPORTS, COVID_VACCINATIONS_LATEST


def _total(column: str) -> str:
    """The lowest value from the latest day with one, up to ``d.date``, onwards."""
    return f"""COALESCE((SELECT greatest(min(r.{column}), 0) FROM r WHERE r.location = d.location AND r.date >=
      (SELECT max(e.date) FROM r e WHERE e.location = d.location AND e.date <= d.date AND e.{column} IS NOT NULL)), 0)"""


COVID_CLEAN_PANEL = f"""
WITH r AS MATERIALIZED ({COVID_LATEST_REPORTS}), v AS MATERIALIZED ({COVID_VACCINATIONS_LATEST}),
days AS (SELECT location, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
         FROM r GROUP BY location),
filled AS (
  SELECT d.location, d.date, EXISTS (FROM r WHERE r.location = d.location AND r.date = d.date) AS reported,
         COALESCE((SELECT arg_max(population, date) FROM r WHERE r.location = d.location AND r.date <= d.date
                   AND population IS NOT NULL),
                  (SELECT arg_min(population, date) FROM r WHERE r.location = d.location AND r.date > d.date
                   AND population IS NOT NULL)) AS population,
         {_total('total_cases')} AS total_cases, {_total('total_deaths')} AS total_deaths,
         (SELECT max(people_vaccinated) FROM v WHERE v.location = d.location AND v.date <= d.date) AS people_vaccinated
  FROM days d
),
named AS (
  SELECT location, count(DISTINCT continent) AS n, min(continent) AS name FROM covid_deaths GROUP BY location
),
other AS (
  SELECT location, count(DISTINCT continent) AS n, min(continent) AS name FROM covid_vaccinations GROUP BY location
)
SELECT f.location, f.date, reported,
       CASE WHEN named.n = 1 THEN named.name WHEN named.n = 0 AND other.n = 1 THEN other.name END AS continent, population,
       total_cases, total_cases - lag(total_cases, 1, 0) OVER day AS new_cases,
       total_deaths, total_deaths - lag(total_deaths, 1, 0) OVER day AS new_deaths, people_vaccinated
FROM filled f JOIN named ON named.location = f.location LEFT JOIN other ON other.location = f.location
WINDOW day AS (PARTITION BY f.location ORDER BY f.date)"""

COVID_VACCINATION_MILESTONES = f"""
WITH p AS MATERIALIZED (SELECT * FROM ({COVID_CLEAN_PANEL}) WHERE continent IS NOT NULL)
SELECT p.location, CAST(c.coverage AS INTEGER) AS coverage, min(continent) AS continent, min(date) AS reached_on,
       CAST(min(date) - (SELECT min(s.date) FROM p s WHERE s.location = p.location AND s.people_vaccinated > 0)
            AS INTEGER) AS days_since_first_dose
FROM p JOIN (SELECT unnest(range(10, 101, 10)) AS coverage) c
  ON population > 0 AND CAST(people_vaccinated AS HUGEINT) * 100 >= CAST(population AS HUGEINT) * c.coverage
GROUP BY p.location, c.coverage"""


COVID_WAVES = f"""
WITH RECURSIVE p AS MATERIALIZED (
  SELECT location, date, new_cases, new_deaths, row_number() OVER day AS n,
         CAST(sum(new_cases) OVER (day ROWS 13 PRECEDING) AS BIGINT) AS level,
         COALESCE(population > 0 AND CAST(sum(new_cases) OVER (day ROWS 13 PRECEDING) AS HUGEINT) * 5000 >= population, false) AS high
  FROM ({COVID_CLEAN_PANEL}) WINDOW day AS (PARTITION BY location ORDER BY date)
),
state AS (  -- phase: 0 between waves, 1 in one, 2 on its last day
  SELECT location, n, 0 AS phase, 0 AS wave, level AS lowest, level AS highest FROM p WHERE n = 1
  UNION ALL
  SELECT location, n, phase, wave + CASE WHEN phase = 1 AND before <> 1 THEN 1 ELSE 0 END,
         CASE WHEN phase = 0 THEN least(lowest, level) ELSE level END,
         CASE WHEN before = 1 THEN greatest(highest, level) ELSE level END
  FROM (SELECT p.location, p.n, p.level, s.wave, s.lowest, s.highest, s.phase AS before,
               CASE WHEN s.phase = 1 THEN CASE WHEN 2 * p.level <= s.highest THEN 2 ELSE 1 END
                    WHEN p.high AND p.level >= 2 * least(s.lowest, p.level) THEN 1 ELSE 0 END AS phase
        FROM state s JOIN p ON p.location = s.location AND p.n = s.n + 1)
)
SELECT location, wave, min(date) AS start_date, arg_max(date, (level, -n)) AS peak_date,
       max(date) FILTER (WHERE phase = 2) AS end_date, max(level) AS peak_level,
       CAST(sum(new_cases) AS BIGINT) AS cases, CAST(sum(new_deaths) AS BIGINT) AS deaths
FROM state JOIN p USING (location, n) WHERE phase > 0 GROUP BY location, wave"""

COVID_COUNTS_BY_DELAY = """
WITH d AS MATERIALIZED (
  SELECT *, CAST(date_diff('day', date, CAST(reported_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS delay FROM covid_deaths
),
spans AS (SELECT location, unnest(range(0, greatest(max(delay), 0) + 1)) AS days_after FROM d GROUP BY location),
known AS (
  SELECT s.location, s.days_after, d.date, d.new_cases, row_number() OVER (
           PARTITION BY s.location, s.days_after, d.date ORDER BY reported_at DESC, iso_code DESC NULLS LAST,
             continent DESC NULLS LAST, population DESC NULLS LAST, total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
             total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST) AS place
  FROM spans s LEFT JOIN d ON d.location = s.location AND d.delay <= s.days_after
),
counts AS (
  SELECT location, CAST(days_after AS INTEGER) AS days_after, count(date) AS known_dates,
         CAST(COALESCE(sum(new_cases), 0) AS BIGINT) AS known_cases
  FROM known WHERE place = 1 GROUP BY location, days_after
)
SELECT *, known_cases / NULLIF(CAST(last_value(known_cases) OVER (PARTITION BY location ORDER BY days_after
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS DOUBLE), 0) AS known_share
FROM counts"""
