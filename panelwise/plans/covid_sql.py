"""Expected-result SQL (DuckDB dialect) for the COVID-19 queries.

Each constant is a standalone query over views named ``covid_deaths`` and
``covid_vaccinations`` and states what the Spark query of the same name
returns.  Running totals are correlated subqueries where the Spark plans use
windows, and "latest report" is a window where Spark uses a struct
aggregate, so the two can check each other.  Rounded percentages are
computed on integers (see ``life_sql``).
"""

# A text count: trimmed plain decimal number truncated toward zero, else NULL.
_COUNT = (r"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+(\.[0-9]+)?') "
          r"THEN TRY_CAST(regexp_extract(trim({c}), '^[+-]?[0-9]+', 0) AS BIGINT) END")


def _count(col: str) -> str:
    return _COUNT.format(c=col)


def _round_ratio(p: str, q: str, scale: int, multiplier: int = 1) -> str:
    """round_half_away(multiplier * p / q, scale) on integers; NULL when q is 0 or NULL."""
    pp = f"(CAST({p} AS HUGEINT) * {multiplier * 10 ** scale})"
    qq = f"CAST({q} AS HUGEINT)"
    return (f"CASE WHEN {qq} <> 0 THEN CAST(sign({pp}) * sign({qq}) * "
            f"((2 * abs({pp}) + abs({qq})) // (2 * abs({qq}))) AS DOUBLE) / {10 ** scale} END")


def _pct(num: str, den: str) -> str:
    """Unrounded num / den * 100 in double precision, NULL on a zero denominator."""
    return f"CAST({num} AS DOUBLE) / CAST(NULLIF({den}, 0) AS DOUBLE) * 100"


# Current report per (location, date): the first in descending order of
# (reported_at, iso_code, continent, population, total_cases, new_cases,
#  total_deaths, new_deaths) with NULL lowest; exact repeats collapse.
_LATEST = r"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location, date
      ORDER BY reported_at DESC NULLS LAST, iso_code DESC NULLS LAST,
               continent DESC NULLS LAST, population DESC NULLS LAST,
               total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
               total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST) AS rn
    FROM covid_deaths)
  WHERE rn = 1
)"""

COVID_INSPECT_CASES = r"""
SELECT location, date, total_cases, new_cases, total_deaths
FROM covid_deaths ORDER BY location, date"""

COVID_DEATH_PERCENTAGE = f"""
SELECT location, date, total_cases, total_deaths,
       {_round_ratio('total_deaths', 'total_cases', 2, 100)} AS death_percentage
FROM covid_deaths WHERE location ILIKE '%states%'
ORDER BY location, date"""

COVID_INFECTION_PERCENTAGE = f"""
SELECT location, date, population, total_cases,
       {_pct('total_cases', 'population')} AS covid_percentage
FROM covid_deaths ORDER BY location, date"""

COVID_PEAK_INFECTION = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max({_pct('total_cases', 'population')}) AS percent_population_infected
FROM covid_deaths GROUP BY location, population
ORDER BY percent_population_infected DESC NULLS LAST"""

COVID_DEATHS_BY_LOCATION = r"""
SELECT location, max(total_deaths) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL
GROUP BY location ORDER BY total_death_count DESC NULLS LAST"""

COVID_DEATHS_BY_CONTINENT = r"""
SELECT continent, max(total_deaths) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL
GROUP BY continent ORDER BY total_death_count DESC NULLS LAST"""

COVID_GLOBAL_TOTALS = f"""
SELECT CAST(sum(new_cases) AS BIGINT) AS total_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_deaths,
       {_pct('sum(new_deaths)', 'sum(new_cases)')} AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL AND new_cases > 0"""

COVID_DAILY_TOTALS = f"""
SELECT date, CAST(sum(new_cases) AS BIGINT) AS total_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_deaths,
       {_round_ratio('sum(new_deaths)', 'sum(new_cases)', 2, 100)} AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL AND new_cases > 0
GROUP BY date ORDER BY date"""

COVID_CASE_FATALITY_BY_LOCATION = COVID_DAILY_TOTALS.replace(
    "SELECT date,", "SELECT location,").replace(
    "GROUP BY date ORDER BY date", "GROUP BY location")

COVID_NEGATIVE_CORRECTIONS = r"""
SELECT * FROM covid_deaths WHERE new_cases < 0 OR new_deaths < 0"""

COVID_LATE_REPORTS = r"""
WITH d AS (
  SELECT location,
         CAST(date_diff('day', date, CAST(reported_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER)
           AS delay
  FROM covid_deaths
)
SELECT location, count(*) AS reports, count(*) FILTER (WHERE delay > 2) AS late_reports,
       max(delay) AS max_delay_days
FROM d GROUP BY location"""

COVID_REPORTING_GAPS = r"""
SELECT location, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days_reported,
       CAST(date_diff('day', min(date), max(date)) + 1 - count(DISTINCT date) AS BIGINT)
         AS missing_days
FROM covid_deaths GROUP BY location"""

COVID_ROLLUP_CONSISTENCY = r"""
WITH continents AS (SELECT DISTINCT continent FROM covid_deaths WHERE continent IS NOT NULL),
rollups AS (
  SELECT location AS continent, date, CAST(sum(new_cases) AS BIGINT) AS rollup_new_cases
  FROM covid_deaths WHERE continent IS NULL AND location IN (SELECT continent FROM continents)
  GROUP BY location, date
),
countries AS (
  SELECT continent, date, CAST(sum(new_cases) AS BIGINT) AS country_new_cases
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent, date
)
SELECT COALESCE(r.continent, c.continent) AS continent, COALESCE(r.date, c.date) AS date,
       r.rollup_new_cases, c.country_new_cases
FROM rollups r FULL OUTER JOIN countries c ON r.continent = c.continent AND r.date = c.date"""

COVID_LATEST_REPORTS = "WITH" + _LATEST + "\nSELECT * FROM latest"

COVID_PEAK_DAY = "WITH" + _LATEST + r""",
peaks AS (SELECT location, max(new_cases) AS peak_new_cases FROM latest GROUP BY location)
SELECT p.location, p.peak_new_cases,
       (SELECT min(l.date) FROM latest l
        WHERE l.location = p.location AND l.new_cases = p.peak_new_cases) AS peak_date
FROM peaks p"""

COVID_ROLLING_7DAY_CASES = "WITH" + _LATEST + r"""
SELECT a.location, a.date, a.new_cases,
       (SELECT count(b.new_cases) FROM latest b WHERE b.location = a.location
          AND b.date BETWEEN a.date - 6 AND a.date) AS days_reported,
       (SELECT avg(CAST(b.new_cases AS DOUBLE)) FROM latest b WHERE b.location = a.location
          AND b.date BETWEEN a.date - 6 AND a.date) AS avg_new_cases_7d
FROM latest a"""

COVID_WEEKLY_TOTALS = "WITH" + _LATEST + r"""
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       max(total_cases) AS max_total_cases, count(*) AS days_reported
FROM latest GROUP BY location, CAST(date_trunc('week', date) AS DATE)"""

COVID_CUMULATIVE_DROPS = "WITH" + _LATEST + r""",
present AS (SELECT location, date, total_cases FROM latest WHERE total_cases IS NOT NULL),
prev AS (
  SELECT a.location, a.date, a.total_cases,
         (SELECT max(b.date) FROM present b
          WHERE b.location = a.location AND b.date < a.date) AS prev_date
  FROM present a
)
SELECT p.location, p.date, p.prev_date, b.total_cases AS prev_total_cases, p.total_cases
FROM prev p JOIN present b ON b.location = p.location AND b.date = p.prev_date
WHERE p.total_cases < b.total_cases"""

COVID_POPULATION_CHANGES = "WITH" + _LATEST + r""",
present AS (SELECT location, date, population FROM latest WHERE population IS NOT NULL),
paired AS (
  SELECT a.location, a.date, a.population,
         (SELECT max(b.date) FROM present b WHERE b.location = a.location AND b.date < a.date)
           AS prev_date
  FROM present a
)
SELECT p.location, p.date, p.prev_date, b.population AS prev_population, p.population
FROM paired p JOIN present b ON b.location = p.location AND b.date = p.prev_date
WHERE p.population <> b.population"""

COVID_LOCATION_NAME_VARIANTS = r"""
WITH names AS (
  SELECT DISTINCT location FROM (SELECT location FROM covid_deaths
                                 UNION ALL SELECT location FROM covid_vaccinations)
),
keyed AS (SELECT lower(regexp_replace(trim(location), ' +', ' ', 'g')) AS name_key, location
          FROM names),
counts AS (SELECT name_key, count(*) AS n_variants FROM keyed GROUP BY name_key)
SELECT k.name_key, k.location, c.n_variants
FROM keyed k JOIN counts c ON c.name_key = k.name_key
WHERE c.n_variants > 1"""

COVID_DEATHS_INGEST = r"""
SELECT * FROM covid_deaths
WHERE location IS NOT NULL AND date IS NOT NULL AND reported_at IS NOT NULL"""

_PARSED_VACCINATIONS = f"""
SELECT iso_code, continent, location, date, population,
       {_count('new_vaccinations')} AS new_vaccinations,
       {_count('people_vaccinated')} AS people_vaccinated,
       gdp_per_capita, life_expectancy, reported_at
FROM covid_vaccinations
WHERE location IS NOT NULL AND date IS NOT NULL AND reported_at IS NOT NULL"""

COVID_VACCINATIONS_INGEST = _PARSED_VACCINATIONS

COVID_VACCINATIONS_LATEST = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY location, date
    ORDER BY reported_at DESC NULLS LAST, iso_code DESC NULLS LAST, continent DESC NULLS LAST,
             population DESC NULLS LAST, new_vaccinations DESC NULLS LAST,
             people_vaccinated DESC NULLS LAST, gdp_per_capita DESC NULLS LAST,
             life_expectancy DESC NULLS LAST) AS rn
  FROM ({_PARSED_VACCINATIONS}))
WHERE rn = 1"""

COVID_JOIN_LOSSES = rf"""
WITH names AS (SELECT location FROM covid_deaths UNION SELECT location FROM covid_vaccinations),
spelt AS (SELECT location, lower(trim(regexp_replace(location, '[\s\p{{Z}}]+', ' ', 'g'))) AS name FROM names),
d AS (SELECT DISTINCT location, name, date FROM covid_deaths JOIN spelt USING (location)),
v AS (SELECT location, name, date, new_vaccinations FROM ({COVID_VACCINATIONS_LATEST}) JOIN spelt USING (location))
SELECT location, (SELECT count(*) FROM d WHERE d.location = s.location) AS death_dates,
       (SELECT count(*) FROM v WHERE v.location = s.location) AS vaccination_dates,
       (SELECT count(*) FROM d JOIN v USING (location, date) WHERE d.location = s.location) AS common_dates,
       COALESCE((SELECT CAST(sum(new_vaccinations) AS BIGINT) FROM v ANTI JOIN d USING (location, date)
                 WHERE v.location = s.location), 0) AS lost_doses,
       (SELECT count(*) FROM (SELECT location, name, date FROM d ANTI JOIN v USING (location, date)) a
        WHERE a.location = s.location AND (a.name, a.date) IN (SELECT (name, date) FROM v))
       + (SELECT count(*) FROM (SELECT location, name, date FROM v ANTI JOIN d USING (location, date)) a
          WHERE a.location = s.location AND (a.name, a.date) IN (SELECT (name, date) FROM d)) AS spelling_dates
FROM spelt s"""

COVID_VACCINATION_DROPS = f"""
WITH latest AS ({COVID_VACCINATIONS_LATEST}),
present AS (SELECT location, date, people_vaccinated FROM latest
            WHERE people_vaccinated IS NOT NULL),
paired AS (
  SELECT a.location, a.date, a.people_vaccinated,
         (SELECT max(b.date) FROM present b WHERE b.location = a.location AND b.date < a.date)
           AS prev_date
  FROM present a
)
SELECT p.location, p.date, p.prev_date, b.people_vaccinated AS prev_people_vaccinated,
       p.people_vaccinated
FROM paired p JOIN present b ON b.location = p.location AND b.date = p.prev_date
WHERE p.people_vaccinated < b.people_vaccinated"""

_PAIRS = f"""
pairs AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         {_count('v.new_vaccinations')} AS doses
  FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
)"""

_ROLLING_SELECT = r"""
SELECT a.continent, a.location, a.date, a.population, a.new_vaccinations,
       CAST((SELECT sum(b.doses) FROM pairs b
             WHERE b.location = a.location AND b.date <= a.date) AS BIGINT)
         AS rolling_people_vaccinated
FROM pairs a"""

COVID_ROLLING_VACCINATIONS_US = ("WITH" + _PAIRS.replace(
    "WHERE d.continent IS NOT NULL",
    "WHERE d.continent IS NOT NULL AND d.location = 'United States'") + _ROLLING_SELECT)

COVID_ROLLING_VIEW = "WITH" + _PAIRS + _ROLLING_SELECT

COVID_ROLLING_PERCENTAGE = ("WITH" + _PAIRS + ",\nrolling AS (" + _ROLLING_SELECT + ")\n"
                            "SELECT *, " + _pct("rolling_people_vaccinated", "population")
                            + " AS vaccine_percentage FROM rolling")

COVID_STAGED_TOTALS = f"""
WITH staged AS (
  SELECT d.continent, d.location, d.date, CAST(d.population AS DECIMAL(18,0)) AS population,
         {_count('v.new_vaccinations')} AS nv,
         sum({_count('v.new_vaccinations')}) AS total_vaccines
  FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
  GROUP BY d.continent, d.location, d.date, d.population, {_count('v.new_vaccinations')}
)
SELECT location, population, CAST(sum(total_vaccines) AS BIGINT) AS total_vaccines
FROM staged WHERE continent IS NOT NULL
GROUP BY location, population
ORDER BY total_vaccines DESC NULLS LAST"""

COVID_TOTALS_BY_DELIVERY = f"""
WITH deliveries AS (
  SELECT year(reported_at) AS delivery FROM covid_deaths UNION SELECT year(reported_at) FROM covid_vaccinations
)
SELECT CAST(y.delivery AS INTEGER) AS delivery, d.location, CAST(d.population AS DECIMAL(18,0)) AS population,
       CAST(sum({_count('v.new_vaccinations')}) AS BIGINT) AS total_vaccines
FROM deliveries y
JOIN covid_deaths d ON year(d.reported_at) <= y.delivery
JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date AND year(v.reported_at) <= y.delivery
WHERE d.continent IS NOT NULL
GROUP BY y.delivery, d.location, d.population"""

_COVERAGE = f"""
coverage AS (
  SELECT v.location, d.population,
         max({_count('v.people_vaccinated')}) AS total_vaccinated,
         max({_pct(_count('v.people_vaccinated'), 'd.population')}) AS vaccine_percentage
  FROM covid_vaccinations v JOIN covid_deaths d ON v.location = d.location AND v.date = d.date
  WHERE v.continent IS NOT NULL
  GROUP BY v.location, d.population
)"""

COVID_VACCINATION_COVERAGE = ("WITH" + _COVERAGE +
                              "\nSELECT * FROM coverage ORDER BY vaccine_percentage DESC NULLS LAST")

COVID_VACCINATION_EXTREMES = "WITH" + _COVERAGE + r""",
kept AS (SELECT * FROM coverage WHERE vaccine_percentage IS NOT NULL),
hi AS (SELECT a.location, a.vaccine_percentage,
         (SELECT count(*) FROM kept b WHERE b.vaccine_percentage > a.vaccine_percentage
            OR (b.vaccine_percentage = a.vaccine_percentage AND (b.location < a.location
                OR (b.location = a.location AND b.population <= a.population)))) AS r
       FROM kept a),
lo AS (SELECT a.location, a.vaccine_percentage,
         (SELECT count(*) FROM kept b WHERE b.vaccine_percentage < a.vaccine_percentage
            OR (b.vaccine_percentage = a.vaccine_percentage AND (b.location < a.location
                OR (b.location = a.location AND b.population <= a.population)))) AS r
       FROM kept a)
SELECT CAST(hi.r AS INTEGER) AS rank, hi.location AS highest_location,
       hi.vaccine_percentage AS highest_vaccine_percentage, lo.location AS lowest_location,
       lo.vaccine_percentage AS lowest_vaccine_percentage
FROM hi JOIN lo ON hi.r = lo.r WHERE hi.r <= 10"""

COVID_ROLLUP_COVERAGE = f"""
SELECT location, population, max({_count('people_vaccinated')}) AS total_vac,
       {_round_ratio(f"max({_count('people_vaccinated')})", 'max(population)', 2, 100)}
         AS percent_vaccinated
FROM covid_vaccinations WHERE continent IS NULL
GROUP BY location, population
ORDER BY total_vac DESC NULLS LAST"""

COVID_LIFE_VS_GDP = f"""
SELECT location, gdp_per_capita,
       {_round_ratio('sum(CAST(life_expectancy AS DECIMAL(24,4))) * 10000', 'count(*) * 10000', 2)}
         AS life_expectancy
FROM covid_vaccinations
WHERE location <> continent AND life_expectancy IS NOT NULL AND gdp_per_capita IS NOT NULL
GROUP BY location, gdp_per_capita
ORDER BY gdp_per_capita, location"""

COVID_DAILY_VACCINATIONS_US = f"""
SELECT location, date, {_count('new_vaccinations')} AS new_vaccinations
FROM covid_vaccinations
WHERE location = 'United States' AND {_count('new_vaccinations')} IS NOT NULL
ORDER BY date"""

# The final state of the streaming jobs equals these batch results.
COVID_DAILY_TOTALS_STREAM = COVID_DAILY_TOTALS

COVID_DEATHS_STREAM_UPSERT = COVID_LATEST_REPORTS

COVID_CUMULATIVE_DOSES_STREAM = f"""
WITH daily AS (
  SELECT location, date, CAST(sum({_count('new_vaccinations')}) AS BIGINT) AS daily_doses
  FROM covid_vaccinations GROUP BY location, date
)
SELECT a.location, a.date, a.daily_doses,
       CAST((SELECT sum(b.daily_doses) FROM daily b
             WHERE b.location = a.location AND b.date <= a.date) AS BIGINT) AS cumulative_doses
FROM daily a"""

COVID_CONTINENT_REPAIRED = r"""
WITH own AS (
  SELECT location, count(DISTINCT continent) AS n, min(continent) AS name FROM covid_deaths GROUP BY location
),
other AS (
  SELECT location, count(DISTINCT continent) AS n, min(continent) AS name FROM covid_vaccinations GROUP BY location
)
SELECT d.* REPLACE (COALESCE(d.continent, CASE WHEN own.n = 1 THEN own.name
                                               WHEN own.n = 0 AND other.n = 1 THEN other.name END) AS continent)
FROM covid_deaths d JOIN own ON own.location = d.location LEFT JOIN other ON other.location = d.location"""

COVID_FATALITY_BY_COVERAGE = f"""
WITH counts AS (
  SELECT location, date, people_vaccinated FROM ({COVID_VACCINATIONS_LATEST})
  WHERE people_vaccinated IS NOT NULL
),
cases AS (SELECT * FROM covid_deaths WHERE continent IS NOT NULL AND new_cases > 0),
known AS (
  SELECT c.*, (CAST(COALESCE(v.people_vaccinated, 0) AS HUGEINT) * 10) // NULLIF(c.population, 0) * 10 AS coverage
  FROM cases c ASOF LEFT JOIN counts v ON v.location = c.location AND v.date <= c.date
)
SELECT CAST(coverage AS INT) AS coverage_from, count(*) AS reports, sum(new_cases) AS total_cases,
       sum(new_deaths) AS total_deaths,
       {_round_ratio('sum(new_deaths)', 'sum(new_cases)', 2, 100)} AS death_percentage
FROM known GROUP BY coverage"""

COVID_SUMMARY_REPORT = "WITH" + _LATEST + f""",
countries AS (
  SELECT l.location,
         (SELECT continent FROM latest x WHERE x.location = l.location AND continent IS NOT NULL
          ORDER BY date DESC LIMIT 1) AS continent,
         (SELECT population FROM latest x WHERE x.location = l.location AND population IS NOT NULL
          ORDER BY date DESC LIMIT 1) AS population,
         max(total_cases) AS total_cases, max(total_deaths) AS total_deaths,
         (SELECT max(people_vaccinated) FROM ({COVID_VACCINATIONS_LATEST}) v
          WHERE v.location = l.location) AS people_vaccinated
  FROM latest l GROUP BY l.location
),
levels AS (
  SELECT 'country' AS level, continent, location, population, total_cases, total_deaths, people_vaccinated
  FROM countries WHERE continent IS NOT NULL
  UNION ALL
  SELECT 'continent', continent, NULL, population, total_cases, total_deaths, people_vaccinated
  FROM countries WHERE continent IS NOT NULL
  UNION ALL
  SELECT 'world', NULL, NULL, population, total_cases, total_deaths, people_vaccinated
  FROM countries WHERE continent IS NOT NULL
),
totals AS (
  SELECT level, continent, location, count(*) AS countries, sum(population) AS population,
         sum(total_cases) AS total_cases, sum(total_deaths) AS total_deaths,
         sum(people_vaccinated) AS people_vaccinated
  FROM levels GROUP BY level, continent, location
)
SELECT *, {_pct('total_cases', 'population')} AS infected_percentage,
       {_pct('total_deaths', 'total_cases')} AS death_percentage,
       {_pct('people_vaccinated', 'population')} AS vaccinated_percentage
FROM totals"""

# Query name -> expected-result SQL.  The approximate queries have none: their
# results are only bounded, not fixed.
COVID_SQL = {
    "covid_inspect_cases": COVID_INSPECT_CASES,
    "covid_death_percentage": COVID_DEATH_PERCENTAGE,
    "covid_infection_percentage": COVID_INFECTION_PERCENTAGE,
    "covid_peak_infection": COVID_PEAK_INFECTION,
    "covid_deaths_by_location": COVID_DEATHS_BY_LOCATION,
    "covid_deaths_by_continent": COVID_DEATHS_BY_CONTINENT,
    "covid_global_totals": COVID_GLOBAL_TOTALS,
    "covid_daily_totals": COVID_DAILY_TOTALS,
    "covid_case_fatality_by_location": COVID_CASE_FATALITY_BY_LOCATION,
    "covid_negative_corrections": COVID_NEGATIVE_CORRECTIONS,
    "covid_late_reports": COVID_LATE_REPORTS,
    "covid_reporting_gaps": COVID_REPORTING_GAPS,
    "covid_rollup_consistency": COVID_ROLLUP_CONSISTENCY,
    "covid_latest_reports": COVID_LATEST_REPORTS,
    "covid_peak_day": COVID_PEAK_DAY,
    "covid_rolling_7day_cases": COVID_ROLLING_7DAY_CASES,
    "covid_weekly_totals": COVID_WEEKLY_TOTALS,
    "covid_cumulative_drops": COVID_CUMULATIVE_DROPS,
    "covid_deaths_ingest": COVID_DEATHS_INGEST,
    "covid_vaccinations_ingest": COVID_VACCINATIONS_INGEST,
    "covid_vaccinations_latest": COVID_VACCINATIONS_LATEST,
    "covid_rolling_vaccinations_us": COVID_ROLLING_VACCINATIONS_US,
    "covid_rolling_percentage": COVID_ROLLING_PERCENTAGE,
    "covid_rolling_stored": COVID_ROLLING_PERCENTAGE,
    "covid_join_losses": COVID_JOIN_LOSSES,
    "covid_rolling_view": COVID_ROLLING_VIEW,
    "covid_staged_totals": COVID_STAGED_TOTALS,
    "covid_totals_by_delivery": COVID_TOTALS_BY_DELIVERY,
    "covid_vaccination_coverage": COVID_VACCINATION_COVERAGE,
    "covid_vaccination_extremes": COVID_VACCINATION_EXTREMES,
    "covid_rollup_coverage": COVID_ROLLUP_COVERAGE,
    "covid_life_vs_gdp": COVID_LIFE_VS_GDP,
    "covid_daily_vaccinations_us": COVID_DAILY_VACCINATIONS_US,
    "covid_population_changes": COVID_POPULATION_CHANGES,
    "covid_vaccination_drops": COVID_VACCINATION_DROPS,
    "covid_location_name_variants": COVID_LOCATION_NAME_VARIANTS,
    "covid_continent_repaired": COVID_CONTINENT_REPAIRED,
    "covid_fatality_by_coverage": COVID_FATALITY_BY_COVERAGE,
    "covid_summary_report": COVID_SUMMARY_REPORT,
}

STREAM_SQL = {
    "covid_daily_totals_stream": COVID_DAILY_TOTALS_STREAM,
    "covid_deaths_stream_upsert": COVID_DEATHS_STREAM_UPSERT,
    "covid_cumulative_doses_stream": COVID_CUMULATIVE_DOSES_STREAM,
}
