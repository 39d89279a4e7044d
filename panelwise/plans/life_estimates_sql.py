"""DuckDB statements for the expected results of completed panels and peers."""

from panelwise.plans.life_sql import _NORMALIZED, LIFE_CLEAN_PANEL


def _completed(figure: str, kind: str) -> str:
    """The known value, or the one on the line between the nearest known years."""
    return f"""COALESCE(k.{figure}, (
    SELECT CASE WHEN a.year IS NULL THEN b.{figure} WHEN b.year IS NULL THEN a.{figure} ELSE
      (SELECT sign(p) * ((2 * abs(p) + q) // (2 * q)) FROM (SELECT
         a.{figure} * (b.year - g.year) + b.{figure} * (g.year - a.year) AS p, CAST(b.year - a.year AS HUGEINT) AS q)) END
    FROM (SELECT max(year) AS year, arg_max({figure}, year) AS {figure} FROM known
          WHERE country = g.country AND year < g.year AND {figure} IS NOT NULL) a,
         (SELECT min(year) AS year, arg_min({figure}, year) AS {figure} FROM known
          WHERE country = g.country AND year > g.year AND {figure} IS NOT NULL) b)) AS {figure}"""


_FIGURES = {"life_expectancy": "DECIMAL(4,1)", "adult_mortality": "DECIMAL(20,1)", "bmi": "DECIMAL(4,1)",
            "gdp": "DECIMAL(20,1)"}

LIFE_COMPLETE_PANEL = "WITH" + _NORMALIZED + f""",
known AS (  -- in tenths
  SELECT country, year, status, CAST(NULLIF(life_expectancy, 0) * 10 AS HUGEINT) AS life_expectancy,
         CAST(adult_mortality AS HUGEINT) * 10 AS adult_mortality, CAST(NULLIF(bmi, 0) * 10 AS HUGEINT) AS bmi,
         CAST(NULLIF(gdp, 0) AS HUGEINT) * 10 AS gdp
  FROM filled
),
grid AS (
  SELECT country, CAST(year AS INTEGER) AS year FROM (SELECT DISTINCT country FROM known),
         (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM known)
),
whole AS (
  SELECT g.country, g.year,
         COALESCE(k.status, (SELECT arg_max(status, year) FROM known WHERE country = g.country AND year < g.year),
                  (SELECT arg_min(status, year) FROM known WHERE country = g.country AND year > g.year)) AS status,
         {', '.join(_completed(f, kind) for f, kind in _FIGURES.items())},
         {', '.join(f'k.{f} AS known_{f}' for f in _FIGURES)}
  FROM grid g LEFT JOIN known k ON k.country = g.country AND k.year = g.year
)
SELECT country, year, status, {', '.join(f'CAST({f} / 10 AS {kind}) AS {f}' for f, kind in _FIGURES.items())},
       list_filter([{', '.join(f"CASE WHEN known_{f} IS NULL AND {f} IS NOT NULL THEN '{f}' END" for f in _FIGURES)}],
                   lambda x: x IS NOT NULL) AS estimated
FROM whole"""

LIFE_VS_GDP_PEERS = f"""
WITH used AS MATERIALIZED (SELECT * FROM ({LIFE_CLEAN_PANEL}) WHERE gdp > 0 AND life_expectancy <> 0),
paired AS (
  SELECT u.country, u.year, u.gdp, u.life_expectancy, count(p.country) AS peers,
         CAST(sum(p.life_expectancy) * 10 AS BIGINT) AS tenths
  FROM used u LEFT JOIN used p ON p.year = u.year AND p.country <> u.country
    AND 10 * abs(CAST(p.gdp AS HUGEINT) - u.gdp) <= u.gdp
  GROUP BY ALL
)
SELECT country, year, gdp, life_expectancy, peers,
       CAST((20 * tenths + peers) // (2 * peers) * 0.01 AS DECIMAL(6,2)) AS peer_life_expectancy,
       CAST(life_expectancy - peer_life_expectancy AS DECIMAL(6,2)) AS difference
FROM paired"""
