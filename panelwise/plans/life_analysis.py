"""Analyses of a cleaned life-expectancy panel, as transforms of the panel DataFrame.

Each function takes the cleaned panel (one row per country and year, the
schema ``sources.schemas.LIFE_PANEL``) and returns its result.  Run the
cleaning job once and apply these to the written table, so every analysis
starts from a typed, deduplicated panel instead of re-cleaning raw records:

    panel = spark.read.schema(LIFE_PANEL).parquet(cleaned_path)
    life_analysis.increase(panel).show()

Windows here partition by country, which after cleaning holds at most one
row per year, and aggregates combine on the map side.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.numeric import rounded_ratio
from panelwise.operators.aggregates import (
    correlation,
    group_means,
    ols_slope,
    threshold_cohorts,
    value_range,
)
from panelwise.operators.fill import with_neighbours
from panelwise.operators.ranking import rank_extremes
from panelwise.operators.windows import previous_exact, previous_present, running_total

# Literals of the analyses.
SNAPSHOT_YEAR = 2022
GDP_THRESHOLD = 1800
INSPECTED_COUNTRIES = ["Afghanistan", "Albania"]
MORTALITY_COUNTRY = "United States of America"
TOP_N = 10
# A BMI below this fraction of both exact neighbours is reported as a likely unit slip.
BMI_SLIP_FRACTION = 0.2
# Adult mortality below this fraction of the country's median is reported as implausibly small.
MORTALITY_OUTLIER_FRACTION = 0.1


def _nonzero_life(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("life_expectancy") != 0)


def inspect_countries(panel: DataFrame) -> DataFrame:
    """Rows of the inspected countries (exact names)."""
    return panel.filter(F.col("country").isin(INSPECTED_COUNTRIES))


def min_max(panel: DataFrame) -> DataFrame:
    """Minimum and maximum life expectancy per country, zeros included."""
    return value_range(panel, "life_expectancy", ["country"])


def min_max_nonzero(panel: DataFrame) -> DataFrame:
    """Minimum and maximum per country, without countries having a zero or no extreme."""
    return value_range(panel, "life_expectancy", ["country"], drop_zero=True)


def _increase(panel: DataFrame) -> DataFrame:
    return value_range(panel, "life_expectancy", ["country"], drop_zero=True,
                       spread="life_increase")


def increase(panel: DataFrame) -> DataFrame:
    """Maximum minus minimum life expectancy per country (a decline counts too), largest first."""
    return _increase(panel).orderBy(F.desc("life_increase"), F.asc("country"))


def increase_extremes(panel: DataFrame) -> DataFrame:
    """The country with the i-th highest increase beside the one with the i-th lowest."""
    return rank_extremes(_increase(panel), "life_increase", ["country"],
                         {"country": "country", "life_increase": "life_increase"})


def by_year(panel: DataFrame) -> DataFrame:
    """Mean non-zero life expectancy per year, to two decimals."""
    return group_means(_nonzero_life(panel), ["year"],
                       {"avg_life_expectancy": "life_expectancy"}, 2).orderBy("year")


def _life_bmi(panel: DataFrame) -> DataFrame:
    return group_means(_nonzero_life(panel), ["country"],
                       {"avg_life_expectancy": "life_expectancy", "avg_bmi": "bmi"}, 1)


def vs_bmi(panel: DataFrame) -> DataFrame:
    """Mean life expectancy and BMI per country over non-zero life expectancy, by BMI."""
    return _life_bmi(panel).orderBy(F.asc_nulls_first("avg_bmi"), F.asc("country"))


def vs_bmi_nonzero(panel: DataFrame) -> DataFrame:
    """As ``vs_bmi`` without countries whose rounded mean BMI is zero or missing."""
    return (_life_bmi(panel).filter(F.col("avg_bmi") != 0)
            .orderBy(F.asc("avg_bmi"), F.asc("country")))


def bmi_extremes(panel: DataFrame) -> DataFrame:
    """Ten highest beside ten lowest countries by rounded mean BMI, with mean life expectancy."""
    means = group_means(panel.filter(F.col("life_expectancy") > 0), ["country"],
                        {"avg_life_expectancy": "life_expectancy", "avg_bmi": "bmi"}, 1)
    return rank_extremes(means.filter(F.col("avg_bmi") > 0), "avg_bmi", ["country"],
                         {"country": "country", "avg_life_expectancy": "avg_life_expectancy",
                          "avg_bmi": "avg_bmi"}, n=TOP_N)


def vs_gdp(panel: DataFrame) -> DataFrame:
    """Mean life expectancy and GDP per country, zeros included."""
    return group_means(panel, ["country"],
                       {"avg_life_expectancy": "life_expectancy", "avg_gdp": "gdp"}, 1)


def gdp_snapshot(panel: DataFrame) -> DataFrame:
    """Snapshot-year life expectancy and GDP where neither is zero, by GDP."""
    return (panel.filter((F.col("year") == SNAPSHOT_YEAR) & (F.col("life_expectancy") != 0)
                         & (F.col("gdp") != 0))
            .select("country", "life_expectancy", "gdp")
            .orderBy("gdp", "country"))


def _cohorts(panel: DataFrame, keys: list[str]) -> DataFrame:
    return threshold_cohorts(panel, "gdp", GDP_THRESHOLD, "life_expectancy", 2, keys=keys,
                             high="high_gdp", low="low_gdp")


def gdp_cohorts(panel: DataFrame) -> DataFrame:
    """Count and mean life expectancy of snapshot-year rows at or above, and at or below,
    the GDP threshold (a row at the threshold is in both)."""
    return _cohorts(panel.filter(F.col("year") == SNAPSHOT_YEAR), [])


def gdp_cohorts_by_year(panel: DataFrame) -> DataFrame:
    """The GDP cohorts for every year."""
    return _cohorts(panel, ["year"])


def by_status(panel: DataFrame) -> DataFrame:
    """Mean life expectancy per status, zeros included; NULL status is its own group."""
    return group_means(panel, ["status"], {"avg_life_expectancy": "life_expectancy"}, 1)


def by_status_countries(panel: DataFrame) -> DataFrame:
    """Distinct countries and mean life expectancy per status."""
    return group_means(panel, ["status"], {"avg_life_expectancy": "life_expectancy"}, 1,
                       distinct={"num_of_countries": "country"})


def _mortality(panel: DataFrame) -> DataFrame:
    out = running_total(panel, "adult_mortality", ["country"], "year", "rolling_total",
                        unique=True)
    return out.select("country", "year", "adult_mortality", "rolling_total")


def running_mortality(panel: DataFrame) -> DataFrame:
    """Adult mortality and its running total by year for one country (name ignoring case)."""
    return _mortality(panel.filter(F.col("country").ilike(MORTALITY_COUNTRY))) \
        .orderBy("country", "year")


def running_mortality_all(panel: DataFrame) -> DataFrame:
    """Running total of adult mortality by year for every country."""
    return _mortality(panel)


def year_over_year_change(panel: DataFrame) -> DataFrame:
    """Change in life expectancy from the exact previous year; no comparison across gaps."""
    df = previous_exact(panel, "life_expectancy", ["country"], "year")
    return (df.filter(F.col("life_expectancy").isNotNull()
                      & F.col("prev_life_expectancy").isNotNull())
            .select("country", "year", "life_expectancy", "prev_life_expectancy",
                    (F.col("life_expectancy") - F.col("prev_life_expectancy"))
                    .cast("decimal(4,1)").alias("change")))


def gdp_correlation(panel: DataFrame) -> DataFrame:
    """Per year, the correlation of life expectancy with GDP across countries, zeros excluded."""
    df = panel.filter((F.col("life_expectancy") != 0) & (F.col("gdp") != 0))
    return correlation(df, "life_expectancy", "gdp", ["year"])


def bmi_correlation(panel: DataFrame) -> DataFrame:
    """Per year, the correlation of life expectancy with BMI across countries, zeros excluded."""
    df = panel.filter((F.col("life_expectancy") > 0) & (F.col("bmi") > 0))
    return correlation(df, "life_expectancy", "bmi", ["year"])


def trend_slope(panel: DataFrame) -> DataFrame:
    """Per country, the least-squares yearly trend of non-zero life expectancy."""
    return ols_slope(_nonzero_life(panel), "life_expectancy", "year", ["country"],
                     "n_years", "slope")


def status_changes(panel: DataFrame) -> DataFrame:
    """Years in which a country's status differs from its previous year with a status:
    candidates for mislabelled years."""
    prev = previous_present(panel.select("country", "year", "status"), "status",
                            ["country"], "year")
    return (prev.filter(F.col("prev_status").isNotNull()
                        & (F.col("status") != F.col("prev_status")))
            .select("country", "year", "prev_year", "prev_status", "status"))


def bmi_unit_slips(panel: DataFrame) -> DataFrame:
    """Country-years whose positive BMI is below a fifth of both adjacent years' BMI,
    the signature of a value entered in the wrong unit."""
    n = with_neighbours(panel.select("country", "year", "bmi"), "bmi", ["country"], "year")
    slip = ((F.col("bmi") > 0) & (F.col("bmi") < F.col("prev_bmi") * F.lit(BMI_SLIP_FRACTION))
            & (F.col("bmi") < F.col("next_bmi") * F.lit(BMI_SLIP_FRACTION)))
    return n.filter(slip).select("country", "year", "bmi", "prev_bmi", "next_bmi")


def mortality_outliers(panel: DataFrame) -> DataFrame:
    """Country-years whose adult mortality is below a tenth of the country's median,
    flagged before running totals of mortality are read.  The exact median runs
    over a window on country, which sees at most one row per year."""
    df = panel.select("country", "year", "adult_mortality")
    med = df.withColumn("median_adult_mortality",
                        F.median("adult_mortality").over(Window.partitionBy("country")))
    low = F.col("adult_mortality") < F.col("median_adult_mortality") * F.lit(
        MORTALITY_OUTLIER_FRACTION)
    return med.filter(low).select("country", "year", "adult_mortality", "median_adult_mortality")


def gdp_best_split(panel: DataFrame) -> DataFrame:
    """Per year, the GDP that best separates countries of low and high life expectancy.

    The threshold leaves the smallest squared differences from the means of its two
    sides; ties go to the lowest.  Countries of equal GDP are added up first, so the
    running sums see one row per GDP value of a year.  Sums are exact: life expectancy
    counts in tenths.
    """
    tenths = (F.col("life_expectancy") * 10).cast("long")
    values = (_nonzero_life(panel).filter(F.col("gdp") != 0).groupBy("year", "gdp")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(tenths).alias("s"), F.sum(tenths * tenths).alias("q")))
    year = Window.partitionBy("year")
    below = year.orderBy("gdp").rowsBetween(Window.unboundedPreceding, -1)

    def exact(col: str) -> Column:
        return F.col(col).cast("decimal(18,0)")

    sides = (values.select("year", "gdp", F.sum("n").over(below).alias("low_n"), F.sum("s").over(below).alias("low_s"),
                           *[F.sum(c).over(year).alias(c) for c in "nsq"])
             .filter(F.col("low_n").isNotNull()))
    apart = (exact("n") * exact("low_s") - exact("low_n") * exact("s")).cast("double")
    spread = (exact("n") * exact("q") - exact("s") * exact("s")).cast("double")
    share = F.try_divide(apart * apart / (F.col("low_n").cast("double") * (F.col("n") - F.col("low_n"))), spread)
    # equal splits can differ in the last bits of a double
    order = F.struct(F.coalesce(F.round(share, 14), F.lit(0.0)), -F.col("gdp"))
    best = (sides.withColumn("share", share).groupBy("year")
            .agg(F.max_by(F.struct("gdp", "low_n", "low_s", "n", "s", "share"), order).alias("b")).select("year", "b.*"))
    high_n, high_s = F.col("n") - F.col("low_n"), F.col("s") - F.col("low_s")
    return best.select("year", F.col("gdp").alias("gdp_threshold"), F.col("low_n").alias("low_count"),
                       high_n.alias("high_count"),
                       rounded_ratio("low_s", F.col("low_n") * 10, 2).alias("low_life_expectancy"),
                       rounded_ratio(high_s, high_n * 10, 2).alias("high_life_expectancy"),
                       F.col("share").alias("explained_share"))


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """The exact inverse of a small matrix; None if it has none."""
    size = len(matrix)
    rows = [[*row, *(Fraction(i == j) for j in range(size))] for i, row in enumerate(matrix)]
    for i in range(size):
        pivot = next((r for r in range(i, size) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(size):
            if r != i:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [row[size:] for row in rows]


def factor_regression(panel: DataFrame) -> DataFrame:
    """Least-squares fit of life expectancy on GDP, BMI, adult mortality and development status.

    One pass adds up the products of every two variables, exactly; the fit needs only
    these 21 sums, whatever the number of rows.  Coefficients are NULL where the rows
    leave them open, for example if every country has the same status.
    """
    # variable -> its value as an integer, and how many of these make one unit
    variables = {
        "intercept": (F.lit(1), 1),
        "gdp": (F.col("gdp"), 1),
        "bmi": (F.col("bmi") * 10, 10),
        "adult_mortality": (F.col("adult_mortality"), 1),
        "developed": ((F.col("status") == "Developed").cast("int"), 1),
        "life_expectancy": (F.col("life_expectancy") * 10, 10),
    }
    names = list(variables)
    terms = names[:-1]
    used = (_nonzero_life(panel).filter(F.col("status").isin("Developed", "Developing"))
            .filter((F.col("bmi") != 0) & (F.col("gdp") != 0) & F.col("adult_mortality").isNotNull())
            .select(*[value.cast("decimal(18,0)").alias(name) for name, (value, _) in variables.items()]))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = used.agg(*[F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0)).alias(f"{a}*{b}") for a, b in pairs]).first()
    product = {}
    for a, b in pairs:
        product[a, b] = product[b, a] = Fraction(sums[f"{a}*{b}"]) / (variables[a][1] * variables[b][1])

    n, y = int(product["intercept", "intercept"]), "life_expectancy"
    inverse = _inverse([[product[a, b] for b in terms] for a in terms])
    rows = [(term, None, None, n, None) for term in terms]
    if inverse:
        fitted = [sum(v * product[b, y] for v, b in zip(row, terms)) for row in inverse]
        residual = product[y, y] - sum(c * product[a, y] for c, a in zip(fitted, terms))
        total = product[y, y] - product["intercept", y] ** 2 / n
        r_squared = float(1 - residual / total) if total else None
        rows = [(term, float(fitted[i]), math.sqrt(residual / (n - len(terms)) * inverse[i][i]) if n > len(terms) else None,
                 n, r_squared) for i, term in enumerate(terms)]
    return panel.sparkSession.createDataFrame(
        rows, "term string, coefficient double, std_error double, n_rows bigint, r_squared double")


# Query name -> analysis of the cleaned panel.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "life_inspect_countries": inspect_countries,
    "life_min_max": min_max,
    "life_min_max_nonzero": min_max_nonzero,
    "life_increase": increase,
    "life_increase_extremes": increase_extremes,
    "life_by_year": by_year,
    "life_vs_bmi": vs_bmi,
    "life_vs_bmi_nonzero": vs_bmi_nonzero,
    "life_bmi_extremes": bmi_extremes,
    "life_vs_gdp": vs_gdp,
    "life_gdp_snapshot": gdp_snapshot,
    "life_gdp_cohorts": gdp_cohorts,
    "life_gdp_cohorts_by_year": gdp_cohorts_by_year,
    "life_by_status": by_status,
    "life_by_status_countries": by_status_countries,
    "life_running_mortality": running_mortality,
    "life_running_mortality_all": running_mortality_all,
    "life_year_over_year_change": year_over_year_change,
    "life_gdp_correlation": gdp_correlation,
    "life_bmi_correlation": bmi_correlation,
    "life_trend_slope": trend_slope,
    "life_status_changes": status_changes,
    "life_bmi_unit_slips": bmi_unit_slips,
    "life_mortality_outliers": mortality_outliers,
    "life_gdp_best_split": gdp_best_split,
    "life_factor_regression": factor_regression,
}
