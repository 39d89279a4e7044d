"""Life expectancy where figures are missing or need a fair comparison: completed panels, estimated status, peers.

Windows run over one row per year of a country or one per country of a year, after
the records of a country-year have become one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from panelwise.functions.text import parse_decimal
from panelwise.plans.life import life_clean_panel, life_status_filled

#: Figures that can be unknown, and whether 0 stands for unknown.
FIGURES = {"life_expectancy": True, "adult_mortality": False, "bmi": True, "gdp": True}
#: Countries' worth of trust in the spread of all countries, beside that of one status.
PRIOR_COUNTRIES = 3


def _known(figure: str) -> Column:
    return F.nullif(figure, F.lit(0)) if FIGURES[figure] else F.col(figure)


# --- complete panel -----------------------------------------------------------

def complete_panel(filled: DataFrame) -> DataFrame:
    """Every country and year of ``filled``, one row per country-year, with unknown figures on lines between known ones."""
    filled = filled.where("country is not null and year is not null")
    first, last = filled.agg(F.min("year"), F.max("year")).first()
    years = F.sequence(F.lit(first), F.lit(last)) if first is not None else F.array().cast("array<int>")
    panel = (filled.select("country").distinct().select("country", F.explode(years).alias("year"))
             .join(filled.select("country", "year", "status", *[
                 _known(f).cast("decimal(20,1)").alias(f) for f in FIGURES]), ["country", "year"], "left"))
    before = Window.partitionBy("country").orderBy("year")
    after = before.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def nearest(figure: str) -> tuple[Column, Column]:
        at = F.when(F.col(figure).isNotNull(), F.struct("year", F.col(figure).alias("value")))
        return F.last(at, True).over(before), F.first(at, True).over(after)

    sides = {f: nearest(f) for f in FIGURES}
    panel = panel.select("country", "year", F.coalesce(F.last("status", True).over(before),
                                                       F.first("status", True).over(after)).alias("status"), *FIGURES,
                         *[c.alias(f"{f}_{side}") for f in FIGURES for c, side in zip(sides[f], ("before", "after"))])

    def completed(figure: str) -> Column:
        low, high = F.col(f"{figure}_before"), F.col(f"{figure}_after")
        line = (low["value"] * (high["year"] - F.col("year")) + high["value"] * (F.col("year") - low["year"])) / (
            high["year"] - low["year"])
        # decimals: a quotient of years is never so near to a half that its last digit matters
        return F.coalesce(figure, F.when(low.isNotNull() & high.isNotNull(), F.round(line, 1)), low["value"], high["value"])

    kinds = {"life_expectancy": "decimal(4,1)", "bmi": "decimal(4,1)"}
    return panel.select(
        "country", "year", "status", *[completed(f).cast(kinds.get(f, "decimal(20,1)")).alias(f) for f in FIGURES],
        F.array_compact(F.array(*[F.when(F.col(f).isNull() & completed(f).isNotNull(), F.lit(f)) for f in FIGURES]))
        .alias("estimated"))


def life_complete_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country in every year, with unknown figures estimated from the country's other years."""
    filled = life_status_filled(spark, data_dir)
    return complete_panel(filled.withColumn("life_expectancy", parse_decimal("life_expectancy")))


# --- estimated status ---------------------------------------------------------

def _developed(totals: pd.DataFrame) -> Callable[[pd.Series, pd.Series], pd.Series]:
    """The chance that a country is developed, from the sums ``totals`` of each status and of all countries.

    Each status is a normal distribution of the figures.  A country's own figures are first
    taken out of the sums of its status, so that its status has no part in its estimate.
    """
    size = len(FIGURES)
    sums = {name: (row["n"], np.array(row["one"], float), np.array(row["two"], float).reshape(size, size))
            for name, row in totals.set_index("name").iterrows()}
    n, one, two = sums["all"]
    middle = one / n
    spread = np.diag(np.maximum(np.diag(two / n - np.outer(middle, middle)), 1.0))
    none = 0, np.zeros(size), np.zeros((size, size))

    def fit(x: np.ndarray, own: bool, name: str) -> float:
        n, one, two = sums.get(name, none)
        if own:
            n, one, two = n - 1, one - x, two - np.outer(x, x)
        mean = (one + middle) / (n + 1)
        around = two - np.outer(one, mean) - np.outer(mean, one) + n * np.outer(mean, mean)
        cover = (around + PRIOR_COUNTRIES * spread) / (n + PRIOR_COUNTRIES)
        away = x - mean
        return np.log(n + 1) - (np.linalg.slogdet(cover)[1] + away @ np.linalg.solve(cover, away)) / 2

    def chances(figures: pd.Series, status: pd.Series) -> pd.Series:
        out = []
        for values, own in zip(figures, status):
            x = np.array(values, float)
            lead = fit(x, own == "Developed", "Developed") - fit(x, own == "Developing", "Developing")
            out.append(round(1 / (1 + np.exp(-np.clip(lead, -30, 30))), 9))
        return pd.Series(out, dtype=float)

    chances.__annotations__ = {"figures": pd.Series, "status": pd.Series, "return": pd.Series}
    return chances


def estimated_status(panel: DataFrame) -> DataFrame:
    """The status of each country of a cleaned ``panel`` beside the one that its figures suggest.

    Figures are logarithms of the country's means in whole thousandths, whose sums are exact
    in any order.  Zeros are no figures here, and a country
    without a figure gets the mean of all countries.
    """
    votes = F.count(F.when(F.col("status") == "Developed", 1)), F.count(F.when(F.col("status") == "Developing", 1))
    countries = panel.groupBy("country").agg(
        F.when(votes[0] > votes[1], "Developed").when(votes[1] > 0, "Developing").alias("status"),
        *[F.round(1000 * F.log1p(F.avg(F.nullif(f, F.lit(0)).cast("decimal(20,1)")).cast("double")))
          .cast("long").alias(f) for f in FIGURES])
    usual = countries.agg(*[F.coalesce(F.round(F.avg(f)), F.lit(0)).cast("long").alias(f) for f in FIGURES]).first()
    countries = countries.select("country", "status", F.array(*[
        F.coalesce(f, F.lit(usual[f])) for f in FIGURES]).alias("figures"))
    places = range(len(FIGURES))
    # three rows at most, whatever the number of countries
    totals = (countries.select(F.explode(F.array_compact(F.array(F.lit("all"), "status"))).alias("name"), "figures")
              .groupBy("name").agg(
                  F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("figures")[i]) for i in places]).alias("one"),
                  F.array(*[F.sum(F.col("figures")[i] * F.col("figures")[j]) for i in places for j in places]).alias("two"))
              .toPandas())
    if len(totals) < 2:
        return countries.select("country", "status", F.lit(None).cast("string").alias("estimated_status"),
                                F.lit(None).cast("double").alias("probability_developed"))
    chance = F.pandas_udf(_developed(totals), DoubleType())
    return (countries.withColumn("probability_developed", chance("figures", "status"))
            .select("country", "status", F.when(F.col("probability_developed") >= 0.5, "Developed")
                    .otherwise("Developing").alias("estimated_status"), "probability_developed"))


def life_status_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Development status estimated from a country's other figures, beside the recorded one."""
    return estimated_status(life_clean_panel(spark, data_dir))


# --- peers --------------------------------------------------------------------

def vs_gdp_peers(panel: DataFrame) -> DataFrame:
    """Life expectancy beside that of countries within a tenth of the GDP in the same year.

    Countries up to a GDP are counted by running totals: a country's peers are those up to
    its upper bound without those below its lower one, so no pairs are built.
    """
    used = panel.where("gdp > 0 and life_expectancy <> 0")
    gdp, tenths = F.col("gdp").cast("decimal(20,0)"), (F.col("life_expectancy") * 10).cast("long")
    marks = used.select("country", "year", "gdp", "life_expectancy", F.inline(F.array(
        F.struct((gdp * 20).alias("at"), F.lit(0).alias("side"), F.lit(1).alias("one"), tenths.alias("tenths")),
        F.struct((gdp * 22).alias("at"), F.lit(1).alias("side"), F.lit(0).alias("one"), F.lit(0).alias("tenths")),
        F.struct((gdp * 18 - 1).alias("at"), F.lit(-1).alias("side"), F.lit(0).alias("one"), F.lit(0).alias("tenths")))))
    up_to = Window.partitionBy("year").orderBy("at")
    summed = marks.select("*", F.sum("one").over(up_to).alias("countries"), F.sum("tenths").over(up_to).alias("years"))
    around = summed.groupBy("country", "year", "gdp", "life_expectancy").agg(
        (F.sum(F.col("side") * F.col("countries")) - 1).alias("peers"),
        (F.sum(F.col("side") * F.col("years")) - tenths).alias("tenths"))
    mean = F.round(F.col("tenths").cast("decimal(18,0)") / F.nullif(F.col("peers") * 10, F.lit(0)), 2).cast("decimal(6,2)")
    return (around.select("country", "year", "gdp", "life_expectancy", "peers", mean.alias("peer_life_expectancy"))
            .withColumn("difference", (F.col("life_expectancy") - F.col("peer_life_expectancy")).cast("decimal(6,2)")))


def life_vs_gdp_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer or shorter people live than in countries of similar GDP in the same year."""
    return vs_gdp_peers(life_clean_panel(spark, data_dir))
