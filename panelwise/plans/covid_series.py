"""Gap-free COVID-19 series: one row for every location and day, and analyses of it.

The reports skip days, repeat totals that later fall, and leave populations out.  The
cleaned panel has every day from a location's first to its last report.  A total that
falls later was too high, so the lower figure holds from the day it is reached; every
lowered report is listed.  Windows run over the reports of a location, after those of a
day have become one.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators.dedup import keep_latest
from panelwise.plans.covid import latest_reports, latest_vaccinations, only_continents, utc_date
from panelwise.sources.readers import covid_deaths, covid_vaccinations
from panelwise.sources.storage import new_location, subpath

KEY = ["location", "date"]
TOTALS = ("total_cases", "total_deaths")


def daily_series(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """The cleaned panel, with the totals as reported in ``reported_total_cases`` and ``reported_total_deaths``.

    Reports of both panels are put in order once for each direction.  Each then stands for its day and
    those up to the next report, so days without any are neither shuffled nor sorted.
    """
    # reports without a location tell which days there are, but no figures
    known = F.col("location").isNotNull()
    reports = latest_reports(deaths).select(
        *KEY, F.lit(True).alias("of_cases"), *[F.when(known, F.col(c)).alias(c) for c in ("population", *TOTALS)])
    doses = latest_vaccinations(vaccinations).select(*KEY, "people_vaccinated").where("people_vaccinated is not null")
    events = reports.unionByName(doses.withColumn("of_cases", F.lit(False)), allowMissingColumns=True).where("date is not null")

    report_day = F.when(F.col("of_cases"), F.col("date"))
    # from the last day back, so that each day adds to one running minimum
    later = (Window.partitionBy("location").orderBy(F.desc("date"), F.desc("of_cases"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    settled = events.select(
        "*", F.max(report_day).over(later).alias("last"), F.last("population", True).over(later).alias("next_population"),
        *[F.when(F.col(t).isNotNull(), F.greatest(F.min(t).over(later), F.lit(0))).alias(f"settled_{t}") for t in TOTALS])
    in_order = Window.partitionBy("location").orderBy("date", "of_cases")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    total = {(t, name): F.coalesce(F.last(f"settled_{t}", True).over(window), F.lit(0))
             for t in TOTALS for name, window in (("now", so_far), ("before", before))}
    changes = settled.select(
        *KEY, "of_cases", "last", F.min(report_day).over(so_far).alias("first"), F.lead("date").over(in_order).alias("next"),
        F.coalesce(F.last("population", True).over(so_far), "next_population").alias("population"),
        *[F.col(t).alias(f"reported_{t}") for t in TOTALS], *[total[t, "now"].alias(t) for t in TOTALS],
        F.max("people_vaccinated").over(so_far).alias("people_vaccinated"),
        *[(total[t, "now"] - total[t, "before"]).alias(t.replace("total", "new")) for t in TOTALS])
    # the last report of a day knows all of it; vaccinations from before the first report count from that day on
    changes = changes.where("first is not null and date <= last and (next is null or next > date)")
    until = F.least(F.date_sub("next", 1), "last")
    days = (changes.join(only_continents(deaths, vaccinations), "location", "left")
            .withColumn("day", F.explode(F.sequence("date", until))))
    same = F.col("day") == F.col("date")
    return days.select(
        "location", F.col("day").alias("date"), (same & F.col("of_cases") & known).alias("reported"), "population",
        *[F.when(same, F.col(f"reported_{t}")).alias(f"reported_{t}") for t in TOTALS], *TOTALS, "people_vaccinated",
        *[F.when(same, F.col(n)).otherwise(0).alias(n) for n in ("new_cases", "new_deaths")], "continent")


@dataclass
class CleanSeries:
    table: DataFrame
    lowered: DataFrame


def clean_series(deaths: DataFrame, vaccinations: DataFrame, location: str) -> CleanSeries:
    """Write the cleaned panel and the report of totals that were lowered under ``location``."""
    spark, series = deaths.sparkSession, subpath(location, "series")
    daily_series(deaths, vaccinations).write.mode("errorifexists").parquet(series)
    written = spark.read.parquet(series)
    changes = F.array(*[F.struct(F.lit(t).alias("column_name"), F.col(f"reported_{t}").alias("reported_value"),
                                 F.col(t).alias("new_value")) for t in TOTALS])
    lowered = written.select(*KEY, F.inline(changes)).where("reported_value > new_value")
    lowered.write.mode("errorifexists").parquet(subpath(location, "lowered"))
    table = written.select(*KEY, "reported", "continent", "population", "total_cases", "new_cases", "total_deaths",
                           "new_deaths", "people_vaccinated")
    return CleanSeries(table, spark.read.parquet(subpath(location, "lowered")))


def covid_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One gap-free daily series per location, with falling totals corrected, as written."""
    location = new_location(spark, "covid_clean_panel")
    return clean_series(covid_deaths(spark, data_dir), covid_vaccinations(spark, data_dir), location).table


def milestones(panel: DataFrame) -> DataFrame:
    """The first day on which each country of a cleaned ``panel`` had vaccinated 10 %, 20 % ... of its population."""
    countries = panel.where(F.col("continent").isNotNull() & (F.col("people_vaccinated") > 0))
    # the least number of people that makes up each tenth, in whole numbers that never exceed the population
    least = [F.expr(f"population div 10 * {k} + (population % 10 * {k} + 9) div 10") for k in range(1, 11)]
    tenths = sum(((F.col("people_vaccinated") >= people).cast("int") for people in least), F.lit(0))
    reached = (countries.withColumn("tenths", F.when(F.col("population") > 0, tenths).otherwise(0))
               .groupBy("location", "continent", "tenths").agg(F.min("date").alias("date"))
               .withColumn("started", F.min("date").over(Window.partitionBy("location"))).where("tenths > 0"))
    return (reached.select("location", "continent", "date", "started", F.explode(F.sequence(F.lit(1), "tenths")).alias("tenth"))
            .groupBy("location", "continent", "tenth", "started").agg(F.min("date").alias("reached_on"))
            .select("location", (F.col("tenth") * 10).alias("coverage"), "continent", "reached_on",
                    F.datediff("reached_on", "started").alias("days_since_first_dose")))


def covid_vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each country had vaccinated each tenth of its population, and how long that took from its first dose."""
    return milestones(covid_clean_panel(spark, data_dir))


#: Days whose new cases make up a day's level, and the level per 100,000 people that a wave begins with.
LEVEL_DAYS, LEAST_LEVEL = 14, 20
_WAVE = ("location string, wave int, start_date date, peak_date date, end_date date, peak_level bigint, "
         "cases bigint, deaths bigint")


def find_waves(days: pd.DataFrame) -> pd.DataFrame:
    """The waves of one location from its ``days`` in any order, each with its ``level`` and whether it is ``high`` enough."""
    found: list[dict] = []
    wave, lowest = None, None
    for day in days.sort_values("date").itertuples():
        if wave is None:
            lowest = day.level if lowest is None else min(lowest, day.level)
            if not day.high or day.level < 2 * lowest:
                continue
            wave = {"location": day.location, "wave": len(found) + 1, "start_date": day.date, "peak_date": day.date,
                    "end_date": None, "peak_level": day.level, "cases": 0, "deaths": 0}
            found.append(wave)
        wave["cases"] += day.new_cases
        wave["deaths"] += day.new_deaths
        if day.level > wave["peak_level"]:
            wave["peak_level"], wave["peak_date"] = day.level, day.date
        elif 2 * day.level <= wave["peak_level"]:
            wave["end_date"], wave, lowest = day.date, None, day.level
    return pd.DataFrame(found, columns=[c.split()[0] for c in _WAVE.split(", ")])


def waves(panel: DataFrame) -> DataFrame:
    """When the waves of each location of a cleaned ``panel`` began, peaked and ended, and what they brought.

    A wave begins when the cases of two weeks have doubled from their lowest since the last
    one, and ends when they have halved from their highest.
    """
    recent = Window.partitionBy("location").orderBy("date").rowsBetween(1 - LEVEL_DAYS, Window.currentRow)
    high = (F.col("population") > 0) & (F.col("level").cast("decimal(20,0)") * 100_000
                                        >= F.col("population").cast("decimal(20,0)") * LEAST_LEVEL)
    days = panel.select("location", "date", "population", "new_cases", "new_deaths", F.sum("new_cases").over(recent).alias("level"))
    return (days.select("location", "date", "level", F.coalesce(high, F.lit(False)).alias("high"), "new_cases", "new_deaths")
            .groupBy("location").applyInPandas(find_waves, _WAVE))  # a row for each day of a location


def covid_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each location's waves of infection began, peaked and ended, with their cases and deaths."""
    return waves(covid_clean_panel(spark, data_dir))


def counts_by_delay(deaths: DataFrame) -> DataFrame:
    """How many dates and cases of each location were known 0, 1, 2 ... days after the dates concerned.

    Reports become one row per date and delay, then differences to what was known before,
    so that running totals over a location's delays give what was known at each.
    """
    delay = F.greatest(F.datediff(utc_date("reported_at"), F.col("date")), F.lit(0))
    reports = keep_latest(deaths.select("*", delay.alias("delay")).where("delay is not null"), [*KEY, "delay"], ["reported_at"])
    by_delay = Window.partitionBy(*KEY).orderBy("delay")
    cases = F.coalesce("new_cases", F.lit(0))
    changes = (reports.select("location", "delay", (cases - F.lag(cases, 1, 0).over(by_delay)).alias("cases"),
                              F.when(F.row_number().over(by_delay) == 1, 1).otherwise(0).alias("dates"))
               .groupBy("location", "delay").agg(F.sum("cases").alias("cases"), F.sum("dates").alias("dates")))
    spans = changes.groupBy("location").agg(F.max("delay").alias("last"))
    every = spans.select("location", F.explode(F.sequence(F.lit(0), "last")).alias("delay"))
    location = Window.partitionBy("location")
    so_far = location.orderBy("delay")
    known = every.join(changes, ["location", "delay"], "left").select(
        "location", F.col("delay").alias("days_after"),
        F.coalesce(F.sum("dates").over(so_far), F.lit(0)).alias("known_dates"),
        F.coalesce(F.sum("cases").over(so_far), F.lit(0)).alias("known_cases"), F.sum("cases").over(location).alias("final"))
    return known.select("location", "days_after", "known_dates", "known_cases",
                        F.try_divide(F.col("known_cases").cast("double"), F.col("final").cast("double")).alias("known_share"))


def covid_counts_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each location's case count was known so many days after the date concerned."""
    return counts_by_delay(covid_deaths(spark, data_dir))
