"""COVID-19 workload: daily case, death and vaccination reports per location.

Two panels keyed by ``(location, date)``: ``covid_deaths`` (cases and deaths,
cumulative ``total_*`` and daily ``new_*`` columns) and ``covid_vaccinations``
(doses and people vaccinated as text).  Roll-up rows (World, continents,
income groups) have a NULL continent.  Neither key is enforced: reports are
repeated, revised and late, and one location files several reports a day.

Queries that say "every row counts" read the raw reports; the others read
the current report per ``(location, date)`` (greatest ``reported_at``, then
the other columns, NULL lowest), chosen with a map-side-combined aggregate.
Joined queries pre-aggregate each panel to one row per ``(location, date)``
(or per the output group) before joining, so a location with many reports a
day is combined on the map side and the join moves at most a few rows per
location and day.  Every query is a function of ``(spark, data_dir)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.functions.numeric import percentage, rounded_percentage, rounded_ratio
from panelwise.functions.text import parse_count, unreadable
from panelwise.operators.aggregates import peak, ratio_of_sums, span_completeness
from panelwise.operators.dedup import keep_latest
from panelwise.operators.ranking import rank_extremes
from panelwise.operators.windows import (
    previous_present,
    running_total_of_join,
    trailing_days,
    week_start,
)
from panelwise.sources.catalog import conform, publish_shared_view, publish_view, stage, store_in_buckets
from panelwise.sources.readers import covid_deaths, covid_vaccinations
from panelwise.sources.schemas import COVID_DEATHS, COVID_VACCINATIONS_TYPED, STAGED_VACCINATIONS
from panelwise.sources.storage import new_location, pin, subpath

KEY = ["location", "date"]
# Literals of the queries.
STATES_PATTERN = "%states%"
US = "United States"
TOP_N = 10
LATE_AFTER_DAYS = 2
ROLLING_VIEW = "percent_population_vaccinated"
ROLLUP_VIEW = "pop_vs_vac"
SUMMARY_VIEW = "covid_summary"
COVERAGE_STEP = 10
STAGING_TABLE = "staged_vaccinations"
_MICROS_PER_DAY = 86_400_000_000


def _countries(df: DataFrame) -> DataFrame:
    return df.filter(F.col("continent").isNotNull())


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def latest_reports(deaths: DataFrame) -> DataFrame:
    """The current report per (location, date): greatest ``reported_at``, then the
    other columns in table order, NULL lowest.  Exact repeats collapse."""
    return keep_latest(deaths, KEY, ["reported_at"]).select(*deaths.columns)


def parse_vaccinations(vacc: DataFrame) -> DataFrame:
    """Vaccination reports with their text counts parsed to bigint."""
    return vacc.withColumn("new_vaccinations", parse_count("new_vaccinations")) \
               .withColumn("people_vaccinated", parse_count("people_vaccinated"))


# --- single-panel reports -----------------------------------------------------

def covid_inspect_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case and death columns of every report, by location and date."""
    return (covid_deaths(spark, data_dir)
            .select("location", "date", "total_cases", "new_cases", "total_deaths")
            .orderBy("location", "date", "total_cases", "new_cases", "total_deaths"))


def covid_death_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths as a percentage of cases per report, for locations whose name contains
    'states' in any case; two decimals."""
    df = covid_deaths(spark, data_dir).filter(F.col("location").ilike(STATES_PATTERN))
    return (df.select("location", "date", "total_cases", "total_deaths",
                      rounded_percentage("total_deaths", "total_cases", 2)
                      .alias("death_percentage"))
            .orderBy("location", "date", "total_cases", "total_deaths"))


def covid_infection_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases as a percentage of population for every report, unrounded."""
    df = covid_deaths(spark, data_dir)
    return (df.select("location", "date", "population", "total_cases",
                      percentage("total_cases", "population").alias("covid_percentage"))
            .orderBy("location", "date", "total_cases", "population"))


def covid_peak_infection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest case count and highest infected share per (location, population)."""
    out = peak(covid_deaths(spark, data_dir), "total_cases", ["location", "population"],
               share_of="population", name="highest_infection_count",
               share_name="percent_population_infected")
    return out.orderBy(F.desc_nulls_last("percent_population_infected"), "location", "population")


def covid_deaths_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest cumulative death count per country location, largest first."""
    out = peak(_countries(covid_deaths(spark, data_dir)), "total_deaths", ["location"],
               name="total_death_count")
    return out.orderBy(F.desc_nulls_last("total_death_count"), "location")


def covid_deaths_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per continent, the worst single country row's cumulative deaths (not a sum)."""
    out = peak(_countries(covid_deaths(spark, data_dir)), "total_deaths", ["continent"],
               name="total_death_count")
    return out.orderBy(F.desc_nulls_last("total_death_count"), "continent")


def _with_new_cases(df: DataFrame) -> DataFrame:
    return _countries(df).filter(F.col("new_cases") > 0)


_TOTAL_NAMES = ("total_deaths", "total_cases", "death_percentage")


def covid_global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total new cases and deaths over country rows with new cases, and their percentage."""
    out = ratio_of_sums(_with_new_cases(covid_deaths(spark, data_dir)), "new_deaths", "new_cases",
                        names=_TOTAL_NAMES)
    return out.select("total_cases", "total_deaths", "death_percentage")


def covid_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global new cases, deaths and death percentage (two decimals) per date."""
    out = ratio_of_sums(_with_new_cases(covid_deaths(spark, data_dir)), "new_deaths", "new_cases",
                        keys=["date"], scale=2, names=_TOTAL_NAMES)
    return out.select("date", "total_cases", "total_deaths", "death_percentage").orderBy("date")


def covid_case_fatality_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total new cases, deaths and death percentage per country location on days with new cases."""
    out = ratio_of_sums(_with_new_cases(covid_deaths(spark, data_dir)), "new_deaths", "new_cases",
                        keys=["location"], scale=2, names=_TOTAL_NAMES)
    return out.select("location", "total_cases", "total_deaths", "death_percentage")


def covid_negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with negative new cases or new deaths (corrections), all columns."""
    df = covid_deaths(spark, data_dir)
    return df.filter((F.col("new_cases") < 0) | (F.col("new_deaths") < 0))


def covid_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: reports, reports arriving more than two days after their date,
    and the worst delay in days between a report's date and its UTC arrival date."""
    df = covid_deaths(spark, data_dir)
    delay = F.datediff(utc_date("reported_at"), F.col("date"))
    return (df.withColumn("_delay", delay).groupBy("location").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("_delay") > LATE_AFTER_DAYS, 1)).alias("late_reports"),
        F.max("_delay").cast("int").alias("max_delay_days")))


def covid_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date per location, distinct days reported and days missing between."""
    return span_completeness(covid_deaths(spark, data_dir), "location", "date", "first_date",
                             "last_date", "days_reported", "missing_days", days=True)


def covid_rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each continent roll-up's daily new cases beside the sum over that continent's countries."""
    df = covid_deaths(spark, data_dir).select("continent", "location", "date", "new_cases")
    continents = _countries(df).select(F.col("continent").alias("location")).distinct()
    rollups = (df.filter(F.col("continent").isNull())
               .join(continents, "location", "left_semi")
               .groupBy(F.col("location").alias("continent"), "date")
               .agg(F.sum("new_cases").alias("rollup_new_cases")))
    countries = (_countries(df).groupBy("continent", "date")
                 .agg(F.sum("new_cases").alias("country_new_cases")))
    return rollups.join(countries, ["continent", "date"], "full_outer") \
        .select("continent", "date", "rollup_new_cases", "country_new_cases")


def covid_distinct_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct country locations reporting per date (HyperLogLog++, 1% rsd)."""
    df = covid_deaths(spark, data_dir)
    country_location = F.when(F.col("continent").isNotNull(), F.col("location"))
    return df.groupBy("date").agg(
        F.approx_count_distinct(country_location, 0.01).cast("double").alias("approx_locations"))


def covid_new_cases_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and approximate median and 90th percentile of daily new cases per continent."""
    df = _countries(covid_deaths(spark, data_dir)).filter(F.col("new_cases").isNotNull())
    q = F.percentile_approx("new_cases", [0.5, 0.9], 10000)
    return (df.groupBy("continent").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("continent", "n_rows",
                    F.col("_q")[0].cast("long").alias("approx_median_new_cases"),
                    F.col("_q")[1].cast("long").alias("approx_p90_new_cases")))


# --- current reports ----------------------------------------------------------

def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_reports(covid_deaths(spark, data_dir))


def write_keyed(df: DataFrame, location: str, keys: list[str]) -> DataFrame:
    """Write ``df`` clustered and sorted by ``keys`` to a new folder and read it back."""
    df.repartition(*keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def covid_latest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current report per (location, date), written as a table keyed by both."""
    out = new_location(spark, "covid_latest_reports")
    return write_keyed(_latest(spark, data_dir), subpath(out, "table"), KEY)


def peak_day(latest: DataFrame) -> DataFrame:
    """Per location of a current-reports table, the most new cases in a day and the
    earliest date with that count (NULL for a location without new cases)."""
    best = F.max(F.when(F.col("new_cases").isNotNull(),
                        F.struct(F.col("new_cases"), (-F.unix_date("date")).alias("d"))))
    return (latest.groupBy("location").agg(best.alias("_best"))
            .select("location", F.col("_best.new_cases").alias("peak_new_cases"),
                    F.date_from_unix_date(-F.col("_best.d")).alias("peak_date")))


def rolling_7day_cases(latest: DataFrame) -> DataFrame:
    """Seven-day trailing count and mean of new cases per location and date."""
    out = trailing_days(latest, "new_cases", ["location"], "date", 7,
                        "days_reported", "avg_new_cases_7d")
    return out.select("location", "date", "new_cases", "days_reported", "avg_new_cases_7d")


def weekly_totals(latest: DataFrame) -> DataFrame:
    """Weekly (Monday-started) new cases, deaths, peak cumulative cases and days per location."""
    return latest.groupBy("location", week_start("date").alias("week_start")).agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.max("total_cases").alias("max_total_cases"),
        F.count(F.lit(1)).alias("days_reported"))


def _changes(latest: DataFrame, col: str, falls_only: bool) -> DataFrame:
    prev = previous_present(latest.select("location", "date", col), col, ["location"], "date")
    changed = (F.col(col) < F.col(f"prev_{col}")) if falls_only else (
        F.col(col) != F.col(f"prev_{col}"))
    return prev.filter(changed).select("location", "date", "prev_date", f"prev_{col}", col)


def cumulative_drops(latest: DataFrame) -> DataFrame:
    """Current reports whose cumulative cases fall below the previous reported day's."""
    return _changes(latest, "total_cases", falls_only=True)


def population_changes(latest: DataFrame) -> DataFrame:
    """Current reports whose population differs from the location's previous reported day."""
    return _changes(latest, "population", falls_only=False)


# Query name -> analysis of a current-reports table (one row per location and date).
LATEST_ANALYSES = {
    "covid_peak_day": peak_day,
    "covid_rolling_7day_cases": rolling_7day_cases,
    "covid_weekly_totals": weekly_totals,
    "covid_cumulative_drops": cumulative_drops,
    "covid_population_changes": population_changes,
}


def covid_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, the most new cases in a day and the earliest date with that count."""
    return peak_day(_latest(spark, data_dir))


def covid_rolling_7day_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing count and mean of new cases per location and date."""
    return rolling_7day_cases(_latest(spark, data_dir))


def covid_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday-started) new cases, deaths, peak cumulative cases and days per location."""
    return weekly_totals(_latest(spark, data_dir))


def covid_cumulative_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports whose cumulative cases fall below the previous reported day's."""
    return cumulative_drops(_latest(spark, data_dir))


def covid_population_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reports whose population differs from the location's previous reported day."""
    return population_changes(_latest(spark, data_dir))


def name_key(col: str) -> Column:
    """A location name with case and runs of spaces ignored."""
    return F.lower(F.regexp_replace(F.trim(F.col(col)), " +", " "))


def covid_location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location names, across both panels, that differ only in case or spacing: each
    variant beside its shared key and the number of variants, to review before joins
    that compare names exactly."""
    names = (covid_deaths(spark, data_dir).select("location")
             .unionByName(covid_vaccinations(spark, data_dir).select("location"))
             .distinct().withColumn("name_key", name_key("location")))
    counted = names.withColumn("n_variants",
                               F.count(F.lit(1)).over(Window.partitionBy("name_key")))
    return counted.filter(F.col("n_variants") > 1).select("name_key", "location", "n_variants")


def covid_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, the days that joining both panels leaves out, and those lost to spelling alone.

    Spellings of a name differ in case or white space only.  They are compared beside the
    join, which takes names as they are, and so do the results.
    """
    deaths = covid_deaths(spark, data_dir).select(*KEY).distinct().withColumn("reported", F.lit(True))
    doses = (_latest_vaccinations(spark, data_dir).select(*KEY, "new_vaccinations").withColumn("vaccinated", F.lit(True)))
    days = deaths.join(doses, KEY, "full")
    spelling = F.lower(F.trim(F.regexp_replace("location", r"[\s\p{Z}]+", " ")))
    same_name = Window.partitionBy(spelling, "date")
    lacking = F.col("reported").isNull() | F.col("vaccinated").isNull()
    # a table has the day under another spelling if any name has it there, as this one has not
    elsewhere = F.when(F.col("reported").isNull(), F.max("reported").over(same_name)).otherwise(
        F.max("vaccinated").over(same_name))
    marked = days.withColumn("respelt", lacking & elsewhere.isNotNull())
    return marked.groupBy("location").agg(
        F.count("reported").alias("death_dates"), F.count("vaccinated").alias("vaccination_dates"),
        F.count(F.when(~lacking, 1)).alias("common_dates"),
        F.coalesce(F.sum(F.when(F.col("reported").isNull(), F.col("new_vaccinations"))), F.lit(0)).alias("lost_doses"),
        F.count(F.when(F.col("respelt"), 1)).alias("spelling_dates"))


# --- ingest -------------------------------------------------------------------

@dataclass
class IngestResult:
    table: DataFrame
    quarantine: DataFrame
    summary: DataFrame
    location: str


def _key_text(df: DataFrame) -> Column:
    return F.concat_ws("|", F.col("location"), F.col("date").cast("string"),
                       F.col("reported_at").cast("string"))


_MISSING_KEY = "missing location, date or reported_at"


def _has_key() -> Column:
    return (F.col("location").isNotNull() & F.col("date").isNotNull()
            & F.col("reported_at").isNotNull())


def ingest_covid_deaths(raw: DataFrame, location: str) -> IngestResult:
    """Validate case and death reports and write the typed table, quarantine and summary.

    Rows missing location, date or reported_at go to the quarantine; the
    summary counts negative corrections, missing populations and repeated
    (location, date) pairs, whose rows stay in the table.
    """
    spark = raw.sparkSession
    table = raw.filter(_has_key())
    quarantine = raw.filter(~_has_key()).select(
        F.lit("covid_deaths").alias("source"), _key_text(raw).alias("row_key"),
        F.lit(_MISSING_KEY).alias("reason"))
    per_pair = table.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when((F.col("new_cases") < 0) | (F.col("new_deaths") < 0), 1)).alias("_neg"),
        F.count(F.when(F.col("population").isNull(), 1)).alias("_nopop"))
    summary = per_pair.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows_kept"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negative_rows"),
        F.coalesce(F.sum("_nopop"), F.lit(0)).cast("long").alias("null_population_rows"),
        F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_pairs"))
    paths = {k: subpath(location, k) for k in ("table", "quarantine", "summary")}
    table.write.mode("errorifexists").parquet(paths["table"])
    quarantine.write.mode("errorifexists").parquet(paths["quarantine"])
    summary.write.mode("errorifexists").parquet(paths["summary"])
    return IngestResult(spark.read.schema(COVID_DEATHS).parquet(paths["table"]),
                        spark.read.parquet(paths["quarantine"]),
                        spark.read.parquet(paths["summary"]), location)


def ingest_covid_vaccinations(raw: DataFrame, location: str) -> IngestResult:
    """Parse vaccination counts and write the typed table and its quarantine.

    Rows missing location, date or reported_at are dropped; rows whose
    non-blank count text cannot be read keep NULL in the table and are also
    listed in the quarantine with the offending text.
    """
    spark = raw.sparkSession
    parsed = parse_vaccinations(raw)
    table = parsed.filter(_has_key())
    nv, pv = parse_count("new_vaccinations"), parse_count("people_vaccinated")
    reason = (F.when(~_has_key(), F.lit(_MISSING_KEY))
              .when(unreadable("new_vaccinations", nv),
                    F.concat(F.lit("unreadable new_vaccinations: "), F.col("new_vaccinations")))
              .when(unreadable("people_vaccinated", pv),
                    F.concat(F.lit("unreadable people_vaccinated: "), F.col("people_vaccinated"))))
    quarantine = (raw.select(F.lit("covid_vaccinations").alias("source"),
                             _key_text(raw).alias("row_key"), reason.alias("reason"))
                  .filter(F.col("reason").isNotNull()))
    summary = table.agg(F.count(F.lit(1)).alias("rows_kept"))
    paths = {k: subpath(location, k) for k in ("table", "quarantine")}
    table.write.mode("errorifexists").parquet(paths["table"])
    quarantine.write.mode("errorifexists").parquet(paths["quarantine"])
    return IngestResult(spark.read.schema(COVID_VACCINATIONS_TYPED).parquet(paths["table"]),
                        spark.read.parquet(paths["quarantine"]), summary, location)


def covid_deaths_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated case and death reports, written as a typed table."""
    raw = covid_deaths(spark, data_dir)
    return ingest_covid_deaths(raw, new_location(spark, "covid_deaths_ingest")).table


def covid_vaccinations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination reports with parsed counts, written as a typed table."""
    raw = covid_vaccinations(spark, data_dir)
    return ingest_covid_vaccinations(raw, new_location(spark, "covid_vaccinations_ingest")).table


def latest_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """One current, parsed vaccination report per (location, date)."""
    parsed = parse_vaccinations(vaccinations).filter(_has_key())
    return keep_latest(parsed, KEY, ["reported_at"]).select(*parsed.columns)


def _latest_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_vaccinations(covid_vaccinations(spark, data_dir))


def covid_vaccination_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current vaccination reports whose cumulative people vaccinated falls below the
    location's previous reported day with a count."""
    latest = _latest_vaccinations(spark, data_dir).select("location", "date", "people_vaccinated")
    prev = previous_present(latest, "people_vaccinated", ["location"], "date")
    return (prev.filter(F.col("people_vaccinated") < F.col("prev_people_vaccinated"))
            .select("location", "date", "prev_date", "prev_people_vaccinated", "people_vaccinated"))


def covid_vaccinations_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current, parsed vaccination report per (location, date), written as a keyed table."""
    latest = _latest_vaccinations(spark, data_dir)
    out = new_location(spark, "covid_vaccinations_latest")
    return write_keyed(latest, subpath(out, "table"), KEY)


# --- joined panels ------------------------------------------------------------

def _rolling(deaths: DataFrame, vaccinations: DataFrame, deaths_filter: Column | None = None) -> DataFrame:
    """Every country deaths row beside every vaccinations row of equal location and
    date, with the running total of parsed doses over the location's pairs."""
    d = _countries(deaths).select("continent", "location", "date", "population")
    if deaths_filter is not None:
        d = d.filter(deaths_filter)
    v = vaccinations.select(
        "location", "date", "new_vaccinations",
        parse_count("new_vaccinations").alias("_doses"))
    return running_total_of_join(d, v, ["location"], "date", "_doses",
                                 "rolling_people_vaccinated")


_ROLLING_COLUMNS = ["continent", "location", "date", "population", "new_vaccinations",
                    "rolling_people_vaccinated"]


def covid_rolling_vaccinations_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined panels for the United States with a running total of new vaccinations."""
    rolled = _rolling(covid_deaths(spark, data_dir), covid_vaccinations(spark, data_dir), F.col("location") == US)
    return rolled.select(*_ROLLING_COLUMNS)


def rolling_percentage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccinations per country location with their percentage of population."""
    return _rolling(deaths, vaccinations).select(
        *_ROLLING_COLUMNS, percentage("rolling_people_vaccinated", "population").alias("vaccine_percentage"))


def covid_rolling_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running vaccinations per country location with their percentage of population."""
    return rolling_percentage(covid_deaths(spark, data_dir), covid_vaccinations(spark, data_dir))


def store_panels(spark: SparkSession, data_dir: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Both panels as tables in equal buckets by location and date, which joins on them read without a shuffle."""
    return (store_in_buckets(covid_deaths(spark, data_dir), "covid_deaths_stored", KEY, buckets),
            store_in_buckets(covid_vaccinations(spark, data_dir), "covid_vaccinations_stored", KEY, buckets))


def covid_rolling_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running vaccinations from panels stored for repeated joins on location and date."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rolling_percentage(*store_panels(spark, data_dir, buckets))


def covid_rolling_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined country panels with running vaccinations, published as a view and read back."""
    rolled = _rolling(covid_deaths(spark, data_dir), covid_vaccinations(spark, data_dir)).select(*_ROLLING_COLUMNS)
    return publish_view(rolled, ROLLING_VIEW)


def staged_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined deaths and vaccinations grouped per day, in the staging table's column order.

    Grouped by deaths' continent, location, date and population and by the
    parsed doses, with ``total_vaccines`` the doses summed over the group's
    pairs.  Both sides are counted per group before the join, so the sum is
    doses x deaths rows x vaccination rows and no pair is materialised.
    """
    d = (deaths.groupBy("continent", "location", "date", "population")
         .agg(F.count(F.lit(1)).alias("_d_rows")))
    v = (vaccinations
         .select("location", "date", parse_count("new_vaccinations").alias("new_vaccinations"))
         .groupBy("location", "date", "new_vaccinations")
         .agg(F.count(F.lit(1)).alias("_v_rows")))
    j = d.join(v, KEY, "inner")
    total = F.col("new_vaccinations") * F.col("_d_rows") * F.col("_v_rows")
    return j.select("continent", "location", "date", "population", "new_vaccinations",
                    total.alias("total_vaccines"))


def staged_rows_of(dates: DataFrame, deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """The staged rows of ``dates``, which holds each of its days once.

    Reports of other days are left out before any shuffle, and the rest are shuffled once,
    by location and date, for both the counts and the join.
    """
    def affected(reports: DataFrame, *columns: str) -> DataFrame:
        return reports.select(*KEY, *columns).join(F.broadcast(dates), "date", "left_semi").repartition(*KEY)

    return staged_rows(affected(deaths, "continent", "population"), affected(vaccinations, "new_vaccinations"))


def staged_totals(staged: DataFrame) -> DataFrame:
    """Total vaccinations per country location and population of staged rows."""
    return _countries(staged).groupBy("location", "population").agg(F.sum("total_vaccines").alias("total_vaccines"))


def covid_staged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the grouped join into a typed table, then total vaccinations per country
    location and population, largest first."""
    rows = staged_rows(covid_deaths(spark, data_dir), covid_vaccinations(spark, data_dir))
    staged = stage(rows, STAGING_TABLE, STAGED_VACCINATIONS)
    return staged_totals(staged).orderBy(F.desc_nulls_last("total_vaccines"), "location", "population")


class StagedDeliveries:
    """The staged table under ``location``, kept current from one delivery of reports to the next.

    A delivery stages its dates anew, from all their reports so far, in a folder of its
    own.  Reports are only ever added, so the newest rows of a date replace all earlier
    ones, and no date without new reports is read or written.
    """

    _STORED = T.StructType([*STAGED_VACCINATIONS.fields, T.StructField("delivery", T.IntegerType())])

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def add(self, delivery: int, deaths: DataFrame, vaccinations: DataFrame, new: Column) -> None:
        """Stage the dates of ``new`` reports; ``deaths`` and ``vaccinations`` hold all that are delivered so far."""
        dates = pin(deaths.where(new).select("date").union(vaccinations.where(new).select("date")).distinct())
        rows = staged_rows_of(dates, deaths, vaccinations)
        (conform(rows, STAGED_VACCINATIONS).write.mode("errorifexists")
         .parquet(subpath(self.location, f"delivery={delivery}")))

    def read(self) -> DataFrame:
        """The staged rows as of the last delivery."""
        rows = self.spark.read.schema(self._STORED).parquet(self.location)
        newest = rows.groupBy("date").agg(F.max("delivery").alias("delivery"))
        # a row for each day, however many rows are staged
        return rows.join(F.broadcast(newest), ["date", "delivery"], "left_semi").select(*STAGED_VACCINATIONS.names)


def covid_totals_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged totals after each yearly delivery of reports, each recalculating only the days it reports on."""
    deaths, vaccinations = covid_deaths(spark, data_dir), covid_vaccinations(spark, data_dir)
    year = F.year(utc_date("reported_at"))
    folder = new_location(spark, "totals_by_delivery")
    staged, totals = StagedDeliveries(spark, subpath(folder, "staged")), subpath(folder, "totals")
    years = deaths.select(year.alias("y")).union(vaccinations.select(year.alias("y"))).where("y is not null")
    deliveries = [y for y, in years.distinct().orderBy("y").collect()]  # a handful, whatever the number of reports
    for delivery in deliveries:
        staged.add(delivery, deaths.where(year <= delivery), vaccinations.where(year <= delivery), year == delivery)
        staged_totals(staged.read()).write.parquet(subpath(totals, f"delivery={delivery}"))
    written = spark.read.schema("location string, population decimal(18,0), total_vaccines long, delivery int")
    found = written.parquet(*[totals] if deliveries else [])
    return found.select("delivery", "location", "population", "total_vaccines")


def _coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    v = (_countries(covid_vaccinations(spark, data_dir))
         .select("location", "date", parse_count("people_vaccinated").alias("_people"))
         .groupBy(*KEY).agg(F.max("_people").alias("_most"), F.min("_people").alias("_least")))
    d = covid_deaths(spark, data_dir).select("location", "date", "population").distinct()
    j = v.join(d, KEY, "inner")
    share = F.greatest(percentage("_most", "population"), percentage("_least", "population"))
    return j.groupBy("location", "population").agg(
        F.max("_most").alias("total_vaccinated"), F.max(share).alias("vaccine_percentage"))


def covid_vaccination_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak people vaccinated and peak share of population per country location."""
    return _coverage(spark, data_dir).orderBy(
        F.desc_nulls_last("vaccine_percentage"), "location", "population")


def covid_vaccination_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten locations with the highest vaccination share beside the ten with the lowest."""
    cov = _coverage(spark, data_dir).filter(F.col("vaccine_percentage").isNotNull())
    return rank_extremes(cov, "vaccine_percentage", ["location", "population"],
                         {"location": "location", "vaccine_percentage": "vaccine_percentage"},
                         n=TOP_N)


# --- vaccinations panel -------------------------------------------------------

def covid_rollup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak people vaccinated and their share of population for roll-up rows,
    published as a view and read back, largest count first."""
    v = covid_vaccinations(spark, data_dir).filter(F.col("continent").isNull())
    agg = v.groupBy("location", "population").agg(
        F.max(parse_count("people_vaccinated")).alias("total_vac"),
        F.max("population").alias("_max_population"))
    out = agg.select("location", "population", "total_vac",
                     rounded_ratio("total_vac", "_max_population", 2, multiplier=100)
                     .alias("percent_vaccinated"))
    return publish_view(out, ROLLUP_VIEW).orderBy(
        F.desc_nulls_last("total_vac"), "location", "population")


def covid_life_vs_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean life expectancy (two decimals) per country location and GDP per head, by GDP."""
    v = covid_vaccinations(spark, data_dir).filter(
        (F.col("location") != F.col("continent")) & F.col("life_expectancy").isNotNull()
        & F.col("gdp_per_capita").isNotNull())
    life = F.col("life_expectancy").cast("decimal(20,12)")
    out = v.groupBy("location", "gdp_per_capita").agg(
        F.round(F.sum(life) / F.count(life), 2).cast("double").alias("life_expectancy"))
    return out.orderBy("gdp_per_capita", "location")


def covid_daily_vaccinations_us(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed daily new vaccinations reported for the United States, by date."""
    v = covid_vaccinations(spark, data_dir).filter(F.col("location") == F.lit(US))
    doses = parse_count("new_vaccinations")
    return (v.select("location", "date", doses.alias("new_vaccinations"))
            .filter(F.col("new_vaccinations").isNotNull()).orderBy("date"))


# --- repairs and summaries ------------------------------------------------------

def _only_continent(df: DataFrame, name: str) -> DataFrame:
    """Per location whose rows name a continent: that continent, or NULL if they disagree."""
    low, high = F.min("continent"), F.max("continent")
    return _countries(df).groupBy("location").agg(F.when(low == high, low).alias(name))


def only_continents(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """``(location, continent)``: the one continent that death reports name or, if they name none, vaccination reports."""
    own, other = _only_continent(deaths, "_own").withColumn("_named", F.lit(True)), _only_continent(vaccinations, "_other")
    return own.join(other, "location", "full").select(
        "location", F.when(F.col("_named"), F.col("_own")).otherwise(F.col("_other")).alias("continent"))


def repair_continents(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Fill a NULL continent from the location's other reports, else from its vaccination reports.

    It stays NULL where the consulted rows disagree or name none, as for roll-ups.
    Only the rows without a continent are joined, so the bulk of the reports is
    never shuffled.
    """
    missing = deaths.filter(F.col("continent").isNull())
    own = _only_continent(deaths, "_own").withColumn("_named", F.lit(True))
    repaired = (missing.join(own, "location", "left")
                .join(_only_continent(vaccinations, "_other"), "location", "left")
                .withColumn("continent", F.when(F.col("_named"), F.col("_own")).otherwise(F.col("_other"))))
    return _countries(deaths).unionByName(repaired.select(*deaths.columns))


def covid_continent_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case and death report with its missing continent filled in, written as a new table."""
    out = subpath(new_location(spark, "covid_continent_repaired"), "table")
    repaired = repair_continents(covid_deaths(spark, data_dir), covid_vaccinations(spark, data_dir))
    repaired.write.mode("errorifexists").parquet(out)
    return spark.read.schema(COVID_DEATHS).parquet(out)


def covid_fatality_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per reported case by the share of population vaccinated at the time.

    Reports are added up per location, day and population before each day looks up
    the last vaccination count, so the window holds a few rows per location and day
    however many reports a location files.
    """
    reports = (_countries(covid_deaths(spark, data_dir)).filter(F.col("new_cases") > 0)
               .groupBy("location", "date", "population")
               .agg(F.count(F.lit(1)).alias("reports"), F.sum("new_cases").alias("cases"),
                    F.sum("new_deaths").alias("deaths")))
    counts = (_latest_vaccinations(spark, data_dir).filter(F.col("people_vaccinated").isNotNull())
              .select("location", "date", "people_vaccinated"))
    # a day's own count comes before its reports
    so_far = Window.partitionBy("location").orderBy("date", F.col("reports").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    vaccinated = F.coalesce(F.last("people_vaccinated", ignorenulls=True).over(so_far), F.lit(0))
    known = (reports.unionByName(counts, allowMissingColumns=True)
             .withColumn("vaccinated", vaccinated).filter(F.col("reports").isNotNull()))
    steps = F.call_function("div", F.col("vaccinated").cast("decimal(20,0)") * (100 // COVERAGE_STEP),
                            F.nullif(F.col("population"), F.lit(0)).cast("decimal(20,0)"))
    return (known.groupBy((steps * COVERAGE_STEP).cast("int").alias("coverage_from"))
            .agg(F.sum("reports").alias("reports"), F.sum("cases").alias("total_cases"),
                 F.sum("deaths").alias("total_deaths"))
            .withColumn("death_percentage", rounded_percentage("total_deaths", "total_cases", 2)))


def summary(latest: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cases, deaths and vaccinations relative to population per country, continent and world.

    Takes the current reports of both panels.  A country's continent and population
    are the last ones reported; roll-up locations never count.
    """
    def last(col: str) -> Column:
        return F.max_by(col, F.when(F.col(col).isNotNull(), F.col("date"))).alias(col)

    countries = _countries(latest.groupBy("location").agg(
        last("continent"), last("population"), F.max("total_cases").alias("total_cases"),
        F.max("total_deaths").alias("total_deaths")))
    doses = vaccinations.groupBy("location").agg(F.max("people_vaccinated").alias("people_vaccinated"))
    amounts = ["population", "total_cases", "total_deaths", "people_vaccinated"]
    level = F.grouping("continent") + F.grouping("location")
    return (countries.join(doses, "location", "left").rollup("continent", "location")
            .agg(level.alias("_level"), F.count(F.lit(1)).alias("countries"),
                 *[F.sum(c).alias(c) for c in amounts])
            .select(F.when(F.col("_level") == 0, "country").when(F.col("_level") == 1, "continent")
                    .otherwise("world").alias("level"), "continent", "location", "countries", *amounts,
                    percentage("total_cases", "population").alias("infected_percentage"),
                    percentage("total_deaths", "total_cases").alias("death_percentage"),
                    percentage("people_vaccinated", "population").alias("vaccinated_percentage")))


def covid_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary per country, continent and world, published as a view for other sessions."""
    report = summary(_latest(spark, data_dir), _latest_vaccinations(spark, data_dir))
    return publish_shared_view(report, SUMMARY_VIEW)
