"""Life-expectancy workload: clean a country-by-year panel, then explore it.

Cleaning (``clean_panel``) removes surplus copies of a country-year, keeping
the lowest ``row_id``; fills a missing status from the country's other rows
(Developing before Developed); and fills a missing life expectancy with the
rounded mean of the exact previous and next years.  The exploration queries
summarise the cleaned panel: ranges, increases, yearly and per-country means,
GDP and BMI comparisons, cohorts, running totals, trends and completeness.

Every query is a function of ``(spark, data_dir)``, where ``data_dir`` holds
the ``life_records`` Parquet table, and returns a lazy DataFrame.  The jobs
that write tables (``life_records_ingest``, ``life_clean_panel``) write to a
new folder under the session's checkpoint folder and return what they wrote.

Plan shape of the cleaning chain: a map-side-combined aggregate picks the
survivor of each country-year (one exchange on country and year), then one
exchange on country serves both the status fill and the interpolation
windows, which see at most one row per year of a country.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.functions.numeric import safe_divide
from panelwise.functions.text import blank_to_null, is_blank, parse_decimal, unreadable
from panelwise.operators.aggregates import span_completeness
from panelwise.operators.dedup import (
    delete_matching,
    duplicate_keys,
    keep_lowest_id,
    number_duplicates,
    update_from,
)
from panelwise.operators.fill import (
    fill_from_group,
    gap_estimates,
    interpolate_gaps,
    missing_rows,
    overwrite_group,
)
from panelwise.plans import life_analysis as analysis
from panelwise.sources.partitions import PartitionedTable
from panelwise.sources.readers import covid_deaths, life_records, read_csv_text, typed_fields
from panelwise.sources.schemas import LIFE_PANEL, LIFE_RECORDS
from panelwise.sources.storage import new_location, pin, subpath

KEY = ["country", "year"]
# Status values in the order a missing status is filled from a country's other rows.
STATUS_PRIORITY = ["Developing", "Developed"]
PANDEMIC_YEARS = [2020, 2021, 2022]
# Countries whose name differs between the panels: life panel -> COVID-19 panel.
COVID_NAMES = {"United States of America": "United States"}


# --- cleaning steps -----------------------------------------------------------

def normalize(raw: DataFrame, *more: Column) -> DataFrame:
    """Typed life records: NULL-key rows dropped, status trimmed with blanks as NULL,
    life expectancy parsed to decimal(4,1) (unreadable text becomes NULL).  ``more``
    adds columns computed from the raw ones."""
    keyed = raw.filter(F.col("row_id").isNotNull() & F.col("country").isNotNull()
                       & F.col("year").isNotNull())
    return keyed.select(
        "row_id", "country", "year",
        blank_to_null("status").alias("status"),
        parse_decimal("life_expectancy").alias("life_expectancy"),
        "adult_mortality", "bmi", "gdp", *more)


def deduplicate(df: DataFrame, copies: str | None = None) -> DataFrame:
    """Keep the row with the lowest ``row_id`` of each (country, year)."""
    return keep_lowest_id(df, KEY, "row_id", copies=copies)


def fill_status(df: DataFrame) -> DataFrame:
    """Fill a NULL status from the country's other rows, Developing before Developed."""
    return fill_from_group(df, "status", ["country"], STATUS_PRIORITY)


def interpolate_life(df: DataFrame) -> DataFrame:
    """Fill a NULL life expectancy from the exact previous and next years."""
    return interpolate_gaps(df, "life_expectancy", ["country"], "year", scale=1)


def clean_panel(raw: DataFrame) -> DataFrame:
    """The cleaned panel: one row per (country, year), filled status and life expectancy."""
    return interpolate_life(fill_status(deduplicate(normalize(raw))))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_panel(life_records(spark, data_dir))


def _deduplicated_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate(life_records(spark, data_dir))


def _filled_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _deduplicated_raw(spark, data_dir)
    return fill_status(d.withColumn("status", blank_to_null("status")))


# --- ingest and cleaning jobs -------------------------------------------------

@dataclass
class IngestResult:
    table: DataFrame
    quarantine: DataFrame
    location: str


def ingest_life_records(raw: DataFrame, location: str) -> IngestResult:
    """Validate and type raw life records, write them and their quarantine under ``location``.

    Rows missing ``row_id``, ``country`` or ``year`` are set aside; rows whose
    non-blank life expectancy cannot be read stay in the table with NULL and
    are also listed in the quarantine.  Each quarantine row names the table,
    the row's key and the reason.
    """
    key_text = F.concat_ws("|", F.col("row_id").cast("string"), F.col("country"),
                           F.col("year").cast("string"))
    missing_key = (F.col("row_id").isNull() | F.col("country").isNull() | F.col("year").isNull())
    parsed = parse_decimal("life_expectancy")
    reason = (F.when(missing_key, F.lit("missing row_id, country or year"))
              .when(unreadable("life_expectancy", parsed),
                    F.concat(F.lit("unreadable life_expectancy: "), F.col("life_expectancy"))))
    quarantine = (raw.select(F.lit("life_records").alias("source"), key_text.alias("row_key"),
                             reason.alias("reason"))
                  .filter(F.col("reason").isNotNull()))
    table_path, quarantine_path = subpath(location, "table"), subpath(location, "quarantine")
    normalize(raw).write.mode("errorifexists").parquet(table_path)
    quarantine.write.mode("errorifexists").parquet(quarantine_path)
    spark = raw.sparkSession
    return IngestResult(spark.read.schema(LIFE_PANEL).parquet(table_path),
                        spark.read.parquet(quarantine_path), location)


def ingest_life_csv(spark: SparkSession, source: str, location: str) -> IngestResult:
    """Type life records delivered as CSV and write them and their quarantine under ``location``.

    Every record is kept.  A field that is not a value of its type becomes NULL; the
    quarantine lists it with the record's ``row_id``, the column's name and the original text.
    """
    typed = typed_fields(read_csv_text(spark, source, LIFE_RECORDS), LIFE_PANEL)
    table_path, quarantine_path = subpath(location, "table"), subpath(location, "quarantine")
    (typed.select(*LIFE_PANEL.names).withColumn("status", blank_to_null("status"))
     .write.mode("errorifexists").parquet(table_path))
    (typed.select("row_id", F.inline("unreadable")).write.mode("errorifexists").parquet(quarantine_path))
    return IngestResult(spark.read.schema(LIFE_PANEL).parquet(table_path),
                        spark.read.parquet(quarantine_path), location)


@dataclass
class CleanResult:
    table: DataFrame
    still_missing: DataFrame
    location: str


def clean_life_records(raw: DataFrame, location: str) -> CleanResult:
    """Run the cleaning job and write the cleaned panel and a report of remaining gaps.

    The panel goes to ``location/table``, never over its input; the rows still
    missing a status or a life expectancy go to ``location/still_missing``.
    """
    table_path = subpath(location, "table")
    missing_path = subpath(location, "still_missing")
    (clean_panel(raw).repartition("country").sortWithinPartitions(*KEY)
     .write.mode("errorifexists").parquet(table_path))
    spark = raw.sparkSession
    table = spark.read.schema(LIFE_PANEL).parquet(table_path)
    missing = still_missing(table)
    missing.write.mode("errorifexists").parquet(missing_path)
    return CleanResult(table, spark.read.schema(LIFE_PANEL).parquet(missing_path), location)


def life_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed life records written to a new table, with unreadable rows quarantined."""
    raw = life_records(spark, data_dir)
    return ingest_life_records(raw, new_location(spark, "life_records_ingest")).table


def life_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning job; returns the cleaned panel as written."""
    raw = life_records(spark, data_dir)
    return clean_life_records(raw, new_location(spark, "life_clean_panel")).table


def correct_stored(table: PartitionedTable) -> list[int]:
    """Merge the copies of each country-year of a stored table; returns the years that were rewritten.

    The row with the lowest ``row_id`` stays and takes the life expectancy of the latest
    copy that has one.  Years without copies are not touched.
    """
    dated = F.when(F.col("life_expectancy").isNotNull(), F.col("row_id"))
    revised = (table.read().groupBy(*KEY)
               .agg(F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("kept_id"),
                    F.max_by("life_expectancy", dated).alias("life_expectancy"))
               .where("copies > 1"))
    revised = pin(revised)

    def merged(rows: DataFrame) -> DataFrame:
        surplus = rows.join(revised.select(*KEY, "kept_id"), KEY).where("row_id > kept_id")
        return update_from(delete_matching(rows, surplus, ["row_id"]), revised, KEY, ["life_expectancy"])

    return table.change(revised, merged)


def life_corrections_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life records stored as they came, then corrected in place by their own revisions."""
    table = PartitionedTable(spark, subpath(new_location(spark, "life_corrections"), "table"), LIFE_PANEL, "year")
    table.create(normalize(life_records(spark, data_dir)))
    correct_stored(table)
    return table.read()


def life_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting what the cleaning job did: rows read, duplicates removed,
    statuses filled and still missing, values interpolated and still missing."""
    raw = life_records(spark, data_dir)
    d = deduplicate(normalize(raw), copies="_copies")
    d = d.withColumn("_status_was_missing", F.col("status").isNull()) \
         .withColumn("_life_was_missing", F.col("life_expectancy").isNull())
    c = interpolate_life(fill_status(d))
    return c.agg(
        F.sum("_copies").cast("long").alias("rows_read"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("duplicates_removed"),
        F.count(F.when(F.col("_status_was_missing") & F.col("status").isNotNull(), 1))
        .alias("status_filled"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("status_missing"),
        F.count(F.when(F.col("_life_was_missing") & F.col("life_expectancy").isNotNull(), 1))
        .alias("life_interpolated"),
        F.count(F.when(F.col("life_expectancy").isNull(), 1)).alias("life_missing"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "rows_read", "duplicates_removed", "status_filled", "status_missing",
        "life_interpolated", "life_missing")])


def cleaning_changes(raw: DataFrame) -> DataFrame:
    """One row per change that cleaning makes: rows removed, statuses and values filled."""
    old = [F.col(c).alias(f"_old_{c}") for c in ("status", "life_expectancy")]
    d = deduplicate(normalize(raw, *old))
    c = interpolate_life(fill_status(d.withColumn("_no_status", F.col("status").isNull())
                                     .withColumn("_no_life_expectancy", F.col("life_expectancy").isNull())))

    def filled(col: str) -> Column:
        return F.when(F.col(f"_no_{col}") & F.col(col).isNotNull(), F.struct(
            F.lit(col).alias("change"), F.col(f"_old_{col}").alias("old_value"),
            F.col(col).cast("string").alias("new_value")))

    fills = (c.select("row_id", "country", "year", F.inline(F.array_compact(F.array(
        filled("status"), filled("life_expectancy"))))))
    # comparing ids, which are spread evenly, keeps a key with very many copies out of one task
    removed = (normalize(raw).select("row_id", "country", "year").join(d.select("row_id"), "row_id", "left_anti")
               .withColumn("change", F.lit("removed")))
    return (fills.unionByName(removed, allowMissingColumns=True)
            .select("row_id", "change", "country", "year", "old_value", "new_value"))


def life_cleaning_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change the cleaning job makes, with the old and new value, for review."""
    return cleaning_changes(life_records(spark, data_dir))


# --- duplicate reports and cleaning previews ----------------------------------

def life_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-years occurring more than once in the raw records, with their copy count."""
    return duplicate_keys(life_records(spark, data_dir), KEY, "num_of_copies")


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = life_records(spark, data_dir).select("row_id", "country", "year")
    n = number_duplicates(raw, KEY, [F.col("row_id")], "row_num")
    return n.select("row_id",
                    F.concat(F.col("country"), F.col("year").cast("string")).alias("country_year"),
                    "row_num")


def life_numbered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record numbered within its country-year, lowest row id first."""
    return _numbered(spark, data_dir)


def life_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The surplus copies: every raw record but the lowest row id of its country-year."""
    return _numbered(spark, data_dir).filter(F.col("row_num") > 1)


def life_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without surplus copies, text unchanged."""
    return _deduplicated_raw(spark, data_dir)


def life_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated records whose status is NULL or blank."""
    return missing_rows(_deduplicated_raw(spark, data_dir), ["status"])


def life_missing_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated records whose life expectancy text is NULL or blank."""
    return missing_rows(_deduplicated_raw(spark, data_dir), ["life_expectancy"])


def life_distinct_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-blank statuses, trimmed; case matters."""
    d = _deduplicated_raw(spark, data_dir)
    return d.select(blank_to_null("status").alias("status")).filter(
        F.col("status").isNotNull()).distinct()


def life_developing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries with at least one row whose trimmed status is exactly Developing."""
    d = _deduplicated_raw(spark, data_dir)
    return d.filter(F.trim("status") == F.lit("Developing")).select("country").distinct()


def life_status_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated records with missing status filled from the country's other rows."""
    return _filled_raw(spark, data_dir)


def life_status_overwritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of a country having a Developing row set to Developing."""
    d = _deduplicated_raw(spark, data_dir)
    return overwrite_group(d, "status", ["country"], "Developing",
                           F.trim("status") == F.lit("Developing"))


def _filled_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_status(deduplicate(normalize(life_records(spark, data_dir))))


def life_gap_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing life expectancies that have both adjacent years, with the estimate."""
    g = gap_estimates(_filled_typed(spark, data_dir), "life_expectancy", ["country"], "year")
    return g.select("country", "curr_year", "life_expectancy", "prev_year",
                    "prev_life_expectancy", "next_year", "next_life_expectancy",
                    "avg_life_expectancy")


def life_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, status-filled records with single-year gaps interpolated."""
    return interpolate_life(_filled_typed(spark, data_dir))


# --- exploration of the cleaned panel (see life_analysis) -----------------------

def life_inspect_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of the inspected countries."""
    return analysis.inspect_countries(_cleaned(spark, data_dir))


def life_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum life expectancy per country, zeros included."""
    return analysis.min_max(_cleaned(spark, data_dir))


def life_min_max_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum per country, without countries having a zero or no extreme."""
    return analysis.min_max_nonzero(_cleaned(spark, data_dir))


def life_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum minus minimum life expectancy per country, largest first."""
    return analysis.increase(_cleaned(spark, data_dir))


def life_increase_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country with the i-th highest increase beside the one with the i-th lowest."""
    return analysis.increase_extremes(_cleaned(spark, data_dir))


def life_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-zero life expectancy per year, to two decimals."""
    return analysis.by_year(_cleaned(spark, data_dir))


def life_vs_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean life expectancy and BMI per country over non-zero life expectancy, by BMI."""
    return analysis.vs_bmi(_cleaned(spark, data_dir))


def life_vs_bmi_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean life expectancy and BMI per country, without a zero rounded mean BMI."""
    return analysis.vs_bmi_nonzero(_cleaned(spark, data_dir))


def life_bmi_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten highest beside ten lowest countries by rounded mean BMI, with mean life expectancy."""
    return analysis.bmi_extremes(_cleaned(spark, data_dir))


def life_vs_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean life expectancy and GDP per country, zeros included."""
    return analysis.vs_gdp(_cleaned(spark, data_dir))


def life_gdp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-year life expectancy and GDP where neither is zero, by GDP."""
    return analysis.gdp_snapshot(_cleaned(spark, data_dir))


def life_gdp_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-year counts and mean life expectancy at or above and at or below the GDP threshold."""
    return analysis.gdp_cohorts(_cleaned(spark, data_dir))


def life_gdp_cohorts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The GDP cohorts for every year."""
    return analysis.gdp_cohorts_by_year(_cleaned(spark, data_dir))


def life_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean life expectancy per status, zeros included; NULL status is its own group."""
    return analysis.by_status(_cleaned(spark, data_dir))


def life_by_status_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct countries and mean life expectancy per status."""
    return analysis.by_status_countries(_cleaned(spark, data_dir))


def life_running_mortality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult mortality and its running total by year for one country (name ignoring case)."""
    return analysis.running_mortality(_cleaned(spark, data_dir))


def life_running_mortality_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of adult mortality by year for every country."""
    return analysis.running_mortality_all(_cleaned(spark, data_dir))


def life_year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in life expectancy from the exact previous year; no comparison across gaps."""
    return analysis.year_over_year_change(_cleaned(spark, data_dir))


def life_gdp_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the correlation of life expectancy with GDP across countries, zeros excluded."""
    return analysis.gdp_correlation(_cleaned(spark, data_dir))


def life_bmi_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the correlation of life expectancy with BMI across countries, zeros excluded."""
    return analysis.bmi_correlation(_cleaned(spark, data_dir))


def life_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the least-squares yearly trend of non-zero life expectancy."""
    return analysis.trend_slope(_cleaned(spark, data_dir))


def life_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a country's cleaned status differs from its previous year with a status."""
    return analysis.status_changes(_cleaned(spark, data_dir))


def life_bmi_unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-years whose positive BMI is below a fifth of both adjacent years' BMI."""
    return analysis.bmi_unit_slips(_cleaned(spark, data_dir))


def life_mortality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country-years whose adult mortality is below a tenth of the country's median."""
    return analysis.mortality_outliers(_cleaned(spark, data_dir))


def life_panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year per country, years present and years missing in between."""
    return span_completeness(life_records(spark, data_dir), "country", "year",
                             "first_year", "last_year", "years_present", "missing_years")


def still_missing(df: DataFrame) -> DataFrame:
    """Rows of a cleaned panel still missing a status or a life expectancy."""
    return df.filter(is_blank(F.col("status")) | F.col("life_expectancy").isNull())


def life_gdp_best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the GDP that best separates countries of low and high life expectancy."""
    return analysis.gdp_best_split(_cleaned(spark, data_dir))


def life_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Life expectancy explained by GDP, BMI, adult mortality and development status together."""
    return analysis.factor_regression(_cleaned(spark, data_dir))


# --- beside the COVID-19 panel ---------------------------------------------------

def mortality_vs_covid(panel: DataFrame, deaths: DataFrame) -> DataFrame:
    """Each country's adult mortality in the pandemic years beside its COVID-19 deaths of the year.

    ``deaths`` holds cumulative counts, so a year's deaths are the growth of the highest
    count.  One aggregate per location finds the figures of all years.
    """
    before = PANDEMIC_YEARS[0] - 1
    country = (panel.filter(F.col("year").between(before, PANDEMIC_YEARS[-1]))
               .select("country", "year", "adult_mortality"))
    earlier = F.max(F.when(F.col("year") == before, F.col("adult_mortality"))).over(Window.partitionBy("country"))
    country = (country.withColumn(f"adult_mortality_{before}", earlier).filter(F.col("year") > before)
               .withColumn("location", F.coalesce(*[F.when(F.col("country") == ours, theirs)
                                                    for ours, theirs in COVID_NAMES.items()], F.col("country"))))

    reported = F.year("date")
    highest = deaths.groupBy("location").agg(
        *[F.coalesce(F.max(F.when(reported <= y, F.col("total_deaths"))), F.lit(0)).alias(f"deaths_{y}")
          for y in [before, *PANDEMIC_YEARS]],
        *[F.max(F.when(reported == y, F.col("population"))).alias(f"population_{y}") for y in PANDEMIC_YEARS])
    yearly = highest.select("location", F.inline(F.array(*[F.struct(
        F.lit(y).alias("year"), (F.col(f"deaths_{y}") - F.col(f"deaths_{y - 1}")).alias("covid_deaths"),
        F.col(f"population_{y}").alias("population")) for y in PANDEMIC_YEARS])))
    return (country.join(yearly, ["location", "year"])
            .select("country", "year", "adult_mortality", f"adult_mortality_{before}", "covid_deaths",
                    (safe_divide("covid_deaths", "population") * 1000).alias("covid_deaths_per_1000")))


def life_mortality_vs_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adult mortality in 2020-2022 beside the COVID-19 deaths of the same country and year."""
    # filling status and life expectancy leaves mortality as it is
    panel = deduplicate(normalize(life_records(spark, data_dir)))
    return mortality_vs_covid(panel, covid_deaths(spark, data_dir))
