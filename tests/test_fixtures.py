"""Hand-sized panels whose rows each trigger one rule, with the expected results.

The countries (Aland, Borea, Cyra, Dune) and their figures are made up for
these tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from panelwise.plans import covid, life
from panelwise.sources.schemas import COVID_DEATHS, COVID_VACCINATIONS, LIFE_RECORDS

D = decimal.Decimal

LIFE_ROWS = [
    (1, "Aland", 2019, "Developing", "58.8", 300, D("20.0"), 900),
    (2, "Aland", 2020, "", "", 290, D("21.0"), 1000),
    (3, "Aland", 2021, "Developing", "58.9", 280, D("22.0"), 1700),
    (4, "Aland", 2022, "Developing", "62.0", 270, D("23.0"), 1800),
    (5, "Aland", 2022, "Developing", "62.0", 270, D("23.0"), 1800),
    (6, "Borea", 2019, "Developed", "80.0", 60, D("0.0"), 40000),
    (7, "Borea", 2021, "", "", None, D("0.0"), 41000),
    (8, "Borea", 2022, "Developed", "81.0", 50, D("0.0"), 42000),
    (9, "Cyra", 2022, "", "0", 0, D("25.0"), 0),
    (10, "Dune", 2019, "Developed", "70.0", 100, D("26.0"), 5000),
    (11, "Dune", 2020, "", "", 100, D("37.0"), 5100),
    (12, "Dune", 2021, "Developing", "", 100, D("28.0"), 5200),
    (13, "Dune", 2022, "Developed", "73.0", 100, D("29.0"), 5300),
]

T0 = dt.datetime(2021, 2, 1, 12, 0, 0)
DEATH_ROWS = [
    ("USA", "America", "United States", dt.date(2021, 1, 1), 1000, 10, 10, None, None, T0),
    ("USA", "America", "United States", dt.date(2021, 1, 2), 1000, 30, 20, 3, 3, T0),
    ("USA", "America", "United States", dt.date(2021, 1, 3), 1000, 30, 0, 4, 1, T0),
    ("CAN", "America", "Canada", dt.date(2021, 1, 1), 500, 0, 0, 0, 0, T0),
    ("CAN", "America", "Canada", dt.date(2021, 1, 2), 500, 50, 50, 10, 10, T0),
    ("GRP_W", None, "World", dt.date(2021, 1, 2), 1500, 80, 70, 13, 13, T0),
]
VACC_ROWS = [
    ("USA", "America", "United States", dt.date(2021, 1, 1), 1000, None, None, 54000.0, 78.9, T0),
    ("USA", "America", "United States", dt.date(2021, 1, 2), 1000, "90", "90", 54000.0, 78.9, T0),
    ("USA", "America", "United States", dt.date(2021, 1, 3), 1000, "30", "100", 54000.0, 78.9, T0),
    ("CAN", "America", "Canada", dt.date(2021, 1, 2), 500, "25", "25", None, 82.4, T0),
    ("GRP_W", None, "World", dt.date(2021, 1, 2), 1500, "115", "115", 15000.0, 72.6, T0),
]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="fixture-tables-")
    for name, rows, schema in (("life_records", LIFE_ROWS, LIFE_RECORDS),
                               ("covid_deaths", DEATH_ROWS, COVID_DEATHS),
                               ("covid_vaccinations", VACC_ROWS, COVID_VACCINATIONS)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(path, f"{name}.parquet"))
    return path


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_duplicates_keep_the_lowest_row_id(spark, folder):
    assert rows(life.life_duplicate_keys(spark, folder), "country", "year", "num_of_copies") == [
        ("Aland", 2022, 2)]
    kept = life.life_deduplicated(spark, folder)
    assert sorted(r.row_id for r in kept.collect()) == [i for i in range(1, 14) if i != 5]
    assert rows(life.life_surplus_rows(spark, folder), "row_id", "country_year", "row_num") == [
        (5, "Aland2022", 2)]


def test_status_priority_beats_majority_and_no_donor_stays_null(spark, folder):
    got = dict(rows(life.life_status_filled(spark, folder), "row_id", "status"))
    assert got[2] == "Developing" and got[11] == "Developing"
    assert got[7] == "Developed"
    assert got[9] is None
    assert got[10] == "Developed"


def test_interpolation_is_exact_and_respects_gaps_and_adjacent_blanks(spark, folder):
    got = dict(rows(life.life_interpolated(spark, folder), "row_id", "life_expectancy"))
    assert got[2] == D("58.9")
    assert got[7] is None and got[11] is None and got[12] is None
    preview = rows(life.life_gap_preview(spark, folder), "country", "curr_year",
                   "avg_life_expectancy")
    assert preview == [("Aland", 2020, D("58.9")), ("Dune", 2020, None), ("Dune", 2021, None)]


def test_increase_and_its_extremes(spark, folder):
    assert rows(life.life_increase(spark, folder), "country", "life_increase") == [
        ("Aland", D("3.2")), ("Borea", D("1.0")), ("Dune", D("3.0"))]
    ext = rows(life.life_increase_extremes(spark, folder), "rank", "highest_country",
               "lowest_country")
    assert ext == [(1, "Aland", "Borea"), (2, "Dune", "Dune"), (3, "Borea", "Aland")]


def test_bmi_means_filter_rows_before_grouping(spark, folder):
    got = dict(rows(life.life_vs_bmi(spark, folder), "country", "avg_bmi"))
    assert got == {"Aland": 21.5, "Borea": 0.0, "Dune": 27.5}
    kept = dict(rows(life.life_vs_bmi_nonzero(spark, folder), "country", "avg_bmi"))
    assert kept == {"Aland": 21.5, "Dune": 27.5}


def test_gdp_threshold_row_is_in_both_cohorts(spark, folder):
    (r,) = life.life_gdp_cohorts(spark, folder).collect()
    assert (r.high_gdp_count, r.high_gdp_life_expectancy) == (3, 72.0)
    assert (r.low_gdp_count, r.low_gdp_life_expectancy) == (2, 31.0)


def test_running_total_skips_null(spark, folder):
    got = rows(life.life_running_mortality_all(spark, folder).filter("country = 'Borea'"),
               "year", "rolling_total")
    assert got == [(2019, 60), (2021, 60), (2022, 110)]


def test_cleaning_audit_counts(spark, folder):
    (r,) = life.life_cleaning_audit(spark, folder).collect()
    assert r.asDict() == {"rows_read": 13, "duplicates_removed": 1, "status_filled": 3,
                          "status_missing": 1, "life_interpolated": 1, "life_missing": 3}


def test_death_percentage_ignores_case_and_null_numerator(spark, folder):
    got = [r.death_percentage for r in covid.covid_death_percentage(spark, folder).collect()]
    assert got == [None, 10.0, 13.33]


def test_continent_figure_is_its_worst_country(spark, folder):
    assert rows(covid.covid_deaths_by_continent(spark, folder), "continent",
                "total_death_count") == [("America", 10)]


def test_global_totals_exclude_rollups_and_days_without_cases(spark, folder):
    (r,) = covid.covid_global_totals(spark, folder).collect()
    assert (r.total_cases, r.total_deaths, r.death_percentage) == (80, 13, 16.25)


def test_rolling_vaccinations_start_null_and_inner_join_drops_unmatched(spark, folder):
    got = rows(covid.covid_rolling_percentage(spark, folder), "location", "date",
               "rolling_people_vaccinated", "vaccine_percentage")
    assert got == [("Canada", dt.date(2021, 1, 2), 25, 5.0),
                   ("United States", dt.date(2021, 1, 1), None, None),
                   ("United States", dt.date(2021, 1, 2), 90, 9.0),
                   ("United States", dt.date(2021, 1, 3), 120, 12.0)]


def test_coverage_uses_numeric_maximum(spark, folder):
    got = rows(covid.covid_vaccination_coverage(spark, folder), "location", "total_vaccinated",
               "vaccine_percentage")
    assert got == [("Canada", 25, 5.0), ("United States", 100, 10.0)]


def test_rollup_view_and_life_vs_gdp(spark, folder):
    assert rows(covid.covid_rollup_coverage(spark, folder), "location", "total_vac",
                "percent_vaccinated") == [("World", 115, 7.67)]
    assert spark.table("pop_vs_vac").count() == 1
    assert [r.location for r in covid.covid_life_vs_gdp(spark, folder).collect()] == [
        "United States"]


def test_staged_totals_rerun_in_one_session(spark, folder):
    first = rows(covid.covid_staged_totals(spark, folder), "location", "total_vaccines")
    second = rows(covid.covid_staged_totals(spark, folder), "location", "total_vaccines")
    assert first == second == [("Canada", 25), ("United States", 120)]
    staged = spark.table("staged_vaccinations")
    assert [f.dataType.simpleString() for f in staged.schema.fields] == [
        "string", "string", "timestamp_ntz", "decimal(18,0)", "decimal(18,0)", "bigint"]


def test_rolling_view_is_published(spark, folder):
    covid.covid_rolling_view(spark, folder)
    covid.covid_rolling_view(spark, folder)
    assert spark.table("percent_population_vaccinated").count() == 4


def test_location_name_variants(spark, tmp_path):
    # Location names made up for the test: two spellings of one place and one distinct place.
    rows = [("X", "Asia", "North  Aland", dt.date(2021, 1, 1), 1, 1, 1, 1, 1, T0),
            ("X", "Asia", "north aland", dt.date(2021, 1, 2), 1, 1, 1, 1, 1, T0),
            ("Y", "Asia", "Borea", dt.date(2021, 1, 1), 1, 1, 1, 1, 1, T0)]
    vacc = [("X", "Asia", " North Aland", dt.date(2021, 1, 1), 1, "1", "1", 1.0, 70.0, T0)]
    spark.createDataFrame(rows, COVID_DEATHS).write.parquet(str(tmp_path / "covid_deaths.parquet"))
    spark.createDataFrame(vacc, COVID_VACCINATIONS).write.parquet(
        str(tmp_path / "covid_vaccinations.parquet"))
    got = rows_of(covid.covid_location_name_variants(spark, str(tmp_path)))
    assert got == [("north aland", " North Aland", 3), ("north aland", "North  Aland", 3),
                   ("north aland", "north aland", 3)]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_vaccination_drops_compare_with_the_previous_count(spark, tmp_path):
    # reports made up for the test: a fall after a day without a count, then a rise
    counts = [(1, "100"), (2, None), (3, "90"), (4, "95")]
    vacc = [("X", "Asia", "Aland", dt.date(2021, 1, day), 1000, "1", count, 1.0, 70.0, T0) for day, count in counts]
    spark.createDataFrame(vacc, COVID_VACCINATIONS).write.parquet(str(tmp_path / "covid_vaccinations.parquet"))
    assert rows_of(covid.covid_vaccination_drops(spark, str(tmp_path))) == [
        ("Aland", dt.date(2021, 1, 3), dt.date(2021, 1, 1), 100, 90)]


def test_continents_are_repaired_only_where_the_rows_agree(spark):
    # reports made up for the test
    def deaths(*named):
        return spark.createDataFrame([("X", continent, place, dt.date(2021, 1, 1), *[1] * 5, T0)
                                      for place, continent in named], COVID_DEATHS)

    def vaccinations(*named):
        return spark.createDataFrame([("X", continent, place, dt.date(2021, 1, 1), 1, "1", "1", 1.0, 70.0, T0)
                                      for place, continent in named], COVID_VACCINATIONS)

    reports = deaths(("Own", None), ("Own", None), ("Own", "Asia"), ("Other", None), ("World", None),
                     ("Torn", None), ("Torn", "Asia"), ("Torn", "Europe"))
    doses = vaccinations(("Own", "Europe"), ("Other", "Africa"), ("Other", "Africa"), ("World", None), ("Torn", "Asia"))
    repaired = covid.repair_continents(reports, doses)
    got = sorted((r.location, r.continent or "") for r in repaired.collect())
    assert got == [("Other", "Africa"), ("Own", "Asia"), ("Own", "Asia"), ("Own", "Asia"),
                   ("Torn", ""), ("Torn", "Asia"), ("Torn", "Europe"), ("World", "")]
    again = covid.repair_continents(repaired, doses)
    assert sorted(map(str, again.collect())) == sorted(map(str, repaired.collect()))
