"""The gap-free series and the milestones against their expected-result SQL, and the report of lowered totals."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from panelwise.plans import covid_series, covid_series_sql
from panelwise.sources.schemas import COVID_DEATHS, COVID_VACCINATIONS
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["covid_clean_panel", "covid_vaccination_milestones", "covid_waves",
                                  "covid_counts_by_delay"])
def test_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(covid_series, name)(spark, folder)
    found = duck(folder).execute(getattr(covid_series_sql, name.upper()))
    columns = [d[0] for d in found.description]
    assert got.columns == columns
    assert_same_rows(got.collect(), found.fetchall(), columns)


def test_lowered_totals_are_reported(spark, tmp_path):
    # reports made up for the test: day 2 reports too many cases, day 3 nothing
    rows = [("A", None, "Aland", dt.date(2021, 1, day), None, cases, 1, None, 1, dt.datetime(2021, 6, 1))
            for day, cases in ((1, 5), (2, 90), (4, 20), (5, None))]
    out = covid_series.clean_series(spark.createDataFrame(rows, COVID_DEATHS),
                                    spark.createDataFrame([], COVID_VACCINATIONS), str(tmp_path / "out"))
    got = [(r.date.day, r.reported, r.total_cases, r.new_cases, r.total_deaths) for r in out.table.orderBy("date").collect()]
    assert got == [(1, True, 5, 5, 0), (2, True, 20, 15, 0), (3, False, 20, 0, 0), (4, True, 20, 0, 0), (5, True, 20, 0, 0)]
    assert [(r.date.day, r.column_name, r.reported_value, r.new_value) for r in out.lowered.collect()] == [
        (2, "total_cases", 90, 20)]


@pytest.fixture
def series_plan(spark):
    series = covid_series.daily_series(spark.createDataFrame([], COVID_DEATHS), spark.createDataFrame([], COVID_VACCINATIONS))
    return series._jdf.queryExecution().executedPlan().toString()


# A frame from a day to the last one is gone through anew for every day.
TO_THE_END = r"[^)]*\) windowspecdefinition\([^)]*currentrow\$\(\), unboundedfollowing"


def test_lowest_later_totals_take_one_pass(series_plan):
    assert "min(total_cases" in series_plan and not re.search(r"min\(total_" + TO_THE_END, series_plan)


def test_later_populations_take_one_pass(series_plan):
    assert "last(population" in series_plan and not re.search(r"first\(population" + TO_THE_END, series_plan)


def test_days_without_reports_are_added_after_the_last_shuffle(series_plan):
    assert "Generate explode(sequence(" in series_plan and "Exchange" not in series_plan.split("Generate")[0]


def test_vaccinations_on_days_without_case_reports(spark):
    # reports made up for the test: cases on days 3 and 6; vaccinations before, between and after them
    known = dt.datetime(2021, 6, 1)
    cases = [("A", "Asia", "Aland", dt.date(2021, 1, day), None if day == 3 else 100, day, None, None, None, known) for day in (3, 6)]
    doses = [("A", "Asia", "Aland", dt.date(2021, 1, day), None, people, known)
             for day, people in ((1, "9"), (2, "4"), (5, "70"), (6, "20"), (8, "100"))]
    vaccinations = spark.createDataFrame([dict(zip(("iso_code", "continent", "location", "date", "new_vaccinations",
                                                    "people_vaccinated", "reported_at"), row)) for row in doses], COVID_VACCINATIONS)
    panel = covid_series.daily_series(spark.createDataFrame(cases, COVID_DEATHS), vaccinations)
    assert [(r.date.day, r.reported, r.population, r.total_cases, r.new_cases, r.people_vaccinated)
            for r in panel.orderBy("date").collect()] == [
        (3, True, 100, 3, 3, 9), (4, False, 100, 3, 0, 9), (5, False, 100, 3, 0, 70), (6, True, 100, 6, 3, 70)]
    assert {(r.coverage, r.reached_on.day, r.days_since_first_dose) for r in covid_series.milestones(panel).collect()} == {
        (tenth, 5, 2) for tenth in range(10, 80, 10)}


def test_waves_double_and_halve():
    days = pd.DataFrame({"date": pd.date_range("2021-01-01", periods=11).date, "level": [4, 5, 8, 20, 20, 11, 10, 19, 20, 9, 30],
                         "location": "Aland", "high": True, "new_cases": 1, "new_deaths": 2})
    got = [(r.wave, r.start_date.day, r.peak_date.day, r.end_date and r.end_date.day, r.peak_level, r.cases, r.deaths)
           for r in covid_series.find_waves(days).itertuples()]
    assert got == [(1, 3, 4, 7, 20, 5, 10), (2, 9, 9, 10, 20, 2, 4), (3, 11, 11, None, 30, 1, 2)]
    assert covid_series.find_waves(days.assign(high=False)).empty
