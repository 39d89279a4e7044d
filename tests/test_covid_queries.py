"""Every COVID-19 query with a fixed result against its expected-result SQL on DuckDB."""

from __future__ import annotations

import pytest

from panelwise.plans import covid
from panelwise.plans.covid_sql import COVID_SQL
from tests.conftest import assert_same_rows, data_dir, duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(COVID_SQL))
def test_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(covid, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(COVID_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)


@pytest.mark.parametrize("name", ["covid_late_reports", "covid_latest_reports",
                                  "covid_weekly_totals", "covid_staged_totals"])
def test_results_do_not_depend_on_session_time_zone(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = getattr(covid, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    con = duck(folder)
    expected = con.execute(COVID_SQL[name]).fetchall()
    assert_same_rows(rows, expected, [d[0] for d in con.description])


@pytest.mark.parametrize("name", ["covid_rolling_percentage", "covid_vaccinations_ingest",
                                  "covid_daily_totals", "covid_life_vs_gdp"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        rows = getattr(covid, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    con = duck(folder)
    expected = con.execute(COVID_SQL[name]).fetchall()
    assert_same_rows(rows, expected, [d[0] for d in con.description])
