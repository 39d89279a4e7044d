"""Stored tables that are corrected or extended: what is rewritten, and what is left alone."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from panelwise.plans import covid, life
from panelwise.sources.partitions import PartitionedTable
from panelwise.sources.schemas import COVID_DEATHS, COVID_VACCINATIONS, LIFE_PANEL

D = decimal.Decimal


def files(folder):
    return {os.path.relpath(os.path.join(at, name), folder) for at, _, names in os.walk(folder)
            for name in names if name.endswith(".parquet")}


@pytest.fixture
def table(spark, tmp_path):
    # records made up for the test: only 2020 has copies
    rows = [(1, "Aland", 2020, "Developing", None, 10, D("20.0"), 5), (2, "Aland", 2020, "Developed", D("61.0"), 11, None, 6),
            (3, "Aland", 2020, None, None, 12, None, 7), (4, "aland", 2020, None, D("50.0"), None, None, None),
            (5, "Aland", 2021, None, D("62.0"), None, None, None), (6, "Borea", 2022, None, None, None, None, None)]
    table = PartitionedTable(spark, str(tmp_path / "life"), LIFE_PANEL, "year")
    table.create(spark.createDataFrame(rows, LIFE_PANEL))
    return table


def test_corrections_rewrite_only_years_with_copies(table):
    before = files(table.location)
    assert life.correct_stored(table) == [2020]
    after = files(table.location)
    assert {f for f in before if "2020" not in f} == {f for f in after if "2020" not in f}
    assert not before & {f for f in after if "2020" in f}
    rows = {r.row_id: tuple(r) for r in table.read().collect()}
    assert set(rows) == {1, 4, 5, 6} and rows[1] == (1, "Aland", 2020, "Developing", D("61.0"), 10, D("20.0"), 5)
    assert life.correct_stored(table) == [] and files(table.location) == after


def test_a_change_that_empties_a_partition_writes_nothing(table):
    before = files(table.location)
    years = table.read().where("year = 2021")
    with pytest.raises(ValueError, match="2021"):
        table.change(years, lambda rows: rows.where(F.lit(False)))
    assert files(table.location) == before and table.read().count() == 6


def test_a_delivery_stages_only_its_dates(spark, tmp_path):
    def deaths(day, year, population=10):
        return ("A", "Asia", "Aland", dt.date(2021, 1, day), population, 5, 1, 1, 1, dt.datetime(year, 6, 1))

    def doses(day, year, n):
        return ("A", "Asia", "Aland", dt.date(2021, 1, day), 10, n, "1", 1.0, 60.0, dt.datetime(year, 6, 1))

    # reports made up for the test; day 2 gets a late report in the second delivery, day 1 none
    d = spark.createDataFrame([deaths(1, 2021), deaths(2, 2021), deaths(3, 2022)], COVID_DEATHS)
    v = spark.createDataFrame([doses(1, 2021, "7"), doses(2, 2021, "5"), doses(2, 2022, "4"), doses(3, 2022, "1")],
                              COVID_VACCINATIONS)
    staged, year = covid.StagedDeliveries(spark, str(tmp_path / "staged")), F.year("reported_at")
    totals = []
    for delivery in (2021, 2022):
        staged.add(delivery, d.where(year <= delivery), v.where(year <= delivery), year == delivery)
        totals += [r.total_vaccines for r in covid.staged_totals(staged.read()).collect()]
    assert totals == [12, 17]
    second = spark.read.parquet(str(tmp_path / "staged" / "delivery=2022"))
    assert {r.date.day for r in second.collect()} == {2, 3}


def test_a_delivery_shuffles_each_report_once(spark, tmp_path):
    deaths, doses = spark.createDataFrame([], COVID_DEATHS), spark.createDataFrame([], COVID_VACCINATIONS)
    staged = covid.StagedDeliveries(spark, str(tmp_path / "staged"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        staged.add(2021, deaths, doses, F.lit(True))
        rows = covid.staged_rows_of(deaths.select("date").distinct(), deaths, doses)
        restaged, read = (df._jdf.queryExecution().executedPlan().toString() for df in (rows, staged.read()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert restaged.count("Exchange hashpartitioning(location") == 2
    assert "BroadcastHashJoin" in read and "SortMergeJoin" not in read


def test_no_reports_mean_no_deliveries(spark, tmp_path):
    empty = str(tmp_path / "none")
    for name, schema in (("covid_deaths", COVID_DEATHS), ("covid_vaccinations", COVID_VACCINATIONS)):
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    assert covid.covid_totals_by_delivery(spark, empty).count() == 0
