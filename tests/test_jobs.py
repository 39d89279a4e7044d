"""Ingest, cleaning and staging jobs: quarantines, idempotence, reruns and plan shape."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from panelwise.plans import covid, life
from panelwise.sources.catalog import stage
from panelwise.sources.readers import life_records
from panelwise.sources.schemas import COVID_DEATHS, COVID_VACCINATIONS, LIFE_RECORDS, STAGED_VACCINATIONS
from tests.conftest import data_dir

D = decimal.Decimal
T0 = dt.datetime(2021, 3, 1, 8, 30)


def test_life_ingest_quarantines_null_keys_and_unreadable_text(spark, tmp_path):
    # Rows made up for the test, including deliberately broken ones.
    rows = [(1, "Aland", 2020, " Developing ", " 61.2", 10, D("20.0"), 5),
            (2, None, 2020, "", "NA", 10, D("20.0"), 5),
            (3, "Aland", 2021, "", "65,4", None, None, None),
            (None, "Borea", 2021, "Developed", "70.0", 1, D("1.0"), 1)]
    raw = spark.createDataFrame(rows, LIFE_RECORDS)
    out = life.ingest_life_records(raw, str(tmp_path / "run"))
    table = sorted(tuple(r) for r in out.table.collect())
    assert table == [(1, "Aland", 2020, "Developing", D("61.2"), 10, D("20.0"), 5),
                     (3, "Aland", 2021, None, None, None, None, None)]
    reasons = sorted(r.reason for r in out.quarantine.collect())
    assert reasons == ["missing row_id, country or year", "missing row_id, country or year",
                       "unreadable life_expectancy: 65,4"]


def test_covid_ingests_quarantine_and_summarise(spark, tmp_path):
    # Reports made up for the test, including rows without a key.
    deaths = spark.createDataFrame([
        ("A", "Asia", "Aland", dt.date(2021, 1, 1), 10, 5, -1, 1, 1, T0),
        ("A", "Asia", "Aland", dt.date(2021, 1, 1), None, 5, 2, 1, 0, T0),
        ("A", "Asia", None, dt.date(2021, 1, 2), 10, 5, 0, 1, 0, T0),
        ("A", "Asia", "Aland", None, 10, 5, 0, 1, 0, None)], COVID_DEATHS)
    out = covid.ingest_covid_deaths(deaths, str(tmp_path / "deaths"))
    assert out.table.count() == 2 and out.quarantine.count() == 2
    (summary,) = out.summary.collect()
    assert summary.asDict() == {"rows_kept": 2, "negative_rows": 1,
                                "null_population_rows": 1, "repeated_pairs": 1}
    vacc = spark.createDataFrame([
        ("A", "Asia", "Aland", dt.date(2021, 1, 1), 10, " 1,234", "7.0", 1.0, 60.0, T0),
        ("A", "Asia", "Aland", dt.date(2021, 1, 2), 10, "", "NaN", 1.0, 60.0, T0),
        ("A", "Asia", None, dt.date(2021, 1, 3), 10, "5", "5", 1.0, 60.0, T0)],
        COVID_VACCINATIONS)
    vout = covid.ingest_covid_vaccinations(vacc, str(tmp_path / "vacc"))
    got = {(r.new_vaccinations, r.people_vaccinated) for r in vout.table.collect()}
    assert got == {(None, 7), (None, None)}
    assert sorted(r.reason for r in vout.quarantine.collect()) == [
        "missing location, date or reported_at", "unreadable new_vaccinations:  1,234",
        "unreadable people_vaccinated: NaN"]


def test_cleaning_is_idempotent_and_never_changes_present_values(spark, tmp_path):
    folder = data_dir("sf0.01")
    first = life.life_clean_panel(spark, folder)
    as_text = first.withColumn("life_expectancy", F.col("life_expectancy").cast("string"))
    rerun_dir = tmp_path / "again"
    as_text.select(*LIFE_RECORDS.fieldNames()).write.parquet(str(rerun_dir / "life_records.parquet"))
    second = life.life_clean_panel(spark, str(rerun_dir))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.groupBy("country", "year").count().filter("count > 1").count() == 0
    typed = life.normalize(life_records(spark, folder))
    kept = life.deduplicate(typed).alias("d").join(first.alias("c"), "row_id")
    changed = kept.filter(F.col("d.life_expectancy").isNotNull()
                          & (F.col("d.life_expectancy") != F.col("c.life_expectancy")))
    assert changed.count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = life.life_interpolated(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = life.life_interpolated(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_running_total_at_last_year_equals_country_sum(spark):
    df = life.life_running_mortality_all(spark, data_dir("sf0.01"))
    last = df.groupBy("country").agg(F.max_by("rolling_total", "year").alias("last"),
                                     F.sum("adult_mortality").alias("total"))
    assert last.filter(~F.col("last").eqNullSafe(F.col("total"))).count() == 0


def test_stage_refuses_to_overwrite_its_input(spark, tmp_path):
    target = str(tmp_path / "staged")
    spark.createDataFrame([("a", "b", dt.datetime(2021, 1, 1), 1, 2, 3)],
                          "c string, l string, d timestamp_ntz, p long, n long, t long") \
        .write.parquet(target)
    df = spark.read.parquet(target)
    with pytest.raises(ValueError):
        stage(df, "self_staged", STAGED_VACCINATIONS, location=target)


def test_cleaning_plan_has_two_exchanges_and_no_python(spark):
    df = life.life_interpolated(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "EvalPython" not in plan and "ArrowEval" not in plan


@pytest.mark.parametrize("name", ["covid_rolling_percentage", "covid_peak_day",
                                  "covid_vaccination_coverage", "life_increase_extremes",
                                  "life_numbered_rows"])
def test_no_single_partition_window_over_rows(spark, name):
    mod = covid if name.startswith("covid") else life
    plan = getattr(mod, name)(spark, data_dir("sf0.01"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EvalPython" not in plan
    # Only the per-partition size table (column _part) may be gathered into one partition.
    for line in plan.splitlines():
        if "SinglePartition" in line:
            assert "_part" in plan


def test_unused_columns_are_not_read_for_deduplication(spark):
    plan = life.life_by_year(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    schemas = [line.split("ReadSchema:")[1] for line in plan.splitlines() if "ReadSchema:" in line]
    assert schemas and not any(c in s for s in schemas for c in ("bmi", "gdp", "adult_mortality", "status"))


def test_csv_reader_uses_the_declared_schema(spark, tmp_path):
    from panelwise.sources.readers import read_csv
    path = tmp_path / "life.csv"
    path.write_text("row_id,country,year,status,life_expectancy,adult_mortality,bmi,gdp\n"
                    "1,Aland,2020,,61.0,5,20.1,100\n2,Aland,2021,Developing,,x,,\n")
    df = read_csv(spark, str(path), LIFE_RECORDS)
    got = [tuple(r) for r in df.orderBy("row_id").collect()]
    assert got == [(1, "Aland", 2020, None, "61.0", 5, D("20.1"), 100),
                   (2, "Aland", 2021, "Developing", None, None, None, None)]
    assert os.path.exists(path)


def test_flagship_plan_without_broadcast_reuses_the_pairs_partitioning(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = covid.covid_rolling_percentage(spark, data_dir("sf0.01"))._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    # Each panel once for the pairs, two narrow aggregates, the window and the totals.
    assert plan.count("Exchange hashpartitioning") == 6
    assert "coalesce(location" not in plan


@pytest.mark.parametrize("name,partial", [("life_deduplicated", "partial_min_by("),
                                          ("covid_latest_reports", "partial_max(struct("),
                                          ("covid_peak_day", "partial_max(struct(")])
def test_survivor_choice_combines_copies_before_the_shuffle(spark, name, partial):
    if name == "covid_latest_reports":
        # The job writes its table; check the plan that chooses the current reports.
        df = covid.latest_reports(covid.covid_deaths(spark, data_dir("sf0.01")))
    else:
        mod = covid if name.startswith("covid") else life
        df = getattr(mod, name)(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    first_partial = max(i for i, line in enumerate(lines) if partial in line)
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    # Printed top-down: the partial aggregate sits below (after) an exchange.
    assert any(i < first_partial for i in exchanges)


def test_cleaning_a_csv_export_matches_the_parquet_table(spark, tmp_path):
    from panelwise.sources.readers import read_csv
    folder = data_dir("odd")
    raw = life_records(spark, folder)
    csv_path = str(tmp_path / "life_records_csv")
    raw.write.option("header", "true").csv(csv_path)
    from_csv = life.clean_panel(read_csv(spark, csv_path, LIFE_RECORDS))
    from_parquet = life.clean_panel(raw)
    assert from_csv.exceptAll(from_parquet).count() == 0
    assert from_parquet.exceptAll(from_csv).count() == 0
