"""Laws the queries promise: idempotence, order independence, reruns and unique keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelwise.functions.text import parse_count
from panelwise.operators.dedup import keep_latest
from panelwise.operators.fill import fill_from_group
from panelwise.plans import covid, life
from panelwise.plans.covid import latest_reports, parse_vaccinations
from panelwise.sources.readers import covid_deaths, covid_vaccinations, life_records
from tests.conftest import data_dir


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_deduplication_is_idempotent_and_keeps_input_rows(spark):
    folder = data_dir("odd")
    once = life.life_deduplicated(spark, folder)
    assert same(life.deduplicate(once), once)
    assert once.exceptAll(life_records(spark, folder)).count() == 0
    assert once.groupBy("country", "year").count().filter("count > 1").count() == 0


def test_removing_surplus_rows_leaves_keys_unique(spark):
    folder = data_dir("odd")
    raw = life_records(spark, folder)
    surplus = life.life_surplus_rows(spark, folder).select("row_id")
    kept = raw.join(surplus, "row_id", "left_anti")
    assert kept.groupBy("country", "year").count().filter("count > 1").count() == 0
    assert kept.count() + surplus.count() == raw.count()


def test_status_fill_applied_twice_changes_nothing(spark):
    once = life.life_status_filled(spark, data_dir("odd"))
    twice = fill_from_group(once, "status", ["country"], life.STATUS_PRIORITY)
    assert same(once, twice)


def test_latest_reports_do_not_depend_on_row_order(spark):
    raw = covid_deaths(spark, data_dir("odd"))
    shuffled = raw.withColumn("_r", F.rand(11)).repartition(7, "_r").sortWithinPartitions("_r") \
        .drop("_r")
    assert same(latest_reports(raw), latest_reports(shuffled))
    vacc = parse_vaccinations(covid_vaccinations(spark, data_dir("odd")))
    vacc_shuffled = vacc.repartition(5, F.rand(3))
    order = ["reported_at"]
    assert same(keep_latest(vacc, covid.KEY, order), keep_latest(vacc_shuffled, covid.KEY, order))


def test_jobs_give_the_same_table_when_rerun(spark):
    folder = data_dir("sf0.001")
    assert same(life.life_records_ingest(spark, folder), life.life_records_ingest(spark, folder))
    assert same(covid.covid_latest_reports(spark, folder), covid.covid_latest_reports(spark, folder))
    assert same(covid.covid_vaccinations_latest(spark, folder),
                covid.covid_vaccinations_latest(spark, folder))


def test_rolling_total_at_a_location_last_date_equals_its_doses(spark):
    df = covid.covid_rolling_percentage(spark, data_dir("sf0.01"))
    per = df.groupBy("location").agg(
        F.max_by("rolling_people_vaccinated", "date").alias("last"),
        F.sum(parse_count("new_vaccinations")).alias("total"))
    assert per.filter(~F.col("last").eqNullSafe(F.col("total"))).count() == 0
