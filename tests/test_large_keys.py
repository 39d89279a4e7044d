"""Joins and running totals in which one key holds a large share of the rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from panelwise.operators.joins import join_hot_keys
from panelwise.plans import covid
from tests.conftest import data_dir


def test_a_hot_key_is_joined_in_many_tasks(spark):
    # a third of both sides has one key, and the rows of the left side are repeated
    left = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("k"),
                                    (F.col("id") % 7).alias("a")).union(spark.sql("SELECT null, 1L"))
    right = spark.range(90).select(F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("k"),
                                   F.col("id").alias("b")).union(spark.sql("SELECT null, 1L"))
    got = join_hot_keys(left, right, ["k"], rows_per_task=100)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, left.join(right, "k").collect()))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = join_hot_keys(left, right, ["k"], rows_per_task=100).where("k = 'hot'")
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) >= 4 and max(t["count"] for t in tasks) < 0.6 * 1000 * 30


def test_stored_panels_join_without_a_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        deaths, vaccinations = covid.store_panels(spark, data_dir("sf0.001"), buckets=4)
        plan = deaths.join(vaccinations, ["location", "date"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_days_lost_to_spelling(spark, tmp_path):
    import datetime as dt
    from panelwise.sources.schemas import COVID_DEATHS, COVID_VACCINATIONS
    at = dt.datetime(2021, 6, 1)
    # reports made up for the test: the panels spell one location in different ways
    deaths = [("A", "Asia", name, dt.date(2021, 1, day), 10, 5, 1, 1, 1, at) for name, day in (
        ("States", 1), ("States", 2), ("STATES", 3), ("Other", 1))]
    doses = [("A", "Asia", name, dt.date(2021, 1, day), 10, n, "1", 1.0, 60.0, at) for name, day, n in (
        (" states ", 1, "7"), ("States", 2, "5"), ("States", 3, None), ("Else", 9, "4"))]
    spark.createDataFrame(deaths, COVID_DEATHS).write.parquet(str(tmp_path / "covid_deaths.parquet"))
    spark.createDataFrame(doses, COVID_VACCINATIONS).write.parquet(str(tmp_path / "covid_vaccinations.parquet"))
    got = {r.location: tuple(r)[1:] for r in covid.covid_join_losses(spark, str(tmp_path)).collect()}
    assert got == {"States": (2, 2, 1, 0, 2), "STATES": (1, 0, 0, 0, 1), " states ": (0, 1, 0, 7, 1),
                   "Other": (1, 0, 0, 0, 0), "Else": (0, 1, 0, 4, 0)}
