"""Completed panels and GDP peers against their expected-result SQL; estimated status against recorded status."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from panelwise.plans import life_estimates, life_estimates_sql
from panelwise.plans.life import life_clean_panel
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["life_complete_panel", "life_vs_gdp_peers"])
def test_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(life_estimates, name)(spark, folder)
    found = duck(folder).execute(getattr(life_estimates_sql, name.upper()))
    columns = [d[0] for d in found.description]
    assert got.columns == columns
    assert_same_rows(got.collect(), found.fetchall(), columns)


def test_estimated_status_agrees_with_recorded_status(spark):
    panel = life_clean_panel(spark, data_dir("sf0.1"))
    got = life_estimates.estimated_status(panel).collect()
    hits = collections.defaultdict(list)
    for r in got:
        assert (r.probability_developed >= 0.5) == (r.estimated_status == "Developed")
        hits[r.status].append(r.status == r.estimated_status)
    known = hits["Developed"] + hits["Developing"]
    assert min(len(hits["Developed"]), len(hits["Developing"])) >= 30
    assert sum(known) >= 0.95 * len(known)
    assert all(sum(hits[s]) >= 0.85 * len(hits[s]) for s in ("Developed", "Developing"))


def test_own_status_and_row_order_do_not_change_an_estimate(spark):
    panel = life_clean_panel(spark, data_dir("sf0.01"))
    before = {r.country: r for r in life_estimates.estimated_status(panel).collect()}
    one = next(r.country for r in before.values() if r.status == "Developed")
    turned = panel.withColumn("status", F.when(F.col("country") == one, "Developing").otherwise(F.col("status")))
    after = {r.country: r for r in life_estimates.estimated_status(turned.orderBy(F.rand(1))).collect()}
    assert after[one].status == "Developing"
    assert after[one].probability_developed == pytest.approx(before[one].probability_developed, abs=1e-6)
    again = {r.country: r for r in life_estimates.estimated_status(panel.orderBy(F.rand(2))).collect()}
    assert again == before


def test_status_of_tables_without_any(spark):
    panel = life_clean_panel(spark, data_dir("sf0.001"))
    unknown = life_estimates.estimated_status(panel.withColumn("status", F.lit(None).cast("string")))
    assert unknown.where("estimated_status is not null or probability_developed is not null").isEmpty()
    assert unknown.count() == panel.select("country").distinct().count()
    assert life_estimates.estimated_status(panel.limit(0)).isEmpty()
    assert life_estimates.complete_panel(panel.limit(0)).isEmpty()
