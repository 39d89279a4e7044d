"""Every life-expectancy query against its expected-result SQL on DuckDB, at two scales."""

from __future__ import annotations

import pytest

from panelwise.plans import life
from panelwise.plans.life_sql import LIFE_SQL
from tests.conftest import assert_same_rows, data_dir, duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(LIFE_SQL))
def test_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(life, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(LIFE_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)


@pytest.mark.parametrize("name", ["life_interpolated", "life_by_year", "life_gdp_cohorts"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    folder = data_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        rows = getattr(life, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    con = duck(folder)
    expected = con.execute(LIFE_SQL[name]).fetchall()
    assert_same_rows(rows, expected, [d[0] for d in con.description])
