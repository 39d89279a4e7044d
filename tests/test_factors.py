"""The regression and the best split of the life panel, the shared view, and CSV ingest."""

from __future__ import annotations

import decimal

import numpy as np
import pytest

from panelwise.plans import life, life_analysis
from panelwise.sources.catalog import publish_shared_view
from panelwise.sources.schemas import LIFE_PANEL
from tests.conftest import data_dir

D = decimal.Decimal
TERMS = ["intercept", "gdp", "bmi", "adult_mortality", "developed"]


def test_regression_matches_numpy(spark):
    folder = data_dir("sf0.01")
    rows = [r for r in life.life_interpolated(spark, folder).collect()
            if r.status in ("Developed", "Developing") and r.adult_mortality is not None
            and r.life_expectancy and r.bmi and r.gdp]
    x = np.array([[1, r.gdp, float(r.bmi), r.adult_mortality, r.status == "Developed"] for r in rows], float)
    y = np.array([float(r.life_expectancy) for r in rows])
    fitted = np.linalg.lstsq(x, y, rcond=None)[0]
    residual = ((y - x @ fitted) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual / (len(y) - 5))
    got = {r.term: r for r in life.life_factor_regression(spark, folder).collect()}
    assert set(got) == set(TERMS)
    for i, term in enumerate(TERMS):
        assert got[term].n_rows == len(y)
        assert got[term].coefficient == pytest.approx(fitted[i], rel=1e-6)
        assert got[term].std_error == pytest.approx(errors[i], rel=1e-6)
        assert got[term].r_squared == pytest.approx(1 - residual / ((y - y.mean()) ** 2).sum())


def _panel(spark, rows):
    return spark.createDataFrame([(i, f"c{i}", 2020, *r) for i, r in enumerate(rows)], LIFE_PANEL)


@pytest.mark.parametrize("rows", [0, 3, 9])
def test_regression_is_open_without_enough_variety(spark, rows):
    panel = _panel(spark, [("Developed", D("70.0"), i, D("20.0"), i + 1) for i in range(rows)])
    got = life_analysis.factor_regression(panel).collect()
    assert [(r.coefficient, r.std_error, r.r_squared, r.n_rows) for r in got] == [(None, None, None, rows)] * 5


def test_best_split_takes_the_lowest_of_equal_thresholds(spark):
    panel = _panel(spark, [("Developed", D(v), 1, D("20.0"), g) for g, v in
                           [(10, "60.0"), (20, "70.0"), (30, "60.0"), (0, "99.0"), (40, "0.0")]])
    row, = life_analysis.gdp_best_split(panel).collect()
    assert (row.gdp_threshold, row.low_count, row.high_count) == (20, 1, 2)
    assert (row.low_life_expectancy, row.high_life_expectancy) == (60.0, 65.0)
    assert row.explained_share == pytest.approx(0.25)
    flat = _panel(spark, [("Developed", D("60.0"), 1, D("20.0"), g) for g in (10, 20, 30)])
    row, = life_analysis.gdp_best_split(flat).collect()
    assert (row.gdp_threshold, row.explained_share) == (20, None)


def test_other_sessions_read_a_shared_view_and_its_replacement(spark):
    for n in (2, 3):
        publish_shared_view(spark.range(n), "shared_numbers")
        assert spark.newSession().table("shared_numbers").count() == n
    spark.sql("DROP VIEW shared_numbers")


def test_csv_ingest_keeps_records_and_lists_unreadable_fields(spark, tmp_path):
    # rows made up for the test: quoted text, a line break, blanks and unreadable numbers
    source = tmp_path / "delivery.csv"
    source.write_text('row_id,country,year,status,life_expectancy,adult_mortality,bmi,gdp\n'
                      '1,"A, ""b""\nc",2020, Developed ," 65.3",n/a,20.5,100\n'
                      '2, D ,2020,"","65,4",,x,1.5\n'
                      '2, D ,2020,,NA,7,,\n', encoding="utf-8")
    result = life.ingest_life_csv(spark, str(source), str(tmp_path / "out"))
    assert sorted(map(tuple, result.table.collect()), key=str) == sorted([
        (1, 'A, "b"\nc', 2020, "Developed", D("65.3"), None, D("20.5"), 100),
        (2, " D ", 2020, None, None, None, None, None),
        (2, " D ", 2020, None, None, 7, None, None)], key=str)
    assert sorted(map(tuple, result.quarantine.collect())) == [
        (1, "adult_mortality", "n/a"), (2, "bmi", "x"), (2, "gdp", "1.5"),
        (2, "life_expectancy", "65,4"), (2, "life_expectancy", "NA")]
