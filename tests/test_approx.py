"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

import pytest

from panelwise.plans import covid
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_locations_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {r.date: r.approx_locations
           for r in covid.covid_distinct_locations_approx(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "SELECT date, count(DISTINCT CASE WHEN continent IS NOT NULL THEN location END) "
        "FROM covid_deaths GROUP BY date").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_rank_within_one_percent(spark, scale):
    folder = data_dir(scale)
    rows = covid.covid_new_cases_quantiles_approx(spark, folder).collect()
    con = duck(folder)
    values = {}
    for continent, v in con.execute(
            "SELECT continent, new_cases FROM covid_deaths "
            "WHERE continent IS NOT NULL AND new_cases IS NOT NULL").fetchall():
        values.setdefault(continent, []).append(v)
    assert {r.continent for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.continent])
        n = len(vs)
        assert r.n_rows == n
        for q, got in ((0.5, r.approx_median_new_cases), (0.9, r.approx_p90_new_cases)):
            lo, hi = bisect.bisect_left(vs, got), bisect.bisect_right(vs, got)
            assert hi > lo, f"{got} is not a value of {r.continent}"
            target = q * n
            nearest = min(max(target, lo + 1), hi)
            assert abs(nearest - target) <= 0.01 * n
