"""Sorted results arrive in the order that their SQL states, not only with the same rows."""

from __future__ import annotations

import re

import pytest

from panelwise.plans import covid, life
from panelwise.plans.covid_sql import COVID_SQL
from panelwise.plans.life_sql import LIFE_SQL
from tests.conftest import _close, data_dir, duck

# the columns after the last ORDER BY of a statement that ends with one
ORDERS = {name: re.findall(r"\w+(?=[^,]*(?:,|$))", found[1])
          for name, sql in (LIFE_SQL | COVID_SQL).items()
          if (found := re.search(r"ORDER BY ([^()]*)$", sql.strip()))}


@pytest.mark.parametrize("name", sorted(ORDERS))
def test_rows_arrive_in_order(spark, name):
    folder = data_dir("sf0.001")
    con = duck(folder)
    expected = con.execute((LIFE_SQL | COVID_SQL)[name]).fetchall()
    columns = [d[0] for d in con.description]
    order = [columns.index(c) for c in ORDERS[name] if c in columns]
    assert order
    got = getattr(life if name in LIFE_SQL else covid, name)(spark, folder).collect()
    assert len(got) == len(expected) > 0
    assert all(_close(g[i], e[i]) for g, e in zip(got, expected) for i in order)
