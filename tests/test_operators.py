"""Operators on small rows built here, checked against brute-force Python versions."""

from __future__ import annotations

import decimal
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.functions import parse_count, parse_decimal, rounded_ratio
from panelwise.operators.dedup import keep_first, keep_latest, number_duplicates
from panelwise.operators.positions import with_position
from panelwise.operators.ranking import rank_extremes

D = decimal.Decimal


def test_parse_decimal_accepts_only_plain_numbers(spark):
    texts = [" 65.3", "65,4", "NA", "", None, "0", "-1.25", "+2.35", "999.95", "1000",
             "58.85", "1e3", ".5", "5.", "12.049999", "12\n", "\n12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [D("65.3"), None, None, None, None, D("0.0"), D("-1.3"), D("2.4"), None, None,
                   D("58.9"), None, None, None, D("12.0"), None, None]


def test_parse_count_truncates_toward_zero(spark):
    texts = ["12.0", " 107 ", "1,234", "NaN", "", None, "-3.7", "12.9999", "99999999999999999999",
             "7\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_count("t")).collect()]
    assert got == [12, 107, None, None, None, None, -3, 12, None, None]


def test_rounded_ratio_is_half_away_from_zero(spark):
    pairs = [(1, 8), (-1, 8), (5, 2), (-5, 2), (2, 3), (0, 5), (7, 0), (None, 3)]
    df = spark.createDataFrame(pairs, "p long, q long")
    got = [r[0] for r in df.select(rounded_ratio("p", "q", 2)).collect()]
    assert got == [0.13, -0.13, 2.5, -2.5, 0.67, 0.0, None, None]


def _hot_rows(n=400, seed=7):
    rng = random.Random(seed)
    ids = rng.sample(range(10_000), n)
    # One key holds about a third of the rows.
    return [(i, "hot" if k % 3 == 0 else f"k{k % 17}", 2020 + (k % 2)) for k, i in enumerate(ids)]


def test_number_duplicates_matches_brute_force_with_a_hot_key(spark):
    data = _hot_rows()
    df = spark.createDataFrame(data, "row_id long, country string, year int").repartition(5)
    got = {r.row_id: r.row_num for r in
           number_duplicates(df, ["country", "year"], [F.col("row_id")]).collect()}
    want = {}
    for rid, c, y in data:
        want[rid] = sum(1 for r2, c2, y2 in data if (c2, y2) == (c, y) and r2 <= rid)
    assert got == want


def test_positions_are_a_permutation_in_order(spark):
    data = [(i, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(data, "id long, v long").repartition(7)
    got = with_position(df, [F.col("v"), F.col("id")], "pos").collect()
    ordered = sorted(data, key=lambda r: (r[1], r[0]))
    assert sorted((r.pos, r.id) for r in got) == [(p, r[0]) for p, r in enumerate(ordered)]


def test_rank_extremes_all_ranks_with_ties(spark):
    data = [("a", 3), ("b", 1), ("c", 3), ("d", 2), ("e", 1)]
    df = spark.createDataFrame(data, "name string, v long")
    got = [tuple(r) for r in rank_extremes(df, "v", ["name"], {"name": "name", "v": "v"})
           .orderBy("rank").collect()]
    hi = sorted(data, key=lambda r: (-r[1], r[0]))
    lo = sorted(data, key=lambda r: (r[1], r[0]))
    assert got == [(i + 1, h[0], h[1], lo_[0], lo_[1]) for i, (h, lo_) in enumerate(zip(hi, lo))]
    top = rank_extremes(df, "v", ["name"], {"name": "name"}, n=2).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [(1, "a", "b"), (2, "c", "e")]


def test_keep_first_and_latest_prefer_non_null_and_collapse_repeats(spark):
    schema = "k string, t long, a string"
    df = spark.createDataFrame([("x", 1, None), ("x", 1, "b"), ("x", 2, None), ("x", 2, None),
                                ("y", 5, "z")], schema)
    latest = {r.k: (r.t, r.a) for r in keep_latest(df, ["k"], ["t"]).collect()}
    first = {r.k: (r.t, r.a) for r in keep_first(df, ["k"], ["t"]).collect()}
    assert latest == {"x": (2, None), "y": (5, "z")}
    assert first == {"x": (1, None), "y": (5, "z")}


@pytest.mark.parametrize("empty", ["life_records"])
def test_empty_input_gives_empty_results(spark, empty, tmp_path):
    from panelwise.plans import life
    from panelwise.sources.schemas import LIFE_RECORDS
    spark.createDataFrame([], LIFE_RECORDS).write.parquet(str(tmp_path / f"{empty}.parquet"))
    assert life.life_increase(spark, str(tmp_path)).count() == 0
    assert life.life_increase_extremes(spark, str(tmp_path)).count() == 0
    (audit,) = life.life_cleaning_audit(spark, str(tmp_path)).collect()
    assert audit.rows_read == 0


def test_delete_matching_removes_surplus_copies_like_deduplication(spark):
    from panelwise.operators.dedup import delete_matching, surplus_rows
    from panelwise.plans import life
    from panelwise.sources.readers import life_records
    from tests.conftest import data_dir
    raw = life_records(spark, data_dir("odd"))
    surplus = surplus_rows(raw, ["country", "year"], [F.col("row_id")])
    kept = delete_matching(raw, surplus, ["row_id"])
    want = life.deduplicate(raw)
    assert kept.exceptAll(want).count() == 0 and want.exceptAll(kept).count() == 0


def test_update_matching_overwrites_without_multiplying_rows(spark):
    from panelwise.operators.dedup import update_matching
    from panelwise.plans import life
    from tests.conftest import data_dir
    folder = data_dir("odd")
    d = life.life_deduplicated(spark, folder)
    developing = d.filter(F.trim("status") == "Developing").select("country")
    got = update_matching(d, developing, ["country"], {"status": F.lit("Developing")})
    want = life.life_status_overwritten(spark, folder)
    assert got.count() == d.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
