"""Properties of the parsing and rounding expressions against Python's decimal module."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from panelwise.functions import parse_count, parse_decimal, rounded_ratio

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
LONG_MAX = 2 ** 63 - 1

# Text built from the characters that dirty numeric exports mix together.
texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.+-, \nNaE", max_size=12),
    st.builds(lambda sign, whole, frac, pad: f"{pad}{sign}{whole}{frac}{pad}",
              st.sampled_from(["", "-", "+"]),
              st.integers(min_value=0, max_value=10 ** 22).map(str),
              st.sampled_from(["", ".0", ".05", ".45", ".95", ".049999", ".5", ".15"]),
              st.sampled_from(["", " ", "  "])),
)


def _strip(t: str) -> str:
    return t.strip(" ")


def expected_decimal(t):
    if t is None or not PLAIN.fullmatch(_strip(t)):
        return None
    d = Decimal(_strip(t)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
    return d if abs(d) < 1000 else None


def expected_count(t):
    if t is None or not PLAIN.fullmatch(_strip(t)):
        return None
    v = int(_strip(t).split(".")[0])
    return v if -LONG_MAX - 1 <= v <= LONG_MAX else None


SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=120))
@example(["12\n", "\n12", " 5 \n", "-0.05", "+999.94", "999.95", "1,5"])
def test_parsers_match_decimal_module(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(parse_decimal("t").alias("d"), parse_count("t").alias("c")).collect()
    for v, row in zip(values, got):
        assert row.d == expected_decimal(v), repr(v)
        assert row.c == expected_count(v), repr(v)


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10 ** 17, 10 ** 17), st.integers(-10 ** 17, 10 ** 17)),
                min_size=1, max_size=120),
       st.integers(0, 3))
@example([(391745939327900, 58089667238914)], 2)
def test_rounded_ratio_matches_decimal_half_up(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "p long, q long")
    got = [r[0] for r in df.select(rounded_ratio("p", "q", scale)).collect()]
    for (p, q), g in zip(pairs, got):
        if q == 0:
            assert g is None
            continue
        with localcontext() as ctx:
            ctx.prec = 60
            want = (Decimal(p) / Decimal(q)).quantize(Decimal(1).scaleb(-scale),
                                                      rounding=ROUND_HALF_UP)
        assert g == float(want), (p, q, scale)
