"""Exact rounding and safe division as Spark column expressions.

Results that are rounded "half away from zero" are computed on integers, so
they do not depend on how a floating-point mean or quotient happens to land
near a rounding boundary.  Every helper returns a Column and stays inside
whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Real division that yields NULL for a NULL operand or a zero denominator."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percentage(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den * 100`` in that operation order, NULL on a zero denominator."""
    return safe_divide(num, den) * F.lit(100.0)


def rounded_ratio(num: Column | str, den: Column | str, scale: int,
                  num_scale: int = 0, multiplier: int = 1) -> Column:
    """``round(multiplier * num / den, scale)``, half away from zero, as a double.

    ``num`` is an integer column, or a decimal with ``num_scale`` fraction digits
    (its exact value times ``10**num_scale`` must be an integer).  ``den`` is an
    integer count or amount.  The quotient is rounded on integers, so
    ``(58.8 + 58.9) / 2`` becomes 58.9 exactly.  NULL when either side is NULL
    or ``den`` is zero.
    """
    whole = F.lit(10 ** num_scale)
    p = (_col(num).cast(f"decimal(28,{num_scale})") * whole).cast("decimal(28,0)") * F.lit(multiplier * 10 ** scale)
    q = F.nullif(_col(den).cast("decimal(28,0)") * whole, F.lit(0))
    # integral division of decimals: exact where doubles or longs would lose digits or overflow
    magnitude = F.call_function("div", F.abs(p) * 2 + F.abs(q), F.abs(q) * 2)
    sign = (F.signum(p) * F.signum(q)).cast("long")
    return magnitude * sign / F.lit(float(10 ** scale))


def rounded_mean(values: Column | str, scale: int, value_scale: int = 0) -> Column:
    """Aggregate: mean of non-NULL ``values`` rounded half away from zero to ``scale`` places.

    ``value_scale`` is the number of fraction digits of a decimal input (0 for
    integers).  NULL when there are no values.
    """
    v = _col(values)
    return rounded_ratio(F.sum(v), F.count(v), scale, num_scale=value_scale)


def rounded_percentage(num: Column | str, den: Column | str, scale: int) -> Column:
    """``num / den * 100`` rounded half away from zero to ``scale`` places, NULL on a zero ``den``."""
    return rounded_ratio(num, den, scale, multiplier=100)
