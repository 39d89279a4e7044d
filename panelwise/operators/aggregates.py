"""Grouped summaries of a panel: ranges, rounded means, cohorts, rates, peaks, fits.

Each is a single ``groupBy().agg()``, so Spark combines partial aggregates on
the map side and shuffles one row per group per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.numeric import rounded_mean, rounded_ratio, safe_divide


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scale_of(df: DataFrame, col: str) -> int:
    dt = df.schema[col].dataType
    return getattr(dt, "scale", 0)


def value_range(df: DataFrame, col: str, keys: Sequence[str], drop_zero: bool = False,
                spread: str | None = None) -> DataFrame:
    """Minimum and maximum of ``col`` per key (``min_<col>``, ``max_<col>``).

    With ``drop_zero`` only keys whose minimum and maximum are both non-NULL
    and non-zero remain; with ``spread`` the difference max - min is added.
    """
    lo, hi = f"min_{col}", f"max_{col}"
    out = df.groupBy(*keys).agg(F.min(col).alias(lo), F.max(col).alias(hi))
    if drop_zero:
        out = out.filter((F.col(lo) != 0) & (F.col(hi) != 0))
    if spread:
        dt = df.schema[col].dataType
        out = out.withColumn(spread, (F.col(hi) - F.col(lo)).cast(dt))
    return out


def group_means(df: DataFrame, keys: Sequence[str], cols: dict[str, str], scale: int,
                distinct: dict[str, str] | None = None) -> DataFrame:
    """Rounded means per group: ``cols`` maps output names to input columns.

    Means skip NULL, are rounded half away from zero to ``scale`` places and
    are NULL for a group without values.  ``distinct`` adds exact distinct
    counts (output name to column).
    """
    aggs = []
    for out, src in (distinct or {}).items():
        aggs.append(F.count_distinct(src).alias(out))
    for out, src in cols.items():
        aggs.append(rounded_mean(src, scale, _scale_of(df, src)).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def threshold_cohorts(df: DataFrame, split: str, threshold, measure: str, scale: int,
                      keys: Sequence[str] = (), high: str = "high", low: str = "low") -> DataFrame:
    """Size and rounded mean of the cohorts with ``split >= threshold`` and ``split <= threshold``.

    A row exactly at the threshold belongs to both cohorts; a NULL ``split`` to
    neither.  Counts are 0 and means NULL for an empty cohort.
    """
    s, m = F.col(split), F.col(measure)
    vs = _scale_of(df, measure)
    upper, lower = s >= F.lit(threshold), s <= F.lit(threshold)
    aggs = [
        F.count(F.when(upper, 1)).alias(f"{high}_count"),
        rounded_ratio(F.sum(F.when(upper, m)), F.count(F.when(upper, m)), scale, vs)
        .alias(f"{high}_{measure}"),
        F.count(F.when(lower, 1)).alias(f"{low}_count"),
        rounded_ratio(F.sum(F.when(lower, m)), F.count(F.when(lower, m)), scale, vs)
        .alias(f"{low}_{measure}"),
    ]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def ratio_of_sums(df: DataFrame, num: str, den: str, keys: Sequence[str] = (),
                  scale: int | None = None, names: Sequence[str] = ("num", "den", "percentage")
                  ) -> DataFrame:
    """Totals of ``num`` and ``den`` and their pooled percentage, overall or per group.

    Sums skip NULL.  The percentage is ``sum(num) / sum(den) * 100``, rounded
    half away from zero to ``scale`` places when given, NULL on a zero total.
    """
    n_name, d_name, p_name = names
    sums = [F.sum(den).alias(d_name), F.sum(num).alias(n_name)]
    out = df.groupBy(*keys).agg(*sums) if keys else df.agg(*sums)
    rate = (safe_divide(n_name, d_name) * F.lit(100.0) if scale is None
            else rounded_ratio(n_name, d_name, scale, multiplier=100))
    return out.withColumn(p_name, rate)


def peak(df: DataFrame, col: str, keys: Sequence[str], share_of: str | None = None,
         name: str = "peak", share_name: str = "peak_share") -> DataFrame:
    """Highest value of a cumulative measure per key, and optionally its highest share
    (``col / share_of * 100`` per row, NULL on a zero or NULL denominator)."""
    aggs = [F.max(col).alias(name)]
    if share_of:
        aggs.append(F.max(safe_divide(col, share_of) * F.lit(100.0)).alias(share_name))
    return df.groupBy(*keys).agg(*aggs)


def correlation(df: DataFrame, x: str, y: str, keys: Sequence[str],
                count_name: str = "n_rows", name: str = "correlation") -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per key over rows where both are non-NULL.

    NULL when fewer than two rows or either variable has zero variance.
    Built from population (co)variances, which never divide by zero.
    """
    fx, fy = F.col(x).cast("double"), F.col(y).cast("double")
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    bx, by = F.when(both, fx), F.when(both, fy)
    out = df.groupBy(*keys).agg(
        F.count(F.when(both, 1)).alias(count_name),
        F.covar_pop(bx, by).alias("_cov"),
        F.var_pop(bx).alias("_vx"),
        F.var_pop(by).alias("_vy"))
    denom = F.sqrt(F.col("_vx") * F.col("_vy"))
    value = F.when((F.col(count_name) >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0),
                   F.try_divide(F.col("_cov"), denom))
    return out.select(*keys, count_name, value.alias(name))


def ols_slope(df: DataFrame, y: str, x: str, keys: Sequence[str],
              count_name: str = "n", name: str = "slope") -> DataFrame:
    """Least-squares slope of ``y`` on ``x`` per key; NULL when ``x`` takes fewer than two values."""
    fx, fy = F.col(x).cast("double"), F.col(y).cast("double")
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    out = df.groupBy(*keys).agg(
        F.count(F.when(both, 1)).alias(count_name),
        F.covar_pop(F.when(both, fx), F.when(both, fy)).alias("_cov"),
        F.var_pop(F.when(both, fx)).alias("_vx"))
    value = F.when(F.col("_vx") > 0, F.try_divide(F.col("_cov"), F.col("_vx")))
    return out.select(*keys, count_name, value.alias(name))


def span_completeness(df: DataFrame, entity: str, time: str, first: str, last: str,
                      present: str, missing: str, days: bool = False) -> DataFrame:
    """First and last period per entity, distinct periods present and periods missing between.

    Distinct periods are found with a two-level aggregate (entity and period
    first, then entity), so repeated reports are combined map-side.
    """
    periods = df.select(entity, time).distinct()
    out = periods.groupBy(entity).agg(
        F.min(time).alias(first), F.max(time).alias(last), F.count(time).alias(present))
    span = (F.datediff(F.col(last), F.col(first)) if days
            else F.col(last) - F.col(first))
    return out.withColumn(missing, (span + 1 - F.col(present)).cast("long"))
