"""Filling missing values of a panel from the same entity's other rows.

All fills read the entity's rows through one window partitioned by the
entity, which replaces the self-joins a SQL script would write (a blank joined
to every donor row, or a table read three times for its neighbours).  After
deduplication an entity holds at most one row per period, and the time span
is fixed, so a window partition stays small however many entities there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.text import is_blank


def missing_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL, empty or all-space value in any of ``cols``."""
    cond = None
    for c in cols:
        blank = is_blank(F.col(c))
        cond = blank if cond is None else cond | blank
    return df.filter(cond)


def fill_from_group(df: DataFrame, col: str, keys: Sequence[str],
                    priority: Sequence[str]) -> DataFrame:
    """Fill a NULL ``col`` with the first value of ``priority`` that the key's rows carry.

    Values compare exactly.  Present values never change, and a key with no
    donor keeps NULL.  A priority list, not a majority vote, decides.
    """
    group = Window.partitionBy(*keys)
    donors = [F.when(F.max(F.when(F.col(col) == F.lit(v), 1)).over(group) == 1, F.lit(v))
              for v in priority]
    return df.withColumn(col, F.coalesce(F.col(col), *donors))


def overwrite_group(df: DataFrame, col: str, keys: Sequence[str], value: str,
                    when_any: Column) -> DataFrame:
    """Set ``col`` to ``value`` on every row of a key that has a row satisfying ``when_any``."""
    group = Window.partitionBy(*keys)
    hit = F.max(F.when(when_any, 1)).over(group) == 1
    return df.withColumn(col, F.when(hit, F.lit(value)).otherwise(F.col(col)))


def with_neighbours(df: DataFrame, col: str, keys: Sequence[str], time: str,
                    prefix_prev: str = "prev_", prefix_next: str = "next_") -> DataFrame:
    """Add the key's rows at exactly ``time - 1`` and ``time + 1``: their times and values.

    Neighbours across a gap in time are not used: ``lag``/``lead`` are guarded
    by the exact offset, so a missing year yields NULL instead of bridging.
    """
    ordered = Window.partitionBy(*keys).orderBy(time)
    t = F.col(time)
    prev_t, next_t = F.lag(t).over(ordered), F.lead(t).over(ordered)
    prev_ok, next_ok = prev_t == t - 1, next_t == t + 1
    return (df
            .withColumn(f"{prefix_prev}{time}", F.when(prev_ok, prev_t))
            .withColumn(f"{prefix_prev}{col}", F.when(prev_ok, F.lag(col).over(ordered)))
            .withColumn(f"{prefix_next}{time}", F.when(next_ok, next_t))
            .withColumn(f"{prefix_next}{col}", F.when(next_ok, F.lead(col).over(ordered))))


def midpoint(a: Column, b: Column, scale: int = 1, precision: int = 4) -> Column:
    """Mean of two decimals rounded half away from zero; NULL if either is NULL."""
    return F.round((a + b) / F.lit(2), scale).try_cast(f"decimal({precision},{scale})")


def gap_estimates(df: DataFrame, col: str, keys: Sequence[str], time: str,
                  scale: int = 1) -> DataFrame:
    """Preview the fill of each NULL ``col`` that has rows at both adjacent periods.

    Returns the keys, ``curr_<time>``, the NULL value, both neighbours' times and
    values, and ``avg_<col>``: their rounded mean, NULL when either is NULL.
    """
    n = with_neighbours(df, col, keys, time)
    prev_t, next_t = f"prev_{time}", f"next_{time}"
    precision = df.schema[col].dataType.precision
    return (n.filter(F.col(col).isNull() & F.col(prev_t).isNotNull() & F.col(next_t).isNotNull())
            .select(*keys, F.col(time).alias(f"curr_{time}"), col,
                    prev_t, f"prev_{col}", next_t, f"next_{col}",
                    midpoint(F.col(f"prev_{col}"), F.col(f"next_{col}"), scale, precision)
                    .alias(f"avg_{col}")))


def interpolate_gaps(df: DataFrame, col: str, keys: Sequence[str], time: str,
                     scale: int = 1) -> DataFrame:
    """Fill each NULL ``col`` with the rounded mean of the values at ``time ± 1``.

    Neighbours are read before any fill, so adjacent blanks stay NULL, as do
    the first and last periods and periods next to a gap.  Present values never
    change.  Expects one row per key and period.
    """
    n = with_neighbours(df, col, keys, time)
    precision = df.schema[col].dataType.precision
    estimate = midpoint(F.col(f"prev_{col}"), F.col(f"next_{col}"), scale, precision)
    return n.select(*[F.coalesce(F.col(c), estimate).alias(c) if c == col else F.col(c)
                      for c in df.columns])
