"""Highest-against-lowest reports: the i-th highest entity beside the i-th lowest.

Entities are aggregated first, so ranking never touches raw rows.  For a
top-n report each direction is a ``orderBy().limit(n)`` (every task keeps its
n best and only those are merged), and only those n rows are numbered.  For
all ranks, positions come from a range-partitioned sort (see
``operators.positions``), never from a window over a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.positions import with_position
from panelwise.sources.storage import pin


def _ranked(df: DataFrame, metric: str, ties: Sequence[str], descending: bool,
            n: int | None, rank: str) -> DataFrame:
    m = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    order = [m, *[F.col(t).asc_nulls_first() for t in ties]]
    if n is not None:
        top = df.orderBy(*order).limit(n)
        return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return with_position(df, order, "_p").withColumn(rank, (F.col("_p") + 1).cast("int")).drop("_p")


def rank_extremes(df: DataFrame, metric: str, ties: Sequence[str], columns: dict[str, str],
                  n: int | None = None, rank: str = "rank") -> DataFrame:
    """Pair the entity at each descending rank with the one at the same ascending rank.

    ``ties`` break equal metrics in both directions (first in ascending
    order wins); the last tie column must identify the entity.  ``columns``
    maps an input column to the output suffix: ``highest_<suffix>`` and
    ``lowest_<suffix>``.  Ranks run 1..min(n, N), or 1..N without ``n``.
    """
    src = df.select(metric, *dict.fromkeys([*ties, *columns]))
    if n is None:
        src = pin(src)  # both directions sort the aggregated rows, not the plan that made them
    hi = _ranked(src, metric, ties, True, n, rank)
    lo = _ranked(src, metric, ties, False, n, rank)
    hi = hi.select(F.col(rank).cast("int").alias(rank),
                   *[F.col(c).alias(f"highest_{s}") for c, s in columns.items()])
    lo = lo.select(F.col(rank).cast("int").alias(rank),
                   *[F.col(c).alias(f"lowest_{s}") for c, s in columns.items()])
    out = hi.join(lo, rank, "inner")
    names = [rank]
    for suffix in columns.values():
        names.append(f"highest_{suffix}")
    for suffix in columns.values():
        names.append(f"lowest_{suffix}")
    return out.select(*names)
