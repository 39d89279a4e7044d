"""Connected components of a table of links, by alternating large and small stars.

Each round hangs every vertex's larger neighbours on its smallest neighbour,
then does the same for its smaller ones, until the links form stars around the
smallest vertex of each component.  All steps are joins and map-side-combined
aggregates over the links; the driver only compares two checksums a round.
Every round is pinned by a reliable checkpoint, so plans stay short and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.sources.storage import pin


def _hang(links: DataFrame) -> DataFrame:
    """Link each ``b`` of a vertex ``a`` to the smallest of ``a`` and its ``b``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """``(vertex, root)`` for every vertex of ``links(a, b)``; ``root`` is the smallest reachable one."""
    edges = pin(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .where("a <> b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        small = _hang(large)
        small = (small.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(small.select("a", F.col("root").alias("b"))))
        edges = pin(small.where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("vertex"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).union(roots)
