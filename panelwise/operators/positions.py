"""Global row positions without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row into one task.
Instead the rows are range-partitioned and sorted, each row is tagged with its
partition and its index inside the partition, the tagged rows are pinned with
a reliable checkpoint so a recomputed task cannot renumber them, and each
partition's offset comes from a running sum over one count per partition.
That per-partition table is bounded by the number of partitions, so it is
safe to broadcast.  The sort order must be total (end with a unique column)
for the positions to be deterministic; hot sort keys are split across
partitions by the range partitioner like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.sources.storage import pin

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total ``order``."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = pin(ordered.withColumn("_tag", F.monotonically_increasing_id()))
    tagged = (tagged
              .withColumn("_part", F.shiftright("_tag", _INDEX_BITS))
              .withColumn("_index", F.col("_tag").bitwiseAND((1 << _INDEX_BITS) - 1)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_index"))
            .drop("_tag", "_part", "_index", "_offset"))


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  name: str = "row_num") -> DataFrame:
    """Number rows 1, 2, ... within each key in ``order`` (which must be unique within a key).

    Equivalent to ``row_number()`` over ``partitionBy(keys).orderBy(order)``, but a
    key holding a large share of all rows is spread over many tasks: rows are
    positioned globally by ``(keys, order)`` and a key's numbers count from the
    position of its first row, found with a map-side-combined aggregate.
    """
    keyed = [F.col(k) for k in keys]
    placed = with_position(df, [*keyed, *order], "_position")
    starts = placed.groupBy(*keys).agg(F.min("_position").alias("_start"))
    starts = starts.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_start")
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    joined = placed.join(starts, cond, "inner")
    return joined.select(
        *df.columns, (F.col("_position") - F.col("_start") + 1).cast("int").alias(name))
