"""Joins of panels where one key can hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.sources.storage import pin

ROWS_PER_TASK = 1_000_000


def join_hot_keys(left: DataFrame, right: DataFrame, on: Sequence[str],
                  rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """The inner join of ``left`` and ``right`` on equal ``on``, with hot keys of ``left`` spread over tasks.

    Keys with more than ``rows_per_task`` rows in ``left`` are found by a count; their
    rows are dealt out over as many parts as they need, and each part meets a copy of
    the key's rows in ``right``.  All other keys are joined as usual, in the same join.
    Rows with a NULL in a key match nothing.
    """
    counts = left.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_task)
    # at most one key in rows_per_task rows, so the table is small beside either side
    hot = pin(counts.select(*on, F.ceil(F.col("_rows") / rows_per_task).cast("int").alias("_parts")))
    if hot.isEmpty():
        return left.join(right, list(on))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (left.join(F.broadcast(hot), list(on), "left")
             .withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int")).drop("_parts"))
    copied = (right.join(F.broadcast(hot), list(on), "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts"))
    return dealt.join(copied, [*on, "_part"]).drop("_part")
