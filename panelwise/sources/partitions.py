"""Stored tables that are corrected in place, one partition at a time.

A change rewrites only the partitions that hold affected rows; the files of all others
keep their names.  The new rows are complete in the checkpoint folder before the first
old file is replaced, so no plan reads files that it overwrites, and a failed
replacement can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.sources.storage import pin


class PartitionedTable:
    """A Parquet table of ``schema`` under ``location``, partitioned by the column ``by``."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, by: str):
        self.spark, self.location, self.schema, self.by = spark, location, schema, by

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as the new table; there must be none at its location."""
        rows.write.partitionBy(self.by).mode("errorifexists").parquet(self.location)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.location).select(*self.schema.names)

    def change(self, affected: DataFrame, apply: Callable[[DataFrame], DataFrame]) -> list:
        """Replace the partitions named in ``affected`` by ``apply`` of their rows, and return their values.

        ``apply`` may add, drop and alter rows but neither move one to another partition
        nor leave a partition without any: that is refused before anything is written.
        """
        values = [row[0] for row in affected.select(self.by).distinct().collect()]  # as many as folders, at most
        if not values:
            return []
        inside = F.col(self.by).isin([v for v in values if v is not None])
        if None in values:
            inside = F.coalesce(inside, F.lit(True))
        changed = pin(apply(self.read().where(inside)).select(*self.schema.names))
        left = {row[0] for row in changed.select(self.by).distinct().collect()}
        if left != set(values):
            raise ValueError(f"the change would empty or add partitions of {self.by}: {left ^ set(values)}")
        (changed.write.partitionBy(self.by).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.location))
        return values
