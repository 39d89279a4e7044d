"""Staged tables and published views in the session catalog.

``stage`` snapshots a result into a typed table (its rows are written once and
read back, so later reads do not recompute the plan); ``publish_view`` exposes
a lazy query under a name for dashboards and later queries.  Both can be run
again in the same session: the previous table or view of that name is dropped
first and a staged table always goes to a folder no earlier run used.
``publish_shared_view`` writes a result and names it in the catalog itself, where
other sessions find it after this one has ended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.sources.storage import new_location, reads_from


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table if it exists (the files of an external table stay in place)."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")


def drop_view(spark: SparkSession, name: str) -> None:
    """Drop a session view if it exists."""
    spark.catalog.dropTempView(name)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to ``schema`` by position, casting each to its target type.

    Text that does not parse as the target number becomes NULL rather than
    failing the insert.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}")
    return df.select([
        F.col(f"`{src}`").try_cast(field.dataType).alias(field.name)
        if isinstance(df.schema[src].dataType, T.StringType)
        and not isinstance(field.dataType, T.StringType)
        else F.col(f"`{src}`").cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> None:
    """Create an empty typed Parquet table ``name`` stored at ``location``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {_quote(name)} ({columns}) USING parquet LOCATION '{location}'")


def insert_into(df: DataFrame, name: str) -> None:
    """Append ``df`` to table ``name``, matching columns by position with explicit casts."""
    spark = df.sparkSession
    target = spark.table(name).schema
    conform(df, target).write.insertInto(name)


def stage(df: DataFrame, name: str, schema: T.StructType, location: str | None = None) -> DataFrame:
    """Snapshot ``df`` into a fresh typed table ``name`` and return the staged rows.

    The table is dropped if present, created with ``schema`` in a new folder
    (``location`` when given) and filled from ``df`` by position.  A target
    folder that ``df`` itself reads is refused, since overwriting the input of
    a running plan destroys it.
    """
    spark = df.sparkSession
    if location and reads_from(df, location):
        raise ValueError(f"refusing to stage {name} into {location}, which the query reads")
    location = location or new_location(spark, f"stage-{name}")
    drop_table(spark, name)
    create_table(spark, name, schema, location)
    insert_into(df, name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def store_in_buckets(df: DataFrame, name: str, keys: Sequence[str], buckets: int,
                     location: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` in ``buckets`` files by a hash of ``keys``, sorted by them, and read it back.

    Joins and aggregates on ``keys`` of tables with equally many buckets need no shuffle.
    """
    spark = df.sparkSession
    location = location or new_location(spark, f"buckets-{name}")
    drop_table(spark, name)
    # dealt out as the buckets are, so that each is written by one task into one file
    (df.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", location).saveAsTable(name))
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as session view ``name`` (replacing an earlier one) and read it back."""
    spark = df.sparkSession
    drop_view(spark, name)
    df.createOrReplaceTempView(name)
    return spark.table(name)


def publish_shared_view(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Write ``df`` and publish it as catalog view ``name``, which any session of the catalog can read.

    The view points at the new files only once they are complete, so readers of an
    earlier view of that name never see it missing or half written.  A session view
    of the same name would hide it and is dropped.
    """
    spark = df.sparkSession
    location = location or new_location(spark, f"view-{name}")
    df.write.mode("errorifexists").parquet(location)
    drop_view(spark, name)
    files = location.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS SELECT * FROM parquet.`{files}`")
    return spark.table(name)
