"""Readers for the raw panels, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.functions.text import parse_decimal, unreadable
from panelwise.operators.windows import running_total
from panelwise.sources.schemas import RAW_TABLES
from panelwise.sources.storage import pin


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet files with a declared schema; filters and projections push into the scan."""
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             header: bool = True) -> DataFrame:
    """Read a CSV export with a declared schema.

    Malformed fields become NULL rather than failing the job; empty fields are
    NULL, which the normalizing steps treat like the blanks found in Parquet.
    """
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("mode", "PERMISSIVE")
            .csv(path))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record, header)`` of CSV files, where quoted text may hold line breaks; ``header`` marks each file's first.

    Files are read in parts, however large they are.  A line break ends a record if an
    even number of quotes comes before it in the file: a count of every part's quotes tells
    how each part begins.  So quotes must only occur around fields and, doubled, inside them.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        ((F.size(F.split("value", '"')) - 1) % 2).alias("odd"))
    parts = lines.groupBy("file", "block").agg(F.sum("odd").alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file", "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("file", "block").orderBy("order")
    marked = (lines.withColumn("order", F.monotonically_increasing_id())
              .withColumn("line", F.row_number().over(in_part)).withColumn("quotes", F.sum("odd").over(in_part))
              .join(F.broadcast(parts), ["file", "block"])  # a row for each part of a file
              .select("value", "file", F.struct("block", "line").alias("at"), F.col("odd") == 1,
                      ((F.col("before") + F.col("quotes") - F.col("odd")) % 2 == 1).alias("inside"))
              .toDF("value", "file", "at", "odd", "inside"))
    marked = pin(marked)  # the numbers of lines have to be the same for both kinds of records
    first = (F.col("at.block") == 0) & (F.col("at.line") == 1)
    whole = marked.where(~F.col("inside") & ~F.col("odd")).select(F.col("value").alias("record"), first.alias("header"))
    cut = marked.where(F.col("inside") | F.col("odd")).withColumn("begins", F.when(F.col("inside"), 0).otherwise(1))
    numbered = running_total(cut, "begins", ["file"], "at", "number", null_keys=False, large_keys=True)
    joined = numbered.groupBy("file", "number").agg(
        F.sort_array(F.collect_list(F.struct("at", "value"))).alias("lines"), F.max(first).alias("header"))
    records = whole.union(joined.select(F.array_join("lines.value", "\n"), "header"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record"), "header").where("record <> ''")


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the columns of ``schema`` from CSV files with a header, every field as the text it holds.

    Quoted text may contain commas, doubled quotes and line breaks; an empty field is
    NULL, quoted or not.  Every header must name the columns in this order.
    """
    text = ", ".join(f"`{name}` string" for name in schema.names)
    records = csv_records(spark, path)
    fields = records.select("header", F.from_csv("record", text, {"escape": '"'}).alias("r"))
    wrong = F.array(*[F.col("r")[name] for name in schema.names]) != F.array(*map(F.lit, schema.names))
    other = fields.where(F.col("header") & F.coalesce(wrong, F.lit(True))).select("r").first()
    if other:
        raise ValueError(f"a CSV header names other columns than {schema.names}: {other[0]}")
    return fields.where(~F.col("header")).select("r.*")


def typed_fields(text: DataFrame, schema: T.StructType) -> DataFrame:
    """The text columns of ``schema`` as their types, and ``unreadable``: the fields that had none.

    Each entry of ``unreadable`` holds ``column_name`` and ``original``.  Blank fields are NULL.
    """
    def parsed(field: T.StructField) -> Column:
        kind = field.dataType
        if isinstance(kind, T.StringType):
            return F.col(field.name)
        if isinstance(kind, T.DecimalType):
            return parse_decimal(field.name, kind.precision, kind.scale)
        return F.trim(field.name).try_cast(kind)

    bad = [F.when(unreadable(f.name, parsed(f)), F.struct(F.lit(f.name).alias("column_name"),
                                                          F.col(f.name).alias("original")))
           for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    return text.select(*[parsed(f).alias(f.name) for f in schema.fields],
                       F.array_compact(F.array(*bad)).alias("unreadable"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw panels (``life_records``, ``covid_deaths``, ``covid_vaccinations``)."""
    return read_parquet(spark, table_path(data_dir, name), RAW_TABLES[name])


def life_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "life_records")


def covid_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_deaths")


def covid_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_vaccinations")
