"""Streaming jobs that keep COVID-19 results current as reports arrive.

Each job reads a folder of Parquet reports as a stream with the declared
schema and adds every micro-batch, reduced to one row per key, to an
``UpsertTable``, which merges the batches when it is read.  The streams keep no
state of their own: late data of any age counts, and nothing grows in memory
however long a job runs.  Progress lives in the checkpoint folder: a restarted
job resumes from the last committed batch and no row is lost or applied twice.

* ``daily_totals``: country rows with new cases, summed per date.
* ``latest_reports``: per (location, date), the greatest report by
  ``reported_at`` and then the other columns (a late row never replaces a
  newer one).
* ``daily_doses``: parsed doses summed per (location, date); cumulative
  doses are the running sum over the daily table, so a late row changes its
  own date and every later one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelwise.functions.numeric import rounded_ratio
from panelwise.functions.text import parse_count
from panelwise.operators.windows import running_total
from panelwise.plans.covid import latest_reports
from panelwise.sources.readers import table_path
from panelwise.sources.schemas import COVID_DEATHS, COVID_VACCINATIONS
from panelwise.sources.storage import new_location, subpath
from panelwise.streaming.upsert import Merge, UpsertTable

DAILY_TOTALS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("total_cases", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
])

DAILY_DOSES = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("daily_doses", T.LongType()),
])


def source_pattern(path: str) -> str:
    """``path`` as a glob, which the file stream source accepts for a folder and a single file, in any store."""
    folder, _, name = path.rstrip("/").rpartition("/")
    if not folder or set("*?[{") & set(path):
        return path
    return f"{folder}/[{name[0]}]{name[1:]}"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under ``path`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_pattern(path))


@dataclass
class StreamJob:
    """Where a streaming job keeps its result table and its checkpoint."""
    table_path: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamJob":
        base = new_location(spark, name)
        return cls(subpath(base, "table"), subpath(base, "checkpoint"))


def _start(updates: DataFrame, table: UpsertTable, job: StreamJob, name: str,
           available_now: bool) -> StreamingQuery:
    writer = (updates.writeStream.outputMode("append")
              .option("checkpointLocation", job.checkpoint)
              .queryName(name)
              .foreachBatch(table.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def _summed(keys: list[str], amounts: list[str]) -> Merge:
    """Merge rows of a key by adding up ``amounts``."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in amounts])


# --- daily totals -------------------------------------------------------------

def daily_totals_table(spark: SparkSession, job: StreamJob) -> UpsertTable:
    return UpsertTable(spark, job.table_path, DAILY_TOTALS, ["date"],
                       _summed(["date"], ["total_cases", "total_deaths"]))


def start_daily_totals(spark: SparkSession, source: str, job: StreamJob,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Sum new cases and deaths per date over country rows with new cases, as reports arrive."""
    rows = read_stream(spark, source, COVID_DEATHS, max_files_per_trigger)
    updates = (rows.filter(F.col("continent").isNotNull() & (F.col("new_cases") > 0))
               .select("date", F.col("new_cases").alias("total_cases"), F.col("new_deaths").alias("total_deaths")))
    return _start(updates, daily_totals_table(spark, job), job, "daily_totals", available_now)


def read_daily_totals(spark: SparkSession, job: StreamJob) -> DataFrame:
    """The maintained daily totals with their death percentage (two decimals)."""
    t = daily_totals_table(spark, job).read()
    return t.withColumn("death_percentage",
                        rounded_ratio("total_deaths", "total_cases", 2, multiplier=100))


# --- latest report per location and date --------------------------------------

def latest_reports_table(spark: SparkSession, job: StreamJob) -> UpsertTable:
    return UpsertTable(spark, job.table_path, COVID_DEATHS, ["location", "date"], latest_reports)


def start_latest_reports(spark: SparkSession, source: str, job: StreamJob,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep, per (location, date), the greatest report seen so far."""
    rows = read_stream(spark, source, COVID_DEATHS, max_files_per_trigger)
    return _start(rows, latest_reports_table(spark, job), job, "latest_reports",
                  available_now)


def read_latest_reports(spark: SparkSession, job: StreamJob) -> DataFrame:
    return latest_reports_table(spark, job).read()


# --- daily and cumulative doses -----------------------------------------------

def daily_doses_table(spark: SparkSession, job: StreamJob) -> UpsertTable:
    return UpsertTable(spark, job.table_path, DAILY_DOSES, ["location", "date"],
                       _summed(["location", "date"], ["daily_doses"]))


def start_daily_doses(spark: SparkSession, source: str, job: StreamJob,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Sum parsed doses per (location, date) as vaccination reports arrive."""
    rows = read_stream(spark, source, COVID_VACCINATIONS, max_files_per_trigger)
    updates = rows.select("location", "date", parse_count("new_vaccinations").alias("daily_doses"))
    return _start(updates, daily_doses_table(spark, job), job, "daily_doses", available_now)


def read_cumulative_doses(spark: SparkSession, job: StreamJob) -> DataFrame:
    """Daily doses with the location's cumulative doses up to each date."""
    daily = daily_doses_table(spark, job).read()
    return running_total(daily, "daily_doses", ["location"], "date", "cumulative_doses",
                         unique=True)


def write_cumulative_doses(spark: SparkSession, job: StreamJob, location: str) -> DataFrame:
    """Write the cumulative doses as of now to a new folder and read them back."""
    doses = read_cumulative_doses(spark, job)
    doses.write.mode("errorifexists").parquet(location)
    return spark.read.schema(doses.schema).parquet(location)


# --- run to completion over a folder of reports --------------------------------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def covid_daily_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals maintained by a stream over all case and death reports."""
    job = StreamJob.fresh(spark, "covid_daily_totals_stream")
    _run(start_daily_totals(spark, table_path(data_dir, "covid_deaths"), job))
    return read_daily_totals(spark, job).orderBy("date")


def covid_deaths_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report per (location, date) maintained by a stream over all reports."""
    job = StreamJob.fresh(spark, "covid_deaths_stream_upsert")
    _run(start_latest_reports(spark, table_path(data_dir, "covid_deaths"), job))
    return read_latest_reports(spark, job)


def covid_cumulative_doses_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and cumulative doses maintained by a stream over all vaccination reports."""
    job = StreamJob.fresh(spark, "covid_cumulative_doses_stream")
    _run(start_daily_doses(spark, table_path(data_dir, "covid_vaccinations"), job))
    out = subpath(new_location(spark, "cumulative_doses"), "table")
    return write_cumulative_doses(spark, job, out)
