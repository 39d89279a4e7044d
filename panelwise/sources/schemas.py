"""Declared schemas of the raw panels and of the typed tables the jobs write.

Inputs are always read with these schemas, never inferred, so a file whose
columns drift fails at read time instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

LIFE_RECORDS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("life_expectancy", T.StringType()),
    T.StructField("adult_mortality", T.LongType()),
    T.StructField("bmi", T.DecimalType(4, 1)),
    T.StructField("gdp", T.LongType()),
])

# The cleaned, typed life panel: life expectancy parsed to decimal(4,1).
LIFE_PANEL = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("life_expectancy", T.DecimalType(4, 1)),
    T.StructField("adult_mortality", T.LongType()),
    T.StructField("bmi", T.DecimalType(4, 1)),
    T.StructField("gdp", T.LongType()),
])

COVID_DEATHS = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("population", T.LongType()),
    T.StructField("total_cases", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

COVID_VACCINATIONS = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("population", T.LongType()),
    T.StructField("new_vaccinations", T.StringType()),
    T.StructField("people_vaccinated", T.StringType()),
    T.StructField("gdp_per_capita", T.DoubleType()),
    T.StructField("life_expectancy", T.DoubleType()),
    T.StructField("reported_at", T.TimestampType()),
])

# Vaccination reports with their text counts parsed to integers.
COVID_VACCINATIONS_TYPED = T.StructType([
    f if f.name not in ("new_vaccinations", "people_vaccinated")
    else T.StructField(f.name, T.LongType())
    for f in COVID_VACCINATIONS.fields
])

# Staging table of joined daily deaths and vaccinations, grouped per day.
STAGED_VACCINATIONS = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("population", T.DecimalType(18, 0)),
    T.StructField("new_vaccinations", T.DecimalType(18, 0)),
    T.StructField("total_vaccines", T.LongType()),
])

# Quarantined rows: the table, the row's key fields as text, and why it was set aside.
QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("reason", T.StringType()),
])

RAW_TABLES = {
    "life_records": LIFE_RECORDS,
    "covid_deaths": COVID_DEATHS,
    "covid_vaccinations": COVID_VACCINATIONS,
}
