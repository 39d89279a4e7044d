"""One CSV file read by many tasks gives the records that a sequential reader finds."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.sql import types as T

from panelwise.sources.readers import csv_records, read_csv_text

SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in ("id", "note", "last")])


def written(path, rows, line_end="\n", header=SCHEMA.names):
    with open(path, "w", newline="") as file:
        out = csv.writer(file, lineterminator=line_end)
        out.writerows([header, *rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_quoted_line_breaks_across_parts_of_a_file(spark, tmp_path, line_end):
    draw = random.Random(1)
    # text made up for the test, with quotes, commas and line breaks
    notes = ["plain", 'a "quoted" word', "two\nlines", "a,b\n\n\n\"x\",\ny", "long " * 60 + "\n" + "text " * 60, "é"]
    rows = [(str(i), draw.choice(notes), draw.choice(["end", '"\n"'])) for i in range(600)]
    written(tmp_path / "one.csv", rows[:500], line_end)
    written(tmp_path / "two.csv", rows[500:], line_end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = [tuple(r) for r in read_csv_text(spark, str(tmp_path), SCHEMA).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(rows)


def test_missing_fields_and_wrong_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note,last\n1,,""\n\n2,x,y')
    assert sorted(map(tuple, read_csv_text(spark, str(tmp_path), SCHEMA).collect()), key=str) == [("1", None, None), ("2", "x", "y")]
    assert csv_records(spark, str(tmp_path)).count() == 3
    written(tmp_path / "b.csv", [("1", "2", "3")], header=["id", "last", "note"])
    with pytest.raises(ValueError, match="header"):
        read_csv_text(spark, str(tmp_path), SCHEMA)
