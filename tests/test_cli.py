"""The command line lists every query and runs one into a new folder."""

from __future__ import annotations

import os

import pytest

from panelwise import cli
from tests.conftest import data_dir


def test_registry_holds_every_query():
    names = cli.registry()
    assert "covid_rolling_percentage" in names and "life_clean_panel" in names
    assert "covid_daily_totals_stream" in names
    assert len(names) == 96


def test_list_prints_names_and_summaries(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("life_increase\t") and "increase" in line for line in lines)


def test_run_writes_the_result_and_refuses_an_existing_folder(spark, tmp_path):
    out = str(tmp_path / "increase")
    assert cli.main(["run", "life_increase", "--data", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["country", "min_life_expectancy", "max_life_expectancy",
                               "life_increase"]
    assert written.count() > 0
    with pytest.raises(Exception):
        cli.main(["run", "life_increase", "--data", data_dir("sf0.001"), "--out", out])
    assert os.path.isdir(out)


def test_ingest_csv_writes_table_and_quarantine(spark, tmp_path):
    # one record made up for the test
    source, out = tmp_path / "records.csv", tmp_path / "ingested"
    source.write_text("row_id,country,year,status,life_expectancy,adult_mortality,bmi,gdp\n"
                      "1,Aland,2020,Developed,65.3,n/a,20.5,100\n")
    assert cli.main(["ingest-csv", "--source", str(source), "--out", str(out)]) == 0
    assert spark.read.parquet(str(out / "table")).first()["adult_mortality"] is None
    assert spark.read.parquet(str(out / "quarantine")).first()["original"] == "n/a"


def test_stream_once(spark, tmp_path):
    import pyarrow.parquet as pq
    landing = tmp_path / "landing"
    landing.mkdir()
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "covid_deaths.parquet"))
    pq.write_table(table, str(landing / "part-0.parquet"))
    args = ["stream", "daily_totals", "--source", str(landing), "--table", str(tmp_path / "t"),
            "--checkpoint", str(tmp_path / "ck"), "--once"]
    assert cli.main(args) == 0
    from panelwise.streaming import jobs
    got = jobs.read_daily_totals(spark, jobs.StreamJob(str(tmp_path / "t"), str(tmp_path / "ck")))
    assert got.count() > 0


def test_analyse_a_written_panel_matches_the_query(spark, tmp_path):
    from panelwise.plans import life
    panel = str(tmp_path / "panel")
    life.life_interpolated(spark, data_dir("sf0.001")).write.parquet(panel)
    out = str(tmp_path / "by_year")
    assert cli.main(["analyse", "life_by_year", "--table", panel, "--out", out]) == 0
    got = spark.read.parquet(out)
    want = life.life_by_year(spark, data_dir("sf0.001"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_analyse_written_current_reports(spark, tmp_path):
    from panelwise.plans import covid
    latest = covid.covid_latest_reports(spark, data_dir("sf0.001"))
    table = str(tmp_path / "latest")
    latest.write.parquet(table)
    out = str(tmp_path / "weekly")
    assert cli.main(["analyse", "covid_weekly_totals", "--table", table, "--out", out]) == 0
    got = spark.read.parquet(out)
    want = covid.covid_weekly_totals(spark, data_dir("sf0.001"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
