"""Streaming jobs: final tables equal the batch results, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from panelwise.plans.covid_sql import STREAM_SQL
from panelwise.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("name", sorted(STREAM_SQL))
def test_stream_final_state_matches_batch(spark, name):
    folder = data_dir("sf0.01")
    df = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    expected = con.execute(STREAM_SQL[name]).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)


def _landing(table: str, parts: int) -> tuple[str, list[str]]:
    """Split a table into files in shuffled row order, to be delivered one by one."""
    src = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    src = src.take(sorted(range(src.num_rows), key=lambda i: (i * 7919) % src.num_rows))
    staging = tempfile.mkdtemp(prefix="landing-src-")
    size = -(-src.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(src.slice(i * size, size), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="landing-"), files


def _deliver(files, landing):
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def test_restart_neither_loses_nor_repeats_rows(spark):
    landing, files = _landing("covid_deaths", 6)
    base = tempfile.mkdtemp(prefix="stream-job-")
    job = jobs.StreamJob(os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    _deliver(files[:2], landing)
    jobs._run(jobs.start_latest_reports(spark, landing, job, max_files_per_trigger=1))
    _deliver(files[2:], landing)
    jobs._run(jobs.start_latest_reports(spark, landing, job, max_files_per_trigger=1))
    # A replayed batch id is ignored once committed.
    table = jobs.latest_reports_table(spark, job)
    replay = spark.read.parquet(files[0]).limit(0)
    table.write_batch(replay, 0)
    got = jobs.read_latest_reports(spark, job)
    con = duck(data_dir("odd"))
    expected = con.execute(STREAM_SQL["covid_deaths_stream_upsert"]).fetchall()
    assert_same_rows(got.collect(), expected, got.columns)


def test_late_rows_update_cumulative_doses(spark):
    landing, files = _landing("covid_vaccinations", 4)
    base = tempfile.mkdtemp(prefix="stream-job-")
    job = jobs.StreamJob(os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    _deliver(files, landing)
    jobs._run(jobs.start_daily_doses(spark, landing, job, max_files_per_trigger=1))
    got = jobs.read_cumulative_doses(spark, job)
    con = duck(data_dir("odd"))
    expected = con.execute(STREAM_SQL["covid_cumulative_doses_stream"]).fetchall()
    assert_same_rows(got.collect(), expected, got.columns)


def test_daily_totals_over_many_batches(spark):
    landing, files = _landing("covid_deaths", 5)
    base = tempfile.mkdtemp(prefix="stream-job-")
    job = jobs.StreamJob(os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    _deliver(files[:3], landing)
    jobs._run(jobs.start_daily_totals(spark, landing, job, max_files_per_trigger=1))
    _deliver(files[3:], landing)
    jobs._run(jobs.start_daily_totals(spark, landing, job, max_files_per_trigger=2))
    got = jobs.read_daily_totals(spark, job)
    con = duck(data_dir("odd"))
    expected = con.execute(STREAM_SQL["covid_daily_totals_stream"]).fetchall()
    assert_same_rows(got.collect(), expected, got.columns)


def test_compaction_keeps_the_table_and_later_batches_still_apply(spark):
    landing, files = _landing("covid_deaths", 4)
    base = tempfile.mkdtemp(prefix="stream-job-")
    job = jobs.StreamJob(os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    _deliver(files[:2], landing)
    jobs._run(jobs.start_latest_reports(spark, landing, job, max_files_per_trigger=1))
    table = jobs.latest_reports_table(spark, job)
    before = table.read().collect()
    assert table.compact() is not None
    assert_same_rows(table.read().collect(), before, table.schema.fieldNames())
    _deliver(files[2:], landing)
    jobs._run(jobs.start_latest_reports(spark, landing, job, max_files_per_trigger=1))
    con = duck(data_dir("odd"))
    expected = con.execute(STREAM_SQL["covid_deaths_stream_upsert"]).fetchall()
    got = jobs.read_latest_reports(spark, job)
    assert_same_rows(got.collect(), expected, got.columns)


def test_streams_keep_no_state(spark):
    for name, table, start in (("totals", "covid_deaths", jobs.start_daily_totals),
                               ("reports", "covid_deaths", jobs.start_latest_reports),
                               ("doses", "covid_vaccinations", jobs.start_daily_doses)):
        query = start(spark, os.path.join(data_dir("sf0.001"), f"{table}.parquet"), jobs.StreamJob.fresh(spark, name))
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []


def test_rows_of_an_interrupted_batch_count_once(spark, tmp_path, monkeypatch):
    table = jobs.daily_doses_table(spark, jobs.StreamJob(str(tmp_path / "t"), str(tmp_path / "c")))
    batch = spark.createDataFrame([("Aland", dt.date(2021, 1, 1), 5)] * 2, jobs.DAILY_DOSES)

    def lost(batch_id=None):
        raise OSError("the job was lost before it wrote the marker")

    table.write_batch(batch, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_committed", lambda batch_id: False)
        patch.setattr(table, "_commits_path", lost)
        table.write_batch(batch, 1)
    assert [r.daily_doses for r in table.read().collect()] == [10]
    table.write_batch(batch, 1)
    table.write_batch(batch, 1)
    assert [r.daily_doses for r in table.read().collect()] == [20]


def test_an_unreadable_table_is_an_error(spark, tmp_path):
    table = jobs.daily_doses_table(spark, jobs.StreamJob("nosuchstore://tables/t", str(tmp_path / "c")))
    with pytest.raises(Exception, match="nosuchstore"):
        table.read().collect()
