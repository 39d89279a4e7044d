"""Command line: list the queries, run one into a table, or keep a stream running.

    python -m panelwise list
    python -m panelwise run life_increase --data /data/panels --out /data/out/life_increase
    python -m panelwise analyse life_increase --table /tables/life_panel --out /data/out/inc
    python -m panelwise stream daily_totals --source /landing/covid_deaths \\
        --table /tables/daily_totals --checkpoint /checkpoints/daily_totals

Under ``spark-submit`` the session comes from the cluster configuration; the
output path must not exist yet (results are never written over anything).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelwise.plans import covid, covid_series, life, life_estimates
from panelwise.plans.covid import LATEST_ANALYSES
from panelwise.plans.life_analysis import ANALYSES
from panelwise.sources.schemas import COVID_DEATHS, LIFE_PANEL
from panelwise.streaming import jobs


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every named query of the workloads, by name."""
    out = {}
    for module in (life, life_estimates, covid, covid_series, jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if (name.startswith(("life_", "covid_")) and callable(fn)
                    and getattr(fn, "__module__", None) == module.__name__):
                out[name] = fn
    return dict(sorted(out.items()))


STREAMS = {
    "daily_totals": jobs.start_daily_totals,
    "latest_reports": jobs.start_latest_reports,
    "daily_doses": jobs.start_daily_doses,
}


def _summary(fn: Callable) -> str:
    doc = (fn.__doc__ or "").strip().splitlines()
    return doc[0] if doc else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query and write its result")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", required=True, help="new folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ingest = sub.add_parser("ingest-csv", help="type life records delivered as CSV files")
    ingest.add_argument("--source", required=True, help="CSV file or folder of CSV files, with headers")
    ingest.add_argument("--out", required=True, help="new folder for the table and its quarantine")
    analyse = sub.add_parser("analyse", help="run an analysis on a written table: the cleaned "
                             "life panel or the current COVID-19 reports")
    analyse.add_argument("query", choices=sorted([*ANALYSES, *LATEST_ANALYSES]))
    analyse.add_argument("--table", required=True,
                         help="life_clean_panel's or covid_latest_reports' written table")
    analyse.add_argument("--out", required=True, help="new folder for the result")
    analyse.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    stream = sub.add_parser("stream", help="keep a streaming job running")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--source", required=True, help="folder the report files arrive in")
    stream.add_argument("--table", required=True, help="folder of the upserted result table")
    stream.add_argument("--checkpoint", required=True, help="folder of the stream's checkpoint")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument("--once", action="store_true",
                        help="process what has arrived, then stop")
    args = parser.parse_args(argv)

    queries = registry()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name}\t{_summary(fn)}")
        return 0
    spark = SparkSession.builder.appName(f"panelwise-{getattr(args, 'query', args.command)}") \
        .getOrCreate()
    if args.command in ("run", "analyse"):
        if args.command == "run":
            if args.query not in queries:
                parser.error(f"unknown query {args.query}; see `panelwise list`")
            df = queries[args.query](spark, args.data)
        elif args.query in ANALYSES:
            df = ANALYSES[args.query](spark.read.schema(LIFE_PANEL).parquet(args.table))
        else:
            latest = spark.read.schema(COVID_DEATHS).parquet(args.table)
            df = LATEST_ANALYSES[args.query](latest)
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
        return 0
    if args.command == "ingest-csv":
        life.ingest_life_csv(spark, args.source, args.out)
        return 0
    job = jobs.StreamJob(args.table, args.checkpoint)
    query = STREAMS[args.job](spark, args.source, job, args.max_files_per_trigger,
                              available_now=args.once)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
