"""Runs one job from the command line, for ``spark-submit``.

    spark-submit --py-files tabcluster.zip tabcluster/__main__.py ingest SOURCE_CSV DESTINATION
    spark-submit --py-files tabcluster.zip tabcluster/__main__.py mart LANDED_CSV DESTINATION
    spark-submit --py-files tabcluster.zip tabcluster/__main__.py score MART DESTINATION --model MODEL [--run-time TIME]
    spark-submit --py-files tabcluster.zip tabcluster/__main__.py job NAME DATA_DIR [--out PATH]

``ingest`` lands a CSV drop, ``mart`` types and cleans a landed drop, filling cells that cannot be read like missing ones,
and ``score`` writes stamped predictions as CSV with a saved model. Each replaces its destination and leaves nothing else
behind; a job that fails ends with an error status. ``job`` calls a job function of ``tabcluster.plans`` (for example ``score_nutrient_mart``) on a folder of
tables; its result is written to ``--out`` as Parquet, replacing it, or its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("mart", "scoring", "reports", "logs", "models", "landing", "streams")


def find_job(name: str):
    for module in MODULES:
        job = getattr(importlib.import_module(f"tabcluster.plans.{module}"), name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    from tabcluster.operators.results import run_timestamp
    from tabcluster.operators.typing import type_cells, typed_view
    from tabcluster.plans import landing, mart, scoring
    from tabcluster.schemas import MART
    from tabcluster.sources.csv_io import read_csv_raw
    from tabcluster.sources.models import load_model

    if args.command == "ingest":
        landing.ingest(spark, read_csv_raw(spark, args.source), args.destination, [args.source])
    elif args.command == "mart":
        typed = typed_view(type_cells(read_csv_raw(spark, args.source, multi_line=True)), [])
        mart.write_mart(typed, args.destination, [args.source])
    elif args.command == "score":
        scored = scoring.score_mart(spark.read.schema(MART).parquet(args.source), load_model(spark, args.model), args.run_time or run_timestamp())
        scoring.publish_predictions(spark, scored, args.destination, [args.source, args.model])
    else:
        result = find_job(args.name)(spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tabcluster", description="Run one tabcluster job.")
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "mart", "score"):
        command = commands.add_parser(name)
        command.add_argument("source")
        command.add_argument("destination")
        if name == "score":
            command.add_argument("--model", required=True)
            command.add_argument("--run-time", help="yyyy-MM-dd HH:mm:ss; the current time if left out")
    job = commands.add_parser("job")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("--out")
    args = parser.parse_args(argv)
    run(SparkSession.builder.appName(f"tabcluster-{args.command}").getOrCreate(), args)


if __name__ == "__main__":
    main()
