"""Command line: run one job over a data folder, or the nightly build.

    python -m regflow list
    python -m regflow run establishments_by_commune --data /path/to/tables --out /path/to/result
    python -m regflow nightly --landing /path/to/landing --warehouse /path/to/warehouse

``run`` writes the job's result as Parquet to ``--out`` (replacing it). The session
comes from the usual Spark configuration (spark-submit, spark-defaults); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that reads a folder of the register's tables."""
    from regflow.plans import deliveries, facts, governance, history, mart, monitoring, profiles, quality, staging, upkeep

    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (staging, mart, upkeep, facts, history, deliveries, quality, profiles, monitoring, governance):
        for name in getattr(module, "JOBS", ()):
            out[name] = getattr(module, name)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="regflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the register's tables")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    nightly = sub.add_parser("nightly", help="ingest, load, rebuild, check and monitor")
    nightly.add_argument("--landing", required=True)
    nightly.add_argument("--warehouse", required=True)
    nightly.add_argument("--now", type=dt.datetime.fromisoformat, help="time of the run in UTC; repeat it to retry that run")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName(f"regflow-{args.command}").getOrCreate()
    if args.command == "run":
        table = jobs().get(args.job)
        if table is None:
            parser.error(f"unknown job {args.job!r}; see 'python -m regflow list'")
        table(spark, args.data).write.mode("overwrite").parquet(args.out)
    else:
        from regflow.plans.nightly import nightly_build

        nightly_build(spark, args.landing, args.warehouse, now=args.now).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
