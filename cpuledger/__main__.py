"""Command line: run one job over a folder of tables, or write a titled report.

    python -m cpuledger list
    python -m cpuledger run college_usage /data/accounting [--show 20] [--out /tmp/x.parquet]
    python -m cpuledger report college_usage /data/accounting /reports --cluster main \\
        --start 2017-07-01 --end 2018-07-01 [--user LOGIN] [--old a2c2 --new ARC]

``run`` applies the standard parameters of :mod:`cpuledger.runs`; ``report``
builds one of the delivered reports for the given period and writes it as
``<stem>_<cluster>.csv``. Under ``spark-submit`` the cluster's own settings
(master, checkpoint folder) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cpuledger import runs

REPORTS = (
    "account_directory", "department_directory", "account_usage", "college_usage",
    "college_partition_usage", "department_partition_usage", "department_usage",
    "institution_partition_usage", "user_usage", "user_jobs",
)


def _jobs() -> list[str]:
    return sorted(
        n for n, f in vars(runs).items()
        if inspect.isfunction(f) and f.__module__ == runs.__name__
        and list(inspect.signature(f).parameters) == ["spark", "data_dir"] and n != "feed"
    )


def _report(spark, name: str, data_dir: str, a: argparse.Namespace):
    from cpuledger.operators.current import JobSource
    from cpuledger.plans import reports, usage
    from cpuledger.sources import load_tables

    t = load_tables(spark, data_dir)
    jobs = JobSource.feed(t["job_records"])
    if name == "account_directory":
        return reports.account_directory(t["accounts"], t["people"])
    if name == "department_directory":
        return reports.department_directory(t["departments"])
    if name == "user_jobs":
        return reports.user_jobs(jobs, a.user, a.start, a.end)
    if name == "institution_partition_usage":
        return usage.institution_partition_usage(jobs, a.start, a.end)
    if name == "user_usage":
        return usage.user_usage(jobs, t["accounts"], t["people"], a.start, a.end)
    lookup = {"account_usage": "accounts", "college_usage": "colleges", "college_partition_usage": "colleges"}
    return getattr(reports, name)(jobs, t[lookup.get(name, "departments")], a.start, a.end)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cpuledger", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job with its standard parameters")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    rep = sub.add_parser("report", help="write one titled report file")
    rep.add_argument("name", choices=REPORTS)
    rep.add_argument("data_dir")
    rep.add_argument("out_dir")
    rep.add_argument("--cluster", required=True)
    rep.add_argument("--start")
    rep.add_argument("--end")
    rep.add_argument("--user")
    rep.add_argument("--old")
    rep.add_argument("--new")
    a = parser.parse_args(argv)

    if a.command == "list":
        print("\n".join(_jobs()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cpuledger {a.command}").getOrCreate()
    if a.command == "run":
        if a.job not in _jobs():
            parser.error(f"unknown job {a.job}")
        df = getattr(runs, a.job)(spark, a.data_dir)
        if a.out:
            df.write.mode("overwrite").parquet(a.out)
        else:
            df.show(a.show, truncate=False)
        return 0

    from cpuledger.plans import export

    df = _report(spark, a.name, a.data_dir, a)
    layout = export.LAYOUTS[a.name]
    path = export.write_report(
        spark, a.name, df, a.out_dir, a.cluster,
        a.start if layout.period else None, a.end if layout.period else None,
        a.user if a.name == "user_jobs" else None, a.old, a.new,
    )
    print(path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
