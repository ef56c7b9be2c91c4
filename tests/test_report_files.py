"""Written reports hold every line once and in order, however many tasks wrote them."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal
from pyspark.sql import functions as F

from cpuledger.operators.current import JobSource
from cpuledger.plans import export, timeline, usage
from cpuledger.schemas import TABLES

SMALL_PARTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.shuffle.partitions": "40",
}


def _with_small_parts(spark, run):
    before = {k: spark.conf.get(k) for k in SMALL_PARTS}
    for k, v in SMALL_PARTS.items():
        spark.conf.set(k, v)
    try:
        return run()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_wide_report_over_many_partitions_is_complete(spark, tmp_path):
    n = 500_000
    columns = [F.col("id").cast("string").alias("dept_name")] + [
        F.sha2((F.col("id") + k).cast("string"), 256).alias(f"c{k}") for k in range(5)
    ]
    report = spark.range(n).select("id", *columns).orderBy("id").drop("id")
    path = _with_small_parts(
        spark, lambda: export.write_report(spark, "department_directory", report, str(tmp_path), "c1")
    )
    with open(path.removeprefix("file:"), encoding="utf-8") as f:
        lines = f.read().splitlines()
    head = export.preamble(export.LAYOUTS["department_directory"], "c1")
    assert lines[: len(head)] == head
    assert [int(line.split(",")[0]) for line in lines[len(head) :]] == list(range(n))


def _jobs(spark, rows):
    """Job records made up for the test; columns not named are null."""
    schema = TABLES["job_records"]
    rows = [r | {"cpu_hours": Decimal(r.get("cpu_hours", 0))} for r in rows]
    return JobSource.feed(spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema))


def _job(i, start, end, **more):
    return {"job_id": i, "start_ts": start, "end_ts": end, "mod_ts": end, "cpus_req": 4, "partition": "serial",
            "account": "a", "college": "c", **more}


def test_calendar_slices_equal_the_period_reports(spark):
    boundary, hour = dt.datetime(2017, 7, 1), dt.timedelta(hours=1)
    rows = [
        _job(1, boundary + hour, boundary - hour, cpu_hours=4),  # ends before it starts
        _job(2, boundary, boundary, cpu_hours=8),  # no length, on the boundary
        _job(3, boundary + hour, boundary + 2 * hour, cpu_hours=16),
        _job(4, boundary - hour, boundary + hour, cpu_hours=32),  # in no slice
    ]
    jobs = _jobs(spark, rows)
    accounts = spark.createDataFrame([("a",)], "name string")
    months = {r.month.month: r.cpu_hours for r in usage.monthly_account_usage(jobs, accounts, "2017-06", "2017-08").collect()}
    assert months == {6: 12, 7: 28}
    colleges = spark.createDataFrame([("c", "d", "r")], "name string, description string, report_name string")
    years = {r.fiscal_year: r.cpu_hours for r in usage.fiscal_year_college_usage(jobs, colleges, 2015, 2018).collect()}
    assert years == {2016: 12, 2017: 28}


def test_peak_at_midnight(spark):
    midnight, hours = dt.datetime(2017, 7, 2), dt.timedelta(hours=2)
    ends = _jobs(spark, [_job(1, midnight - hours, midnight)])
    assert [(r.day.day, r.peak_cpus) for r in timeline.peak_concurrent_cpus(ends).collect()] == [(1, 4)]
    follows = _jobs(spark, [_job(1, midnight - hours, midnight), _job(2, midnight, midnight + hours, cpus_req=3)])
    assert [(r.day.day, r.peak_cpus) for r in timeline.peak_concurrent_cpus(follows).collect()] == [(1, 4), (2, 3)]
