"""One run that delivers a period's whole report set, and lookup-table snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from cpuledger.plans import export, reports, snapshot
from cpuledger.plans.audits import dimension_key_health
from cpuledger.schemas import LOOKUP_TABLES, TABLES


def monthly_report_batch(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    cluster: str,
    start: str,
    end: str,
    logins: Sequence[str],
    out_dir: str,
    old: str | None = None,
    new: str | None = None,
) -> DataFrame:
    """Write the six organisation reports and each login's job listing.

    The current jobs are derived once, into a month-partitioned table in a
    staging folder, and every report reads that table (a period only touches
    its months). All files are first written to the staging folder; only when
    every report has succeeded are they moved into ``out_dir``, each replacing
    its earlier version, so a failed run leaves no partial file behind.
    Returns one row per file: its name and the number of data lines.
    """
    export.check_name_part(cluster, "cluster")
    for login in logins:
        export.check_name_part(login, "user")
    staging = f"{out_dir.rstrip('/')}/.batch.{uuid.uuid4().hex}"
    _, fs = export._hadoop(spark, staging)
    try:
        snapshot.jobs_snapshot_build(spark, tables["job_records"], f"{staging}/current_jobs")
        jobs = snapshot.job_source(spark, f"{staging}/current_jobs")
        planned = [
            ("account_directory", reports.account_directory(tables["accounts"], tables["people"]), None),
            ("department_directory", reports.department_directory(tables["departments"]), None),
            ("account_usage", reports.account_usage(jobs, tables["accounts"], start, end), None),
            ("college_usage", reports.college_usage(jobs, tables["colleges"], start, end), None),
            ("college_partition_usage", reports.college_partition_usage(jobs, tables["colleges"], start, end), None),
            ("department_partition_usage",
             reports.department_partition_usage(jobs, tables["departments"], start, end), None),
        ] + [("user_jobs", reports.user_jobs(jobs, login, start, end), login) for login in logins]
        written = []
        for name, report, user in planned:
            layout = export.LAYOUTS[name]
            file_name = export.report_file_name(name, cluster, user)
            seen = Observation()
            export.write_report(
                spark, name, report, f"{staging}/files", cluster,
                start if layout.period else None, end if layout.period else None, user, old, new, seen,
            )
            written.append((file_name, seen.get["data_lines"]))
        for file_name, _ in written:
            export.replace_file(spark, f"{staging}/files/{file_name}", f"{out_dir.rstrip('/')}/{file_name}")
    finally:
        st, _ = export._hadoop(spark, staging)
        fs.delete(st, True)
    return spark.createDataFrame(written, "file_name string, data_lines bigint")


def dimension_snapshot_load(
    spark: SparkSession, tables: dict[str, DataFrame], out_dir: str
) -> DataFrame:
    """Write each lookup table unchanged as a typed Parquet snapshot under
    ``out_dir/<table>`` and report the key health of what was written."""
    loaded = {}
    for name in LOOKUP_TABLES:
        path = f"{out_dir.rstrip('/')}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        loaded[name] = spark.read.schema(TABLES[name]).parquet(path)
    return dimension_key_health(loaded)
