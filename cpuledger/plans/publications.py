"""The job history as others read it: a labelled table for search tools, an anonymous trace for research."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpuledger.functions.keys import norm
from cpuledger.functions.periods import micros_between
from cpuledger.operators.current import JobSource
from cpuledger.operators.ordering import with_positions
from cpuledger.plans import published
from cpuledger.plans.audits import memory_total_mb
from cpuledger.plans.snapshot import with_end_month
from cpuledger.plans.timeline import time_limit_seconds

_S = T.StringType()
LOOKUP_SCHEMA = T.StructType(
    [T.StructField("job_id", T.LongType())]
    + [
        T.StructField(name, _S)
        for name in (
            "user_id", "user_email", "account", "account_owner", "owner_login", "owner_email", "partition", "department",
            "department_description", "college", "college_description", "institution", "state",
        )
    ]
    + [
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("cpu_hours", T.DecimalType(18, 4)),
    ]
)
_STORED = ["job_id", "user_id", "account", "partition", "department", "college", "institution", "state", "start_ts", "end_ts", "cpu_hours"]


def _label(table: DataFrame, label: str, key: str, name: str) -> DataFrame:
    """One row for each key of a lookup table: its smallest non-null ``label`` as ``name``."""
    return table.where(F.col("name").isNotNull()).groupBy(norm("name").alias(key)).agg(F.min(label).alias(name))


def labelled_jobs(
    jobs: JobSource, accounts: DataFrame, people: DataFrame, departments: DataFrame, colleges: DataFrame
) -> DataFrame:
    """Current jobs with emails, account owner and organisation labels, whether or not a lookup knows them.

    Every lookup is reduced to one row for each key first, so that repeated rows
    never add a job. An account's owner comes from one of its rows, the smallest
    by login and then name, nulls last; the email from the people table.
    """
    emails = _label(people, "email", "person_key", "email")
    owner = F.struct(F.col("user_id").isNull(), "user_id", F.col("owner").isNull(), "owner")
    owners = accounts.where("name IS NOT NULL").groupBy(norm("name").alias("account_key")).agg(F.min(owner).alias("o"))
    owners = owners.select("account_key", F.col("o.user_id").alias("owner_login"), F.col("o.owner").alias("account_owner"))
    owners = owners.join(emails.withColumnRenamed("email", "owner_email"), norm("owner_login") == F.col("person_key"), "left")
    lookups = [
        ("user_id", "person_key", emails.withColumnRenamed("email", "user_email")),
        ("account", "account_key", owners.drop("person_key")),
        ("department", "department_key", _label(departments, "description", "department_key", "department_description")),
        ("college", "college_key", _label(colleges, "description", "college_key", "college_description")),
    ]
    found = jobs.current(_STORED)
    for column, key, lookup in lookups:
        found = found.join(lookup, norm(column) == F.col(key), "left").drop(key)
    return found.select(*LOOKUP_SCHEMA.names)


def build_job_lookup(spark: SparkSession, labelled: DataFrame, path: str) -> DataFrame:
    """Write :func:`labelled_jobs` to the table at ``path`` and return the table.

    Its rows replace the earlier ones in one step: until then, and if the run
    stops, readers see the old ones. Jobs lie by the month they ended in.
    """
    months = published.write_version(spark, with_end_month(labelled), path)
    published.publish(spark, path, {"months": months})
    return read_job_lookup(spark, path)


def read_job_lookup(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*LOOKUP_SCHEMA.fields, T.StructField(published.END_MONTH, T.DateType())])
    return published.read_table(spark, path, schema).drop(published.END_MONTH)


#: The 18 fields of a trace line, in order; the feed has no values for those marked "-".
TRACE_FIELDS = (
    "job_number", "submit_s", "wait_s", "run_s", "-", "-", "-", "processors", "requested_s", "memory_kb", "status",
    "user_number", "group_number", "-", "queue_number", "-", "-", "-",
)


def _numbers(rows: DataFrame, key: str) -> DataFrame:
    """Each distinct non-null value of ``key`` with a number from 1 on, without gaps and in no telling order."""
    distinct = rows.select(F.col(key).alias("value")).where("value IS NOT NULL").distinct()
    # Alphabetical numbers would narrow down the names behind them.
    return with_positions(distinct, [F.rand()], f"{key}_number")


def _span_seconds(start: Column, end: Column) -> Column:
    micros = micros_between(start, end)
    return F.when(micros >= 0, F.floor(micros / 1_000_000))


def job_trace(jobs: JobSource) -> DataFrame:
    """Current jobs as an anonymous trace in the fields of the Standard Workload Format.

    Times are seconds since the first submission; logins, accounts and queues are
    numbers; jobs are numbered by submission. Unknown values are -1. Memory is
    that requested for each processor, in kilobytes.
    """
    known = jobs.current(
        ["job_id", "submit_ts", "start_ts", "end_ts", "cpus_req", "memory", "nodes_alloc", "time_limit", "state", "user_id", "account", "partition"]
    )
    started = F.when(F.col("start_ts") != F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("start_ts"))
    limit = F.when(F.col("time_limit").rlike(r"^([0-9]+-)?[0-9]+:[0-9]+:[0-9]+$"), time_limit_seconds(F.col("time_limit")))
    cancelled = F.col("state").startswith("CANCELLED")
    narrow = known.select(
        "job_id", "submit_ts", F.col("cpus_req").alias("processors"),
        _span_seconds(F.col("submit_ts"), started).alias("wait_s"),
        _span_seconds(started, F.col("end_ts")).alias("run_s"),
        limit.alias("requested_s"),
        F.floor(memory_total_mb(F.col("memory"), F.col("nodes_alloc"), F.col("cpus_req")) * 1024 / F.nullif("cpus_req", F.lit(0))).alias("memory_kb"),
        F.when(F.col("state") == "COMPLETED", 1).when(cancelled, 5).otherwise(0).alias("status"),
        norm("user_id").alias("user"), norm("account").alias("group"), norm("partition").alias("queue"),
    )
    numbered = with_positions(narrow, [F.col("submit_ts").asc_nulls_last(), F.col("job_id")], "job_number")
    first = numbered.agg(F.min("submit_ts")).first()[0]
    found = numbered.withColumn("submit_s", _span_seconds(F.lit(first).cast("timestamp_ntz"), F.col("submit_ts")))
    for key in ("user", "group", "queue"):
        found = found.join(_numbers(numbered, key), F.col(key) == F.col("value"), "left").drop("value")
    types = {"job_number": "bigint", "processors": "int", "status": "int"}
    names = [n for n in TRACE_FIELDS if n != "-"]
    return found.select(*[F.coalesce(F.col(n), F.lit(-1)).cast(types.get(n, "bigint")).alias(n) for n in names])


def write_trace(trace: DataFrame, folder: str) -> None:
    """Write :func:`job_trace` as text, a line of 18 fields for each job, in the order of the part files."""
    fields = [F.lit("-1") if n == "-" else F.col(n).cast("string") for n in TRACE_FIELDS]
    trace.orderBy("job_number").select(F.concat_ws(" ", *fields).alias("line")).write.text(folder)
