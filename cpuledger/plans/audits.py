"""Data-health audits: what the reports drop, multiply or cannot trust.

The delivered reports silently lose hours (jobs crossing a period bound, keys
no lookup table knows), multiply them (lookup keys held by several rows) or
book them inconsistently (labels that disagree). These queries make each of
those effects visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.functions.periods import bound, check_period, in_period
from cpuledger.operators.current import JobSource, current_jobs, version_order
from cpuledger.operators.joins import bounded_broadcast
from cpuledger.plans.timeline import expand_hosts
from cpuledger.schemas import JOB_COLUMNS

ZERO_START = "1970-01-01 00:00:00"


def label_disagreement_audit(jobs: JobSource, start: str, end: str) -> DataFrame:
    """Accounts whose period jobs are booked to more than one organisation tuple."""
    check_period(start, end)
    labels = ["department", "department_report_name", "college", "institution"]
    combos = (
        jobs.in_period(start, end, ["account", *labels, "cpu_hours"])
        .groupBy(norm("account").alias("account_key"), *labels)
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum(F.coalesce("cpu_hours", F.lit(0))).alias("h"))
    )
    out = combos.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("combinations"),
        F.sum("jobs").cast("bigint").alias("jobs"),
        F.max("h").alias("_top"),
        F.sum("h").alias("_all"),
    )
    share = F.when(F.col("_all") == 0, F.lit(None).cast("double")).otherwise(
        F.col("_top").cast("double") / F.col("_all").cast("double")
    )
    return (
        out.where(F.col("combinations") > 1)
        .select("account_key", "combinations", "jobs", share.alias("top_share"))
        .orderBy(F.col("account_key").asc_nulls_first())
    )


def _lookup_keys(table: DataFrame) -> DataFrame:
    """Distinct normalised names of a lookup table with how many rows hold each."""
    return (
        table.where(F.col("name").isNotNull())
        .groupBy(norm("name").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )


def orphan_job_audit(
    jobs: JobSource, accounts: DataFrame, colleges: DataFrame, departments: DataFrame,
    start: str, end: str,
) -> DataFrame:
    """Job keys of the period that no lookup table knows, with the hours dropped.

    One pass: the period's jobs are summed per (account, college, department)
    key triple, each triple is matched against the three lookups' keys
    (broadcast, size-checked), and the unmatched keys are exploded into one row
    per dimension before the final grouping.
    """
    check_period(start, end)
    dims = {"account": accounts, "college": colleges, "department": departments}
    groups = (
        jobs.in_period(start, end, [*dims, "cpu_hours"])
        .groupBy(*[norm(d).alias(d) for d in dims])
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"))
    )
    for dim, table in dims.items():
        known = bounded_broadcast(
            _lookup_keys(table).select(F.col("_key").alias(f"_{dim}_key"), F.lit(True).alias(f"_{dim}_known"))
        )
        groups = groups.join(known, groups[dim] == known[f"_{dim}_key"], "left")
    orphans = F.array(*[
        F.when(F.col(f"_{dim}_known").isNull(), F.struct(F.lit(dim).alias("dimension"), F.col(dim).alias("key_value")))
        for dim in dims
    ])
    out = (
        groups.select(F.explode(orphans).alias("o"), "jobs", "cpu_hours")
        .where(F.col("o").isNotNull())
        .groupBy("o.dimension", "o.key_value")
        .agg(F.sum("jobs").alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"))
    )
    return out.select(
        "dimension", "key_value", F.col("jobs").cast("bigint").alias("jobs"),
        F.col("cpu_hours").cast("decimal(28,4)").alias("cpu_hours"),
    ).orderBy("dimension", F.col("key_value").asc_nulls_first())


def boundary_crossing_jobs(jobs: JobSource, start: str, end: str) -> DataFrame:
    """Jobs overlapping the period without lying inside it, and which bound they cross."""
    lo, hi = bound(start), bound(end)
    s, e = F.col("start_ts"), F.col("end_ts")
    crossing = s.isNotNull() & e.isNotNull() & (s < hi) & (e > lo) & ~((s >= lo) & (e <= hi))
    j = jobs.current_where(crossing, ["job_id", "start_ts", "end_ts", "cpu_hours"])
    side = F.when((s < lo) & (e <= hi), "start").when((s >= lo) & (e > hi), "end").otherwise("both")
    return j.where(crossing).select("job_id", "start_ts", "end_ts", "cpu_hours", side.alias("side")).orderBy(
        "job_id"
    )


def duplicate_dimension_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Lookup keys held by several rows once case and trailing spaces are ignored."""
    parts = []
    for name in ("accounts", "people", "departments", "colleges"):
        t = tables[name]
        parts.append(
            t.where(F.col("name").isNotNull())
            .groupBy(norm("name").alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(*[F.col(c) for c in t.columns])).alias("distinct_rows"),
                F.count_distinct("name").alias("spellings"),
            )
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), "key_value", "rows", "distinct_rows", "spellings")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "key_value")


def accounts_missing_owner(accounts: DataFrame, people: DataFrame) -> DataFrame:
    """Accounts left out of the account directory: owner login null or unknown."""
    known = bounded_broadcast(people.where(F.col("name").isNotNull()).select(norm("name").alias("_key")).distinct())
    missing = accounts.join(known, norm(accounts["user_id"]) == known["_key"], "left_anti")
    reason = F.when(F.col("user_id").isNull(), "no owner").otherwise("unknown owner")
    return missing.select("name", "user_id", "owner", reason.alias("reason"))


def job_record_validation(records: DataFrame) -> DataFrame:
    """One row per feed record and failed check; the feed itself is not changed."""
    s, e, h = F.col("start_ts"), F.col("end_ts"), F.col("cpu_hours")
    zero = bound(ZERO_START)
    checks: list[tuple[str, Column]] = [
        ("null_time", s.isNull() | e.isNull()),
        ("zero_start", s == zero),
        ("end_before_start", s.isNotNull() & e.isNotNull() & (s != zero) & (e < s)),
        ("null_hours", h.isNull()),
        ("negative_hours", h < 0),
        ("null_account", F.col("account").isNull()),
    ]
    flags = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks])
    return (
        records.select("job_id", "mod_ts", F.explode(flags).alias("check_name"))
        .where(F.col("check_name").isNotNull())
    )


def quarantine_flagged_records(spark, records: DataFrame, path: str) -> DataFrame:
    """Write the validation flags of the feed to a quarantine table at ``path``
    (replacing an earlier one) and return the table as written."""
    job_record_validation(records).write.mode("overwrite").parquet(path)
    return spark.read.schema("job_id bigint, mod_ts timestamp_ntz, check_name string").parquet(path)


def requeued_job_history(records: DataFrame) -> DataFrame:
    """Jobs reported more than once with different content, with superseded hours.

    One window over each job's records (few per job) ranks its versions: the
    dense rank counts distinct records, and the first row of each rank carries
    that record's hours exactly once, however often it was repeated.
    """
    w = Window.partitionBy("job_id").orderBy(*version_order(JOB_COLUMNS))
    ranked = records.select(
        "job_id", "mod_ts", "state", "cpu_hours",
        F.dense_rank().over(w).alias("_v"),
        F.rank().over(w).alias("_r"),
        F.row_number().over(w).alias("_n"),
    )
    out = ranked.groupBy("job_id").agg(
        F.max("_v").cast("bigint").alias("versions"),
        F.min("mod_ts").alias("first_mod_ts"),
        F.max("mod_ts").alias("last_mod_ts"),
        F.max(F.when(F.col("_n") == 1, F.col("state"))).alias("final_state"),
        F.sum(
            F.when((F.col("_n") == F.col("_r")) & (F.col("_v") > 1), F.coalesce("cpu_hours", F.lit(0)))
        ).alias("_sup"),
    )
    return out.where(F.col("versions") >= 2).select(
        "job_id", "versions", "first_mod_ts", "last_mod_ts", "final_state",
        F.coalesce(F.col("_sup"), F.lit(0)).cast("decimal(28,4)").alias("superseded_hours"),
    ).orderBy("job_id")


# Memory request: a number, an optional unit K, M, G or T (either case; none
# means M) and an optional n (per node) or c (per CPU) suffix.
MEMORY_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)([KMGTkmgt]?)([nc]?)$"


def memory_total_mb(memory: Column, nodes: Column, cpus: Column) -> Column:
    """Total megabytes a request asks for, or null when it cannot be parsed."""
    ok = memory.rlike(MEMORY_PATTERN) & (nodes > 0) & (cpus > 0)
    amount = F.regexp_extract(memory, MEMORY_PATTERN, 1).cast("double")
    unit = F.upper(F.regexp_extract(memory, MEMORY_PATTERN, 2))
    factor = (
        F.when(unit == "K", F.lit(1.0 / 1024)).when(unit == "G", F.lit(1024.0))
        .when(unit == "T", F.lit(1048576.0)).otherwise(F.lit(1.0))
    )
    per = F.when(F.regexp_extract(memory, MEMORY_PATTERN, 3) == "c", cpus).otherwise(nodes)
    return F.when(F.coalesce(ok, F.lit(False)), amount * factor * per.cast("double"))


def memory_request_summary(jobs: JobSource) -> DataFrame:
    """Memory asked per CPU and the largest request, per job queue."""
    j = jobs.current(["partition", "memory", "nodes_alloc", "cpus_req"])
    total = memory_total_mb(F.col("memory"), F.col("nodes_alloc"), F.col("cpus_req"))
    t = j.select(norm("partition").alias("partition_key"), total.alias("mb"), "cpus_req")
    return t.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("mb").alias("parsed_jobs"),
        F.avg(F.col("mb") / F.col("cpus_req").cast("double")).alias("mean_mb_per_cpu"),
        F.max("mb").alias("max_total_mb"),
    ).orderBy(F.col("partition_key").asc_nulls_first())


def college_source_mismatch(jobs: JobSource, departments: DataFrame, start: str, end: str) -> DataFrame:
    """Period jobs whose own college differs from their department's college."""
    check_period(start, end)
    partial = (
        jobs.in_period(start, end, ["department", "college", "cpu_hours"])
        .groupBy(norm("department").alias("department_key"), norm("college").alias("job_college_key"))
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"))
    )
    dep = bounded_broadcast(
        departments.where(F.col("name").isNotNull()).select(
            norm("name").alias("_key"), norm("college").alias("dept_college_key")
        )
    )
    pairs = partial.join(dep, partial["department_key"] == dep["_key"])
    mism = pairs.where(~F.col("job_college_key").eqNullSafe(F.col("dept_college_key")))
    return (
        mism.groupBy("department_key", "job_college_key", "dept_college_key")
        .agg(F.sum("jobs").cast("bigint").alias("jobs"), F.sum("cpu_hours").cast("decimal(28,4)").alias("cpu_hours"))
        .orderBy("department_key", F.col("job_college_key").asc_nulls_first(), F.col("dept_college_key").asc_nulls_first())
    )


def dimension_key_health(tables: dict[str, DataFrame]) -> DataFrame:
    """Per lookup table: rows, distinct normalised keys, null keys, repeated keys."""
    parts = []
    for name in ("accounts", "people", "departments", "colleges"):
        per_key = tables[name].groupBy(norm("name").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_key.agg(
                F.sum("_n").alias("rows"),
                F.count("_key").alias("distinct_keys"),
                F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
                F.count(F.when(F.col("_key").isNotNull() & (F.col("_n") > 1), True)).alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
                F.col("null_keys").cast("bigint").alias("null_keys"),
                F.col("repeated_keys").cast("bigint").alias("repeated_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def usage_reconciliation(
    jobs: JobSource, accounts: DataFrame, colleges: DataFrame, departments: DataFrame,
    start: str, end: str,
) -> DataFrame:
    """Where a period's hours go: counted, lost to the bounds, lost or multiplied by each lookup.

    One pass: the jobs inside or crossing the period are summed per
    (inside, account key, college key, department key); each group learns how
    many rows of each lookup hold its key (broadcast, size-checked); a single
    aggregate then forms all eight measures, which are unpivoted into rows.
    """
    lo, hi = bound(start), bound(end)
    dims = {"account": accounts, "college": colleges, "department": departments}
    s, e = F.col("start_ts"), F.col("end_ts")
    inside = in_period(start, end)
    crossing = s.isNotNull() & e.isNotNull() & (s < hi) & (e > lo) & ~inside
    j = jobs.current_where(inside | crossing, [*dims, "cpu_hours", "start_ts", "end_ts"])
    groups = (
        j.where(inside | crossing)
        .groupBy(inside.alias("_inside"), *[norm(d).alias(d) for d in dims])
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"))
    )
    for dim, table in dims.items():
        keys = bounded_broadcast(
            _lookup_keys(table).select(F.col("_key").alias(f"_{dim}_key"), F.col("_rows").alias(f"_{dim}_rows"))
        )
        groups = groups.join(keys, groups[dim] == keys[f"_{dim}_key"], "left")

    def pair(name: str, cond: Column, hours: Column) -> list[Column]:
        return [
            F.coalesce(F.sum(F.when(cond, F.col("jobs"))), F.lit(0)).cast("bigint").alias(f"{name}__jobs"),
            F.coalesce(F.sum(F.when(cond, hours)), F.lit(0)).cast("decimal(38,4)").alias(f"{name}__hours"),
        ]

    ins = F.col("_inside")
    h = F.col("cpu_hours")
    measures = [("inside", ins, h), ("crossing", ~ins, h)]
    for dim in dims:
        n = F.col(f"_{dim}_rows")
        measures.append((f"{dim}_matched", ins & n.isNotNull(), h * n))
        measures.append((f"{dim}_unmatched", ins & n.isNull(), h))
    totals = groups.agg(*[c for name, cond, hours in measures for c in pair(name, cond, hours)])
    rows = F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"{name}__jobs").alias("jobs"),
                 F.col(f"{name}__hours").alias("cpu_hours"))
        for name, _, _ in measures
    ])
    return totals.select(F.explode(rows).alias("r")).select("r.measure", "r.jobs", "r.cpu_hours")


def late_record_restatement(records: DataFrame, start: str, end: str, as_of: str) -> DataFrame:
    """How late and superseding records changed a period's college totals after ``as_of``."""
    check_period(start, end)
    cols = ["college", "cpu_hours", "start_ts", "end_ts"]

    def view(rs: DataFrame) -> DataFrame:
        return (
            current_jobs(rs, cols)
            .where(in_period(start, end))
            .groupBy(norm("college").alias("college_key"))
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("hours"))
        )

    early = view(records.where(F.col("mod_ts") <= bound(as_of))).alias("a")
    final = view(records).alias("f")
    both = early.join(final, F.col("a.college_key").eqNullSafe(F.col("f.college_key")), "full")
    restated = F.coalesce(F.col("f.hours"), F.lit(0)) - F.coalesce(F.col("a.hours"), F.lit(0))
    return both.select(
        F.coalesce(F.col("a.college_key"), F.col("f.college_key")).alias("college_key"),
        F.coalesce(F.col("a.jobs"), F.lit(0)).cast("bigint").alias("jobs_as_of"),
        F.coalesce(F.col("f.jobs"), F.lit(0)).cast("bigint").alias("jobs_final"),
        F.col("a.hours").cast("decimal(28,4)").alias("hours_as_of"),
        F.col("f.hours").cast("decimal(28,4)").alias("hours_final"),
        restated.cast("decimal(29,4)").alias("restated"),
    ).orderBy(F.col("college_key").asc_nulls_first())


def node_failure_audit(records: DataFrame) -> DataFrame:
    """Per host its runs, and those that ended in node failure, to find hosts to repair or drain.

    Every distinct record is a run: failed runs are often requeued, and then a
    later record supersedes them. A failure is blamed on all hosts of the run.
    """
    # Copies are told by a hash of all columns; as it passes over nulls, their places are hashed too.
    content = F.xxhash64(*records.columns, F.array(*[F.col(c).isNull() for c in records.columns]))
    runs = records.select("job_id", content.alias("content"), "node_list", "state", "end_ts").distinct()
    failed = F.col("state") == "NODE_FAIL"
    by_list = runs.groupBy("node_list").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(failed).alias("failures"), F.max(F.when(failed, F.col("end_ts"))).alias("last")
    )
    hosts = by_list.select(F.explode(expand_hosts(F.col("node_list"))).alias("host"), "runs", "failures", "last")
    return (
        hosts.groupBy("host")
        .agg(F.sum("runs").alias("runs"), F.sum("failures").alias("node_failures"), F.max("last").alias("last_failure_ts"))
        .select("host", "runs", "node_failures", (F.col("node_failures") / F.col("runs")).alias("failure_share"), "last_failure_ts")
        .orderBy("host")
    )
