"""Time-resolved views of the jobs: hourly use, peak concurrency, host hours,
time-limit use and working sessions.

None of these sorts all of one queue's or one login's jobs in a single task.
Running totals over time are computed in two levels: totals per time bucket
(a small table: one row per key and day or hour), a running sum over those
buckets, and then a running sum inside each bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.functions.periods import bound, from_wall_micros, micros_between, parse_bound, wall_micros
from cpuledger.operators.current import JobSource
from cpuledger.operators.joins import join_null_safe

ZERO_START = "1970-01-01 00:00:00"
_HOUR_US = 3_600_000_000


_micros = micros_between


def _ran(j: DataFrame, strict: bool = True) -> DataFrame:
    """Jobs that actually ran: times known, a real start, end after (or at) start."""
    s, e = F.col("start_ts"), F.col("end_ts")
    cond = s.isNotNull() & e.isNotNull() & (s != bound(ZERO_START))
    return j.where(cond & ((e > s) if strict else (e >= s)))


def hourly_cpu_utilization(jobs: JobSource, start: str, end: str) -> DataFrame:
    """CPU hours in use per job queue and clock hour in ``[start, end)``, prorated.

    Each job contributes at most four rows whatever its length: its partial
    first and last hours directly, and its full hours in between as a +cpus /
    -cpus step at their edges. A running sum of the steps over each queue's
    hours (one row per hour of the period) restores the full hours.
    """
    lo, hi = parse_bound(start), parse_bound(end)
    if lo.minute or lo.second or lo.microsecond or hi.minute or hi.second or hi.microsecond:
        raise ValueError("the period must start and end on whole hours")
    overlaps = (F.col("start_ts") < bound(end)) & (F.col("end_ts") > bound(start))
    j = _ran(jobs.current_where(overlaps, ["partition", "cpus_req", "start_ts", "end_ts"])).where(
        F.col("cpus_req").isNotNull()
    )
    # All per-job arithmetic is on wall-clock microseconds (longs); only the
    # output rows are turned back into clock hours.
    s = wall_micros(F.greatest(F.col("start_ts"), bound(start)))
    e = wall_micros(F.least(F.col("end_ts"), bound(end)))
    j = j.select(norm("partition").alias("partition_key"), F.col("cpus_req").cast("bigint").alias("c"),
                 s.alias("s"), e.alias("e")).where(F.col("e") > F.col("s"))
    hour = F.lit(_HOUR_US)
    hs = F.col("s") - F.pmod(F.col("s"), hour)
    he = F.col("e") - F.pmod(F.col("e"), hour)
    same = hs == he
    # Rows of (hour, microseconds x cpus used in it, jobs touching it, step of
    # cpus, step of jobs); steps start the full hours and stop after them.
    first = F.struct(hs.alias("hour"),
                     (F.when(same, F.col("e") - F.col("s")).otherwise(hs + hour - F.col("s")) * F.col("c")).alias("us"),
                     F.lit(1).alias("n"), F.lit(0).cast("bigint").alias("dc"), F.lit(0).alias("dn"))
    last = F.struct(he.alias("hour"), ((F.col("e") - he) * F.col("c")).alias("us"),
                    F.lit(1).alias("n"), F.lit(0).cast("bigint").alias("dc"), F.lit(0).alias("dn"))
    up = F.struct((hs + hour).alias("hour"), F.lit(0).cast("bigint").alias("us"),
                  F.lit(0).alias("n"), F.col("c").alias("dc"), F.lit(1).alias("dn"))
    down = F.struct(he.alias("hour"), F.lit(0).cast("bigint").alias("us"),
                    F.lit(0).alias("n"), (F.lit(0) - F.col("c")).alias("dc"), F.lit(-1).alias("dn"))
    empty = F.array().cast("array<struct<hour:bigint,us:bigint,n:int,dc:bigint,dn:int>>")
    parts = F.when(same, F.array(first)).otherwise(
        F.concat(
            F.array(first),
            F.when(F.col("e") > he, F.array(last)).otherwise(empty),
            F.when(he > hs + hour, F.array(up, down)).otherwise(empty),
        )
    )
    rows = j.select("partition_key", F.explode(parts).alias("r")).select("partition_key", "r.*")
    per_hour = rows.groupBy("partition_key", "hour").agg(
        F.sum("us").alias("us"), F.sum("n").alias("n"), F.sum("dc").alias("dc"), F.sum("dn").alias("dn")
    )
    # Every hour between a queue's first and last row, so steps carry across quiet hours.
    span = per_hour.groupBy("partition_key").agg(F.min("hour").alias("h0"), F.max("hour").alias("h1"))
    hours = span.select("partition_key", F.explode(F.sequence("h0", "h1", F.lit(_HOUR_US))).alias("hour"))
    full = join_null_safe(hours, per_hour, ["partition_key", "hour"], "left").na.fill(
        0, ["us", "n", "dc", "dn"]
    )
    run = Window.partitionBy("partition_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    full = full.withColumn("rate", F.sum("dc").over(run)).withColumn("inner", F.sum("dn").over(run))
    use_us = F.col("us") + F.col("rate") * F.lit(_HOUR_US)
    jobs_n = F.col("n") + F.col("inner")
    return (
        full.select(from_wall_micros(F.col("hour")).alias("hour"), "partition_key", jobs_n.cast("bigint").alias("jobs"),
                    (use_us.cast("double") / F.lit(float(_HOUR_US))).alias("cpu_hours"))
        .where(F.col("cpu_hours") > 0)
        .orderBy("hour", F.col("partition_key").asc_nulls_first())
    )


def peak_concurrent_cpus(jobs: JobSource) -> DataFrame:
    """Most CPUs held at once per job queue and day, and the first instant of that peak.

    A job holds its CPUs on ``[start_ts, end_ts)``. The held level at an
    instant is the running sum of +cpus at starts and -cpus at ends; it is
    built from a running sum over each queue's days (one row per day) plus a
    running sum inside each day. Each day has a step at midnight, of 0 if nothing
    starts or ends then, so days covered only by long-running jobs are reported too.
    """
    j = _ran(jobs.current(["partition", "cpus_req", "start_ts", "end_ts"])).where(
        F.col("cpus_req").isNotNull()
    )
    c = F.col("cpus_req").cast("bigint")
    ev = j.select(
        norm("partition").alias("partition_key"),
        F.explode(F.array(
            F.struct(F.col("start_ts").alias("t"), c.alias("d")),
            F.struct(F.col("end_ts").alias("t"), (F.lit(0) - c).alias("d")),
        )).alias("e"),
    ).select("partition_key", "e.t", "e.d")
    ev = ev.groupBy("partition_key", "t").agg(F.sum("d").alias("d")).withColumn(
        "day", F.col("t").cast("date")
    )
    per_day = ev.groupBy("partition_key", "day").agg(F.sum("d").alias("net"))
    span = per_day.groupBy("partition_key").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("partition_key", F.explode(F.sequence("d0", "d1")).alias("day"))
    days = join_null_safe(days, per_day, ["partition_key", "day"], "left").na.fill(0, ["net"])
    before = Window.partitionBy("partition_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("carry", F.coalesce(F.sum("net").over(before), F.lit(0)))
    midnight = days.select("partition_key", F.col("day").cast("timestamp_ntz").alias("t"), F.lit(0).alias("d"), "day")
    ev = ev.unionByName(midnight).groupBy("partition_key", "day", "t").agg(F.sum("d").alias("d"))
    within = Window.partitionBy("partition_key", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    levels = join_null_safe(ev, days.select("partition_key", "day", "carry"), ["partition_key", "day"]).select(
        "partition_key", "day", "t", (F.col("carry") + F.sum("d").over(within)).alias("level")
    )
    cand = levels.where(F.col("level") > 0)
    best = cand.groupBy("partition_key", "day").agg(
        F.max(F.struct(F.col("level"), (F.lit(0) - wall_micros(F.col("t"))).alias("neg"),
                       F.col("t"))).alias("b")
    )
    return best.select(
        "partition_key", "day", F.col("b.level").cast("bigint").alias("peak_cpus"), F.col("b.t").alias("peak_at")
    ).orderBy(F.col("partition_key").asc_nulls_first(), "day")


# One host-list item: a plain host name, or a prefix followed by bracketed
# comma-separated numbers and a-b spans.
HOST_ITEM = r"[^,\[\]]+(\[[^\]]*\])?"
_PLAIN = r"^[A-Za-z0-9._-]+$"
_BRACKET = r"^([A-Za-z0-9._-]*)\[([0-9]+(-[0-9]+)?(,[0-9]+(-[0-9]+)?)*)\]$"


def expand_hosts(node_list: Column) -> Column:
    """Array of host names a compact host list names (empty when unparsable).

    ``cn[012-015],gpu1`` gives cn012, cn013, cn014, cn015, gpu1; numbers in a
    span are zero-padded to the width of the span's first number.
    """
    items = F.regexp_extract_all(node_list, F.lit(HOST_ITEM), 0)
    whole = F.array_join(items, ",") == node_list

    def ok_item(x: Column) -> Column:
        return x.rlike(_PLAIN) | x.rlike(_BRACKET)

    def spans(x: Column) -> Column:
        return F.split(F.regexp_extract(x, _BRACKET, 2), ",")

    def span_ok(r: Column) -> Column:
        a = F.split(r, "-")
        return (F.size(a) == 1) | (a[0].cast("bigint") <= a[1].cast("bigint"))

    def span_hosts(prefix: Column, r: Column) -> Column:
        a = F.split(r, "-")
        width = F.length(a[0])
        nums = F.sequence(a[0].cast("bigint"), F.coalesce(a[1], a[0]).cast("bigint"))
        return F.when(F.size(a) == 1, F.array(F.concat(prefix, a[0]))).otherwise(
            F.transform(
                nums,
                lambda n: F.concat(
                    prefix, F.lpad(n.cast("string"), F.greatest(width, F.length(n.cast("string"))), "0")
                ),
            )
        )

    def item_hosts(x: Column) -> Column:
        prefix = F.regexp_extract(x, _BRACKET, 1)
        return F.when(x.rlike(_PLAIN), F.array(x)).otherwise(
            F.flatten(F.transform(spans(x), lambda r: span_hosts(prefix, r)))
        )

    valid = (
        node_list.isNotNull()
        & whole
        & F.forall(items, ok_item)
        & F.forall(items, lambda x: x.rlike(_PLAIN) | F.forall(spans(x), span_ok))
    )
    return F.when(F.coalesce(valid, F.lit(False)), F.array_distinct(F.flatten(F.transform(items, item_hosts)))).otherwise(
        F.array().cast("array<string>")
    )


def node_hours(jobs: JobSource) -> DataFrame:
    """Hours each host spent running jobs, per month of the job's end."""
    j = _ran(jobs.current(["node_list", "start_ts", "end_ts"]), strict=False)
    hours = _micros(F.col("start_ts"), F.col("end_ts")).cast("double") / F.lit(float(_HOUR_US))
    per = j.select(
        F.explode(expand_hosts(F.col("node_list"))).alias("host"),
        F.trunc(F.col("end_ts").cast("date"), "month").alias("month"),
        hours.alias("h"),
    )
    return per.groupBy("host", "month").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("h").alias("node_hours")
    ).orderBy("host", "month")


def time_limit_seconds(c: Column) -> Column:
    """Seconds of a time limit written D-HH:MM:SS, HH:MM:SS, MM:SS or MM (else null)."""
    d4 = r"^([0-9]+)-([0-9]+):([0-9]+):([0-9]+)$"
    h3 = r"^([0-9]+):([0-9]+):([0-9]+)$"
    m2 = r"^([0-9]+):([0-9]+)$"
    m1 = r"^([0-9]+)$"

    def g(p: str, i: int) -> Column:
        return F.regexp_extract(c, p, i).cast("bigint")

    return (
        F.when(c.rlike(d4), g(d4, 1) * 86400 + g(d4, 2) * 3600 + g(d4, 3) * 60 + g(d4, 4))
        .when(c.rlike(h3), g(h3, 1) * 3600 + g(h3, 2) * 60 + g(h3, 3))
        .when(c.rlike(m2), g(m2, 1) * 60 + g(m2, 2))
        .when(c.rlike(m1), g(m1, 1) * 60)
    )


def time_limit_overrequest(jobs: JobSource) -> DataFrame:
    """Requested (through time limits) against used CPU hours of completed jobs, per login."""
    j = _ran(
        jobs.current(["user_id", "cpus_req", "start_ts", "end_ts", "state", "time_limit"]), strict=False
    ).where((F.col("state") == "COMPLETED") & F.col("user_id").isNotNull() & F.col("cpus_req").isNotNull())
    limit = time_limit_seconds(F.col("time_limit"))
    j = j.where(limit.isNotNull())
    cpus = F.col("cpus_req").cast("double")
    used_s = _micros(F.col("start_ts"), F.col("end_ts")).cast("double") / F.lit(1e6)
    out = j.groupBy(norm("user_id").alias("user_key")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum(limit.cast("double") * cpus).alias("_req"),
        F.sum(used_s * cpus).alias("_used"),
    )
    return out.select(
        "user_key", "jobs",
        (F.col("_req") / 3600.0).alias("requested_cpu_hours"),
        (F.col("_used") / 3600.0).alias("used_cpu_hours"),
        F.when(F.col("_req") == 0, F.lit(None).cast("double")).otherwise(F.col("_used") / F.col("_req")).alias("used_share"),
    ).orderBy("user_key")


def user_job_sessions(jobs: JobSource, gap_minutes: float = 30.0) -> DataFrame:
    """Each login's jobs grouped into sessions split by submission gaps over ``gap``.

    Gaps are found inside (login, day) slices; the gap before a slice's first
    job is measured to the last job of the login's previous slice, which comes
    from a small per-slice summary. Session numbers are a running count of
    session starts over slices plus one inside each slice, and sessions are
    summed with map-side combined aggregates, so even the busiest login is
    never gathered into one task.
    """
    gap_us = int(round(gap_minutes * 60 * 1_000_000))
    j = jobs.current(["user_id", "submit_ts", "cpu_hours"]).where(
        F.col("user_id").isNotNull() & F.col("submit_ts").isNotNull()
    )
    pts = j.groupBy(norm("user_id").alias("user_key"), "submit_ts").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cpu_hours").alias("h")
    ).withColumn("slice", F.col("submit_ts").cast("date")).withColumn("_us", wall_micros(F.col("submit_ts")))
    in_slice = Window.partitionBy("user_key", "slice").orderBy("submit_ts")
    prev = F.lag("_us").over(in_slice)
    pts = pts.withColumn("_first", prev.isNull()).withColumn(
        "_gap_new", F.when(prev.isNotNull() & (F.col("_us") - prev > F.lit(gap_us)), 1).otherwise(0)
    )
    # One row per (login, slice): its first and last submission and the session
    # starts inside it; a running sum over a login's slices numbers the sessions.
    slices = pts.groupBy("user_key", "slice").agg(
        F.min("_us").alias("_t0"), F.max("_us").alias("_t1"), F.sum("_gap_new").alias("_k")
    )
    by_slice = Window.partitionBy("user_key").orderBy("slice")
    last_before = F.lag("_t1").over(by_slice)
    slices = slices.withColumn(
        "_first_new",
        F.when(last_before.isNull() | (F.col("_t0") - last_before > F.lit(gap_us)), 1).otherwise(0),
    )
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn(
        "_offset", F.coalesce(F.sum(F.col("_k") + F.col("_first_new")).over(before), F.lit(0))
    )
    running = in_slice.rowsBetween(Window.unboundedPreceding, 0)
    pts = pts.join(slices.select("user_key", "slice", "_first_new", "_offset"), ["user_key", "slice"])
    is_new = F.when(F.col("_first"), F.col("_first_new")).otherwise(F.col("_gap_new"))
    pts = pts.withColumn("_session", F.col("_offset") + F.sum(is_new).over(running))
    return (
        pts.groupBy("user_key", "_session")
        .agg(
            F.min("submit_ts").alias("session_start"),
            F.max("submit_ts").alias("session_end"),
            F.sum("n").cast("bigint").alias("jobs"),
            F.sum("h").cast("decimal(28,4)").alias("cpu_hours"),
        )
        .select("user_key", "session_start", "session_end", "jobs", "cpu_hours")
        .orderBy("user_key", "session_start")
    )
