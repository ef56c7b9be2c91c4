"""Further CPU-hour rollups over current jobs in a period.

All follow the delivered reports' rules: current records only, containment in
the period, keys compared lower-cased without trailing spaces, sums unrounded
until the end and rounded half away from zero once. Job-side aggregation always
happens before any lookup join, so the fact table meets one filter and one
map-side combined aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.functions.numbers import round_half_away
from cpuledger.functions.periods import bound, check_period, in_period, micros_between, parse_bound
from cpuledger.operators.aggregates import labelled_totals
from cpuledger.operators.current import JobSource
from cpuledger.operators.joins import bounded_broadcast, join_on_key


def _first_by_weight(weight: Column, value: Column) -> Column:
    """Aggregate: ``value`` of the row with the largest weight (ties: smallest value)."""
    return F.min(F.struct((F.lit(0) - F.coalesce(weight, F.lit(0))).alias("_w"), value.alias("v")))


def user_usage(
    jobs: JobSource, accounts: DataFrame, people: DataFrame, start: str, end: str
) -> DataFrame:
    """CPU hours per login and account, with name, email, account owner and organisation.

    Lookups are reduced to one row per normalised key before the (left) joins,
    so they never multiply hours; unmatched logins and accounts still appear.
    """
    check_period(start, end)
    labels = ["user_id", "full_name", "account", "department", "college"]
    partial = (
        jobs.in_period(start, end, [*labels, "cpu_hours"])
        .groupBy(*labels)
        .agg(F.sum("cpu_hours").alias("cpu_hours"))
    )
    out = labelled_totals(partial, [("_ukey", norm("user_id")), ("_akey", norm("account"))], labels)
    emails = people.groupBy(norm("name").alias("_ukey")).agg(F.min("email").alias("email"))
    owners = accounts.groupBy(norm("name").alias("_akey")).agg(F.min("owner").alias("account_owner"))
    out = out.join(bounded_broadcast(emails.where(F.col("_ukey").isNotNull())), "_ukey", "left")
    out = out.join(bounded_broadcast(owners.where(F.col("_akey").isNotNull())), "_akey", "left")
    return out.select(
        "user_id", "full_name", "email", "account", "account_owner", "department", "college",
        round_half_away("_total").alias("cpu_hours"), "_ukey", "_akey",
    ).orderBy(F.col("_ukey").asc_nulls_first(), F.col("_akey").asc_nulls_first()).drop("_ukey", "_akey")


def institution_usage(jobs: JobSource, start: str, end: str) -> DataFrame:
    """CPU hours and job counts per institution the jobs are booked to."""
    check_period(start, end)
    partial = (
        jobs.in_period(start, end, ["institution", "cpu_hours"])
        .groupBy("institution")
        .agg(F.sum("cpu_hours").alias("cpu_hours"), F.count(F.lit(1)).alias("jobs"))
    )
    out = labelled_totals(
        partial, [("_key", norm("institution"))], ["institution"], extra=[F.sum("jobs").alias("jobs")]
    )
    return out.select(
        "institution", F.col("jobs").cast("bigint").alias("jobs"),
        round_half_away("_total").alias("cpu_hours"), "_key",
    ).orderBy(F.col("_key").asc_nulls_first()).drop("_key")


def institution_partition_usage(jobs: JobSource, start: str, end: str) -> DataFrame:
    """CPU hours per institution and job queue that the jobs are booked to, no subtotals."""
    check_period(start, end)
    labels = ["institution", "partition"]
    partial = (
        jobs.in_period(start, end, [*labels, "cpu_hours"]).groupBy(*labels).agg(F.sum("cpu_hours").alias("cpu_hours"))
    )
    out = labelled_totals(partial, [("_key", norm("institution")), ("_pkey", norm("partition"))], labels)
    return (
        out.select(*labels, round_half_away("_total").alias("cpu_hours"), "_key", "_pkey")
        .orderBy(F.col("_key").asc_nulls_first(), F.col("_pkey").asc_nulls_first())
        .drop("_key", "_pkey")
    )


def owner_usage(jobs: JobSource, accounts: DataFrame, people: DataFrame, start: str, end: str) -> DataFrame:
    """CPU hours per account owner over all the accounts they own: the person behind several allocations.

    A job counts once for each login that owns its account, however many lookup
    rows say so. Accounts without an owner's login are left out.
    """
    check_period(start, end)
    used = (
        jobs.in_period(start, end, ["account", "cpu_hours"])
        .groupBy(norm("account").alias("account_key"))
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"))
    )
    keyed = accounts.select(norm("user_id").alias("owner_key"), norm("name").alias("account_key"), "owner")
    owned = keyed.where("owner_key IS NOT NULL").select("owner_key", "account_key").distinct()
    names = keyed.groupBy("owner_key").agg(F.min("owner").alias("owner"))
    emails = people.groupBy(norm("name").alias("owner_key")).agg(F.min("email").alias("email"))
    totals = (
        used.join(owned, "account_key")
        .groupBy("owner_key")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.sum("jobs").alias("jobs"),
            round_half_away(F.sum("cpu_hours")).alias("cpu_hours"),
        )
    )
    return (
        totals.join(names, "owner_key")
        .join(emails, "owner_key", "left")
        .select("owner_key", "owner", "email", "accounts", "jobs", "cpu_hours")
        .orderBy("owner_key")
    )


def qos_usage(jobs: JobSource, start: str, end: str) -> DataFrame:
    """Jobs and CPU hours per quality-of-service class and job queue: how much ran at each priority."""
    check_period(start, end)
    return (
        jobs.in_period(start, end, ["qos", "partition", "cpu_hours"])
        .groupBy(norm("qos").alias("qos_key"), norm("partition").alias("partition_key"))
        .agg(F.count(F.lit(1)).alias("jobs"), round_half_away(F.sum("cpu_hours")).alias("cpu_hours"))
        .orderBy(F.col("qos_key").asc_nulls_first(), F.col("partition_key").asc_nulls_first())
    )


def exit_code_summary(jobs: JobSource) -> DataFrame:
    """Jobs and CPU hours per job queue, exit status and signal: user errors apart from system kills.

    Codes that aren't two whole numbers with a colon between them count as null.
    """
    code = F.regexp_extract_all("exit_code", F.lit(r"^([0-9]+):([0-9]+)$"), 0)
    whole = F.split(F.get(code, 0), ":")
    return (
        jobs.current(["partition", "exit_code", "cpu_hours"])
        .groupBy(
            norm("partition").alias("partition_key"),
            F.get(whole, 0).try_cast("bigint").alias("exit_status"),
            F.get(whole, 1).try_cast("bigint").alias("signal"),
        )
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"))
        .orderBy(*[F.col(c).asc_nulls_first() for c in ("partition_key", "exit_status", "signal")])
    )


def partition_usage(jobs: JobSource, start: str, end: str) -> DataFrame:
    """CPU hours, jobs and distinct users per job queue."""
    check_period(start, end)
    # One partial aggregate per (queue spelling, login) feeds both the labelled
    # totals and the distinct-login count.
    partial = (
        jobs.in_period(start, end, ["partition", "user_id", "cpu_hours"])
        .groupBy("partition", norm("user_id").alias("_u"))
        .agg(F.sum("cpu_hours").alias("cpu_hours"), F.count(F.lit(1)).alias("jobs"))
    )
    out = labelled_totals(
        partial, [("_key", norm("partition"))], ["partition"], extra=[F.sum("jobs").alias("jobs")]
    )
    users = partial.groupBy(norm("partition").alias("_key")).agg(F.count_distinct("_u").alias("users"))
    return (
        out.join(users, out["_key"].eqNullSafe(users["_key"]), "left")
        .select(
            "partition", F.col("jobs").cast("bigint").alias("jobs"),
            F.coalesce("users", F.lit(0)).alias("users"),
            round_half_away("_total").alias("cpu_hours"), out["_key"].alias("_key"),
        )
        .orderBy(F.col("_key").asc_nulls_first())
        .drop("_key")
    )


def _month_start(text: str) -> _dt.date:
    t = text.strip()
    if len(t) == 7:
        t = t + "-01"
    d = parse_bound(t).date()
    return d.replace(day=1)


def _next_month(month: _dt.date) -> _dt.date:
    return (month + _dt.timedelta(days=31)).replace(day=1)


def _each_fitting(jobs: DataFrame, earliest: Column, latest: Column, name: str, step: Column) -> DataFrame:
    """Each job once for every period from ``earliest`` to ``latest``, not at all if there is none."""
    periods = F.when(earliest <= latest, F.sequence(earliest, latest, step))
    return jobs.withColumn(name, F.explode(periods))


def monthly_account_usage(
    jobs: JobSource, accounts: DataFrame, first: str, last: str
) -> DataFrame:
    """CPU hours per account and calendar month, each month counted like the
    account usage report (a job crossing a month boundary counts nowhere).

    A job counts in every month that contains both its start and its end. That
    is at most one month, but for records that end before they start and for
    those without length on a boundary.
    """
    m0, m1 = _month_start(first), _month_start(last)
    j = jobs.in_period(str(m0), str(_next_month(m1)), ["account", "cpu_hours", "start_ts", "end_ts"])
    ends = F.trunc(F.col("end_ts").cast("date"), "month")
    earliest = F.when(F.col("end_ts") > ends.cast("timestamp_ntz"), ends).otherwise(F.add_months(ends, -1))
    latest = F.least(F.trunc(F.col("start_ts").cast("date"), "month"), F.lit(m1))
    inside = _each_fitting(j, F.greatest(earliest, F.lit(m0)), latest, "month", F.expr("INTERVAL 1 MONTH"))
    partial = inside.groupBy("account", "month").agg(F.sum("cpu_hours").alias("cpu_hours"))
    acc = accounts.select(F.col("name").alias("_name"))
    joined = join_on_key(partial, "account", acc, "_name")
    out = labelled_totals(joined, [("_key", norm("_name")), ("month", F.col("month"))], ["_name"])
    return out.select(
        F.col("_name").alias("account"), "month", round_half_away("_total").alias("cpu_hours"), "_key"
    ).orderBy(F.col("_key").asc_nulls_first(), "month").drop("_key")


def fiscal_year_college_usage(
    jobs: JobSource, colleges: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """College usage for each fiscal year (1 July to 1 July) in one pass.

    A job counts in every year that contains both its start and its end (see
    ``monthly_account_usage``).
    """
    first_year, last_year = int(first_year), int(last_year)
    j = jobs.in_period(
        f"{first_year}-07-01", f"{last_year + 1}-07-01", ["college", "cpu_hours", "start_ts", "end_ts"]
    )

    def year(t: str) -> Column:
        return F.year(t) - F.when(F.month(t) < 7, 1).otherwise(0)

    begins = F.make_timestamp_ntz(year("end_ts"), F.lit(7), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    earliest = year("end_ts") - F.when(F.col("end_ts") > begins, 0).otherwise(1)
    latest = F.least(year("start_ts"), F.lit(last_year))
    inside = _each_fitting(j, F.greatest(earliest, F.lit(first_year)), latest, "fiscal_year", F.lit(1))
    partial = inside.groupBy("college", "fiscal_year").agg(
        F.sum("cpu_hours").alias("cpu_hours")
    )
    col = colleges.select(
        F.col("name").alias("college_name"),
        F.col("description").alias("college_description"),
        F.col("report_name").alias("college_report_name"),
    )
    joined = join_on_key(partial, "college", col, "college_name")
    labels = ["college_name", "college_description", "college_report_name"]
    out = labelled_totals(
        joined, [("fiscal_year", F.col("fiscal_year")), ("_key", norm("college_name"))], labels
    )
    return out.select(
        "fiscal_year", *labels, round_half_away("_total").alias("cpu_hours"), "_key"
    ).orderBy("fiscal_year", F.col("_key").asc_nulls_first()).drop("_key")


def account_totals(jobs: JobSource, accounts: DataFrame, start: str, end: str) -> DataFrame:
    """Account usage rows with the unrounded total (``_total``) and key (``_key``)."""
    check_period(start, end)
    org = ["department", "department_report_name", "college", "institution"]
    partial = (
        jobs.in_period(start, end, ["account", *org, "cpu_hours"])
        .groupBy("account", *org)
        .agg(F.sum("cpu_hours").alias("cpu_hours"))
    )
    acc = accounts.select(F.col("name").alias("_acct_name"), F.col("owner").alias("_owner"))
    joined = join_on_key(partial, "account", acc, "_acct_name").select(
        F.col("_acct_name").alias("account"), F.col("_owner").alias("owner"), *org, "cpu_hours"
    )
    return labelled_totals(joined, [("_key", norm("account"))], ["account", "owner", *org])


def top_accounts_by_hours(
    jobs: JobSource, accounts: DataFrame, start: str, end: str, k: int
) -> DataFrame:
    """The ``k`` accounts with the most unrounded CPU hours in the period.

    ``orderBy(...).limit(k)`` runs as a per-task top-k followed by one small merge.
    """
    totals = account_totals(jobs, accounts, start, end)
    top = totals.orderBy(
        F.col("_total").desc_nulls_last(), F.col("_key").asc_nulls_first(), F.col("account").asc_nulls_first()
    ).limit(int(k))
    w = Window.orderBy(
        F.col("_total").desc_nulls_last(), F.col("_key").asc_nulls_first(), F.col("account").asc_nulls_first()
    )
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "account", "owner",
        round_half_away("_total").alias("cpu_hours"),
    ).orderBy("rank")


def top_users_per_college(jobs: JobSource, start: str, end: str, k: int) -> DataFrame:
    """For each college key, the ``k`` logins with the most CPU hours.

    Hours are summed per college and login first (map-side combined), so each
    ranking window sees one row per login, never the jobs themselves.
    """
    check_period(start, end)
    sums = (
        jobs.in_period(start, end, ["college", "user_id", "cpu_hours"])
        .where(F.col("user_id").isNotNull())
        .groupBy(norm("college").alias("college_key"), norm("user_id").alias("user_key"))
        .agg(F.sum("cpu_hours").alias("cpu_hours"))
    )
    w = Window.partitionBy("college_key").orderBy(
        F.col("cpu_hours").desc_nulls_last(), F.col("user_key").asc_nulls_first()
    )
    return (
        sums.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= int(k))
        .select("college_key", "rank", "user_key", "cpu_hours")
        .orderBy(F.col("college_key").asc_nulls_first(), "rank")
    )


def college_usage_share(jobs: JobSource, colleges: DataFrame, start: str, end: str) -> DataFrame:
    """Each college's hours in the period and its share of all college-attributed hours.

    The grand total is taken over the report's rows, which number at most the
    colleges table's keys.
    """
    from cpuledger.plans.reports import _college_rows

    joined = _college_rows(jobs, colleges, start, end, False)
    labels = ["college_name", "college_description", "college_report_name"]
    out = labelled_totals(joined, [("_key", norm("college_name"))], labels)
    grand = F.sum("_total").over(Window.partitionBy())
    share = F.when(
        F.col("_total").isNull() | grand.isNull() | (grand == 0), F.lit(None).cast("double")
    ).otherwise(F.col("_total").cast("double") / grand.cast("double"))
    return out.select(
        "college_name", round_half_away("_total").alias("cpu_hours"), share.alias("share"), "_key"
    ).orderBy(F.col("_key").asc_nulls_first()).drop("_key")


def usage_rollup_hierarchy(jobs: JobSource, start: str, end: str) -> DataFrame:
    """Hours rolled up institution > college > department > account with subtotals.

    Jobs are first summed per four-key combination; the rollup (five grouping
    levels) then runs over those partial sums only.
    """
    check_period(start, end)
    keys = ["institution", "college", "department", "account"]
    partial = (
        jobs.in_period(start, end, [*keys, "cpu_hours"])
        .groupBy(*[norm(k).alias(f"{k}_key") for k in keys])
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"))
    )
    names = [f"{k}_key" for k in keys]
    rolled = partial.rollup(*names).agg(
        F.sum("jobs").alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"), F.grouping_id().alias("_gid")
    )
    level = F.lit(4) - F.bit_count(F.col("_gid"))
    return rolled.select(
        level.cast("int").alias("level"), *names, F.col("jobs").cast("bigint").alias("jobs"),
        F.col("cpu_hours").cast("decimal(28,4)").alias("cpu_hours"),
    ).orderBy("level", *[F.col(n).asc_nulls_first() for n in names])


def _shift_back(start: str, end: str) -> str:
    s, e = parse_bound(start), parse_bound(end)
    return (s - (e - s)).strftime("%Y-%m-%d %H:%M:%S.%f")


def account_usage_change(jobs: JobSource, start: str, end: str) -> DataFrame:
    """Each account's hours in the period against the equally long period before."""
    before_start = _shift_back(start, end)
    now = in_period(start, end)
    before = in_period(before_start, start)
    j = jobs.current_where(now | before, ["account", "cpu_hours", "start_ts", "end_ts"])
    out = (
        j.where(now | before)
        .groupBy(norm("account").alias("account_key"))
        .agg(
            F.sum(F.when(now, F.col("cpu_hours"))).alias("hours_now"),
            F.sum(F.when(before, F.col("cpu_hours"))).alias("hours_before"),
        )
    )
    change = F.coalesce("hours_now", F.lit(0)) - F.coalesce("hours_before", F.lit(0))
    return out.select(
        "account_key",
        F.col("hours_now").cast("decimal(28,4)").alias("hours_now"),
        F.col("hours_before").cast("decimal(28,4)").alias("hours_before"),
        change.cast("decimal(29,4)").alias("change"),
    ).orderBy(F.col("account_key").asc_nulls_first())


def inactive_account_usage(jobs: JobSource, accounts: DataFrame, start: str, end: str) -> DataFrame:
    """Hours charged in the period to accounts whose every row is inactive or deleted."""
    check_period(start, end)
    row_flag = (F.col("active") == "0") | (F.col("deleted") == "1")
    flagged = (
        accounts.where(F.col("name").isNotNull())
        .groupBy(norm("name").alias("_key"))
        .agg(F.min("name").alias("account"), F.bool_and(F.coalesce(row_flag, F.lit(False))).alias("_all"))
        .where("_all")
        .drop("_all")
    )
    partial = (
        jobs.in_period(start, end, ["account", "cpu_hours"])
        .groupBy(norm("account").alias("_key"))
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("cpu_hours"))
    )
    return (
        partial.join(bounded_broadcast(flagged), "_key")
        .select("account", "jobs", round_half_away("cpu_hours").alias("cpu_hours"), "_key")
        .orderBy("_key")
        .drop("_key")
    )


def monthly_active_users(jobs: JobSource) -> DataFrame:
    """Distinct logins and jobs per college key and month of the job's end."""
    j = jobs.current(["college", "user_id", "end_ts"]).where(F.col("end_ts").isNotNull())
    return (
        j.groupBy(
            F.trunc(F.col("end_ts").cast("date"), "month").alias("month"), norm("college").alias("college_key")
        )
        .agg(F.count_distinct(norm("user_id")).alias("users"), F.count(F.lit(1)).alias("jobs"))
        .orderBy("month", F.col("college_key").asc_nulls_first())
    )


def state_class(c: Column | str = "state") -> Column:
    """First word of a job state, upper-cased (``CANCELLED by 123`` gives CANCELLED)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_extract(col, r"^\s*(\S*)", 1))


def job_state_summary(jobs: JobSource, start: str, end: str) -> DataFrame:
    """Jobs and CPU hours per job queue and final state class in the period."""
    check_period(start, end)
    inside = jobs.in_period(start, end, ["partition", "state", "cpu_hours"])
    partial = inside.groupBy("partition", "state").agg(
        F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("cpu_hours")
    )
    return (
        partial.groupBy(norm("partition").alias("partition_key"), state_class("state").alias("state_class"))
        .agg(F.sum("jobs").cast("bigint").alias("jobs"), F.sum("cpu_hours").cast("decimal(28,4)").alias("cpu_hours"))
        .orderBy(F.col("partition_key").asc_nulls_first(), F.col("state_class").asc_nulls_first())
    )


ZERO_START = "1970-01-01 00:00:00"


def wait_seconds() -> Column:
    """Queue wait: start minus eligible time, in whole seconds."""
    return (micros_between(F.col("eligible_ts"), F.col("start_ts")) / F.lit(1_000_000)).cast("bigint")


def _started(j: DataFrame) -> DataFrame:
    return j.where(
        F.col("eligible_ts").isNotNull()
        & F.col("start_ts").isNotNull()
        & (F.col("start_ts") != bound(ZERO_START))
    )


def queue_wait_stats(jobs: JobSource, start: str, end: str) -> DataFrame:
    """Exact wait statistics per job queue: count, mean, median, 90th percentile, max.

    Percentiles are nearest-rank (the smallest wait with at least q of the
    group's waits at or below it), computed by ``percentile_disc``, whose
    per-group state is a count per distinct wait value, merged across tasks.
    """
    check_period(start, end)
    j = _started(jobs.in_period(start, end, ["partition", "eligible_ts", "start_ts"]))
    w = j.select(norm("partition").alias("partition_key"), wait_seconds().alias("wait_s"))
    return w.groupBy("partition_key").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("wait_s").cast("double").alias("mean_wait_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait_s)").cast("bigint").alias("p50_wait_s"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait_s)").cast("bigint").alias("p90_wait_s"),
        F.max("wait_s").cast("bigint").alias("max_wait_s"),
    ).orderBy(F.col("partition_key").asc_nulls_first())


def wait_by_request_size(jobs: JobSource) -> DataFrame:
    """Wait statistics per job queue and size of the CPU request: whether wide jobs wait longer.

    Requests are grouped from each power of two up to the next; a missing or
    non-positive request is a group of its own. Percentiles as in
    :func:`queue_wait_stats`.
    """
    j = _started(jobs.current(["partition", "cpus_req", "eligible_ts", "start_ts"]))
    power = F.expr("CASE WHEN cpus_req >= 1 THEN shiftleft(1L, length(bin(cpus_req)) - 1) END")
    w = j.select(norm("partition").alias("partition_key"), power.alias("cpus_from"), wait_seconds().alias("wait_s"))
    return w.groupBy("partition_key", "cpus_from").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.avg("wait_s").cast("double").alias("mean_wait_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait_s)").cast("bigint").alias("p50_wait_s"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait_s)").cast("bigint").alias("p90_wait_s"),
        F.max("wait_s").cast("bigint").alias("max_wait_s"),
    ).orderBy(F.col("partition_key").asc_nulls_first(), F.col("cpus_from").asc_nulls_first())


def queue_wait_percentiles_approx(jobs: JobSource, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile waits per job queue over all jobs.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose rank
    error is at most ``1/accuracy`` of the group size (0.01% by default), well
    inside a 1% bound, in memory independent of the group size.
    """
    j = _started(jobs.current(["partition", "eligible_ts", "start_ts"]))
    w = j.select(norm("partition").alias("partition_key"), wait_seconds().alias("wait_s"))
    q = F.percentile_approx("wait_s", [0.5, 0.9, 0.99], accuracy)
    return (
        w.groupBy("partition_key")
        .agg(F.count(F.lit(1)).alias("jobs"), q.alias("_q"))
        .select(
            "partition_key", "jobs",
            F.col("_q")[0].cast("bigint").alias("p50_wait_s"),
            F.col("_q")[1].cast("bigint").alias("p90_wait_s"),
            F.col("_q")[2].cast("bigint").alias("p99_wait_s"),
        )
        .orderBy(F.col("partition_key").asc_nulls_first())
    )


def distinct_users_approx(jobs: JobSource, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct logins per account key (HyperLogLog++, ``rsd`` relative error)."""
    j = jobs.current(["account", "user_id"])
    return (
        j.groupBy(norm("account").alias("account_key"))
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.approx_count_distinct(norm("user_id"), rsd).alias("users_approx"),
        )
        .select("account_key", "jobs", F.col("users_approx").cast("bigint").alias("users_approx"))
        .orderBy(F.col("account_key").asc_nulls_first())
    )


def usage_anomaly_detection(jobs: JobSource, baseline_months: int = 6, min_active: int = 3, sigmas: float = 3.0) -> DataFrame:
    """Account-months whose CPU hours jump far above the account's recent months.

    Monthly hours are summed per account key and month of the job's end. Each
    month's total is copied forward to serve as baseline for the next
    ``baseline_months`` months, so the baseline statistics are plain grouped
    sums (months without jobs count 0); no window spans an account's history.
    """
    j = jobs.current(["account", "cpu_hours", "end_ts"]).where(F.col("end_ts").isNotNull())
    monthly = j.groupBy(
        norm("account").alias("account_key"), F.trunc(F.col("end_ts").cast("date"), "month").alias("month")
    ).agg(F.sum(F.coalesce(F.col("cpu_hours"), F.lit(0))).cast("decimal(18,4)").alias("h"))
    spread = monthly.select(
        "account_key",
        F.explode(F.array(*[F.add_months("month", k) for k in range(1, baseline_months + 1)])).alias("month"),
        "h",
    )
    base = spread.groupBy("account_key", "month").agg(
        F.count(F.lit(1)).alias("active"),
        F.sum("h").alias("s"),
        F.sum(F.col("h") * F.col("h")).alias("q"),
    )
    from cpuledger.operators.joins import join_null_safe

    both = join_null_safe(monthly, base, ["account_key", "month"])
    n = float(baseline_months)
    mean = F.col("s").cast("double") / F.lit(n)
    var = F.col("q").cast("double") / F.lit(n) - mean * mean
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    return (
        both.where((F.col("active") >= min_active) & (F.col("h").cast("double") > mean + F.lit(sigmas) * sd))
        .select(
            "account_key", "month", F.col("h").cast("double").alias("cpu_hours"),
            mean.alias("baseline_mean"), sd.alias("baseline_sd"),
        )
        .orderBy(F.col("account_key").asc_nulls_first(), "month")
    )
