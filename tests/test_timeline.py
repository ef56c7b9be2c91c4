"""Time-resolved views against brute-force versions on hand-made and real rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import table_dir
from fixture_rows import frames, job_row

from cpuledger.operators.current import JobSource, current_jobs
from cpuledger.plans import timeline as T
from cpuledger.sources import read_table


def test_host_lists(spark):
    cases = {
        "cn[012-015],gpu1": ["cn012", "cn013", "cn014", "cn015", "gpu1"],
        "a[1,3-4]": ["a1", "a3", "a4"],
        "n[8-11]": ["n8", "n9", "n10", "n11"],
        "n[08-11]": ["n08", "n09", "n10", "n11"],
        "cn001,cn001": ["cn001"],
        "None assigned": [],
        "x[5-3]": [],
        "x[1-2": [],
        "": [],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "n string")
    got = {r.n: r.h for r in df.select("n", T.expand_hosts(F.col("n")).alias("h")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None] == []


def test_time_limits(spark):
    cases = {"1-02:03:04": 93784, "02:03:04": 7384, "03:04": 184, "30": 1800, "UNLIMITED": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.s for r in df.select("t", T.time_limit_seconds(F.col("t")).alias("s")).collect()}
    assert got == cases


def _brute_hourly(rows, start, end):
    out = {}
    for pk, c, s, e in rows:
        s, e = max(s, start), min(e, end)
        h = s.replace(minute=0, second=0, microsecond=0)
        while h < e:
            ov = (min(e, h + dt.timedelta(hours=1)) - max(s, h)).total_seconds()
            if ov > 0:
                j, u = out.get((h, pk), (0, 0.0))
                out[(h, pk)] = (j + 1, u + c * ov / 3600)
            h += dt.timedelta(hours=1)
    return {k: v for k, v in out.items() if v[1] > 0}


def test_hourly_use_against_brute_force(spark):
    jobs = [
        job_row(1, "a", "x", "q", "2017-07-01 00:30:00", "2017-07-01 03:00:00", "1", "d", "D", "c", cpus_req=4),
        job_row(2, "a", "x", "Q ", "2017-07-01 01:10:00", "2017-07-01 01:20:00", "1", "d", "D", "c", cpus_req=2),
        job_row(3, "a", "x", None, "2017-06-30 23:00:00", "2017-07-02 00:00:00.5", "1", "d", "D", "c", cpus_req=1),
        job_row(4, "a", "x", "q", "1970-01-01 00:00:00", "2017-07-01 05:00:00", "0", "d", "D", "c", cpus_req=8),
        job_row(5, "a", "x", "q", "2017-07-01 05:00:00", "2017-07-01 04:00:00", "1", "d", "D", "c", cpus_req=8),
        job_row(6, "a", "x", "q", "2017-07-01 06:00:00", "2017-07-01 06:00:00", "1", "d", "D", "c", cpus_req=8),
    ]
    t = frames(spark, jobs=jobs)
    got = {(r.hour, r.partition_key): (r.jobs, r.cpu_hours) for r in
           T.hourly_cpu_utilization(JobSource.feed(t["job_records"]), "2017-07-01", "2017-07-03").collect()}
    norm = {"q": "q", "Q ": "q", None: None}
    rows = [(norm[p], c, s, e) for p, c, s, e in [
        ("q", 4, dt.datetime(2017, 7, 1, 0, 30), dt.datetime(2017, 7, 1, 3)),
        ("Q ", 2, dt.datetime(2017, 7, 1, 1, 10), dt.datetime(2017, 7, 1, 1, 20)),
        (None, 1, dt.datetime(2017, 6, 30, 23), dt.datetime(2017, 7, 2, 0, 0, 0, 500000)),
    ]]
    want = _brute_hourly(rows, dt.datetime(2017, 7, 1), dt.datetime(2017, 7, 3))
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-9


def test_peak_concurrency_against_brute_force(spark):
    records = read_table(spark, table_dir("sf0.001"), "job_records")
    got = {(r.partition_key, r.day): (r.peak_cpus, r.peak_at) for r in
           T.peak_concurrent_cpus(JobSource.feed(records)).collect()}
    cur = current_jobs(records, ["partition", "cpus_req", "start_ts", "end_ts"]).collect()
    zero = dt.datetime(1970, 1, 1)
    jobs = [((r.partition or None) and r.partition.rstrip(" ").lower(), r.cpus_req, r.start_ts, r.end_ts)
            for r in cur if r.start_ts and r.end_ts and r.cpus_req is not None
            and r.start_ts != zero and r.end_ts > r.start_ts]
    want = {}
    for pk in {j[0] for j in jobs}:
        mine = [j for j in jobs if j[0] == pk]
        instants = {j[2] for j in mine}
        for j in mine:
            d = j[2].date()
            while d <= j[3].date():
                instants.add(dt.datetime.combine(d, dt.time()))
                d += dt.timedelta(days=1)
        for t0 in sorted(instants):
            level = sum(j[1] for j in mine if j[2] <= t0 < j[3])
            if level <= 0:
                continue
            key = (pk, t0.date())
            if key not in want or level > want[key][0]:
                want[key] = (level, t0)
    assert got == want


def test_sessions_split_on_gaps_larger_than_the_limit(spark):
    jobs = [
        job_row(i, u, "x", "q", None, None, "1", "d", "D", "c", submit_ts=dt.datetime.fromisoformat(s))
        for i, (u, s) in enumerate([
            ("ann", "2017-01-01 10:00:00"), ("ANN ", "2017-01-01 10:30:00"), ("ann", "2017-01-01 10:30:00"),
            ("ann", "2017-01-01 11:00:01"), ("ann", "2017-01-01 23:50:00"), ("ann", "2017-01-02 00:10:00"),
            ("bob", "2017-01-01 10:00:00"),
        ])
    ]
    t = frames(spark, jobs=jobs)
    got = [(r.user_key, str(r.session_start), r.jobs) for r in
           T.user_job_sessions(JobSource.feed(t["job_records"]), 30).orderBy("user_key", "session_start").collect()]
    assert got == [
        ("ann", "2017-01-01 10:00:00", 3),
        ("ann", "2017-01-01 11:00:01", 1),
        ("ann", "2017-01-01 23:50:00", 2),
        ("bob", "2017-01-01 10:00:00", 1),
    ]
