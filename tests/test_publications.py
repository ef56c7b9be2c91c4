"""The labelled job table, the anonymous trace, home departments, host failures and the forecast, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from conftest import duckdb_rows, rows_of, table_dir
from fixture_rows import frames, job_row, ts

from cpuledger import runs, schemas
from cpuledger.operators.current import JobSource
from cpuledger.plans import affiliation, audits, publications


def feed(spark, rows) -> JobSource:
    return JobSource.feed(spark.createDataFrame(rows, schemas.JOB_RECORDS))


def job(job_id: int, user: str | None, submit: str, hours: str | None = "1", dept: str | None = "cs", **extra):
    return job_row(job_id, user, "a", "q", submit, submit, hours, dept, None, None, submit_ts=ts(submit), **extra)


def test_home_department_is_the_one_held_on_the_day(spark):
    day = dt.date.fromisoformat
    entries = [
        ("ann", "bio", day("2017-08-01")), ("ANN ", "CS", day("2017-08-01")), ("ann", None, day("2017-08-01")),
        ("ann", "art", day("2017-09-01")), ("ann", None, day("2017-10-01")), ("ann", "law", None), ("bob", "cs", day("2018-01-01")),
    ]
    rows = [
        job(1, "ann", "2017-07-31 23:59:59"), job(2, "Ann", "2017-08-01 00:00:00", "0.5"), job(3, "ann", "2017-08-31 12:00:00", "2.5", "art"),
        job(4, "ann ", "2017-09-01 00:00:00", None, "cs"), job(5, "ann", "2017-12-01 00:00:00"), job(6, "bob", "2017-12-01 00:00:00"), job(7, None, "2017-12-01 00:00:00"),
    ]
    table = spark.createDataFrame(entries, schemas.AFFILIATIONS)
    found = affiliation.home_organisation_usage(feed(spark, rows), table, "2017-07-01", "2018-07-01")
    assert [tuple(r) for r in found.collect()] == [
        (None, None, 1, 1, None), ("ann", None, 2, 2, None), ("ann", "art", 1, None, None), ("ann", "bio", 2, 3, 3), ("bob", None, 1, 1, None),
    ]


def test_job_lookup_has_one_row_a_job_and_is_replaced_whole(spark, scratch_dir):
    t = frames(spark)
    lookups = [t[n].unionByName(t[n]) for n in ("accounts", "people", "departments", "colleges")]
    jobs = JobSource.feed(t["job_records"].unionByName(t["job_records"]))
    path = os.path.join(scratch_dir, "lookup")
    table = publications.build_job_lookup(spark, publications.labelled_jobs(jobs, *lookups), path)
    found = {r.job_id: r for r in table.collect()}
    assert len(found) == table.count() == t["job_records"].count()
    assert (found[10].user_email, found[10].owner_email, found[10].account_owner) == ("ann@example.org", "ann@example.org", "Ann A")
    assert (found[9].owner_login, found[9].department_description, found[9].college_description) == (None, None, None)
    fewer = feed(spark, [job(1, "ann", "2017-08-01 00:00:00")])
    publications.build_job_lookup(spark, publications.labelled_jobs(fewer, *lookups), path)
    assert publications.read_job_lookup(spark, path).select("job_id").collect() == [(1,)]


def test_trace_numbers_and_lines(spark, scratch_dir):
    rows = [
        job_row(5, "ann", "a", "q", "2017-08-01 00:00:10.5", "2017-08-01 01:00:10.4", "1", None, None, None,
                submit_ts=ts("2017-08-01 00:00:00.9"), cpus_req=4, time_limit="1-00:00:01", memory="2Gc", nodes_alloc=1),
        job_row(4, "ANN ", "b", None, "1970-01-01 00:00:00", "2017-08-01 00:00:00", "0", None, None, None,
                submit_ts=ts("2017-08-01 00:00:00.9"), state="CANCELLED by 7", time_limit="UNLIMITED"),
        job_row(6, None, "a", "Q", "2017-07-31 00:00:00", None, "0", None, None, None,
                submit_ts=ts("2017-08-01 00:01:00"), state="FAILED", time_limit="00:10:00"),
    ]
    trace = publications.job_trace(feed(spark, rows)).orderBy("job_number").collect()
    assert [tuple(r)[:4] for r in trace] == [(1, 0, -1, -1), (2, 0, 9, 3599), (3, 59, -1, -1)]
    assert [(r.processors, r.requested_s, r.memory_kb, r.status) for r in trace] == [(-1, -1, -1, 5), (4, 86401, 2 << 20, 1), (-1, 600, -1, 0)]
    assert [r.user_number for r in trace] == [1, 1, -1] and [r.queue_number for r in trace] == [-1, 1, 1]
    groups = [r.group_number for r in trace]
    assert sorted(set(groups)) == [1, 2] and groups[1] == groups[2]
    folder = os.path.join(scratch_dir, "trace")
    publications.write_trace(spark.createDataFrame(trace), folder)
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    lines = "".join(open(os.path.join(folder, p), encoding="utf-8").read() for p in parts).splitlines()
    assert [line.split()[0] for line in lines] == ["1", "2", "3"]
    assert lines[1].split()[1:12] == ["0", "9", "3599", "-1", "-1", "-1", "4", "86401", str(2 << 20), "1", "1"]
    assert all(len(line.split()) == 18 for line in lines)


def test_trace_numbers_have_no_gaps(spark):
    trace = runs.job_trace_export(spark, table_dir("odd"))
    _, want = duckdb_rows(table_dir("odd"), """
        SELECT count(DISTINCT job_id), count(DISTINCT lower(rtrim(user_id, ' '))) FROM job_records""")
    numbers = {r.job_number for r in trace.collect()}
    assert numbers == set(range(1, want[0][0] + 1))
    assert len({r.user_number for r in trace.collect()} - {-1}) <= want[0][1]


def test_every_run_is_blamed_on_its_hosts(spark):
    rows = [
        job(1, "a", "2017-08-01 00:00:00", node_list="n[08-10],x", state="NODE_FAIL"),
        job(1, "a", "2017-08-01 00:00:00", node_list="n[08-10],x", state="NODE_FAIL"),
        job(1, "a", "2017-08-02 00:00:00", node_list="n09,n09", state="COMPLETED", mod_ts="2019-01-02 00:00:00"),
        job(2, None, "2017-08-03 00:00:00", node_list="None assigned", state="NODE_FAIL"),
        job(3, "a", "2017-08-04 00:00:00", dept=None, node_list="n09", state="NODE_FAIL", institution="cs"),
        job(3, "a", "2017-08-04 00:00:00", dept="cs", node_list="n09", state="NODE_FAIL", institution=None),
    ]
    found = audits.node_failure_audit(spark.createDataFrame(rows, schemas.JOB_RECORDS)).collect()
    assert [tuple(r) for r in found] == [
        ("n08", 1, 1, 1.0, ts("2017-08-01 00:00:00")), ("n09", 4, 3, 0.75, ts("2017-08-04 00:00:00")),
        ("n10", 1, 1, 1.0, ts("2017-08-01 00:00:00")), ("x", 1, 1, 1.0, ts("2017-08-01 00:00:00")),
    ]


def test_forecast_beats_repeating_the_last_month(spark):
    from cpuledger.plans.models import college_usage_forecast

    month_sums = """
        SELECT lower(rtrim(college, ' ')), CAST(date_trunc('month', end_ts) AS DATE), sum(coalesce(cpu_hours, 0))::DOUBLE
        FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY mod_ts DESC, end_ts DESC NULLS LAST, cpu_hours DESC NULLS LAST) AS v
              FROM job_records WHERE mod_ts < '{}') WHERE v = 1 AND college IS NOT NULL AND end_ts IS NOT NULL GROUP BY 1, 2"""
    for cut, last in (("2018-01-01", "2017-12-01"), ("2018-07-01", "2018-06-01"), ("2019-01-01", "2018-12-01")):
        records = spark.read.parquet(table_dir("sf0.1") + "/job_records.parquet")
        forecast = college_usage_forecast(records, cut, 6).collect()
        truth, known = ({(c, m): h for c, m, h in duckdb_rows(table_dir("sf0.1"), month_sums.format(t))[1]} for t in ("2100-01-01", cut))
        assert len(forecast) == 6 * len({c for c, _ in known}) and all(r.predicted_cpu_hours >= 0 for r in forecast)
        error = sum(abs(r.predicted_cpu_hours - truth.get((r.college_key, r.month), 0)) for r in forecast)
        simple = sum(abs(known.get((r.college_key, dt.date.fromisoformat(last)), 0) - truth.get((r.college_key, r.month), 0)) for r in forecast)
        assert error <= 0.92 * simple
