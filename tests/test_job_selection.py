"""Jobs chosen by a condition: the right record of each, without shuffling the other records whole."""

from __future__ import annotations

import re

import numpy as np
import pytest
from fixture_rows import frames, job_row

from cpuledger.operators.current import JobSource, current_jobs, current_jobs_of_feed
from cpuledger.plans import audits

START, END = "2017-07-01 00:00:00", "2018-07-01 00:00:00"
UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20, "GiB": 1 << 30}


def record(job_id, start="2017-08-01 00:00:00", end="2017-08-02 00:00:00", mod_ts="2019-01-01 00:00:00", **extra):
    return job_row(job_id, "ann", "alpha", "serial", start, end, "1", "cs", "CS", "ENG", mod_ts, **extra)


def shuffled_bytes(df, capsys) -> float:
    """Bytes of all shuffles in the plan of ``df``, which has run."""
    capsys.readouterr()
    df.explain("formatted")
    found = re.findall(r"ShuffleQueryStage[^\n]*sizeInBytes=([\d.]+) (\w+)", capsys.readouterr().out)
    assert found
    return sum(float(size) * UNITS[unit] for size, unit in found)


@pytest.fixture()
def wide_records(spark, scratch_dir):
    """Forty jobs of which an older record is outside the period and has a long, made-up host list."""
    rng = np.random.default_rng(1)
    newer = [record(i) for i in range(40)]
    older = [
        record(i, "2015-01-01 00:00:00", "2015-01-02 00:00:00", "2015-02-01 00:00:00", node_list=rng.bytes(20_000).hex())
        for i in range(40)
    ]
    for name, rows in (("newer", newer), ("older", older)):
        frames(spark, jobs=rows)["job_records"].write.parquet(f"{scratch_dir}/{name}")
    # Partitions of their own, so that a task can't drop older records before the shuffle.
    return spark.read.parquet(f"{scratch_dir}/newer").unionByName(spark.read.parquet(f"{scratch_dir}/older"))


def test_the_current_record_decides_also_when_ranks_tie(spark):
    """Older, newer and equally ranked records of a job, of which one lies in the period."""
    outside = "2017-06-01 00:00:00"
    rows = [
        record(1), record(1, outside, mod_ts="2019-01-02 00:00:00"),
        record(2), record(2, outside, mod_ts="2018-01-02 00:00:00"),
        record(3), record(3, outside, state="FAILED"),
        record(4, state="AAA"), record(4, outside, state="ZZZ", user_id="zed"),
        record(5), record(5),
        record(None), record(6, outside),
    ]
    jobs = frames(spark, jobs=rows)["job_records"]
    source = JobSource.feed(jobs)
    expected = {r["job_id"] for r in source.current(["job_id", "start_ts"]).collect() if r["job_id"] and str(r["start_ts"]) >= START}
    assert {2, 5} <= expected and not {1, 6} & expected
    assert sorted(r["job_id"] for r in source.in_period(START, END, ["job_id"]).collect()) == sorted(expected)


def test_jobs_across_a_bound_are_found_without_shuffling_the_others_whole(wide_records, capsys):
    crossing = audits.boundary_crossing_jobs(JobSource.feed(wide_records), "2017-08-01 12:00:00", END)
    assert [(r["job_id"], r["side"]) for r in crossing.collect()] == [(i, "start") for i in range(40)]
    assert shuffled_bytes(crossing, capsys) < 200_000


def test_jobs_without_a_matching_record_are_not_shuffled(spark, scratch_dir, capsys):
    """Twenty thousand jobs outside the period and one across its start."""
    outside = frames(spark, jobs=[record(0, "2015-01-01 00:00:00", "2015-01-02 00:00:00")])["job_records"]
    many = outside.drop("job_id").crossJoin(spark.range(1, 20_001).withColumnRenamed("id", "job_id")).select(outside.columns)
    across = frames(spark, jobs=[record(0, "2017-06-30 00:00:00")])["job_records"]
    many.unionByName(across).write.parquet(f"{scratch_dir}/jobs")
    crossing = audits.boundary_crossing_jobs(JobSource.feed(spark.read.parquet(f"{scratch_dir}/jobs")), START, END)
    assert [(r["job_id"], r["side"]) for r in crossing.collect()] == [(0, "start")]
    assert shuffled_bytes(crossing, capsys) < 200_000


def test_only_jobs_with_several_records_are_shuffled_whole(spark, scratch_dir, capsys):
    """Forty jobs with one record and a long, made-up host list, and some with several records or without a number."""
    rng = np.random.default_rng(2)
    rows = [record(i, node_list=rng.bytes(20_000).hex()) for i in range(40)]
    rows += [record(50), record(50, mod_ts="2019-02-01 00:00:00"), record(51), record(51), record(52, state="A"), record(52, state="Z")]
    rows += [record(None), record(None, state="Z")]
    frames(spark, jobs=rows)["job_records"].write.parquet(f"{scratch_dir}/jobs")
    jobs = spark.read.parquet(f"{scratch_dir}/jobs")
    found = current_jobs_of_feed(jobs)
    assert sorted(map(str, found.collect())) == sorted(map(str, current_jobs(jobs).collect()))
    assert shuffled_bytes(found, capsys) < 200_000
