"""Jobs that keep tables up to date, stopped at every step and started again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from fixture_rows import frames, job_row

from cpuledger.operators.current import current_jobs
from cpuledger.plans import published
from cpuledger.plans import snapshot as S
from cpuledger.streaming import feed


def record(job_id, month, hours, college="ENG", mod=None):
    # Made-up job that ends on the fifth of a month of 2017.
    day = f"2017-{month:02d}-05"
    return job_row(job_id, "ann", "alpha", "serial", f"{day} 00:00:00", f"{day} 01:00:00", hours, "cs", "CS",
                   college, mod_ts=mod or f"{day} 01:00:01")


FIRST = [record(1, 1, "1"), record(2, 1, "2"), record(3, 2, "4")]
# Job 1 moves from January to March; job 3 leaves February without jobs.
SECOND = [record(1, 3, "8"), record(3, 3, "16"), record(4, 3, "32", "LAW")]


class Stopped(Exception):
    pass


def stop_before_publishing(monkeypatch, which):
    """Let the run stop in front of its ``which``-th publication, counted from 1."""
    real, seen = published.publish, []

    def publish(spark, path, state):
        seen.append(path)
        if len(seen) == which:
            raise Stopped(path)
        real(spark, path, state)

    monkeypatch.setattr(published, "publish", publish)


def table_rows(spark, table):
    return rows_of(S.read_snapshot(spark, table).drop("end_month").collect())


@pytest.mark.parametrize("step", [1, 2])
def test_merge_stopped_before_a_commit_changes_nothing_and_resumes(spark, scratch_dir, monkeypatch, step):
    first = frames(spark, jobs=FIRST)["job_records"]
    whole = frames(spark, jobs=FIRST + SECOND)["job_records"]
    table = os.path.join(scratch_dir, "t")
    S.jobs_snapshot_build(spark, first, table)
    with monkeypatch.context() as patch:
        stop_before_publishing(patch, step)
        try:
            S.merge_feed(spark, table, whole, pieces=2)
        except Stopped:
            pass
    if step == 1:
        assert table_rows(spark, table) == rows_of(first.collect())
    S.merge_feed(spark, table, whole, pieces=2)
    assert table_rows(spark, table) == rows_of(current_jobs(whole).collect())
    assert S.last_commit(spark, table) == whole.agg(F.max("mod_ts")).first()[0]
    # What stopped and superseded runs left behind can be listed, and none of it is read.
    left = published.superseded(spark, table)
    read = {os.path.dirname(f) for f in S.read_snapshot(spark, table).inputFiles()}
    assert left and not {f"file://{folder}" for folder in left} & read


def test_records_arriving_late_are_merged_whatever_their_time(spark, scratch_dir):
    late = [record(9, 1, "64"), record(2, 2, "128", mod="2017-01-06 00:00:00"), record(3, 1, "256")]
    table = os.path.join(scratch_dir, "t")
    S.jobs_snapshot_build(spark, frames(spark, jobs=FIRST)["job_records"], table)
    S.merge_feed(spark, table, frames(spark, jobs=late)["job_records"])
    want = current_jobs(frames(spark, jobs=FIRST + late)["job_records"])
    assert table_rows(spark, table) == rows_of(want.collect())


@pytest.mark.parametrize("step", [1, 2])
def test_daily_stream_stopped_at_any_step_leaves_no_old_hours(spark, scratch_dir, monkeypatch, step):
    drops, table, daily, ck = (os.path.join(scratch_dir, n) for n in ("drops", "t", "d", "ck"))

    def run():
        stream = feed.feed_stream(spark, drops + "/*/*.parquet")
        feed.college_daily(spark, stream, table, daily, ck, available_now=True).awaitTermination()

    frames(spark, jobs=FIRST)["job_records"].coalesce(1).write.parquet(os.path.join(drops, "a"))
    run()
    frames(spark, jobs=SECOND)["job_records"].coalesce(1).write.parquet(os.path.join(drops, "b"))
    with monkeypatch.context() as patch:
        stop_before_publishing(patch, step)
        with pytest.raises(Exception, match="Stopped"):
            run()
    run()
    want = feed.daily_college_rows(S.with_end_month(current_jobs(frames(spark, jobs=FIRST + SECOND)["job_records"])))
    assert rows_of(feed.read_daily(spark, daily).collect()) == rows_of(want.drop("end_month").collect())
