"""The current-job table: build, merge in pieces, re-apply, resume, stream."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of, table_dir
from fixture_rows import frames, job_row

from cpuledger.operators.current import current_jobs, current_jobs_of_feed
from cpuledger.plans import snapshot as S
from cpuledger.sources import read_table
from cpuledger.streaming import feed


def same(a, b):
    return rows_of(a.collect()) == rows_of(b.collect())


def test_build_then_merge_in_pieces_equals_full_build(spark, scratch_dir):
    records = read_table(spark, table_dir("odd"), "job_records")
    table = os.path.join(scratch_dir, "t")
    cut = F.lit("2018-01-01").cast("timestamp_ntz")
    S.jobs_snapshot_build(spark, records.where(F.col("mod_ts") < cut), table)
    merged = S.merge_feed(spark, table, records, pieces=4)
    assert same(merged, current_jobs(records))
    # Applying a committed batch again changes nothing.
    S.merge_batch(spark, table, records.where(F.col("mod_ts") >= cut))
    assert same(S.read_snapshot(spark, table).drop("end_month"), current_jobs(records))
    # Nothing is left after the last commit.
    assert same(S.merge_feed(spark, table, records, pieces=2), current_jobs(records))


def test_job_moves_between_months_and_empty_month_is_cleared(spark, scratch_dir):
    first = job_row(77, "ann", "alpha", "serial", "2017-01-05 00:00:00", "2017-01-05 01:00:00", "1",
                    "cs", "CS", "ENG", mod_ts="2017-01-05 01:00:01")
    later = job_row(77, "ann", "alpha", "serial", "2017-03-05 00:00:00", "2017-03-05 01:00:00", "2",
                    "cs", "CS", "ENG", mod_ts="2017-03-05 01:00:01")
    older = job_row(77, "ann", "alpha", "serial", "2016-12-05 00:00:00", "2016-12-05 01:00:00", "5",
                    "cs", "CS", "ENG", mod_ts="2016-12-05 01:00:01")
    t = frames(spark, jobs=[first])
    table = os.path.join(scratch_dir, "t")
    S.jobs_snapshot_build(spark, t["job_records"], table)
    S.merge_batch(spark, table, frames(spark, jobs=[later, older])["job_records"])
    rows = S.read_snapshot(spark, table).collect()
    assert [(r.job_id, str(r.cpu_hours), str(r.end_month)) for r in rows] == [(77, "2.0000", "2017-03-01")]


def _counted(spark, jobs):
    """The records as a table, and a counter of the rows read from it."""
    rows, reads = frames(spark, jobs=jobs)["job_records"], spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    return spark.createDataFrame(rows.rdd.map(read), rows.schema), reads


def _record(job_id, month, hours, name="alpha"):
    # Made-up job that ends on the fifth of a month of 2017.
    day = f"2017-{month:02d}-05"
    return job_row(job_id, "ann", name, "serial", f"{day} 00:00:00", f"{day} 01:00:00", hours, "cs", "CS", "ENG",
                   mod_ts=f"{day} 01:00:01")


def test_a_merge_reads_its_batch_once(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    for jobs in ([_record(1, 1, "1"), _record(2, 1, "2"), _record(2, 2, "4")], [_record(1, 3, "8"), _record(3, 3, "16")]):
        batch, reads = _counted(spark, jobs)
        S.merge_batch(spark, table, batch)
        assert reads.value == len(jobs)
    found = S.read_snapshot(spark, table).select("job_id", F.col("cpu_hours").cast("int")).collect()
    assert sorted(map(tuple, found)) == [(1, 8), (2, 4), (3, 16)]


def test_current_jobs_of_a_feed_are_ranked_once(spark):
    jobs = frames(spark, jobs=[_record(1, 1, "1"), _record(2, 1, "2"), _record(2, 2, "4"), _record(None, 1, "8")])
    found = current_jobs_of_feed(jobs["job_records"])
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert same(found, current_jobs(jobs["job_records"]))


def test_merging_repeats_older_versions_and_records_without_a_job_number(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    S.jobs_snapshot_build(spark, frames(spark, jobs=[_record(1, 3, "1"), _record(2, 1, "2"), _record(None, 1, "4")])["job_records"], table)
    S.merge_batch(spark, table, frames(spark, jobs=[])["job_records"])
    batch = [_record(1, 2, "8"), _record(2, 2, "16"), _record(2, 2, "16"), _record(None, 2, "32"), _record(None, 3, "64")]
    S.merge_batch(spark, table, frames(spark, jobs=batch)["job_records"])
    found = S.read_snapshot(spark, table).select("job_id", F.col("cpu_hours").cast("int"), F.month("end_month")).collect()
    # Of a batch's records without a job number the newest is added to those in the table.
    assert sorted(map(tuple, found), key=str) == [(1, 1, 3), (2, 16, 2), (None, 4, 1), (None, 64, 3)]


def test_rerunning_the_build_gives_identical_rows(spark, scratch_dir):
    records = read_table(spark, table_dir("sf0.001"), "job_records")
    table = os.path.join(scratch_dir, "t")
    a = S.jobs_snapshot_build(spark, records, table).collect()
    b = S.jobs_snapshot_build(spark, records.repartition(5), table).collect()
    assert rows_of(a) == rows_of(b)


def _split_feed(records, pieces):
    """The feed cut into consecutive slices of arrival time (mod_ts)."""
    bounds = records.approxQuantile("job_id", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None] + bounds + [None]
    parts = []
    for i in range(pieces):
        part = records
        if edges[i] is not None:
            part = part.where(F.col("job_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("job_id") <= edges[i + 1])
        parts.append(part)
    return parts


def _drop(part, folder, i):
    part.coalesce(1).write.parquet(os.path.join(folder, f"drop-{i:03d}"))


def test_stream_ingest_resumes_from_its_checkpoint(spark, scratch_dir):
    records = read_table(spark, table_dir("odd"), "job_records")
    parts = _split_feed(records, 4)
    drops = os.path.join(scratch_dir, "drops")
    table, ck = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "ck")
    for i in (0, 1):
        _drop(parts[i], drops, i)
    stream = feed.feed_stream(spark, drops + "/*/*.parquet", max_files_per_trigger=1)
    feed.ingest(spark, stream, table, ck, available_now=True).awaitTermination()
    assert same(S.read_snapshot(spark, table).drop("end_month"), current_jobs(parts[0].unionByName(parts[1])))
    for i in (2, 3):
        _drop(parts[i], drops, i)
    stream = feed.feed_stream(spark, drops + "/*/*.parquet", max_files_per_trigger=1)
    feed.ingest(spark, stream, table, ck, available_now=True).awaitTermination()
    assert same(S.read_snapshot(spark, table).drop("end_month"), current_jobs(records))


def test_stream_college_daily_matches_batch(spark, scratch_dir):
    records = read_table(spark, table_dir("odd"), "job_records")
    drops = os.path.join(scratch_dir, "drops")
    for i, part in enumerate(_split_feed(records, 3)):
        _drop(part, drops, i)
    stream = feed.feed_stream(spark, drops + "/*/*.parquet", max_files_per_trigger=1)
    q = feed.college_daily(spark, stream, os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "d"),
                           os.path.join(scratch_dir, "ck"), available_now=True)
    q.awaitTermination()
    want = feed.daily_college_rows(S.with_end_month(current_jobs(records))).drop("end_month")
    assert same(feed.read_daily(spark, os.path.join(scratch_dir, "d")), want)


def test_hourly_queue_stream_emits_closed_hours_once(spark, scratch_dir):
    # Made-up feed drops: each list is one file the feed writes, in arrival order.
    def rec(jid, end, hours, queue="serial"):
        return job_row(jid, "ann", "alpha", queue, "2017-07-01 09:00:00", f"2017-07-01 {end}", hours,
                       "cs", "CS", "ENG", mod_ts=f"2017-07-01 {end}")

    drops = [
        [rec(1, "10:05:00", "1"), rec(2, "11:10:00", "2"), rec(2, "11:10:00", "2"), rec(3, "11:20:00", "4", "GPU ")],
        [rec(4, "20:00:00", "8"), rec(5, "10:30:00", "16")],
        [rec(6, "10:45:00", "32"), rec(7, "21:00:00", "64")],
        [rec(8, "10:50:00", "128"), rec(9, "22:00:00", "256")],
    ]
    folder = os.path.join(scratch_dir, "drops")
    for i, rows in enumerate(drops):
        frames(spark, jobs=rows)["job_records"].coalesce(1).write.parquet(os.path.join(folder, f"drop-{i}"))
    out, ck = os.path.join(scratch_dir, "hours"), os.path.join(scratch_dir, "ck")
    stream = feed.feed_stream(spark, folder + "/*/*.parquet", max_files_per_trigger=1)
    feed.run_hourly_partition_usage(stream, out, ck, lateness="6 hours", available_now=True).awaitTermination()
    got = sorted((str(r.hour), r.partition_key, r.records, str(r.cpu_hours)) for r in spark.read.parquet(out).collect())
    # Hours 10 and 11 close (and are emitted) with the third drop, which still
    # counts job 6; job 8 arrives after hour 10 was emitted and is left out, and
    # hour 10 is not emitted again. The repeat of job 2 counts once. Later hours
    # are still open.
    assert got == [
        ("2017-07-01 10:00:00", "serial", 3, "49.0000"),
        ("2017-07-01 11:00:00", "gpu", 1, "4.0000"),
        ("2017-07-01 11:00:00", "serial", 1, "2.0000"),
    ]
