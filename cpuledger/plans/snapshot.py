"""The current-job table: built from the feed, then kept up to date by upserts.

The table holds one row per job (its current record, all 27 columns as
stored) and is partitioned by ``end_month``, the first day of the month of
``end_ts`` (jobs without an end share a partition of their own). Reports read
it through :class:`cpuledger.operators.current.JobSource.snapshot`, so a period
touches only the months it covers and no report repeats the deduplication.

Upserts (:func:`merge_batch`) rewrite only the months that hold an old or a new
version of a job in the batch. The new months and the highest ``mod_ts`` merged
are published in one step (see :mod:`cpuledger.plans.published`), so a run that
stops half-way leaves the table as it was. The current record is a maximum over
versions, so applying a batch again changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpuledger.operators.current import RANK_COLUMNS, current_jobs_of_feed, version_columns
from cpuledger.operators.joins import maybe_among
from cpuledger.plans import published
from cpuledger.plans.audits import job_record_validation
from cpuledger.plans.published import END_MONTH
from cpuledger.schemas import JOB_COLUMNS, JOB_RECORDS
from cpuledger.session import checkpoint_root

# Largest batch, in records, whose job numbers are pushed to the table scan as a list.
ID_LIST_LIMIT = 20_000
SNAPSHOT_SCHEMA = T.StructType(JOB_RECORDS.fields + [T.StructField(END_MONTH, T.DateType())])


def with_end_month(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn(END_MONTH, F.trunc(F.col("end_ts").cast("date"), "month"))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current-job table with its ``end_month`` partition column; no rows if there is none at ``path``."""
    return published.read_table(spark, path, SNAPSHOT_SCHEMA)


def _layout(df: DataFrame) -> DataFrame:
    """Spread every month over many tasks and sort each file by job number, so
    files carry tight job_id ranges that lookups by job_id can skip on."""
    return (
        df.select(*JOB_COLUMNS, END_MONTH)
        .repartitionByRange(END_MONTH, "job_id")
        .sortWithinPartitions(END_MONTH, "job_id")
    )


def _month_name(month: _dt.date | None) -> str:
    return month.isoformat() if month else published.NO_MONTH


def _month_names(df: DataFrame) -> set[str]:
    return {_month_name(r[0]) for r in df.select(END_MONTH).distinct().collect()}


def _publish(
    spark: SparkSession, path: str, written: dict[str, str], kept: dict[str, str], kept_reversed: set[str],
    high: str | None,
) -> None:
    """Publish the months just ``written`` beside those ``kept``, and what is known of their rows.

    ``high`` is the highest ``mod_ts`` merged before.
    """
    fresh = published.read_months(spark, path, SNAPSHOT_SCHEMA, written)
    backwards = F.bool_or(F.col("end_ts") < F.col("start_ts"))
    notes = fresh.groupBy(END_MONTH).agg(F.max("mod_ts").alias("latest"), backwards.alias("backwards")).collect()
    turned = {_month_name(n[END_MONTH]) for n in notes if n["backwards"]}
    latest = [n["latest"].isoformat(sep=" ") for n in notes if n["latest"]]
    state = {
        "months": kept | written,
        "reversed": sorted(kept_reversed | turned),
        "max_mod_ts": max(filter(None, [high, *latest]), default=None),
    }
    published.publish(spark, path, state)


def reversed_months(spark: SparkSession, path: str) -> list[_dt.date]:
    """Months of the table that hold records ending before they start.

    Such a record can lie inside a period whose months it is not filed under,
    so period reads add these (few) months to the ones they prune to.
    """
    return [_dt.date.fromisoformat(m) for m in published.read_state(spark, path).get("reversed", [])]


def job_source(spark: SparkSession, path: str):
    """The current-job table at ``path`` as a report input."""
    from cpuledger.operators.current import JobSource

    return JobSource.snapshot(read_snapshot(spark, path), reversed_months(spark, path))


def last_commit(spark: SparkSession, path: str) -> _dt.datetime | None:
    """Highest ``mod_ts`` of the records in the table, published with them."""
    high = published.read_state(spark, path).get("max_mod_ts")
    return _dt.datetime.fromisoformat(high) if high else None


def jobs_snapshot_build(spark: SparkSession, records: DataFrame, path: str, quarantine: str | None = None) -> DataFrame:
    """Build the current-job table at ``path`` from the whole feed.

    Rerunning over the same feed replaces the table with identical rows. When
    ``quarantine`` is given, the records failing a validation check are written
    there (the feed itself is never changed). Returns the table as written.
    """
    written = published.write_version(spark, _layout(with_end_month(current_jobs_of_feed(records))), path)
    if quarantine is not None:
        job_record_validation(records).write.mode("overwrite").parquet(quarantine)
    _publish(spark, path, written, {}, set(), None)
    return read_snapshot(spark, path).select(*JOB_COLUMNS)


def merge_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert feed records into the current-job table at ``path``.

    A batch record replaces the stored version of its job when it is newer
    (mod_ts, then end_ts, then cpu_hours); a job whose end moves to another
    month leaves its old month. Only months holding an old or a new version of
    a batch job are rewritten. Their other rows stay in the order of their files
    and are not shuffled. ``batch`` is read once and saved, as a micro-batch or a
    slice of the feed is costly to read again.
    """
    checkpoint_root(spark)
    state = published.read_state(spark, path)
    existing = read_snapshot(spark, path)
    batch = batch.select(*JOB_COLUMNS).checkpoint()
    ids = batch.select("job_id")
    few = [r[0] for r in ids.limit(ID_LIST_LIMIT + 1).collect()]
    if not few:
        return
    if len(few) <= ID_LIST_LIMIT:
        # A small batch: the job numbers go to the Parquet reader, which skips
        # the files and row groups whose job_id range holds none of them.
        old = existing.where(F.col("job_id").isin(few))
    else:
        old = maybe_among(existing, ids, "job_id").join(ids, "job_id", "left_semi")
    old = old.checkpoint()
    merged = with_end_month(current_jobs_of_feed(batch.unionByName(old.select(*JOB_COLUMNS))))
    touched = _month_names(old) | _month_names(merged)
    stored = published.read_table(spark, path, SNAPSHOT_SCHEMA, touched)
    replaced = old.select("job_id")
    others = maybe_among(stored, replaced, "job_id", others=True).sortWithinPartitions(END_MONTH, "job_id")
    # Few rows, saved as dealing them out by range reads them several times.
    near = maybe_among(stored, replaced, "job_id").join(replaced, "job_id", "left_anti").checkpoint()
    written = published.write_version(spark, others.unionByName(_layout(near.unionByName(merged))), path)
    kept = {month: version for month, version in state["months"].items() if month not in touched}
    _publish(spark, path, written, kept, set(state.get("reversed", [])) - touched, state.get("max_mod_ts"))


def _ntz(value: _dt.datetime):
    """A wall-clock literal, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _late(records: DataFrame, table: DataFrame) -> DataFrame:
    """The records that outrank the stored version of their job, or whose job isn't stored.

    Whole records are compared only for jobs whose ranks and checksums leave it open.
    """
    rank, content = F.struct(*RANK_COLUMNS), F.xxhash64(*JOB_COLUMNS)
    known = table.select("job_id", rank.alias("_rank"), content.alias("_content"))
    seen = records.select("job_id", rank.alias("_new"), content.alias("_own")).join(known, "job_id", "left")
    unlike = "_content IS NULL OR _new > _rank OR (_new = _rank AND _own != _content)"
    open_jobs = seen.where(unlike).select("job_id").checkpoint()
    unnamed = records.where("job_id IS NULL")
    records = maybe_among(records, open_jobs, "job_id").unionByName(unnamed)
    version = F.struct(*version_columns(JOB_COLUMNS))
    stored = maybe_among(table, open_jobs, "job_id").select("job_id", version.alias("_stored"))
    found = records.join(stored, "job_id", "left").where(F.col("_stored").isNull() | (version > F.col("_stored")))
    return found.select(*JOB_COLUMNS)


def merge_feed(
    spark: SparkSession, path: str, records: DataFrame, pieces: int = 1
) -> DataFrame:
    """Merge every feed record that the table doesn't reflect yet.

    Records newer than the last commit are merged in ``pieces`` consecutive
    slices of ``mod_ts``, each committed with its rows, so a run stopped part-way
    resumes after its last commit when called again. Records that arrive with an
    older ``mod_ts``, or none, are compared with the stored versions and merged
    first. The result is the same however the records are cut into pieces.
    """
    checkpoint_root(spark)
    done = last_commit(spark, path)
    newer = F.col("mod_ts").isNotNull() if done is None else F.coalesce(F.col("mod_ts") > _ntz(done), F.lit(False))
    merge_batch(spark, path, _late(records.where(~newer), read_snapshot(spark, path)))
    todo = records.where(newer)
    lo, hi = todo.agg(F.min("mod_ts"), F.max("mod_ts")).first()
    if lo is not None:
        step = (hi - lo) / max(1, pieces)
        bounds = [lo + step * (i + 1) for i in range(max(1, pieces) - 1)] + [hi]
        prev = None
        for b in bounds:
            cond = F.col("mod_ts") <= _ntz(b)
            if prev is not None:
                cond = cond & (F.col("mod_ts") > _ntz(prev))
            merge_batch(spark, path, todo.where(cond))
            prev = b
    return read_snapshot(spark, path).select(*JOB_COLUMNS)
