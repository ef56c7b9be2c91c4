"""The current-job view of the accounting feed.

The feed may send several records for one job: exact repeats, and earlier
versions (requeued, preempted, node failure) that a later record supersedes.
The current record of a job is the one with the latest ``mod_ts``; ties go to
the latest ``end_ts`` and then the largest ``cpu_hours`` (nulls lowest), and any
remaining tie between distinct records is broken by the other columns in table
order, so the choice never depends on the order the feed was read in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.operators.joins import bounded_broadcast, maybe_among
from cpuledger.schemas import JOB_COLUMNS
from cpuledger.session import checkpoint_root

RANK_COLUMNS = ("mod_ts", "end_ts", "cpu_hours")


def version_columns(columns: Sequence[str]) -> list[str]:
    """The columns that rank the records of one job, most significant first."""
    known = [c for c in JOB_COLUMNS if c in columns]
    others = [c for c in [*known, *(c for c in columns if c not in known)] if c not in RANK_COLUMNS and c != "job_id"]
    return [c for c in RANK_COLUMNS if c in columns] + others


def version_order(columns: Sequence[str]) -> list[Column]:
    """Newest-first ordering of the records of one job."""
    return [F.col(c).desc_nulls_last() for c in version_columns(columns)]


def current_jobs(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``job_id``: its current record, columns as stored.

    ``columns`` limits the output. All columns of ``records`` are ranked by, so
    that every report takes the same record of a job. The plan is one shuffle on
    ``job_id`` (records of one job are few, so no key is hot), a sort within
    partitions and a filter on the first row.
    """
    wanted = list(columns) if columns is not None else list(JOB_COLUMNS)
    if "job_id" not in wanted:
        wanted = ["job_id"] + wanted
    w = Window.partitionBy("job_id").orderBy(*version_order(records.columns))
    return records.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).select(*wanted)


def current_jobs_of_feed(records: DataFrame) -> DataFrame:
    """:func:`current_jobs` with all columns, for large inputs that are cheap to read again.

    Few jobs have several records. Only the records of these are shuffled whole,
    and their current ones are saved, so that reading the result again doesn't rank them again.
    """
    checkpoint_root(records.sparkSession)
    counts = records.where("job_id IS NOT NULL").groupBy("job_id").agg(F.count(F.lit(1)).alias("_records"))
    several = counts.where("_records > 1").select("job_id").checkpoint()
    single = maybe_among(records, several, "job_id", others=True).where("job_id IS NOT NULL")
    others = maybe_among(records, several, "job_id").unionByName(records.where("job_id IS NULL"))
    return single.select(*JOB_COLUMNS).unionByName(current_jobs(others).checkpoint())


def distinct_versions(records: DataFrame) -> DataFrame:
    """The feed with exact repeated records counted once."""
    return records.dropDuplicates()


class JobSource:
    """Where reports take their jobs from.

    ``JobSource.feed(records)`` wraps the raw accounting feed; each report then
    derives the current record of every job, reading only the columns it needs.
    ``JobSource.snapshot(jobs)`` wraps a current-job table that is already one
    row per job (see :mod:`cpuledger.plans.snapshot`), so no shuffle is needed;
    when the snapshot carries the ``end_month`` partition column, a period
    bound also prunes whole partitions.
    """

    def __init__(self, df: DataFrame, is_snapshot: bool, reversed_months: Sequence = ()) -> None:
        self.df = df
        self.is_snapshot = is_snapshot
        self.reversed_months = list(reversed_months)

    @classmethod
    def feed(cls, records: DataFrame) -> "JobSource":
        return cls(records, False)

    @classmethod
    def snapshot(cls, jobs: DataFrame, reversed_months: Sequence = ()) -> "JobSource":
        """A current-job table; ``reversed_months`` lists the end months holding
        records that end before they start (see
        :func:`cpuledger.plans.snapshot.reversed_months`)."""
        return cls(jobs, True, reversed_months)

    def current(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Current jobs with ``columns`` (all record columns by default)."""
        cols = list(columns) if columns is not None else list(JOB_COLUMNS)
        if self.is_snapshot:
            return self.df.select(*cols)
        return current_jobs(self.df, cols)

    def current_where(self, predicate: Column, columns: Sequence[str], needs: Sequence[str] = ()) -> DataFrame:
        """Current jobs satisfying ``predicate``, with ``columns``.

        On the raw feed only records that satisfy the predicate are shuffled
        whole. The newest of a job is its current record if it outranks all
        others; to tell, only the job number and the columns that rank records
        first are shuffled, and of hardly any job without a matching record.
        Jobs where these tie are decided by all columns.
        ``needs`` names further columns the predicate reads.
        """
        cols = list(dict.fromkeys(list(columns) + list(needs)))
        if self.is_snapshot:
            return self.df.where(predicate).select(*columns)
        rank, matches = F.struct(*RANK_COLUMNS), F.coalesce(predicate, F.lit(False))
        related = maybe_among(self.df, self.df.where(predicate).select("job_id"), "job_id")
        ranks = related.where("job_id IS NOT NULL").groupBy(F.col("job_id").alias("_job")).agg(
            F.max(F.when(matches, rank)).alias("_own"), F.max(F.when(~matches, rank)).alias("_other")
        )
        same_job = F.col("job_id") == F.col("_job")
        decided = ranks.where("_own IS NOT NULL AND (_other IS NULL OR _own > _other)").select("_job")
        tied = bounded_broadcast(ranks.where("_own = _other").select("_job"))
        newest = current_jobs(self.df.where(predicate), cols).join(decided, same_job, "left_semi")
        others = current_jobs(self.df.join(tied, same_job, "left_semi"), cols).where(predicate)
        return newest.select(*columns).unionByName(others.select(*columns))

    def in_period(
        self,
        start: str,
        end: str,
        columns: Sequence[str],
        extra: Column | None = None,
        extra_needs: Sequence[str] = (),
    ) -> DataFrame:
        """Current jobs wholly inside ``[start, end]`` (and satisfying ``extra``)."""
        from cpuledger.functions.periods import bound, in_period

        predicate = in_period(start, end)
        if extra is not None:
            predicate = predicate & extra
        if self.is_snapshot and "end_month" in self.df.columns:
            # A job inside the period ends in one of the period's months, unless
            # it ends before it starts; the table lists the months holding those.
            lo = F.trunc(bound(start), "month")
            months = (F.col("end_month") >= lo) & (F.col("end_month") <= F.trunc(bound(end), "month"))
            if self.reversed_months:
                months = months | F.col("end_month").isin(*self.reversed_months)
            return self.df.where(months).where(predicate).select(*columns)
        return self.current_where(predicate, columns, ["start_ts", "end_ts", *extra_needs])
