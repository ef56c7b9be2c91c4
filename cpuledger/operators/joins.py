"""Equi-joins of job records to the lookup tables on normalised text keys.

Lookup tables are joined by broadcast only after their size has been checked
against a row bound; beyond it the join is left to the planner (a shuffled
sort-merge join that adaptive execution may still turn into a broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm

# Largest lookup side, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000
# Bits for each key in the filters that keep other rows out of shuffles, and most keys of a filter (32 MB).
FILTER_BITS = 16
FILTER_KEY_LIMIT = 1 << 24


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``limit`` rows.

    The check reads at most ``limit + 1`` rows of the (small) lookup side.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def maybe_among(rows: DataFrame, keys: DataFrame, column: str, others: bool = False) -> DataFrame:
    """The ``rows`` whose ``column`` may be in ``keys``: all that are, and few that aren't. Or all the ``others``.

    So wide rows needn't be shuffled to leave most of them out: only a bitmap of
    hashes is sent to the tasks. Beyond ``FILTER_KEY_LIMIT`` keys any row may be
    among them. Nulls are not.
    """
    wanted = keys.where(F.col(column).isNotNull())
    count = wanted.count()
    if count > FILTER_KEY_LIMIT:
        return rows.where(F.col(column).isNull() if others else F.col(column).isNotNull())
    hashed = F.when(F.col(column).isNotNull(), F.pmod(F.xxhash64(column), F.lit(max(1 << 16, FILTER_BITS * count))) + 1)
    bucket, position = F.bitmap_bucket_number(hashed), F.bitmap_bit_position(hashed)
    maps = wanted.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(position).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (position % 8).cast("int")) == 1
    return rows.join(F.broadcast(maps), (bucket == F.col("_bucket")) & is_set, "left_anti" if others else "left_semi")


def join_on_key(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    how: str = "inner",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` to a lookup ``right`` where the normalised keys are equal.

    Null keys never match. Each matching lookup row yields its own output row.
    """
    r = right.withColumn("_rkey", norm(right_key))
    r = bounded_broadcast(r, limit) if how in ("inner", "left", "left_semi", "left_anti") else r
    l = left.withColumn("_lkey", norm(left_key))
    return l.join(r, F.col("_lkey") == F.col("_rkey"), how).drop("_lkey", "_rkey")


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal ``keys`` where null equals null (a null key is a group of its own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def join_account_owner(accounts: DataFrame, people: DataFrame) -> DataFrame:
    """Accounts with their owner's email: one row per matching people row."""
    p = people.select(F.col("name").alias("_person"), "email")
    joined = join_on_key(accounts, "user_id", p, "_person")
    return joined.select(
        "name",
        "type",
        "description",
        "active",
        "deleted",
        "user_id",
        "owner",
        "email",
        "department",
        "college",
        "institution",
    )


def join_job_account(jobs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each job with the charged account's stored name and owner."""
    a = accounts.select(F.col("name").alias("account_name"), "owner")
    return join_on_key(
        jobs.select("job_id", F.col("account").alias("job_account"), "cpu_hours"),
        "job_account",
        a,
        "account_name",
    ).select("job_id", "job_account", "account_name", "owner", "cpu_hours")


def join_job_college(jobs: DataFrame, colleges: DataFrame) -> DataFrame:
    """Each job with the college table's name, description and report name."""
    c = colleges.select(
        F.col("name").alias("college_name"),
        F.col("description").alias("college_description"),
        F.col("report_name").alias("college_report_name"),
    )
    return join_on_key(
        jobs.select("job_id", F.col("college").alias("job_college"), "cpu_hours"),
        "job_college",
        c,
        "college_name",
    ).select(
        "job_id", "job_college", "college_name", "college_description", "college_report_name", "cpu_hours"
    )


def join_job_department(jobs: DataFrame, departments: DataFrame) -> DataFrame:
    """Each job with its department's labels and the department's own college."""
    d = departments.select(
        F.col("name").alias("dept_name"),
        F.col("description").alias("dept_description"),
        F.col("report_name").alias("dept_report_name"),
        F.col("college").alias("dept_college"),
    )
    return join_on_key(
        jobs.select(
            "job_id",
            F.col("department").alias("job_department"),
            F.col("college").alias("job_college"),
            "cpu_hours",
        ),
        "job_department",
        d,
        "dept_name",
    ).select(
        "job_id",
        "job_department",
        "dept_name",
        "dept_description",
        "dept_report_name",
        "dept_college",
        "job_college",
        "cpu_hours",
    )
