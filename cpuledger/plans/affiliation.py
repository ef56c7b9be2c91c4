"""Usage by the department that people belong to, next to the one their jobs are charged to.

The staff directory keeps a dated entry for each change of department. A job
belongs to the entry that held on the day it was submitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.functions.numbers import round_half_away
from cpuledger.functions.periods import check_period
from cpuledger.operators.current import JobSource


def membership_spans(affiliations: DataFrame) -> DataFrame:
    """``login_key``, ``department_key``, and the days from ``since`` up to, not including, ``until`` that it held.

    Of several entries from one day the smallest department counts, null last.
    The latest span of a login has a null ``until``. Entries without a date never held.
    """
    department = norm("department")
    daily = (
        affiliations.where("login IS NOT NULL AND since IS NOT NULL")
        .groupBy(norm("login").alias("login_key"), "since")
        .agg(F.min(F.struct(department.isNull().alias("left"), department.alias("key"))).alias("d"))
    )
    later = F.lead("since").over(Window.partitionBy("login_key").orderBy("since"))
    return daily.select("login_key", F.col("d.key").alias("department_key"), "since", later.alias("until"))


def home_organisation_usage(jobs: JobSource, affiliations: DataFrame, start: str, end: str) -> DataFrame:
    """Jobs and CPU hours per login and home department, and the hours charged to other departments.

    Hours are summed per login, day and charged department before they meet the
    directory, so the busiest login brings a few rows a day. Spans don't overlap:
    each job counts once.
    """
    check_period(start, end)
    daily = (
        jobs.in_period(start, end, ["user_id", "department", "submit_ts", "cpu_hours"])
        .groupBy(
            norm("user_id").alias("user_key"), norm("department").alias("charged_key"), F.col("submit_ts").cast("date").alias("day")
        )
        .agg(F.count(F.lit(1)).alias("jobs"), F.sum("cpu_hours").alias("hours"))
    )
    spans = membership_spans(affiliations)
    held = (F.col("user_key") == F.col("login_key")) & (F.col("day") >= F.col("since")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    away = F.when(F.col("charged_key") != F.col("department_key"), F.col("hours"))
    return (
        daily.join(spans, held, "left")
        .groupBy("user_key", F.col("department_key").alias("home_department_key"))
        .agg(
            F.sum("jobs").alias("jobs"), round_half_away(F.sum("hours")).alias("cpu_hours"),
            round_half_away(F.sum(away)).alias("away_cpu_hours"),
        )
        .orderBy(F.col("user_key").asc_nulls_first(), F.col("home_department_key").asc_nulls_first())
    )
