"""Row filters on job records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.functions.periods import in_period


def filter_period(jobs: DataFrame, start: str, end: str) -> DataFrame:
    """Jobs wholly inside ``[start, end]`` (bounds included, null times out).

    The bounds are literals, so Parquet receives them as pushed filters.
    """
    return jobs.where(in_period(start, end))


def filter_user(jobs: DataFrame, user: str) -> DataFrame:
    """Jobs of one login, ignoring case and trailing spaces.

    The login is passed as a value, never pasted into query text.
    """
    if user is None:
        raise ValueError("user must be given")
    return jobs.where(norm("user_id") == norm(F.lit(user)))
