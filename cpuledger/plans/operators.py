"""The reports' building blocks, each as a query over whole tables.

These expose one step of the reports at a time (a scan, a filter, a join, an
aggregate, a sort, a text rendering), so each can be checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpuledger.functions.numbers import round_half_away
from cpuledger.functions.text import relabel, render_plain, render_quoted
from cpuledger.schemas import DEPARTMENTS, LISTING_COLUMNS


def project_report_columns(records: DataFrame) -> DataFrame:
    """The job listing's 21 columns, in printed order, for every record."""
    return records.select(*LISTING_COLUMNS)


def project_all_columns(departments: DataFrame) -> DataFrame:
    """Every defined departments column in table order (a new source column is left out)."""
    return departments.select(*[f.name for f in DEPARTMENTS.fields])


def round_hours(records: DataFrame) -> DataFrame:
    """Each record's CPU hours rounded to whole hours, halves away from zero."""
    return records.select("job_id", "cpu_hours", round_half_away("cpu_hours").alias("hours_rounded"))


def relabel_descriptions(accounts: DataFrame, old: str, new: str) -> DataFrame:
    """Account names with ``old`` replaced by ``new`` throughout the description."""
    return accounts.select("name", relabel(F.col("description"), old, new).alias("description"))


def plain_lines(df: DataFrame) -> DataFrame:
    """Each row as one plain-dialect line."""
    return df.select(render_plain(df).alias("line"))


def quoted_lines(df: DataFrame) -> DataFrame:
    """Each row as one quoted-dialect line."""
    return df.select(render_quoted(df).alias("line"))
