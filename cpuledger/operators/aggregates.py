"""Grouped CPU-hour sums and the choice of printed labels per group.

Usage reports group on normalised keys but print columns that are neither
grouped nor summed (an account's department, a college's description). For
each group they print the label combination that carries the most summed hours
(null hours as 0); ties go to the combination smallest in column order, nulls
first, comparing text by code point. The labels always come together from one
combination.

Sums are computed twice on purpose: first a hash aggregate over the raw job
columns (map-side combined, so a hot key never reaches one task whole), then a
small aggregate over those partial sums that picks the labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm

KEYS = ("account", "college", "department", "user_id", "partition", "institution")


def sum_hours_by_key(jobs: DataFrame, key: str) -> DataFrame:
    """Unrounded CPU hours per normalised value of one text key (null a group)."""
    if key not in KEYS:
        raise ValueError(f"key must be one of {KEYS}")
    return jobs.groupBy(norm(key).alias("key_value")).agg(F.sum("cpu_hours").alias("cpu_hours"))


def sum_hours_by_key_partition(jobs: DataFrame, key: str) -> DataFrame:
    """Unrounded CPU hours per normalised key and job queue, no subtotals."""
    if key not in ("college", "department"):
        raise ValueError("key must be college or department")
    return jobs.groupBy(
        norm(key).alias("key_value"), norm("partition").alias("partition_key")
    ).agg(F.sum("cpu_hours").alias("cpu_hours"))


def labelled_totals(
    rows: DataFrame,
    keys: Sequence[tuple[str, Column]],
    labels: Sequence[str],
    hours: str = "cpu_hours",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per group: the summed ``hours`` and the picked ``labels``.

    ``rows`` should already be partial sums (a few rows per label combination);
    the label weight of a combination is
    the sum of its rows' hours with nulls as 0. Output columns: the key names,
    the labels, ``_total`` (unrounded, null when every value is null) and any
    ``extra`` aggregates, which are computed over the combination rows.
    """
    key_names = [k for k, _ in keys]
    keyed = rows
    for k, c in keys:
        keyed = keyed.withColumn(k, c)
    # One exchange on the group key serves both aggregates below; the rows are
    # partial sums already, so no map-side combining is lost.
    keyed = keyed.repartition(*key_names)
    combos = keyed.groupBy(*key_names, *labels).agg(F.sum(hours).alias("_h"), *extra)
    extra_names = [c for c in combos.columns if c not in key_names + list(labels) + ["_h"]]
    weight = F.lit(0) - F.coalesce(F.col("_h"), F.lit(0))
    picked = combos.groupBy(*key_names).agg(
        F.sum("_h").alias("_total"),
        F.min(F.struct(weight.alias("_w"), *[F.col(c) for c in labels])).alias("_pick"),
        *[F.sum(c).alias(c) for c in extra_names],
    )
    return picked.select(
        *key_names, *[F.col(f"_pick.{c}").alias(c) for c in labels], "_total", *extra_names
    )


def pick_group_labels(jobs: DataFrame) -> DataFrame:
    """The label set each account's jobs print: department, report name, college, institution."""
    labels = ["department", "department_report_name", "college", "institution"]
    partial = jobs.groupBy("account", *labels).agg(F.sum("cpu_hours").alias("cpu_hours"))
    out = labelled_totals(partial, [("account_key", norm("account"))], labels)
    return out.select("account_key", *labels)
