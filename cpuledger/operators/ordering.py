"""Total orders and consecutive positions.

Positions 1..n are assigned without moving all rows into one task: the rows are
range-partitioned and sorted once and written to the checkpoint folder with
their place, each sorted partition is counted, and a row's position is the
number of rows in earlier partitions plus its index within its own. Counts and
rows come from the same written sort: a second run of it may be cut into other
partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.session import checkpoint_root

# monotonically_increasing_id puts the partition id above the lower 33 bits.
_ROW_BITS = 33


def with_positions(
    df: DataFrame, order: Sequence[Column] | None, name: str = "position"
) -> DataFrame:
    """Sort ``df`` by ``order`` and add a 1-based consecutive position column.

    With ``order=None`` the rows keep the order ``df`` already has (a DataFrame
    ending in a sort, or a single file read in file order).
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order) if order is not None else df
    tagged = (
        ordered.withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_pid", "_mid", "_off")
    )


def name_order(df: DataFrame, key: str = "name") -> list[Column]:
    """Order by a text name ignoring case and trailing spaces, then exactly,
    then the remaining columns in table order; nulls first throughout."""
    rest = [c for c in df.columns if c != key]
    return [norm(key).asc_nulls_first(), F.col(key).asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in rest
    ]


def sort_by_name(df: DataFrame, key: str = "name") -> DataFrame:
    """All rows with a position in name order (see :func:`name_order`)."""
    out = with_positions(df, name_order(df, key))
    return out.select("position", *df.columns)


def sort_by_job_id(jobs: DataFrame) -> DataFrame:
    """Job records numbered by job_id (as a number), start_ts, mod_ts, state, cpu_hours."""
    cols = ["job_id", "start_ts", "mod_ts", "state", "cpu_hours"]
    out = with_positions(jobs.select(*cols), [F.col(c).asc_nulls_first() for c in cols])
    return out.select("position", *cols)
