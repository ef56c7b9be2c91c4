"""Positions are consecutive and follow the full order, across many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from cpuledger.operators.ordering import sort_by_job_id, sort_by_name, with_positions


def test_positions_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(((F.col("id") * 7919) % 5000).alias("k"))
    out = with_positions(df, [F.col("k")]).collect()
    assert sorted((r.position, r.k) for r in out) == [(i + 1, i) for i in range(5000)]


def test_sort_by_name_ignores_case_and_trailing_spaces(spark):
    from cpuledger import schemas

    rows = [("b ", None, None, None, None, None, None, None, None, None),
            ("A", None, None, None, None, None, None, None, None, None),
            (None, "x", None, None, None, None, None, None, None, None),
            ("B", None, None, None, None, None, None, None, None, None),
            ("a", None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.ACCOUNTS).repartition(3)
    out = [(r.position, r.name) for r in sort_by_name(df).orderBy("position").collect()]
    assert out == [(1, None), (2, "A"), (3, "a"), (4, "B"), (5, "b ")]


def test_sort_by_job_id_is_numeric(spark):
    from fixture_rows import JOBS
    from cpuledger import schemas

    df = spark.createDataFrame(JOBS, schemas.JOB_RECORDS)
    out = [r.job_id for r in sort_by_job_id(df).orderBy("position").collect()]
    assert out == sorted(out) and out[0] == 2 and out[-1] == 11
