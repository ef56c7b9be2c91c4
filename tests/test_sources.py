"""Sources: fixed schemas are enforced; a JDBC database and its Parquet snapshot agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of, table_dir

from cpuledger.sources import SchemaMismatch, conform, read_jdbc, read_table
from cpuledger import schemas


def test_missing_or_mistyped_columns_fail(spark):
    df = read_table(spark, table_dir("sf0.001"), "colleges")
    with pytest.raises(SchemaMismatch):
        conform(df.drop("report_name"), schemas.COLLEGES, "colleges")
    with pytest.raises(SchemaMismatch):
        conform(df.withColumn("name", F.lit(1)), schemas.COLLEGES, "colleges")


def test_extra_columns_are_left_out(spark):
    df = read_table(spark, table_dir("sf0.001"), "colleges").withColumn("extra", F.lit(1))
    assert conform(df, schemas.COLLEGES).columns == ["name", "description", "report_name"]


def test_jdbc_source_matches_parquet_snapshot(spark):
    # An embedded, in-memory Derby database: it lives inside the Spark JVM only.
    url = "jdbc:derby:memory:acctdb;create=true"
    parquet = read_table(spark, table_dir("sf0.001"), "job_records")
    parquet.write.mode("overwrite").jdbc(url, "job_records")
    for name in ("colleges", "accounts"):
        read_table(spark, table_dir("sf0.001"), name).write.mode("overwrite").jdbc(url, name)
    db = read_jdbc(spark, url, "job_records", num_partitions=4)
    assert db.rdd.getNumPartitions() == 4
    assert db.schema == schemas.JOB_RECORDS
    assert rows_of(db.collect()) == rows_of(parquet.collect())
    cols = read_jdbc(spark, url, "colleges")
    assert rows_of(cols.collect()) == rows_of(read_table(spark, table_dir("sf0.001"), "colleges").collect())
    pushed = db.where(F.col("job_id") > 5)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in pushed and "job_id" in pushed
