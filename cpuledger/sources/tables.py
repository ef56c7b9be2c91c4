"""Typed readers for the accounting tables.

A table is read from a Parquet snapshot or from the accounting database over
JDBC and is then held to its fixed schema (see :mod:`cpuledger.schemas`): a
missing column or one of another type raises :class:`SchemaMismatch`. Rows are
never dropped, deduplicated, trimmed or re-cased here.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cpuledger import schemas


class SchemaMismatch(ValueError):
    """A source lacks a defined column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Check ``df`` against ``schema`` and select the defined columns in order.

    Extra source columns are left out, so a column the source gains later cannot
    shift positional headings.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet snapshots."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one accounting table from a folder of Parquet snapshots, typed."""
    schema = schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema, name)


def load_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] | None = None
) -> dict[str, DataFrame]:
    """Read several tables (by default the job records and the four lookup tables) from a Parquet folder."""
    return {n: read_table(spark, data_dir, n) for n in (names or ("job_records", *schemas.LOOKUP_TABLES))}


def _jdbc_cast(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Map database column names case-insensitively and cast to the fixed types.

    Databases report their own types (``VARCHAR``, ``DECIMAL(18,4)``,
    ``TIMESTAMP``); only the name must exist, the value is cast.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise SchemaMismatch(f"{table}: missing column(s) {', '.join(missing)}")
    return df.select(
        *[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    name: str,
    dbtable: str | None = None,
    partition_column: str | None = "job_id",
    num_partitions: int = 64,
    bounds: tuple[int, int] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one accounting table over JDBC, split over parallel tasks.

    The fact table is split on ``partition_column`` (job numbers) into
    ``num_partitions`` range reads; the bounds are taken from the database with
    one small aggregate query when not given. Lookup tables are small and are
    read in one task (pass ``partition_column=None``). Credentials and driver
    settings travel in ``options``.
    """
    schema = schemas.TABLES[name]
    table = dbtable or name
    opts = dict(options or {})
    opts.setdefault("preferTimestampNTZ", "true")
    # Stream rows from the database in batches instead of buffering a result.
    opts.setdefault("fetchsize", "10000")
    reader = spark.read.format("jdbc").option("url", url).options(**opts)
    if name != "job_records" or partition_column is None:
        return _jdbc_cast(reader.option("dbtable", table).load(), schema, name)
    if bounds is None:
        # The database computes the range: one row comes back.
        columns = reader.option("dbtable", table).load().columns
        stored = next(c for c in columns if c.lower() == partition_column.lower())
        quoted = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(stored)
        query = f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) job_range"
        lo, hi = reader.option("dbtable", query).load().first()
        bounds = (int(lo), int(hi)) if lo is not None else (0, 0)
    df = (
        reader.option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1] + 1))
        .option("numPartitions", str(max(1, num_partitions)))
        .load()
    )
    return _jdbc_cast(df, schema, name)
