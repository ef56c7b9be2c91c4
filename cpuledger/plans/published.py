"""Month-partitioned tables whose changes appear all at once.

A table is a folder of versions, each holding the months it wrote, and one small
state file that names the version with each month's rows. A change writes its
months as a new version and then replaces the state file in one rename, together
with notes on the rows (the latest record merged, say). A writer that stops
before the rename has changed nothing, and what it wrote is never read.

A table has one writer at a time. Superseded months stay in place, as running
queries may still read them; :func:`superseded` lists them for a clean-up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cpuledger.plans.export import _hadoop, read_small_texts, write_small_text

END_MONTH = "end_month"
#: Folder name of the rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def read_state(spark: SparkSession, path: str) -> dict:
    """The table's published state; its ``months`` map each month to a version."""
    found = dict(read_small_texts(spark, f"{path.rstrip('/')}/state"))
    return json.loads(found["table.json"]) if "table.json" in found else {"months": {}}


def publish(spark: SparkSession, path: str, state: dict) -> None:
    """Replace the table's state: from now on readers see the months it names."""
    write_small_text(spark, f"{path.rstrip('/')}/state/table.json", json.dumps(state, sort_keys=True))


def _folder(path: str, version: str) -> str:
    return f"{path.rstrip('/')}/versions/version={version}"


def _months_in(spark: SparkSession, folder: str) -> list[str]:
    base, fs = _hadoop(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(base) if s.isDirectory()]
    return [n.split("=", 1)[1] for n in names if n.startswith(f"{END_MONTH}=")]


def write_version(spark: SparkSession, df: DataFrame, path: str) -> dict[str, str]:
    """Write ``df`` as a new version that nobody reads yet; returns its months, each with the version."""
    version = f"v{uuid.uuid4().hex}"
    df.write.partitionBy(END_MONTH).parquet(_folder(path, version))
    return dict.fromkeys(_months_in(spark, _folder(path, version)), version)


def read_months(spark: SparkSession, path: str, schema: T.StructType, months: dict[str, str]) -> DataFrame:
    """The rows of ``months`` (each with its version); a filter on the month opens only its files."""
    if not months:
        return spark.createDataFrame([], schema)
    folders = [f"{_folder(path, version)}/{END_MONTH}={month}" for month, version in sorted(months.items())]
    rows = spark.read.schema(schema).option("basePath", f"{path.rstrip('/')}/versions").parquet(*folders)
    return rows.select(*schema.names)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, only: Iterable[str] | None = None
) -> DataFrame:
    """The published rows, of all months or of ``only`` some."""
    months = read_state(spark, path)["months"]
    wanted = months if only is None else {m: months[m] for m in only if m in months}
    return read_months(spark, path, schema, wanted)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Month folders that the published state no longer names."""
    months = read_state(spark, path)["months"]
    base, fs = _hadoop(spark, f"{path.rstrip('/')}/versions")
    found = []
    for status in fs.listStatus(base) if fs.exists(base) else []:
        version = status.getPath().getName().split("=", 1)[-1]
        folder = _folder(path, version)
        found += [f"{folder}/{END_MONTH}={m}" for m in _months_in(spark, folder) if months.get(m) != version]
    return sorted(found)
