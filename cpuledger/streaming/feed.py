"""The accounting feed as an unbounded stream.

The feed drops Parquet files of job records into a folder; these jobs read it
with Structured Streaming's file source, in arrival order, and keep tables up
to date micro-batch by micro-batch. Progress lives in each query's checkpoint
folder. Every batch is applied with an idempotent upsert (the current record
of a job is a maximum over its versions), so a batch that is replayed after a
stop or a lost executor neither loses nor repeats a record's effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cpuledger.functions.keys import norm
from cpuledger.plans import published, snapshot
from cpuledger.functions.periods import as_utc, hour_floor
from cpuledger.schemas import JOB_RECORDS



def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a streaming DataFrame with its fixed schema.

    ``source`` is the folder the feed writes files into, or a file pattern.
    """
    reader = spark.readStream.schema(JOB_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if source.endswith(".parquet"):
        source = source + "*"
    return reader.parquet(source)


def _run(query_builder, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def ingest(
    spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the current-job table at ``table`` up to date from the feed stream."""

    def apply(batch: DataFrame, epoch: int) -> None:
        snapshot.merge_batch(spark, table, batch)

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("college_key", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("jobs", T.LongType()),
        T.StructField("cpu_hours", T.DecimalType(28, 4)),
        T.StructField(published.END_MONTH, T.DateType()),
    ]
)


def daily_college_rows(current: DataFrame) -> DataFrame:
    """Jobs and unrounded CPU hours per college key and day of the job's end."""
    return current.groupBy(
        norm("college").alias("college_key"),
        F.col("end_ts").cast("date").alias("day"),
        F.col(snapshot.END_MONTH),
    ).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("cpu_hours").cast("decimal(28,4)").alias("cpu_hours"),
    ).select("college_key", "day", "jobs", "cpu_hours", snapshot.END_MONTH)


def refresh_daily(spark: SparkSession, table: str, daily: str) -> None:
    """Bring the daily table up to the current-job table.

    The daily table remembers which version of each month it was computed from,
    so months that changed since, or lost their last job, are found whatever
    happened in between.
    """
    source = published.read_state(spark, table)["months"]
    state = published.read_state(spark, daily)
    done = state.get("source", {})
    changed = {m for m in source.keys() | done.keys() if source.get(m) != done.get(m)}
    if not changed:
        return
    rows = daily_college_rows(published.read_table(spark, table, snapshot.SNAPSHOT_SCHEMA, changed))
    written = published.write_version(spark, rows.repartition(snapshot.END_MONTH), daily)
    kept = {m: version for m, version in state["months"].items() if m not in changed}
    published.publish(spark, daily, {"months": kept | written, "source": source})


def college_daily(
    spark: SparkSession, stream: DataFrame, table: str, daily: str, checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Running CPU hours per college and day, corrected by late and superseding records.

    Each batch is upserted into the current-job table; then the daily rows of
    every month that changed are recomputed from the current jobs.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        snapshot.merge_batch(spark, table, batch)
        refresh_daily(spark, table, daily)

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now)


def read_daily(spark: SparkSession, daily: str) -> DataFrame:
    return published.read_table(spark, daily, DAILY_SCHEMA).select("college_key", "day", "jobs", "cpu_hours")


def hourly_partition_usage(stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Closed hours of CPU use per job queue, emitted once (append mode).

    Records are placed in the clock hour of their end. An hour is closed, and
    emitted, once the stream has seen records ending ``lateness`` after it;
    exact repeated records within that time are counted once. Records that
    arrive after their hour was closed are not in this output; the current-job
    table and the daily college usage take them into account.
    """
    event_time = as_utc(F.col("end_ts"))
    s = (
        stream.where(F.col("end_ts").isNotNull())
        .withColumn("_et", event_time)
        .withWatermark("_et", lateness)
        .dropDuplicatesWithinWatermark()
    )
    return s.groupBy(
        F.window("_et", "1 hour"),
        hour_floor(F.col("end_ts")).alias("hour"),
        norm("partition").alias("partition_key"),
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("cpu_hours").cast("decimal(28,4)").alias("cpu_hours"),
    ).select("hour", "partition_key", "records", "cpu_hours")


def run_hourly_partition_usage(
    stream: DataFrame, out: str, checkpoint: str, lateness: str = "6 hours", available_now: bool = False
) -> StreamingQuery:
    """Write closed hours to a Parquet folder as they close."""
    q = hourly_partition_usage(stream, lateness).writeStream.outputMode("append").format("parquet").option("path", out)
    return _run(q, checkpoint, available_now)
