"""Predictions from what is known when a job is submitted.

Both models are grouped statistics over the training jobs, joined back to the
jobs to predict: Spark aggregates with map-side combining, and lookups that are
broadcast only after their size is checked. Job names enter through their
stem: the name with every run of digits replaced by ``#`` (``run_12.sh`` and
``run_7.sh`` share the stem ``run_#.sh``).

* Run time: the median log run time of training jobs with the same stem and
  time limit (at least ``min_support`` of them), else of the same time limit,
  else of the same job queue, else of all training jobs. The median minimises
  the mean absolute error of log run times, the measure it is evaluated by.
* Failure: a naive-Bayes score. For each submission feature the training
  failure rate of its value is smoothed towards the overall rate and turned
  into a log-odds offset; a job's score is the overall log-odds plus its
  offsets, mapped to a probability.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.functions.periods import bound, micros_between
from cpuledger.operators.current import JobSource
from cpuledger.operators.joins import bounded_broadcast, join_null_safe
from cpuledger.plans.audits import memory_total_mb
from cpuledger.session import checkpoint_root

ZERO_START = "1970-01-01 00:00:00"
SUBMISSION_COLUMNS = ["user_id", "account", "partition", "qos", "cpus_req", "memory", "time_limit", "job_name", "submit_ts"]


def name_stem(c: Column) -> Column:
    """A job name with its digit runs replaced by ``#``, hashed to keep rows small."""
    return F.xxhash64(F.regexp_replace(c, "[0-9]+", "#"))


def _median_by(train: DataFrame, keys: list[str], name: str, min_support: int) -> DataFrame:
    return (
        train.groupBy(*keys)
        .agg(F.percentile_approx("lrt", 0.5, 10000).alias(name), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_support)
        .drop("_n")
    )


def runtime_prediction(jobs: JobSource, cut: str, min_support: int = 3) -> DataFrame:
    """Predicted run time in seconds of every job submitted at or after ``cut``,
    learnt from the jobs submitted before it."""
    cols = ["job_id", "start_ts", "end_ts", *SUBMISSION_COLUMNS]
    j = jobs.current(cols).where(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
        & (F.col("start_ts") != bound(ZERO_START)) & (F.col("end_ts") >= F.col("start_ts"))
    )
    runtime = micros_between(F.col("start_ts"), F.col("end_ts")).cast("double") / 1e6
    checkpoint_root(j.sparkSession)
    # The narrow per-job features are written once; the several aggregates
    # and size checks below then read them instead of re-deriving current jobs.
    feats = j.select(
        "job_id", "submit_ts",
        name_stem(F.col("job_name")).alias("stem"),
        F.col("time_limit"),
        norm("partition").alias("pk"),
        F.log1p(runtime).alias("lrt"),
    ).checkpoint()
    cutoff = bound(cut)
    train = feats.where(F.col("submit_ts") < cutoff)
    test = feats.where(F.col("submit_ts") >= cutoff).select("job_id", "stem", "time_limit", "pk")
    by_stem = bounded_broadcast(_median_by(train, ["stem", "time_limit"], "m1", min_support))
    by_limit = bounded_broadcast(_median_by(train, ["time_limit"], "m2", min_support))
    by_queue = bounded_broadcast(_median_by(train, ["pk"], "m3", 1))
    overall = train.agg(F.percentile_approx("lrt", 0.5, 10000).alias("m4"))
    out = join_null_safe(test, by_stem, ["stem", "time_limit"], "left")
    out = join_null_safe(out, by_limit, ["time_limit"], "left")
    out = join_null_safe(out, by_queue, ["pk"], "left")
    m4 = overall.first()[0]
    pred = F.expm1(F.coalesce("m1", "m2", "m3", F.lit(m4 if m4 is not None else 0.0)))
    return out.select("job_id", F.greatest(pred, F.lit(0.0)).alias("predicted_runtime_s")).orderBy("job_id")


FAILED_STATES = ("FAILED", "OUT_OF_MEMORY")


def _failure_features(j: DataFrame) -> Column:
    """(feature, value) pairs describing a submission, as an array of structs."""
    mb = memory_total_mb(F.col("memory"), F.lit(1), F.col("cpus_req"))
    per_cpu = F.when(F.col("cpus_req") > 0, mb / F.col("cpus_req").cast("double"))
    pairs = {
        "user": norm("user_id"),
        "account": norm("account"),
        "queue": norm("partition"),
        "qos": norm("qos"),
        "memory": F.col("memory"),
        "time_limit": F.col("time_limit"),
        "mem_per_cpu": F.round(F.log1p(per_cpu), 0).cast("string"),
        "cpus": F.round(F.log2(F.greatest(F.col("cpus_req").cast("double"), F.lit(1.0))), 0).cast("string"),
        "stem": name_stem(F.col("job_name")).cast("string"),
    }
    return F.array(*[F.struct(F.lit(k).alias("f"), v.cast("string").alias("v")) for k, v in pairs.items()])


def job_failure_prediction(jobs: JobSource, cut: str, smoothing: float = 20.0) -> DataFrame:
    """Probability that each job submitted at or after ``cut`` fails or runs out
    of memory, learnt from the jobs submitted before it."""
    j = jobs.current(["job_id", "state", *SUBMISSION_COLUMNS]).where(
        F.col("state").isNotNull() & ~F.upper(F.col("state")).startswith("CANCELLED")
    )
    y = F.when(F.col("state").isin(*FAILED_STATES), 1.0).otherwise(0.0)
    checkpoint_root(j.sparkSession)
    # One narrow row per job (label and features) is written once and read by
    # the prior, the training aggregate and the scoring below.
    per_job = j.select("job_id", "submit_ts", y.alias("y"), _failure_features(j).alias("fs")).checkpoint()
    rows = per_job.select("job_id", "submit_ts", "y", F.explode("fs").alias("p")).select(
        "job_id", "submit_ts", "y", F.col("p.f").alias("f"), F.col("p.v").alias("v")
    )
    cutoff = bound(cut)
    train = rows.where(F.col("submit_ts") < cutoff)
    prior = per_job.where(F.col("submit_ts") < cutoff).agg(F.avg("y")).first()[0]
    if prior is None or prior <= 0 or prior >= 1:
        prior = 0.5
    base = math.log(prior / (1 - prior))
    rate = (F.col("pos") + F.lit(prior * smoothing)) / (F.col("n") + F.lit(smoothing))
    offsets = train.groupBy("f", "v").agg(F.sum("y").alias("pos"), F.count(F.lit(1)).alias("n")).select(
        "f", "v", (F.log(rate / (F.lit(1.0) - rate)) - F.lit(base)).alias("w")
    )
    test = rows.where(F.col("submit_ts") >= cutoff)
    scored = join_null_safe(test, bounded_broadcast(offsets), ["f", "v"], "left")
    logit = scored.groupBy("job_id").agg((F.lit(base) + F.sum(F.coalesce("w", F.lit(0.0)))).alias("z"))
    return logit.select("job_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))).alias("failure_probability")).orderBy(
        "job_id"
    )


def college_usage_forecast(
    records: DataFrame, cut: str, months: int, half_life: float = 6.0, usual_months: int = 12, most: float = 2.0
) -> DataFrame:
    """CPU hours of each college in each of the ``months`` months from ``cut`` on, a month's first day.

    Learns from the records written before ``cut``. Usage has no season to speak
    of, but single projects make months of several times the usual hours. So the
    forecast is a mean of the past months in which a month's weight halves every
    ``half_life`` months, and no month counts for more than ``most`` times the
    median of the last ``usual_months``.
    """
    jobs = JobSource.feed(records.where(F.col("mod_ts") < bound(cut))).current(["college", "end_ts", "cpu_hours"])
    checkpoint_root(records.sparkSession)
    sums = (
        jobs.where("college IS NOT NULL")
        .groupBy(norm("college").alias("college_key"), F.trunc(F.col("end_ts").cast("date"), "month").alias("month"))
        .agg(F.sum(F.coalesce("cpu_hours", F.lit(0))).cast("double").alias("hours"))
        .checkpoint()
    )
    ahead = F.lit(cut).cast("date")
    colleges, first = sums.select("college_key").distinct(), sums.agg(F.min("month")).first()[0]
    past = F.sequence(F.least(F.lit(first).cast("date"), F.add_months(ahead, -1)), F.add_months(ahead, -1), F.expr("interval 1 month"))
    every = colleges.select("college_key", F.explode(F.coalesce(past, F.array(F.add_months(ahead, -1)))).alias("month"))
    series = every.join(sums, ["college_key", "month"], "left").select(
        "college_key", F.months_between(ahead, "month").alias("age"), F.greatest(F.coalesce("hours", F.lit(0.0)), F.lit(0.0)).alias("hours")
    )
    usual = series.where(F.col("age") <= usual_months).groupBy("college_key").agg(F.median("hours").alias("usual"))
    weight = F.pow(F.lit(0.5), F.col("age") / half_life)
    level = F.sum(weight * F.least("hours", F.lit(most) * F.col("usual"))) / F.sum(weight)
    levels = series.join(usual, "college_key").groupBy("college_key").agg(level.alias("predicted_cpu_hours"))
    coming = F.explode(F.sequence(ahead, F.add_months(ahead, months - 1), F.expr("interval 1 month"))).alias("month")
    return levels.select("college_key", coming, "predicted_cpu_hours").orderBy("college_key", "month")
