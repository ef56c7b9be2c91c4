"""Heavy hitters in bounded memory.

Each task summarises its share of the jobs with a weighted Misra-Gries
summary of at most ``k`` counters (Misra and Gries 1982; merged as in Agarwal
et al., "Mergeable Summaries", PODS 2012): counters are added, and whenever
more than ``k`` remain, the (k+1)-th largest value is subtracted from all and
the non-positive ones are dropped. A counter then undercounts its key by at
most W/(k+1), W being the total weight, and every key above that weight keeps
a counter. The task summaries (at most ``k`` rows each) are added up per key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpuledger.functions.keys import norm
from cpuledger.operators.current import JobSource
from cpuledger.session import checkpoint_root


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    counts = counts[counts > 0]
    if len(counts) > k:
        cut = counts.nlargest(k + 1).iloc[-1]
        counts = counts - cut
        counts = counts[counts > 0]
    return counts


def misra_gries(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Per task: the weighted Misra-Gries summary of ``(key, w)`` rows."""
    acc = pd.Series(dtype="float64")
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf["key"].astype(object).where(pdf["key"].notna(), "\x00null")
        part = pdf["w"].groupby(keys).sum()
        acc = _reduce(acc.add(part, fill_value=0.0), k)
    out = pd.DataFrame({"key": acc.index.astype(object), "w": acc.values.astype("float64")})
    out["key"] = out["key"].where(out["key"] != "\x00null", None)
    yield out


def heavy_hitter_users_approx(jobs: JobSource, phi: float = 0.01, epsilon: float = 0.001) -> DataFrame:
    """Logins holding at least ``phi`` of all CPU hours, with totals within ``epsilon`` of them.

    Every login at or above ``phi`` is returned and none below ``phi - epsilon``
    (so none below ``phi / 2`` when ``epsilon < phi / 2``). Null hours count 0;
    the rare negative charges are added back exactly per login.
    """
    if not 0 < epsilon < phi / 2:
        raise ValueError("need 0 < epsilon < phi / 2")
    j = jobs.current(["user_id", "cpu_hours"]).select(
        norm("user_id").alias("key"), F.coalesce(F.col("cpu_hours"), F.lit(0)).cast("double").alias("w")
    )
    checkpoint_root(j.sparkSession)
    # Written once: the totals and the summaries below read it twice.
    j = j.checkpoint()
    total, positive_total = j.agg(F.sum("w"), F.sum(F.greatest(F.col("w"), F.lit(0.0)))).first()
    total, positive_total = total or 0.0, positive_total or 0.0
    # Enough counters that W+/(k+1) stays below epsilon * T.
    k = int(math.ceil(positive_total / (epsilon * total))) if total > 0 else 1
    k = max(k, int(math.ceil(1.0 / epsilon)))
    positive = j.where(F.col("w") > 0)
    summary = positive.mapInPandas(lambda it: misra_gries(it, k), "key string, w double")
    estimate = summary.groupBy("key").agg(F.sum("w").alias("w"))
    negative = j.where(F.col("w") < 0).groupBy("key").agg(F.sum("w").alias("neg"))
    est = estimate.join(negative, estimate["key"].eqNullSafe(negative["key"]), "left").select(
        estimate["key"].alias("user_key"), (F.col("w") + F.coalesce(F.col("neg"), F.lit(0.0))).alias("cpu_hours_approx")
    )
    return est.where(F.col("cpu_hours_approx") >= F.lit((phi - epsilon) * total)).orderBy(
        F.col("cpu_hours_approx").desc()
    )
