"""Approximate answers and predictions, checked against exact values and held-out data."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import table_dir

from cpuledger.functions.keys import norm
from cpuledger.operators.current import JobSource, current_jobs
from cpuledger.plans import models, sketches, usage
from cpuledger.sources import read_table

CUT = "2018-07-01 00:00:00"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def records(spark, request):
    return read_table(spark, table_dir(request.param), "job_records")


def test_distinct_users_within_bounds(records):
    got = {r.account_key: r.users_approx for r in usage.distinct_users_approx(JobSource.feed(records)).collect()}
    cur = current_jobs(records, ["account", "user_id"])
    exact = {r.k: r.n for r in cur.groupBy(norm("account").alias("k")).agg(
        F.count_distinct(norm("user_id")).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), k


def test_wait_percentiles_within_rank_error(records):
    got = usage.queue_wait_percentiles_approx(JobSource.feed(records)).collect()
    cur = current_jobs(records, ["partition", "eligible_ts", "start_ts"]).toPandas()
    cur = cur[cur.eligible_ts.notna() & cur.start_ts.notna() & (cur.start_ts != pd.Timestamp("1970-01-01"))]
    cur["k"] = cur["partition"].map(lambda s: None if s is None else s.rstrip(" ").lower())
    cur["w"] = ((cur.start_ts - cur.eligible_ts).dt.total_seconds()).astype("int64")
    for r in got:
        waits = sorted(cur[cur.k.isna()].w if r.partition_key is None else cur[cur.k == r.partition_key].w)
        n = len(waits)
        assert r.jobs == n
        for q, v in ((0.5, r.p50_wait_s), (0.9, r.p90_wait_s), (0.99, r.p99_wait_s)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(waits) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_heavy_hitters_guarantee(records):
    phi = 0.01
    got = {r.user_key: r.cpu_hours_approx for r in
           sketches.heavy_hitter_users_approx(JobSource.feed(records), phi).collect()}
    cur = current_jobs(records, ["user_id", "cpu_hours"])
    exact = {r.k: float(r.h) for r in cur.groupBy(norm("user_id").alias("k")).agg(
        F.sum(F.coalesce("cpu_hours", F.lit(0))).alias("h")).collect()}
    total = sum(exact.values())
    for k, h in exact.items():
        if h >= phi * total:
            assert k in got
        if h < phi / 2 * total:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.001 * total


def test_heavy_hitter_summary_on_a_skewed_stream():
    rows = pd.DataFrame({"key": ["hot"] * 500 + [f"u{i}" for i in range(2000)], "w": [3.0] * 500 + [1.0] * 2000})
    out = next(sketches.misra_gries(iter([rows.iloc[:900], rows.iloc[900:]]), 50))
    est = dict(zip(out.key, out.w))
    assert 1500 - 3500 / 51 <= est["hot"] <= 1500


def _log_error(pred, actual):
    return (pred.apply(math.log1p) - actual.apply(math.log1p)).abs().mean()


def test_runtime_prediction_beats_queue_medians(records):
    pred = models.runtime_prediction(JobSource.feed(records), CUT).toPandas()
    cur = current_jobs(records, ["partition", "start_ts", "end_ts", "submit_ts"]).toPandas()
    cur = cur[cur.start_ts.notna() & cur.end_ts.notna() & (cur.start_ts != pd.Timestamp("1970-01-01"))
              & (cur.end_ts >= cur.start_ts)].copy()
    cur["rt"] = (cur.end_ts - cur.start_ts).dt.total_seconds()
    cur["k"] = cur["partition"].map(lambda s: None if s is None else s.rstrip(" ").lower()).fillna("\x00")
    train, test = cur[cur.submit_ts < pd.Timestamp(CUT)], cur[cur.submit_ts >= pd.Timestamp(CUT)]
    med = train.groupby("k").rt.median()
    baseline = _log_error(test.k.map(med).fillna(0.0), test.rt)
    merged = test.merge(pred, on="job_id")
    assert len(merged) == len(test) == len(pred)
    assert (merged.predicted_runtime_s >= 0).all()
    assert _log_error(merged.predicted_runtime_s, merged.rt) <= 0.9 * baseline


def test_failure_prediction_auc(records):
    pred = models.job_failure_prediction(JobSource.feed(records), CUT).toPandas()
    cur = current_jobs(records, ["state", "submit_ts"]).toPandas()
    cur = cur[cur.state.notna() & ~cur.state.str.upper().str.startswith("CANCELLED")
              & (cur.submit_ts >= pd.Timestamp(CUT))]
    cur["y"] = cur.state.isin(["FAILED", "OUT_OF_MEMORY"]).astype(int)
    m = cur.merge(pred, on="job_id")
    assert len(m) == len(cur) == len(pred)
    assert m.failure_probability.between(0, 1).all()
    ranks = m.failure_probability.rank()
    n1 = m.y.sum()
    n0 = len(m) - n1
    auc = (ranks[m.y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.62
