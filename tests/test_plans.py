"""Physical plans: pruned scans, pushed filters, bounded broadcasts, no Python rows."""

from __future__ import annotations

import os

import pytest
from conftest import table_dir

from cpuledger import runs
from cpuledger.plans import snapshot


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def made(spark, monkeypatch):
    """The plan of a ready-made job's report, as it is before the report is run and written."""

    def plan(name: str, folder: str = "sf0.01") -> str:
        plans = []
        monkeypatch.setattr(runs, "_delivered", lambda spark, name, report, user=None: plans.append(report) or report)
        return plan_of(getattr(runs, name)(spark, table_dir(folder)))

    return plan


def test_college_usage_plan(made):
    p = made("college_usage")
    assert "BroadcastHashJoin" in p
    assert "GreaterThanOrEqual(start_ts" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_listing_pushes_the_period_to_the_candidate_scan(made):
    p = made("user_jobs")
    assert "LessThanOrEqual(end_ts" in p
    assert "LeftSemi" in p


def test_no_python_in_report_plans(made):
    for name in ("account_usage", "department_partition_usage", "hourly_cpu_utilization",
                 "peak_concurrent_cpus", "node_hours", "user_job_sessions", "queue_wait_stats"):
        p = made(name, "sf0.001")
        assert "Scan parquet" in p, name
        assert "EvalPython" not in p and "MapInPandas" not in p, name
