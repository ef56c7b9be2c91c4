"""Ready-to-run jobs: each reads a folder of Parquet tables and returns one result.

Every function here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with their fixed schemas, and applies the library with the
standard parameters below: the fiscal year from July 2017 to July 2018, the
busiest service login for the listing, and so on. Use the functions in
:mod:`cpuledger.plans` directly to pass other parameters.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cpuledger.operators import aggregates, filters, joins, ordering
from cpuledger.operators.current import JobSource
from cpuledger.plans import (
    affiliation, audits, batch, export, graph, models, operators, publications, reports, sketches, snapshot, timeline, usage,
)
from cpuledger.streaming import feed as feed_streams
from cpuledger.session import checkpoint_root, work_dir
from cpuledger.sources.tables import load_tables, read_table

log = logging.getLogger(__name__)

PERIOD_START = "2017-07-01"
PERIOD_END = "2018-07-01"
LISTED_USER = "svcsimops"
CLUSTER = "main"
# The legacy organisation token found in this deployment's text, and its new name.
LEGACY_TOKEN = "rcx"
NEW_TOKEN = "ARC"


def feed(spark: SparkSession, data_dir: str) -> JobSource:
    return JobSource.feed(read_table(spark, data_dir, "job_records"))


def _delivered(spark: SparkSession, name: str, report: DataFrame, user: str | None = None) -> DataFrame:
    """``report``, run once: written as its titled file in a new folder, and returned."""
    folder = work_dir(spark, "reports")
    rows = report.checkpoint()
    period = (PERIOD_START, PERIOD_END) if export.LAYOUTS[name].period else (None, None)
    export.write_report(spark, name, rows, folder, CLUSTER, *period, user, LEGACY_TOKEN, NEW_TOKEN)
    return rows


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, people = _tables(spark, data_dir, "accounts", "people")
    return _delivered(spark, "account_directory", reports.account_directory(accounts, people))


def department_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.department_directory(read_table(spark, data_dir, "departments"))
    return _delivered(spark, "department_directory", report)


def account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = read_table(spark, data_dir, "accounts")
    report = reports.account_usage(feed(spark, data_dir), accounts, PERIOD_START, PERIOD_END)
    return _delivered(spark, "account_usage", report)


def college_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    colleges = read_table(spark, data_dir, "colleges")
    report = reports.college_usage(feed(spark, data_dir), colleges, PERIOD_START, PERIOD_END)
    return _delivered(spark, "college_usage", report)


def college_partition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    colleges = read_table(spark, data_dir, "colleges")
    report = reports.college_partition_usage(feed(spark, data_dir), colleges, PERIOD_START, PERIOD_END)
    return _delivered(spark, "college_partition_usage", report)


def department_partition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    departments = read_table(spark, data_dir, "departments")
    report = reports.department_partition_usage(feed(spark, data_dir), departments, PERIOD_START, PERIOD_END)
    return _delivered(spark, "department_partition_usage", report)


def department_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    departments = read_table(spark, data_dir, "departments")
    report = reports.department_usage(feed(spark, data_dir), departments, PERIOD_START, PERIOD_END)
    return _delivered(spark, "department_usage", report)


def user_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.user_jobs(feed(spark, data_dir), LISTED_USER, PERIOD_START, PERIOD_END)
    return _delivered(spark, "user_jobs", report, LISTED_USER)


TOP_ACCOUNTS = 10
TOP_USERS = 5
FIRST_MONTH, LAST_MONTH = "2017-07", "2018-06"
FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR = 2016, 2018
# When the period's reports were first run: two weeks after the period ended.
RESTATEMENT_AS_OF = "2018-07-15 00:00:00"
SUM_KEY = "account"
SUM_PARTITION_KEY = "college"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# Operators, one step of the reports at a time.


def scan_accounting_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_records")


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_period(read_table(spark, data_dir, "job_records"), PERIOD_START, PERIOD_END)


def filter_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return filters.filter_user(read_table(spark, data_dir, "job_records"), LISTED_USER)


def project_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.project_report_columns(read_table(spark, data_dir, "job_records"))


def project_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.project_all_columns(read_table(spark, data_dir, "departments"))


def join_account_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_account_owner(*_tables(spark, data_dir, "accounts", "people"))


def join_job_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_job_account(*_tables(spark, data_dir, "job_records", "accounts"))


def join_job_college(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_job_college(*_tables(spark, data_dir, "job_records", "colleges"))


def join_job_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.join_job_department(*_tables(spark, data_dir, "job_records", "departments"))


def sum_hours_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.sum_hours_by_key(read_table(spark, data_dir, "job_records"), SUM_KEY)


def sum_hours_by_key_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.sum_hours_by_key_partition(
        read_table(spark, data_dir, "job_records"), SUM_PARTITION_KEY
    )


def pick_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.pick_group_labels(read_table(spark, data_dir, "job_records"))


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.sort_by_name(read_table(spark, data_dir, "accounts"))


def sort_by_job_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordering.sort_by_job_id(read_table(spark, data_dir, "job_records"))


def round_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.round_hours(read_table(spark, data_dir, "job_records"))


def relabel_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.relabel_descriptions(read_table(spark, data_dir, "accounts"), LEGACY_TOKEN, NEW_TOKEN)


def export_plain_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.plain_lines(read_table(spark, data_dir, "accounts"))


def export_quoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.quoted_lines(operators.project_report_columns(read_table(spark, data_dir, "job_records")))


def prepend_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.college_usage(
        feed(spark, data_dir), read_table(spark, data_dir, "colleges"), PERIOD_START, PERIOD_END
    )
    return export.titled_report(spark, "college_usage", report, CLUSTER, PERIOD_START, PERIOD_END)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = reports.department_directory(read_table(spark, data_dir, "departments"))
    path = export.write_report(
        spark, "department_directory", report, work_dir(spark, "reports"), CLUSTER,
        old=LEGACY_TOKEN, new=NEW_TOKEN,
    )
    return export.read_document(spark, path)


# Further rollups.


def user_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, people = _tables(spark, data_dir, "accounts", "people")
    report = usage.user_usage(feed(spark, data_dir), accounts, people, PERIOD_START, PERIOD_END)
    return _delivered(spark, "user_usage", report)


def institution_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.institution_usage(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def institution_partition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    report = usage.institution_partition_usage(feed(spark, data_dir), PERIOD_START, PERIOD_END)
    return _delivered(spark, "institution_partition_usage", report)


def owner_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, people = _tables(spark, data_dir, "accounts", "people")
    return usage.owner_usage(feed(spark, data_dir), accounts, people, PERIOD_START, PERIOD_END)


def home_organisation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    affiliations = read_table(spark, data_dir, "affiliations")
    return affiliation.home_organisation_usage(feed(spark, data_dir), affiliations, PERIOD_START, PERIOD_END)


def qos_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.qos_usage(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def exit_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.exit_code_summary(feed(spark, data_dir))


def partition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.partition_usage(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def monthly_account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.monthly_account_usage(
        feed(spark, data_dir), read_table(spark, data_dir, "accounts"), FIRST_MONTH, LAST_MONTH
    )


def fiscal_year_college_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.fiscal_year_college_usage(
        feed(spark, data_dir), read_table(spark, data_dir, "colleges"), FIRST_FISCAL_YEAR, LAST_FISCAL_YEAR
    )


def top_accounts_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_accounts_by_hours(
        feed(spark, data_dir), read_table(spark, data_dir, "accounts"), PERIOD_START, PERIOD_END, TOP_ACCOUNTS
    )


def top_users_per_college(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_users_per_college(feed(spark, data_dir), PERIOD_START, PERIOD_END, TOP_USERS)


def college_usage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.college_usage_share(
        feed(spark, data_dir), read_table(spark, data_dir, "colleges"), PERIOD_START, PERIOD_END
    )


def usage_rollup_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_rollup_hierarchy(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def account_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.account_usage_change(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def inactive_account_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.inactive_account_usage(
        feed(spark, data_dir), read_table(spark, data_dir, "accounts"), PERIOD_START, PERIOD_END
    )


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.monthly_active_users(feed(spark, data_dir))


def job_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.job_state_summary(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def queue_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.queue_wait_stats(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def wait_by_request_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.wait_by_request_size(feed(spark, data_dir))


def queue_wait_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.queue_wait_percentiles_approx(feed(spark, data_dir))


def distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.distinct_users_approx(feed(spark, data_dir))


# Audits.


def label_disagreement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.label_disagreement_audit(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def orphan_job_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    a, c, d = _tables(spark, data_dir, "accounts", "colleges", "departments")
    return audits.orphan_job_audit(feed(spark, data_dir), a, c, d, PERIOD_START, PERIOD_END)


def boundary_crossing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.boundary_crossing_jobs(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.duplicate_dimension_keys(load_tables(spark, data_dir, ("accounts", "people", "departments", "colleges")))


def accounts_missing_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.accounts_missing_owner(*_tables(spark, data_dir, "accounts", "people"))


def job_record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.quarantine_flagged_records(
        spark, read_table(spark, data_dir, "job_records"), work_dir(spark, "quarantine")
    )


def requeued_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.requeued_job_history(read_table(spark, data_dir, "job_records"))


def memory_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.memory_request_summary(feed(spark, data_dir))


def college_source_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.college_source_mismatch(
        feed(spark, data_dir), read_table(spark, data_dir, "departments"), PERIOD_START, PERIOD_END
    )


def usage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    a, c, d = _tables(spark, data_dir, "accounts", "colleges", "departments")
    return audits.usage_reconciliation(feed(spark, data_dir), a, c, d, PERIOD_START, PERIOD_END)


def late_record_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.late_record_restatement(
        read_table(spark, data_dir, "job_records"), PERIOD_START, PERIOD_END, RESTATEMENT_AS_OF
    )


def node_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.node_failure_audit(read_table(spark, data_dir, "job_records"))


# Time-resolved views.

SESSION_GAP_MINUTES = 30


def hourly_cpu_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.hourly_cpu_utilization(feed(spark, data_dir), PERIOD_START, PERIOD_END)


def peak_concurrent_cpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.peak_concurrent_cpus(feed(spark, data_dir))


def node_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.node_hours(feed(spark, data_dir))


def time_limit_overrequest(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.time_limit_overrequest(feed(spark, data_dir))


def user_job_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.user_job_sessions(feed(spark, data_dir), SESSION_GAP_MINUTES)


# The current-job table, lookup snapshots and whole report runs.

# Records written before this instant form the existing table that the rest of
# the feed is merged into.
MERGE_CUT = "2018-07-01 00:00:00"
MERGE_PIECES = 3
BATCH_LOGINS = (LISTED_USER,)


def jobs_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "current_jobs")
    return snapshot.jobs_snapshot_build(
        spark, read_table(spark, data_dir, "job_records"), f"{base}/table", f"{base}/quarantine"
    )


def jobs_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "job_records")
    table = work_dir(spark, "current_jobs") + "/table"
    cut = F.lit(MERGE_CUT).cast("timestamp_ntz")
    snapshot.jobs_snapshot_build(spark, records.where(F.col("mod_ts") < cut), table)
    return snapshot.merge_feed(spark, table, records, MERGE_PIECES)


def dimension_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir, ("accounts", "people", "departments", "colleges"))
    return batch.dimension_snapshot_load(spark, tables, work_dir(spark, "lookups"))


def all_user_job_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    listing = reports.all_user_job_listings(feed(spark, data_dir), PERIOD_START, PERIOD_END).checkpoint()
    skipped = export.write_user_listings(
        spark, listing, work_dir(spark, "listings"), CLUSTER, PERIOD_START, PERIOD_END, LEGACY_TOKEN, NEW_TOKEN
    )
    if skipped:
        log.warning("no listing was written for logins that cannot be part of a file name: %s", skipped)
    return listing


def monthly_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.monthly_report_batch(
        spark, load_tables(spark, data_dir), CLUSTER, PERIOD_START, PERIOD_END, BATCH_LOGINS,
        work_dir(spark, "reports"), LEGACY_TOKEN, NEW_TOKEN,
    )


# The job history as others read it.


def job_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups = _tables(spark, data_dir, "accounts", "people", "departments", "colleges")
    labelled = publications.labelled_jobs(feed(spark, data_dir), *lookups)
    return publications.build_job_lookup(spark, labelled, work_dir(spark, "job_lookup"))


def job_trace_export(spark: SparkSession, data_dir: str) -> DataFrame:
    trace = publications.job_trace(feed(spark, data_dir)).checkpoint()
    publications.write_trace(trace, work_dir(spark, "job_trace"))
    return trace.drop("memory_kb")


# Streams over the feed, each run until the records present have been processed.


def job_feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "ingest")
    stream = feed_streams.feed_stream(spark, f"{data_dir.rstrip('/')}/job_records.parquet")
    feed_streams.ingest(spark, stream, f"{base}/table", f"{base}/checkpoint", available_now=True).awaitTermination()
    return snapshot.read_snapshot(spark, f"{base}/table").drop(snapshot.END_MONTH)


def streaming_college_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "college_daily")
    stream = feed_streams.feed_stream(spark, f"{data_dir.rstrip('/')}/job_records.parquet")
    feed_streams.college_daily(
        spark, stream, f"{base}/table", f"{base}/daily", f"{base}/checkpoint", available_now=True
    ).awaitTermination()
    return feed_streams.read_daily(spark, f"{base}/daily")


def streaming_hourly_partition_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    base = work_dir(spark, "hourly_partition")
    stream = feed_streams.feed_stream(spark, f"{data_dir.rstrip('/')}/job_records.parquet")
    feed_streams.run_hourly_partition_usage(
        stream, f"{base}/hours", f"{base}/checkpoint", available_now=True
    ).awaitTermination()
    return spark.read.schema(
        "hour timestamp_ntz, partition_key string, records bigint, cpu_hours decimal(28,4)"
    ).parquet(f"{base}/hours")


# Patterns and predictions.

HEAVY_HITTER_SHARE = 0.01
# Jobs submitted before this instant train the models; later ones are predicted.
MODEL_CUT = "2018-07-01 00:00:00"


def usage_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.usage_anomaly_detection(feed(spark, data_dir))


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.collaboration_groups(spark, feed(spark, data_dir))


def heavy_hitter_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_users_approx(feed(spark, data_dir), HEAVY_HITTER_SHARE)


def runtime_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.runtime_prediction(feed(spark, data_dir), MODEL_CUT)


def job_failure_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.job_failure_prediction(feed(spark, data_dir), MODEL_CUT)


FORECAST_MONTHS = 6


def college_usage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.college_usage_forecast(read_table(spark, data_dir, "job_records"), MODEL_CUT[:10], FORECAST_MONTHS)


def reference_params() -> dict[str, str]:
    """The parameters above, as the reference SQL files name them."""
    return {
        "start": PERIOD_START,
        "end": PERIOD_END,
        "user": LISTED_USER,
        "old": LEGACY_TOKEN,
        "new": NEW_TOKEN,
        "cluster": CLUSTER,
        "top_accounts": str(TOP_ACCOUNTS),
        "top_users": str(TOP_USERS),
        "first_month": FIRST_MONTH + "-01",
        "last_month": LAST_MONTH + "-01",
        "first_year": str(FIRST_FISCAL_YEAR),
        "last_year": str(LAST_FISCAL_YEAR),
        "as_of": RESTATEMENT_AS_OF,
        "gap_minutes": str(SESSION_GAP_MINUTES),
        "login": LISTED_USER,
    }
