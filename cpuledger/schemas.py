"""Fixed schemas of the accounting feed and the lookup tables.

Every source is read against these definitions: a column that is missing or has
another type is an error, never a silently null column.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()

JOB_RECORDS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("user_id", _S),
        T.StructField("full_name", _S),
        T.StructField("account", _S),
        T.StructField("job_name", _S),
        T.StructField("partition", _S),
        T.StructField("qos", _S),
        T.StructField("cpus_req", T.IntegerType()),
        T.StructField("memory", _S),
        T.StructField("node_list", _S),
        T.StructField("nodes_alloc", T.IntegerType()),
        T.StructField("node_inx", _S),
        T.StructField("exit_code", _S),
        T.StructField("state", _S),
        T.StructField("submit_ts", T.TimestampNTZType()),
        T.StructField("eligible_ts", T.TimestampNTZType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("time_limit", _S),
        T.StructField("wait", _S),
        T.StructField("runtime", _S),
        T.StructField("cpu_hours", T.DecimalType(18, 4)),
        T.StructField("department", _S),
        T.StructField("department_report_name", _S),
        T.StructField("college", _S),
        T.StructField("institution", _S),
        T.StructField("mod_ts", T.TimestampNTZType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField(n, _S)
        for n in (
            "name",
            "type",
            "description",
            "active",
            "deleted",
            "user_id",
            "owner",
            "department",
            "college",
            "institution",
        )
    ]
)

PEOPLE = T.StructType([T.StructField("name", _S), T.StructField("email", _S)])

DEPARTMENTS = T.StructType(
    [
        T.StructField(n, _S)
        for n in ("name", "url", "description", "report_name", "college", "institution")
    ]
)

COLLEGES = T.StructType([T.StructField(n, _S) for n in ("name", "description", "report_name")])

AFFILIATIONS = T.StructType(
    [T.StructField("login", _S), T.StructField("department", _S), T.StructField("since", T.DateType())]
)

TABLES: dict[str, T.StructType] = {
    "job_records": JOB_RECORDS,
    "accounts": ACCOUNTS,
    "people": PEOPLE,
    "departments": DEPARTMENTS,
    "colleges": COLLEGES,
    "affiliations": AFFILIATIONS,
}

LOOKUP_TABLES = ("accounts", "people", "departments", "colleges")

# Columns of the per-user job listing, in printed order.
LISTING_COLUMNS = [
    "user_id",
    "full_name",
    "job_id",
    "account",
    "job_name",
    "partition",
    "cpus_req",
    "memory",
    "node_list",
    "nodes_alloc",
    "node_inx",
    "exit_code",
    "state",
    "submit_ts",
    "eligible_ts",
    "start_ts",
    "end_ts",
    "time_limit",
    "wait",
    "runtime",
    "cpu_hours",
]

JOB_COLUMNS = [f.name for f in JOB_RECORDS.fields]
