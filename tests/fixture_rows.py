"""Small hand-made tables with the edge cases the reports must get right.

All names, accounts and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cpuledger import schemas


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


COLLEGES = [
    ("ENG", "Engineering", "Eng"),
    ("SCI", "Arts, Sciences", "A2C2 Sci"),
    ("LAW", "Law", "Law"),
]

DEPARTMENTS = [
    ("cs", "http://a2c2.example.org/cs", "Computing", "CS", "ENG", "UNI"),
    ("bio", None, "Biology", "Bio", "SCI", "UNI"),
    ("art", "http://example.org/art", "Art", "Art", "SCI", "UNI"),
]

PEOPLE = [("ann", "ann@example.org"), ("BOB", None)]

ACCOUNTS = [
    ("alpha", "research", "a2c2 pilot", "1", "0", "ann", "Ann A", "cs", "ENG", "UNI"),
    ("Beta", "class", "Genes, cells", "0", "1", "bob", "Bob B", "bio", "SCI", "UNI"),
    ("gamma", "research", None, "1", "0", "zed", "Zed Z", "cs", "ENG", "UNI"),
]

# job_id, user, account, partition, start, end, hours, department, report name, college
_JOBS = [
    (2, "ann", "alpha", "serial", "2017-07-01 00:00:00", "2017-07-01 01:15:00", "1.25", "cs", "CS", "ENG"),
    (10, "ANN", "ALPHA", "serial", "2018-06-30 22:45:00", "2018-07-01 00:00:00", "1.25", "cs", "CS", "ENG"),
    (3, "ann", "alpha", "serial", "2018-06-30 23:00:00", "2018-07-01 00:00:01", "100", "cs", "CS", "ENG"),
    (4, "ann", "alpha", "serial", "2017-06-30 23:59:59", "2017-07-02 00:00:00", "100", "cs", "CS", "ENG"),
    (5, "ann", "alpha", "gpu", "2017-08-01 00:00:00", "2017-08-01 00:30:00", "0.5", "bio", "Bio", "ENG"),
    (6, "bob", "Beta", "serial", "2017-09-01 00:00:00", "2017-09-01 00:24:00", "0.4", "bio", "Bio", "SCI"),
    (7, "bob", "Beta", None, "2017-09-02 00:00:00", "2017-09-02 00:24:00", "0.4", "bio", "Bio", "SCI"),
    (8, "zed", "gamma", "debug", "2017-10-01 00:00:00", "2017-10-01 01:00:00", None, "cs", "CS", "ENG"),
    (9, "bob", "ghost", "serial", "2017-11-01 00:00:00", "2017-11-01 07:00:00", "7", "gone", "Gone", None),
    (11, "ann", "alpha", "serial", "2017-12-01 00:00:00", None, "100", "cs", "CS", "ENG"),
]


def job_row(job_id, user, account, partition, start, end, hours, dept, dept_name, college,
            mod_ts="2019-01-01 00:00:00", **extra):
    row = {c: None for c in schemas.JOB_COLUMNS}
    row.update(
        job_id=job_id, user_id=user, account=account, partition=partition,
        start_ts=ts(start), end_ts=ts(end), submit_ts=ts(start) or ts("2017-01-01 00:00:00"),
        cpu_hours=None if hours is None else Decimal(hours), department=dept,
        department_report_name=dept_name, college=college, institution="UNI",
        state="COMPLETED", mod_ts=ts(mod_ts),
    )
    row.update(extra)
    return tuple(row[c] for c in schemas.JOB_COLUMNS)


JOBS = [job_row(*r) for r in _JOBS]


def frames(spark, jobs=None, colleges=None):
    return {
        "job_records": spark.createDataFrame(jobs if jobs is not None else JOBS, schemas.JOB_RECORDS),
        "accounts": spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS),
        "people": spark.createDataFrame(PEOPLE, schemas.PEOPLE),
        "departments": spark.createDataFrame(DEPARTMENTS, schemas.DEPARTMENTS),
        "colleges": spark.createDataFrame(colleges if colleges is not None else COLLEGES, schemas.COLLEGES),
    }
