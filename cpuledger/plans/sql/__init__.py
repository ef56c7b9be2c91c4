"""Reference SQL for the queries, written join-then-group over the raw tables.

Each ``<name>.sql`` states in plain SQL what the query of the same name returns,
independently of the Spark plan (which aggregates before joining). Tests run
them with DuckDB over the same Parquet tables, registered as views under their
table names, and compare the results.

Placeholders: ``${current_jobs}`` expands to the subquery of current records and
``${current_jobs[name]}`` to that over another source. ``${start}``, ``${end}``,
``${user}`` and other parameters are filled in as SQL literal contents.
"""

from __future__ import annotations

import re
from importlib import resources
from string import Template

from cpuledger.schemas import JOB_COLUMNS

_RANK = ("mod_ts", "end_ts", "cpu_hours")
_INCLUDE = re.compile(r"\$\{sql:([a-z_]+)\}")
_CURRENT = re.compile(r"\$\{current_jobs(?:\[([a-z_]+)\])?\}")


def sql_text(name: str) -> str:
    """The raw text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def current_jobs_sql(source: str = "job_records") -> str:
    """Subquery: the current record per job_id."""
    rest = [c for c in JOB_COLUMNS if c not in _RANK and c != "job_id"]
    order = ", ".join(f'"{c}" DESC NULLS LAST' for c in list(_RANK) + rest)
    return (
        "SELECT * EXCLUDE (_version) FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY {order}) AS _version "
        f"FROM {source}) AS _v WHERE _version = 1"
    )


def reference_sql(name: str, **params: object) -> str:
    """``<name>.sql`` with its parameters and current-jobs subqueries filled in."""
    values = {k: str(v).replace("'", "''") for k, v in params.items()}
    text = _INCLUDE.sub(lambda m: sql_text(m.group(1)).strip(), sql_text(name))
    text = _CURRENT.sub(lambda m: current_jobs_sql(m.group(1) or "job_records"), text)
    return Template(text).substitute(values)
