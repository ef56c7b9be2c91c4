"""The delivered reports: their files hold their rows, and the feed and the current-job table agree."""

from __future__ import annotations

import os

import pytest

from conftest import table_dir

from cpuledger import runs
from cpuledger.functions.text import relabel, render_plain, render_quoted
from cpuledger.plans import export, snapshot

PERIOD = ("2017-07-01", "2018-07-01")


@pytest.mark.parametrize("name", sorted(export.LAYOUTS))
def test_report_file_holds_the_returned_rows(spark, scratch_dir, monkeypatch, name):
    monkeypatch.setattr(runs, "work_dir", lambda spark, job: scratch_dir)
    rows = getattr(runs, name)(spark, table_dir("odd"))
    layout = export.LAYOUTS[name]
    user = runs.LISTED_USER if name == "user_jobs" else None
    with open(os.path.join(scratch_dir, export.report_file_name(name, runs.CLUSTER, user)), encoding="utf-8") as file:
        written = file.read()
    line = render_quoted(rows) if layout.quoted else render_plain(rows)
    body = [r[0] for r in rows.select(relabel(line, runs.LEGACY_TOKEN, runs.NEW_TOKEN)).collect()]
    head = export.preamble(layout, runs.CLUSTER, *PERIOD, user)
    assert written == "".join(f"{text}\n" for text in head + body)
