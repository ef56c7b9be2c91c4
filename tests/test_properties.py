"""Laws the reports obey, checked on generated job records (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixture_rows import frames, job_row

from cpuledger.operators.aggregates import sum_hours_by_key, sum_hours_by_key_partition
from cpuledger.operators.filters import filter_period

BASE = dt.datetime(2017, 6, 1)

job = st.tuples(
    st.integers(1, 40),                                  # job id (repeats make versions)
    st.sampled_from(["ann", "ANN ", "bob", None]),
    st.sampled_from(["alpha", "Beta", "ghost", None]),
    st.sampled_from(["serial", "Serial ", "gpu", None]),
    st.integers(0, 24 * 60 * 500),                       # start, minutes after BASE
    st.integers(-30, 24 * 60 * 40),                      # length in minutes (some negative)
    st.one_of(st.none(), st.decimals(Decimal("-1"), Decimal("50"), places=4)),
    st.sampled_from(["cs", "bio", "gone", None]),
    st.sampled_from(["ENG", "sci ", None]),
    st.integers(0, 3),                                   # version number
)


def rows_from(draw):
    out = []
    for jid, user, acct, part, start, length, hours, dept, college, version in draw:
        s = BASE + dt.timedelta(minutes=start)
        e = s + dt.timedelta(minutes=length)
        out.append(job_row(jid, user, acct, part, s.isoformat(sep=" "), e.isoformat(sep=" "),
                           None if hours is None else str(hours), dept, dept.upper() if dept else None,
                           college, mod_ts=(e + dt.timedelta(minutes=version)).isoformat(sep=" ")))
    return out


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(job, min_size=1, max_size=40))
def test_queue_split_adds_up_before_rounding(spark, draw):
    t = frames(spark, jobs=rows_from(draw))
    by_key = {r.key_value: r.cpu_hours for r in sum_hours_by_key(t["job_records"], "college").collect()}
    split = {}
    for r in sum_hours_by_key_partition(t["job_records"], "college").collect():
        if r.cpu_hours is not None:
            split[r.key_value] = split.get(r.key_value, 0) + r.cpu_hours
    for k, v in by_key.items():
        assert (v or 0) == split.get(k, 0)


@SETTINGS
@given(st.lists(job, min_size=1, max_size=40))
def test_wider_period_never_loses_a_record(spark, draw):
    t = frames(spark, jobs=rows_from(draw))
    narrow = {tuple(r) for r in filter_period(t["job_records"], "2017-08-01", "2017-12-01").collect()}
    wide = {tuple(r) for r in filter_period(t["job_records"], "2017-07-01", "2018-01-01").collect()}
    assert narrow <= wide


@SETTINGS
@given(st.lists(job, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_current_jobs_do_not_depend_on_feed_order(spark, draw, rnd):
    from cpuledger.operators.current import current_jobs

    rows = rows_from(draw)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = frames(spark, jobs=rows)["job_records"]
    b = frames(spark, jobs=shuffled + shuffled[:3])["job_records"].repartition(4)
    assert sorted(map(repr, current_jobs(a).collect())) == sorted(map(repr, current_jobs(b).collect()))
