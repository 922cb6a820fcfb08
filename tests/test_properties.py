"""Properties of the statistics: range equals single days, monotone totals, brute-force agreement."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from statforge.operators.daily import daily_statistics
from statforge.plans.report import backfill_report, daily_report
from statforge.sources.logs import read_logs

from edge_day import frame

FIRST, LAST = dt.date(2026, 2, 10), dt.date(2026, 2, 16)
OFFSET = dt.timedelta(hours=6)


def key(r):
    return (r.created_date, r.type)


def test_range_equals_one_run_per_day(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.001"))
    ranged = {key(r): tuple(r) for r in backfill_report(spark, logs, FIRST, LAST, OFFSET).collect()}
    single = {}
    d = FIRST
    while d <= LAST:
        now = dt.datetime.combine(d + dt.timedelta(days=1), dt.time()) + OFFSET
        single.update({key(r): tuple(r) for r in daily_report(spark, logs, now).collect()})
        d += dt.timedelta(days=1)
    assert ranged == single


def test_invariants_over_a_range(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.01"))
    rows = daily_statistics(spark, logs, dt.date(2025, 12, 25), dt.date(2026, 4, 3)).orderBy("created_date").collect()
    for prev, cur in zip(rows, rows[1:]):
        assert cur.total_users == prev.total_users + cur.daily_signups
    for r in rows:
        assert r.daily_signup_devices <= r.daily_signups
        assert r.avg_ccu <= r.peak_ccu


def test_results_do_not_depend_on_session_zone_or_partitions(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.001"))
    base = sorted(map(tuple, backfill_report(spark, logs, FIRST, LAST).collect()), key=repr)
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(map(tuple, backfill_report(spark, logs, FIRST, LAST).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
    assert base == other


BASE = dt.datetime(2024, 5, 1)
times = st.integers(min_value=-2 * 86400, max_value=4 * 86400).map(lambda s: BASE + dt.timedelta(seconds=s))
devices = st.sampled_from(["a", "A", "a ", "", None])
counts = st.one_of(st.none(), st.integers(min_value=0, max_value=5))


@settings(max_examples=8, deadline=None)
@given(
    signups=st.lists(st.tuples(st.one_of(st.none(), times), devices), max_size=12),
    samples=st.lists(st.tuples(times, counts), max_size=12),
)
def test_brute_force_agreement(spark, signups, samples):
    first, last = dt.date(2024, 5, 1), dt.date(2024, 5, 3)
    logs = {"signup_log": frame(spark, "signup_log", signups), "ccu_log": frame(spark, "ccu_log", samples)}
    names = ["total_users", "daily_signups", "daily_signup_devices", "avg_ccu", "peak_ccu", "peak_ccu_time"]
    got = {r.created_date: r for r in daily_statistics(spark, logs, first, last, names=names).collect()}
    d = first
    while d <= last:
        start = dt.datetime.combine(d, dt.time())
        end = start + dt.timedelta(days=1)
        day_rows = [s for s in signups if s[0] is not None and start <= s[0] < end]
        r = got[d]
        assert r.total_users == sum(1 for s in signups if s[0] is not None and s[0] < end)
        assert r.daily_signups == len(day_rows)
        assert r.daily_signup_devices == len({s[1] for s in day_rows})
        vals = [(c, t) for t, c in samples if start <= t < end and c is not None]
        if vals:
            peak = max(c for c, _ in vals)
            assert r.avg_ccu == sum(c for c, _ in vals) // len(vals)
            assert r.peak_ccu == peak
            assert r.peak_ccu_time == max(t for c, t in vals if c == peak)
        else:
            assert (r.avg_ccu, r.peak_ccu, r.peak_ccu_time) == (0, 0, start)
        d += dt.timedelta(days=1)
