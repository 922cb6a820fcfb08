"""The sixteen statistics of a hand-built day and its variants."""

from __future__ import annotations

import datetime as dt

import pytest

from statforge.plans.report import backfill_report, daily_report, report_checks, segment_checks, strict_report

from edge_day import DAY, EXPECTED, NOW, logs, t, value

SLOT = {5: "value_bigint", 12: "value_bigint", 13: "value_nvarchar", 14: "value_nvarchar", 8: "value_date"}


def report(spark, **overrides):
    rows = daily_report(spark, logs(spark, **overrides), NOW).collect()
    return {r.type: r for r in rows}


def test_edge_day_values_and_layout(spark):
    rows = report(spark)
    assert sorted(rows) == list(range(1, 17))
    for code, row in rows.items():
        assert row.created_date == DAY
        assert (row.location, row.app_store) == (-1, -1)
        assert value(row) == EXPECTED[code], code
        filled = [s for s in ("value_int", "value_bigint", "value_nvarchar", "value_date") if row[s] is not None]
        assert filled == [SLOT.get(code, "value_int")]


def test_all_tables_empty(spark):
    rows = report(spark, **{n: [] for n in (
        "signup_log", "daily_unique_login", "purchase_cash_log", "ccu_log", "withdrawal_log",
        "logout_log", "login_log", "effective_signup_log")})
    assert len(rows) == 16
    for code, row in rows.items():
        if code == 8:
            assert value(row) == dt.datetime(2024, 2, 29)
        elif code in (13, 14):
            assert value(row) == "0"
        else:
            assert value(row) == 0


def test_ccu_only_null_counts(spark):
    rows = report(spark, ccu_log=[(t(8), None), (t(9), None)])
    assert (value(rows[6]), value(rows[7]), value(rows[8])) == (0, 0, dt.datetime(2024, 2, 29))


def test_ccu_only_zero_counts_takes_latest(spark):
    rows = report(spark, ccu_log=[(t(8), 0), (t(14), 0), (t(11), 0)])
    assert (value(rows[6]), value(rows[7]), value(rows[8])) == (0, 0, t(14))


def test_mean_is_truncated(spark):
    rows = report(spark, ccu_log=[(t(1), 1), (t(2), 2)])
    assert value(rows[6]) == 1


def test_no_presence_leaves_ratio_null_and_is_reported(spark):
    lg = logs(spark, daily_unique_login=[])
    rows = {r.type: r for r in daily_report(spark, lg, NOW).collect()}
    assert value(rows[13]) is None
    checks = report_checks(spark, lg, DAY, DAY, NOW - dt.datetime(2024, 3, 1)).collect()
    assert [(c.type, c.problem) for c in checks] == [(13, "zero_denominator")]
    with pytest.raises(ValueError):
        strict_report(daily_report(spark, lg, NOW))


def test_no_logins(spark):
    lg = logs(spark, login_log=[])
    rows = {r.type: r for r in daily_report(spark, lg, NOW).collect()}
    assert value(rows[13]) == "0"
    assert value(rows[14]) is None
    checks = report_checks(spark, lg, DAY, DAY).collect()
    assert [(c.type, c.problem) for c in checks] == [(14, "zero_denominator")]


def test_tiny_ratio_keeps_two_decimals(spark):
    rows = report(spark, logout_log=[(t(5), 1)])
    assert value(rows[14]) == "0.00"


def test_ratio_overflow_is_null_and_reported(spark):
    lg = logs(spark, logout_log=[(t(5), 24_000_000)])
    rows = {r.type: r for r in daily_report(spark, lg, NOW).collect()}
    assert value(rows[14]) is None
    problems = {(c.type, c.problem) for c in report_checks(spark, lg, DAY, DAY).collect()}
    assert (14, "ratio_overflow") in problems


def test_int32_overflow_reported(spark):
    big = [(t(1), 2_000_000_000), (t(2), 2_000_000_000)]
    problems = {(c.type, c.problem) for c in report_checks(spark, logs(spark, logout_log=big), DAY, DAY).collect()}
    assert (12, "int32_overflow") in problems


def test_missing_now_rejected(spark):
    with pytest.raises(ValueError):
        daily_report(spark, logs(spark), None)


def test_run_offset_must_be_below_a_day(spark):
    with pytest.raises(ValueError):
        backfill_report(spark, logs(spark), DAY, DAY, dt.timedelta(hours=24)).collect()


def test_withdrawals_count_until_run_time(spark):
    at_midnight = report_of_run(spark, dt.datetime(2024, 3, 1))
    assert (value(at_midnight[9]), value(at_midnight[10])) == (1, 1)


def report_of_run(spark, now):
    return {r.type: r for r in daily_report(spark, logs(spark), now).collect()}


def test_segment_checks_flag_values_beyond_32_bits(spark):
    big = 2147483647
    rows = spark.createDataFrame(
        [
            (DAY, 2, 1, 1, big),  # at the limit: storable
            (DAY, 2, 1, 2, big + 1),
            (DAY, 5, -1, -1, big + 1),  # revenue is 64-bit in the layout
            (DAY, 12, None, 3, big + 5),  # play time, NULL location
            (DAY, 16, -1, -1, None),
        ],
        "created_date date, type int, location int, app_store int, value bigint",
    )
    got = sorted((r.type, r.location, r.app_store, r.problem) for r in segment_checks(rows).collect())
    assert got == [(2, 1, 2, "int32_overflow"), (12, None, 3, "int32_overflow")]
