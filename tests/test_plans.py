"""Physical plans: one pruned, filtered scan per log and no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import os
import re
from statforge.plans import folder_queries
from statforge.plans.report import backfill_report, report_distortion
from statforge.schemas import LOG_NAMES, REQUIRED
from statforge.sources.logs import read_log, read_logs


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_report_scans_each_log_once_with_pushed_filters(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.001"))
    df = backfill_report(spark, logs, dt.date(2026, 1, 1), dt.date(2026, 1, 31), dt.timedelta(hours=6))
    text = plan_text(df)
    scans = re.findall(r"FileScan parquet [^\n]*", text)
    assert len(scans) == 8
    for name in ("signup_log", "login_log", "purchase_cash_log", "ccu_log", "withdrawal_log",
                 "logout_log", "effective_signup_log", "daily_unique_login"):
        assert sum(f"/{name}.parquet" in s for s in scans) == 1, name
    for s in scans:
        pushed = re.search(r"PushedFilters: \[([^\]]*)\]", s).group(1)
        assert "LessThan" in pushed, s
        if "/signup_log.parquet" not in s:
            assert "GreaterThanOrEqual" in pushed, s
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    logs = read_logs(spark, os.path.join(data_dir, "sf0.001"), ["login_log"])
    from statforge.operators.daily import metric

    df = metric(spark, logs, "daily_sessions", dt.date(2026, 1, 1), dt.date(2026, 1, 2))
    scans = re.findall(r"FileScan parquet [^\n]*", plan_text(df))
    assert len(scans) == 1
    assert "ReadSchema: struct<log_time:timestamp_ntz>" in scans[0]


def test_distortion_filters_each_log_before_copies_are_removed(spark, data_dir):
    folder, named = os.path.join(data_dir, "sf0.001"), ("daily_unique_login", "effective_signup_log")
    logs = {
        n: read_log(spark, folder, n, [*REQUIRED[n], *([] if n in named else ["log_idx"])]) for n in LOG_NAMES if n != "ccu_log"
    }
    df = report_distortion(spark, logs, dt.date(2026, 1, 5), dt.date(2026, 1, 5))
    scans = re.findall(r"FileScan parquet [^\n]*", plan_text(df))
    assert len(scans) == 14
    for s in scans:
        pushed = re.search(r"PushedFilters: \[([^\]]*)\]", s).group(1)
        assert "LessThan" in pushed and ("/signup_log.parquet" in s or "GreaterThanOrEqual" in pushed), s


def test_given_days_are_reported_without_looking_for_the_range(spark, data_dir, monkeypatch):
    folder, days = os.path.join(data_dir, "sf0.001"), (dt.date(2026, 2, 3), dt.date(2026, 2, 9))
    names = ("daily_revenue", "backfill_report", "rolling_active_users", "monetization_daily", "segment_daily_report", "ccu_from_sessions")
    inside = lambda df: sorted((tuple(r) for r in df.where(df["created_date"].between(*days)).collect()), key=repr)
    want = {n: inside(getattr(folder_queries, n)(spark, folder)) for n in names}
    monkeypatch.setattr(folder_queries, "data_span", None)
    for name in names:
        assert sorted(map(tuple, getattr(folder_queries, name)(spark, folder, days=days).collect()), key=repr) == want[name], name
