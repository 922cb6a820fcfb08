"""Sketch-based estimates stay within their promised error of the exact answers."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from statforge.functions.days import day_of
from statforge.plans import folder_queries as fq
from statforge.sources.logs import read_log


def test_daily_active_estimate_within_two_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    est = {r.created_date: r.accounts_estimate for r in fq.approx_daily_active_users(spark, folder).collect()}
    exact = {
        r.d: r.n for r in read_log(spark, folder, "login_log", ["log_time", "account_idx"])
        .where(F.col("log_time").isNotNull())
        .groupBy(day_of("log_time").alias("d")).agg(F.count_distinct("account_idx").alias("n")).collect()
    }
    for d, e in est.items():
        n = exact.get(d, 0)
        assert (e == 0) == (n == 0)
        if n:
            assert abs(e - n) <= 0.02 * n, (d, e, n)


def test_rolling_mau_estimate_within_two_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    est = {r.created_date: r.mau_estimate for r in fq.approx_rolling_mau(spark, folder).collect()}
    exact = {r.created_date: r.mau for r in fq.rolling_active_users(spark, folder).collect()}
    for d, e in est.items():
        assert abs(e - exact[d]) <= 0.02 * max(exact[d], 1), (d, e, exact[d])


def test_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.created_date: r for r in fq.approx_play_time_quantiles(spark, folder).collect()}
    rows = read_log(spark, folder, "logout_log", ["log_time", "play_time_sec"]).where(
        F.col("log_time").isNotNull() & F.col("play_time_sec").isNotNull()
    ).groupBy(day_of("log_time").alias("d")).agg(F.sort_array(F.collect_list("play_time_sec")).alias("v")).collect()
    for r in rows:
        values, n = r.v, len(r.v)
        g = got[r.d]
        assert g.n == n
        for q, p in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
