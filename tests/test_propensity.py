"""Payer propensity: exact early features and labels on built rows, and held-out calibration."""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from statforge.operators import propensity
from statforge.plans import folder_queries

T0 = dt.datetime(2026, 3, 1, 10)


def test_early_behaviour_on_built_rows(spark):
    def h(n):
        return T0 + dt.timedelta(hours=n)

    signups = [(1, T0), (1, h(5)), (2, h(2)), (None, T0)]
    logins = [(1, h(1), 1), (2, h(30), 1), (3, h(50), 1), (4, h(80), 1), (5, h(3), 2), (6, h(-1), 1)]
    logouts = [(1, h(2), 1, 5400), (2, h(73), 1, 99999), (3, h(4), 2, None)]
    characters = [(1, h(1)), (1, h(71)), (2, h(100))]
    purchases = [(1, h(24 * 7 - 1), 1, 100), (2, h(24 * 7 + 3), 2, 100)]
    rows = propensity.early_behaviour(
        spark.createDataFrame(signups, "account_idx bigint, log_time timestamp_ntz"),
        spark.createDataFrame(logins, "log_idx bigint, log_time timestamp_ntz, account_idx bigint"),
        spark.createDataFrame(logouts, "log_idx bigint, log_time timestamp_ntz, account_idx bigint, play_time_sec int"),
        spark.createDataFrame(characters, "account_idx bigint, create_time timestamp_ntz"),
        spark.createDataFrame(purchases, "log_idx bigint, log_time timestamp_ntz, account_idx bigint, real_price bigint"),
    ).collect()
    got = {r.account_idx: r for r in rows}
    assert set(got) == {1, 2}
    a = got[1]  # signed up at T0 (earliest row); logins at 1 h, 30 h, 50 h inside the three days
    assert (a.logins_early, a.days_back, a.play_hours_early, a.characters_early, a.label) == (3, 2, 1.5, 2, 1.0)
    b = got[2]  # signed up at 2 h; its purchase falls after seven days
    assert (b.logins_early, b.days_back, b.play_hours_early, b.characters_early, b.label) == (1, 0, 0.0, 0, 0.0)


def test_held_out_calibration(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    names = ("signup_log", "login_log", "logout_log", "effective_signup_log", "purchase_cash_log")
    logs = folder_queries._full(spark, folder, *names)
    rows = propensity.early_behaviour(*[logs[n] for n in names])
    last = folder_queries.latest_date(logs["signup_log"], "log_time")
    split = dt.datetime.combine(last - dt.timedelta(days=30), dt.time())
    end = dt.datetime.combine(last - dt.timedelta(days=6), dt.time())
    model = propensity.train_propensity_model(rows.where(F.col("signup_time") < F.lit(split)))
    held_out = rows.where((F.col("signup_time") >= F.lit(split)) & (F.col("signup_time") < F.lit(end)))
    scored = propensity.score_propensity(model, held_out)
    got = scored.agg(
        F.avg("purchase_chance").alias("p"), F.avg("label").alias("y"), F.count(F.lit(1)).alias("n")
    ).first()
    assert got.n > 1000
    assert abs(got.p - got.y) < 0.02


def test_query_scores_the_newest_accounts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = folder_queries.payer_propensity(spark, folder).collect()
    last = spark.read.parquet(os.path.join(folder, "signup_log.parquet")).agg(F.max("log_time")).first()[0]
    end = dt.datetime.combine(last.date() + dt.timedelta(days=1), dt.time())
    assert rows and len(rows) == len({r.account_idx for r in rows})
    assert all(end - dt.timedelta(days=7) < r.signup_time < end for r in rows)
    assert all(0.0 <= r.purchase_chance <= 1.0 for r in rows)


def test_rows_of_an_account_are_dealt_out_by_week(spark):
    time = dt.datetime(2024, 5, 1)
    one = lambda names: spark.createDataFrame([(7, time, 60)], f"account_idx long, {names}")
    log, made = one("log_time timestamp_ntz, play_time_sec int"), one("create_time timestamp_ntz, n int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = propensity.early_behaviour(log, log, log, made, log)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"Exchange hashpartitioning\(account_idx#\d+L?, week", plan)
