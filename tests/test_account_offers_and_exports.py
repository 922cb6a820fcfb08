"""Offer prices learned from the past, exported records read back, and accounts played on two devices."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from statforge.operators.shared_play import shared_account_play
from statforge.plans import jobs
from statforge.plans.folder_queries import account_export_job, choose_offer_price_job

CUTOFF = dt.datetime(2026, 3, 1)


def test_offer_chances_tell_buyers_apart(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    offers = {r.offer_idx: r for r in spark.read.parquet(f"{folder}/offer_log.parquet").collect()}
    found = choose_offer_price_job(spark, folder, CUTOFF).collect()
    assert sorted(r.offer_idx for r in found) == sorted(i for i, o in offers.items() if o.offer_time >= CUTOFF)
    assert {r.best_price for r in found} <= {o.price for o in offers.values() if o.offer_time < CUTOFF}
    ranked = sorted(found, key=lambda r: r.buy_chance)
    buyers = wins = 0
    for place, r in enumerate(ranked):
        if offers[r.offer_idx].bought_time is not None:
            wins += place - buyers
            buyers += 1
    assert wins / (buyers * (len(ranked) - buyers)) > 0.8


def test_exported_records_can_be_read_back(spark, workdir):
    # Made-up rows with text that is easily damaged.
    time = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    names = ["  spaced ", "", None, 'quo"te\\', "한글 𝔘\n", "tab\t"]
    rows = {
        "signup_log": ([(1, time, 7, "K")] * 2 + [(2, None, 8, None), (3, time, None, "x")], "log_idx long, log_time timestamp_ntz, account_idx long, device_key string"),
        "effective_signup_log": ([(i, 7, n, time) for i, n in enumerate(names)], "character_idx long, account_idx long, character_name string, create_time timestamp_ntz"),
        "daily_unique_login": ([(time.date(), 7), (time.date(), None)], "login_date date, account_idx long"),
        "offer_log": ([(1, 8, time, 5)], "offer_idx long, account_idx long, offer_time timestamp_ntz, price long"),
    }
    for name in ("login_log", "logout_log", "purchase_cash_log", "withdrawal_log"):
        rows[name] = [], "log_idx long, log_time timestamp_ntz, account_idx long"
    for name, (data, schema) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(f"{workdir}/{name}.parquet")
    out = f"{workdir}/export"
    found = account_export_job(spark, workdir, None, out).collect()
    plain = lambda v: v.isoformat() if isinstance(v, dt.date) else v
    want = []
    for name, (data, schema) in rows.items():
        columns = [c.split()[0] for c in schema.split(", ")]
        for row in (dict(zip(columns, r)) for r in data):
            if row["account_idx"] is not None:
                when = next((row[c] for c in ("log_time", "create_time", "offer_time", "login_date") if c in row))
                when = dt.datetime.combine(when, dt.time()) if type(when) is dt.date else when
                want.append((row["account_idx"], name, when, {c: plain(v) for c, v in row.items()}))
    assert sorted(((r.account_idx, r.table_name, r.event_time, json.loads(r.record)) for r in found), key=repr) == sorted(want, key=repr)
    assert {d for d in os.listdir(out) if "=" in d} == {"account_idx=7", "account_idx=8"}
    assert {r.account_idx for r in account_export_job(spark, workdir, [8], f"{workdir}/one").collect()} == {8}


def test_an_export_that_fails_leaves_no_folder(spark, workdir):
    rows = spark.createDataFrame([(1, 7), (2, 8)], "log_idx long, account_idx long").withColumn("log_time", F.lit(None).cast("timestamp_ntz"))
    broken = rows.withColumn("device_key", F.when(F.col("account_idx") == 8, F.raise_error(F.lit("unreadable"))).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        jobs.account_export_job(spark, {"signup_log": broken}, f"{workdir}/export")
    assert os.listdir(workdir) == []
    jobs.account_export_job(spark, {"signup_log": rows}, f"{workdir}/export")
    with pytest.raises(FileExistsError):
        jobs.account_export_job(spark, {"signup_log": rows}, f"{workdir}/export")


def test_shared_play_counts_each_moment_once(spark):
    at = lambda h, m=0, s=0, day=1: dt.datetime(2024, 5, day, h, m, s)
    rows = [
        (1, "a", at(1), at(4)), (1, "b", at(2), at(3)), (1, "c", at(2, 30), at(3, 30)),  # 2:00 to 3:30
        (1, "d", at(4), at(5)),                                                          # begins as "a" ends
        (2, "a", at(1), at(2)), (2, "a", at(1, 30), at(3)),                              # one device twice
        (3, "a", at(23, 59, 59), at(0, 0, 2, day=2)), (3, "b", at(22), at(0, 0, 1, day=2)),
        (4, "a", at(1), at(9)), (4, "b", at(2), at(2, 10)), (4, "b", at(5), at(5, 10)), (4, "x", at(9), at(10)),
    ]
    found = shared_account_play(spark.createDataFrame(rows, "account_idx long, device_key string, start timestamp_ntz, end timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [(1, 3, at(2), 5400), (3, 2, at(23, 59, 59), 2), (4, 2, at(2), 1200)]


def test_shared_play_moves_its_pieces_once(spark):
    at = lambda h: dt.datetime(2024, 5, 1, h)
    rows = [(1, "a", at(1), at(4)), (1, "b", at(2), at(3))]
    # Sessions stored several times count once.
    sessions = spark.createDataFrame(rows * 3, "account_idx long, device_key string, start timestamp_ntz, end timestamp_ntz")
    found = shared_account_play(sessions)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(account_idx#\d+L?, hour", plan)) == 1
    assert [tuple(r) for r in found.collect()] == [(1, 2, at(2), 3600)]
