"""Jobs and streams against values worked out by hand from a few rows."""

from __future__ import annotations

import datetime as dt
import time

from statforge.plans.jobs import refresh_stale_days, segment_stats_job
from statforge.sources.stats_store import read_stats, write_table

from edge_day import DAY, logs
from test_store import RUN1, stored_rows


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_only_stale_days_are_recomputed(spark, workdir):
    write_table(stored_rows(spark), f"{workdir}/stats")
    before = {tuple(r) for r in stored_rows(spark).collect() if r.created_date != DAY}
    stale = spark.createDataFrame([(DAY,)], "created_date date")
    after = refresh_stale_days(spark, logs(spark), f"{workdir}/stats", stale, RUN1).collect()
    assert {tuple(r) for r in after if r.created_date != DAY} == before
    assert next(r.value_int for r in after if r.created_date == DAY and r.type == 16 and r.location == -1) == 4
    none = spark.createDataFrame([], "created_date date")
    assert {tuple(r) for r in refresh_stale_days(spark, logs(spark), f"{workdir}/stats", none, RUN1).collect()} == {tuple(r) for r in after}


def test_breakdowns_are_stored_beside_the_totals(spark, workdir):
    noon, schema = dt.datetime.combine(DAY, dt.time(12)), "log_time timestamp_ntz, account_idx long, location int, app_store int"
    tables = {
        "signup_log": spark.createDataFrame([(noon, 1, 7, 1), (noon, 2, 7, 2)], schema),
        "login_log": spark.createDataFrame([(noon, 1, 7, 1)] * 3 + [(noon, 1, None, 1)], schema),
        "logout_log": spark.createDataFrame([(noon, 1, 7, 1, 60), (noon, 1, 7, 1, None)], f"{schema}, play_time_sec int"),
        "purchase_cash_log": spark.createDataFrame([(noon, 1, 7, 2, 500), (noon, 1, 7, 2, -100)], f"{schema}, real_price long"),
    }
    segment_stats_job(spark, tables, f"{workdir}/stats", DAY, DAY, RUN1)
    stored = {(r.type, r.location, r.app_store): r.value_int if r.value_int is not None else r.value_bigint
              for r in read_stats(spark, f"{workdir}/stats").where("location = 7").collect()}
    found = {k: v for k, v in stored.items() if v}
    assert found[2, 7, 1] == 1 and found[2, 7, 2] == 1 and found[16, 7, 1] == 3
    assert found[12, 7, 1] == 60 and found[5, 7, 2] == 400 and found[4, 7, 2] == 1
