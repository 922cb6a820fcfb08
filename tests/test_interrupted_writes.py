"""Jobs killed in the middle of a write, late rows after a finished backfill, and clocks that run ahead."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from statforge.operators.approx import approx_signup_devices
from statforge.plans import folder_queries
from statforge.plans.jobs import backfill_resume, dedupe_logs, store_incoming
from statforge.plans.report import daily_report
from statforge.schemas import GAME_STAT_SCHEMA
from statforge.sources import partitioned
from statforge.sources.stats_store import read_stats, write_table

from edge_day import DAY, NOW, logs
from test_store import RUN1, stored_rows


class Killed(Exception):
    pass


@pytest.fixture()
def killed_after_delete(monkeypatch):
    """The next write deletes its old partitions and then dies, as a killed job may."""

    def die(spark, write, path):
        for row in spark.read.parquet(write["folder"]).select(write["partition"]).distinct().collect():
            shutil.rmtree(f"{path}/{write['partition']}={row[0]}", ignore_errors=True)
        raise Killed

    monkeypatch.setattr(partitioned, "_overwrite", die)
    return monkeypatch


def same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_killed_merge_loses_no_stored_row(spark, workdir, killed_after_delete):
    path, whole = f"{workdir}/stats", f"{workdir}/whole"
    for p in (path, whole):
        write_table(stored_rows(spark), p)
    incoming = daily_report(spark, logs(spark), NOW)
    with pytest.raises(Killed):
        store_incoming(spark, path, incoming, RUN1)
    # The killed write deleted the day, yet readers still find it whole, as often as they look.
    killed_after_delete.undo()
    merged = store_incoming(spark, whole, incoming, RUN1)
    for _ in range(2):
        assert same(read_stats(spark, path), merged)
    again = store_incoming(spark, path, incoming, RUN1)
    assert again.count() == 16 + 3
    assert same(again, merged)


def test_stored_table_without_files_is_empty(spark, workdir):
    spark.createDataFrame([], GAME_STAT_SCHEMA).write.partitionBy("created_date").parquet(f"{workdir}/t")
    assert read_stats(spark, f"{workdir}/t").count() == 0


def test_backfill_counts_rows_that_arrive_after_it_completed(spark, workdir):
    args = (f"{workdir}/stats", f"{workdir}/progress", DAY, DAY)
    day = logs(spark)
    logins = lambda stats: stats.where("type = 16").first().value_int
    assert logins(backfill_resume(spark, day, *args)) == 4
    late = spark.createDataFrame([(dt.datetime.combine(DAY, dt.time(5)),)], day["login_log"].select("log_time").schema)
    day["login_log"] = day["login_log"].unionByName(late, allowMissingColumns=True)
    assert logins(backfill_resume(spark, day, *args)) == 5


def test_clock_that_runs_ahead_does_not_move_the_measured_day(spark, workdir):
    day = logs(spark)
    ahead = spark.createDataFrame([(dt.datetime(2024, 6, 1),)], day["login_log"].select("log_time").schema)
    day["login_log"] = day["login_log"].unionByName(ahead, allowMissingColumns=True)
    next_day = spark.createDataFrame([(dt.date(2024, 3, 1), 1)], day["daily_unique_login"].schema)
    day["daily_unique_login"] = day["daily_unique_login"].unionByName(next_day)
    for name, log in day.items():
        log.write.parquet(f"{workdir}/{name}.parquet")
    got = {r.type: r for r in folder_queries.daily_report(spark, workdir).collect()}
    assert got[16].created_date == DAY and got[16].value_int == 4
    earlier = folder_queries.daily_report(spark, workdir, dt.datetime(2024, 2, 29, 6)).first()
    assert earlier.created_date == dt.date(2024, 2, 28)


def test_device_estimate_counts_the_empty_key(spark):
    time = dt.datetime(2024, 2, 29, 1)
    rows = spark.createDataFrame([(time, k) for k in ("", "a", "A", None, "")], "log_time timestamp_ntz, device_key string")
    assert round(approx_signup_devices(spark, rows, DAY, DAY).first().devices_estimate) == 3


def test_clean_log_copies_keep_every_column(spark, workdir):
    log = spark.createDataFrame(
        [(1, dt.datetime(2024, 2, 29), "2.0"), (1, dt.datetime(2024, 2, 29), "2.0"), (2, None, None)],
        "log_idx long, log_time timestamp_ntz, client_version string",
    )
    counts = dedupe_logs(spark, {"login_log": log}, workdir).first()
    assert (counts.rows_in, counts.rows_out, counts.removed) == (3, 2, 1)
    assert set(log.columns) <= set(spark.read.parquet(f"{workdir}/login_log").columns)
