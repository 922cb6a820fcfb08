"""The statistics table follows the log streams, and a late row recomputes only what it changes."""

from __future__ import annotations

import datetime as dt
import os
import time

from statforge.plans.jobs import backfill_stats_job
from statforge.schemas import GAME_STAT_SCHEMA, LOG_NAMES, LOG_SCHEMAS
from statforge.sources.logs import read_logs
from statforge.sources.stats_store import write_table
from statforge.streaming import stats_refresh

FIRST, LAST = dt.date(2024, 6, 1), dt.date(2024, 6, 5)


def _noon(day):
    return dt.datetime(2024, 6, day, 12)


def _table(df):
    return sorted((tuple(r)[:-1] for r in df.collect()), key=repr)


def test_late_rows_recompute_only_their_days(spark, workdir, monkeypatch):
    source, landing, stats, plain, ckpt = (os.path.join(workdir, x) for x in ("logs", "landing", "stats", "plain", "ckpt"))
    for path in (stats, plain):
        write_table(spark.createDataFrame([(FIRST, 5, None, 1, None, None, 7, 1, None)], GAME_STAT_SCHEMA), path)

    def arrive(**rows):
        for name in LOG_NAMES:
            if rows.get(name) or not os.path.exists(f"{source}/{name}.parquet"):
                frame = spark.createDataFrame(rows.get(name, []), LOG_SCHEMAS[name])
                frame.coalesce(1).write.mode("append").parquet(f"{source}/{name}.parquet")
        time.sleep(0.05)

    changed = []
    store = stats_refresh.store_incoming

    def seen(session, path, incoming, *rest):
        changed.append({(r.created_date.day, r.type) for r in incoming.select("created_date", "type").collect()})
        return store(session, path, incoming, *rest)

    monkeypatch.setattr(stats_refresh, "store_incoming", seen)

    def refreshed():
        return _table(stats_refresh.stats_stream_refresh(spark, source, landing, stats, ckpt, FIRST, LAST))

    signup = lambda i, t: (i, t, t, i, f"device {i}", 1, 1)
    login = lambda i, t: (i, t, t, 1, 1, 1, "1.0", "device 1")
    all_types = lambda *days: {(d, k) for d in days for k in range(1, 17)}
    arrive(signup_log=[signup(1, _noon(1)), signup(2, _noon(4))], login_log=[login(1, _noon(2)), login(2, None)])
    refreshed()
    arrive(login_log=[login(3, _noon(2)), login(4, _noon(4)), login(5, _noon(20))])
    refreshed()
    arrive(signup_log=[signup(3, _noon(3))])
    refreshed()
    arrive(signup_log=[signup(4, dt.datetime(2023, 1, 1))])
    found = refreshed()
    assert changed == [
        all_types(1, 2, 3, 4, 5), all_types(2, 4), all_types(3) | {(4, 1), (5, 1)}, {(d, 1) for d in range(1, 6)},
    ]
    assert found == _table(backfill_stats_job(spark, read_logs(spark, source), plain, FIRST, LAST))
