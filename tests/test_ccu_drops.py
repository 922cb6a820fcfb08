"""Alerts on lost players follow late samples, repeated counts and restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

from statforge.schemas import LOG_SCHEMAS
from statforge.streaming.ccu_drops import stream_ccu_drops, with_count_before

T = dt.datetime(2024, 7, 1, 23, 30)
MINUTE = dt.timedelta(minutes=1)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LOG_SCHEMAS["ccu_log"]).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(0.05)


def test_late_samples_add_change_and_withdraw_alerts(spark, workdir):
    src, sink, ckpt = (os.path.join(workdir, x) for x in ("src", "sink", "ckpt"))

    def alerts():
        return sorted(tuple(r) for r in stream_ccu_drops(spark, src, sink, ckpt).collect())

    after = T + 50 * MINUTE  # on the next day
    _land(spark, src, [
        (T, 1, 100), (after, 1, 79), (T, 2, 100), (after, 2, 80), (T, 3, 100), (T + 61 * MINUTE, 3, 1), (after, 1, None),
        (None, 1, 5),
    ])
    assert alerts() == [(1, after, 100, 79)]
    # World 1 fell in two smaller steps after all; world 2 was fuller than first told; world 3 has the sample between.
    _land(spark, src, [(T + 20 * MINUTE, 1, 90), (T, 2, 101), (T, 2, 7), (T + 30 * MINUTE, 3, 100)])
    late = [(2, after, 101, 80), (3, T + 61 * MINUTE, 100, 1)]
    assert alerts() == late
    assert alerts() == late


def test_count_before_equals_plain_search(spark):
    draw = random.Random(5)
    for gap in (dt.timedelta(hours=1), dt.timedelta(days=3)):
        times = {(w, T + draw.randrange(20_000) * MINUTE) for w in (1, 2) for _ in range(300)}
        rows = [(t, w, draw.randrange(50)) for w, t in times]
        found = with_count_before(spark.createDataFrame(rows, LOG_SCHEMAS["ccu_log"]), gap).collect()
        want = []
        for t, w, n in rows:
            earlier = max(((t2, n2) for t2, w2, n2 in rows if w2 == w and t - gap <= t2 < t), default=(None, None))
            want.append((t, w, n, earlier[1]))
        assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
