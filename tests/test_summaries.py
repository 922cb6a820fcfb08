"""Weekly answers from day summaries within their error bounds of the exact ones."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from statforge.plans.folder_queries import period_summaries_job


def test_weeks_from_stored_summaries(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    present, played = defaultdict(set), defaultdict(list)
    for r in spark.read.parquet(f"{folder}/daily_unique_login.parquet").where("account_idx is not null").distinct().collect():
        present[monday(r.login_date)].add(r.account_idx)
    for r in spark.read.parquet(f"{folder}/logout_log.parquet").where("log_time is not null and play_time_sec is not null").select(
        "log_time", "play_time_sec"
    ).collect():
        played[monday(r.log_time.date())].append(r.play_time_sec)
    found = period_summaries_job(spark, folder).collect()
    weeks = sorted({*present, *played})
    assert [r.week for r in sorted(found)] == [weeks[0] + dt.timedelta(weeks=i) for i in range((weeks[-1] - weeks[0]).days // 7 + 1)]
    for r in found:
        now, before, times = present[r.week], present[r.week - dt.timedelta(days=7)], sorted(played[r.week])
        assert abs(r.active_estimate - len(now)) <= 0.02 * len(now)
        assert abs(r.retained_estimate - len(now & before)) <= 0.02 * len(now | before)
        assert r.n == len(times)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            if not times:
                assert value is None
                continue
            ranks = [i for i, t in enumerate(times, 1) if t == value]
            assert ranks and ranks[0] - 0.01 * r.n <= math.ceil(q * r.n) <= ranks[-1] + 0.01 * r.n
