"""Lasting shifts of a world's concurrency against a search of all cuts."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np

from statforge.operators.level_shifts import ccu_level_shifts, cut_levels


def all_cuts(n, shortest, start=0):
    if start == n:
        yield []
    for end in range(start + shortest, n + 1):
        for rest in all_cuts(n, shortest, end):
            yield [start, *rest]


def test_cut_has_the_lowest_cost():
    draw = random.Random(4)
    for n in (13, 14, 20, 24):
        for _ in range(20):
            levels = np.array([draw.choice([10, 50]) * (1 + i * 2 // n) + draw.randint(0, 9) for i in range(n)], float)
            noise = ((levels[1:] - levels[:-1]) ** 2).mean() / 2

            def cost(starts):
                parts = np.split(levels, starts[1:])
                return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * math.log(n) * noise * len(parts), 6)

            want = min(all_cuts(n, 7), key=lambda s: (cost(s), len(s), s)) if n >= 14 else [0]
            assert cut_levels(levels) == want
    assert cut_levels(np.full(40, 7.0)) == [0]


def test_shift_is_dated_per_world(spark):
    start = dt.date(2024, 1, 1)
    rows = [(dt.datetime.combine(start + dt.timedelta(days=d), dt.time(h)), w, (100 if d < 12 or w == 2 else 300) + h + d % 3)
            for w in (1, 2) for d in range(30) if d != 5 for h in (0, 12)]
    rows += [(dt.datetime(2024, 1, 3), 1, None), (dt.datetime(2024, 1, 3), 3, 9)]
    found = ccu_level_shifts(spark.createDataFrame(rows, "ccu_time timestamp_ntz, world_id int, ccu_count int")).collect()
    assert [(r.world_id, r.shift_date) for r in found] == [(1, dt.date(2024, 1, 13))]
    assert abs(found[0].level_before - 107) < 1 and abs(found[0].level_after - 307) < 1
