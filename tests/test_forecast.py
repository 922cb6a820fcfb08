"""Hourly concurrency forecast: exact on built rows, and accurate on a held-out day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from statforge.operators.ccu import ccu_forecast, hourly_means
from statforge.sources.logs import read_log


def test_forecast_on_built_rows(spark):
    day0 = dt.date(2026, 3, 1)
    rows = []
    # World 1: fourteen days at hours 3 and 9; hour 9 has no sample a week before the forecast day.
    for i in range(14):
        d = dt.datetime.combine(day0 + dt.timedelta(days=i), dt.time())
        rows.append((d + dt.timedelta(hours=3), 1, 100 + i))
        rows.append((d + dt.timedelta(hours=3, minutes=30), 1, 300 + i))
        if i != 7:
            rows.append((d + dt.timedelta(hours=9), 1, 50))
    # A NULL count, a repeated sample and a NULL world.
    rows.append((dt.datetime(2026, 3, 14, 3), 1, None))
    rows.append((dt.datetime(2026, 3, 14, 3), 1, 313))
    rows.append((dt.datetime(2026, 3, 14, 5), None, 40))
    df = spark.createDataFrame(rows, "ccu_time timestamp_ntz, world_id int, ccu_count int")
    got = {(r.world_id, r.hour_of_day): r for r in ccu_forecast(df, dt.date(2026, 3, 14)).collect()}

    def hour_mean(i, hour):
        if hour == 3:
            vals = [100 + i, 300 + i] + ([313] if i == 13 else [])
            return sum(vals) / len(vals)
        return 50.0

    recent = range(7, 14)
    before = range(0, 7)
    level = lambda days: sum(
        [hour_mean(i, 3) for i in days] + [50.0 for i in days if i != 7]
    ) / (len(days) + sum(1 for i in days if i != 7))
    trend = level(recent) / level(before)
    assert set(got) == {(1, 3), (1, 9), (None, 5)}
    r3 = got[(1, 3)]
    assert r3.forecast_date == dt.date(2026, 3, 15)
    assert abs(r3.base_ccu - hour_mean(7, 3)) < 1e-9
    assert abs(r3.trend - trend) < 1e-9
    assert abs(r3.forecast_ccu - hour_mean(7, 3) * trend) < 1e-9
    # No sample at 09:00 a week before: the seven-day mean of that hour is the base.
    assert abs(got[(1, 9)].base_ccu - 50.0) < 1e-9
    # The NULL world has no earlier week: trend 1.
    assert got[(None, 5)].trend == 1.0 and got[(None, 5)].forecast_ccu == 40.0


def test_forecast_beats_flat_mean_on_held_out_day(spark, data_dir):
    ccu_log = read_log(spark, os.path.join(data_dir, "sf0.01"), "ccu_log", ["ccu_time", "world_id", "ccu_count"])
    last = ccu_log.agg(F.max(F.to_date("ccu_time"))).first()[0]
    held_out = last
    history_end = held_out - dt.timedelta(days=1)
    forecast = ccu_forecast(ccu_log, history_end)
    actual = hourly_means(ccu_log, held_out, held_out).select("world_id", "hour_of_day", F.col("mean_ccu").alias("actual"))
    flat = hourly_means(ccu_log, held_out - dt.timedelta(days=28), history_end).groupBy("world_id").agg(
        F.avg("mean_ccu").alias("flat")
    )
    scored = forecast.join(actual, ["world_id", "hour_of_day"]).join(flat, "world_id")
    errors = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("forecast_ccu") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat_mae"),
    ).first()
    assert errors.n >= 20
    assert errors.mae < 0.5 * errors.flat_mae
