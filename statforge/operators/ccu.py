"""Concurrency samples: per-world days, hour-of-day profile, peak samples and sampling gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statforge.functions.days import day_of, n_days, range_filter, small_side
from statforge.operators.daily import ccu_aggregate, ccu_values


def ccu_by_world_daily(ccu_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Samples, truncated mean, peak and latest peak time per world and day with samples."""
    agg = ccu_aggregate(ccu_log, first_day, last_day, by=["world_id"])
    vals = ccu_values()
    return agg.select(
        "created_date", "world_id", "samples",
        vals["avg_ccu"].alias("avg_ccu"), vals["peak_ccu"].alias("peak_ccu"),
        vals["peak_ccu_time"].alias("peak_ccu_time"),
    )


def ccu_hourly_profile(ccu_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Samples, mean and largest count per hour of day over the range, all worlds and days pooled."""
    return (
        ccu_log.where(range_filter("ccu_time", first_day, last_day) & F.col("ccu_count").isNotNull())
        .groupBy(F.hour("ccu_time").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.avg("ccu_count").alias("mean_ccu"),
            F.max("ccu_count").cast("long").alias("max_ccu"),
        )
    )


def peak_ccu_samples(ccu_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every sample that reaches its day's peak, all worlds pooled, repeats as stored.

    The per-day peaks (one row per day) are broadcast back to the samples.
    """
    rows = ccu_log.where(range_filter("ccu_time", first_day, last_day)).withColumn(
        "created_date", day_of("ccu_time")
    )
    peaks = rows.groupBy("created_date").agg(F.max("ccu_count").alias("ccu_count"))
    return rows.join(
        small_side(peaks.where(F.col("ccu_count").isNotNull()), n_days(first_day, last_day)),
        ["created_date", "ccu_count"], "inner",
    ).select("created_date", "ccu_time", "world_id", "ccu_count")


def ccu_sample_gaps(ccu_log: DataFrame, max_gap: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Periods longer than ``max_gap`` in which a world reported no sample.

    Consecutive distinct sample times are compared within (world, day), and
    the last time of each day with the first of the world's next day with
    samples, so no window ever holds more than one world-day of samples.
    """
    gap_us = int(max_gap.total_seconds() * 1_000_000)
    times = ccu_log.where(F.col("ccu_time").isNotNull() & F.col("world_id").isNotNull()).select(
        "world_id", "ccu_time"
    ).distinct().withColumn("day", day_of("ccu_time"))
    within_w = Window.partitionBy("world_id", "day").orderBy("ccu_time")
    inside = times.select(
        "world_id",
        F.lag("ccu_time").over(within_w).alias("gap_start"),
        F.col("ccu_time").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    bounds = times.groupBy("world_id", "day").agg(
        F.min("ccu_time").alias("first_t"), F.max("ccu_time").alias("last_t")
    )
    across_w = Window.partitionBy("world_id").orderBy("day")
    across = bounds.select(
        "world_id",
        F.lag("last_t").over(across_w).alias("gap_start"),
        F.col("first_t").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    micros = F.expr("timestampdiff(MICROSECOND, gap_start, gap_end)")
    return inside.unionByName(across).where(micros > gap_us).select(
        "world_id", "gap_start", "gap_end", F.expr("timestampdiff(MINUTE, gap_start, gap_end)").cast("long").alias("gap_minutes")
    )


def hourly_means(ccu_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Mean of the non-NULL samples per world, day and hour of day: ``world_id, day, hour_of_day, mean_ccu``."""
    return (
        ccu_log.where(range_filter("ccu_time", first_day, last_day) & F.col("ccu_count").isNotNull())
        .groupBy("world_id", day_of("ccu_time").alias("day"), F.hour("ccu_time").alias("hour_of_day"))
        .agg(F.avg("ccu_count").alias("mean_ccu"))
    )


def ccu_forecast(ccu_log: DataFrame, last_day: dt.date) -> DataFrame:
    """Hourly concurrency per world forecast for the day after ``last_day``.

    Concurrency follows a weekly cycle and drifts slowly, so each hour's
    forecast is the same hour one week before the forecast day (its mean
    sample), scaled by the world's trend: the mean hourly level of the last
    seven days over that of the seven days before them. When that hour has
    no samples a week before, the mean of the same hour over the last seven
    days is the base; without a usable earlier week the trend is 1. Hours
    with no samples in the last seven days get no forecast.

    Only the last fourteen days are read (the range is pushed into the
    scan), once: one partial aggregate per world, day and hour, then one per
    world and hour from which both the hourly bases and the world levels are
    derived, so no world's samples meet in one task.
    Returns ``forecast_date, world_id, hour_of_day, base_ccu, trend, forecast_ccu``.
    """
    last = last_day
    target = last + dt.timedelta(days=1)
    week_ago = target - dt.timedelta(days=7)
    recent_first = last - dt.timedelta(days=6)
    hourly = hourly_means(ccu_log, last - dt.timedelta(days=13), last)
    recent = F.col("day") >= F.lit(recent_first)
    # One aggregate per world and hour feeds both the hourly bases and the
    # world levels, so the fourteen days are scanned once.
    per_hour = hourly.groupBy("world_id", "hour_of_day").agg(
        F.sum(F.when(recent, F.col("mean_ccu"))).alias("rs"),
        F.count(F.when(recent, F.col("mean_ccu"))).alias("rn"),
        F.sum(F.when(~recent, F.col("mean_ccu"))).alias("bs"),
        F.count(F.when(~recent, F.col("mean_ccu"))).alias("bn"),
        F.avg(F.when(F.col("day") == F.lit(week_ago), F.col("mean_ccu"))).alias("week_ago"),
    )
    same_hour = per_hour.where(F.col("rn") > 0).select(
        "world_id", "hour_of_day", (F.col("rs") / F.col("rn")).alias("week_mean"), "week_ago"
    ).alias("s")
    levels = per_hour.groupBy("world_id").agg(
        F.sum("rs").alias("rs"), F.sum("rn").alias("rn"), F.sum("bs").alias("bs"), F.sum("bn").alias("bn")
    ).select(
        "world_id",
        F.when(F.col("rn") > 0, F.col("rs") / F.col("rn")).alias("level_recent"),
        F.when(F.col("bn") > 0, F.col("bs") / F.col("bn")).alias("level_before"),
    ).alias("o")
    trend = F.when(F.col("level_before") > 0, F.col("level_recent") / F.col("level_before")).otherwise(F.lit(1.0))
    base = F.coalesce(F.col("week_ago"), F.col("week_mean"))
    return (
        same_hour.join(levels, F.col("s.world_id").eqNullSafe(F.col("o.world_id")), "left")
        .select(
            F.lit(target).alias("forecast_date"),
            F.col("s.world_id").alias("world_id"),
            "hour_of_day",
            base.alias("base_ccu"),
            trend.alias("trend"),
        )
        .withColumn("forecast_ccu", F.col("base_ccu") * F.col("trend"))
    )
