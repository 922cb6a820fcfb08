"""Approximate distinct counts and quantiles for cheap dashboards over long ranges.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): a day's
sketch is a few kilobytes however many accounts it holds, and sketches of
different days merge (``hll_union_agg``), so a 30-day window is the union of
30 daily sketches instead of a re-count of 30 days of rows. With
``lg_config_k = 16`` the relative standard error is about 0.4%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.functions.days import as_date, date_lit, day_list, day_of, n_days, range_filter, small_side

LG_CONFIG_K = 16
# Rank accuracy of percentile_approx: the returned value's rank is within
# n / QUANTILE_ACCURACY of the exact rank.
QUANTILE_ACCURACY = 10_000


def _estimates(spark: SparkSession, sketches: DataFrame, first: dt.date, last: dt.date, name: str) -> DataFrame:
    zero = F.lit(0.0).cast("double")
    est = sketches.select("created_date", F.hll_sketch_estimate("sketch").cast("double").alias(name))
    return day_list(spark, first, last).join(small_side(est, n_days(first, last)), "created_date", "left").select(
        "created_date", F.coalesce(F.col(name), zero).alias(name)
    )


def daily_sketches(df: DataFrame, day, value: str) -> DataFrame:
    """One HLL sketch of the non-NULL ``value`` per day."""
    return df.where(F.col(value).isNotNull()).groupBy(day.alias("created_date")).agg(
        F.hll_sketch_agg(value, LG_CONFIG_K).alias("sketch")
    )


def approx_daily_active_users(spark: SparkSession, login_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated distinct accounts logging in per day."""
    first, last = as_date(first_day), as_date(last_day)
    rows = login_log.where(range_filter("log_time", first, last))
    return _estimates(spark, daily_sketches(rows, day_of("log_time"), "account_idx"), first, last, "accounts_estimate")


def approx_signup_devices(spark: SparkSession, signup_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated distinct non-NULL device keys among each day's signups."""
    first, last = as_date(first_day), as_date(last_day)
    rows = signup_log.where(range_filter("log_time", first, last))
    # Sketches skip empty strings, which are a key like any other here; a null key stays null.
    keys = rows.withColumn("device_key", F.concat(F.lit("k"), "device_key"))
    return _estimates(spark, daily_sketches(keys, day_of("log_time"), "device_key"), first, last, "devices_estimate")


def approx_rolling_mau(
    spark: SparkSession, daily_unique_login: DataFrame, first_day: dt.date, last_day: dt.date, window_days: int = 30
) -> DataFrame:
    """Estimated distinct accounts present in the 30 days ending on each day.

    Each day's sketch is sent to the ``window_days`` days whose window holds
    it and unioned there: the shuffle carries sketches, not accounts.
    """
    first, last = as_date(first_day), as_date(last_day)
    d = F.col("login_date")
    rows = daily_unique_login.where((d >= date_lit(first - dt.timedelta(days=window_days - 1))) & (d <= date_lit(last)))
    per_day = daily_sketches(rows, d, "account_idx")
    spread = per_day.select(
        "created_date", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("offset"), "sketch"
    ).select(F.date_add("created_date", F.col("offset")).alias("target"), "sketch").where((F.col("target") >= date_lit(first)) & (F.col("target") <= date_lit(last)))
    merged = spread.groupBy(F.col("target").alias("created_date")).agg(F.hll_union_agg("sketch").alias("sketch"))
    return _estimates(spark, merged, first, last, "mau_estimate")


def approx_play_time_quantiles(logout_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Exact count and approximate median, 90th and 99th percentile of play time per logout day."""
    rows = logout_log.where(range_filter("log_time", first_day, last_day) & F.col("play_time_sec").isNotNull())
    q = F.percentile_approx("play_time_sec", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy(day_of("log_time").alias("created_date")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select(
        "created_date", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )
