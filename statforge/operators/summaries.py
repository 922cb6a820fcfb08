"""A small summary of each day that answers questions about any range of days without the logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.functions.days import DAY, as_date, date_lit, day_list, day_of, range_filter

#: Sizes of the sketches: counts err by about 0.4 percent, ranks by about 0.3.
ACCOUNTS_LG_K = 16
PLAY_TIME_K = 1000


def day_summaries(
    spark: SparkSession, daily_unique_login: DataFrame, logout_log: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """One row per day: a sketch of the accounts present, one of the play times of its logouts, and their number.

    The sketch of accounts is a sample by hash that also supports
    intersections, which tell how many accounts come back. A day takes at most
    about half a megabyte, however many accounts it has.
    """
    first, last = as_date(first_day), as_date(last_day)
    present = daily_unique_login.where(F.col("login_date").between(date_lit(first), date_lit(last)) & F.col("account_idx").isNotNull())
    accounts = present.groupBy(F.col("login_date").alias("created_date")).agg(
        F.theta_sketch_agg("account_idx", ACCOUNTS_LG_K).alias("accounts")
    )
    played = logout_log.where(range_filter("log_time", first, last) & F.col("play_time_sec").isNotNull())
    play_times = played.groupBy(day_of("log_time").alias("created_date")).agg(
        F.kll_sketch_agg_bigint(F.col("play_time_sec").cast("long"), PLAY_TIME_K).alias("play_times"), F.count(F.lit(1)).alias("logouts")
    )
    days = day_list(spark, first, last)
    return days.join(accounts, "created_date", "left").join(play_times, "created_date", "left")


def weekly_summary(spark: SparkSession, summaries: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Active and retained accounts and play time of every week from ``first_week`` to ``last_week`` (Mondays).

    ``summaries`` are those of :func:`day_summaries`; retained accounts of the
    first week need the days of the week before it, too.
    """
    first, last = as_date(first_week), as_date(last_week)
    day = F.col("created_date")
    weeks = (
        summaries.where(day.between(date_lit(first - 7 * DAY), date_lit(last + 6 * DAY)))
        .groupBy(F.to_date(F.date_trunc("week", day)).alias("week"))
        .agg(
            F.theta_union_agg("accounts", ACCOUNTS_LG_K).alias("accounts"),
            F.kll_merge_agg_bigint("play_times").alias("play_times"), F.sum("logouts").alias("n"),
        )
        .checkpoint()
    )
    before = weeks.select(F.date_add("week", 7).alias("week"), F.col("accounts").alias("accounts_before"))
    wanted = day_list(spark, first, last).where(F.dayofweek("created_date") == 2).select(F.col("created_date").alias("week"))
    estimate = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch).cast("double"), F.lit(0.0))
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("play_times", F.lit(q))).cast("int")
    return wanted.join(weeks, "week", "left").join(before, "week", "left").select(
        "week", estimate("accounts").alias("active_estimate"),
        estimate(F.theta_intersection("accounts", "accounts_before")).alias("retained_estimate"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"),
    )
