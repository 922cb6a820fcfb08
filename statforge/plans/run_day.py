"""The steps of one daily run, each exposed on its own over a folder of logs.

The run is the one at 06:00 on the latest logged date: it measures the day
``[S, E)`` before that date and counts closures up to the run time ``now``.
Each function returns what one step of the report computes from the logs,
so a step can be inspected or checked separately from the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.catalog import RATIO_MAX_HUNDREDTHS
from statforge.functions.days import (
    before_cutoff,
    date_lit,
    day_bounds,
    day_floor_text,
    in_window,
    previous_day,
    refresh_stamp,
    text_to_timestamp,
)
from statforge.functions.expressions import count_groups, hundredths_text, int_mean, null_default, ratio_hundredths, widen
from statforge.functions.expressions import case_guard as guard
from statforge.operators.daily import LOG_OF_SOURCE, daily_statistics
from statforge.plans import report as report_plans
from statforge.plans.spans import data_span, latest_date
from statforge.sources.logs import read_log, read_logs

RUN_TIME = dt.timedelta(hours=6)


def run_of(spark: SparkSession, folder: str) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    """``(S, E, now)`` of the 06:00 run on the latest date of the presence table.

    That table is dated by the process that fills it. The logs carry the
    players' clocks, and one that runs ahead would move the run to a day that
    has hardly begun.
    """
    last = latest_date(read_log(spark, folder, "daily_unique_login"), "login_date")
    now = dt.datetime.combine(last, dt.time()) + RUN_TIME
    start, end = day_bounds(now)
    return start, end, now


def filter_day_window(spark: SparkSession, folder: str) -> DataFrame:
    """Login rows of the measured day, ``S <= log_time < E``."""
    start, end, _ = run_of(spark, folder)
    return read_log(spark, folder, "login_log", ["log_idx", "log_time", "account_idx"]).where(
        in_window("log_time", start, end)
    )


def filter_before_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Signup rows of all history before the end of the measured day."""
    _, end, _ = run_of(spark, folder)
    return read_log(spark, folder, "signup_log", ["log_idx", "log_time", "account_idx", "device_key"]).where(
        before_cutoff("log_time", end)
    )


def filter_through_now(spark: SparkSession, folder: str) -> DataFrame:
    """Closure-log rows from the start of the measured day up to the run time."""
    start, _, now = run_of(spark, folder)
    return read_log(spark, folder, "withdrawal_log", ["log_idx", "log_time", "account_idx", "log_type"]).where(
        in_window("log_time", start, now)
    )


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Presence rows whose date equals the measured day."""
    start, _, _ = run_of(spark, folder)
    return read_log(spark, folder, "daily_unique_login").where(F.col("login_date") == date_lit(start.date()))


def agg_count(spark: SparkSession, folder: str) -> DataFrame:
    """Login rows of the measured day, as one count."""
    return filter_day_window(spark, folder).agg(F.count(F.lit(1)).alias("value"))


def agg_distinct_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts present on the measured day, a NULL account being one group."""
    return filter_equals(spark, folder).agg(count_groups("account_idx").alias("value"))


def agg_grouped_count(spark: SparkSession, folder: str) -> DataFrame:
    """Signup rows per device key on the measured day."""
    start, end, _ = run_of(spark, folder)
    return (
        read_log(spark, folder, "signup_log")
        .where(in_window("log_time", start, end))
        .groupBy("device_key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def agg_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of the measured day, NULL prices skipped, 0 when none."""
    start, end, _ = run_of(spark, folder)
    rows = read_log(spark, folder, "purchase_cash_log").where(in_window("log_time", start, end))
    return rows.agg(F.coalesce(F.sum(F.col("real_price").cast("long")), F.lit(0).cast("long")).alias("value"))


def agg_int_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Truncated mean of the measured day's non-NULL concurrency samples, 0 when none."""
    start, end, _ = run_of(spark, folder)
    rows = read_log(spark, folder, "ccu_log").where(in_window("ccu_time", start, end))
    return rows.agg(F.sum("ccu_count").alias("total"), F.count("ccu_count").alias("n")).select(
        F.coalesce(int_mean("total", "n"), F.lit(0).cast("long")).alias("value")
    )


def agg_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest concurrency sample and latest sample time of the measured day."""
    start, end, _ = run_of(spark, folder)
    rows = read_log(spark, folder, "ccu_log").where(in_window("ccu_time", start, end))
    return rows.agg(F.max("ccu_count").cast("long").alias("max_count"), F.max("ccu_time").alias("max_time"))


def join_back_on_max(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of the measured day that equal its peak, found by joining the rows to their maximum."""
    start, end, _ = run_of(spark, folder)
    rows = read_log(spark, folder, "ccu_log", ["ccu_time", "world_id", "ccu_count"]).where(
        in_window("ccu_time", start, end)
    )
    peak = rows.agg(F.max("ccu_count").alias("ccu_count"))
    return rows.join(F.broadcast(peak), "ccu_count", "inner").select("ccu_time", "world_id", "ccu_count")


def join_aggregates_on_day(spark: SparkSession, folder: str) -> DataFrame:
    """Login rows and active accounts of every logged day, two per-day aggregates joined on the day."""
    logs = read_logs(spark, folder, [LOG_OF_SOURCE["login"], LOG_OF_SOURCE["presence"]])
    first, last = data_span(logs)
    return daily_statistics(spark, logs, first, last, names=["daily_sessions", "daily_active_users"]).select(
        "created_date", F.col("daily_sessions").alias("logins"), F.col("daily_active_users").alias("dau")
    )


def scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """One row whose value is a subquery in the select list: signup rows before the end of the measured day."""
    before = filter_before_cutoff(spark, folder).agg(F.count(F.lit(1)))
    return spark.range(1).select(before.scalar().alias("value"))


def project_stat_row(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of every logged day as stored statistic rows (type 5, totals)."""
    logs = read_logs(spark, folder, [LOG_OF_SOURCE["purchase"]])
    first, last = data_span(logs)
    values = daily_statistics(spark, logs, first, last, names=["daily_revenue"]).select(
        "created_date", F.col("daily_revenue").alias("value")
    )
    return report_plans.project_stat_row(values, 5)


def fn_decimal_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Login rows per active account of every logged day as ``DECIMAL(7,2)``, exactly rounded.

    NULL where there are no active accounts or the ratio does not fit.
    """
    days = join_aggregates_on_day(spark, folder)
    h = ratio_hundredths("logins", "dau")
    fits = F.abs(h) <= RATIO_MAX_HUNDREDTHS
    ratio = F.when(fits, (h.cast("decimal(20,0)") / F.lit(100)).cast("decimal(7,2)"))
    return days.select("created_date", ratio.alias("ratio"))


def fn_decimal_to_text(spark: SparkSession, folder: str) -> DataFrame:
    """The decimal ratio of :func:`fn_decimal_ratio` as text, both decimals kept (``'3.00'``)."""
    return fn_decimal_ratio(spark, folder).select("created_date", F.col("ratio").cast("string").alias("value"))


def case_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Login rows per active account of every logged day behind the numerator guard.

    ``'0'`` when the day has no login rows; otherwise the ratio text, or
    NULL when there are no active accounts or the ratio does not fit.
    """
    days = join_aggregates_on_day(spark, folder).withColumn("h", ratio_hundredths("logins", "dau"))
    text = F.when(F.abs("h") <= RATIO_MAX_HUNDREDTHS, hundredths_text(F.col("h")))
    return days.select("created_date", "logins", "dau", guard(F.col("logins") > 0, text, F.lit("0")).alias("value"))


def union_metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen statistics of every logged day, as 06:00 runs would store them, unioned per statistic."""
    logs = read_logs(spark, folder)
    first, last = data_span(logs)
    wide = daily_statistics(spark, logs, first, last, RUN_TIME)
    return report_plans.union_metric_rows(wide)


def fn_previous_day(spark: SparkSession, folder: str) -> DataFrame:
    """For every login row, the same wall-clock time one calendar day earlier."""
    rows = read_log(spark, folder, "login_log", ["log_idx", "log_time"])
    return rows.select("log_idx", "log_time", previous_day(F.col("log_time")).alias("value"))


def fn_day_floor_text(spark: SparkSession, folder: str) -> DataFrame:
    """For every login row, the text start of the day a run at that time measures (the day before)."""
    rows = read_log(spark, folder, "login_log", ["log_idx", "log_time"])
    return rows.select("log_idx", "log_time", day_floor_text(previous_day(F.col("log_time"))).alias("value"))


def fn_text_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """For every login row, the text day start of :func:`fn_day_floor_text` read back as a timestamp."""
    return fn_day_floor_text(spark, folder).select(
        "log_idx", "log_time", text_to_timestamp(F.col("value")).alias("value")
    )


def fn_null_default(spark: SparkSession, folder: str) -> DataFrame:
    """For every purchase row, its price, or 0 when the price is NULL."""
    rows = read_log(spark, folder, "purchase_cash_log", ["log_idx", "real_price"])
    return rows.select("log_idx", null_default(F.col("real_price").cast("long"), 0).alias("value"))


def fn_widen_bigint(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds played per logout day, each value widened to 64 bits before the sum."""
    rows = read_log(spark, folder, "logout_log", ["log_time", "play_time_sec"])
    return rows.groupBy(F.to_date("log_time").alias("created_date")).agg(
        F.sum(widen("play_time_sec")).alias("value")
    )


def fn_refresh_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """The statistics of the measured day stamped with the local time of the write.

    The stamp is the session's local time when the query runs, so the
    ``refresh_time`` column differs between runs.
    """
    logs = read_logs(spark, folder)
    _, _, now = run_of(spark, folder)
    report = report_plans.daily_report(spark, logs, now)
    return report.withColumn("refresh_time", refresh_stamp())
