"""The sixteen daily statistics over a range of days.

Each source log is scanned once, filtered to the range with a pushed-down
time predicate and reduced to one row per day by a hash aggregate (partial
aggregation before the shuffle, so a hot day or a hot account costs one
partial row per task, not one row per event). The per-day aggregates are then
joined onto the list of requested days, which supplies the empty days and
their defaults.

``daily_statistics`` returns the wide form (one row per day, one column per
statistic); ``metric`` narrows it to one statistic; the report layout of the
statistics table is built from the wide form in :mod:`statforge.plans.report`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statforge.catalog import BY_NAME, METRICS
from statforge.functions.days import (
    DAY,
    as_date,
    date_lit,
    day_list,
    day_of,
    ntz,
    range_filter,
)
from statforge.functions.expressions import count_groups, int_mean, ratio_hundredths, text_of_hundredths, widen

# A per-day aggregate holds at most one row per requested day (plus one
# opening-balance row), so it is broadcast to the join with the day list when
# the range has no more days than this; longer ranges use a shuffled join.
BROADCAST_MAX_DAYS = 200_000

# Which source aggregate each statistic needs.
SOURCES_OF: dict[str, tuple[str, ...]] = {
    "total_users": ("signup",),
    "daily_signups": ("signup",),
    "daily_active_users": ("presence",),
    "daily_paying_users": ("purchase",),
    "daily_revenue": ("purchase",),
    "avg_ccu": ("ccu",),
    "peak_ccu": ("ccu",),
    "peak_ccu_time": ("ccu",),
    "daily_withdrawals": ("withdrawal",),
    "daily_withdrawal_cancels": ("withdrawal",),
    "daily_signup_devices": ("signup",),
    "daily_play_time": ("logout",),
    "sessions_per_user": ("login", "presence"),
    "avg_session_minutes": ("logout", "login"),
    "daily_effective_signups": ("character",),
    "daily_sessions": ("login",),
}

LOG_OF_SOURCE: dict[str, str] = {
    "signup": "signup_log",
    "presence": "daily_unique_login",
    "purchase": "purchase_cash_log",
    "ccu": "ccu_log",
    "withdrawal": "withdrawal_log",
    "logout": "logout_log",
    "login": "login_log",
    "character": "effective_signup_log",
}


def _range_end(last_day: dt.date) -> dt.datetime:
    return dt.datetime.combine(as_date(last_day) + DAY, dt.time())


def signup_aggregate(signup_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Signups per day of the range, plus the day before it holding all earlier history.

    One scan gives both the day counts and the opening balance of the
    cumulative count: every row before ``first_day`` is placed on the day
    before it. The distinct-device count is only taken for days of the range,
    so the history rows collapse into one partial group per task.
    """
    first = as_date(first_day)
    t = F.col("log_time")
    bucket = F.when(t >= ntz(first), day_of(t)).otherwise(date_lit(first - DAY))
    in_range = F.col("created_date") >= date_lit(first)
    return (
        signup_log.where(t < ntz(_range_end(last_day)))
        .select(bucket.alias("created_date"), "device_key")
        .groupBy("created_date")
        .agg(
            F.count(F.lit(1)).alias("daily_signups"),
            F.count_distinct(F.when(in_range, F.struct("device_key"))).alias("daily_signup_devices"),
        )
    )


def presence_aggregate(daily_unique_login: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Distinct accounts per ``login_date`` (a NULL account counts as one)."""
    d = F.col("login_date")
    return (
        daily_unique_login.where((d >= date_lit(first_day)) & (d <= date_lit(last_day)))
        .groupBy(d.alias("created_date"))
        .agg(count_groups("account_idx").alias("daily_active_users"))
    )


def purchase_aggregate(purchase_cash_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Distinct paying accounts and revenue per day."""
    return (
        purchase_cash_log.where(range_filter("log_time", first_day, last_day))
        .groupBy(day_of("log_time").alias("created_date"))
        .agg(
            count_groups("account_idx").alias("daily_paying_users"),
            F.sum(widen("real_price")).alias("daily_revenue"),
        )
    )


def ccu_aggregate(ccu_log: DataFrame, first_day: dt.date, last_day: dt.date, by: Iterable[str] = ()) -> DataFrame:
    """Mean, peak and latest peak time of the samples per day (and per ``by`` columns).

    Two hash-aggregate stages: first per (day, count) with the latest time of
    each count, then per day over those few rows, where the largest
    ``(count, time)`` pair gives the latest time of the peak.
    """
    keys = [day_of("ccu_time").alias("created_date")] + [F.col(b) for b in by]
    names = ["created_date", *by]
    per_count = (
        ccu_log.where(range_filter("ccu_time", first_day, last_day))
        .groupBy(*keys, F.col("ccu_count"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("ccu_time").alias("last_time"))
    )
    has = F.col("ccu_count").isNotNull()
    return per_count.groupBy(*names).agg(
        F.sum("rows").alias("samples"),
        F.sum(F.when(has, F.col("rows"))).alias("counted"),
        F.sum(F.col("ccu_count").cast("long") * F.col("rows")).alias("total"),
        F.max("ccu_count").cast("long").alias("peak"),
        F.max(F.when(has, F.struct("ccu_count", "last_time"))).alias("top"),
    )


def ccu_values() -> dict[str, Column]:
    """``avg_ccu, peak_ccu, peak_ccu_time`` over :func:`ccu_aggregate` columns, with empty-day defaults."""
    midnight = F.col("created_date").cast("timestamp_ntz")
    return {
        "avg_ccu": F.coalesce(int_mean("total", "counted"), F.lit(0).cast("long")),
        "peak_ccu": F.coalesce(F.col("peak"), F.lit(0).cast("long")),
        "peak_ccu_time": F.coalesce(F.col("top.last_time"), midnight),
    }


def withdrawal_aggregate(
    withdrawal_log: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    run_offset: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Closures and cancellations per day.

    With a ``run_offset`` the window of day d is ``[d, next midnight + run_offset)``:
    a row whose time of day is below the offset counts for its own day and
    for the day before. Each row becomes one or two day rows before the
    aggregate, so no range join is needed.
    """
    if not dt.timedelta(0) <= run_offset < DAY:
        raise ValueError("run_offset must be in [0, 24 h)")
    t = F.col("log_time")
    rows = withdrawal_log.where(range_filter("log_time", first_day, last_day, extra=run_offset))
    if run_offset > dt.timedelta(0):
        secs = run_offset.total_seconds()
        shifted = t - F.expr(f"INTERVAL '{secs:.6f}' SECOND")
        days = F.explode(F.sequence(day_of(shifted), day_of(t)))
        rows = rows.select(days.alias("created_date"), "log_type").where(
            (F.col("created_date") >= date_lit(first_day)) & (F.col("created_date") <= date_lit(last_day))
        )
    else:
        rows = rows.select(day_of(t).alias("created_date"), "log_type")
    return rows.groupBy("created_date").agg(
        F.count_if(F.col("log_type") == 1).alias("daily_withdrawals"),
        F.count_if(F.col("log_type") == 0).alias("daily_withdrawal_cancels"),
    )


def logout_aggregate(logout_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Seconds played per day of logout, summed in 64 bits."""
    return (
        logout_log.where(range_filter("log_time", first_day, last_day))
        .groupBy(day_of("log_time").alias("created_date"))
        .agg(F.sum(widen("play_time_sec")).alias("daily_play_time"))
    )


def login_aggregate(login_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Login rows per day."""
    return (
        login_log.where(range_filter("log_time", first_day, last_day))
        .groupBy(day_of("log_time").alias("created_date"))
        .agg(F.count(F.lit(1)).alias("daily_sessions"))
    )


def character_aggregate(effective_signup_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Characters created per day."""
    return (
        effective_signup_log.where(range_filter("create_time", first_day, last_day))
        .groupBy(day_of("create_time").alias("created_date"))
        .agg(F.count(F.lit(1)).alias("daily_effective_signups"))
    )


def _join_day(days: DataFrame, agg: DataFrame, n_days: int) -> DataFrame:
    side = F.broadcast(agg) if n_days <= BROADCAST_MAX_DAYS else agg
    return days.join(side, "created_date", "left")


def daily_statistics(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    first_day: dt.date,
    last_day: dt.date,
    run_offset: dt.timedelta = dt.timedelta(0),
    names: Iterable[str] | None = None,
) -> DataFrame:
    """One row per day of ``[first_day, last_day]`` with the named statistics as columns.

    ``logs`` maps log names to DataFrames with at least the job's columns.
    Only the logs the named statistics need are read. Empty days get the
    defaults: 0 for counts and sums, midnight for the peak time, ``'0'`` for
    the ratios; a ratio whose denominator is 0 or which overflows is NULL.
    """
    first, last = as_date(first_day), as_date(last_day)
    wanted = list(names) if names is not None else [m.name for m in METRICS]
    for n in wanted:
        if n not in BY_NAME:
            raise KeyError(f"unknown statistic {n!r}")
    sources = {s for n in wanted for s in SOURCES_OF[n]}
    n_days = (last - first).days + 2
    frame = day_list(spark, first - DAY, last)

    def log(source: str) -> DataFrame:
        return logs[LOG_OF_SOURCE[source]]

    zero = F.lit(0).cast("long")
    cols: dict[str, Column] = {}
    if "signup" in sources:
        frame = _join_day(frame, signup_aggregate(log("signup"), first, last), n_days)
        signups = F.coalesce(F.col("daily_signups"), zero)
        # The day list starts one day early; that day carries all earlier
        # history, so a running sum over the days is the cumulative count.
        running = Window.orderBy("created_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols["total_users"] = F.sum(signups).over(running)
        cols["daily_signups"] = signups
        cols["daily_signup_devices"] = F.coalesce(F.col("daily_signup_devices"), zero)
    if "presence" in sources:
        frame = _join_day(frame, presence_aggregate(log("presence"), first, last), n_days)
        cols["daily_active_users"] = F.coalesce(F.col("daily_active_users"), zero)
    if "purchase" in sources:
        frame = _join_day(frame, purchase_aggregate(log("purchase"), first, last), n_days)
        cols["daily_paying_users"] = F.coalesce(F.col("daily_paying_users"), zero)
        cols["daily_revenue"] = F.coalesce(F.col("daily_revenue"), zero)
    if "ccu" in sources:
        frame = _join_day(frame, ccu_aggregate(log("ccu"), first, last), n_days)
        cols.update(ccu_values())
    if "withdrawal" in sources:
        frame = _join_day(frame, withdrawal_aggregate(log("withdrawal"), first, last, run_offset), n_days)
        cols["daily_withdrawals"] = F.coalesce(F.col("daily_withdrawals"), zero)
        cols["daily_withdrawal_cancels"] = F.coalesce(F.col("daily_withdrawal_cancels"), zero)
    if "logout" in sources:
        frame = _join_day(frame, logout_aggregate(log("logout"), first, last), n_days)
        cols["daily_play_time"] = F.coalesce(F.col("daily_play_time"), zero)
    if "login" in sources:
        frame = _join_day(frame, login_aggregate(log("login"), first, last), n_days)
        cols["daily_sessions"] = F.coalesce(F.col("daily_sessions"), zero)
    if "character" in sources:
        frame = _join_day(frame, character_aggregate(log("character"), first, last), n_days)
        cols["daily_effective_signups"] = F.coalesce(F.col("daily_effective_signups"), zero)

    base = frame.select("created_date", *[c.alias(n) for n, c in cols.items()])
    # Ratios in hundredths first, their text in the next projection.
    hundredths: dict[str, Column] = {}
    ratios: dict[str, Column] = {}
    if "sessions_per_user" in wanted:
        hundredths["h_sessions_per_user"] = ratio_hundredths("daily_sessions", "daily_active_users")
        ratios["sessions_per_user"] = text_of_hundredths(
            F.col("h_sessions_per_user"), F.col("daily_sessions") > 0
        )
    if "avg_session_minutes" in wanted:
        hundredths["h_avg_session_minutes"] = ratio_hundredths("daily_play_time", "daily_sessions * 60")
        ratios["avg_session_minutes"] = text_of_hundredths(
            F.col("h_avg_session_minutes"), F.col("daily_play_time") > 0
        )
    base = base.select("*", *[c.alias(n) for n, c in hundredths.items()])
    return base.where(F.col("created_date") >= date_lit(first)).select(
        "created_date",
        *[(ratios[n] if n in ratios else F.col(n)).alias(n) for n in wanted],
    )


def metric(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    name: str,
    first_day: dt.date,
    last_day: dt.date,
    run_offset: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """One statistic for every day of the range: ``created_date, value``."""
    wide = daily_statistics(spark, logs, first_day, last_day, run_offset, names=[name])
    return wide.select("created_date", F.col(name).alias("value"))
