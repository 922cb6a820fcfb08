"""Ready-to-run queries over a folder holding the logs as ``<name>.parquet``.

Each function takes ``(spark, folder)``, reads only the logs and columns it
needs with their declared types, and runs its operator over ``days``, by
default every day those logs cover (see :mod:`statforge.plans.spans`). Run times are derived from the
data as well: the daily report is the run at 06:00 on the latest logged day,
which measures the day before and counts withdrawals up to 06:00.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.operators.daily import LOG_OF_SOURCE, SOURCES_OF, metric
from statforge.plans import report as report_plans
from statforge.operators import accounts, activity, anomalies, approx, ccu, cohorts, devices, quality, sessions
from statforge.operators import monetization as money
from statforge.operators import baskets, churn, growth, level_shifts, lifetimes, pricing, propensity, segments, shared_play
from statforge.operators import stat_views as views
from statforge.operators import upsert as up
from statforge.plans import jobs
from statforge.plans.spans import data_span, latest_date
from statforge.schemas import EVENT_LOGS, LOG_NAMES
from statforge.session import checkpoint_dir
from statforge.sources import stats_store as store
from statforge.sources.logs import log_path, read_log, read_logs
from statforge.sources.logs import scan_logs as scan_logs_op

#: First and last day to report; without them a query covers all days of its logs, which it reads once more to find.
Days = tuple[dt.date, dt.date] | None

# Time of day at which the scheduled daily run is taken to start.
RUN_TIME = dt.timedelta(hours=6)


def _logs_of(names):
    return sorted({LOG_OF_SOURCE[s] for n in names for s in SOURCES_OF[n]})


def _metric_query(spark: SparkSession, folder: str, name: str, days: Days) -> DataFrame:
    names = _logs_of([name])
    logs = read_logs(spark, folder, names)
    first, last = days or data_span(logs)
    return metric(spark, logs, name, first, last)


def total_users(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Cumulative signup rows at the end of each day."""
    return _metric_query(spark, folder, "total_users", days)


def daily_signups(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Signup rows per day."""
    return _metric_query(spark, folder, "daily_signups", days)


def daily_active_users(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Distinct accounts per day from the daily presence table."""
    return _metric_query(spark, folder, "daily_active_users", days)


def daily_paying_users(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Distinct accounts with a purchase row per day."""
    return _metric_query(spark, folder, "daily_paying_users", days)


def daily_revenue(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Sum of purchase prices per day, refunds included."""
    return _metric_query(spark, folder, "daily_revenue", days)


def avg_ccu(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Truncated mean of the concurrency samples per day."""
    return _metric_query(spark, folder, "avg_ccu", days)


def peak_ccu(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Largest concurrency sample per day."""
    return _metric_query(spark, folder, "peak_ccu", days)


def peak_ccu_time(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Latest time of each day's largest concurrency sample."""
    return _metric_query(spark, folder, "peak_ccu_time", days)


def daily_withdrawals(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Account-closure rows per day."""
    return _metric_query(spark, folder, "daily_withdrawals", days)


def daily_withdrawal_cancels(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Closure-cancellation rows per day."""
    return _metric_query(spark, folder, "daily_withdrawal_cancels", days)


def daily_signup_devices(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Distinct device keys among each day's signups."""
    return _metric_query(spark, folder, "daily_signup_devices", days)


def daily_play_time(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Seconds played per day of logout."""
    return _metric_query(spark, folder, "daily_play_time", days)


def sessions_per_user(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Login rows per active account per day, as two-decimal text."""
    return _metric_query(spark, folder, "sessions_per_user", days)


def avg_session_minutes(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Play minutes per login row per day, as two-decimal text."""
    return _metric_query(spark, folder, "avg_session_minutes", days)


def daily_effective_signups(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Characters created per day."""
    return _metric_query(spark, folder, "daily_effective_signups", days)


def daily_sessions(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Login rows per day."""
    return _metric_query(spark, folder, "daily_sessions", days)


def report_run_time(last_day: dt.date) -> dt.datetime:
    """The scheduled run on the morning of ``last_day``: it measures the day before."""
    return dt.datetime.combine(last_day, dt.time()) + RUN_TIME


def daily_report(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    """The sixteen statistics of the run at ``now``, by default at 06:00 on the latest date of the presence table."""
    logs = read_logs(spark, folder)
    if now is None:
        # The logs carry players' clocks, some of which run ahead; the presence table does not.
        now = report_run_time(latest_date(logs["daily_unique_login"], "login_date"))
    return report_plans.daily_report(spark, logs, now)


def backfill_report(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """The sixteen statistics for every logged day, as 06:00 runs would give them."""
    logs = read_logs(spark, folder)
    first, last = days or data_span(logs)
    return report_plans.backfill_report(spark, logs, first, last, RUN_TIME)


def report_checks(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Values of the logged days that the 32-bit, abort-on-error layout could not store."""
    logs = read_logs(spark, folder)
    first, last = days or data_span(logs)
    return report_plans.report_checks(spark, logs, first, last, RUN_TIME)


def scan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and rows without a time in each of the eight logs."""
    return scan_logs_op(read_logs(spark, folder, LOG_NAMES))


def read_one(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    """One log with declared types; see :func:`statforge.sources.logs.read_log`."""
    return read_log(spark, folder, name, columns)


# Statistics-table queries. The stored table is ``game_stat.parquet`` in the
# same folder; they are read-only and return what a merge would write.


def read_game_stat(spark: SparkSession, folder: str) -> DataFrame:
    """The stored statistics table of a folder, with declared types."""
    return store.conform(spark.read.parquet(f"{folder.rstrip('/')}/game_stat.parquet"))


def rerun_time(stats: DataFrame) -> dt.datetime:
    """The 06:00 run that re-measures the latest stored day."""
    return report_run_time(latest_date(stats, "created_date") + dt.timedelta(days=1))


def _rerun_inputs(spark: SparkSession, folder: str):
    stats = read_game_stat(spark, folder)
    now = rerun_time(stats)
    incoming = report_plans.daily_report(spark, read_logs(spark, folder), now)
    return stats, incoming, now


def scan_stats_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row of the latest stored day."""
    stats = read_game_stat(spark, folder)
    return store.scan_stats_for_day(stats, latest_date(stats, "created_date"))


def join_on_stat_key(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and the rerun's report rows sharing a key, old and new values side by side."""
    stats, incoming, _ = _rerun_inputs(spark, folder)
    return up.join_on_stat_key(stats, incoming)


def semi_join_existing(spark: SparkSession, folder: str) -> DataFrame:
    """The rerun's report rows whose key is already stored."""
    stats, incoming, _ = _rerun_inputs(spark, folder)
    return up.semi_join_existing(incoming, stats)


def anti_join_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The rerun's report rows whose key is not stored."""
    stats, incoming, _ = _rerun_inputs(spark, folder)
    return up.anti_join_missing(incoming, stats)


def insert_missing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The rerun's rows to insert, stamped with the run time."""
    stats, incoming, now = _rerun_inputs(spark, folder)
    return up.insert_missing_stats(stats, incoming, now)


def update_matched_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows the rerun replaces, with new values, stamped with the run time."""
    stats, incoming, now = _rerun_inputs(spark, folder)
    return up.update_matched_stats(stats, incoming, now)


def game_stat_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Stored totals as one row per day with a column per statistic."""
    return views.game_stat_wide(read_game_stat(spark, folder))


def stale_stat_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stored days that rows arriving after their write have made stale."""
    logs = {n: read_log(spark, folder, n, ["log_time", "recv_time"]) for n in EVENT_LOGS}
    return views.stale_stat_days(read_game_stat(spark, folder), logs)


# Analytics over the logs. Each runs over the span of the logs it reads.

_EVENT_COLUMNS = {
    "signup_log": ["log_idx", "log_time", "recv_time", "account_idx", "device_key", "location", "app_store"],
    "login_log": ["log_idx", "log_time", "recv_time", "account_idx", "location", "app_store", "device_key"],
    "logout_log": ["log_idx", "log_time", "recv_time", "account_idx", "play_time_sec", "location", "app_store"],
    "purchase_cash_log": ["log_idx", "log_time", "recv_time", "account_idx", "product_code", "real_price",
                          "location", "app_store"],
    "withdrawal_log": ["log_idx", "log_time", "recv_time", "account_idx", "log_type"],
    "daily_unique_login": ["login_date", "account_idx"],
    "ccu_log": ["ccu_time", "world_id", "ccu_count"],
    "effective_signup_log": ["account_idx", "create_time"],
    "session_log": None,
    "store_payout_log": None,
    "offer_log": None,
}


def _full(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_log(spark, folder, n, _EVENT_COLUMNS[n]) for n in names}


def _spanned(spark: SparkSession, folder: str, *names: str, days: Days = None):
    logs = _full(spark, folder, *names)
    return logs, *(days or data_span(logs))


def device_signup_counts(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Signup rows per device key and day."""
    logs, first, last = _spanned(spark, folder, "signup_log", days=days)
    return devices.device_signup_counts(logs["signup_log"], first, last)


def segment_daily_report(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Daily signups, payers, revenue, play time and logins by location and store."""
    logs, first, last = _spanned(spark, folder, "signup_log", "purchase_cash_log", "logout_log", "login_log", days=days)
    return money.segment_daily_report(spark, logs, first, last)


def breakdown_report_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Per-location and per-store statistics of the logged days that exceed the 32-bit layout."""
    return report_plans.segment_checks(segment_daily_report(spark, folder))


def dau_by_segment(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Distinct accounts logging in per day by location and store."""
    logs, first, last = _spanned(spark, folder, "login_log", days=days)
    return money.dau_by_segment(logs["login_log"], first, last)


def monetization_daily(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Revenue per active and per paying account, and the paying share, per day."""
    logs, first, last = _spanned(spark, folder, "purchase_cash_log", "daily_unique_login", days=days)
    return money.monetization_daily(spark, logs, first, last)


def rolling_active_users(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Daily, weekly and monthly active accounts and stickiness per day."""
    logs, first, last = _spanned(spark, folder, "daily_unique_login", days=days)
    return activity.rolling_active_users(spark, logs["daily_unique_login"], first, last)


def hourly_activity(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Logins, accounts and revenue for every hour of each day."""
    logs, first, last = _spanned(spark, folder, "login_log", "purchase_cash_log", days=days)
    return activity.hourly_activity(spark, logs["login_log"], logs["purchase_cash_log"], first, last)


def ccu_by_world_daily(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Mean, peak and peak time of concurrency per world and day."""
    logs, first, last = _spanned(spark, folder, "ccu_log", days=days)
    return ccu.ccu_by_world_daily(logs["ccu_log"], first, last)


def ccu_hourly_profile(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Concurrency by hour of day over all logged days."""
    logs, first, last = _spanned(spark, folder, "ccu_log", days=days)
    return ccu.ccu_hourly_profile(logs["ccu_log"], first, last)


def ccu_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly concurrency per world forecast for the day after the latest sample."""
    ccu_log = _full(spark, folder, "ccu_log")["ccu_log"]
    return ccu.ccu_forecast(ccu_log, latest_date(ccu_log, "ccu_time"))


def peak_ccu_samples(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """All samples reaching their day's peak."""
    logs, first, last = _spanned(spark, folder, "ccu_log", days=days)
    return ccu.peak_ccu_samples(logs["ccu_log"], first, last)


def ccu_sample_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of more than an hour without samples, per world."""
    return ccu.ccu_sample_gaps(_full(spark, folder, "ccu_log")["ccu_log"])


def refund_summary(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Refunds, free rows and price-less rows per day."""
    logs, first, last = _spanned(spark, folder, "purchase_cash_log", days=days)
    return money.refund_summary(spark, logs["purchase_cash_log"], first, last)


def product_mix_daily(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Purchases, revenue and buyers per product and day."""
    logs, first, last = _spanned(spark, folder, "purchase_cash_log", days=days)
    return money.product_mix_daily(logs["purchase_cash_log"], first, last)


def top_spenders(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """The 100 accounts that spent most over all logged days."""
    logs, first, last = _spanned(spark, folder, "purchase_cash_log", days=days)
    return money.top_spenders(logs["purchase_cash_log"], first, last)


def whale_revenue_share(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Share of revenue from the top one percent of payers over all logged days."""
    logs, first, last = _spanned(spark, folder, "purchase_cash_log", days=days)
    return money.whale_revenue_share(logs["purchase_cash_log"], first, last)


def signup_cohort_retention(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Presence of each signup cohort 1, 3, 7, 14 and 30 days later."""
    logs, first, last = _spanned(spark, folder, "signup_log", days=days)
    presence = _full(spark, folder, "daily_unique_login")["daily_unique_login"]
    return cohorts.signup_cohort_retention(logs["signup_log"], presence, first, last)


def cohort_revenue_ltv(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Revenue of each signup cohort within 1, 7 and 30 days."""
    logs, first, last = _spanned(spark, folder, "signup_log", days=days)
    purchases = _full(spark, folder, "purchase_cash_log")["purchase_cash_log"]
    return cohorts.cohort_revenue_ltv(logs["signup_log"], purchases, first, last)


def first_purchase_latency(spark: SparkSession, folder: str) -> DataFrame:
    """First paid purchase after signup, per account."""
    logs = _full(spark, folder, "signup_log", "purchase_cash_log")
    return cohorts.first_purchase_latency(logs["signup_log"], logs["purchase_cash_log"])


def effective_conversion(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Cohort accounts that created a character, and within a day."""
    logs, first, last = _spanned(spark, folder, "signup_log", days=days)
    chars = _full(spark, folder, "effective_signup_log")["effective_signup_log"]
    return cohorts.effective_conversion(logs["signup_log"], chars, first, last)


def reactivated_users(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Accounts back after a week away, per day."""
    logs, first, last = _spanned(spark, folder, "daily_unique_login", days=days)
    return activity.reactivated_users(spark, logs["daily_unique_login"], first, last)


def churned_users(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Accounts last present on each day and away for at least 14 days."""
    logs, first, last = _spanned(spark, folder, "daily_unique_login", days=days)
    return activity.churned_users(logs["daily_unique_login"], first, last)


def presence_reconciliation(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Presence table against login log, per day."""
    logs, first, last = _spanned(spark, folder, "daily_unique_login", "login_log", days=days)
    return activity.presence_reconciliation(spark, logs["daily_unique_login"], logs["login_log"], first, last)


def login_frequency_histogram(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Accounts per number of logins, per day."""
    logs, first, last = _spanned(spark, folder, "login_log", days=days)
    return activity.login_frequency_histogram(logs["login_log"], first, last)


def withdrawn_still_active(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with a standing closure that logged in after it."""
    logs = _full(spark, folder, "withdrawal_log", "login_log")
    return devices.withdrawn_still_active(logs["withdrawal_log"], logs["login_log"])


def multi_account_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices on which three or more accounts signed up."""
    return devices.multi_account_devices(_full(spark, folder, "signup_log")["signup_log"])


def device_account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts linked through shared devices."""
    logs = _full(spark, folder, "signup_log", "login_log")
    return devices.device_account_clusters(logs["signup_log"], logs["login_log"])


def session_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Each login with the same account's following logout."""
    logs = _full(spark, folder, "login_log", "logout_log")
    return sessions.session_pairing(logs["login_log"], logs["logout_log"])


def session_length_histogram(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Sessions per length band and login day."""
    logs, first, last = _spanned(spark, folder, "login_log", days=days)
    pairs = sessions.session_pairing(logs["login_log"], _full(spark, folder, "logout_log")["logout_log"])
    return sessions.session_length_histogram(pairs, first, last)


def play_time_by_account(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Logouts and seconds played per account and day."""
    logs, first, last = _spanned(spark, folder, "logout_log", days=days)
    return sessions.play_time_by_account(logs["logout_log"], first, last)


def approx_daily_active_users(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Estimated distinct accounts logging in per day."""
    logs, first, last = _spanned(spark, folder, "login_log", days=days)
    return approx.approx_daily_active_users(spark, logs["login_log"], first, last)


def approx_rolling_mau(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Estimated 30-day active accounts per day."""
    logs, first, last = _spanned(spark, folder, "daily_unique_login", days=days)
    return approx.approx_rolling_mau(spark, logs["daily_unique_login"], first, last)


def approx_signup_devices(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Estimated distinct devices among signups per day."""
    logs, first, last = _spanned(spark, folder, "signup_log", days=days)
    return approx.approx_signup_devices(spark, logs["signup_log"], first, last)


def approx_play_time_quantiles(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Approximate play-time quantiles per logout day."""
    logs, first, last = _spanned(spark, folder, "logout_log", days=days)
    return approx.approx_play_time_quantiles(logs["logout_log"], first, last)


def metric_anomalies(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Daily statistics more than three standard deviations from their last four weeks."""
    logs = read_logs(spark, folder)
    first, last = days or data_span(logs)
    return anomalies.metric_anomalies(spark, logs, first, last)


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated, late, future-dated and timeless rows per event log and day."""
    logs = {n: read_log(spark, folder, n, ["log_idx", "log_time", "recv_time"]) for n in EVENT_LOGS}
    return quality.log_quality_report(logs)


def late_row_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay of the rows of each event log and day, in fixed buckets."""
    logs = {n: read_log(spark, folder, n, ["log_time", "recv_time"]) for n in EVENT_LOGS}
    return quality.late_row_latency(logs)


def stat_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily totals that a fresh computation from the logs would change or add.

    Covers every day from the first to the latest stored day; the fresh
    values are the midnight runs' (no withdrawal offset).
    """
    stats = read_game_stat(spark, folder)
    totals = stats.where((F.col("location") == -1) & (F.col("app_store") == -1))
    span = totals.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi")).first()
    if span.lo is None:
        return views.stat_drift(stats, stats.limit(0).select(*stats.columns[:-1]))
    fresh = report_plans.backfill_report(spark, read_logs(spark, folder), span.lo, span.hi)
    return views.stat_drift(stats, fresh)


def player_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour segments of the accounts present in the four weeks ending on the latest presence date."""
    logs = _full(spark, folder, "daily_unique_login", "logout_log", "purchase_cash_log", "signup_log")
    as_of = latest_date(logs["daily_unique_login"], "login_date")
    return segments.player_segments(
        logs["daily_unique_login"], logs["logout_log"], logs["purchase_cash_log"], logs["signup_log"], as_of
    )


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Churn risk of the accounts present in the four weeks ending on the latest presence date."""
    names = ("daily_unique_login", "login_log", "logout_log", "purchase_cash_log", "withdrawal_log", "signup_log")
    logs = _full(spark, folder, *names)
    as_of = latest_date(logs["daily_unique_login"], "login_date")
    return churn.churn_prediction(*[logs[n] for n in names], as_of)


def payer_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase chance of the accounts that signed up in the last seven days of the signup log."""
    names = ("signup_log", "login_log", "logout_log", "effective_signup_log", "purchase_cash_log")
    logs = _full(spark, folder, *names)
    logs["purchase_cash_log"] = logs["purchase_cash_log"].where("real_price > 0")
    present = read_log(spark, folder, "daily_unique_login")
    end = dt.datetime.combine(latest_date(present, "login_date") + dt.timedelta(days=1), dt.time())
    return propensity.payer_propensity(*[logs[n] for n in names], end)


def client_version_impact(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Accounts, payers and revenue by the client version each account still runs."""
    logins = read_log(spark, folder, "login_log", ["log_idx", "log_time", "account_idx", "client_version"])
    purchases = _full(spark, folder, "purchase_cash_log")["purchase_cash_log"]
    first, last = days or data_span({"login_log": logins, "purchase_cash_log": purchases})
    return accounts.client_version_impact(logins, purchases, first, last)


def monthly_growth_report(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """New, retained, returned and lost accounts, signups, payers and revenue per month."""
    names = ("daily_unique_login", "signup_log", "purchase_cash_log")
    logs, first, last = _spanned(spark, folder, *names, days=days)
    return growth.monthly_growth_report(spark, *[logs[n] for n in names], first, last)


def purchases_in_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase with the session it was made in."""
    names = ("purchase_cash_log", "login_log", "logout_log")
    logs = _full(spark, folder, *names)
    return sessions.purchases_in_sessions(*[logs[n] for n in names])


def ccu_from_sessions(spark: SparkSession, folder: str, days: Days = None) -> DataFrame:
    """Average and peak of sessions online at once per day, without the concurrency samples."""
    logs, first, last = _spanned(spark, folder, "login_log", "logout_log", days=days)
    pairs = sessions.session_pairing(logs["login_log"], logs["logout_log"])
    return sessions.ccu_from_sessions(spark, pairs, first, last)


def report_distortion(spark: SparkSession, folder: str, internal_accounts: Collection[int] = ()) -> DataFrame:
    """Each daily statistic with and without repeated log rows and ``internal_accounts``."""
    logs, first, last = _spanned(spark, folder, *[n for n in LOG_NAMES if n != "ccu_log"])
    return report_plans.report_distortion(spark, logs, first, last, internal_accounts)


def _new_table(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def account_profiles_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the account table to ``out_path``, by default a new folder beneath the checkpoint folder."""
    logs = _full(spark, folder, *[n for n in LOG_NAMES if n != "ccu_log"])
    return jobs.account_profiles_job(spark, logs, out_path or _new_table(spark, "account-profiles"))


def fill_presence_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the completed presence table to ``out_path``, by default a new folder beneath the checkpoint folder."""
    presence = _full(spark, folder, "daily_unique_login")["daily_unique_login"]
    logs, first, last = _spanned(spark, folder, "login_log")
    out = out_path or _new_table(spark, "presence")
    return jobs.fill_presence_job(spark, presence, logs["login_log"], out, first, last)


def erase_closed_accounts_job(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write the logs without the personal data of accounts closed 30 days before the latest presence date's run.

    The new logs go to ``out_folder``, by default a new folder beneath the checkpoint folder.
    """
    logs = {n: spark.read.parquet(log_path(folder, n)) for n in LOG_NAMES if n != "ccu_log"}
    as_of = dt.datetime.combine(latest_date(logs["daily_unique_login"], "login_date"), dt.time()) + RUN_TIME
    return jobs.erase_closed_accounts_job(spark, logs, out_folder or _new_table(spark, "erased-logs"), as_of)


def account_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new accounts still active after every number of days."""
    logs = _full(spark, folder, "signup_log", "daily_unique_login")
    return lifetimes.account_lifetimes(logs["signup_log"], logs["daily_unique_login"])


def ccu_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a world's usual number of players moved to a lasting new level."""
    return level_shifts.ccu_level_shifts(_full(spark, folder, "ccu_log")["ccu_log"])


def shared_account_play(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts played on two devices at the same time."""
    logs = _full(spark, folder, "session_log", "login_log", "logout_log")
    return shared_play.shared_account_play(shared_play.played_sessions(*logs.values()))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that at least one percent of all daily baskets hold together."""
    return baskets.products_bought_together(_full(spark, folder, "purchase_cash_log")["purchase_cash_log"])


def first_purchase_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of first purchases that at least one percent of all buyers follow."""
    return baskets.first_purchase_paths(_full(spark, folder, "purchase_cash_log")["purchase_cash_log"])


def price_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each price of the starter offer brought per account."""
    logs = _full(spark, folder, "offer_log", "purchase_cash_log")
    return pricing.price_test_report(logs["offer_log"], logs["purchase_cash_log"])


def choose_offer_price_job(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2026, 3, 1), out_path: str | None = None
) -> DataFrame:
    """Write the price at which to show each offer from ``cutoff`` on, learned from the offers before."""
    logs = _full(spark, folder, "signup_log", "login_log", "logout_log", "effective_signup_log", "purchase_cash_log")
    offers = read_log(spark, folder, "offer_log")
    return jobs.choose_offer_price_job(spark, offers, logs, cutoff, out_path or _new_table(spark, "offer-prices"))


def reconcile_payouts_job(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write every order with its logged and paid amount, and apart what has no order reference."""
    purchases = read_log(spark, folder, "purchase_cash_log", ["log_idx", "store_order_id", "real_price"])
    payouts = read_log(spark, folder, "store_payout_log", ["line_idx", "store_order_id", "amount"])
    return jobs.reconcile_payouts_job(spark, purchases, payouts, out_folder or _new_table(spark, "payouts"))


def period_summaries_job(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write a summary of each day and answer for every week that the presence table and the logout log touch."""
    logs, first, last = _spanned(spark, folder, "daily_unique_login", "logout_log")
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    out = out_path or _new_table(spark, "day-summaries")
    return jobs.period_summaries_job(spark, *logs.values(), out, monday(first), monday(last))


def account_export_job(
    spark: SparkSession, folder: str, accounts: Collection[int] | None = None, out_path: str | None = None
) -> DataFrame:
    """Write all that the logs keep of ``accounts`` (default: of every account), each account apart."""
    names = [n for n in LOG_NAMES if n != "ccu_log"] + ["offer_log"]
    tables = {n: spark.read.parquet(log_path(folder, n)) for n in names}
    return jobs.account_export_job(spark, tables, out_path or _new_table(spark, "account-export"), accounts)
