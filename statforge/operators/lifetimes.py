"""How long accounts keep playing, estimated from those that stopped and those that still play."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: An account absent for more than this many days has stopped.
QUIET_DAYS = 14


def account_lifetimes(signup_log: DataFrame, daily_unique_login: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Per signup month and number of days: accounts at risk, accounts that stopped, and the share surviving.

    This is the product-limit estimate: an account still playing counts as at
    risk up to its present age and never as stopped. Accounts are reduced to
    one row per month and lifetime before anything is ordered, so windows hold
    no more rows than there are days.
    """
    span = daily_unique_login.agg(F.min("login_date").alias("lo"), F.max("login_date").alias("hi")).first()
    if span.lo is None:
        span_lo, end = F.lit(None).cast("date"), F.lit(None).cast("date")
    else:
        span_lo, end = F.lit(span.lo), F.date_sub(F.lit(span.hi), quiet_days)
    signups = signup_log.groupBy("account_idx").agg(F.to_date(F.min("log_time")).alias("signup_date"))
    signups = signups.where(F.col("signup_date").between(span_lo, end))
    present = daily_unique_login.groupBy("account_idx").agg(F.max("login_date").alias("latest"))
    last_day = F.greatest("signup_date", "latest")
    accounts = signups.join(present, "account_idx", "left").select(
        F.trunc("signup_date", "month").alias("cohort_month"),
        F.date_diff(F.least(last_day, end), "signup_date").alias("day"), (last_day <= end).alias("stopped"),
    )
    ended = accounts.groupBy("cohort_month", "day").agg(F.count(F.lit(1)).alias("accounts"), F.count_if("stopped").alias("stopped"))
    days = ended.groupBy("cohort_month").agg(F.max("day").alias("last")).select(
        "cohort_month", F.explode(F.sequence(F.lit(0), "last")).alias("day")
    )
    by_day = Window.partitionBy("cohort_month").orderBy("day")
    rest = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    none = F.lit(0).cast("long")
    counted = days.join(ended, ["cohort_month", "day"], "left").select(
        "cohort_month", "day", F.sum(F.coalesce("accounts", none)).over(rest).alias("at_risk"),
        F.coalesce("stopped", none).alias("stopped"),
    )
    survived = F.product(1 - F.col("stopped") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return counted.withColumn("surviving", survived)
