"""The monthly business report: where active accounts come from and how many are lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statforge.functions.days import as_date, date_lit, range_filter, small_side
from statforge.functions.expressions import count_groups


def _month(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def monthly_growth_report(
    spark: SparkSession,
    daily_unique_login: DataFrame,
    signup_log: DataFrame,
    purchase_cash_log: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
) -> DataFrame:
    """Active, new, retained, returned and lost accounts, signups, payers and revenue per month.

    Presence shrinks to one row per account and month before any window, so
    an account's window holds no more rows than there are months. An account
    is lost in the month after one in which it was present if it is not
    present there.
    """
    first, last = as_date(first_month).replace(day=1), as_date(last_month).replace(day=1)
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    if n < 1:
        raise ValueError("last_month is before first_month")
    last_day = (last + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    present = (
        daily_unique_login.where(F.col("account_idx").isNotNull() & (F.col("login_date") <= date_lit(last_day)))
        .select("account_idx", _month("login_date").alias("month"))
        .distinct()
    )
    by_account = Window.partitionBy("account_idx").orderBy("month")
    steps = present.select(
        "month", F.lag("month").over(by_account).alias("before"), F.lead("month").over(by_account).alias("after")
    )
    just_before = F.col("before") == F.add_months("month", -1)
    active = steps.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("before").isNull()).alias("new_accounts"),
        F.count_if(just_before).alias("retained"),
        F.count_if(F.col("before").isNotNull() & ~just_before).alias("returned"),
        F.count_if(F.col("after").isNull() | (F.col("after") > F.add_months("month", 1))).alias("leaving"),
    )
    signups = (
        signup_log.where(range_filter("log_time", first, last_day))
        .groupBy(_month("log_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("signups"))
    )
    paid = (
        purchase_cash_log.where(range_filter("log_time", first, last_day))
        .groupBy(_month("log_time").alias("month"))
        .agg(count_groups("account_idx").alias("payers"), F.sum(F.col("real_price").cast("long")).alias("revenue"))
    )
    # One scan and shuffle of presence serve both the month itself and the losses of the next one.
    shifted = F.explode(F.array(
        F.struct("month", "active", "new_accounts", "retained", "returned", F.lit(0).cast("long").alias("lost")),
        F.struct(F.add_months("month", 1).alias("month"), *[
            F.lit(0).cast("long").alias(c) for c in ("active", "new_accounts", "retained", "returned")
        ], F.col("leaving").alias("lost")),
    ))
    counts = ["active", "new_accounts", "retained", "returned", "lost"]
    presence = active.select(shifted.alias("m")).select("m.*").groupBy("month").agg(*[F.sum(c).alias(c) for c in counts])
    rows = spark.range(n).select(F.add_months(date_lit(first), F.col("id").cast("int")).alias("month"))
    for side in (presence, signups, paid):
        rows = rows.join(small_side(side, n + 1), "month", "left")
    zero = F.lit(0).cast("long")
    return rows.select("month", *[F.coalesce(c, zero).alias(c) for c in [*counts, "signups", "payers", "revenue"]])
