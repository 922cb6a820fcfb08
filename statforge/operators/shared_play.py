"""Accounts played on two devices at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def played_sessions(session_log: DataFrame, login_log: DataFrame, logout_log: DataFrame) -> DataFrame:
    """``account_idx, device_key, start, end`` of every registered session with a device and a logout after its login.

    A session whose rows are stored several times comes several times.
    """
    logins = login_log.where("log_time is not null and device_key <> ''").select(
        F.col("log_idx").alias("login_log_idx"), "account_idx", "device_key", F.col("log_time").alias("start")
    )
    logouts = logout_log.where("log_time is not null").select(
        F.col("log_idx").alias("logout_log_idx"), F.col("log_time").alias("end")
    )
    sessions = session_log.select("login_log_idx", "logout_log_idx").where(
        "login_log_idx is not null and logout_log_idx is not null"
    )
    # Logouts come first, so that device keys are moved for one join only.
    joined = sessions.join(logouts, "logout_log_idx").select("login_log_idx", "end").join(logins, "login_log_idx")
    return joined.where(F.col("end") > F.col("start")).select("account_idx", "device_key", "start", "end")


def shared_account_play(sessions: DataFrame) -> DataFrame:
    """Accounts with sessions running on two devices at once: how many devices, since when and for how long.

    Sessions are cut at full hours, and every hour of an account is swept on
    its own, so that an account with a large share of all sessions is spread
    over many tasks. Within an hour the sessions of a device are first merged,
    by counting how many run, which also makes repeated sessions harmless; then
    the devices that run are counted. The pieces are dealt out by account and
    hour once, and all steps of the sweep work on them where they are.
    """
    hour_of = lambda time: F.date_trunc("hour", time).cast("timestamp_ntz")
    an_hour = F.expr("interval 1 hour")
    hours = F.explode(F.sequence(hour_of("start"), hour_of(F.col("end") - F.expr("interval 1 microsecond")), an_hour))
    place = "account_idx", "hour"
    pieces = sessions.withColumn("hour", hours).select(
        *place, "device_key", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + an_hour).alias("end")
    ).repartition(*place)
    step = lambda time, by: F.struct(F.col(time).alias("time"), F.lit(by).alias("change"))
    device = Window.partitionBy(*place, "device_key").orderBy("time")
    so_far = device.rowsBetween(Window.unboundedPreceding, 0)
    # Times at which a device begins (1) or ends (-1) to be played on.
    switches = (
        pieces.select(*place, "device_key", F.inline(F.array(step("start", 1), step("end", -1))))
        .groupBy(*place, "device_key", "time").agg(F.sum("change").alias("change"))
        .withColumn("on", (F.sum("change").over(so_far) > 0).cast("int"))
        .withColumn("switch", F.col("on") - F.coalesce(F.lag("on").over(device), F.lit(0)))
        .where("switch <> 0")
        .withColumn("micros", F.timestamp_diff("MICROSECOND", F.col("hour"), F.col("time")))
    )
    # Switches at the same time count together; only the last of them has a stretch of time after it.
    moments = Window.partitionBy(*place).orderBy("micros")
    timeline = (
        switches.withColumn("shared", F.sum("switch").over(moments.rangeBetween(Window.unboundedPreceding, 0)) > 1)
        .withColumn("length", F.lead("micros").over(moments) - F.col("micros"))
        .withColumn("shared_before", F.count_if("shared").over(moments.rangeBetween(Window.unboundedPreceding, -1)))
    )
    # A device took part if a shared stretch began between its own begin and end, or with its begin.
    at_begin = F.lag("shared_before").over(device)
    took_part = (F.col("switch") == -1) & (F.col("shared_before") > at_begin)
    return (
        timeline.withColumn("took_part", took_part).where("shared or took_part").groupBy("account_idx").agg(
            F.count_distinct(F.when(F.col("took_part"), F.col("device_key"))).alias("devices"),
            F.min(F.when(F.col("shared"), F.col("time"))).alias("first_shared"),
            F.sum(F.when(F.col("shared"), F.col("length"))).alias("micros"),
        )
        .select("account_idx", "devices", "first_shared", F.expr("micros div 1000000").alias("shared_sec"))
    )
