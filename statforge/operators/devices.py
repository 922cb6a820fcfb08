"""Devices and accounts: signups per device, shared devices, linked-account clusters, closures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.functions.days import day_of, range_filter, small_side
from statforge.session import checkpoint_dir


def device_signup_counts(signup_log: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Signup rows per device key and day; keys compare exactly, NULL is one group."""
    return (
        signup_log.where(range_filter("log_time", first_day, last_day))
        .groupBy(day_of("log_time").alias("created_date"), "device_key")
        .agg(F.count(F.lit(1)).alias("signups"))
    )


def _real_device(col: str = "device_key"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def multi_account_devices(signup_log: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Devices on which at least ``min_accounts`` distinct accounts signed up."""
    return (
        signup_log.where(_real_device())
        .groupBy("device_key")
        .agg(
            F.count_distinct("account_idx").alias("accounts"),
            F.min("log_time").alias("first_signup"),
            F.max("log_time").alias("last_signup"),
        )
        .where(F.col("accounts") >= min_accounts)
    )


def device_account_clusters(signup_log: DataFrame, login_log: DataFrame) -> DataFrame:
    """Accounts linked through shared signup or login devices, directly or in chains.

    Connected components of the bipartite graph of accounts and devices, by
    min-label propagation: every account starts with its own id as label; a
    device takes the smallest label of its accounts and an account the
    smallest label of its devices, and then the label of its label, until no
    label changes. Each round is two partially aggregated group-bys and three
    equi-joins (adaptive execution splits the partitions of a very large
    device or component); the lineage is cut with a reliable checkpoint every
    round. Returns accounts in components of
    two or more with ``cluster_id`` (smallest account) and ``cluster_size``.
    """
    spark = signup_log.sparkSession
    checkpoint_dir(spark)
    edges = (
        signup_log.select("account_idx", "device_key")
        .unionByName(login_log.select("account_idx", "device_key"))
        .where(_real_device() & F.col("account_idx").isNotNull())
        .distinct()
    ).checkpoint()
    labels = edges.select("account_idx").distinct().withColumn("label", F.col("account_idx"))
    while True:
        device_label = edges.join(labels, "account_idx").groupBy("device_key").agg(F.min("label").alias("dlabel"))
        proposed = edges.join(device_label, "device_key").groupBy("account_idx").agg(
            F.min("dlabel").alias("new_label")
        )
        step = labels.join(proposed, "account_idx", "left").select(
            "account_idx",
            F.col("label").alias("old"),
            F.least("label", F.coalesce("new_label", "label")).alias("hop"),
        )
        # Pointer jumping: an account also takes the label of its label, so a
        # chain of n accounts settles in about log n rounds instead of n.
        parents = step.select(F.col("account_idx").alias("hop"), F.col("hop").alias("hop2"))
        jumped = F.least("hop", F.coalesce("hop2", "hop"))
        updated = step.join(parents, "hop", "left").select(
            "account_idx", jumped.alias("label"), (jumped < F.col("old")).alias("changed")
        )
        # A reliable checkpoint in the shared folder keeps every round's plan
        # short and survives the loss of an executor.
        updated = updated.checkpoint()
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("account_idx", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.where(F.col("cluster_size") >= 2), "label").select(
        "account_idx", F.col("label").alias("cluster_id"), "cluster_size"
    )


def withdrawn_still_active(withdrawal_log: DataFrame, login_log: DataFrame) -> DataFrame:
    """Accounts whose last closure stands but which logged in after it.

    A closure stands unless a cancellation of the account is at or after it.
    Standing closures are few next to the login log: they are counted first,
    and broadcast to the logins when their number is within the limit, so
    the login log is never shuffled; beyond it both sides are shuffled on
    the account and adaptive execution splits very active accounts.
    """
    closures = (
        withdrawal_log.where((F.col("log_type") == 1) & F.col("log_time").isNotNull())
        .groupBy("account_idx").agg(F.max("log_time").alias("closed_at"))
    )
    cancels = (
        withdrawal_log.where((F.col("log_type") == 0) & F.col("log_time").isNotNull())
        .groupBy("account_idx").agg(F.max("log_time").alias("last_cancel"))
    )
    standing = closures.join(cancels, "account_idx", "left").where(
        F.col("last_cancel").isNull() | (F.col("last_cancel") < F.col("closed_at"))
    ).select("account_idx", "closed_at")
    side = small_side(standing, standing.count())
    after = login_log.select("account_idx", "log_time").join(side, "account_idx", "inner").where(
        F.col("log_time") > F.col("closed_at")
    )
    return after.groupBy("account_idx", "closed_at").agg(
        F.min("log_time").alias("first_login_after"), F.count(F.lit(1)).alias("logins_after")
    )
