"""Removing the personal data of closed accounts from the logs without changing any statistic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.functions.days import ntz


def accounts_to_erase(withdrawal_log: DataFrame, as_of: dt.datetime, grace: dt.timedelta) -> DataFrame:
    """``account_idx`` of accounts whose latest closure is ``grace`` or longer ago and was not cancelled by ``as_of``."""
    last = lambda kind: F.max(F.when(F.col("log_type") == kind, F.col("log_time")))
    return (
        withdrawal_log.where(F.col("account_idx").isNotNull() & (F.col("log_time") <= ntz(as_of)))
        .groupBy("account_idx")
        .agg(last(1).alias("closed"), last(0).alias("cancelled"))
        .where((F.col("closed") <= ntz(as_of - grace)) & (F.col("cancelled").isNull() | (F.col("cancelled") < F.col("closed"))))
        .select("account_idx")
    )


def lowest_account(logs: Mapping[str, DataFrame]) -> int:
    """The smallest account number in any of the logs, or 0 if none is negative."""
    lows = [df.agg(F.min("account_idx").alias("low")) for df in logs.values()]
    found = lows[0]
    for low in lows[1:]:
        found = found.unionByName(low)
    return min(found.agg(F.min("low")).first()[0] or 0, 0)


def drawn_order(accounts: DataFrame) -> DataFrame:
    """``account_idx`` with a random text ``drawn``; write it once, as each reading draws anew."""
    return accounts.select("account_idx", F.expr("uuid()").alias("drawn"))


def new_numbers(drawn: DataFrame, below: int) -> DataFrame:
    """``account_idx`` and ``new_account``: numbers below ``below``, dealt out in the drawn order.

    Accounts to come get higher numbers than those in use, so they never meet
    the new ones. The numbers say nothing of the accounts they stand for.
    """
    dealt = drawn.repartition("drawn").sortWithinPartitions("drawn")
    return dealt.select("account_idx", (F.lit(below - 1) - F.monotonically_increasing_id()).alias("new_account"))


def new_devices(logs: Mapping[str, DataFrame], numbers: DataFrame) -> DataFrame:
    """``device_key`` and a random ``new_device`` for the keys that only accounts in ``numbers`` use.

    Write the result once, as each reading draws anew.
    """
    parts = [df.select("account_idx", "device_key") for df in logs.values() if "device_key" in df.columns]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return (
        rows.where(F.col("device_key") != "")
        .join(numbers, "account_idx", "left")
        .groupBy("device_key")
        .agg(F.every(F.col("new_account").isNotNull()).alias("erased"))
        .where("erased")
        .select("device_key", F.expr("replace(uuid(), '-', '')").alias("new_device"))
    )


def without_personal_data(log: DataFrame, numbers: DataFrame, devices: DataFrame) -> DataFrame:
    """All rows of ``log`` in its columns, with the new numbers and keys, and without names of erased accounts."""
    out = log.join(numbers, "account_idx", "left")
    values = {"account_idx": F.coalesce("new_account", "account_idx")}
    if "character_name" in log.columns:
        values["character_name"] = F.when(F.col("new_account").isNotNull(), F.lit("")).otherwise(F.col("character_name"))
    if "device_key" in log.columns:
        out = out.join(devices, "device_key", "left")
        values["device_key"] = F.coalesce("new_device", "device_key")
    return out.select(*[values.get(c, F.col(c)).alias(c) for c in log.columns])


def erasure_summary(written: Mapping[str, DataFrame], below: int) -> DataFrame:
    """Per table its rows, those of erased accounts (numbers below ``below``), and how many such accounts it has."""
    erased = F.col("account_idx") < below
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(erased).alias("erased_rows"),
            F.count_distinct(F.when(erased, F.col("account_idx"))).alias("erased_accounts"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in written.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
