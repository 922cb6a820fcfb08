"""Read-side views of the stored statistics: the dashboard layout and stale days."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.catalog import ALL, METRICS
from statforge.functions.days import range_filter
from statforge.schemas import EVENT_LOGS


def game_stat_wide(stats: DataFrame) -> DataFrame:
    """One row per stored day of totals, one column per statistic.

    For each day and type the row with the latest refresh time wins, ties by
    the larger value. One aggregate with a conditional ``max`` per type gives
    all sixteen columns without a pivot's extra pass.
    """
    totals = stats.where((F.col("location") == ALL) & (F.col("app_store") == ALL))
    cols = []
    for m in METRICS:
        pick = F.max(F.when(F.col("type") == m.code, F.struct(F.col("refresh_time"), F.col(m.slot).alias("v"))))
        cols.append(pick.getField("v").alias(m.name))
    return totals.groupBy("created_date").agg(*cols)


def stale_stat_days(stats: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Stored days whose totals were written before rows of that day arrived.

    ``r`` is the earliest refresh time of a day's total rows; a row of one of
    the five event logs is late for its day when its ``recv_time`` is after
    ``r``. Output: ``created_date, late_rows`` for days with late rows.

    The stored table is small: its first and last day are fetched first and
    bound the log scans with a pushed-down time range.
    """
    refreshed = (
        stats.where((F.col("location") == ALL) & (F.col("app_store") == ALL))
        .groupBy("created_date")
        .agg(F.min("refresh_time").alias("r"))
    )
    span = refreshed.agg(F.min("created_date").alias("lo"), F.max("created_date").alias("hi")).first()
    spark = stats.sparkSession
    if span.lo is None:
        return spark.createDataFrame([], "created_date date, late_rows bigint")
    rows = None
    for name in EVENT_LOGS:
        part = logs[name].where(range_filter("log_time", span.lo, span.hi)).select(
            F.to_date("log_time").alias("created_date"), "recv_time"
        )
        rows = part if rows is None else rows.unionByName(part)
    # One row per stored day: its size is a count of calendar days, not of
    # data, so it is broadcast and the logs are never shuffled for the join.
    joined = rows.join(F.broadcast(refreshed), "created_date", "inner")
    return (
        joined.where(F.col("recv_time") > F.col("r"))
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("late_rows"))
    )


def _value_text(prefix: str = ""):
    """The filled slot of a stat row as text; peak times with all six decimals."""
    return F.coalesce(
        F.col(f"{prefix}value_int").cast("string"),
        F.col(f"{prefix}value_bigint").cast("string"),
        F.col(f"{prefix}value_nvarchar"),
        F.date_format(F.col(f"{prefix}value_date"), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    )


def stat_drift(stats: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored totals that differ from freshly computed ones, and totals not stored at all.

    ``fresh`` holds report rows (``backfill_report``) for some days. For each
    of its rows, the stored total row of the same day and type (latest
    refresh wins) is compared as text; output rows are
    ``created_date, type, stored_value, fresh_value, status`` with status
    ``changed`` or ``missing``. Both sides have at most sixteen rows per day,
    so the comparison is a join of small per-day tables.
    """
    stored = (
        stats.where((F.col("location") == ALL) & (F.col("app_store") == ALL))
        .groupBy("created_date", "type")
        .agg(F.max(F.struct(F.col("refresh_time"), _value_text().alias("v"))).getField("v").alias("stored_value"))
    )
    present = stats.where((F.col("location") == ALL) & (F.col("app_store") == ALL)).select(
        "created_date", "type"
    ).distinct().withColumn("is_stored", F.lit(True))
    new = fresh.select("created_date", "type", _value_text().alias("fresh_value"))
    joined = new.join(stored, ["created_date", "type"], "left").join(present, ["created_date", "type"], "left")
    status = F.when(F.col("is_stored").isNull(), F.lit("missing")).when(
        ~F.col("stored_value").eqNullSafe(F.col("fresh_value")), F.lit("changed")
    )
    return joined.select(
        "created_date", "type", "stored_value", "fresh_value", status.alias("status")
    ).where(F.col("status").isNotNull())
