"""Log hygiene: repeated, late, future-dated and timeless rows, and deduplicated copies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.functions.days import day_of
from statforge.schemas import EVENT_LOGS


def log_quality_report(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per event log and day of ``log_time`` (NULL for timeless rows): row hygiene counts.

    ``repeated_rows`` is rows minus distinct log row ids; ``late_rows`` rows
    received on a later date than logged; ``future_rows`` rows logged after
    they were received.
    """
    parts = []
    for name in EVENT_LOGS:
        df = logs[name]
        parts.append(
            df.groupBy(day_of("log_time").alias("day"))
            .agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("log_idx").alias("ids"),
                F.count_if(day_of("recv_time") > day_of("log_time")).alias("late_rows"),
                F.count_if(F.col("log_time") > F.col("recv_time")).alias("future_rows"),
            )
            .select(
                F.lit(name).alias("table_name"), "day", "row_count",
                (F.col("row_count") - F.col("ids")).alias("repeated_rows"), "late_rows", "future_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FILES_PER_DAY = 4


def dedupe_log(log: DataFrame) -> DataFrame:
    """One row per distinct ``log_idx``, all columns as stored."""
    return log.dropDuplicates(["log_idx"])


def write_deduped(log: DataFrame, out_path: str) -> None:
    """Write the deduplicated log to a new folder, partitioned by the date of ``log_time``."""
    (
        dedupe_log(log)
        .withColumn("log_date", day_of("log_time"))
        # A few files for each day, whatever the number of tasks.
        .repartition("log_date", F.pmod("log_idx", F.lit(FILES_PER_DAY)))
        .write.mode("errorifexists")
        .partitionBy("log_date")
        .parquet(out_path)
    )


# Upper edges, in seconds, of the delivery-delay buckets of late_row_latency:
# one minute, one hour, six hours, one day and seven days; the last bucket is
# everything from seven days on.
LATENCY_EDGES = (("under_1m", 60), ("under_1h", 3600), ("under_6h", 21600), ("under_1d", 86400), ("under_7d", 604800))


def late_row_latency(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per event log and day of ``log_time``: how long rows took to arrive (``recv_time - log_time``).

    Counts rows in fixed delay buckets (``future`` for rows received before
    their log time, ``no_delay`` for rows without one of the two times),
    with the largest delay in seconds and in whole days rounded up: the
    days a rerun must reach back to take in every late row of that day.
    Exact counts in fixed buckets are partial aggregates, so a day with a
    large share of the rows costs one partial row per task.
    """
    parts = []
    for name in EVENT_LOGS:
        df = logs[name].where(F.col("log_time").isNotNull())
        delay = F.unix_micros(F.col("recv_time").cast("timestamp")) - F.unix_micros(
            F.col("log_time").cast("timestamp")
        )
        rows = df.select(day_of("log_time").alias("log_date"), (delay / F.lit(1_000_000)).alias("delay_sec"))
        counts = [F.count(F.lit(1)).alias("rows")]
        counts.append(F.count_if(F.col("delay_sec").isNull()).alias("no_delay"))
        counts.append(F.count_if(F.col("delay_sec") < 0).alias("future"))
        low = 0
        for label, edge in LATENCY_EDGES:
            counts.append(F.count_if((F.col("delay_sec") >= low) & (F.col("delay_sec") < edge)).alias(label))
            low = edge
        counts.append(F.count_if(F.col("delay_sec") >= low).alias("from_7d"))
        counts.append(F.max("delay_sec").alias("max_delay_sec"))
        parts.append(
            rows.groupBy("log_date").agg(*counts).select(
                F.lit(name).alias("table_name"),
                "*",
                F.greatest(F.ceil(F.col("max_delay_sec") / F.lit(86400)), F.lit(0)).cast("long").alias("rerun_days"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
