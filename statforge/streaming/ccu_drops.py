"""Alerts when a game world suddenly loses players, from the stream of concurrency samples.

The job keeps one table of samples by day, each with the count of the world's
sample before it. An alert is a row whose count fell far enough, so a late
sample that adds, changes or withdraws an alert only rewrites the rows of its
own day and of the days that its gap reaches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statforge.functions.days import date_lit, day_of
from statforge.sources.partitioned import finish_writes, read_own, remove_own, replace_partitions, stage
from statforge.streaming.queries import log_stream, run


def with_count_before(samples: DataFrame, max_gap: dt.timedelta) -> DataFrame:
    """``samples`` (one per world and time) with ``count_before``, NULL if none lies at most ``max_gap`` earlier.

    Samples are ordered within blocks of time, not over a world's whole
    history; one that lies near the end of a block is also sent to the next.
    """
    gap, days = F.lit(max_gap), max_gap // dt.timedelta(days=1) + 1

    def block(time: Column) -> Column:
        return F.floor(F.unix_date(day_of(time)) / F.lit(days))

    time = F.col("ccu_time")
    in_order = Window.partitionBy("world_id", "block").orderBy("ccu_time")
    before = F.lag(F.struct("ccu_time", "ccu_count")).over(in_order)
    return (
        samples.withColumn("block", F.explode(F.array_distinct(F.array(block(time), block(time + gap)))))
        .withColumn("before", before)
        .where(F.col("block") == block(time))
        .withColumn("count_before", F.when(F.col("before.ccu_time") >= time - gap, F.col("before.ccu_count")))
        .drop("block", "before")
    )


def stream_ccu_drops(
    spark: SparkSession,
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    max_gap: dt.timedelta = dt.timedelta(hours=1),
    keep_percent: int = 80,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run until the available files are consumed; return the alerts.

    One row per pair of consecutive samples of a world, at most ``max_gap``
    apart, whose later count is below ``keep_percent`` percent of the earlier.
    Choose ``max_gap`` above the sampling step, and keep it for one sink. If a
    time has several counts, the largest holds.
    """
    columns = ["world_id", "ccu_time", "ccu_count"]
    rows = log_stream(spark, source_path, "ccu_log", columns, max_files_per_trigger).where(
        F.col("ccu_time").isNotNull() & F.col("ccu_count").isNotNull()
    )
    reach = max_gap // dt.timedelta(days=1) + 1

    def largest(samples: DataFrame) -> DataFrame:
        return samples.groupBy("world_id", "ccu_time").agg(F.max("ccu_count").alias("ccu_count"))

    def write(batch: DataFrame, _epoch: int) -> None:
        s = batch.sparkSession
        batch.persist()
        try:
            new_days = [r.day for r in batch.select(day_of("ccu_time").alias("day")).distinct().collect()]
            if not new_days:
                return
            changed = {d + dt.timedelta(days=k) for d in new_days for k in range(reach + 1)}
            needed = {d - dt.timedelta(days=k) for d in changed for k in range(reach + 1)}
            finish_writes(s, sink_path)
            schema = batch.withColumns({"count_before": F.col("ccu_count"), "day": day_of("ccu_time")}).schema
            stored = read_own(s, sink_path, schema).where(F.col("day").isin([date_lit(d) for d in sorted(needed)]))
            samples = largest(stored.select(*columns).unionByName(batch))
            found = with_count_before(samples, max_gap).withColumn("day", day_of("ccu_time"))
            staged = stage(s, found.where(F.col("day").isin([date_lit(d) for d in sorted(changed)])), "ccu-drops")
            replace_partitions(s, staged, schema, sink_path, "day")
            remove_own(s, staged)
        finally:
            batch.unpersist()

    run(rows, write, checkpoint_path, output_mode="append")
    dropped = F.col("ccu_count").cast("long") * 100 < F.col("count_before").cast("long") * keep_percent
    return spark.read.parquet(sink_path).where(dropped).select(
        "world_id", F.col("ccu_time").alias("drop_time"), "count_before", F.col("ccu_count").alias("count_after")
    )
