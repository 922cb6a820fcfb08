"""Keep the statistics table current while the eight logs arrive as file streams.

The logs are read as one stream (a union of the eight file streams over the
union of their columns, each row tagged with its log's name), so
micro-batches are applied strictly one after another. Each batch:

1. lands its rows per log under ``landing/<log>.parquet`` by log date, in
   partitions named by the batch id, replaced if the batch runs again;
2. finds the days its rows fall on within ``[first_day, last_day]`` and
   recomputes the report of those days from their landed rows;
3. recounts the running total of signups of every day after a new signup,
   and merges all this into the statistics table.

The first batch recomputes the whole range once, so days that never receive
a row still get their sixteen rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statforge.catalog import METRICS
from statforge.functions.days import DAY, as_date, date_lit, day_of, n_days
from statforge.operators.daily import metric
from statforge.plans.jobs import store_incoming
from statforge.plans.report import backfill_report, project_stat_row
from statforge.schemas import LOG_NAMES, LOG_SCHEMAS, REQUIRED, TIME_COLUMN
from statforge.sources.logs import log_path
from statforge.sources.partitioned import read_own
from statforge.sources.stats_store import read_stats
from statforge.streaming.queries import log_stream, run

TOTAL_USERS = next(m.code for m in METRICS if m.name == "total_users")


def _row_schema(name: str) -> T.StructType:
    fields = {f.name: f for f in LOG_SCHEMAS[name].fields}
    return T.StructType([fields[c] for c in REQUIRED[name]])


def stats_stream_refresh(
    spark: SparkSession,
    source_folder: str,
    landing_folder: str,
    stats_path: str,
    checkpoint_path: str,
    first_day: dt.date,
    last_day: dt.date,
    refresh_time: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the refresh until the available files are consumed; return the statistics table."""
    first, last = as_date(first_day), as_date(last_day)
    types = {f.name: f.dataType for n in LOG_NAMES for f in _row_schema(n).fields}
    streams = []
    for name in LOG_NAMES:
        cols = list(REQUIRED[name])
        s = log_stream(spark, f"{source_folder.rstrip('/')}/{name}.parquet", name, cols, max_files_per_trigger)
        streams.append(s.select(
            F.lit(name).alias("log"), day_of(TIME_COLUMN[name]).alias("log_date"),
            *[(F.col(c) if c in cols else F.lit(None)).cast(t).alias(c) for c, t in types.items()],
        ))
    rows = reduce(DataFrame.unionByName, streams)

    def landed(spark_b: SparkSession, name: str) -> DataFrame:
        # A log without rows so far has no data file to take its columns from.
        return read_own(spark_b, log_path(landing_folder, name), _row_schema(name).add("log_date", "date"))

    def apply(batch: DataFrame, epoch: int) -> None:
        spark_b = batch.sparkSession
        batch.persist()
        try:
            for name in LOG_NAMES:
                (
                    batch.where(F.col("log") == name)
                    .select(*REQUIRED[name], "log_date")
                    .withColumn("batch_id", F.lit(epoch).cast("long"))
                    .hint("rebalance", F.col("log_date"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("log_date", "batch_id")
                    .parquet(log_path(landing_folder, name))
                )
            in_range = F.col("log_date").between(date_lit(first), date_lit(last))
            days = sorted(r.log_date for r in batch.where(in_range).select("log_date").distinct().collect())
            signups = batch.where((F.col("log") == "signup_log") & (F.col("log_date") <= date_lit(last)))
            counted_from = signups.agg(F.min("log_date")).first()[0]
        finally:
            batch.unpersist()
        if epoch == 0:
            days = [first + i * DAY for i in range(n_days(first, last))]
        parts = []
        if days:
            touched = F.col("log_date").isin([date_lit(d) for d in days])
            # The running total counts the signups of all days before, too.
            logs = {n: df if n == "signup_log" else df.where(touched) for n in LOG_NAMES for df in [landed(spark_b, n)]}
            report = backfill_report(spark_b, logs, days[0], days[-1])
            parts.append(report.where(F.col("created_date").isin([date_lit(d) for d in days])))
        if counted_from is not None and epoch > 0:
            signup_log = {"signup_log": landed(spark_b, "signup_log")}
            totals = metric(spark_b, signup_log, "total_users", max(counted_from, first), last)
            others = totals.where(~F.col("created_date").isin([date_lit(d) for d in days])) if days else totals
            parts.append(project_stat_row(others, TOTAL_USERS))
        if parts:
            store_incoming(spark_b, stats_path, reduce(DataFrame.unionByName, parts), refresh_time)

    run(rows, apply, checkpoint_path, output_mode="append")
    return read_stats(spark, stats_path)
