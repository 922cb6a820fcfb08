"""Devices behind an outsized share of signups or logins, found in the streams with bounded memory."""

from __future__ import annotations

import math
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.sources.partitioned import listed, read_marker, remove_own, write_marker
from statforge.streaming.queries import log_stream, run

LOGS = "signup_log", "login_log"
_COUNTS = "table_name string, device_key string, rows long"


def keep_frequent(counts: DataFrame, most: int) -> DataFrame:
    """``counts`` (``table_name, device_key, rows``) with at most ``most`` devices per table.

    If a table has more, the count of the first one too many is taken off all,
    and those left with nothing go. Each time this takes at least ``most``
    times that amount off the total, so over any number of calls a count falls
    short by less than the table's rows divided by ``most``.
    """
    kept = []
    for name in LOGS:
        own = counts.where(F.col("table_name") == name)
        largest = own.orderBy(F.desc("rows")).limit(most + 1)
        cut = largest.agg(F.when(F.count(F.lit(1)) > most, F.min("rows")).otherwise(0)).first()[0]
        kept.append(own.withColumn("rows", F.col("rows") - cut).where("rows > 0"))
    return kept[0].unionByName(kept[1])


def stream_busy_devices(
    spark: SparkSession,
    source_folder: str,
    state_path: str,
    checkpoint_path: str,
    min_share: float = 0.0001,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``table_name, device_key, rows_estimate`` of the devices with at least ``min_share`` of a log's rows.

    Estimates fall short of the true number by at most a twentieth of
    ``min_share`` of the rows. Rows without a device are not counted.

    The memory of the stream is a table of at most ``20 / min_share`` devices
    per log, however many there are. Every batch writes the next version of it
    to ``state_path`` and then a marker that names it, so a batch that runs
    again after a failure finds its work done, and a restart goes on from the
    latest marker.
    """
    most, made = math.ceil(20 / min_share), {}
    devices = None
    for name in LOGS:
        log = log_stream(spark, f"{source_folder.rstrip('/')}/{name}.parquet", name, ["device_key"], max_files_per_trigger)
        log = log.where("device_key <> ''").select(F.lit(name).alias("table_name"), "device_key")
        devices = log if devices is None else devices.unionByName(log)
    marker = lambda epoch: f"{state_path.rstrip('/')}/{epoch}.json"

    def count(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        if read_marker(session, marker(epoch)):
            return
        before = read_marker(session, marker(epoch - 1)) or {"totals": {}}
        added = batch.groupBy("table_name", "device_key").agg(F.count(F.lit(1)).alias("rows")).persist()
        try:
            totals = dict(before["totals"])
            for name, rows in added.groupBy("table_name").agg(F.sum("rows")).collect():
                totals[name] = totals.get(name, 0) + rows
            counts = added
            if "folder" in before:
                stored = session.read.schema(_COUNTS).parquet(before["folder"])
                counts = stored.unionByName(added).groupBy("table_name", "device_key").agg(F.sum("rows").alias("rows"))
            made[epoch] = f"{state_path.rstrip('/')}/{epoch}-{uuid.uuid4().hex}"
            keep_frequent(counts, most).write.parquet(made[epoch])
        finally:
            added.unpersist()
        write_marker(session, marker(epoch), {"folder": made[epoch], "totals": totals})
        # A batch may run again as long as the next has not begun; what came before its start is done with.
        if epoch - 2 in made:
            remove_own(session, made.pop(epoch - 2))

    run(devices, count, checkpoint_path, output_mode="append")
    epochs = [int(m[1]) for name in listed(spark, state_path) if (m := re.search(r"/(\d+)\.json$", name))]
    if not epochs:
        return spark.createDataFrame([], "table_name string, device_key string, rows_estimate long")
    state = read_marker(spark, marker(max(epochs)))
    rows = F.coalesce(*[F.when(F.col("table_name") == name, n) for name, n in state["totals"].items()], F.lit(0))
    busy = F.col("rows") >= 0.95 * min_share * rows
    return spark.read.schema(_COUNTS).parquet(state["folder"]).where(busy).select(
        "table_name", "device_key", F.col("rows").alias("rows_estimate")
    )
