"""Structured Streaming jobs over logs that arrive as files.

Every job reads its log as a file stream with the declared schema, keeps a
checkpoint (offsets and any aggregation state) at ``checkpoint_path`` so that a
stopped job restarts where it left off, and writes each micro-batch with an
idempotent merge (:mod:`statforge.streaming.sinks`), so a batch that runs
again after a failure changes nothing. No watermark is set: rows are never
dropped for arriving late; a late row updates its own hour or day.

``run`` drives a query to the end of the available files
(``trigger(availableNow=True)``) and waits for it, which is how a scheduled
job or a test consumes a backlog; the same query with a processing-time
trigger keeps running.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statforge.functions.days import day_of
from statforge.schemas import LOG_SCHEMAS
from statforge.sources.logs import MissingColumnError


def log_stream(
    spark: SparkSession,
    source_path: str,
    name: str,
    columns: Sequence[str],
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of one log with the declared types of ``columns``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch. A missing required column fails before the stream starts.
    """
    schema = LOG_SCHEMAS[name]
    present = set(spark.read.parquet(source_path).columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"{name} lacks required column(s) {missing}")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_path).select(*columns)


def run(
    frame: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "update",
    until_done: bool = True,
) -> StreamingQuery:
    """Start ``frame`` with ``on_batch`` as the sink; wait for the backlog when ``until_done``."""
    writer = frame.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_path).foreachBatch(
        on_batch
    )
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


LOGIN_COLUMNS = ["log_idx", "log_time", "recv_time", "account_idx", "location", "app_store", "client_version", "device_key"]
