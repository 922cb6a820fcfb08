"""The stored statistics table: Parquet partitioned by ``created_date``.

Writes replace whole day partitions (dynamic partition overwrite), so a
rewrite touches only the days it carries and each day's rows land together.
The rows to write are first materialized as a staging table in the shared
checkpoint folder: the target is then overwritten from the staging copy, never
from a plan that still reads the target. If a job is killed meanwhile, readers
take the days it was replacing from that copy, and the next job finishes the
write (see ``partitioned``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.functions.days import date_lit
from statforge.schemas import GAME_STAT_COLUMNS, GAME_STAT_SCHEMA
from statforge.sources.partitioned import read_own, remove_own, replace_partitions, stage


def conform(stats: DataFrame) -> DataFrame:
    """Columns of the statistics table, in order, with their declared types."""
    types = {f.name: f.dataType for f in GAME_STAT_SCHEMA.fields}
    return stats.select(*[F.col(c).cast(types[c]).alias(c) for c in GAME_STAT_COLUMNS])


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """The stored table, every day whole even after a killed write, or an empty one when nothing is stored yet."""
    return conform(read_own(spark, path, GAME_STAT_SCHEMA))


def scan_stats_for_day(stats: DataFrame, day: dt.date) -> DataFrame:
    """Every stored row of ``day``, as stored; the filter prunes to that partition."""
    return stats.where(F.col("created_date") == date_lit(day))


def stats_for_days(stats: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Stored rows of the days in ``[first_day, last_day]``."""
    d = F.col("created_date")
    return stats.where((d >= date_lit(first_day)) & (d <= date_lit(last_day)))


def write_days(spark: SparkSession, rows: DataFrame, path: str, staged: str | None = None) -> None:
    """Replace the day partitions present in ``rows`` at ``path``; other days stay.

    ``rows`` must hold every row each of its days should keep. When
    ``staged`` names an existing staging copy, it is written instead of
    recomputing ``rows``.
    """
    own_stage = staged is None
    if own_stage:
        staged = stage(spark, conform(rows), "stats")
    replace_partitions(spark, staged, GAME_STAT_SCHEMA, path, "created_date")
    if own_stage:
        remove_own(spark, staged)


def write_table(rows: DataFrame, path: str) -> None:
    """Write a whole statistics table at a new ``path``, partitioned by day.

    Fails when ``path`` already exists, so a repair never replaces the
    table it was computed from.
    """
    (
        conform(rows)
        .repartition("created_date")
        .write.mode("errorifexists")
        .partitionBy("created_date")
        .parquet(path)
    )
